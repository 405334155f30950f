"""How tables hang together by the columns they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import column_key, table_key
from schemadrift.session import ensure_checkpoint_dir


def column_blocks(catalog: DataFrame) -> DataFrame:
    """Columns that always occur together: each is in all tables that hold any of the others.

    Returns the block's sorted columns, their number and that of the tables,
    which is two at least. A column's set of tables is reduced to its size and
    two 64-bit fingerprints that don't depend on order, so no list of tables is
    ever built; a block's own list is no longer than its tables are wide.
    """
    named = catalog.where(F.col("ordinal").isNotNull() & F.col("column_name").isNotNull())
    held = named.select(column_key("column_name").alias("column_key"), F.lower("db_name").alias("db"), table_key("table_name").alias("table_key"))
    sets = held.distinct().groupBy("column_key").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.bit_xor(F.xxhash64("db", "table_key")).alias("_one"),
        F.bit_xor(F.xxhash64(F.lit(1), "db", "table_key")).alias("_other"),
    )
    together = sets.where("n_tables > 1").groupBy("n_tables", "_one", "_other").agg(F.sort_array(F.collect_list("column_key")).alias("columns"))
    return together.where(F.size("columns") > 1).select("columns", F.size("columns").cast("bigint").alias("n_columns"), "n_tables")


def join_paths(db_rows: DataFrame, start: str | None) -> DataFrame:
    """The shortest chain of joins from one table to every table that it can reach.

    Tables join on columns equal in name and type. ``tables`` runs from the
    start to the table itself, and ``columns`` are those joined on; of equally
    short chains the one whose tables come first in order is taken, then the one
    whose columns do. A start that the rows don't hold reaches nothing.

    Each round goes from the tables reached last to their columns, keeps one
    chain for each, and on to tables not yet reached. Their columns then leave
    the search, so each is followed once, also one that most tables have.
    """
    ensure_checkpoint_dir(db_rows.sparkSession)
    columns = ["column_key", "type_key"]
    ahead = db_rows.where(F.col("column_key").isNotNull()).select("table_key", *columns).distinct().checkpoint()
    first = F.struct(F.array("table_key").alias("tables"), F.array().cast("array<string>").alias("columns"))
    reached = ahead.where(F.col("table_key") == table_key(F.lit(start))).select("table_key", first.alias("chain")).distinct().checkpoint()
    found = reached
    while not reached.isEmpty():
        onward = ahead.join(reached, "table_key").groupBy(*columns).agg(F.min("chain").alias("chain"))
        ahead = ahead.join(reached, "table_key", "left_anti").checkpoint()
        longer = F.struct(
            F.concat("chain.tables", F.array("table_key")).alias("tables"), F.concat("chain.columns", F.array("column_key")).alias("columns")
        )
        reached = ahead.join(onward, columns).groupBy("table_key").agg(F.min(longer).alias("chain")).checkpoint()
        found = found.union(reached)
    return found.select("table_key", F.size("chain.columns").cast("bigint").alias("n_joins"), "chain.tables", "chain.columns")
