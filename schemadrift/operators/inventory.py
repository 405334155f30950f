"""Catalog inventory for a list of requested ``database.table`` names.

Requests are parsed with Column expressions (no Python per row), matched to
catalog tables by an equi-join on the upper-case qualified key, and the
column listings of the found tables are returned keyed by that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import name_key, strip_ws
from schemadrift.sources.catalog import distinct_rows

INVALID_NAME = "INVALID_NAME"
NOT_FOUND = "NOT_FOUND"


def split_qualified(c: Column) -> tuple[Column, Column, Column]:
    """(db_part, table_part, is_valid) of a qualified name.

    The whole text is stripped and split at every '.'; exactly two pieces,
    each non-empty after stripping, make a valid name. No quoting.
    """
    pieces = F.split(strip_ws(c), r"\.", -1)
    db = strip_ws(F.get(pieces, 0))
    table = strip_ws(F.get(pieces, 1))
    valid = c.isNotNull() & (F.size(pieces) == 2) & (F.length(db) > 0) & (F.length(table) > 0)
    valid = F.coalesce(valid, F.lit(False))
    return F.when(valid, db), F.when(valid, table), valid


def qualified_name_split(requests: DataFrame) -> DataFrame:
    db, table, valid = split_qualified(F.col("qualified_name"))
    return requests.select("request_id", db.alias("db_part"), table.alias("table_part"), valid.alias("is_valid"))


def qualified_key_of(db: Column, table: Column) -> Column:
    return name_key(F.concat(db, F.lit("."), table))


def qualified_keys(requests: DataFrame) -> DataFrame:
    """request_id and qualified_key of every valid request."""
    s = qualified_name_split(requests).where("is_valid")
    return s.select("request_id", qualified_key_of(F.col("db_part"), F.col("table_part")).alias("qualified_key"))


def tables_by_database(requests: DataFrame) -> DataFrame:
    """Valid requests grouped by their exact database part, repeats kept."""
    s = qualified_name_split(requests).where("is_valid")
    return s.groupBy("db_part").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.transform(F.sort_array(F.collect_list(F.struct("request_id", "table_part"))), lambda x: x["table_part"]).alias(
            "tables"
        ),
    )


def catalog_by_qualified_key(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows keyed by DATABASE.TABLE (stripped, upper-cased)."""
    rows = distinct_rows(catalog)
    return rows.withColumn(
        "qualified_key", qualified_key_of(strip_ws(F.col("db_name")), strip_ws(F.col("table_name")))
    )


def inventory_rows(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per column of every found table (null ordinal for an empty one)."""
    keys = qualified_keys(requests).select("qualified_key").distinct()
    rows = catalog_by_qualified_key(catalog)
    return rows.join(keys, "qualified_key", "left_semi").select(
        "qualified_key", "ordinal", "column_name", "column_type"
    )


def catalog_inventory(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One keyed entry per found table: its columns in ordinal order."""
    rows = inventory_rows(requests, catalog)
    col = F.when(F.col("ordinal").isNotNull(), F.struct("ordinal", "column_name", "column_type"))
    agg = rows.groupBy("qualified_key").agg(F.sort_array(F.collect_list(col)).alias("columns"))
    return agg


def column_counts(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = inventory_rows(requests, catalog)
    return rows.groupBy("qualified_key").agg(F.count("ordinal").alias("n_columns"))


def request_rejects(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests that cannot be served: invalid names and absent tables."""
    db, table, valid = split_qualified(F.col("qualified_name"))
    parsed = requests.select(
        "request_id",
        "qualified_name",
        valid.alias("is_valid"),
        F.when(valid, qualified_key_of(db, table)).alias("qualified_key"),
    )
    present = catalog_by_qualified_key(catalog).select("qualified_key").distinct().withColumn("_found", F.lit(True))
    joined = parsed.join(present, "qualified_key", "left")
    problem = F.when(~F.col("is_valid"), F.lit(INVALID_NAME)).when(F.col("_found").isNull(), F.lit(NOT_FOUND))
    return joined.select("request_id", "qualified_name", problem.alias("problem")).where(F.col("problem").isNotNull())
