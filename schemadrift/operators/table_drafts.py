"""Drafts of the tables that the registry names and the catalog lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import strip_ws, type_text
from schemadrift.operators import compare as cmp
from schemadrift.operators.ordering import number_rows, page_bucket


def usual_types(inputs: cmp.Inputs) -> DataFrame:
    """For each registry type the catalog type that most columns of both have, and how many pairs that is.

    Both sides are counted per column before they meet, and the product of the
    counts stands for the pairs.
    """
    keys = ["table_key", "column_key"]
    registry = inputs.items.select(*keys, type_text("column_type").alias("registry_type")).where("registry_type != ''")
    registry = registry.groupBy(*keys, "registry_type").agg(F.count("*").alias("nr"))
    catalog = inputs.catalog.where("ordinal is not null and column_type is not null")
    catalog = catalog.groupBy(*keys, F.col("column_type").alias("catalog_type")).agg(F.count("*").alias("nc"))
    pairs = registry.join(catalog, keys).groupBy("registry_type", "catalog_type").agg(F.sum(F.col("nr") * F.col("nc")).alias("n"))
    best = pairs.groupBy("registry_type").agg(F.min(F.struct((-F.col("n")).alias("n"), "catalog_type")).alias("best"))
    return best.select("registry_type", "best.catalog_type", (-F.col("best.n")).alias("n_pairs"))


def missing_columns(inputs: cmp.Inputs) -> DataFrame:
    """The columns of every registry table that the catalog lacks, with the type each would get.

    A column listed several times is described by its earliest item; position
    counts the columns in that order. Without a known type catalog_type is null.
    """
    missing = inputs.status().where(F.col("status") == cmp.MISSING).select("table_key")
    first = F.min(F.struct("page_no", "item_pos", "column_name", "column_type")).alias("first")
    columns = inputs.items.join(missing, "table_key", "left_semi").groupBy("table_key", "column_key").agg(first).select("table_key", "column_key", "first.*")
    columns = number_rows(columns, ["page_no", "item_pos"], page_bucket("page_no"), out="position", partition=["table_key"], materialize=True)
    columns = columns.withColumn("registry_type", F.coalesce(type_text("column_type"), F.lit("")))
    return columns.join(usual_types(inputs), "registry_type", "left").select(
        "table_key", "column_key", "position", "registry_type", "catalog_type", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "column_name"
    )


def _quoted(name) -> F.Column:
    return F.concat(F.lit("`"), F.replace(F.lower(name), F.lit("`"), F.lit("``")), F.lit("`"))


def create_statements(columns: DataFrame, db: str) -> DataFrame:
    """``table_key, statement`` for every table whose columns all have a type."""
    column = F.concat_ws(" ", _quoted(strip_ws("column_name")), "catalog_type")
    tables = columns.groupBy("table_key").agg(F.sort_array(F.collect_list(F.struct("position", column.alias("c")))).alias("columns"), F.count("catalog_type").alias("typed"))
    name = F.concat_ws(".", _quoted(F.lit(db)), _quoted(F.col("table_key")))
    statement = F.concat(F.lit("CREATE TABLE "), name, F.lit(" (\n  "), F.array_join(F.col("columns")["c"], ",\n  "), F.lit("\n)"))
    return tables.where(F.size("columns") == F.col("typed")).select("table_key", statement.alias("statement"))


def untyped_tables(columns: DataFrame) -> DataFrame:
    """``table_key, untyped``: tables with columns for which no type is known, and those columns in order."""
    missing = F.sort_array(F.collect_list(F.struct("position", "column_key")))["column_key"]
    return columns.where("catalog_type is null").groupBy("table_key").agg(missing.alias("untyped"))
