"""Catalog column listings from an exported table.

The comparison reads catalog columns as a DataFrame shaped like the export
``catalog_columns(db_name, table_name, ordinal, column_name, column_type,
nullable, is_partition, comment, listed_at)``. A table with no columns is
one row whose ordinal and column fields are null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import column_key, table_key, type_key, TYPE_RULES

CATALOG_KEY = ("db_name", "table_name", "ordinal")
CORE_COLUMNS = ("db_name", "table_name", "ordinal", "column_name", "column_type")


def distinct_rows(catalog: DataFrame, columns: Iterable[str] = CORE_COLUMNS) -> DataFrame:
    """Project to ``columns`` and keep one copy of each catalog row.

    Stored copies are identical rows, so a plain ``distinct`` over the
    projected columns removes them. Every column is a grouping key, which
    keeps the de-duplication a hash aggregate with a map-side partial step
    (string values held as aggregation buffers would force a sort-based
    aggregate). The wide table's rows differ in ordinal and spread evenly
    over the exchange.
    """
    cols = list(dict.fromkeys([*CATALOG_KEY, *columns]))
    return catalog.select(*cols).distinct()


def in_database(catalog: DataFrame, db: str) -> DataFrame:
    """Rows whose db_name equals ``db`` ignoring case."""
    return catalog.where(F.upper(F.col("db_name")) == F.upper(F.lit(db)))


def database_rows(catalog: DataFrame, db: str, type_rules=TYPE_RULES) -> DataFrame:
    """Distinct rows of one database with table_key, column_key and type_key.

    The filter comes before the de-duplication so only that database's rows
    are shuffled; with a catalog export partitioned by db_name the filter
    also prunes whole directories.
    """
    rows = distinct_rows(in_database(catalog, db))
    return with_keys(rows, type_rules)


def with_keys(rows: DataFrame, type_rules=TYPE_RULES) -> DataFrame:
    return rows.withColumns(
        {
            "table_key": table_key("table_name"),
            "column_key": F.when(F.col("ordinal").isNotNull(), column_key("column_name")),
            "type_key": F.when(F.col("ordinal").isNotNull(), type_key("column_type", type_rules)),
        }
    )


def table_columns(catalog: DataFrame, database: str, requested_name: str) -> DataFrame:
    """Columns of one table, found under a padded or differently cased name.

    Returns table_name (the requested text unchanged), ordinal, column_name
    and column_type, rows with null ordinal left out.
    """
    rows = distinct_rows(in_database(catalog, database))
    return rows.where(
        (table_key("table_name") == table_key(F.lit(requested_name))) & F.col("ordinal").isNotNull()
    ).select(F.lit(requested_name).alias("table_name"), "ordinal", "column_name", "column_type")
