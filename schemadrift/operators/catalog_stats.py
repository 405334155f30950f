"""Catalog-side views and audits: scope, signatures, duplicates, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import TYPE_RULES, column_key, table_key, type_key
from schemadrift.sources import catalog as cat


def normalized(catalog: DataFrame) -> DataFrame:
    """Every distinct catalog row of all databases with its three keys."""
    rows = cat.with_keys(cat.distinct_rows(catalog))
    return rows.select("db_name", "table_name", "ordinal", "table_key", "column_key", "type_key")


def duplicate_rows(catalog: DataFrame) -> DataFrame:
    """Rows stored more than once, compared on all columns (nulls equal)."""
    g = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return g.where(F.col("n_copies") > 1).select("db_name", "table_name", "ordinal", "n_copies")


def partition_columns(catalog: DataFrame) -> DataFrame:
    """Partition columns of each table, in ordinal order, with its column count."""
    rows = cat.distinct_rows(catalog, [*cat.CORE_COLUMNS, "is_partition"])
    part = F.when(F.col("is_partition"), F.struct("ordinal", "column_name"))
    agg = rows.groupBy("db_name", "table_name").agg(
        F.sort_array(F.collect_list(part)).alias("_p"), F.count("ordinal").alias("n_columns")
    )
    return agg.where(F.size("_p") > 0).select(
        "db_name", "table_name", F.transform("_p", lambda x: x["column_name"]).alias("partition_columns"), "n_columns"
    )


def registry_table_keys(keyed_items: DataFrame) -> DataFrame:
    return keyed_items.select("table_key").distinct()


def in_scope(db_rows: DataFrame, registry_keys: DataFrame) -> DataFrame:
    """Catalog tables of the database that the registry names."""
    tables = db_rows.select("db_name", "table_name", "table_key").distinct()
    return tables.join(registry_keys, "table_key", "left_semi").select("db_name", "table_name", "table_key")


def database_columns(db_rows: DataFrame, registry_keys: DataFrame) -> DataFrame:
    """Columns of every registry-named table present in the database."""
    return db_rows.join(registry_keys, "table_key", "left_semi").select(
        "table_key", "ordinal", "column_name", "column_type"
    )


def unregistered(db_rows: DataFrame, registry_keys: DataFrame) -> DataFrame:
    """Tables of the database that no registry item names, with column counts."""
    return (
        db_rows.join(registry_keys, "table_key", "left_anti")
        .groupBy("table_name")
        .agg(F.count("ordinal").alias("n_columns"))
    )


def signature(db_rows: DataFrame) -> DataFrame:
    """Sorted (column_key, type_key) pairs per table; [] for a table with no columns."""
    pair = F.when(F.col("ordinal").isNotNull(), F.struct("column_key", "type_key"))
    return db_rows.groupBy("table_key").agg(F.sort_array(F.collect_list(pair)).alias("signature"))


def approx_distinct_columns(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct column keys per database."""
    return catalog.groupBy("db_name").agg(
        F.approx_count_distinct(F.when(F.col("column_name").isNotNull(), column_key("column_name")), rsd)
        .cast("double")
        .alias("approx_distinct_columns")
    )


def approx_width_quantiles(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of columns per table, per database."""
    widths = (
        cat.distinct_rows(catalog)
        .groupBy("db_name", "table_name")
        .agg(F.count("ordinal").alias("width"))
    )
    q = F.percentile_approx("width", [0.5, 0.9, 0.99], accuracy)
    agg = widths.groupBy("db_name").agg(F.count(F.lit(1)).alias("n_tables"), q.alias("q"))
    return agg.select(
        "db_name",
        "n_tables",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def database_pair_drift(catalog: DataFrame, left: str, right: str, type_rules=TYPE_RULES) -> DataFrame:
    """Compare signatures of tables present in two databases, as multisets.

    Every column of one side adds 1 to its (table_key, column_key, type_key)
    and of the other side takes 1 away; a table is the same when all sums are
    0. Null keys are equal to each other, and no per-table arrays are built.
    """
    lrows = cat.database_rows(catalog, left, type_rules)
    rrows = cat.database_rows(catalog, right, type_rules)

    def sizes(rows: DataFrame, n: str) -> DataFrame:
        return rows.groupBy("table_key").agg(F.count("ordinal").alias(n))

    def pairs(rows: DataFrame, step: int) -> DataFrame:
        return rows.where(F.col("ordinal").isNotNull()).select(
            "table_key", "column_key", "type_key", F.lit(step).alias("n")
        )

    both = sizes(lrows, "n_left").join(sizes(rrows, "n_right"), "table_key")
    keys = ["table_key", "column_key", "type_key"]
    diffs = (
        pairs(lrows, 1)
        .union(pairs(rrows, -1))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .where("n <> 0")
        .select("table_key")
        .distinct()
        .withColumn("_d", F.lit(True))
    )
    return both.join(diffs, "table_key", "left").select(
        "table_key", "n_left", "n_right", F.col("_d").isNull().alias("same")
    )


def table_locations(keyed_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each registry table, the catalog databases holding a table of that key."""
    located = catalog.select(F.lower("db_name").alias("db"), table_key("table_name").alias("table_key")).distinct()
    reg = registry_table_keys(keyed_items)
    agg = reg.join(located, "table_key", "left").groupBy("table_key").agg(
        F.sort_array(F.collect_set("db")).alias("databases")
    )
    return agg.select("table_key", "databases", F.size("databases").cast("bigint").alias("n_databases"))


def column_type_conflicts(catalog: DataFrame, type_rules=TYPE_RULES) -> DataFrame:
    """Columns whose normalized type differs between catalog databases.

    One row per (table_key, column_key) listed in at least two databases
    with at least two distinct type keys among them: n_databases, n_types
    and ``types``, each type key with the sorted databases that use it.
    Every database is compared with every other without forming pairs:
    rows are reduced per (table, column, type) to a set of databases, then
    per (table, column); both groups are bounded by the number of databases
    and are combined map-side first. Columns without a name are skipped:
    they cannot be matched by name across databases.
    """
    cols = catalog.where(F.col("ordinal").isNotNull() & F.col("column_name").isNotNull()).select(
        F.lower("db_name").alias("db"),
        table_key("table_name").alias("table_key"),
        column_key("column_name").alias("column_key"),
        type_key("column_type", type_rules).alias("type_key"),
    )
    per_type = cols.groupBy("table_key", "column_key", "type_key").agg(
        F.sort_array(F.collect_set("db")).alias("databases")
    )
    per_column = per_type.groupBy("table_key", "column_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_types"),
        F.sort_array(F.collect_list(F.struct("type_key", "databases"))).alias("types"),
    )
    n_databases = F.size(F.array_distinct(F.flatten(F.col("types")["databases"]))).cast("bigint")
    out = per_column.select("table_key", "column_key", n_databases.alias("n_databases"), "n_types", "types")
    return out.where((F.col("n_types") > 1) & (F.col("n_databases") > 1))
