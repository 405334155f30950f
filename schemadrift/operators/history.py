"""Changes between two scans of the registry, and likely renames behind drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.operators import compare as cmp
from schemadrift.operators.ordering import number_rows, page_bucket
from schemadrift.sources.registry import PLACEHOLDERS


def latest_scan(scans: DataFrame) -> DataFrame:
    """Pages of the stored scan with the greatest number."""
    last = scans.agg(F.max("scan_no")).first()[0]
    return scans.where(F.col("scan_no") == F.lit(last)).drop("scan_no")


def column_states(keyed: DataFrame) -> DataFrame:
    """The types of each column in one scan: sorted, repeats kept."""
    return keyed.groupBy("table_key", "column_key").agg(F.sort_array(F.collect_list("type_key")).alias("types"))


def extended_runs(lasting: DataFrame, states: DataFrame, position: int) -> DataFrame:
    """Runs of scans in which a column kept its types, with those of one more scan.

    ``lasting`` are the runs up to the scan before. One whose column has the
    same types again lasts to ``position``; others keep their end, and a column
    with new types starts a run. The join is on single columns of tables, so a
    wide table spreads over all tasks.
    """
    keys = ["table_key", "column_key"]
    both = lasting.join(states.withColumnRenamed("types", "now"), keys, "full")
    same, here = F.col("types").eqNullSafe(F.col("now")), F.lit(position).cast("bigint")
    of = lambda types, first, last: F.struct(types.alias("types"), first.alias("from_scan"), last.alias("to_scan"))
    before = F.when(F.col("types").isNotNull(), of(F.col("types"), F.col("from_scan"), F.when(same, here).otherwise(F.col("to_scan"))))
    new = F.when(F.col("now").isNotNull() & ~same, of(F.col("now"), here, here))
    return both.select(*keys, F.inline(F.array_compact(F.array(before, new))))


def items_history(before: DataFrame, after: DataFrame) -> DataFrame:
    """Columns whose types differ between the keyed items of two scans.

    Returns table_key, column_key, change (ADDED, DROPPED, RETYPED, or
    REPEATED when only the number of listings differs), types_before and
    types_after, sorted and with repeats. A group is one column of one table,
    so a wide table spreads over its columns.
    """
    keys = ("table_key", "column_key")
    nothing = F.lit(None).cast("string")
    both = before.select(*keys, F.col("type_key").alias("b"), nothing.alias("a")).union(
        after.select(*keys, nothing, "type_key")
    )
    types = both.groupBy(*keys).agg(
        F.sort_array(F.collect_list("b")).alias("types_before"), F.sort_array(F.collect_list("a")).alias("types_after")
    )
    change = (
        F.when(F.size("types_before") == 0, "ADDED")
        .when(F.size("types_after") == 0, "DROPPED")
        .when(F.array_distinct("types_before") != F.array_distinct("types_after"), "RETYPED")
        .otherwise("REPEATED")
    )
    changed = types.where(F.col("types_before") != F.col("types_after"))
    return changed.select(*keys, change.alias("change"), "types_before", "types_after")


def drift_progress(before: cmp.Inputs, after: cmp.Inputs) -> DataFrame:
    """Tables whose comparison outcome differs between two scans of the registry."""
    earlier = before.status().select("table_key", F.col("status").alias("status_before"))
    now = after.status().select("table_key", F.col("status").alias("status_now"))
    both = earlier.join(now, "table_key", "full")
    return both.where(~F.col("status_before").eqNullSafe(F.col("status_now")))


def changed_failures(before: cmp.Inputs, after: cmp.Inputs) -> DataFrame:
    """Failing tables of a later scan whose snapshots the earlier scan didn't give, numbered anew.

    A drifted table's snapshot lists the same catalog columns in both scans, so
    it is unchanged if its first item has the same id and placeholders. Column
    lists are built for tables alone that are missing in both scans.
    """
    keys, missing = ["table_key", "reason"], F.col("reason") == cmp.MISSING_REASON
    earlier, now = before.failing(), after.failing()
    same_id = F.col("first.table_id").eqNullSafe(F.col("was.table_id"))
    both = now.join(earlier.select(*keys, F.col("first").alias("was"), F.col("n_columns").alias("n_before")), keys)
    both = both.where(same_id & (F.col("n_columns") == F.col("n_before")))
    fields = F.lit(True)
    for p in PLACEHOLDERS:
        fields = fields & F.col(f"first.{p}").eqNullSafe(F.col(f"was.{p}"))
    drifted = both.where(~missing & (fields | (F.col("n_columns") == 0))).select("table_key")
    listed = both.where(missing).select("table_key")
    one, other = (
        scan.snapshots(failing=failing.join(listed, "table_key", "left_semi")).select(F.col("table_name").alias("table_key"), F.col("columns").alias(name))
        for scan, failing, name in ((before, earlier, "old"), (after, now, "new"))
    )
    echoed = one.join(other, "table_key").where(F.col("old").eqNullSafe(F.col("new"))).select("table_key")
    changed = now.join(drifted.union(echoed), "table_key", "left_anti").drop("snapshot_no")
    return number_rows(changed, ["first_page_no", "first_item_pos"], page_bucket("first_page_no"), out="snapshot_no", materialize=True)


def column_renames(inputs: cmp.Inputs) -> DataFrame:
    """Pairs of a lost and a new column of a drifted table that only fit each other.

    Lost columns are only in the registry, new ones only in the catalog, and
    they fit when their types are equal, repeats counted.
    """
    drifted = inputs.status().where(F.col("status") == cmp.DRIFT).select("table_key")
    pairs = inputs.pair_counts().where("column_key is not null").join(drifted, "table_key", "left_semi")
    columns = pairs.groupBy("table_key", "column_key").agg(
        F.sum("n_registry").alias("r"),
        F.sum("n_catalog").alias("c"),
        F.sort_array(F.collect_list(F.struct("type_key", (F.col("n_registry") + F.col("n_catalog")).alias("n")))).alias("types"),
    )
    lost, new = (F.when(F.col(absent) == 0, F.col("column_key")) for absent in ("c", "r"))
    fits = columns.where("r = 0 or c = 0").groupBy("table_key", "types").agg(
        F.count(lost).alias("n_lost"), F.count(new).alias("n_new"), F.max(lost).alias("registry_column"), F.max(new).alias("catalog_column")
    )
    return fits.where("n_lost = 1 and n_new = 1").select("table_key", "registry_column", "catalog_column")
