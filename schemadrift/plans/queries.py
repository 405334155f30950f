"""Named queries over a data folder holding the registry and catalog tables.

Each function takes (spark, data_dir) and returns a DataFrame. Comparisons
find the failing tables, and jobs run, before it is returned. The folder holds ``registry_pages``, ``catalog_columns``, ``table_requests``
and ``deliveries`` as Parquet. The compared catalog database defaults to
``edw_core`` and the batch size to 500, the job's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemadrift.functions.keys import DECIMAL_ANY_PRECISION, TYPE_RULES, column_key, table_key, type_key
from schemadrift.operators import catalog_stats as cs
from schemadrift.operators import column_moves as mv
from schemadrift.operators import compare as cmp
from schemadrift.operators import history as hist
from schemadrift.operators import inventory as inv
from schemadrift.operators import registry_tables as rt
from schemadrift.operators import shared_columns as sc
from schemadrift.operators import type_drift as td
from schemadrift.plans import tables
from schemadrift.session import new_run_dir
from schemadrift.sources import publish as pub
from schemadrift.streaming import registry_stream as rs
from schemadrift.streaming import stalled_deliveries as sd
from schemadrift.sources import catalog as cat
from schemadrift.sources import pages as pg
from schemadrift.sources import registry as reg
from schemadrift.sources import scan_history

DEFAULT_DB = "edw_core"
SNAPSHOT_FIELDS = cmp.SNAPSHOT_OUTPUT


def _items(spark: SparkSession, data_dir: str, type_rules=TYPE_RULES) -> DataFrame:
    return rt.with_keys(reg.registry_decode(tables.pages(spark, data_dir)), type_rules)


def _inputs(spark: SparkSession, data_dir: str, db: str = DEFAULT_DB, type_rules=TYPE_RULES) -> cmp.Inputs:
    return cmp.Inputs.from_tables(tables.pages(spark, data_dir), tables.catalog(spark, data_dir), db, type_rules)


# ---- normalization -------------------------------------------------------


def table_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    names = (
        reg.registry_decode(tables.pages(spark, data_dir))
        .select("table_name")
        .unionByName(tables.catalog(spark, data_dir).select("table_name"))
        .distinct()
    )
    return names.select("table_name", table_key("table_name").alias("table_key"))


def column_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    names = (
        reg.registry_decode(tables.pages(spark, data_dir))
        .select("column_name")
        .unionByName(tables.catalog(spark, data_dir).select("column_name").where(F.col("column_name").isNotNull()))
        .distinct()
    )
    return names.select("column_name", column_key("column_name").alias("column_key"))


def type_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    types = (
        reg.registry_decode(tables.pages(spark, data_dir))
        .select("column_type")
        .unionByName(tables.catalog(spark, data_dir).select("column_type").where(F.col("column_type").isNotNull()))
        .distinct()
    )
    return types.select("column_type", type_key("column_type").alias("type_key"))


def type_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.type_audit(_items(spark, data_dir))


# ---- registry ------------------------------------------------------------


def registry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_decode(tables.pages(spark, data_dir))


def registry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_validate(tables.pages(spark, data_dir))


def registry_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_check(tables.pages(spark, data_dir))


def registry_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_chain(tables.pages(spark, data_dir))


def registry_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.normalized(reg.registry_decode(tables.pages(spark, data_dir)))


def registry_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.by_table(_items(spark, data_dir))


def registry_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.signature(_items(spark, data_dir))


def table_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.template(_items(spark, data_dir))


def table_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.worklist(_items(spark, data_dir))


def registry_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.duplicate_columns(_items(spark, data_dir))


def registry_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.name_conflicts(_items(spark, data_dir))


def registry_placeholder_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.placeholder_conflicts(_items(spark, data_dir))


def late_registry_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.late_items(_items(spark, data_dir))


# ---- catalog -------------------------------------------------------------


def catalog_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.normalized(tables.catalog(spark, data_dir))


def catalog_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.duplicate_rows(tables.read(spark, data_dir, "catalog_columns"))


def catalog_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.partition_columns(tables.catalog(spark, data_dir, ["is_partition"]))


def catalog_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.table_columns(tables.catalog(spark, data_dir), DEFAULT_DB, " CUST_FEATURE_WIDE ")


def _db_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.database_rows(tables.catalog(spark, data_dir), DEFAULT_DB)


def _registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.registry_table_keys(_items(spark, data_dir))


def catalog_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.in_scope(_db_rows(spark, data_dir), _registry_keys(spark, data_dir))


def catalog_database_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.database_columns(_db_rows(spark, data_dir), _registry_keys(spark, data_dir))


def catalog_unregistered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.unregistered(_db_rows(spark, data_dir), _registry_keys(spark, data_dir))


def catalog_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.signature(_db_rows(spark, data_dir))


def approx_distinct_columns_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.approx_distinct_columns(tables.catalog(spark, data_dir))


def approx_table_width_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.approx_width_quantiles(tables.catalog(spark, data_dir))


def database_pair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.database_pair_drift(tables.catalog(spark, data_dir), "edw_stage", DEFAULT_DB)


def catalog_column_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose type differs between catalog databases, over all databases."""
    return cs.column_type_conflicts(tables.catalog(spark, data_dir))


def catalog_column_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that occur together in every table that holds one of them, over all databases."""
    return sc.column_blocks(tables.catalog(spark, data_dir))


def table_join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest chain of joins from the first table by name to each other table."""
    rows = _db_rows(spark, data_dir)
    return sc.join_paths(rows, rows.where("column_key is not null").agg(F.min("table_key")).first()[0])


def registry_table_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.table_locations(_items(spark, data_dir), tables.catalog(spark, data_dir))


# ---- comparison ----------------------------------------------------------


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshots().select(*SNAPSHOT_FIELDS)


def reconcile_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshots(ordered=True).select(*SNAPSHOT_FIELDS)


def reconcile_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = TYPE_RULES + DECIMAL_ANY_PRECISION
    return _inputs(spark, data_dir, type_rules=rules).snapshots().select(*SNAPSHOT_FIELDS)


def reconcile_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.reconcile_by_database(tables.pages(spark, data_dir), tables.catalog(spark, data_dir))


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.table_status(_inputs(spark, data_dir))


def tables_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.tables_missing(_inputs(spark, data_dir))


def tables_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.tables_drifted(_inputs(spark, data_dir))


def snapshot_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshots(reason=cmp.MISSING_REASON).select(*SNAPSHOT_FIELDS)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshots(reason=cmp.DRIFT_REASON).select(*SNAPSHOT_FIELDS)


def snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).snapshot_columns()


def drift_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.drift_column_diff(_inputs(spark, data_dir))


def drift_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.drift_column_changes(_inputs(spark, data_dir))


def type_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.type_pair_counts(_inputs(spark, data_dir))


def nested_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where inside a struct, array or map column the registry's type and the catalog's differ."""
    return td.nested_type_drift(_inputs(spark, data_dir))


def number_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the catalog's type of a number column can hold every value that the registry's allows."""
    return td.number_type_fit(_inputs(spark, data_dir))


def type_rule_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type rules in the order that ends the drift of most tables soonest."""
    return td.type_rule_plan(_inputs(spark, data_dir))


def column_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest columns to move in tables that differ from the registry in column order alone."""
    return mv.column_moves(_inputs(spark, data_dir))


# ---- two scans of the registry ------------------------------------------


def _earlier_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.latest_scan(tables.read(spark, data_dir, "registry_scans", ("scan_no", *tables.PAGE_COLUMNS)))


def registry_items_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry columns added, dropped or retyped since the scan before."""
    before = rt.with_keys(reg.registry_decode(_earlier_pages(spark, data_dir)), TYPE_RULES)
    return hist.items_history(before, _items(spark, data_dir))


def registry_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which types each registry column had, from which stored scan to which."""
    scans = tables.read(spark, data_dir, "registry_scans", ("scan_no", *tables.PAGE_COLUMNS))
    folder = new_run_dir(spark, "registry-history")
    return scan_history.history(spark, folder)


def drift_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that came into line with the catalog, or fell out of it, since the scan before."""
    earlier = cmp.Inputs.from_tables(_earlier_pages(spark, data_dir), tables.catalog(spark, data_dir), DEFAULT_DB)
    return hist.drift_progress(earlier, _inputs(spark, data_dir))


def drift_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of drifted tables that were probably renamed."""
    return hist.column_renames(_inputs(spark, data_dir))


# ---- wire ----------------------------------------------------------------


# ---- inventory -----------------------------------------------------------


def qualified_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.qualified_name_split(tables.requests(spark, data_dir))


def qualified_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.qualified_keys(tables.requests(spark, data_dir))


def tables_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.tables_by_database(tables.requests(spark, data_dir))


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.catalog_inventory(tables.requests(spark, data_dir), tables.catalog(spark, data_dir))


def catalog_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.column_counts(tables.requests(spark, data_dir), tables.catalog(spark, data_dir))


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.request_rejects(tables.requests(spark, data_dir), tables.catalog(spark, data_dir))


# ---- deliveries ----------------------------------------------------------


# ---- streams -------------------------------------------------------------


def _pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A brace pattern names the one table file while letting the file
    # stream treat its folder as the base path.
    return rs.read_pages_stream(spark, f"{data_dir.rstrip('/')}/{{registry_pages.parquet}}")


def registry_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the pages as a stream to completion; return the decoded items."""
    run = new_run_dir(spark, "decode-stream")
    rs.start_decode_stream(_pages_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return rs.decoded_items(spark, f"{run}/out")


def reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pages as a stream to completion; return the current snapshots."""
    run = new_run_dir(spark, "reconcile-stream")
    query = rs.start_reconcile_stream(
        _pages_stream(spark, data_dir), tables.catalog(spark, data_dir), DEFAULT_DB, f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return rs.current_snapshots(spark, f"{run}/out")


def stalled_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery log as a stream to completion; return the batches not accepted within a minute."""
    run = new_run_dir(spark, "stalled-stream")
    log = sd.read_deliveries_stream(spark, f"{data_dir.rstrip('/')}/{{deliveries.parquet}}")
    sd.start_stalled_stream(log, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return sd.stalled_batches(spark, f"{run}/out")
