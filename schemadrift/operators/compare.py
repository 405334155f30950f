"""Comparison of registry tables with catalog tables.

Plan shape (one catalog database):

* Signatures are compared as multisets without building per-table arrays:
  each side is reduced to counts per (table_key, column_key, type_key), the
  two count tables are full-outer joined on that key, and a table differs
  when any count differs. The join key is nearly unique, so a table with
  tens of thousands of columns spreads over all tasks instead of one.
* Per-table facts (item count, catalog presence, difference flag) are hash
  aggregates keyed by table_key. The first item is found by itself: a struct
  among the counts would turn their aggregation into a sort of all items.
* Decoding the pages costs more than all later steps, and a comparison reads
  the items several times, so they are decoded once and stored by column.
* Snapshot column arrays are built only for failing tables, after the
  status is known (late materialization).
* Snapshot numbers come from bucketed numbering (``ordering.number_rows``).

With ``ordered=True`` a signature is a sequence: registry items in
registry order and catalog columns in ordinal order, compared position by
position; positions are computed per table with bucketed numbering too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemadrift.functions.keys import TYPE_RULES
from schemadrift.operators import registry_tables as rt
from schemadrift.operators.ordering import number_rows, page_bucket
from schemadrift.session import ensure_checkpoint_dir, new_run_dir
from schemadrift.sources import catalog as cat
from schemadrift.sources.registry import PLACEHOLDERS, registry_decode

MISSING_REASON = "TABLE_MISSING_IN_HIVE"
DRIFT_REASON = "SCHEMA_DIFFERENCE"
MISSING, DRIFT, MATCH = "MISSING", "DRIFT", "MATCH"

SNAPSHOT_COLUMN = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("column_type", T.StringType()),
        *[T.StructField(p, T.StringType()) for p in PLACEHOLDERS],
    ]
)
SNAPSHOT_COLUMNS_TYPE = T.ArrayType(SNAPSHOT_COLUMN)
KEY = ["table_key"]


def stored_items(pages: DataFrame, type_rules=TYPE_RULES) -> DataFrame:
    """The pages' items with keys, decoded once into the shared folder."""
    spark = pages.sparkSession
    folder = new_run_dir(spark, "registry-items")
    rt.with_keys(registry_decode(pages), type_rules).write.parquet(folder)
    return spark.read.parquet(folder)


class Inputs:
    """Registry items and catalog rows prepared once for all comparisons.

    ``items``: decoded registry items with keys. ``catalog``: distinct
    catalog rows of the compared database(s) with keys. ``scope`` names the
    columns that separate independent comparisons (``["db_name"]`` when all
    databases are compared at once, empty for one database).
    """

    def __init__(self, items: DataFrame, catalog: DataFrame, scope: Sequence[str] = ()):
        self.items = items
        self.catalog = catalog
        self.scope = list(scope)

    @classmethod
    def from_tables(
        cls,
        pages: DataFrame,
        catalog_columns: DataFrame,
        db: str,
        type_rules=TYPE_RULES,
    ) -> "Inputs":
        items = stored_items(pages, type_rules)
        rows = cat.database_rows(catalog_columns, db, type_rules)
        return cls(items, rows)

    @classmethod
    def all_databases(cls, pages: DataFrame, catalog_columns: DataFrame, type_rules=TYPE_RULES) -> "Inputs":
        items = stored_items(pages, type_rules)
        # Copies are removed as for a single database, before spellings of
        # one database's name are made equal.
        rows = cat.with_keys(
            cat.distinct_rows(catalog_columns).withColumn("db_name", F.lower("db_name")), type_rules
        )
        return cls(items, rows, ["db_name"])

    # ---- building blocks -------------------------------------------------

    def _registry_scoped(self, df: DataFrame) -> DataFrame:
        """Repeat a per-table registry frame once per compared database.

        Every database is compared with the whole registry, so each registry
        table appears once per database in the result. The databases are one
        array, computed by a scalar subquery and exploded next to each table.
        """
        if not self.scope:
            return df
        scopes = self.catalog.agg(F.collect_set(F.struct(*self.scope))).scalar()
        return df.withColumn("_scopes", scopes).withColumn("_scope", F.explode("_scopes")).select(
            *[F.col("_scope")[c].alias(c) for c in self.scope], *[F.col(c) for c in df.columns]
        )

    def _present(self) -> DataFrame:
        return self.catalog.select(*self.scope, *KEY).distinct()

    def _on_present(self, df: DataFrame) -> DataFrame:
        """Registry-side rows placed in every scope whose catalog has the table."""
        if not self.scope:
            return df
        return df.join(self._present(), KEY)

    def pair_counts(self) -> DataFrame:
        """Counts of each (column_key, type_key) per table on both sides."""
        reg = self.items.groupBy(*KEY, "column_key", "type_key").agg(F.count(F.lit(1)).alias("n_registry"))
        reg = self._on_present(reg)
        catalog_pairs = (
            self.catalog.where(F.col("ordinal").isNotNull())
            .groupBy(*self.scope, *KEY, "column_key", "type_key")
            .agg(F.count(F.lit(1)).alias("n_catalog"))
        )
        return reg.join(catalog_pairs, [*self.scope, *KEY, "column_key", "type_key"], "full").select(
            *self.scope,
            *KEY,
            "column_key",
            "type_key",
            F.coalesce("n_registry", F.lit(0)).alias("n_registry"),
            F.coalesce("n_catalog", F.lit(0)).alias("n_catalog"),
        )

    def sequences(self, tables: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The columns of ``tables`` (scope..., table_key) in registry order and in catalog order.

        Both have scope..., table_key, pos, column_key and type_key.
        """
        reg = number_rows(
            self.items.join(tables.select(*KEY).distinct(), KEY, "left_semi").select(*KEY, "page_no", "item_pos", "column_key", "type_key"),
            ["page_no", "item_pos"],
            F.col("page_no"),
            out="pos",
            partition=KEY,
        )
        catalog_cols = number_rows(
            self.catalog.where(F.col("ordinal").isNotNull()).join(tables, [*self.scope, *KEY], "left_semi").select(
                *self.scope, *KEY, "ordinal", "table_name", "column_name", "column_key", "type_key"
            ),
            ["ordinal", "table_name", "column_name"],
            F.floor(F.col("ordinal") / F.lit(1024)),
            out="pos",
            partition=[*self.scope, *KEY],
        )
        reg = reg.drop("page_no", "item_pos").join(tables, KEY) if self.scope else reg
        return tuple(side.select(*self.scope, *KEY, "pos", "column_key", "type_key") for side in (reg, catalog_cols))

    def _differing_sequences(self, tables: DataFrame) -> DataFrame:
        """Those of ``tables`` (scope..., table_key) whose columns are in another order in the catalog."""
        pair = F.struct("column_key", "type_key")
        r, c = (side.select(*self.scope, *KEY, "pos", pair.alias(name)) for side, name in zip(self.sequences(tables), "rc"))
        joined = r.join(c, [*self.scope, *KEY, "pos"], "full")
        return joined.where(~F.col("r").eqNullSafe(F.col("c"))).select(*self.scope, *KEY).distinct()

    def status(self, ordered: bool = False) -> DataFrame:
        """Every registry table (per scope) with its outcome.

        Columns: scope..., table_key, first, n_items, n_catalog_columns,
        status (MISSING, DRIFT or MATCH).

        Both sides are reduced to counts per (table_key, column_key,
        type_key), the two are full-outer joined on that key, and a second
        (partial, map-side) aggregation per table gives the item count,
        catalog presence and column count, and whether any pair count
        differs. A catalog table with no columns contributes one key-less
        row, which marks it present. Each table's first item joins last.
        """
        reg = self.items.groupBy(*KEY, "column_key", "type_key").agg(F.count(F.lit(1)).alias("n_registry"))
        catalog_pairs = self.catalog.groupBy(*self.scope, *KEY, "column_key", "type_key").agg(
            F.count("ordinal").alias("n_catalog")
        )
        pairs = self._on_present(reg).join(catalog_pairs, [*self.scope, *KEY, "column_key", "type_key"], "full")
        n_reg = F.coalesce(F.col("n_registry"), F.lit(0))
        n_cat = F.coalesce(F.col("n_catalog"), F.lit(0))
        per_table = pairs.groupBy(*self.scope, *KEY).agg(
            F.sum(n_reg).alias("n_items"),
            F.max(F.col("n_catalog").isNotNull()).alias("_present"),
            F.sum(n_cat).alias("n_catalog_columns"),
            F.max(n_reg != n_cat).alias("_differs"),
        ).where(F.col("n_items") > 0)
        if self.scope:
            # Registry columns went only to the scopes that hold their table;
            # a table absent from a scope is added once per such scope at
            # table level, so no column list is repeated per database.
            absent = self._registry_scoped(
                self.items.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_items"))
            ).join(self._present(), [*self.scope, *KEY], "left_anti")
            per_table = per_table.unionByName(
                absent.select(
                    *self.scope,
                    *KEY,
                    "n_items",
                    F.lit(False).alias("_present"),
                    F.lit(0).cast("bigint").alias("n_catalog_columns"),
                    F.lit(True).alias("_differs"),
                )
            )
        if ordered:
            # Only tables with equal columns can still differ in their order.
            ensure_checkpoint_dir(per_table.sparkSession)
            per_table = per_table.checkpoint(eager=True)
            equal = per_table.where(F.col("_present") & ~F.col("_differs")).select(*self.scope, *KEY)
            seq = self._differing_sequences(equal).withColumn("_seq_differs", F.lit(True))
            per_table = per_table.join(seq, [*self.scope, *KEY], "left").withColumn(
                "_differs", F.col("_differs") | F.col("_seq_differs").isNotNull()
            )
        status = (
            F.when(~F.col("_present"), F.lit(MISSING))
            .when(F.col("_differs"), F.lit(DRIFT))
            .otherwise(F.lit(MATCH))
        )
        return per_table.join(rt.first_items(self.items).select(*KEY, "first"), KEY).select(
            *self.scope,
            *KEY,
            "first",
            F.col("n_items").cast("bigint").alias("n_items"),
            F.when(F.col("_present"), F.col("n_catalog_columns").cast("bigint")).alias("n_catalog_columns"),
            status.alias("status"),
        )

    # ---- failing tables --------------------------------------------------

    def failing(self, ordered: bool = False, numbered: bool = True, status: DataFrame | None = None) -> DataFrame:
        """Missing or drifted tables, one row each, written to the shared folder.

        A caller that has stored ``self.status()`` passes it on, so that the
        comparison runs once.

        Columns: scope..., table_key, first, reason, n_columns (of the
        snapshot), first_page_no, first_item_pos, and (when ``numbered``)
        snapshot_no.

        The frame is small (one row per failing table) and is read by every
        branch that assembles snapshot columns, so it is checkpointed once:
        the status pipeline runs a single time and later joins start from a
        known, cut lineage.
        """
        st = (self.status(ordered) if status is None else status).where(F.col("status") != MATCH)
        out = st.select(
            *self.scope,
            *KEY,
            "first",
            F.when(F.col("status") == MISSING, F.lit(MISSING_REASON)).otherwise(F.lit(DRIFT_REASON)).alias("reason"),
            F.when(F.col("status") == MISSING, F.col("n_items")).otherwise(F.col("n_catalog_columns")).alias("n_columns"),
            F.col("first")["page_no"].alias("first_page_no"),
            F.col("first")["item_pos"].alias("first_item_pos"),
        )
        if numbered:
            return number_rows(
                out,
                ["first_page_no", "first_item_pos"],
                page_bucket("first_page_no"),
                out="snapshot_no",
                partition=self.scope,
                materialize=True,
            )
        ensure_checkpoint_dir(out.sparkSession)
        return out.checkpoint(eager=True)

    def _missing_items(self, failing: DataFrame) -> DataFrame:
        """Registry items of the tables missing from the catalog, per scope."""
        keys = failing.where(F.col("reason") == MISSING_REASON).select(*self.scope, *KEY)
        return self.items.join(keys, KEY)

    def _drift_columns(self, failing: DataFrame) -> DataFrame:
        """Catalog columns of the drifted tables, per scope."""
        keys = failing.where(F.col("reason") == DRIFT_REASON).select(*self.scope, *KEY)
        return self.catalog.where(F.col("ordinal").isNotNull()).join(keys, [*self.scope, *KEY], "left_semi")

    def _drift_column(self, tmpl: Column, x: Column) -> Column:
        """A catalog column as a snapshot column: the first item's id and placeholders."""
        return F.struct(
            tmpl["table_id"].alias("table_id"),
            F.col("table_key").alias("table_name"),
            x["column_name"].alias("column_name"),
            x["column_type"].alias("column_type"),
            *[tmpl[p].alias(p) for p in PLACEHOLDERS],
        )

    # ---- snapshots -------------------------------------------------------

    def snapshots(
        self, ordered: bool = False, numbered: bool = True, reason: str | None = None, failing: DataFrame | None = None
    ) -> DataFrame:
        """One row per missing or drifted table, in order of first items.

        Columns: scope..., snapshot_no, table_id, table_name, reason,
        columns, first_page_no, first_item_pos.

        Late materialization: the status is computed without any per-table
        arrays, and column arrays are then gathered only for failing tables
        -- registry items for missing tables, catalog columns for drifted
        ones. A table that matches is never assembled into one row, however
        wide it is. With ``reason`` only those snapshots are built, numbered
        among all; with ``failing`` only those of some of its tables.
        """
        failing = self.failing(ordered, numbered) if failing is None else failing
        if reason:
            failing = failing.where(F.col("reason") == reason)
        missing_cols = (
            self._missing_items(failing)
            .groupBy(*self.scope, *KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct("page_no", "item_pos", F.struct(*rt.ITEM_FIELDS).alias("c"))))
                .alias("_m")
            )
        )
        drift_cols = (
            self._drift_columns(failing)
            .groupBy(*self.scope, *KEY)
            .agg(F.sort_array(F.collect_list(F.struct("ordinal", "table_name", "column_name", "column_type"))).alias("_d"))
        )
        joined = failing
        for only, name, gathered in ((MISSING_REASON, "_m", missing_cols), (DRIFT_REASON, "_d", drift_cols)):
            if reason in (None, only):
                joined = joined.join(gathered, [*self.scope, *KEY], "left")
            else:
                joined = joined.withColumn(name, F.lit(None).cast(gathered.schema[name].dataType))
        tmpl = F.col("first")
        missing = F.col("reason") == MISSING_REASON
        columns = (
            F.when(missing, F.transform(F.col("_m"), lambda x: x["c"]))
            .otherwise(F.transform(F.coalesce(F.col("_d"), F.array()), lambda x: self._drift_column(tmpl, x)))
            .cast(SNAPSHOT_COLUMNS_TYPE)
        )
        return joined.select(
            *self.scope,
            *(["snapshot_no"] if numbered else []),
            tmpl["table_id"].alias("table_id"),
            F.col("table_key").alias("table_name"),
            "reason",
            columns.alias("columns"),
            "first_page_no",
            "first_item_pos",
        )

    def snapshot_columns(self, ordered: bool = False) -> DataFrame:
        """The snapshots flattened to one row per column, without building arrays.

        Columns: scope..., snapshot_no, reason, position, and the snapshot
        column's fields. Positions are numbered per table with bucketed
        numbering, so a wide failing table is spread over many tasks. A
        drifted table whose catalog entry has no columns gives one row with
        null position and fields.
        """
        failing = self.failing(ordered)
        head = failing.select(*self.scope, *KEY, "snapshot_no", "reason", "first")
        part = [*self.scope, *KEY]
        missing = number_rows(
            self._missing_items(failing).select(*part, "page_no", "item_pos", *rt.ITEM_FIELDS),
            ["page_no", "item_pos"],
            page_bucket("page_no"),
            out="position",
            partition=part,
        ).join(head, part)
        missing_rows = missing.select(
            *part, "snapshot_no", "reason", "position", *[F.col(f) for f in rt.ITEM_FIELDS]
        )
        drift = number_rows(
            self._drift_columns(failing).select(*part, "ordinal", "table_name", "column_name", "column_type"),
            ["ordinal", "table_name", "column_name"],
            F.floor(F.col("ordinal") / F.lit(1024)),
            out="position",
            partition=part,
        ).join(head, part)
        c = self._drift_column(F.col("first"), F.struct("column_name", "column_type"))
        drift_rows = drift.select(
            *part, "snapshot_no", "reason", "position", *[c[f].alias(f) for f in rt.ITEM_FIELDS]
        )
        empty = head.where(F.col("reason") == DRIFT_REASON).join(drift.select(*part).distinct(), part, "left_anti")
        empty_rows = empty.select(
            *part,
            "snapshot_no",
            "reason",
            F.lit(None).cast("bigint").alias("position"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_COLUMN.fields],
        )
        rows = missing_rows.unionByName(drift_rows).unionByName(empty_rows)
        return rows.select(
            *self.scope,
            "snapshot_no",
            "reason",
            F.col("position").cast("int").alias("position"),
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SNAPSHOT_COLUMN.fields],
        )


SNAPSHOT_OUTPUT = ["snapshot_no", "table_id", "table_name", "reason", "columns"]


def reconcile(
    pages: DataFrame,
    catalog_columns: DataFrame,
    db: str,
    type_rules=TYPE_RULES,
    ordered: bool = False,
) -> DataFrame:
    """Snapshots of every missing or drifted registry table, numbered in order."""
    return Inputs.from_tables(pages, catalog_columns, db, type_rules).snapshots(ordered).select(*SNAPSHOT_OUTPUT)


def reconcile_by_database(pages: DataFrame, catalog_columns: DataFrame, type_rules=TYPE_RULES) -> DataFrame:
    """The reconciliation against every catalog database at once."""
    snaps = Inputs.all_databases(pages, catalog_columns, type_rules).snapshots()
    return snaps.select("db_name", *SNAPSHOT_OUTPUT)


def table_status(inputs: Inputs) -> DataFrame:
    return inputs.status().select(
        *inputs.scope,
        "table_key",
        "status",
        F.col("n_items").alias("n_registry_columns"),
        "n_catalog_columns",
    )


def tables_missing(inputs: Inputs) -> DataFrame:
    return (
        inputs.status()
        .where(F.col("status") == MISSING)
        .select(
            "table_key",
            F.col("first")["page_no"].alias("first_page_no"),
            F.col("first")["item_pos"].alias("first_item_pos"),
        )
    )


def tables_drifted(inputs: Inputs) -> DataFrame:
    return (
        inputs.status()
        .where(F.col("status") == DRIFT)
        .select(
            "table_key",
            F.col("n_items").alias("n_registry_columns"),
            F.coalesce("n_catalog_columns", F.lit(0)).alias("n_catalog_columns"),
        )
    )


def drift_column_diff(inputs: Inputs) -> DataFrame:
    """Pairs whose counts differ, for drifted tables only."""
    drifted = inputs.status().where(F.col("status") == DRIFT).select(*KEY)
    pairs = inputs.pair_counts().where(F.col("n_registry") != F.col("n_catalog"))
    return pairs.join(drifted, KEY, "left_semi").select(
        "table_key", "column_key", "type_key", "n_registry", "n_catalog"
    )


# Kinds of column change in a drifted table, read from the registry's side:
# the column is absent from the catalog, only in the catalog, present on
# both sides with different type sets, or with the same types but a
# different number of occurrences.
COLUMN_CHANGES = ("MISSING_IN_CATALOG", "EXTRA_IN_CATALOG", "TYPE_CHANGED", "COUNT_CHANGED")


def drift_column_changes(inputs: Inputs) -> DataFrame:
    """One row per differing column of each drifted table, with its kind of change.

    Works on the pair counts, already reduced per (table_key, column_key,
    type_key): a second aggregation per (table_key, column_key) sums both
    sides and gathers each side's type keys. A group holds one row per
    distinct type key of the column, so a hot table spreads over its
    columns and no group grows with the number of catalog rows.
    """
    drifted = inputs.status().where(F.col("status") == DRIFT).select(*KEY)
    pairs = inputs.pair_counts().join(drifted, KEY, "left_semi")
    per_column = pairs.groupBy(*KEY, "column_key").agg(
        F.sum("n_registry").cast("bigint").alias("n_registry"),
        F.sum("n_catalog").cast("bigint").alias("n_catalog"),
        F.sort_array(F.collect_set(F.when(F.col("n_registry") > 0, F.col("type_key")))).alias("registry_types"),
        F.sort_array(F.collect_set(F.when(F.col("n_catalog") > 0, F.col("type_key")))).alias("catalog_types"),
        F.max((F.col("n_registry") != F.col("n_catalog")).cast("int")).alias("_differs"),
    )
    missing, extra, retyped, recounted = COLUMN_CHANGES
    change = (
        F.when(F.col("n_catalog") == 0, F.lit(missing))
        .when(F.col("n_registry") == 0, F.lit(extra))
        .when(F.col("registry_types") != F.col("catalog_types"), F.lit(retyped))
        .otherwise(F.lit(recounted))
    )
    return per_column.where(F.col("_differs") == 1).select(
        "table_key",
        "column_key",
        change.alias("change"),
        "registry_types",
        "catalog_types",
        "n_registry",
        "n_catalog",
    )


def type_pair_counts(inputs: Inputs) -> DataFrame:
    """How registry type keys pair with catalog type keys on matching columns.

    Both sides are first reduced to counts per (table_key, column_key,
    type_key); the product of counts gives the number of item/column
    combinations without materializing them.
    """
    reg = inputs.items.groupBy(*KEY, "column_key", F.col("type_key").alias("registry_type")).agg(
        F.count(F.lit(1)).alias("nr")
    )
    catalog_side = (
        inputs.catalog.where(F.col("ordinal").isNotNull())
        .groupBy(*KEY, "column_key", F.col("type_key").alias("catalog_type"))
        .agg(F.count(F.lit(1)).alias("nc"))
    )
    joined = reg.join(catalog_side, [*KEY, "column_key"])
    return joined.groupBy("registry_type", "catalog_type").agg(
        F.sum(F.col("nr") * F.col("nc")).cast("bigint").alias("n_pairs"),
        F.count_distinct("table_key").alias("n_tables"),
    ).withColumn("same", F.col("registry_type") == F.col("catalog_type"))


def strict_missing(inputs: Inputs) -> DataFrame:
    """Registry tables that would stop a strict run: absent from the database."""
    return (
        inputs.status()
        .where(F.col("status") == MISSING)
        .select("table_key", F.col("first")["table_name"].alias("lookup_name"))
    )


def snapshot_columns(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot column with its array position.

    An empty snapshot gives one row with null position and fields.
    """
    exploded = snapshots.select(
        "snapshot_no", "reason", F.posexplode_outer("columns").alias("position", "c")
    )
    return exploded.select(
        "snapshot_no",
        "reason",
        F.col("position").cast("int").alias("position"),
        *[F.col("c")[f.name].alias(f.name) for f in SNAPSHOT_COLUMN.fields],
    )
