"""Per-table views of the registry items.

Registry items carry their position (page_no, item_pos); "first item" and
"registry order" always mean the smallest position. All per-table results
are hash aggregations keyed by table_key with map-side partial aggregation,
so a very wide table contributes one partial row per task, not its items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import TYPE_RULES, column_key, table_key, type_key, type_rule
from schemadrift.operators.ordering import number_rows
from schemadrift.sources.registry import PLACEHOLDERS

ITEM_FIELDS = ("table_id", "table_name", "column_name", "column_type", *PLACEHOLDERS)
TEMPLATE_FIELDS = ("table_id", *PLACEHOLDERS)


def with_keys(items: DataFrame, type_rules=TYPE_RULES) -> DataFrame:
    """Attach table_key, column_key and type_key to decoded registry items."""
    return items.withColumns(
        {
            "table_key": table_key("table_name"),
            "column_key": column_key("column_name"),
            "type_key": type_key("column_type", type_rules),
        }
    )


def normalized(items: DataFrame) -> DataFrame:
    return with_keys(items).select("page_no", "item_pos", "table_key", "column_key", "type_key")


def first_items(keyed: DataFrame) -> DataFrame:
    """One row per table_key with its earliest item and item count.

    Columns: table_key, first (struct of page_no, item_pos and the raw
    fields of that item), n_items.
    """
    first = F.min(F.struct("page_no", "item_pos", *ITEM_FIELDS)).alias("first")
    return keyed.groupBy("table_key").agg(first, F.count(F.lit(1)).alias("n_items"))


def by_table(keyed: DataFrame) -> DataFrame:
    """Items grouped by table_key in registry order (one array per table)."""
    item = F.struct(*ITEM_FIELDS)
    agg = keyed.groupBy("table_key").agg(
        F.sort_array(F.collect_list(F.struct("page_no", "item_pos", item.alias("item")))).alias("_items"),
        F.count(F.lit(1)).alias("n_items"),
    )
    return agg.select(
        "table_key",
        F.col("_items")[0]["page_no"].alias("first_page_no"),
        F.col("_items")[0]["item_pos"].alias("first_item_pos"),
        "n_items",
        F.transform("_items", lambda x: x["item"]).alias("items"),
    )


def template(keyed: DataFrame) -> DataFrame:
    """table_id and placeholders of each table's first item, nulls kept."""
    f = first_items(keyed)
    return f.select("table_key", *[F.col("first")[c].alias(c) for c in TEMPLATE_FIELDS])


def worklist(keyed: DataFrame) -> DataFrame:
    """Each table under the raw spelling of its first item."""
    f = first_items(keyed)
    return f.select(
        "table_key",
        F.col("first")["table_name"].alias("lookup_name"),
        F.col("first")["page_no"].alias("first_page_no"),
        F.col("first")["item_pos"].alias("first_item_pos"),
    )


def signature(keyed: DataFrame) -> DataFrame:
    """Order-insensitive signature: sorted (column_key, type_key) pairs, repeats kept."""
    pair = F.struct("column_key", "type_key")
    return keyed.groupBy("table_key").agg(F.sort_array(F.collect_list(pair)).alias("signature"))


def duplicate_columns(keyed: DataFrame) -> DataFrame:
    """(table_key, column_key) pairs listed by more than one item."""
    return (
        keyed.groupBy("table_key", "column_key")
        .agg(F.count(F.lit(1)).alias("n_items"), F.count_distinct("type_key").alias("n_types"))
        .where(F.col("n_items") > 1)
    )


def name_conflicts(keyed: DataFrame) -> DataFrame:
    """Tables whose items disagree on table_id or raw spelling.

    Distinct values are reduced per (table_key, value) first, so a wide
    table sends one row per distinct id or spelling, not per item.
    """
    ids = keyed.where(F.col("table_id").isNotNull()).select("table_key", F.col("table_id")).distinct()
    names = keyed.select("table_key", "table_name").distinct()
    ids_agg = ids.groupBy("table_key").agg(F.sort_array(F.collect_list("table_id")).alias("ids"))
    names_agg = names.groupBy("table_key").agg(F.sort_array(F.collect_list("table_name")).alias("spellings"))
    out = names_agg.join(ids_agg, "table_key", "left").select(
        "table_key",
        F.coalesce(F.col("ids"), F.array().cast("array<bigint>")).alias("ids"),
        "spellings",
    )
    return out.where((F.size("ids") > 1) | (F.size("spellings") > 1))


def placeholder_conflicts(keyed: DataFrame) -> DataFrame:
    """Tables whose items hold more than one value (null counts) in a placeholder."""
    # More than one value: the smallest and largest differ, or some but not
    # all are null. Unlike distinct counts, this adds no rows per placeholder.
    several = [
        F.coalesce(F.min(p) != F.max(p), F.lit(False)) | F.count(p).between(1, F.count(F.lit(1)) - 1)
        for p in PLACEHOLDERS
    ]
    agg = keyed.groupBy("table_key").agg(
        F.count(F.lit(1)).alias("n_items"), *[s.alias(p) for p, s in zip(PLACEHOLDERS, several)]
    )
    fields = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in PLACEHOLDERS]))
    return agg.select("table_key", "n_items", fields.alias("fields")).where(F.size("fields") > 0)


def late_items(keyed: DataFrame) -> DataFrame:
    """Items separated from their table's first item by items of other tables.

    gap(x) = (items strictly between the table's first item and x) minus
    (items of the same table strictly between them) =
    (rank(x) - rank(first) - 1) - (rank of x within its table - 1),
    where rank is the global registry position. Both ranks are computed
    with bucketed numbering, never a single-task window. The narrow
    (position, table) projection is checkpointed first: the two numberings
    and the join with each table's first rank all read it, and none of them
    decodes the pages again.
    """
    ranked = number_rows(
        keyed.select("page_no", "item_pos", "table_key"),
        ["page_no", "item_pos"],
        F.floor(F.col("page_no") / F.lit(64)),
        out="g",
        materialize=True,
    )
    within = number_rows(
        ranked,
        ["page_no", "item_pos"],
        F.col("page_no"),
        out="t",
        partition=["table_key"],
    )
    firsts = within.where(F.col("t") == 0).select("table_key", F.col("g").alias("g0"))
    gaps = within.join(firsts, "table_key").withColumn(
        "gap", F.col("g") - F.col("g0") - F.col("t")
    )
    return gaps.where(F.col("gap") > 0).select("page_no", "item_pos", "table_key", "gap")


def type_audit(keyed_items: DataFrame, rules=TYPE_RULES) -> DataFrame:
    """How each raw registry type text normalizes, and which rule mapped it."""
    return keyed_items.groupBy("column_type").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("table_key").alias("n_tables")
    ).select(
        "column_type",
        type_key("column_type", rules).alias("type_key"),
        type_rule("column_type", rules).alias("rule"),
        "n_items",
        "n_tables",
    )
