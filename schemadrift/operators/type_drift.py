"""What lies behind differing column types, and the rules that would end it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.functions.keys import type_text
from schemadrift.functions.nested_types import type_differences
from schemadrift.functions.number_types import NUMBER_TYPE, number_type_fits
from schemadrift.operators import compare as cmp
from schemadrift.session import ensure_checkpoint_dir, ship_package

NESTED = "^(STRUCT|ARRAY|MAP)<"


def differing_types(inputs: cmp.Inputs) -> DataFrame:
    """Each column's pairs of a registry and a catalog type that differ, once; null types left out.

    Both sides are reduced to distinct types before they meet.
    """
    keys = ["table_key", "column_key"]
    side = lambda rows, name: rows.where(F.col("column_type").isNotNull()).select(*keys, F.col("type_key").alias(name)).distinct()
    pairs = side(inputs.items, "registry_type").join(side(inputs.catalog.where("ordinal is not null"), "catalog_type"), keys)
    return pairs.where("registry_type != catalog_type")


def nested_type_drift(inputs: cmp.Inputs) -> DataFrame:
    """The innermost differences between the nested types of the registry and the catalog.

    Only differing pairs with a nested type reach the parser.
    """
    ship_package(inputs.items.sparkSession)
    pairs = differing_types(inputs).where(F.col("registry_type").rlike(NESTED) | F.col("catalog_type").rlike(NESTED))
    found = pairs.select("table_key", "column_key", F.explode(type_differences("registry_type", "catalog_type")).alias("d"))
    return found.select("table_key", "column_key", "d.path", F.col("d.left").alias("registry_type"), F.col("d.right").alias("catalog_type")).distinct()


def number_type_fit(inputs: cmp.Inputs) -> DataFrame:
    """For each number column whose types differ, whether the catalog's type holds all the registry's values."""
    ship_package(inputs.items.sparkSession)
    keys = ["table_key", "column_key"]
    side = lambda rows, text, key: rows.where(F.col("column_type").isNotNull()).select(*keys, type_text("column_type").alias(text), F.col("type_key").alias(key)).distinct()
    registry = side(inputs.items, "registry_type", "r").where(F.col("registry_type").rlike(NUMBER_TYPE))
    pairs = registry.join(side(inputs.catalog.where("ordinal is not null"), "catalog_type", "c"), keys).where("r != c")
    return pairs.select(*keys, "registry_type", "catalog_type", number_type_fits("registry_type", "catalog_type").alias("fits"))


def _family(type_key: str):
    """A type without its size, precision or inner types."""
    return F.regexp_extract(type_key, r"^[^(<]*", 0)


def type_only_drift(inputs: cmp.Inputs) -> DataFrame:
    """Tables that differ in types alone, with their distinct pairs of type families.

    Both sides list the same columns, each once, and none of the differing
    types is empty. Returns table_key and families, sorted.
    """
    per_column = inputs.pair_counts().groupBy("table_key", "column_key").agg(
        F.sum("n_registry").alias("r"),
        F.sum("n_catalog").alias("c"),
        F.max(F.when(F.col("n_registry") > 0, F.col("type_key"))).alias("registry_type"),
        F.max(F.when(F.col("n_catalog") > 0, F.col("type_key"))).alias("catalog_type"),
    )
    differs = F.col("registry_type") != F.col("catalog_type")
    usable = F.col("column_key").isNotNull() & (F.col("r") == 1) & (F.col("c") == 1)
    usable = usable & (~differs | (F.least("registry_type", "catalog_type") != ""))
    pair = F.struct(_family("registry_type").alias("registry_family"), _family("catalog_type").alias("catalog_family"))
    tables = per_column.groupBy("table_key").agg(
        F.bool_and(F.coalesce(usable, F.lit(False))).alias("usable"), F.sort_array(F.collect_set(F.when(differs, pair))).alias("families")
    )
    return tables.where(F.col("usable") & (F.size("families") > 0)).select("table_key", "families")


def type_rule_plan(inputs: cmp.Inputs) -> DataFrame:
    """Pairs of type families to accept, each time the one that ends the drift of most tables.

    Tables with equal differences count as one row from the start, so a step
    aggregates kinds of drift and not tables. Each step reads the stored kinds
    and sends one row to the driver; there is one for each suggested rule.
    """
    spark = inputs.items.sparkSession
    ensure_checkpoint_dir(spark)
    kinds = type_only_drift(inputs).groupBy("families").agg(F.count("*").alias("n")).checkpoint()
    pair = kinds.schema["families"].dataType.elementType
    left, accepted, plan = kinds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], [], []
    while left:
        known = F.array(*[F.struct(F.lit(r).alias("registry_family"), F.lit(c).alias("catalog_family")) for r, c in accepted]).cast(f"array<{pair.simpleString()}>")
        open_ = kinds.select(F.array_except("families", known).alias("families"), "n")
        ended = open_.where(F.size("families") == 1).select(F.inline("families"), "n").groupBy("registry_family", "catalog_family").agg(F.sum("n").alias("n"))
        best = ended.orderBy(F.desc("n"), "registry_family", "catalog_family").first()
        if best is None:
            break
        accepted.append(best[:2])
        left -= best.n
        plan.append((len(plan) + 1, *best, left))
    return spark.createDataFrame(plan, "rule_no bigint, registry_family string, catalog_family string, n_ended bigint, n_left bigint")
