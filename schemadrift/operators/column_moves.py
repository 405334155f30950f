"""The fewest columns to move where tables differ in column order alone.

What needn't move is a longest common subsequence of the two orders. Columns
that follow each other on both sides stay or move together, so they are first
merged into runs, in parallel. Only a table's runs meet in one task: about
three for each moved column, and one more for every few thousand columns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemadrift.operators import compare as cmp
from schemadrift.session import ensure_checkpoint_dir, ship_package

#: Columns within which runs are found.
STRETCH = 4096


class BestBefore:
    """The heaviest chain that ends before a position; chains are added at positions."""

    def __init__(self, size: int):
        self.best: list[tuple[int, int]] = [(0, -1)] * (size + 1)

    def add(self, at: int, chain: tuple[int, int]) -> None:
        at += 1
        while at < len(self.best):
            self.best[at] = max(self.best[at], chain)
            at += at & -at

    def before(self, at: int) -> tuple[int, int]:
        found = (0, -1)
        while at:
            found = max(found, self.best[at])
            at -= at & -at
        return found


def heaviest_chain(runs: list[tuple[int, list[int], int]]) -> set[int]:
    """Indexes of the runs in a heaviest common subsequence.

    A run is its place on one side, its possible places on the other and its
    weight. Runs come in the order of the first side.
    """
    places = sorted({p for _, others, _ in runs for p in others})
    chains, links = BestBefore(len(places)), []
    for i, (_, others, weight) in enumerate(runs):
        # From the last place on, so that a run never follows itself.
        for place in sorted(others, reverse=True):
            at = bisect_left(places, place)
            total, link = chains.before(at)
            links.append((i, link))
            chains.add(at, (total + weight, len(links) - 1))
    kept, (_, link) = set(), chains.before(len(places))
    while link >= 0:
        i, link = links[link]
        kept.add(i)
    return kept


def _moved_runs(table: pd.DataFrame) -> pd.DataFrame:
    table = table.sort_values("place")
    kept = heaviest_chain(list(zip(table["place"], table["others"], table["n"])))
    return table.loc[[i not in kept for i in range(len(table))], ["table_key", "place", "n"]]


def _runs(columns: DataFrame) -> DataFrame:
    """Places of the catalog's columns, those that follow each other on both sides as one run."""
    once = columns.where(F.size("places") == 1).select("table_key", F.col("places")[0].alias("place"), (F.col("others")[0] - F.col("places")[0]).alias("shift"))
    stretch = F.floor(F.col("place") / STRETCH).alias("stretch")
    order = Window.partitionBy("table_key", "shift", stretch).orderBy("place")
    runs = once.withColumns({"stretch": stretch, "run": F.col("place") - F.row_number().over(order)}).groupBy("table_key", "shift", "stretch", "run").agg(
        F.min("place").alias("place"), F.count("*").alias("n")
    )
    runs = runs.select("table_key", "place", F.array(F.col("place") + F.col("shift")).alias("others"), "n")
    repeated = columns.where(F.size("places") > 1).select("table_key", F.explode("places").alias("place"), "others", F.lit(1).cast("bigint").alias("n"))
    return runs.union(repeated)


def column_moves(inputs: cmp.Inputs) -> DataFrame:
    """For tables with equal columns in another order, the fewest catalog columns to move.

    Returns table_key, n_columns, n_moves and moved: the moved columns' keys in
    catalog order. Columns are equal if their keys and types are; one listed
    several times may match any of its places, which costs the product of both
    sides' listings.
    """
    ensure_checkpoint_dir(inputs.items.sparkSession)
    ship_package(inputs.items.sparkSession)
    # Both sides are numbered for these tables only, so their names are stored first.
    registry, catalog = inputs.sequences(inputs.status().where(F.col("status") == cmp.MATCH).select("table_key").checkpoint())
    both = registry.select("*", F.lit(False).alias("listed")).union(catalog.select("*", F.lit(True))).checkpoint()
    places = lambda listed: F.sort_array(F.collect_list(F.when(F.col("listed") == listed, F.col("pos"))))
    columns = both.groupBy("table_key", "column_key", "type_key").agg(places(True).alias("places"), places(False).alias("others"))
    differ = columns.where("places != others").select("table_key").distinct()
    moved = _runs(columns.join(differ, "table_key", "left_semi")).groupBy("table_key").applyInPandas(_moved_runs, "table_key string, place bigint, n bigint")
    moved = moved.select("table_key", F.explode(F.sequence("place", F.col("place") + F.col("n") - 1)).alias("pos"))
    names = both.where("listed").join(moved, ["table_key", "pos"]).groupBy("table_key").agg(F.sort_array(F.collect_list(F.struct("pos", "column_key"))).alias("moved"))
    sizes = both.where("listed").groupBy("table_key").agg(F.count("*").alias("n_columns"))
    return names.join(sizes, "table_key").select("table_key", "n_columns", F.size("moved").cast("bigint").alias("n_moves"), F.col("moved")["column_key"].alias("moved"))
