"""Near-duplicate embeddings by binary codes with error bounds.

Vectors are dealt to cells around sampled centres, and neighbouring cells
form regions. Each vector is stored in the region of its nearest centre and
looks for partners in every region that can hold one. There, the signs of its
randomly rotated components are its code, and a stored factor corrects the
code's shrinkage, which makes the estimate ``<code, y> / factor`` of an inner
product unbiased. Only pairs whose estimate plus error bound reaches the
threshold are recomputed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import int64s, join_in_places, map_batches, materialize, places, ship_package
from schemadrift.llm.components import connected_components

SEED = 7
#: Bytes of the vectors on one side of a group of work, and pairs compared at once.
BLOCK_BYTES = 8 << 20
PAIRS = 1 << 22


@cache
def rotation(dim: int) -> np.ndarray:
    """A random orthogonal matrix, the same everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and each code's inner product with its vector."""
    rotated = units @ rotation(units.shape[1]).T
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(units.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Unbiased estimates of every inner product of coded vectors (rows) with unit vectors (columns)."""
    dim = units.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    return (signs @ (units @ rotation(dim).T).astype(np.float32).T) / (factors[:, None] * np.sqrt(dim)).astype(np.float32)


def error_bounds(factors: np.ndarray, dim: int, threshold: float, confidence: float) -> np.ndarray:
    """Bounds, in standard deviations ``confidence``, on the estimates of pairs at the threshold.

    The error comes from the part of the other vector that is orthogonal to
    the coded one, whose length at inner product t is sqrt(1 - t^2).
    """
    spread = np.sqrt(np.maximum(1 / factors**2 - 1, 0) / max(dim - 1, 1))
    return confidence * spread * np.sqrt(1 - threshold**2) + 1e-5


def close_pairs(stored, units, codes, factors, asking, asking_units, once, threshold, confidence):
    """Index pairs (stored, asking) of different ids with inner product at or above the threshold.

    Where ``once`` is set, the asking row is stored here too, and its pairs
    are taken where it has the larger id.
    """
    likely = estimates(codes, factors, asking_units) >= (threshold - error_bounds(factors, units.shape[1], threshold, confidence))[:, None]
    i, j = np.nonzero(likely)
    other = np.where(once[j], stored[i] < asking[j], stored[i] != asking[j])
    i, j = i[other], j[other]
    exact = np.concatenate([np.einsum("ij,ij->i", units[i[s : s + 65536]], asking_units[j[s : s + 65536]]) for s in range(0, len(i), 65536)] or [[]])
    return i[exact >= threshold], j[exact >= threshold]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each id to the smallest id reachable over the given links."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(ids))
    while True:
        least, new = np.minimum(label[x], label[y]), label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(ids))
            return ids[moved], ids[label[moved]]
        label = new


def _units(column) -> np.ndarray:
    values = np.frombuffer(b"".join(column.to_pylist()), "<f8")
    return values.reshape(len(column), -1)


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        values, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
        out = []
        for part in np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []:
            scaled = part / np.abs(part).max()  # the sum of squares then can't overflow
            out.append((scaled / np.sqrt(scaled @ scaled)).astype("<f8").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "unit"])


def regions_of(centres: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The centres ordered by region, and where each region starts: neighbours of one of the first ``wanted``."""
    region = (centres @ centres[:wanted].T).argmax(axis=1)
    order = np.argsort(region, kind="stable")
    return centres[order], np.flatnonzero(np.diff(region[order], prepend=-1))


def reachable(units: np.ndarray, centres: np.ndarray, starts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own region, and a mask of the regions that can hold a partner.

    A partner in another cell lies beyond the plane midway between the two
    centres, so the vector is no farther from that plane than from the partner.
    """
    near = units @ centres.T
    cell = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres[cell] @ centres.T, 0))
    reach = np.sqrt(max(2 - 2 * threshold, 0))
    can = near.max(axis=1)[:, None] - near <= reach * apart + 1e-6
    return np.searchsorted(starts, cell, "right") - 1, np.logical_or.reduceat(can, starts, axis=1)


def _into_regions(regions: dict[int, tuple[np.ndarray, np.ndarray]], threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.array([len(x) // 8 for x in batch.column(1).to_pylist()])
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                units = _units(part.column(1))
                codes, factors = encode(units)
                step = max(1, PAIRS // len(regions[dim][0]))
                for s in range(0, len(units), step):
                    home, can = reachable(units[s : s + step], *regions[dim], threshold)
                    # Of two regions, the one with the larger number asks the other.
                    asked = [np.flatnonzero(c[: h + 1]) for h, c in zip(home, can)]
                    rows = part.slice(s, len(home))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), rows.column(1), pa.array([c.tobytes() for c in codes[s : s + step]]), pa.array(factors[s : s + step]), pa.array(home.astype(np.int32)), pa.array(asked, pa.list_(pa.int32()))],
                        ["id", "unit", "code", "factor", "home", "asked"],
                    )

    return run


def _link_group(threshold: float, confidence: float):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        # left: stored in the region; right: looking for partners there.
        none = np.empty(0, np.int64)
        ids, links, a, b = [none], [none], [none], [none]
        if left.num_rows and right.num_rows:
            stored, asking = int64s(left["id"]), int64s(right["id"])
            units, asking_units = _units(left["unit"]), _units(right["unit"])
            codes = np.frombuffer(b"".join(left["code"].to_pylist()), np.uint8).reshape(len(stored), -1)
            factors, once = left["factor"].to_numpy(), int64s(right["home"]) == int64s(right["region"])
            copies, asking_copies = int64s(left["copies"]), int64s(right["copies"])
            of_stored, of_asking = np.zeros(len(stored)), np.zeros(len(asking))
            step = max(1, PAIRS // len(stored))
            for s in range(0, len(asking), step):
                i, j = close_pairs(stored, units, codes, factors, asking[s : s + step], asking_units[s : s + step], once[s : s + step], threshold, confidence)
                of_stored += np.bincount(i, asking_copies[s + j], len(stored))
                of_asking += np.bincount(s + j, copies[i], len(asking))
                x, y = spanning_links(stored[i], asking[s + j])
                a.append(x)
                b.append(y)
            ids += [stored[of_stored > 0], asking[of_asking > 0]]
            links += [of_stored[of_stored > 0].astype(np.int64), of_asking[of_asking > 0].astype(np.int64)]
        x, y = spanning_links(np.concatenate(a), np.concatenate(b))
        each = np.concatenate(ids)
        return pa.table([np.concatenate([each, x]), np.concatenate([each, y]), np.concatenate([*links, np.zeros(len(x), np.int64)])], ["id", "linked", "links"])

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    confidence: float = 5.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block: int = 1 << 14,
    most_centres: int = 1 << 16,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at
    least ``threshold``. ``n_links`` counts the other ids linked directly,
    ``component_id`` is the smallest id reachable (the own id included), and
    ``kept`` marks rows that are their component's smallest. Vectors that are
    null, empty, zero or hold null or non-finite components link with
    nothing, nor do rows without an id, and only vectors of equal length
    meet. Equal vectors are compared once and counted with their copies.

    Cells: one per square root of the number of vectors, ``most_centres`` at
    most, around vectors sampled by hash. A vector asks every region that can
    hold a partner by the distances between centres, so the layout misses no
    pair; where vectors lie in no groups, that is nearly all regions. Large
    regions are cut into blocks of up to ``block`` rows a side, fewer for small
    tables and long vectors, and every pair of blocks is one group of work.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    usable = finite & F.exists(x, lambda v: v != 0) & F.col(id_col).isNotNull()
    given = vectors.select(F.col(id_col).cast("long").alias("id"), x.cast("array<double>").alias("vector"), F.coalesce(usable, F.lit(False)).alias("ok"))
    rows = materialize(map_batches(given.where("ok").select("id", "vector"), _normalised, "id long, unit binary"))
    single = materialize(rows.groupBy("unit").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies"), places("id").alias("places")))

    n = max(single.count(), 1)
    side = min(block, -(-n // 12))  # a small table is work for several tasks too
    sampled = [r.unit for r in single.select("unit").orderBy(F.xxhash64("unit"), "unit").limit(min(most_centres, int(np.ceil(np.sqrt(n))))).collect()]
    regions = {}
    for dim in {r.dim for r in single.select((F.length("unit") / 8).cast("int").alias("dim")).distinct().collect()}:
        of_dim = [np.frombuffer(u, "<f8") for u in sampled if len(u) == 8 * dim]
        regions[dim] = regions_of(np.array(of_dim) if of_dim else np.eye(1, dim), -(-n // side))
    dealt = materialize(
        map_batches(single.select("id", "unit"), _into_regions(regions, threshold), "id long, unit binary, code binary, factor double, home int, asked array<int>")
        .join(single.select("unit", "copies"), "unit")
        .withColumn("dim", F.length("unit"))
    )
    asks = dealt.select("id", "unit", "copies", "home", "dim", F.explode("asked").alias("region"))
    rows_a_side = F.greatest(F.least(F.lit(side), F.floor(F.lit(BLOCK_BYTES) / F.col("dim"))), F.lit(1))
    # At most one row for each centre, so this is safe to broadcast.
    sizes = F.broadcast(
        asks.groupBy("dim", "region")
        .agg(F.count("*").alias("asking"), F.count(F.when(F.col("region") == F.col("home"), 1)).alias("stored"))
        .select("dim", "region", *[F.ceil(F.greatest(F.col(c), F.lit(1)) / rows_a_side).cast("int").alias(f"n_{c}") for c in ("asking", "stored")])
    )
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = dealt.withColumn("region", F.col("home")).join(sizes, ["dim", "region"])
    stored = stored.select("id", "unit", "code", "factor", "copies", "dim", "region", own("n_stored").alias("s"), every("n_asking").alias("t"))
    asks = asks.join(sizes, ["dim", "region"]).select("id", "unit", "copies", "home", "dim", "region", own("n_asking").alias("t"), every("n_stored").alias("s"))
    asks = asks.toDF(*asks.columns)  # both sides come from one table; new column identities keep them apart
    keys = ["dim", "region", "s", "t"]
    ship_package(vectors.sparkSession)
    found = materialize(
        stored.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInArrow(_link_group(threshold, confidence), "id long, linked long, links long")
    )
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_unit = (
        single.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("unit", "places", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = join_in_places(rows, of_unit, ["unit"], "id").select("id", "n_links", "component_id")
    alone = given.where("not ok").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
