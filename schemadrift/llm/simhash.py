"""SimHash fingerprints and near-duplicate groups by covering hash tables.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word
shingles. Two texts are linked when their fingerprints differ in at most
``radius`` bits, and a group is a connected component of links.

Links are found with a covering family of bit masks. Every bit position gets
a vector of ``radius + 1`` random bits; every non-zero vector ``v`` of that
length gives one mask, holding the positions whose vector has an odd inner
product with ``v``. For any ``radius`` positions there is a ``v`` orthogonal
to all of their vectors, so two fingerprints that differ only there agree on
that mask: no pair within the radius is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import join_in_places, map_batches, materialize, places, portions, text_bytes
from schemadrift.llm.components import connected_components

SEED = 42


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words, in lower case and joined by one space."""
    tokens = text.lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[: -words]))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[words - 1 :] - 1).tolist())]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each run of hashes; zero for an empty run."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        packed = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little")
        out[full] = packed.view("<u8").ravel()
    return out


def fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """The fingerprint of each text."""
    runs = [shingle_hashes(t, words) for t in texts]
    counts = np.fromiter(map(len, runs), np.int64, len(texts))
    return majority(np.fromiter(chain.from_iterable(runs), np.uint64, int(counts.sum())), counts)


def with_fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the 64 bits) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, 1 << 20):
            bits = fingerprints(batch.column(1).to_pylist(), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return map_batches(rows, run, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 11) -> list[int]:
    """Masks of 64 bits such that any ``radius`` positions are all absent from at least one."""
    vectors = np.random.default_rng(seed).integers(0, 1 << (radius + 1), 64).tolist()
    return [
        sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, radius: int, dense: int = 1024) -> DataFrame:
    """Links ``a, b`` (nodes) that join all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints with their ``node``. Buckets of up
    to ``dense`` fingerprints compare their members; each pair is returned by
    the first mask on which it agrees. Members of larger buckets are joined
    through midpoints instead: two fingerprints within ``radius`` bits share
    a value within ``radius / 2`` (rounded up) bits of both, so linking all
    that reach a value to the smallest of them connects the same groups, with
    work in proportion to the bucket's size.
    """
    masks = [_signed(m) for m in covering_masks(radius)]
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    rows = prints.select("node", "fingerprint", F.inline(tables))
    sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("size"), places("node").alias("places")).where("size > 1")
    shared = materialize(join_in_places(rows, sizes, ["mask", "key"], "node"))
    return _compared(shared.where(F.col("size") <= dense), masks, radius).union(
        _through_midpoints(shared.where(F.col("size") > dense).select("node", "fingerprint").distinct(), radius)
    )


def _compared(shared: DataFrame, masks: list[int], radius: int) -> DataFrame:
    x, y = shared.alias("x"), shared.alias("y")
    differ = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    same = (F.col("x.mask") == F.col("y.mask")) & (F.col("x.key") == F.col("y.key"))
    near = (F.col("x.node") < F.col("y.node")) & (F.bit_count(differ) <= radius) & (first == F.col("x.mask"))
    return x.join(y, same & near).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _through_midpoints(prints: DataFrame, radius: int) -> DataFrame:
    flips = [_signed(sum(1 << i for i in c)) for n in range(radius - radius // 2 + 1) for c in combinations(range(64), n)]
    flip = F.explode(F.lit(flips).cast("array<long>"))
    reached = prints.select("node", "fingerprint", flip.alias("flip")).select(
        "node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), F.bit_count("flip").alias("bits")
    )
    # Reaching r // 2 bits from one side and the rest from the other covers an
    # odd radius without linking any pair beyond it.
    near = F.when(F.col("bits") <= radius // 2, F.col("node"))
    least = reached.groupBy("value").agg(F.min(near).alias("b"), places("node").alias("places")).where("b is not null")
    return join_in_places(reached, least, ["value"], "node").select(F.col("node").alias("a"), "b").where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Words are runs without ASCII white space, and A-Z are lowered;
    a text of fewer than ``words`` words is one shingle, and a null, empty or
    blank text has fingerprint zero and links like any other. Rows repeated
    under one id are one document. A row without an id gets the component of
    its fingerprint. Other columns of ``docs`` are not read.
    """
    rows = materialize(with_fingerprints(docs, words, id_col, text_col))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), places("doc_id").alias("places")))
    links = near_links(prints.where("node is not null").drop("places"), radius)
    # An id with several texts stands in several fingerprints, which it links.
    repeated = join_in_places(rows, prints, ["fingerprint"], "doc_id").where("doc_id is not null").groupBy("doc_id").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    groups = connected_components(links.union(repeated.where("a <> b").select("a", "b")))
    of_print = prints.join(groups, "node", "left").select(
        "fingerprint", "places", F.coalesce("component", "node").alias("component_id")
    )
    return join_in_places(rows, of_print, ["fingerprint"], "doc_id").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, and those without an id."""
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").union(docs.where(F.col(id_col).isNull()))
