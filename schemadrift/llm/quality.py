"""Quality selection by importance resampling over hashed n-gram models.

Two generative models count hashed n-grams: one over texts known to be good,
one over the whole corpus. A document's log weight is the sum, over its
n-grams, of the log ratio of the two. Adding Gumbel noise and taking the k
largest draws k documents without replacement, in proportion to the weights.

N-grams are taken over words and over word shapes (letter case, digits,
punctuation, length, repeated word), so that the models also tell boilerplate
made of ordinary or never-seen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import map_batches, materialize, portions, text_bytes

BUCKETS = 1 << 16
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))
#: One bit for each kind of character: lower, upper, digit, sentence mark, other mark, beyond ASCII.
_KINDS = np.array(
    [1 if chr(b).islower() and b < 128 else 2 if chr(b).isupper() and b < 128 else 4 if 48 <= b < 58 else 8 if chr(b) in ".,;:'\"()?-" else 16 if b < 128 else 32 for b in range(256)],
    np.uint8,
)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _PRIME
    return h >> np.uint64(48)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all texts, and the row of each."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends_at = np.cumsum([len(t) + 1 for t in texts])
    black = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(black.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = ends - starts
    inside, first = data[black], np.cumsum(sizes) - sizes
    place = np.minimum(np.arange(len(inside)) - np.repeat(first, sizes), len(_POWERS) - 1)
    words = np.add.reduceat(inside * _POWERS[place], first)
    shapes = np.bitwise_or.reduceat(_KINDS[inside], first).astype(np.uint64)
    row = np.searchsorted(ends_at, starts, side="right")
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    shapes += np.uint64(64) * again + np.uint64(128) * (np.minimum(sizes, 15) // 4).astype(np.uint64)
    pairs, two = words[:-1] * _PRIME + words[1:], row[1:] == row[:-1]
    turns = (shapes[:-1] * np.uint64(1021) + shapes[1:]) * _PRIME
    found = [(words, row), (pairs[two], row[1:][two]), ((shapes + np.uint64(7)) * _PRIME * _PRIME, row), (turns[two], row[1:][two])]
    return np.concatenate([_mix(h) for h, _ in found]).astype(np.int64), np.concatenate([r for _, r in found])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corpus and target counts of each bucket over one partition."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in portions(batches, 0):
        good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        found, row = features(batch.column(0).to_pylist())
        raw += np.bincount(found, minlength=BUCKETS)
        target += np.bincount(found[good[row]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])


def log_weights(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, log_weight`` for every row; the n-grams of all rows make the corpus model.

    ``good_ids`` (``doc_id``) names the target texts; it must be small enough to broadcast.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    flagged = rows.join(F.broadcast(good_ids.select("doc_id", F.lit(True).alias("good")).distinct()), "doc_id", "left")
    counts = map_batches(flagged.select("text", F.coalesce("good", F.lit(False)).alias("good")), _counted, "bucket long, raw long, target long")
    totals = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()  # BUCKETS rows at most
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[totals["bucket"]] += totals["raw"]
    target[totals["bucket"]] += totals["target"]
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            found, row = features(batch.column(1).to_pylist())
            weight = np.bincount(row, ratio[found], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weight)], ["doc_id", "log_weight"])

    return map_batches(rows, run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, from counts over ever narrower ranges of values."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0  # values over ``high``, once the range is narrowed
    while low < high:
        width = (high - low) / 1000
        if low + width == low:
            break
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        bins = df.where(F.col(column).between(low, high)).groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for r in sorted(bins.collect(), reverse=True):
            if above + r.n >= k:
                low, high = r.low, r.high
                break
            above += r.n
    return low


def dividing_weight(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that parts known good from bad documents with fewest errors, amid the widest such gap."""
    if not len(bad):
        return float(good.min())
    weights = np.concatenate([good, bad])
    order = np.argsort(weights, kind="stable")
    weights, is_good = weights[order], order < len(good)
    lost = np.cumsum(is_good)[:-1] + np.cumsum(~is_good[::-1])[::-1][1:]  # good below and bad above each gap
    gaps = np.where(lost == lost.min(), np.diff(weights), -1.0)
    at = gaps.argmax()
    return float(weights[at] + weights[at + 1]) / 2


def select_by_quality(
    docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, temperature: float = 1.0, seed: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, log_weight, kept`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 bad); about
    ``most_labels`` of each, chosen by hash, are used. Half of the good ones
    are the target model's texts. The rest set k: as many documents are drawn
    as weigh more than what best divides known good from bad ones.
    ``temperature`` scales the noise; 1 draws in proportion to the weights.

    Texts that are null, empty or blank weigh 0. Rows without an id take part
    like any other, and equal rows share one fate. Without labels of good
    documents everything is kept. Other columns are not read.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality").distinct()
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    chance = F.when(F.col("quality") == 1, most_labels / max(sizes.get(1, 0), 1)).otherwise(most_labels / max(sizes.get(0, 0), 1))
    sample = materialize(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20)))
    target = (F.col("quality") == 1) & (F.pmod(F.xxhash64("doc_id", F.lit("target")), F.lit(2)) == 0)
    weighed = materialize(log_weights(docs, sample.where(target), id_col, text_col))
    # The sample's size is bounded by most_labels, so it may be broadcast and its weights collected.
    judged = weighed.join(F.broadcast(sample.where(~target)), "doc_id").select("quality", "log_weight").toPandas()
    good, bad = (judged.loc[judged["quality"] == q, "log_weight"].to_numpy() for q in (1, 0))
    if not len(good):
        return weighed.withColumn("kept", F.lit(True))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "log_weight"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("key", F.col("log_weight") - temperature * F.log(-F.log(uniform)))
    k = weighed.where(F.col("log_weight") >= dividing_weight(good, bad)).count()
    limit = kth_largest(drawn, "key", k) if k else float("inf")
    return drawn.select("doc_id", "log_weight", (F.col("key") >= limit).alias("kept"))
