"""Ranked lexical search by a dual-tree search over items and documents.

A document's score for an item sums, over the item's terms, the term's weight
times a factor that grows with the term's count in the document and falls with
the document's length. Both sides are trees: a node holds, for each term, the
largest value of all items or documents below it. The product of two nodes'
maxima bounds every score between them, so the pair is dropped as a whole when
that is under the k-th best score that each of its items already has.

Items are few against documents. They are read in blocks of limited size, and
each block goes once over all documents; nothing else is sent to the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemadrift.llm.common import map_batches, portions, text_bytes

#: Bytes of terms, in lower case; all others stand between terms. Letters outside ASCII are all terms.
_TERMS = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)).lower()
LEAF = 16
#: Items times different terms of one block of items, and documents times terms of one block of values.
MOST_WEIGHTS = 1 << 23
MOST_VALUES = 1 << 21


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and digits of a UTF-8 text, repeats included."""
    return text.translate(_TERMS).split()


@dataclass
class Node:
    """Items or documents with the largest value of each term among them."""

    rows: np.ndarray
    top: np.ndarray
    below: tuple[Node, ...]
    columns: np.ndarray | slice = slice(None)
    values: np.ndarray | None = None


def tree(values: np.ndarray, rows: np.ndarray) -> Node:
    """Halves rows again and again, those most like one of them on one side."""
    if len(rows) <= LEAF:
        return Node(rows, values[rows].max(axis=0), ())
    far = rows[(values[rows] @ values[rows[0]]).argmin()]
    rows = rows[np.argsort(-(values[rows] @ values[far]), kind="stable")]
    below = tree(values, rows[: len(rows) // 2]), tree(values, rows[len(rows) // 2 :])
    return Node(rows, np.maximum(below[0].top, below[1].top), below)


def narrowed(node: Node, values: np.ndarray) -> Node:
    """An item node that holds only the terms that its items have, and at a leaf their values."""
    columns = np.flatnonzero(node.top)
    below = tuple(narrowed(n, values) for n in node.below)
    return Node(node.rows, node.top[columns], below, columns, None if below else values[np.ix_(node.rows, columns)].T)


class Search:
    """The k best documents so far of each item."""

    def __init__(self, weights: np.ndarray, k: int):
        # Sums of whole numbers are exact as doubles up to 2^53; beyond, whole numbers are used.
        self.number = np.float64 if weights.sum(axis=1).max(initial=0) * 1e6 < 2**53 else np.int64
        weights = weights.astype(self.number)
        self.items = narrowed(tree(weights, np.arange(len(weights))), weights)
        self.scores = np.zeros((len(weights), k), self.number)
        self.ids = np.full((len(weights), k), np.iinfo(np.int64).max)

    def add(self, values: np.ndarray, ids: np.ndarray) -> None:
        """Search documents given by their values for each term."""
        self.values, self.of = values.astype(self.number), ids
        self._visit(self.items, tree(self.values, np.arange(len(ids))))

    def _bound(self, items: Node, docs: Node) -> float:
        return docs.top[items.columns] @ items.top

    def _visit(self, items: Node, docs: Node) -> None:
        bound = self._bound(items, docs)
        if not bound or bound * (1 + 1e-9) < self.scores[items.rows, -1].min():
            return
        if not items.below and not docs.below:
            self._score(items, docs)
        elif items.below and len(items.rows) * 4 >= len(docs.rows) or not docs.below:
            for part in items.below:
                self._visit(part, docs)
        else:
            for part in sorted(docs.below, key=lambda d: -self._bound(items, d)):
                self._visit(items, part)

    def _score(self, items: Node, docs: Node) -> None:
        found = (self.values[np.ix_(docs.rows, items.columns)] @ items.values).T
        scores = np.concatenate([self.scores[items.rows], found], axis=1)
        ids = np.concatenate([self.ids[items.rows], np.broadcast_to(self.of[docs.rows], found.shape)], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[items.rows] = np.take_along_axis(scores, order, 1)
        self.ids[items.rows] = np.take_along_axis(ids, order, 1)


def _counts(texts: list[bytes], number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of terms, and how often it holds each numbered term."""
    lengths, counts = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(number)), np.int64)
    for row, text in enumerate(texts):
        found = terms(text)
        lengths[row] = len(found)
        at = np.fromiter(map(number.get, found, repeat(-1)), np.int64, len(found))
        counts[row] = np.bincount(at[at >= 0], minlength=len(number))
    return lengths, counts


def _portions(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Batches of limited size in bytes and in values."""
    rows = max(LEAF, MOST_VALUES // max(width, 1))
    for batch in portions(batches, 1):
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _statistics(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each numbered term the documents holding it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(number) + 2, np.int64)
        for batch in _portions(batches, len(number)):
            lengths, counts = _counts(batch.column(1).to_pylist(), number)
            totals += np.concatenate([(counts > 0).sum(axis=0), [(lengths > 0).sum(), lengths.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["at", "n"])

    totals = np.zeros(len(number) + 2, np.int64)
    for at, n in map_batches(docs, run, "at long, n long").groupBy("at").agg(F.sum("n")).collect():  # one row for each numbered term
        totals[at] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _block_scores(docs: DataFrame, items: list[Counter], k: int) -> DataFrame:
    """``item, doc_id, score`` with the k best documents of each item, in each task."""
    number = {term: i for i, term in enumerate(sorted(set().union(*items)))}
    with_terms, all_terms, holding = _statistics(docs, number)
    weight = [floor(1000 * log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()]
    weights = np.zeros((len(items), len(number)), np.int64)
    for row, counts in enumerate(items):
        for term, n in counts.items():
            weights[row, number[term]] = n * weight[number[term]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weights, k)
        for batch in _portions(batches, len(number)):
            lengths, tf = _counts(batch.column(1).to_pylist(), number)
            some = np.flatnonzero(tf.any(axis=1) & batch.column(0).is_valid().to_numpy(zero_copy_only=False))
            if len(some):
                size = np.array([25 + 75 * n * with_terms // all_terms for n in lengths[some].tolist()], np.int64)
                tf = tf[some]
                search.add(1_000_000_000 * tf // (1000 * tf + 8 * size[:, None]), batch.column(0).take(pa.array(some)).to_numpy())
        item, place = np.nonzero(search.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(search.ids[item, place]), pa.array(search.scores[item, place].astype(np.int64))], ["item", "doc_id", "score"]
        )

    return map_batches(docs, run, "item long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[Counter]]]:
    """Ids and counted terms of the items, as many at once as ``MOST_WEIGHTS`` allows, and one at least."""
    ids, block, seen = [], [], set()
    for item, text in items.toLocalIterator():
        counts = Counter(terms(bytes(text)))
        if not counts:
            continue
        if block and (len(block) + 1) * len(seen.union(counts)) > MOST_WEIGHTS:
            yield ids, block
            ids, block, seen = [], [], set()
        ids.append(item)
        block.append(counts)
        seen.update(counts)
    if block:
        yield ids, block


def best_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents that match each item's words best.

    Only scores above 0 count, so an item may have fewer; equal scores go to
    the smaller document id. Terms are runs of ASCII letters and digits and of
    all characters beyond ASCII, and only A to Z are lower-cased. A null text
    has no terms. A document without an id counts in the statistics but isn't
    returned. Rows with the same item id are one item with all their words;
    those without an id are one item too. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    item = F.col(item_col).cast("long").alias("item_id")
    asked = items.groupBy(item).agg(F.concat_ws(" ", F.sort_array(F.collect_list(text_col))).cast("binary").alias("text"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for ids, block in _blocks(asked):
        named = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
        found = found.union(_block_scores(texts, block, k).join(F.broadcast(named), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
