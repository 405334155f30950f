"""Removal of lines that many documents share.

Only hashes travel: every line's hash, document and position are dealt by
ranges of (hash, document) and sorted, largest document first, so the first
row of a hash is the occurrence that stays. One pass over the sorted rows
then returns, per document, a compressed bitmap of the lines to keep. A hash
held by very many documents spreads over several ranges; the few hashes at
the edges of ranges are totalled first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import int64s, map_batches, materialize, portions, text_bytes

ROWS = "high long, low long, doc long, text_key long, line int"
ASCII_SPACE = b" \t\n\x0b\x0c\r"


def _hashed(shortest: int):
    def keys(text: bytes) -> Iterator[tuple[int, bytes]]:
        for i, line in enumerate(text.lower().split(b"\n")):
            key = line.strip(ASCII_SPACE)
            if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest):
                yield i, xxhash.xxh3_128_digest(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            at, lines, digests = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for i, digest in keys(text):
                    at.append(row)
                    lines.append(i)
                    digests.append(digest)
            halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), rows.column(0), rows.column(1), pa.array(lines, pa.int32())],
                ["high", "low", "doc", "text_key", "line"],
            )

    return run


def _runs(batch: pa.RecordBatch):
    """Columns of a sorted batch, where its runs of one hash start, and which rows open a new document."""
    high, low, doc = (int64s(batch.column(i)) for i in range(3))
    new = np.ones(len(doc), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    opens = new.copy()
    opens[1:] |= doc[1:] != doc[:-1]
    return high, low, doc, np.flatnonzero(new), opens


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last run of a range: hash, number of documents, first and last document."""
    found: list[list[int]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, starts, opens = _runs(batch)
        ends = np.append(starts[1:], len(doc))
        for i in sorted({0, len(starts) - 1}):
            at = slice(starts[i], ends[i])
            run = [int(high[starts[i]]), int(low[starts[i]]), int(opens[at].sum()), int(doc[at][0]), int(doc[at][-1])]
            if found and found[-1][:2] == run[:2]:
                found[-1] = _joined(found[-1], run)
            else:
                found = [*found[:1], run]
    part = TaskContext.get().partitionId()
    rows = [(part, *run) for run in found]
    names = ["part", "high", "low", "docs", "first", "last"]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(6)], names)


def _joined(a: list[int], b: list[int]) -> list[int]:
    """Two neighbouring pieces of one run, in order; one document may lie across."""
    return [*a[:2], a[2] + b[2] - (a[4] == b[3]), a[3], b[4]]


def _dropped(known: dict[tuple[int, int], tuple[int, int]], least_docs: int):
    """Rows to drop; ``known`` has the number of documents and the largest one of hashes at edges of ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, docs, largest, last, waiting = None, 0, 0, 0, []  # the run that the batch before ended with
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc, starts, opens = _runs(batch)
            count, top = np.add.reduceat(opens.astype(np.int64), starts), doc[starts].copy()
            if key == (high[0], low[0]):
                count[0] += docs - (doc[0] == last)
                top[0] = largest
            else:
                waiting = []
            for i in {0, len(starts) - 1}:
                count[i], top[i] = known.get((int(high[starts[i]]), int(low[starts[i]])), (count[i], top[i]))
            sizes = np.diff(np.append(starts, len(doc)))
            drop = np.repeat(count >= least_docs, sizes) & (doc != np.repeat(top, sizes))
            rows = batch.select([2, 3, 4])
            if count[0] >= least_docs:
                yield from waiting
                waiting = []
            yield rows.filter(pa.array(drop))
            # Rows of an open run wait until enough documents are seen: those of fewer than least_docs.
            waiting = waiting if len(starts) == 1 else []
            if count[-1] < least_docs:
                tail = rows.slice(starts[-1])
                waiting.append(tail.filter(pa.array(doc[starts[-1] :] != top[-1])))
            key, docs, largest, last = (high[-1], low[-1]), count[-1], top[-1], doc[-1]

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column(2):
            keep = np.ones(max(lines.as_py()) // 8 * 8 + 8, bool)  # whole bytes
            keep[lines.as_py()] = False
            maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], ["doc", "text_key", "keep"])


def line_bitmaps(docs: DataFrame, shortest: int = 20, least_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, text_key, keep`` for the documents that lose lines.

    ``keep`` is a zlib-compressed bitmap, least significant bit first, with 1
    for a line that stays; lines past its end stay. ``text_key`` is the
    text's xxhash64, which tells apart different texts under one id.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_key"), text_bytes(text_col).alias("text"))
    lines = materialize(map_batches(rows, _hashed(shortest), ROWS))
    order = ["high", "low", F.desc("doc")]
    ranged = materialize(lines.repartitionByRange(*order).sortWithinPartitions(*order, "line"))
    pieces: dict[tuple[int, int], list[int]] = {}
    edges = map_batches(ranged, _edges, "part long, high long, low long, docs long, first long, last long")
    for _, *run in sorted(edges.collect()):  # two rows for each range at most
        key = (run[0], run[1])
        pieces[key] = _joined(pieces[key], run) if key in pieces else run
    known = {key: (run[2], run[3]) for key, run in pieces.items()}
    dropped = map_batches(ranged, _dropped(known, least_docs), "doc long, text_key long, line int")
    return map_batches(dropped.groupBy("doc", "text_key").agg(F.collect_set("line")), _bitmaps, "doc long, text_key long, keep binary")


def _cut(text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text_at):
            texts, maps = batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            total = [(t or "").count("\n") + 1 for t in texts]
            gone = [0] * len(texts)
            for i, packed in enumerate(maps):
                if packed is not None:
                    lines = texts[i].split("\n")
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), bitorder="little")[: len(lines)]
                    lost = set(np.flatnonzero(keep == 0).tolist())
                    texts[i], gone[i] = "\n".join(x for k, x in enumerate(lines) if k not in lost), len(lost)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, pa.string())
            names = [*batch.schema.names[:-1], "n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())], names)

    return run


def drop_shared_lines(
    docs: DataFrame, shortest: int = 20, least_docs: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with shared lines removed from the text, followed by ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without ASCII white space at their ends and with A-Z
    lowered. A line of at least ``shortest`` code points found in at least
    ``least_docs`` documents stays only in the largest id that holds it, with
    all its repeats there. A null text stays null and counts as one empty
    line; rows without an id stay whole and are not counted. Rows repeated
    under one id are one document. Other columns pass through unchanged.
    """
    maps = line_bitmaps(docs, shortest, least_docs, id_col, text_col)
    # Positions instead of names carry the columns, so no name can clash.
    names, types = docs.columns, [f.dataType.simpleString() for f in docs.schema]
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc, text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    found = (F.col(doc).cast("long") == F.col("doc")) & (F.xxhash64(text) == F.col("text_key"))
    # The bitmaps are the small side, so they are hashed and the texts need no sort.
    joined = plain.join(maps.hint("shuffle_hash"), found, "left").select(*plain.columns, "keep")
    schema = ", ".join(f"c{i} {t}" for i, t in enumerate(types))
    cut = map_batches(joined, _cut(names.index(text_col)), f"{schema}, n_lines long, n_dropped long")
    return cut.toDF(*names, "n_lines", "n_dropped")
