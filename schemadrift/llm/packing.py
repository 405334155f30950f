"""Packing of tokenized documents into sequences of fixed length.

Every partition packs its pieces by best fit. Nearly full sequences are
done; the others become items themselves and meet those of other partitions
in the next round, over ever fewer partitions, until one is left or nothing
fits together any more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from schemadrift.llm.common import map_batches, materialize, portions

PIECE = np.dtype([("doc", "<i8"), ("known", "u1"), ("piece", "<i4"), ("start", "<i8"), ("length", "<i4"), ("crc", "<u4")])
#: Bytes of parts and ids that an encoder keeps, about.
MOST_CACHED = 112 << 20
ENTRY = 180
WORD = r"^(?P<stem>\pL+)(?P<marks>[.,;:!?#$%&*|]*)$"
END = bytes(4)


class WordEncoder:
    """Token ids of many texts, with every distinct part encoded once.

    For tokenizers that lower case and never join characters across white
    space or letters with marks: the ids of a text are those of its parts in
    turn. Texts are cut at spaces and line ends. Words are composed to NFC as
    the tokenizer does, which splits some letters into a letter and a sign that
    goes with the marks after it. A word with marks at its end is then cut into
    its lower-case letters and the marks. Ids of parts are kept until the cache
    is full and starts anew.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.border_id, border = max(self.tokenizer.get_added_tokens_decoder().items())
        self.border = border.content
        self.known: dict[str, bytes] = {}
        self.cached = 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        # No letter composes with the space or line end before it, so words can be taken alone.
        # Arrow's own NFC leaves accented letters apart.
        composed = pa.array([normalize("NFC", word) for word in found.dictionary.to_numpy(zero_copy_only=False)], pa.string())
        cut = pc.extract_regex(composed, WORD)
        # Lower case of a dotted capital I is more than one letter, so such words stay whole.
        whole = pc.or_(pc.is_null(cut), pc.match_substring(composed, "İ"))
        stems = pc.if_else(whole, found.dictionary, pc.utf8_lower(pc.struct_field(cut, "stem")))
        marks = pc.if_else(whole, "", pc.struct_field(cut, "marks"))
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids, starts, sizes = self._ids_of(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Two parts for each word of the texts, in their order.
        at = parts.indices.to_numpy().reshape(2, -1).T[found.indices.to_numpy()].ravel()
        each = sizes[at]
        ends = np.cumsum(each)
        flat = ids[np.arange(each.sum()) + np.repeat(starts[at] - ends + each, each)]
        borders = 2 * (words.offsets.to_numpy() - words.offsets[0].as_py())
        return np.split(flat, np.append(0, ends)[borders[1:-1]]) if len(texts) else []

    def _ids_of(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts in one array, and where each part's start and how many they are."""
        if self.cached > MOST_CACHED:
            self.known, self.cached = {}, 0
        new = [p for p in parts if p not in self.known]
        for part in (special := [p for p in new if self.border in p]):
            self.known[part] = self._ids(part).tobytes()
        plain = [p for p in new if p not in self.known] if special else new
        for s in range(0, len(plain), 4096):
            # Thousands in one text, with the tokenizer's own special token between them.
            some = plain[s : s + 4096]
            ids = self._ids(self.border.join([*some, ""]))
            flat, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.border_id)).tolist()
            self.known.update((p, flat[a:b]) for p, a, b in zip(some, [0, *(e + 4 for e in ends)], ends))
        found = [self.known[p] for p in parts]
        self.cached += sum(ENTRY + 3 * len(p) + len(self.known[p]) for p in new)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes, sizes

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(path)


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, size = word_encoder(path), 4 * capacity
        for batch in portions(batches, 1, 1 << 23):
            rows = []
            for doc, tokens in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                tokens = memoryview(tokens.tobytes() + END)
                for piece, s in enumerate(range(0, len(tokens), size)):
                    part = tokens[s : s + size]
                    rows.append((doc or 0, doc is not None, piece, s // 4, len(part) // 4, zlib.crc32(part)))
            table = np.array(rows, PIECE)
            yield _bins(table["length"], [row.tobytes() for row in table])

    return run


def _bins(lengths, members) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(lengths, pa.int32()), pa.array(members, pa.binary())], ["length", "members"])


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each bin: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fits := open_rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if room > length:
            by_room[room - length].append(chosen)
            open_rooms |= 1 << (room - length)
    return bins


def _packed(capacity: int, most_items: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(b.num_rows for b in held) >= most_items):
                table = pa.Table.from_batches(held)
                lengths, members, held = table["length"].to_numpy(), table["members"].to_pylist(), []
                bins = best_fit(lengths, capacity)
                yield _bins([int(lengths[b].sum()) for b in bins], [b"".join(members[i] for i in b) for b in bins])

    return run


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = batch.column(1).to_pylist()
        rows = np.frombuffer(b"".join(packed), PIECE)
        sizes = np.array([len(p) // PIECE.itemsize for p in packed], np.int64)
        before = np.cumsum(rows["length"], dtype=np.int64) - rows["length"]
        first = np.repeat(before[np.cumsum(sizes) - sizes], sizes) if len(rows) else before
        columns = [pa.array(rows["doc"], mask=rows["known"] == 0), *(pa.array(rows[c].astype(t)) for c, t in (("piece", "i4"), ("start", "i8"), ("length", "i8"), ("crc", "i8")))]
        sequence = np.repeat(batch.column(0).to_numpy(), sizes)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(before - first)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    nearly_full: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_items: int = 50_000,
) -> DataFrame:
    """One row for each piece of each document, with its place in a sequence.

    A document is its token ids (null text: none) and a closing 0. Only
    documents longer than ``capacity`` are cut, into full pieces and a rest.
    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``:
    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers, and offsets
    within a sequence leave no gap. Every row is a document of its own, also
    if its id is null or repeated. ``tokenizer`` is the path of a tokenizer
    file that every executor can read. No task packs over ``most_items`` at once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema, full = "length int, members binary", int(nearly_full * capacity)
    bins = materialize(map_batches(map_batches(rows, _pieces(tokenizer, capacity), schema), _packed(capacity, most_items), schema))
    done, open_ = bins.where(F.col("length") >= full), bins.where(F.col("length") < full)
    left = open_.count()
    while left:
        parts = -(-left // most_items)
        bins = materialize(map_batches(open_.repartition(parts), _packed(capacity, most_items), schema))
        if parts == 1 or bins.count() > 0.999 * left:
            done = done.union(bins)
            break
        done, open_ = done.union(bins.where(F.col("length") >= full)), bins.where(F.col("length") < full)
        left = open_.count()
    numbered = done.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return map_batches(numbered, _placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
