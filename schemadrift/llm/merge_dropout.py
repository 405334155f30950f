"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair encoding joins neighbouring symbols, best score first, from an
agenda of candidate merges. With dropout, each candidate taken from the agenda
is skipped with the same chance. One hash of seed, text and the word's place in
it gives how many candidates are taken before the next skip; where that is
beyond all merges that the word's letters allow, the word has its plain ids. A
word is thus split in different ways within one corpus. The same seed always gives the same
segmentation, another seed another one, and all of them decode to the text.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import count
from math import inf, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from schemadrift.llm.common import map_batches, portions

SPACE = "▁"
#: Bytes that an encoder keeps, about: those of a word, those of each way to merge it, and their ids.
MOST_CACHED = 160 << 20
WORD = 130
WAY = 160
#: Letters of the longest word that is kept.
LONG = 64
#: More candidates than any word has.
FAR = 2**40
#: Words merged at once.
TOGETHER = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class DropoutEncoder:
    """Encodes and decodes with the pieces and scores of one model file.

    Pieces hold the space mark only at their start, so words are encoded one
    by one. A word is merged once for each way of skipping candidates that its
    places need, and kept under a number until the cache is full: the word as
    the model splits it, and below each kept way those that skip one more of
    the candidates which that way meets.
    """

    def __init__(self, path: str, dropout: float, seed: int):
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.seed = seed
        # The logarithm of the chance that a candidate is taken.
        self.taken = log1p(-dropout) if dropout < 1 else -inf
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.cost = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        spelled = [b""] * size
        for piece, i in self.pieces.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(x) for x in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._forget()
        # Every way to join two pieces into a third, for merging many words at once.
        joins = {
            (self.pieces[piece[:cut]] << 32 | self.pieces[piece[cut:]]): i
            for piece, i in self.pieces.items() for cut in range(1, len(piece)) if piece[:cut] in self.pieces and piece[cut:] in self.pieces
        }
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()], np.int64)
        self.costs = np.full(size, np.inf, np.float32)
        self.costs[plain] = [-model.get_score(i) for i in plain]
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i

    def gaps(self, keys: np.ndarray, skip: int) -> np.ndarray:
        """How many candidates each key takes between two skips, before the one of a given number."""
        chance = ((mixed(keys + np.uint64(int(MIX) * (skip + 1) % 2**64)) >> np.uint64(11)) + np.uint64(1)) / 2.0**53
        return np.minimum(np.log(chance) / self.taken, FAR - 1).astype(np.int64)

    def skips(self, key: np.uint64) -> Iterator[int]:
        """The candidates that a key skips, in order."""
        at = -1
        for skip in count() if self.taken else ():
            at += 1 + int(self.gaps(np.array([key], np.uint64), skip)[0])
            yield at

    def word(self, word: str, skipped: Iterator[int] = iter(())) -> tuple[list[str], int]:
        """One word's segments after all merges, from a heap of candidates, and how many of them were met."""
        cost, parts, n = self.cost, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[p], i, p) for i in range(n - 1) if (p := word[i : i + 2]) in cost]
        heapify(agenda)
        met, skip = 0, next(skipped, -1)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if j >= n or len(parts[i]) + len(parts[j]) != len(piece) or not parts[i]:
                continue  # one side was merged meanwhile
            met += 1
            if skip == met - 1:
                skip = next(skipped, -1)
                continue
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + parts[k]) in cost:
                    heappush(agenda, (cost[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + piece) in cost:
                heappush(agenda, (cost[p], h, p))
        return [p for p in parts if p], met

    def ids(self, word: str, skipped: Iterator[int] = iter(())) -> bytes:
        """One word's ids; characters that no piece holds become their bytes."""
        ids: list[int] = []
        for p in self.word(word, skipped)[0]:
            ids.extend((self.pieces[p],) if p in self.pieces else (self.byte_ids[b] for b in p.encode()))
        return np.array(ids, "<i4").tobytes()

    def _forget(self) -> None:
        """Empty the cache. Its first way is that of a place without a word."""
        self.known: dict[str, int] = {"": 0}
        self.further: dict[int, int] = {}  # a way and one more skipped candidate: the way that skips it too
        self.words = [""]
        self.skipped, self.met = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        self.kept, self.ends = np.zeros(0, np.int32), np.zeros(2, np.int64)

    def kept_ways(self) -> Iterator[tuple[str, int, bytes]]:
        """The kept words, the candidates each skips as bits, and its ids."""
        for i, word in enumerate(self.words):
            yield word, int(self.skipped[i]), self.kept[self.ends[i] : self.ends[i + 1]].tobytes()

    def _learn(self, words: list[str], skipped: np.ndarray) -> list[int]:
        """Merge words, some with skipped candidates, those of similar length together; their numbers."""
        first, order = len(self.words), np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        numbers = np.empty(len(words), np.int64)
        numbers[order] = np.arange(first, first + len(words))
        met, ids, sizes = [self.met], [self.kept], []
        for s in range(0, len(order), TOGETHER):
            some = order[s : s + TOGETHER]
            together = [words[i] for i in some.tolist()]
            for to, found in zip((met, ids, sizes), self._merged(together, skipped[some])):
                to.append(found)
            self.words.extend(together)
        if sizes:
            self.skipped = np.concatenate([self.skipped, skipped[order]])
            self.met, self.kept = np.concatenate(met), np.concatenate(ids)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        return numbers.tolist()

    def _merged(self, words: list[str], skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many candidates each of many words meets, all their ids, and how many each has.

        In each step every word takes the best candidate of its own agenda.
        """
        n, sizes = len(words), np.array([len(w) for w in words])
        width = int(sizes[-1]) + 1
        alive = np.arange(width) < sizes[:, None]
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        parts = np.full((n, width), -1, np.int64)
        parts[alive] = np.where(self.letters[codes] >= 0, self.letters[codes], -1 - codes)  # below 0: in no piece
        after = np.minimum(np.arange(1, width + 1), width - 1) * np.ones((n, 1), np.int64)
        before = np.arange(-1, width - 1) * np.ones((n, 1), np.int64)
        met = np.zeros(n, np.int64)

        def candidate(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pair = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            piece = np.where(self.pairs[at] == pair, self.joined[at], -1)
            return np.where(piece >= 0, self.costs[piece], np.float32(np.inf)), piece

        cost, piece = candidate(parts, np.pad(parts[:, 1:], ((0, 0), (0, 1)), constant_values=-1))
        rows, t = np.arange(n), -1
        while len(rows):
            t += 1
            i = cost[rows].argmin(axis=1)
            open_ = np.isfinite(cost[rows, i])
            met[rows[~open_]] = t
            rows, i = rows[open_], i[open_]
            new = piece[rows, i]
            cost[rows, i] = np.inf
            taken = skips[rows] >> np.uint64(t) & np.uint64(1) == 0 if t < 64 else np.ones(len(rows), bool)
            r, i, new = rows[taken], i[taken], new[taken]
            j = after[r, i]
            k = after[r, j]
            parts[r, i], parts[r, j], alive[r, j], cost[r, j] = new, -1, False, np.inf
            after[r, i], before[r, k] = k, i
            cost[r, i], piece[r, i] = candidate(new, parts[r, k])
            h = before[r, i]
            r, h, new = r[h >= 0], h[h >= 0], new[h >= 0]
            cost[r, h], piece[r, h] = candidate(parts[r, h], new)
        found, sizes = parts[alive], alive.sum(axis=1)
        if (odd := np.flatnonzero(found < 0)).size:
            spelled = [[self.byte_ids[b] for b in chr(-1 - c).encode()] for c in found[odd].tolist()]
            lengths = np.ones(len(found), np.int64)
            lengths[odd] = [len(x) for x in spelled]
            sizes = np.add.reduceat(lengths, np.cumsum(sizes) - sizes)
            found = np.repeat(found, lengths)
            found[found < 0] = [b for x in spelled for b in x]
        return met, found.astype(np.int32), sizes

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's end."""
        if WORD * len(self.known) + WAY * len(self.words) + self.kept.nbytes > MOST_CACHED:
            self._forget()
        every: list[str] = []
        counts = []
        for text in texts:
            before = len(every)
            for i, part in enumerate((" " + text).split(SPACE) if text else ()):
                if i:
                    every.append("")  # the space mark is text here: its bytes keep it apart from spaces
                every += _WORDS.findall(part.replace(" ", SPACE))
            counts.append(len(every) - before)
        keys, letters = self._keys(texts, counts), np.fromiter(map(len, every), np.int64, len(every))
        alone = {i: every[i] for i in np.flatnonzero((letters > LONG) | (letters == 0)).tolist()}
        for i in alone:
            every[i] = ""
        new = list(set(every).difference(self.known))
        self.known.update(zip(new, self._learn(new, np.zeros(len(new), np.uint64))))
        ways = np.fromiter(map(self.known.__getitem__, every), np.int64, len(every))
        alone |= {i: every[i] for i in self._skip(ways, keys)}
        mark = [self.byte_ids[b] for b in SPACE.encode()]
        own = [np.frombuffer(self.ids(word, self.skips(keys[i])), "<i4") if word else mark for i, word in alone.items()]
        start, size = self.ends[ways], self.ends[ways + 1] - self.ends[ways]
        if alone:
            at = list(alone)
            size[at] = [len(ids) for ids in own]
            start[at] = len(self.kept) + np.cumsum(size[at]) - size[at]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = np.concatenate([self.kept, *own], dtype=np.int32)[np.arange(upto[-1]) + np.repeat(start - upto[:-1], size)]
        return ids, upto[np.cumsum(counts, dtype=np.int64)]

    def _keys(self, texts: list[str], sizes: list[int]) -> np.ndarray:
        """A key for each word from its text and its place there."""
        of_text = np.array([xxh3_64_intdigest(t.encode(), self.seed) for t in texts], np.uint64)
        place = np.arange(sum(sizes)) - np.repeat(np.cumsum([0, *sizes])[:-1], sizes)
        return mixed(np.repeat(of_text, sizes) + place.astype(np.uint64) * MIX)

    def _skip(self, ways: np.ndarray, keys: np.ndarray) -> list[int]:
        """Change each place's way to one that skips what its key skips; the places to merge on their own.

        A candidate is skipped only if the way so far meets it. Those are the
        places whose skips lie beyond the bits of a way.
        """
        alone: list[int] = []
        at, skip = np.arange(len(ways)), -1
        for number in count() if self.taken else ():
            skip = skip + 1 + self.gaps(keys[at], number)
            meets = skip < self.met[ways[at]]
            at, skip = at[meets], skip[meets]
            alone += at[skip >= 64].tolist()
            at, skip = at[skip < 64], skip[skip < 64]
            if not len(at):
                break
            longer, of = np.unique(ways[at] << 6 | skip, return_inverse=True)
            new = [x for x in longer.tolist() if x not in self.further]
            before = np.array(new, np.int64)
            skipped = self.skipped[before >> 6] | np.uint64(1) << (before & 63).astype(np.uint64)
            self.further.update(zip(new, self._learn([self.words[x >> 6] for x in new], skipped)))
            ways[at] = np.fromiter(map(self.further.__getitem__, longer.tolist()), np.int64, len(longer))[of]
        return alone

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of ids that stand one after the other, each up to its end, without their leading space."""
        begins = np.concatenate([[0], ends[:-1]])
        first = begins[begins < ends]
        size, start = self.sizes[ids], self.starts[ids]
        size[first] -= 1
        start[first] += 1
        upto = np.concatenate([[0], np.cumsum(size)])
        letters = self.spelled[np.arange(upto[-1]) + np.repeat(start - upto[:-1], size)]
        offsets = upto[np.concatenate([[0], ends])].astype(np.int32)
        texts = pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        texts.validate(full=True)
        return texts


@cache
def encoder(path: str, dropout: float, seed: int) -> DropoutEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return DropoutEncoder(path, dropout, seed)


def encode_texts(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids`` for every row; a null or empty text has no ids.

    Without dropout the ids are the model's own. Texts are encoded whole, one
    by one, so ids of rows may be null or repeated. ``model`` is the path of a
    SentencePiece BPE model with byte pieces that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # a worker keeps a million words and makes no cycles; looking for them takes a tenth of its time
        for batch in portions(batches, 1):
            ids, ends = encoder(model, dropout, seed).encode_all(batch.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])
        gc.enable()

    return map_batches(_rows(docs, id_col, F.coalesce(F.col(text_col), F.lit(""))), run, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, ids, text`` for every row of ids; null ids are none, and give the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
            texts = encoder(model, 0.0, 0).decode_all(lists.flatten().to_numpy(), ends)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, texts], ["doc_id", "ids", "text"])

    return map_batches(_rows(encoded, id_col, F.coalesce(F.col(ids_col), F.array().cast("array<int>"))), run, "doc_id long, ids array<int>, text string")


def _rows(df: DataFrame, id_col: str, value: Column) -> DataFrame:
    return df.select(F.col(id_col).cast("long").alias("doc_id"), value.alias("value"))
