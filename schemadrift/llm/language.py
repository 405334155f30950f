"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks serves all languages: the mask at a hashed position
has a bit for every language, so combining the masks at an n-gram's positions
with "and" returns all languages that hold the n-gram at once. A text's
n-grams are counted per language, the counts are corrected for the share of
false positives of each language's filter, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import int64s, map_batches, materialize, portions

SIZES = (3, 4, 5)
UNKNOWN = "und"
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_LETTER = np.array([], bool)


def _letters() -> np.ndarray:
    """Which code points are letters."""
    global _LETTER
    if not len(_LETTER):
        _LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _LETTER


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of all texts, and the row of each.

    Letters are lowered and every other character is one space, repeats of
    which count as one, so n-grams know where words start and end.
    """
    codes = np.frombuffer(" ".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Lowering can change a text's length, so its end is found after it.
    lengths = np.array([len(t.lower()) for t in texts], np.int64)
    row = np.append(np.repeat(np.arange(len(texts) + 1), np.concatenate([lengths + 1, [1]])), [])[: len(codes)].astype(np.int32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint64)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (row[1:] != row[:-1])
    codes, row = codes[kept], row[kept]
    hashes, rows = [], []
    for n in SIZES:
        if len(codes) >= n:
            h = np.zeros(len(codes) - n + 1, np.uint64)
            for i in range(n):
                h = (h ^ codes[i : len(codes) - n + 1 + i]) * _MIX[0]
                h ^= h >> np.uint64(29)
            # An n-gram belongs to the text its second character is in, as its first may be the space before.
            inside = (row[1 : len(h) + 1] == row[n - 2 : len(h) + n - 2]) & (codes[1 : len(h) + 1] != 32)
            hashes.append(h[inside])
            rows.append(row[1 : len(h) + 1][inside])
    return (np.concatenate(hashes), np.concatenate(rows)) if hashes else (np.empty(0, np.uint64), np.empty(0, np.int32))


@dataclass
class LanguageFilter:
    """Masks by position, languages by bit, and the false-positive share of each language."""

    languages: list[str]
    masks: np.ndarray
    false: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], bits: int = 22) -> LanguageFilter:
        languages = sorted(grams)
        words = max(1, -(-len(languages) // 8))
        masks = np.zeros((1 << bits, words), np.uint8)
        for i, name in enumerate(languages):
            for at in cls._places(grams[name], bits):
                masks[at, i // 8] |= np.uint8(1 << i % 8)
        filled = np.unpackbits(masks, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0, dtype=np.float64)
        return cls(languages, masks, filled**2)

    @staticmethod
    def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
        return [((hashes * m) >> np.uint64(64 - bits)).astype(np.int64) for m in _MIX]

    def languages_of(self, hashes: np.ndarray) -> np.ndarray:
        """The mask of the languages that hold each n-gram."""
        first, second = self._places(hashes, len(self.masks).bit_length() - 1)
        return self.masks[first] & self.masks[second]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and which share of its n-grams that language holds."""
        hashes, rows = ngrams(texts)
        found, total = self.languages_of(hashes), np.bincount(rows, minlength=len(texts))[: len(texts)]
        held = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            has = found[:, i // 8] >> np.uint8(i % 8) & np.uint8(1)
            held[:, i] = np.bincount(rows, has, len(texts))[: len(texts)]
        each = np.maximum(total, 1)[:, None]
        share = np.clip((held / each - self.false) / (1 - self.false), 0, 1)
        best = share.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        known = (total > 0) & bool(self.languages)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, share[np.arange(len(texts)), best] if self.languages else 0.0, 0.0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1):
        names = np.array(batch.column(0).to_pylist(), object)
        hashes, rows = ngrams(batch.column(1).to_pylist())
        for name in set(names):
            grams, n = np.unique(hashes[(names == name)[rows]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def fit_languages(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", most_rows: int = 2000, margin: float = 0.2
) -> LanguageFilter:
    """Learn a filter from labelled texts.

    About ``most_rows`` texts of each language are read, chosen by a hash of
    the text. A language's filter holds all n-grams of its texts but those whose
    share there is under ``margin`` of their largest share in any language:
    they come from names and passages in other languages. Rows without text or
    language are skipped.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({})
    chance = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most_rows / n)]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < chance * (1 << 20))
    counts = map_batches(sample, _counted, "lang string, gram long, n long").groupBy("gram").pivot("lang", sorted(sizes)).agg(F.sum("n"))
    counts = materialize(counts).na.fill(0).toDF("gram", *[f"l{i}" for i in range(len(sizes))])
    from_each = [f"l{i}" for i in range(len(sizes))]
    totals = counts.agg(*[F.greatest(F.sum(c), F.lit(1)).alias(c) for c in from_each]).first()
    shares = counts.select("gram", *[(F.col(c) / totals[c]).alias(c) for c in from_each])
    most: Column = F.greatest(*from_each, F.lit(0.0))
    grams = {}
    for column, name in zip(from_each, sorted(sizes)):
        chosen = shares.where((F.col(column) > 0) & (F.col(column) >= margin * most)).select("gram").toArrow()
        grams[name] = int64s(chosen["gram"]).view(np.uint64)
    return LanguageFilter.build(grams)


def predict_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from the whole text alone.

    ``und`` with score 0 is returned for a text that is null or has no letter.
    Ids may be null or repeated; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: one mask for each position

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, 1 << 19):
            names, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, run, "doc_id long, lang_pred string, score double")
