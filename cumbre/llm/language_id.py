"""Language identification with a bit-sliced Bloom filter over letter n-grams.

The filter is a table of rows, one bit per language in each row. An n-gram selects a few rows;
their bitwise AND is the set of languages that contain it, so one lookup answers for all
languages at once. A text's n-grams are looked up, the bits of each language are counted, the
count is corrected for the false positives that a filter of that fill is expected to give, and
the language with the largest corrected count wins.

Texts: null or without any letter gives `und` with score 0. A text whose n-grams are in no
filter gets the most frequent language of the training rows, with score 0. Ties go to the more
frequent language, then to the smaller name. Repeated rows are predicted, and learned from, one by one.
An empty table gives an empty result; without labelled rows every text gets `und`. An existing
column named like `into` is replaced.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4  # bytes; they fit one 32-bit number
HASHES = 2
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters become spaces; bytes of other characters stay.
_LETTERS_ONLY = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))


def grams(text: str) -> np.ndarray:
    """A number for each letter's n-gram: the byte before it, itself and the two after it."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b"  "
    b = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    if len(b) < GRAM:
        return b[:0]
    g = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return g[b[1:-2] != 32]


def _rows(g: np.ndarray, bits: int) -> list[np.ndarray]:
    return [((g ^ (g >> np.uint32(15))) * m) >> np.uint32(32 - bits) for m in _MULTIPLIERS]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]  # the most frequent first
    bits: int  # the table has 2**bits rows
    table: np.ndarray  # rows x bytes; bit i of a row belongs to language i
    false_positive: np.ndarray  # by language

    def counts(self, g: np.ndarray) -> np.ndarray:
        """Corrected number of n-grams contained in each language."""
        first, *others = _rows(g, self.bits)
        hit = self.table[first]
        for r in others:
            hit &= self.table[r]
        n = len(self.languages)
        if hit.shape[1] == 1:
            by_mask = np.bincount(hit[:, 0], minlength=256)
            found = by_mask @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")[:, :n]
        else:
            found = np.unpackbits(hit, axis=1, bitorder="little")[:, :n].sum(axis=0)
        return np.maximum(0, (found - len(g) * self.false_positive) / (1 - self.false_positive))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        g = grams(text)
        if not self.languages or not len(g):
            return self.languages[0] if self.languages else UNKNOWN, 0.0
        c = self.counts(g)
        best = int(c.argmax())
        return self.languages[best], float(min(1.0, c[best] / len(g)))


def fit(train: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 4000) -> LanguageFilter:
    """Builds the filter from labelled rows.

    At most about `rows_per_language` rows of each language are read, drawn at random; a language contains
    every n-gram of its rows. That bounds what reaches the driver. The filter has at least eight times as many
    rows as a language has n-grams, so at most an eighth of a language's bits is set by each hash.
    """
    labelled = train.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    size = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(size, key=lambda x: (-size[x], x))
    code = {x: i for i, x in enumerate(languages)}

    def find_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[int, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                parts.setdefault(code[lang], []).append(grams(text))
            for k, found in parts.items():
                g = np.unique(np.concatenate(found))
                yield pa.record_batch([pa.array(np.full(len(g), k, np.int32)), pa.array(g.astype(np.int64))], ["k", "gram"])

    sampled = labelled.sampleBy("lang", {x: min(1.0, rows_per_language / n) for x, n in size.items()}, seed=7)
    kept = sampled.mapInArrow(find_grams, "k int, gram long").distinct().toPandas()
    bits = max(16, int(8 * kept["k"].value_counts().max()).bit_length()) if len(kept) else 1

    table = np.zeros((1 << bits, max(1, -(-len(languages) // 8))), dtype=np.uint8)
    for k, g in kept.groupby("k")["gram"]:
        for r in _rows(g.to_numpy().astype(np.uint32), bits):
            table[r, k // 8] |= np.uint8(1 << k % 8)
    fill = np.array([(table[:, k // 8] >> np.uint8(k % 8) & 1).mean() for k in range(len(languages))])
    return LanguageFilter(languages, bits, table, fill**HASHES)


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text", into: str = "language") -> DataFrame:
    """Adds a struct column `into` with the predicted language and its score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [pa.field("lang", pa.string()), pa.field("score", pa.float64())]

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.predict(x) for x in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in found], f.type) for i, f in enumerate(fields)], fields=fields)

    return docs.withColumn(into, predict.asNondeterministic()(F.col(text_col)))
