"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a maximal run of bytes other than the six ASCII white-space characters,
#: which is also what bytes.split() splits on.
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def in_fold(id_column: Column | str, folds: int, fold: int) -> Column:
    """Whether a row's id, hashed as text, falls into one of `folds` equal folds.
    Rows without an id are in no fold."""
    c = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About `rows` random rows of df, or all of them if it has fewer."""
    total = df.count()
    return df if total <= rows else df.sample(fraction=rows / total, seed=seed)


class WordCache:
    """Token ids of whole texts, with each distinct word encoded once in a worker.

    Fits byte-level models, which always split before a single blank between two characters
    that aren't white space: a text is cut there, and each blank goes with the word after it.
    A text's new words are encoded in one go and told apart by the tokens that begin with a
    blank, which `opens` marks by id. After `limit` words (some 200 bytes each) all but the first
    `keep` are forgotten; frequent words are among the first to be met.
    """

    _BESIDE_SPACE = re.compile(r" \s|\s ")
    _SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, encode: Callable[[str], Sequence[int]], opens: np.ndarray, limit: int = 900_000, keep: int = 0):
        self.encode, self.opens, self.limit, self.keep = encode, opens, limit, keep
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        padded = text.startswith(" ") or text.endswith(" ") or self._BESIDE_SPACE.search(text)
        first, *rest = self._SINGLE_BLANK.split(text) if padded else text.split(" ")
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.keep))
        new = list(set(rest).difference(self.known))
        if padded:  # words with further blanks inside
            self.known.update((w, self._packed(" " + w)) for w in new if " " in w)
            new = [w for w in new if " " not in w]
        if new:
            packed = self._packed(" " + " ".join(new))
            starts = (4 * np.flatnonzero(self.opens[np.frombuffer(packed, dtype="<u4")])).tolist()
            self.known.update((w, packed[a:b]) for w, a, b in zip(new, starts, [*starts[1:], len(packed)], strict=True))
        return self._packed(first) + b"".join(map(self.known.__getitem__, rest))

    def _packed(self, text: str) -> bytes:
        return np.array(self.encode(text), dtype="<u4").tobytes()
