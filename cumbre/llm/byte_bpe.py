"""Byte-level BPE: encoding by recursive halves, decoding by concatenation.

Text is cut by the split pattern; no token spans two matches, so a text's ids are the
concatenation of its matches' ids. Within a match, encoding is a tree: each half is encoded by
itself, and two neighbours are joined by re-encoding a window around their border. The window
grows until its outermost tokens come out unchanged. This proves that the rest is right as well:
a sequence of tokens is the encoding of its bytes exactly if every two adjacent tokens are the
encoding of theirs, and then every adjacent pair has been confirmed, either within one side or
within the window.

Null texts count as empty and give no ids. Very long matches, such as a million equal letters,
take a logarithmic number of joins instead of a quadratic merge loop.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumbre.llm.text import WordCache

#: The split pattern of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of up to so many bytes are merged directly.
LEAF = 16
#: So many merged leaves and windows are remembered, as words share many of them.
REMEMBERED = 100_000
#: Rows handled at a time, which bounds a worker's memory.
SLICE = 500


class BytePairEncoder:
    def __init__(self, rank_file: bytes):
        """`rank_file`: lines of a token in base64 and its rank."""
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT)
        opens = np.zeros(max(self.tokens) + 1, dtype=bool)
        opens[[rank for token, rank in self.ranks.items() if token.startswith(b" ")]] = True
        self.words = WordCache(self.encode, opens, limit=600_000)
        self.merge = lru_cache(REMEMBERED)(self._merge)
        self.window = lru_cache(REMEMBERED)(lambda *ids: self._merge(b"".join([self.tokens[i] for i in ids])))

    def _merge(self, text: bytes) -> list[int]:
        """Joins the adjacent pair of the lowest rank, the leftmost first, as long as there is one."""
        ranks = self.ranks
        parts = [text[i : i + 1] for i in range(len(text))]
        costs = [ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < 1 << 60:
            i = costs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i < len(costs):
                costs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 60)
            if i:
                costs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 60)
        return [ranks[p] for p in parts]

    def tree(self, text: bytes) -> list[int]:
        """Ids of one match, by halves. A token is its own encoding."""
        if (whole := self.ranks.get(text)) is not None:
            return [whole]
        if len(text) <= LEAF:
            return self.merge(text)
        middle = len(text) // 2
        return self.join(self.tree(text[:middle]), self.tree(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of the concatenation of two encoded texts."""
        reach = 1
        while True:
            a, b = left[-reach:], right[:reach]
            window = self.window(*a, *b)
            if (window[0] == a[0] or len(a) == len(left)) and (window[-1] == b[-1] or len(b) == len(right)):
                return left[:-reach] + window + right[reach:]
            reach *= 2

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split.findall(text):
            raw = piece.encode("utf-8", "replace")
            whole = self.ranks.get(raw)
            ids += self.tree(raw) if whole is None else [whole]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(shared) -> BytePairEncoder:
    """One encoder for each worker process and vocabulary; it keeps its known words between tasks."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(shared.value)
    return _encoders[key]


def encode(docs: DataFrame, rank_file: bytes, text_col: str = "text", into: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text as an array column."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in texts:
            for row in range(0, len(batch), SLICE):
                ids = [encoder.words.ids(t or "") for t in batch.slice(row, SLICE).to_pylist()]
                ends = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))

    return docs.withColumn(into, run.asNondeterministic()(F.col(text_col)))


def decode(tokens: DataFrame, rank_file: bytes, ids_col: str = "ids", into: str = "bytes") -> DataFrame:
    """Adds the bytes that each array of ids stands for; null counts as no ids."""
    shared = tokens.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def run(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in ids:
            for row in range(0, len(batch), SLICE):
                part = batch.slice(row, SLICE)
                size = np.array(part.value_lengths().fill_null(0))
                flat, ends = part.flatten().to_numpy(), np.cumsum(size)
                yield pa.array([encoder.decode(flat[b - n : b].tolist()) for b, n in zip(ends.tolist(), size.tolist())], pa.binary())

    return tokens.withColumn(into, run.asNondeterministic()(F.col(ids_col)))

