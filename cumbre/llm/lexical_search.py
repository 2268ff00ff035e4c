"""Ranks documents for many queries at once, adding up what queries share only once.

A term's worth in a document grows with its occurrences there and falls with the document's
length and with the number of documents that hold it; a query's score is the sum over its terms,
repeats included. All scores are integers, so sums may be regrouped without changing them.

Queries often share terms. `sharing_plan` mines them for such common parts: nodes that stand side
by side in several queries are merged into a new node, again and again. The nodes form a directed
graph from terms over partial sums to queries. Documents are read twice: the first time their
terms are counted, the second time each node is computed once for a slice of documents, however
many queries use it, and every task keeps its best documents for each query.

Queries are handled in blocks of at most `block` terms, so what travels to the tasks is bounded.
Texts that are null or without terms count nowhere, nor are documents without an id returned, but
they count as documents. Equal scores go to the smaller id. Repeated documents are ranked one by
one. Rows of one query id make up one query; repeated rows count once. Other columns are ignored,
and empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cumbre.llm.text import byte_texts

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
_AS_TERM = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
NODE_VALUES = 1 << 24  # numbers held at once while scoring


def terms(text: bytes) -> list[bytes]:
    return text.translate(_AS_TERM).split()


def sharing_plan(queries: list[list[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Sums to be computed in turn, and for each query the nodes that it adds up.

    Nodes below `n_terms` are terms; node n_terms + i is the sum of the two nodes of the i-th pair.
    Each pass sorts the nodes of every query by the number of queries that hold them, which brings
    widely shared ones together, and merges neighbours that stand together in several queries.
    """
    sums: list[tuple[int, int]] = []
    while True:
        held = Counter(node for query in queries for node in set(query))
        queries = [sorted(query, key=lambda node: (-held[node], node)) for query in queries]
        together = Counter(pair for query in queries for pair in set(zip(query, query[1:])))
        made: dict[tuple[int, int], int] = {}
        merged = []
        for query in queries:
            out, i = [], 0
            while i < len(query):
                here, after = (together[tuple(query[j : j + 2])] for j in (i, i + 1))
                if here > 1 and here >= after:
                    out.append(made.setdefault((query[i], query[i + 1]), n_terms + len(sums) + len(made)))
                    i += 2
                else:
                    out.append(query[i])
                    i += 1
            merged.append(out)
        if not made:
            return sums, queries
        sums, queries = sums + list(made), merged


def _count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """id, length in terms, and the known terms of each document with their occurrences."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in byte_texts(batch.column(1)):
                words = terms(text)
                counts = Counter(words)
                own = counts.keys() & number.keys()
                lengths.append(len(words))
                found.append([number[w] for w in own])
                times.append([counts[w] for w in own])
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                                  ["id", "length", "terms", "times"])

    return docs.mapInArrow(count, "id long, length long, terms array<int>, times array<int>").where("length > 0")


class _Best:
    """The k highest scores of one query so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        bar = self.scores[-1] if len(self.scores) == self.k else 1
        if len(near := np.flatnonzero(scores >= max(bar, 1))):
            ids, scores = np.r_[self.ids, ids[near]], np.r_[self.scores, scores[near]]
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def _score_slice(length: np.ndarray, row: np.ndarray, term: np.ndarray, times: np.ndarray, weight: np.ndarray,
                 n_docs: int, n_words: int, sums: list[tuple[int, int]]) -> list[np.ndarray | None]:
    """The value of every node for a slice of documents; None where it is 0 for all of them."""
    size = 25 + (75 * length * n_docs) // n_words
    worth = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * size[row]))
    order = np.argsort(term, kind="stable")
    row, term, worth = row[order], term[order], worth[order]
    value: list[np.ndarray | None] = [None] * len(weight)
    starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.zeros(0, np.int64)
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(term)]):
        column = np.zeros(len(length), np.int64)
        column[row[a:b]] = worth[a:b]
        value[term[a]] = column
    for left, right in sums:
        a, b = value[left], value[right]
        value.append(b if a is None else a if b is None else a + b)
    return value


def _search_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    number = {word: i for i, word in enumerate(sorted({w for _, words in queries for w in words}))}
    counted = _count_terms(docs, number).checkpoint()
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(number))], np.int64)
    sums, parts = sharing_plan([[number[w] for w in words] for _, words in queries], len(number))
    shared = docs.sparkSession.sparkContext.broadcast((weight, sums, parts, [q for q, _ in queries]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, sums, parts, names = shared.value
        best = [_Best(k) for _ in names]
        rows = max(64, NODE_VALUES // (len(weight) + len(sums)))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                ids, length, found, times = batch.slice(at, rows).columns
                row = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
                value = _score_slice(length.to_numpy(), row, found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), weight, n_docs, n_words, sums)
                for own, nodes in zip(best, parts):
                    if present := [value[node] for node in nodes if value[node] is not None]:
                        own.add(ids.to_numpy(), reduce(np.add, present))
        ids = np.concatenate([b.ids for b in best])
        yield pa.record_batch([pa.array(np.repeat(names, [len(b.ids) for b in best]).astype(np.int64)), pa.array(ids), pa.array(np.concatenate([b.scores for b in best]))],
                              ["query", "id", "score"])

    return counted.where("id is not null").mapInArrow(score, "query long, id long, score long")


def _blocks(queries: Iterator[Row], most: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    block, room = [], most
    for r in queries:
        words = [w for text in r["texts"] for w in terms(text.encode())]
        if block and len(words) > room:
            yield block
            block, room = [], most
        if words:
            block.append((r["query"], words))
            room -= len(words)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", block: int = 200_000) -> DataFrame:
    """The k best documents of every query with a score above 0: query, rank (from 1), id, score."""
    texts = queries.where(F.col(query_col).isNotNull()).groupBy(F.col(query_col).cast("long").alias("query"))
    texts = texts.agg(F.sort_array(F.collect_set(query_text_col)).alias("texts"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = [_search_block(docs, b, k) for b in _blocks(texts.toLocalIterator(), block)]
    if not found:
        return docs.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "id", "score")
