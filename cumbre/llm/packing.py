"""Packs tokenised documents into sequences of a fixed length, planned on a histogram of lengths.

A document is its ids and an end mark. One that is longer than a sequence is cut into pieces of
full length; the first piece takes what is left over. How many pieces there are of each length is
all that the plan needs: best-fit decreasing runs over these counts and yields, for each length,
ranges of ranks with the sequences and offsets they go to. Each piece then takes the slot of its
rank among the pieces of its length. The plan's size depends on the sequence length only.

Null texts count as empty: a single end mark. Repeated rows are packed one by one. An empty table
gives an empty result.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumbre.llm.text import WordCache
from cumbre.session import scratch_path

BLANK = "\u0120"  # how byte-level vocabularies write a blank

_words: dict[int, WordCache] = {}


def _tokenizer(definition: str) -> WordCache:
    """One tokeniser for each worker process; it keeps its known words between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    key = hash(definition)
    if key not in _words:
        model = Tokenizer.from_str(definition)
        model.encode_special_tokens = True  # their strings in a text are ordinary text
        _words.clear()
        vocabulary = model.get_vocab()
        opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        opens[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
        _words[key] = WordCache(lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids, opens, limit=700_000, keep=400_000)
    return _words[key]


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, piece, start, length and ids (packed little-endian 32-bit) of each piece,
    and part and nth: the task that made it and its number among that task's pieces of its length."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, task = _tokenizer(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64).tolist()
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                rows = batch.slice(row, 500)
                at, piece, start, length, nth, ids = [], [], [], [], [], []
                for i, text in enumerate(rows.column(1).to_pylist()):
                    raw = model.ids(text or "") + end
                    total = len(raw) // 4
                    cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        for column, value in ((at, i), (piece, k), (start, a), (length, b - a), (nth, seen[b - a]), (ids, raw[4 * a : 4 * b])):
                            column.append(value)
                        seen[b - a] += 1
                columns = [rows.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start, length, [task] * len(at), nth)] + [pa.array(ids, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "part", "nth", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, part long, nth long, ids binary")


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Rows (length, first rank, ranks, first sequence, pieces of that length in each sequence,
    offset of the first of them). Sequences of equal contents are handled as one group.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    space: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in space if r >= length), default=None)
            if room is None:
                fit = size // length
                room, group = size, (opened, -(-left // fit))
                opened += group[1]
            else:
                group = space[room].pop()
                if not space[room]:
                    del space[room]
            first, n = group
            each = room // length
            full = min(n, left // each)
            if full:
                slots.append((length, rank, full * each, first, each, size - room))
                space.setdefault(room - each * length, []).append((first, full))
                rank, left = rank + full * each, left - full * each
            if full < n and 0 < left:  # fewer than one sequence takes
                slots.append((length, rank, left, first + full, left, size - room))
                space.setdefault(room - left * length, []).append((first + full, 1))
                rank, left, full = rank + left, 0, full + 1
            if full < n:
                space.setdefault(room, []).append((first + full, n - full))
    return slots


def pack(cut: DataFrame, size: int) -> DataFrame:
    """Adds sequence_id and offset to pieces that have columns length, part and nth.

    The pieces are written once to the session's shared folder, which fixes their ranks; leave
    out the ids beforehand where only the places are wanted.
    """
    spark = cut.sparkSession
    path = scratch_path(spark, "pieces")
    cut.write.option("compression", "zstd").parquet(path)
    cut = spark.read.parquet(path)
    by_part = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(counts, size), "length long, first_rank long, ranks long, first_sequence long, each long, first_offset long")
    nth = F.col("rank") - F.col("first_rank")
    ranked = cut.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return (
        ranked.join(F.broadcast(slots), "length").where((nth >= 0) & (nth < F.col("ranks")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("first_offset") + nth % F.col("each") * F.col("length"))
        .select(*[c for c in cut.columns if c not in ("part", "nth")], "sequence_id", "offset")
    )
