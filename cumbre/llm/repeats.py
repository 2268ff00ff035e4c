"""Finds repeated passages across a table of documents without comparing documents in pairs.

A window is a fixed number of consecutive units (words or bytes) of one document. Each window is
known by an anchor: of the short grams inside it, the one with the smallest hash. Equal windows
have equal anchors, so they meet wherever rows are grouped by anchor, and neighbouring windows
mostly share one, so a passage needs few rows. A maximal stretch of windows with one anchor
position is a run; it has at most as many windows as there are grams in a window.

The work has four steps:

1. Each block of documents reports which anchors it has.
2. Anchors that occur once drop out, and with them all text that cannot repeat.
3. The runs of the other anchors meet by anchor, each distinct run of a block once, where a
   resolver decides for the first occurrence of each run which of its windows begin earlier
   elsewhere.
4. Each block marks its documents accordingly.

All steps read one shuffle of the documents. Inside a passage that very many documents share, runs
are equal and cost one row for each block, not for each document. At its edges they also hold each
document's own text and differ. An anchor with very many different runs is therefore given up: its
windows stand alone, each with a hash of the whole window as its anchor. Equal windows still meet,
those that occur once drop out in step 2, and no task gets all runs of a common phrase. A sample of
the documents tells which anchors these are. They are marked in a table of fixed size, where others may
share their bit; that decides where windows meet, not what is found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructField, StructType

from cumbre.llm.text import byte_texts

BLOCK_BYTES, BUCKET_BYTES = 2 << 20, 4 << 20  # text for each group of documents, and of runs
MEETING = 2000  # about as many different runs of one anchor may meet in one task
CROWDED_BITS = 1 << 22  # of the table that marks those anchors
SAMPLED = 32  # one in so many documents is looked at to find anchors with more
TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
REPORTED = "bucket long, block long, anchors binary, again binary"
ANSWERED = "block long, bucket long, anchors binary"
SENT = "bucket long, block long, run binary, anchor binary, ids binary, place binary, size long, texts binary"
RESOLVED = "block long, run binary, mask binary"
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
LAST = np.iinfo(np.int64).max  # stands for a null id: after all others
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@dataclass
class Units:
    """The units of several texts, one after another."""

    text: bytes
    start: np.ndarray  # of each unit in text
    end: np.ndarray
    first: np.ndarray  # of each document: its first unit, and at last the number of units
    hashes: np.ndarray


def byte_units(texts: list[bytes]) -> Units:
    text = b"".join(texts)
    at = np.arange(len(text) + 1)
    return Units(text, at[:-1], at[1:], np.cumsum([0, *map(len, texts)]), _BYTES[np.frombuffer(text, dtype=np.uint8)])


def word_units(texts: list[bytes]) -> Units:
    text = b" ".join(texts)
    b = np.frombuffer(text, dtype=np.uint8)
    letter = (b != 32) & ((b < 9) | (b > 13))
    change = np.diff(letter.astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if not len(start):
        return Units(text, start, end, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    within = np.arange(len(b)) - np.repeat(np.r_[0, start], np.diff(np.r_[0, start, len(b)]))
    powers = np.cumprod(np.full(int((end - start).max()) + 1, _ODD, dtype=np.uint64))
    value = np.where(letter, _BYTES[b] * powers[np.minimum(within, len(powers) - 1)], np.uint64(0))
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return Units(text, start, end, np.searchsorted(start, begins), _mix(np.add.reduceat(value, start)))


@dataclass
class Runs:
    """Stretches of windows with one anchor: document, first unit, number of windows, anchor's hash."""

    doc: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_runs(units: Units, window: int, gram: int) -> Runs:
    """`gram` is a power of two. Between grams of equal hash the leftmost is the anchor."""
    n = len(units.hashes) - window + 1
    if n <= 0:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64)))
    h, size, power = units.hashes, 1, np.array([_ODD])
    while size < gram:
        h = h[:-size] * power + h[size:]
        size, power = 2 * size, power * power
    h = _mix(h)
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    grams, size = window - gram + 1, 1
    while 2 * size <= grams:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    at = (np.minimum(least[:n], least[grams - size : grams - size + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(units.first) - 1), np.diff(units.first))
    whole = doc[:n] == doc[window - 1 :]
    change = np.r_[True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1]) | (doc[1:n] != doc[: n - 1])]
    first = np.flatnonzero(change)
    windows = np.diff(np.r_[first, n])
    inside = whole[first]
    first = first[inside]
    return Runs(doc[first], first, windows[inside], h[at[first]])


def window_hashes(units: Units, first: np.ndarray, window: int) -> np.ndarray:
    h = np.zeros(len(first), dtype=np.uint64)
    for i in range(window):
        h = h * _ODD + units.hashes[first + i]
    return _mix(h)


def stand_alone(units: Units, runs: Runs, window: int, crowded: np.ndarray) -> Runs:
    """The runs, but those with a crowded anchor as single windows with anchors of their own."""
    place = runs.anchor % np.uint64(CROWDED_BITS)
    apart = crowded[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1
    if not apart.any():
        return runs
    times = np.where(apart, runs.windows, 1)
    run = np.repeat(np.arange(len(times)), times)
    first = runs.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    anchor, alone = runs.anchor[run], apart[run]
    anchor[alone] = window_hashes(units, first[alone], window)
    return Runs(runs.doc[run], first, np.where(alone, 1, runs.windows[run]), anchor)


@dataclass(frozen=True)
class Search:
    """What counts as a repeat, and how the runs that meet are resolved.

    `resolve` gets distinct runs as lists of units (bytes, or words joined by one space), in the
    order of their first occurrence, and that occurrence's document id. It returns, for each run,
    the windows (bit i for the i-th) that begin earlier in another run.
    """

    units: Callable[[list[bytes]], Units]
    window: int
    gram: int
    within_document: bool  # whether an earlier place in the same document counts
    resolve: Callable[[list[bytes], np.ndarray], np.ndarray]


@dataclass
class Block:
    """One group of documents with its runs, in the same order whenever it is built anew."""

    search: Search
    order: np.ndarray  # of the given rows
    ids: np.ndarray
    units: Units
    runs: Runs

    @classmethod
    def of(cls, search: Search, rows: pa.Table, crowded: np.ndarray) -> Block:
        ids, texts = rows.column("id").to_pylist(), byte_texts(rows.column("text"))
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        units = search.units([texts[i] for i in order])
        runs = stand_alone(units, find_runs(units, search.window, search.gram), search.window, crowded)
        return cls(search, np.array(order), np.array([ids[i] for i in order]), units, runs)

    def texts(self, runs: np.ndarray) -> list[bytes]:
        first = self.runs.first[runs]
        last = first + self.runs.windows[runs] + self.search.window - 2
        text = self.units.text
        found = [text[a:b] for a, b in zip(self.units.start[first].tolist(), self.units.end[last].tolist())]
        return found if self.search.units is byte_units else [b" ".join(x.split()) for x in found]

    def distinct(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Runs with one of the anchors, the number of each one's text, each text's first run, and the texts.

        Runs are ordered by document id and place, so a text's first run is its first occurrence."""
        runs = np.flatnonzero(np.isin(self.runs.anchor, anchors))
        which, texts = numbered(self.texts(runs))
        return runs, which, runs[np.unique(which, return_index=True)[1]], texts


def numbered(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """A number for each text, equal for equal ones, and the distinct texts by number."""
    number: dict[bytes, int] = {}
    return np.array([number.setdefault(t, len(number)) for t in texts], dtype=np.int64), list(number)


def _packed(rows: list[tuple], fields: str) -> pa.Table:
    names, kinds = zip(*(f.split() for f in fields.split(", ")))
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.table([pa.array(c, TYPES[k]) for c, k in zip(columns, kinds)], names=list(names))


def _numbers(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]


def crowded_anchors(rows: DataFrame, search: Search, blocks: int) -> np.ndarray:
    """A table of bits that marks the anchors with more than about MEETING different runs."""
    def look(table: pa.Table) -> pa.Table:
        units = search.units(byte_texts(table.column("text")))
        runs = find_runs(units, search.window, search.gram)
        # the first and the last window overlap, so they tell the whole run
        ends = [window_hashes(units, x, search.window) for x in (runs.first, runs.first + runs.windows - 1)]
        return pa.table({"anchor": runs.anchor.view(np.int64), "run": (ends[0] * _ODD + ends[1]).view(np.int64)})

    some = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(SAMPLED)) == 0).select("text", F.pmod("block", F.lit(1 + blocks // SAMPLED)).alias("part"))
    many = some.groupBy("part").applyInArrow(look, "anchor long, run long").distinct().groupBy("anchor").count().where(F.col("count") > MEETING // SAMPLED)
    marked = many.select(F.col("anchor").bitwiseAND(F.lit(CROWDED_BITS - 1)).alias("bit")).distinct().toArrow().column(0).to_numpy()
    table = np.zeros(CROWDED_BITS, dtype=bool)
    table[marked] = True
    return np.packbits(table, bitorder="little")


def remove_repeats(docs: DataFrame, search: Search, finish: Callable[[Units, int, np.ndarray], tuple], result: str,
                   id_col: str, text_col: str, into: str) -> DataFrame:
    """Adds a struct column `into` of type `result` with what `finish` makes of each document.

    `finish` gets the block's units, the document's number in it, and a mask of the units to remove.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    blocks, buckets = (1 + size // x for x in (BLOCK_BYTES, BUCKET_BYTES))
    key = F.col(id_col).cast("long")
    others = [c for c in docs.columns if c not in (text_col, into)]
    rows = docs.select(
        F.struct(*others).alias("row"), F.coalesce(key, F.lit(int(LAST))).alias("id"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(key, F.when(key.isNull(), F.col(text_col))), F.lit(blocks)).alias("block"))
    crowded = crowded_anchors(rows, search, blocks)

    def by_bucket(anchors: np.ndarray) -> list[tuple[int, np.ndarray]]:
        bucket = (anchors % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        return [(int(bucket[part[0]]), part) for part in np.split(order, cuts) if len(part)]

    def report(table: pa.Table) -> pa.Table:
        anchors, times = np.unique(Block.of(search, table, crowded).runs.anchor, return_counts=True)
        block = table.column("block")[0].as_py()
        # a bucket's size is bounded, so half of the hash tells its anchors apart; a mix-up costs a look, no more
        return _packed([(b, block, (anchors[part] >> np.uint64(32)).astype("<u4").tobytes(), (times[part] > 1).tobytes())
                        for b, part in by_bucket(anchors)], REPORTED)

    def share(table: pa.Table) -> pa.Table:
        anchors = _numbers(table.column("anchors"), "<u4")
        again = np.concatenate(_numbers(table.column("again"), "?"))
        value, which, times = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
        shared = (times > 1) | (np.bincount(which, weights=again) > 0)
        bucket = table.column("bucket")[0].as_py()
        out = []
        for block, mine in zip(table.column("block").to_pylist(), anchors):
            kept = mine[shared[np.searchsorted(value, mine)]]
            if len(kept):
                out.append((block, bucket, kept.tobytes()))
        return _packed(out, ANSWERED)

    def shared_anchors(block: Block, answers: pa.Table) -> np.ndarray:
        own = np.unique(block.runs.anchor)
        code = (own % np.uint64(buckets)) << np.uint64(32) | own >> np.uint64(32)
        told = [np.uint64(b) << np.uint64(32) | a.astype(np.uint64) for b, a in zip(answers.column("bucket").to_pylist(), _numbers(answers.column("anchors"), "<u4"))]
        return own[np.isin(code, np.concatenate(told))] if told else own[:0]

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _packed([], SENT)
        block = Block.of(search, table, crowded)
        _, _, first, texts = block.distinct(shared_anchors(block, answers))
        if not texts:
            return _packed([], SENT)
        doc, anchor = block.runs.doc[first], block.runs.anchor[first]
        ids, place = block.ids[doc], block.runs.first[first] - block.units.first[doc]
        number, out = table.column("block")[0].as_py(), []
        for b, part in by_bucket(anchor):
            mine = [texts[i] for i in part.tolist()]
            raw = np.array([len(t) for t in mine], "<u4").tobytes() + b"".join(mine)
            fields = (first[part].astype("<u4"), (anchor[part] >> np.uint64(32)).astype("<u4"), ids[part].astype("<i8"), place[part].astype("<u4"))
            out.append((b, number, *(x.tobytes() for x in fields), len(raw), pa.compress(raw, "zstd", asbytes=True)))
        return _packed(out, SENT)

    def resolve(table: pa.Table) -> pa.Table:
        run, anchor, ids, place = (np.concatenate(_numbers(table.column(c), t)) for c, t in (("run", "<u4"), ("anchor", "<u4"), ("ids", "<i8"), ("place", "<u4")))
        texts: list[bytes] = []
        sizes = [len(x) // 4 for x in table.column("run").to_pylist()]
        for n, size, packed in zip(sizes, table.column("size").to_pylist(), table.column("texts").to_pylist()):
            raw = pa.decompress(packed, size, "zstd", asbytes=True)
            ends = (4 * n + np.cumsum(np.frombuffer(raw, "<u4", n))).tolist()
            texts += [raw[a:b] for a, b in zip([4 * n, *ends], ends)]
        which, distinct = numbered(texts)
        # the first occurrence of each distinct text: smallest id, then smallest place
        order = np.lexsort((place, ids, which))
        head = order[np.unique(which[order], return_index=True)[1]]
        own_place = place if search.within_document else np.zeros_like(place)
        later = (ids > ids[head][which]) | (ids == ids[head][which]) & (own_place > own_place[head][which])
        # only texts whose anchor has several can have windows in common
        _, group, several = np.unique(anchor[head], return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(several[group] > 1)
        mixed = mixed[np.lexsort((place[head][mixed], ids[head][mixed]))]
        masks = np.zeros(len(head), dtype=np.uint64)
        if len(mixed):
            masks[mixed] = search.resolve([distinct[i] for i in mixed.tolist()], ids[head][mixed])
        mask = np.where(later, ALL, masks[which])
        out, a = [], 0
        for block, n in zip(table.column("block").to_pylist(), sizes):
            told = a + np.flatnonzero(mask[a : a + n])
            if len(told):
                out.append((block, run[told].tobytes(), mask[told].tobytes()))
            a += n
        return _packed(out, RESOLVED)

    def mark(block: Block, verdicts: pa.Table) -> np.ndarray:
        """Which units lie in a window that begins earlier elsewhere."""
        change = np.zeros(len(block.units.hashes) + 1, dtype=np.int64)
        told, masks = (np.concatenate([np.zeros(0, t), *_numbers(verdicts.column(c), t)]) for c, t in (("run", "<u4"), ("mask", "<u8")))
        anchor, times = np.unique(block.runs.anchor, return_counts=True)
        runs, which, head, texts = block.distinct(np.concatenate([anchor[times > 1], block.runs.anchor[told]]))
        if not texts:
            return change[:-1] > 0
        mask = np.zeros(len(texts), dtype=np.uint64)
        mask[np.searchsorted(head, told)] = masks
        doc, place = block.ids[block.runs.doc], block.runs.first - block.units.first[block.runs.doc]
        copied = head[which]
        later = doc[runs] > doc[copied]
        if search.within_document:
            later |= (doc[runs] == doc[copied]) & (place[runs] > place[copied])
        found = np.where(later, ALL, mask[which])
        first, windows = block.runs.first[runs], block.runs.windows[runs]
        for i in range(int(windows.max())):
            at = first[(windows > i) & (found >> np.uint64(i) & np.uint64(1) == 1)] + i
            change[at] += 1
            change[at + search.window] -= 1
        return np.cumsum(change[:-1]) > 0

    def complete(table: pa.Table, verdicts: pa.Table) -> pa.Table:
        block = Block.of(search, table, crowded)
        removed = mark(block, verdicts)
        done = _packed([finish(block.units, i, removed) for i in range(len(block.ids))], result)
        row = table.column("row").take(pa.array(block.order))
        return pa.table([row, done.to_struct_array()], names=["row", "result"])

    def by_block(side: DataFrame) -> PandasCogroupedOps:
        return rows.groupBy("block").cogroup(side.groupBy("block"))

    answers = rows.groupBy("block").applyInArrow(report, REPORTED).groupBy("bucket").applyInArrow(share, ANSWERED)
    verdicts = by_block(answers).applyInArrow(send, SENT).groupBy("bucket").applyInArrow(resolve, RESOLVED)
    kind = StructType([rows.schema["row"], StructField("result", StructType.fromDDL(result))])
    return by_block(verdicts).applyInArrow(complete, kind).select("row.*", F.col("result").alias(into))
