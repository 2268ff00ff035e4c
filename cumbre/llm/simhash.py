"""Near-duplicates by SimHash fingerprints, joined by walking a binary trie against itself.

Two fingerprints that differ in at most k bits agree in at least one of k + 1 slices. Each
fingerprint is therefore rotated k + 1 times, so that each slice comes first once, and
fingerprints that share the first slice form one trie below that common prefix. A trie is joined
with itself from the top: pairs of nodes descend together, each pair carries the number of bits
in which its two prefixes differ, and a pair that exceeds the budget is dropped with everything
below it.

A prefix shared by more than `chunk` fingerprints is dealt out over several tasks, each joining
two chunks. From each task only links that still connect something new are returned, so a dense
group yields a spanning tree instead of all pairs.

Texts: null counts as empty; texts without words have fingerprint 0 and are linked like others.
A null id never becomes a group's id unless all ids of the group are null.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumbre.llm.components import connected_components
from cumbre.llm.text import byte_texts

BITS = 64
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """A bit is 1 if it is set in more than half of the hashes of the text's shingles."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())], dtype=np.uint64
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.array([fingerprint(t, shingle) for t in byte_texts(batch)], dtype=np.uint64).view(np.int64))

    return docs.withColumn(into, of.asNondeterministic()(F.col(text_col)))


def trie_pairs(values: np.ndarray, groups: np.ndarray, side: np.ndarray, top: int, budget: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values that differ in at most `budget` bits, within each group.

    `values` are sorted within sorted `groups`, and a group's values agree in the first `top`
    bits. `side` is 0 where a group is joined with itself, or 1 and 2 for the two chunks that
    are joined with each other. A node is a range of the sorted values.
    """
    key = np.stack([groups, side], axis=1)
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)]) if len(values) else np.zeros(0, np.int64)
    last = np.r_[first[1:], len(values)][: len(first)]
    own = np.flatnonzero(side[first] == 0)
    cross = np.flatnonzero((side[first[:-1]] == 1) & (side[first[1:]] == 2) & (groups[first[:-1]] == groups[first[1:]])) if len(first) > 1 else own[:0]
    stack = [(top, *(np.r_[x[own], x[cross]] for x in (first, last)), *(np.r_[x[own], x[cross + 1]] for x in (first, last)), np.zeros(len(own) + len(cross), np.int64))]
    while stack:
        bit, a, a_end, b, b_end, apart = stack.pop()
        if len(a) > most:  # depth first over large frontiers, which bounds the memory
            half = len(a) // 2
            stack += [(bit, *(x[:half] for x in (a, a_end, b, b_end, apart))), (bit, *(x[half:] for x in (a, a_end, b, b_end, apart)))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if bit == BITS:
            single[:] = True  # values are distinct, so the ranges hold one value each
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= budget)
        if near.any():
            yield x[near], y[near]
        a, a_end, b, b_end, apart = (v[~single] for v in (a, a_end, b, b_end, apart))
        if not len(a):
            continue
        middle_a, middle_b = _split(values, a, a_end, bit), _split(values, b, b_end, bit)
        same = (a == b) & (a_end == b_end)
        children = [
            (a, middle_a, b, middle_b, apart),
            (middle_a, a_end, middle_b, b_end, apart),
            (a, middle_a, middle_b, b_end, apart + 1),
            (middle_a[~same], a_end[~same], b[~same], middle_b[~same], apart[~same] + 1),
        ]
        a, a_end, b, b_end, apart = (np.concatenate(v) for v in zip(*children))
        alive = (a < a_end) & (b < b_end) & (apart <= budget) & ~((a == b) & (a_end - a == 1) & (b_end - b == 1))
        if alive.any():
            stack.append((bit + 1, *(v[alive] for v in (a, a_end, b, b_end, apart))))


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where, in each sorted range, the given bit (0 is the highest) turns from 0 to 1."""
    mask = np.uint64(1 << (BITS - 1 - bit))
    lo, hi = lo.copy(), hi.copy()
    while (open_ := np.flatnonzero(lo < hi)).size:
        middle = (lo[open_] + hi[open_]) // 2
        one = (values[middle] & mask) != 0
        hi[open_[one]] = middle[one]
        lo[open_[~one]] = middle[~one] + 1
    return lo


def spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """The pairs that connect two parts of 0..n-1 not connected before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for left, right in pairs:
        for x, y in zip(left.tolist(), right.tolist()):
            if (p := root(x)) != (q := root(y)):
                parent[p] = q
                kept.append((x, y))
    return kept


def near_links(fingerprints: DataFrame, distance: int = 3, chunk: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `distance` bits apart.

    `fingerprints` has one column of distinct signed 64-bit values."""
    width = BITS // (distance + 1)
    f = F.col(fingerprints.columns[0])
    rotated = [F.shiftleft(f, i * width).bitwiseOR(F.shiftrightunsigned(f, BITS - i * width)) if i else f for i in range(distance + 1)]
    entries = fingerprints.select(F.posexplode(F.array(*rotated)).alias("turn", "value")).withColumn(
        "prefix", F.concat_ws(":", "turn", F.shiftrightunsigned("value", BITS - width)))
    size = entries.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > chunk)
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    mine = F.pmod(F.xxhash64("value"), chunks).cast("int")
    partners = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(
        F.least(other, "mine").alias("i"), F.greatest(other, "mine").alias("j"),
        F.when(other == F.col("mine"), 0).when(F.col("mine") < other, 1).otherwise(2).alias("side")))
    dealt = (
        entries.join(size, "prefix", "left")
        .withColumns({"chunks": F.coalesce(chunks, F.lit(1)), "mine": F.coalesce(mine, F.lit(0))})
        .select("turn", "value", "prefix", F.explode(partners).alias("pair"))
        .select("turn", "value", F.xxhash64("prefix", "pair.i", "pair.j").alias("group"), F.col("pair.side").alias("side"))
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        turn, value, group, side = (c.to_numpy() for c in table.columns)
        value = value.view(np.uint64)
        order = np.lexsort((value, side, group))
        turn, value, group, side = (x[order] for x in (turn, value, group, side))
        links = spanning(len(value), trie_pairs(value, group, side, width, distance))
        x, y = np.array(links, dtype=np.int64).reshape(-1, 2).T
        back = ((np.uint64(BITS) - turn[x].astype(np.uint64) * np.uint64(width)) % np.uint64(BITS)).astype(np.uint64)
        turned = [((v << back) | (v >> ((np.uint64(BITS) - back) % np.uint64(BITS)))).view(np.int64) for v in (value[x], value[y])]
        yield pa.record_batch([pa.array(v) for v in turned], ["a", "b"])

    return dealt.repartition("group").mapInArrow(join, "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", fingerprint_col: str = "fingerprint", distance: int = 3) -> DataFrame:
    """One row for every distinct fingerprint: fingerprint, group (a fingerprint that stands for
    its component) and component_id, the smallest id of any document that can be reached over
    links of at most `distance` bits."""
    distinct = docs.groupBy(F.col(fingerprint_col).alias("fingerprint")).agg(F.min(id_col).alias("least")).checkpoint()
    roots = connected_components(near_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return grouped.join(smallest, "root").select("fingerprint", F.col("root").alias("group"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keeps the document with the smallest id (null last) of each group of near-duplicates.

    Rows of a group that share the smallest id are told apart by a hash of their text, and rows
    equal in both count as one. All columns of docs stay as they are.
    """
    key = ["no_id", "id", "text_hash"]
    marked = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_col).isNull().alias("no_id"),
        F.coalesce(F.col(id_col), F.lit(0)).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    prints = add_fingerprint(marked.withColumn("text", F.col("row")[text_col]), "text", shingle).select(*key, "fingerprint").checkpoint()
    ids = prints.select(F.when(~F.col("no_id"), F.col("id")).alias("id"), "fingerprint")
    groups = near_groups(ids, "id", "fingerprint", distance)
    winners = prints.join(groups, "fingerprint").groupBy("group").agg(F.min(F.struct(*key)).alias("first")).select("first.*")
    once = marked.withColumn("nth", F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))).where("nth = 1")
    return once.join(winners, key, "left_semi").select("row.*")
