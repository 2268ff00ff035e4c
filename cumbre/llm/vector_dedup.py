"""Near-duplicate vectors by cosine: navigable small-world graphs per shard, searched from every shard.

Vectors are compared only within their group (a label). A group's distinct vectors are dealt into
shards of at most about `shard` rows. Each shard gets a hierarchy of graphs: every layer holds some
sixteen times the nodes of the one above it, and links join a node to close nodes that lie in
different directions. A search goes down the layers and keeps a beam of the closest nodes found.

How wide the beam must be is audited for each shard: queries made up at exactly the least cosine
from known nodes are compared with a full scan, and the beam is doubled until the wanted share of
links is found. A query whose beam holds nothing but links may have more of them, so it scans
the whole shard, as do all if no beam passes the audit. Every link found is checked by its cosine
in double precision. Each pair of shards is searched once, and a pair counts for both its vectors.
From each search come the number of links per vector and only such links as connect something new,
so a dense group of copies yields a tree instead of all pairs.

Equal vectors are searched once and counted as often as they occur. Vectors that are null, zero, or
hold null or non-finite components link with nothing, nor do rows without id or group, and vectors of
different length are never compared. Rows that share an id belong together. An empty table gives an
empty result. Existing columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumbre.llm.components import connected_components
from cumbre.llm.nearest import matrix, usable

LINKS, GROWTH, TOP = 16, 16, 64  # links of a node, growth from layer to layer, nodes in the highest one
SLICE = 256  # queries searched at once


def _closest(nodes: np.ndarray, scores: np.ndarray, n: int, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    return tuple(np.take_along_axis(v, order, axis=1) for v in (nodes, scores, *more))


def walk(x: np.ndarray, links: np.ndarray, q: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nodes closest to each query that links lead to from its start nodes, with cosines.

    All queries advance together, each by its four best nodes not yet followed; -1 is no node."""
    rows = np.arange(len(q))
    seen = np.zeros((len(q), len(x) + 1), dtype=bool)
    seen[:, -1] = True
    nodes = np.full((len(q), max(beam, start.shape[1])), -1)
    scores = np.full(nodes.shape, -np.inf)
    nodes[:, : start.shape[1]] = start
    scores[:, : start.shape[1]] = np.where(start >= 0, np.einsum("id,ijd->ij", q, x[start]), -np.inf)
    seen[rows[:, None], start] = True
    nodes, scores = _closest(nodes, scores, beam)
    waiting = scores > -np.inf
    while len(rows := np.flatnonzero(waiting.any(axis=1))):
        best = np.argsort(~waiting[rows], axis=1, kind="stable")[:, :4]  # beams are sorted by cosine
        follow = np.where(np.take_along_axis(waiting[rows], best, axis=1), np.take_along_axis(nodes[rows], best, axis=1), -1)
        waiting[rows[:, None], best] = False
        near = np.where(follow[:, :, None] >= 0, links[follow], -1).reshape(len(rows), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        at, column = np.nonzero(new)
        found = np.full(near.shape, -np.inf)
        found[at, column] = np.einsum("id,id->i", q[rows[at]], x[near[at, column]])
        merged = _closest(np.hstack([nodes[rows], near]), np.hstack([scores[rows], found]), beam, np.hstack([waiting[rows], new]))
        nodes[rows], scores[rows], waiting[rows] = merged
    return nodes, scores


def search(x: np.ndarray, layers: list[np.ndarray], q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Down the layers, from the closest nodes of the highest one."""
    top = q @ x[: len(layers[0])].T
    start = np.argsort(-top, axis=1)[:, :4]
    for links in layers[1:-1]:
        start = walk(x, links, q, start, 8)[0]
    return walk(x, layers[-1], q, start, beam)


def spread_links(x: np.ndarray, own: np.ndarray, nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """LINKS of the given nodes for each row of own: first those closer to it than to any chosen before, then the closest."""
    nodes, scores = _closest(nodes, scores, nodes.shape[1])
    apart = x[nodes] @ x[nodes].transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, dtype=bool)
    for i in range(nodes.shape[1]):
        rival = np.where(chosen[:, :i], apart[:, i, :i], -np.inf).max(axis=1, initial=-np.inf)
        chosen[:, i] = (scores[:, i] > rival) & (chosen.sum(axis=1) < LINKS)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
    picked = np.where(np.take_along_axis(scores, order, axis=1) > -np.inf, np.take_along_axis(nodes, order, axis=1), -1)
    return np.pad(picked, ((0, 0), (0, LINKS - picked.shape[1])), constant_values=-1)


def _link_back(x: np.ndarray, links: np.ndarray, batch: np.ndarray) -> None:
    """Lets the nodes that a batch has linked to link back, as far as they have or make room."""
    source, target = np.repeat(batch, LINKS), links[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    score = np.einsum("id,id->i", x[source], x[target])
    order = np.lexsort((-score, target))
    source, target, score = source[order], target[order], score[order]
    first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    turn = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
    group = np.cumsum(turn == 0) - 1
    nodes, scores = np.full((len(first), LINKS), -1), np.full((len(first), LINKS), -np.inf)
    room = turn < LINKS
    nodes[group[room], turn[room]], scores[group[room], turn[room]] = source[room], score[room]
    for at in range(0, len(first), SLICE):
        own = target[first[at : at + SLICE]]
        old = links[own]
        known = (old[:, :, None] == nodes[at : at + SLICE][:, None, :]).any(axis=2) | (old < 0)
        closeness = np.where(known, -np.inf, np.einsum("id,ijd->ij", x[own], x[old]))
        links[own] = spread_links(x, own, np.hstack([old, nodes[at : at + SLICE]]), np.hstack([closeness, scores[at : at + SLICE]]))


def build(x: np.ndarray, beam: int = 48) -> list[np.ndarray]:
    """Layers of links, from the highest to the one with all nodes. A layer holds the first nodes of
    the next; unit vectors in x must come in random order."""
    sizes = [len(x)]
    while sizes[-1] > TOP:
        sizes.append(-(-sizes[-1] // GROWTH))
    top = np.arange(sizes[-1])
    close = x[top] @ x[top].T
    np.fill_diagonal(close, -np.inf)
    layers = [spread_links(x, top, np.tile(top, (len(top), 1)), close)]
    for size in sizes[-2::-1]:
        links = np.full((size, LINKS), -1)
        links[: len(layers[-1])] = layers[-1]
        done = len(layers[-1])
        while done < size:
            batch = np.arange(done, min(size, done + min(SLICE, done)))
            nodes, scores = search(x, [*layers, links], x[batch], beam)
            beside = x[batch] @ x[batch].T
            np.fill_diagonal(beside, -np.inf)
            beside_nodes, beside = _closest(np.tile(batch, (len(batch), 1)), beside, LINKS)
            links[batch] = spread_links(x, batch, np.hstack([nodes, beside_nodes]), np.hstack([scores, beside]))
            _link_back(x, links, batch)
            done += len(batch)
        layers.append(links)
    return layers


def links_of(x: np.ndarray, layers: list[np.ndarray], q: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of q, node) with a cosine of at least `least`; a beam as wide as x scans all of it."""
    scan = np.ones(len(q), dtype=bool)
    row = node = np.zeros(0, np.int64)
    if beam < len(x):
        nodes, scores = search(x, layers, q, beam)
        scan = scores[:, -1] >= least
        row, at = np.nonzero((scores >= least) & ~scan[:, None])
        node = nodes[row, at]
    if scan.any():
        more, all_nodes = np.nonzero(q[scan] @ x.T >= least)
        row, node = np.r_[row, np.flatnonzero(scan)[more]], np.r_[node, all_nodes]
    return row, node


def audited_beam(x: np.ndarray, layers: list[np.ndarray], least: float, recall: float, audits: int = SLICE) -> int:
    """The narrowest beam that finds the wanted share of the links of queries at the least cosine from some nodes."""
    rng = np.random.default_rng(len(x))
    near = x[rng.choice(len(x), min(audits, len(x)), replace=False)]
    aside = rng.standard_normal(near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    q = (least + 1e-9) * near + np.sqrt(max(1 - (least + 1e-9) ** 2, 0)) * aside
    true = np.count_nonzero(q @ x.T >= least)
    beam = 32
    while beam * LINKS < len(x) and len(links_of(x, layers, q, least, beam)[0]) < recall * true:
        beam *= 2
    return beam if beam * LINKS < len(x) else len(x)  # wider beams would compare more than a scan


def _connecting(up: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Of the pairs (a, b) some that connect all that they connect; `up` leads from nodes to those that stand for them."""
    while (up[up] != up).any():
        up[:] = up[up]
    _, first = np.unique(np.minimum(up[a], up[b]) * len(up) + np.maximum(up[a], up[b]), return_index=True)
    kept = []
    for i, j in zip(a[first].tolist(), b[first].tolist()):
        p, q = i, j
        while up[p] != p:
            p = up[p]
        while up[q] != q:
            q = up[q]
        if p != q:
            up[max(p, q)] = min(p, q)
            kept.append((i, j))
    return kept


def near_duplicates(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                    shard: int = 20_000, recall: float = 0.99) -> DataFrame:
    """Adds n_links, the number of other vectors linked directly, and component_id, the smallest id
    that links lead to, the row's own included."""
    v, key = F.col("_v"), ["_group", "_dims"]
    rows = vectors.withColumns({"_v": F.col(vector_col).cast("array<double>"), "_group": F.col(group_col)})
    rows = rows.withColumn("_v", F.when(usable(v) & F.col("_group").isNotNull() & F.col(id_col).isNotNull(), v))
    distinct = rows.where("_v is not null").groupBy("_group", "_v").agg(F.min(id_col).cast("long").alias("id"), F.count("*").alias("n"))
    distinct = distinct.withColumn("_dims", F.size("_v")).checkpoint()
    sizes = distinct.groupBy(*key).agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    dealt = distinct.join(sizes, key).withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))
    kind = dict(dealt.dtypes)["_group"]

    def to_graph(names: tuple, table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table.column("id").to_numpy(), kind="stable")))
        table = table.take(pa.array(np.random.default_rng(7).permutation(len(table))))
        x = matrix(table.column("_v"))
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        layers = build(x)
        own = [[layer[i].tolist() for layer in layers if i < len(layer)] for i in range(len(x))]
        columns = [pa.array(c) for c in (np.arange(len(x)), np.full(len(x), audited_beam(x, layers, least, recall)))]
        return pa.table([*(table.column(c) for c in (*key, "shards", "shard", "id", "n")), *columns, pa.array(list(x), pa.list_(pa.float64())),
                         pa.array(own, pa.list_(pa.list_(pa.int64())))], [*key, "shards", "shard", "id", "n", "at", "beam", "x", "links"])

    graphs = dealt.groupBy(*key, "shard").applyInArrow(
        to_graph, f"_group {kind}, _dims int, shards int, shard int, id long, n long, at long, beam long, x array<double>, links array<array<bigint>>").checkpoint()
    searched = graphs.withColumn("by", F.explode(F.sequence("shard", F.col("shards") - 1)))
    queries = graphs.drop("links", "beam").withColumnRenamed("shard", "by").withColumn("shard", F.explode(F.sequence(F.lit(0), "by")))

    def find(names: tuple, graph: pa.Table, asked: pa.Table) -> pa.Table:
        graph, asked = graph.sort_by("at"), asked.sort_by("at")
        x, q = matrix(graph.column("x")), matrix(asked.column("x"))
        own, links = graph.column("links").to_pylist(), []
        for depth in range(len(own[-1]), len(own[0]) + 1):  # a node lacks the layers above its highest
            links.append(np.array([node[-depth] for node in own if len(node) >= depth]))
        same = names[2].as_py() == names[3].as_py()
        ids = np.r_[graph.column("id").to_numpy(), asked.column("id").to_numpy()]
        times = np.r_[graph.column("n").to_numpy(), asked.column("n").to_numpy()]
        count, up, kept = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for at in range(0, len(q), SLICE):
            row, node = links_of(x, links[::-1], q[at : at + SLICE], least, graph.column("beam")[0].as_py())
            row += at
            if same:
                row, node = row[node < row], node[node < row]
            other = row if same else row + len(x)
            np.add.at(count, other, times[node])
            np.add.at(count, node, times[other])
            kept += _connecting(up, node, other)
        a, b = np.array(kept, np.int64).reshape(-1, 2).T
        some = np.flatnonzero(count)
        return pa.table([np.r_[ids[some], ids[a]], np.r_[count[some], np.zeros(len(a), np.int64)], pa.array(np.r_[ids[some], ids[b]])], ["a", "n", "b"])

    cell = [*key, "shard", "by"]
    found = searched.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(find, "a long, n long, b long").checkpoint()
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    joined = connected_components(found.where("a != b").select("a", "b")).withColumnRenamed("node", "id")
    known = distinct.join(linked, "id", "left").join(joined, "id", "left").select(
        "_group", "_v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    result = rows.drop("n_links", "component_id").join(known, ["_group", "_v"], "left")
    return result.select(*[c for c in vectors.columns if c not in ("n_links", "component_id")], F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", F.col(id_col).cast("long")).alias("component_id"))
