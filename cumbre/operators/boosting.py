"""Gradient-boosted trees for several targets at once, with the features spread over tasks.

Trees grow level by level. Every task holds some features of all training samples as small bin
numbers, finds the best split of each node among its features, and says which samples it would
send to the left. The driver keeps a gradient and a node for each sample, picks the best offer per
node, and asks for the next level, for all targets in the same job. So a level costs one short job
without a shuffle, however many features and targets there are. Samples must be bounded in number
by the caller, as the driver holds some 20 bytes for each.

Splits and leaves follow second-order boosting of the log loss: a leaf's value is -G / (H + l2) for
the sums G and H of its samples' gradients and curvatures.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Boosting:
    rounds: int = 300
    depth: int = 6
    rate: float = 0.05
    sample_share: float = 0.8  # of samples and of features that a tree looks at
    feature_share: float = 0.8
    positive_weight: float = 10.0
    bins: int = 32
    l2: float = 1.0
    least_curvature: float = 1.0  # of the samples in each part of a split
    seed: int = 42


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one per row: samples go left where their feature is at most the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        levels = self.value.shape[1].bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(levels):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


@dataclass(frozen=True)
class _Block:
    target: str
    first: int  # number of the first feature
    edges: np.ndarray  # features x bins; inf where a feature has fewer values
    bins: np.ndarray  # features x samples


def _binned(target: str, first: int, x: np.ndarray, bins: int) -> _Block:
    edges = np.full((x.shape[1], bins), np.inf)
    number = np.empty(x.shape[::-1], np.uint8)
    for i, column in enumerate(x.T.astype(np.float64)):
        cuts = np.unique(np.quantile(column, np.arange(1, bins) / bins))
        edges[i, : len(cuts)] = cuts
        number[i] = np.searchsorted(cuts, column)
    return _Block(target, first, edges, number)


def _offers(block: _Block, node: np.ndarray, nodes: int, slopes: np.ndarray, usable: np.ndarray, s: Boosting) -> tuple[np.ndarray, ...]:
    """For every node the best gain among the block's features, its feature and threshold, and which samples go left."""
    features, bins = block.edges.shape
    gain, feature, cut = np.full(nodes, -np.inf), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    looked_at = np.flatnonzero(usable[block.first : block.first + features])
    seen = np.flatnonzero(slopes[1])  # a tree's samples; the others have no weight
    first_cell, (g_of, h_of) = node[seen].astype(np.int64) * bins, slopes[:, seen].astype(np.float64)
    at_once = max(1, (1 << 20) // (nodes * bins))
    for a in range(0, len(looked_at), at_once):
        part = looked_at[a : a + at_once]
        g, h = np.empty((2, len(part), nodes * bins))
        for i, f in enumerate(part):
            cell = first_cell + block.bins[f][seen]
            g[i], h[i] = np.bincount(cell, g_of, nodes * bins), np.bincount(cell, h_of, nodes * bins)
        g, h = (sums.reshape(-1, nodes, bins).cumsum(axis=2) for sums in (g, h))
        all_g, all_h = g[:, :, -1:], h[:, :, -1:]
        better = g * g / (h + s.l2) + (all_g - g) ** 2 / (all_h - h + s.l2) - all_g**2 / (all_h + s.l2)
        better[(h < s.least_curvature) | (all_h - h < s.least_curvature)] = -np.inf
        flat = better.transpose(1, 0, 2).reshape(nodes, -1)
        best = flat.argmax(axis=1)
        found = flat[np.arange(nodes), best]
        new = found > gain
        gain[new], feature[new], cut[new] = found[new], part[best[new] // bins], best[new] % bins
    left = block.bins[feature[node], np.arange(len(node))] <= cut[node]
    return gain, block.first + feature, block.edges[feature, cut], np.packbits(left)


class _Growing:
    """The state of one target's ensemble in the driver."""

    def __init__(self, label: np.ndarray, features: int, s: Boosting):
        self.s, self.label, self.features = s, label, features
        self.weight = np.where(label == 1, s.positive_weight, 1.0)
        self.total, self.rng, self.done = np.zeros(len(label)), np.random.default_rng(s.seed), []

    def start_tree(self) -> None:
        s, p = self.s, 1 / (1 + np.exp(-self.total))
        weight = self.weight * (self.rng.random(len(p)) < s.sample_share)
        self.slopes = np.stack([weight * (p - self.label), weight * p * (1 - p)]).astype(np.float32)
        self.usable = np.zeros(self.features, dtype=bool)
        self.usable[self.rng.permutation(self.features)[: max(1, round(s.feature_share * self.features))]] = True
        self.node = np.zeros(len(p), np.int64)
        self.feature, self.threshold = [], []

    def split(self, offers: list[tuple[np.ndarray, ...]]) -> None:
        """Nodes without a gain keep all their samples on the left."""
        gains = np.stack([o[0] for o in offers])
        best, nodes = gains.argmax(axis=0), np.arange(gains.shape[1])
        split = gains.max(axis=0) > 0
        self.feature.append(np.where(split, np.stack([o[1] for o in offers])[best, nodes], 0))
        self.threshold.append(np.where(split, np.stack([o[2] for o in offers])[best, nodes], np.inf))
        left = np.stack([np.unpackbits(o[3], count=len(self.node)) for o in offers])[best[self.node], np.arange(len(self.node))] == 1
        self.node = 2 * self.node + (split[self.node] & ~left)

    def end_tree(self) -> None:
        g, h = (np.bincount(self.node, w, 2**self.s.depth) for w in self.slopes)
        value = -self.s.rate * g / (h + self.s.l2)
        self.total += value[self.node]
        self.done.append((np.concatenate(self.feature), np.concatenate(self.threshold), value))


def _blocks(samples: DataFrame, features: int, targets: list[str], s: Boosting) -> RDD:
    """Every target's features in blocks of one width, each in a partition of its own."""
    spark = samples.sparkSession
    width = max(8, -(-features * len(targets) // spark.sparkContext.defaultParallelism))
    slices = -(-features // width)
    place = {t: i * slices for i, t in enumerate(targets)}
    parts = F.array(*[F.struct(F.lit(a).alias("first"), F.slice("features", a + 1, width).alias("x")) for a in range(0, features, width)])

    def to_bins(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table.column("row").to_numpy(), kind="stable")))
        x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        b = _binned("", 0, x, s.bins)
        return pa.table([table.column("target")[:1], table.column("first")[:1], pa.array([b.edges.tobytes()]), pa.array([b.bins.tobytes()])],
                        ["target", "first", "edges", "bins"])

    binned = samples.select("target", "row", F.inline(parts)).groupBy("target", "first").applyInArrow(to_bins, "target string, first int, edges binary, bins binary")

    def block(r) -> tuple[int, _Block]:
        edges = np.frombuffer(r["edges"]).reshape(-1, s.bins)
        return place[r["target"]] + r["first"] // width, _Block(r["target"], r["first"], edges, np.frombuffer(r["bins"], np.uint8).reshape(len(edges), -1))

    return binned.rdd.map(block).partitionBy(len(targets) * slices, int).values().persist()


def fit(samples: DataFrame, settings: Boosting = Boosting()) -> dict[str, Trees]:
    """An ensemble for each target. Columns: target, label (0 or 1) and features, an array of one length
    without nulls. Targets whose samples all have one label are left out."""
    s = settings
    samples = samples.withColumn("row", F.xxhash64("label", "features")).select("target", "row", "label", "features").persist()
    labels = samples.select("target", "row", "label").toPandas().sort_values("row", kind="stable")
    labels = {t: own["label"].to_numpy() for t, own in labels.groupby("target") if own["label"].nunique() == 2}
    if not labels:
        samples.unpersist()
        return {}
    samples_used = samples.where(F.col("target").isin(list(labels)))
    features = len(samples_used.first()["features"])
    blocks = _blocks(samples_used, features, list(labels), s)
    growing = {t: _Growing(label, features, s) for t, label in labels.items()}
    for _ in range(s.rounds):
        for g in growing.values():
            g.start_tree()
        for level in range(s.depth):
            asked = {t: (g.node.astype(np.min_scalar_type(2**level)), 2**level, g.slopes, g.usable) for t, g in growing.items()}
            offers = blocks.map(lambda b, asked=asked: (b.target, _offers(b, *asked[b.target], s))).collect()
            for t, g in growing.items():
                g.split([o for name, o in offers if name == t])
        for g in growing.values():
            g.end_tree()
    blocks.unpersist()
    samples.unpersist()
    return {t: Trees(*(np.stack(part) for part in zip(*g.done))) for t, g in growing.items()}


def probability(trees: Trees, features: Column) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for x in batches:
            yield pa.array(trees.probability(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)) if len(x) else [], pa.float64())

    return score(features)


def save(spark: SparkSession, trees: Trees, path: str) -> None:
    rows = [(i, f.tolist(), t.tolist(), v.tolist()) for i, (f, t, v) in enumerate(zip(trees.feature, trees.threshold, trees.value))]
    spark.createDataFrame(rows, "round int, feature array<int>, threshold array<double>, value array<double>").write.parquet(path)


def load(spark: SparkSession, path: str) -> Trees:
    rows = spark.read.parquet(path).orderBy("round").collect()
    return Trees(*(np.array([r[c] for r in rows]) for c in ("feature", "threshold", "value")))
