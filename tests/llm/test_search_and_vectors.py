"""Ranked search, near-duplicate vectors and whitening against plain versions. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from oracle import assert_same

from cumbre.llm import jobs, lexical_search, vector_dedup, whitening
from cumbre.llm.lexical_sql import RANKED_DOCUMENTS


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, query, k):
    counts = {i: Counter(words(t)) for i, t in docs if words(t)}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    scores = Counter()
    for term in words(query):
        held = sum(term in c for c in counts.values())
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        for i, c in counts.items():
            scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * (25 + 75 * c.total() * n_docs // n_words)))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


def test_ranking_matches_a_plain_one(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "x_y", "Straße", "a\x00b", "10%"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 90)))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 420)] + [(420, None), (421, ""), (422, "?! --"), (423, "w1 " * 30_000)]
    common = rng.choices(vocabulary, k=12)
    asked = [(i, " ".join(common[: rng.randint(0, 12)] + rng.choices(vocabulary, k=5))) for i in range(25)] + [(25, None), (26, "unseen"), (27, "w1 w1 W1")]
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    right = spark.createDataFrame(asked + asked[:3], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "NODE_VALUES", 100)
    for block in (200_000, 40):
        found = {}
        for r in lexical_search.search(left, right, k=7, block=block).orderBy("query", "rank").collect():
            found.setdefault(r["query"], []).append((r["id"], r["score"]))
            assert r["rank"] == len(found[r["query"]])
        assert found == {i: best for i, q in asked if (best := plain_ranking(docs, q, 7))}
    assert lexical_search.search(left.limit(0), right).count() == 0 == lexical_search.search(left, right.limit(0)).count()


def test_plan_shares_common_terms():
    queries = [[0, 1, 2, 3, 9], [3, 2, 1, 0, 8], [0, 1, 2, 3], [5, 5, 5, 5], [5, 5], []]
    sums, parts = lexical_search.sharing_plan(queries, 10)
    held = [Counter([i]) for i in range(10)]
    for a, b in sums:
        held.append(held[a] + held[b])
    assert [sum((held[i] for i in p), Counter()) for p in parts] == [Counter(q) for q in queries]
    assert len(parts[2]) == 1 and len(sums) + sum(max(len(p) - 1, 0) for p in parts) < sum(max(len(q) - 1, 0) for q in queries)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ranked_documents_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tables = {t: f"read_parquet('{root}/{t}.parquet')" for t in ("documents", "benchmark")}
    assert_same(jobs.ranked_documents(spark, root), root, RANKED_DOCUMENTS.format(**tables))


ODD = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] * 24, [1.0], []]


def near_vectors():
    """Chains, clusters and equal vectors in two labels, one of them large."""
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1500, 24))
    x[100:400] = x[0] + 0.15 * rng.standard_normal((300, 24))  # many near copies
    x[400:450] = x[1]
    for i in range(500, 520):  # each link of the chain is close to the next one only
        x[i] = x[i - 1] + 0.35 * np.linalg.norm(x[i - 1]) * (step := rng.standard_normal(24)) / np.linalg.norm(step)
    for i in range(600, 700, 2):
        x[i] = 3 * x[i + 1] + 0.02 * rng.standard_normal(24)
    return x, np.where(np.arange(1500) % 7 == 0, 2, 1)


@pytest.mark.parametrize("shard", [20_000, 350])
def test_near_vectors_match_a_full_comparison(spark, shard):
    x, label = near_vectors()
    rows = [(i, v.tolist(), int(c), "x") for i, (v, c) in enumerate(zip(x, label))]
    rows += [(2000 + i, v, 1, "x") for i, v in enumerate(ODD)] + [(3000, x[0].tolist(), None, "x"), (3001, [2.0], 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string").repartition(4)
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(vectors, shard=shard).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(x))
    while (new := np.where(close, root, len(x)).min(axis=1)).tolist() != root.tolist():
        root = new
    assert set(found) == {r[0] for r in rows}
    links = np.array([found[i]["n_links"] for i in range(len(x))])
    assert (links <= close.sum(axis=1) - 1).all() and links.sum() >= 0.99 * (close.sum() - len(x))
    assert np.mean([found[i]["component_id"] == root[i] for i in range(len(x))]) >= 0.99
    assert all((found[i]["n_links"], found[i]["component_id"]) == (1 if i in (2005, 3001) else 0, min(i, 2005) if i in (2005, 3001) else i) for i in found if i >= 2000)
    assert vector_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_distinct_vectors_keep_one_of_each_group(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = jobs.distinct_vectors(spark, root)
    assert out.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert out.where("kept != (vec_id = component_id) or (n_links = 0 and not kept)").count() == 0
    assert out.count() == spark.read.parquet(f"{root}/embeddings.parquet").count()


def test_whitened_vectors_match_an_eigen_decomposition(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((900, 12)) * np.r_[5, 3, 3, np.ones(9)] @ np.linalg.qr(rng.standard_normal((12, 12)))[0]
    x[:, 11] = 0.5  # no variance
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(0, x[0].tolist(), 0)] + [(2000 + i, v, 0) for i, v in enumerate(ODD)]
    steps = spark.createDataFrame(rows, "vec_id long, v array<double>, x int").repartition(3).withColumn("x", whitening.to_steps(whitening.F.col("v")))
    model = whitening.fit(steps.select("x"), components=20)
    whole = np.floor(1024 * np.r_[x, x[:1]]).astype(np.int64) + 100_000
    n = len(whole)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert model.n == n and len(model.variances) == 11 and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:11], rtol=1e-11) and np.isclose(model.total, values.sum())
    assert np.allclose(np.abs((vectors[:, ::-1][:, :11] * model.axes).sum(axis=0)), 1, atol=1e-11)
    out = {r["vec_id"]: r["out"] for r in whitening.whiten(steps, model, "x", into="out").collect()}
    assert all(out[i] is None for i in range(2000, 2000 + len(ODD))) and len(out) == 900 + len(ODD)
    away = n * whole - whole.sum(axis=0)
    assert [out[i]["deviation"] for i in range(900)] == (away[:900] ** 2).sum(axis=1).tolist()
    assert np.allclose([out[i]["values"] for i in range(900)], away[:900] / n @ model.axes / np.sqrt(model.variances))


def test_whitening_without_variance_or_with_equal_variances(spark):
    def fit(rows):
        return whitening.fit(spark.createDataFrame([(r,) for r in rows], "x array<long>"))
    corners = [[a, b, c] for a in (-5, 5) for b in (-5, 5) for c in (-5, 5)]
    assert np.allclose(fit(corners).variances, [25] * 3) and fit(corners).identity_error < 1e-9
    assert len(fit([[1, 2]] * 4).variances) == 0 == len(fit([[7, 8, 9]]).variances)
    assert fit([None, []]) is None
    flat = spark.createDataFrame([([7, 8, 9],)], "x array<long>")
    assert whitening.whiten(flat, whitening.fit(flat), "x").first()["whitened"] == (0, [])
    huge = spark.createDataFrame([([2**49],), ([-(2**49)],)], "x array<long>")
    assert [r[0] for r in whitening.whiten(huge, whitening.fit(huge), "x").select("whitened.deviation").collect()] == [None, None]


def test_whitened_vectors_have_a_row_for_each_component(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = jobs.whitened_vectors(spark, root).toPandas()
    z = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert z.shape[1] == 8 and np.allclose(np.cov(z.T, bias=True), np.eye(8), atol=1e-9)
    assert out["explained"].between(0, 1).all() and (out["n"] == len(z)).all()
