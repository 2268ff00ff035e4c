"""Vector search against brute force, and URL rules against SQL and a plain version."""

import os
import re

import numpy as np
import pytest
from oracle import assert_same

from cumbre.llm import jobs
from cumbre.llm.nearest import nearest
from cumbre.llm.url_filter import judge_urls
from cumbre.llm.url_sql import URL_VERDICTS


def test_nearest_reaches_most_of_the_true_ones(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 32))
    x = (centres[rng.integers(12, size=3000)] + 0.7 * rng.standard_normal((3000, 32))).round(4)
    x[1000:1600] = x[0]  # one vector makes up a fifth of the rows
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(3001, None, 0), (3002, [0.0] * 32, 0), (3003, [float("nan")] * 32, 0), (3004, [1.0], 0), (None, [1.0] * 32, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 3000"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for q, got in found.items():
        score = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -score)).tolist() if i != q][:10]
        assert len(got) == 10 and np.allclose([s for _, s in got], score[[i for i, _ in got]])
        hits += len({i for i, _ in got} & set(order))
    assert hits >= 0.9 * 10 * len(found)
    equal = [i for i, _ in found[1000] if i == 0 or 1000 < i < 1600]
    assert len(equal) > 5 and equal == [0, *range(1001, 1600)][: len(equal)]  # ties go to the smaller id
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_recall_holds_without_clusters_in_a_larger_table(spark):
    x = np.random.default_rng(4).standard_normal((6000, 48)).round(4)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["id"]) for r in nearest(vectors, vectors.where("vec_id % 60 = 0"), k=10).collect()}
    true = {(q, i) for q in range(0, 6000, 60) for i in [i for i in np.argsort(-(x @ x[q])).tolist() if i != q][:10]}
    assert len(found) == len(true) == 1000 and len(found & true) >= 900


BLOCK, ALLOW = ["net/", "a.com/x/"], ["b.net/en/", "org/", "a.com/x/y/"]
URLS = [
    None, "", "b.net/en/", "http://", "http://b.net", "http://b.net/en", "http://b.net/en/", "HTTP://Sub.B.NET/en/1?q=/de/#/", "http://b.net/de/",
    "http://xb.net/en/", "https://a.com/x/1", "https://w.a.com/x/y/z", "https://a.com/xy/", "https://a.com?x=/x/", "http://é.ORG/\n", "http://net/",
    "http://q.org/" + "s/" * 5000, "http://x.com/http://b.net/",
]


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in BLOCK + ALLOW if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, "block" if rule in BLOCK else "allow"


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)] * 2, "page_id long, url string, rule string")
    out = judge_urls(pages, BLOCK, ALLOW).collect()
    assert len(out) == 2 * len(URLS)
    for r in out:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain(URLS[r["page_id"]]), r
    assert judge_urls(pages, [], []).where("verdict = 'allow' and rule is null").count() == 2 * len(URLS)
    assert judge_urls(pages.limit(0), BLOCK, ALLOW).count() == 0
    with pytest.raises(ValueError):
        judge_urls(pages, ["a.com"], [])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_url_verdicts_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.url_verdicts(spark, root), root, URL_VERDICTS.format(pages=f"read_parquet('{root}/pages.parquet')"))


def test_equal_scores_go_to_the_smaller_id(spark):
    x = np.random.default_rng(6).integers(-1, 2, (400, 16)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(7)
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 10 = 0"), k=20, lists=6, probes=6).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    asked = [q for q in range(0, 400, 10) if x[q].any()]
    usable = np.flatnonzero(x.any(axis=1))
    assert found == {q: [i for i in usable[np.lexsort((usable, -(x[usable] @ x[q])))].tolist() if i != q][:20] for q in asked}


def test_small_lists_do_not_cut_results(spark):
    rng = np.random.default_rng(9)
    sizes = [900, 5, 3, 2]
    x = np.concatenate([20 * np.eye(16)[i] + 0.1 * rng.standard_normal((n, 16)) for i, n in enumerate(sizes)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    out = nearest(vectors, vectors.where("vec_id >= 890"), k=20, lists=4, probes=1).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in out} == {i: 20 for i in range(890, 910)}


def test_long_rule_lists_are_exact(spark):
    rules = [f"host{i}.com/p{i % 3}/" for i in range(3000)]
    pages = spark.createDataFrame([(i, f"http://www.host{i}.com/p{i % 5}/x") for i in range(0, 6000, 7)], "page_id long, url string")
    out = judge_urls(pages, rules[:2000], rules[2000:]).collect()
    assert len(out) == 858
    for r in out:
        i = r["page_id"]
        fits = i < 3000 and i % 5 == i % 3
        assert (r["rule"], r["verdict"]) == ((rules[i] if fits else None), "block" if fits and i < 2000 else "allow")
