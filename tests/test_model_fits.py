"""What the model jobs learn from, and that fitted models work, save and reload. All samples are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumbre.operators import boosting
from cumbre.operators.boosting import Boosting
from cumbre.plans import labels, models


def samples(spark, x, **targets):
    rows = [(t, int(y), v) for t, label in targets.items() for y, v in zip(label, x.tolist())]
    return spark.createDataFrame(rows, "target string, label int, features array<float>").repartition(3)


def test_trees_learn_several_targets_and_reload(spark, tmp_path):
    x = np.random.default_rng(1).random((900, 40)).astype(np.float32)
    truth = {"a": (x[:, 3] > 0.6) ^ (x[:, 31] > 0.5), "b": x[:, 17] > 0.9, "one class": np.zeros(900)}
    fitted = boosting.fit(samples(spark, x, **truth), Boosting(rounds=40, depth=3, rate=0.3, positive_weight=1.0))
    assert set(fitted) == {"a", "b"}
    for target, trees in fitted.items():
        assert trees.feature.shape == (40, 7) and trees.value.shape == (40, 8)
        assert np.mean((trees.probability(x) > 0.5) == truth[target]) > 0.97
        boosting.save(spark, trees, str(tmp_path / target))
        assert (boosting.load(spark, str(tmp_path / target)).probability(x) == trees.probability(x)).all()
    scored = samples(spark, x, a=truth["a"]).withColumn("prob", boosting.probability(fitted["a"], F.col("features"))).toPandas()
    assert np.allclose(scored["prob"], fitted["a"].probability(np.stack(scored["features"])))


def test_first_split_is_the_best_of_all(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 9, (200, 20)).astype(np.float32)
    y = (x[:, 11] + rng.normal(0, 2, 200) > 5).astype(int)
    settings = Boosting(rounds=1, depth=1, rate=1.0, sample_share=1.0, feature_share=1.0, positive_weight=3.0)
    trees = boosting.fit(samples(spark, x, a=y), settings)["a"]
    g, h = np.where(y == 1, 3, 1) * (0.5 - y), np.where(y == 1, 3, 1) * 0.25

    def gain(feature, cut):
        left = x[:, feature] <= cut
        return sum(g[p].sum() ** 2 / (h[p].sum() + 1) for p in (left, ~left)) if min(h[left].sum(), h[~left].sum()) >= 1 else 0

    best = max((gain(f, c), f, c) for f in range(20) for c in range(9))
    assert np.isclose(gain(trees.feature[0, 0], trees.threshold[0, 0]), best[0])
    left = x[:, trees.feature[0, 0]] <= trees.threshold[0, 0]
    assert np.allclose(trees.value[0], [-g[p].sum() / (h[p].sum() + 1) for p in (left, ~left)])


def test_every_block_of_features_is_a_task_of_its_own(spark):
    x = np.random.default_rng(3).random((50, 40)).astype(np.float32)
    rows = samples(spark, x, a=x[:, 0] > 0.5, b=x[:, 1] > 0.5).withColumn("row", F.xxhash64("label", "features"))
    blocks = boosting._blocks(rows, 40, ["a", "b"], Boosting()).glom().collect()
    assert max(len(part) for part in blocks) == 1
    assert {t: sum(len(b.bins) for part in blocks for b in part if b.target == t) for t in "ab"} == {"a": 40, "b": 40}


def steps(spark, n, names=("u", "v")):
    start = dt.datetime(2022, 1, 1)
    rows = [(s, split, start + dt.timedelta(minutes=15 * i), float(i % 7), None if i == 3 else float(i % 5), int(i % 7 > 3))
            for s in ("0012", "b") for split in ("train", "val", "test") for i in range(n)]
    return spark.createDataFrame(rows, f"site_id string, split string, ts timestamp_ntz, {names[0]} double, {names[1]} double, event int")


def test_saved_model_skill_counts_the_labelled_test_samples(spark, root, tmp_path):
    out = models.saved_model_skill(spark, root, str(tmp_path / "models"), boosting_settings=Boosting(rounds=5), epochs=(3,)).toPandas()
    assert len(out) == 4 and tuple(out.columns) == models.SKILL
    ramps = labels.solar_ramp_labels(spark, root).where("is_target and horizon = '3h' and label is not null and ts >= timestamp_ntz'2024-07-01'").toPandas()
    expected = [own.sort_values("ts")["label"].iloc[95:-1] for _, own in ramps.groupby("site_id")]
    for r in out[out["target"] == "solar_ramp_3h"].itertuples():
        assert (r.n_samples, r.n_positive) == (sum(map(len, expected)), sum(map(sum, expected)))
        assert r.reload_diff <= 1e-6 and 0 < r.pr_auc <= 1 and 0 <= r.csi <= 1
    assert spark.read.json(str(tmp_path / "models" / "skill")).count() == 4
