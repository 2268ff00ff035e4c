"""Learned quality score: Bradley-Terry ranking of documents by pairwise preferences.

From documents labelled good (1) and bad (0), pairs (good, bad) are drawn and a linear score is
fitted so that the good one of a pair wins: logistic loss on the difference of their features.
The score at the quantile that equals the share of bad documents then splits good from bad; it
is mapped to 0.5.

Texts: null counts as empty and gets a score like any other text. Labelled rows with a null text
or label are left out of the fit, repeated labels count one by one. Without rows of both labels every
document scores 0.5. An empty table gives an empty result. An existing column named like `into` is
replaced.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumbre.llm.quality_rules import DIGITS, SYMBOLS, TextProfile
from cumbre.llm.text import bounded_sample, byte_texts

#: Characters counted one by one, as a share of the words.
MARKS = b"!?.,;:|#*$%&<>()\"'-_=@/\n"


def features(text: bytes) -> list[float]:
    """Shares and lengths that describe how a text is written, not what it is about."""
    t = TextProfile(text)
    n = max(1, t.n_words)
    histogram = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    marks = np.minimum(1.0, histogram[np.frombuffer(MARKS, dtype=np.uint8)] / n)
    distinct = len(set(t.words))
    letters = max(1, t.n_upper + t.n_lower)
    return [
        *marks,
        min(1.0, t.count(SYMBOLS) / n),
        min(1.0, t.count(DIGITS) / max(1, t.word_chars)),
        t.n_upper / letters,
        float(t.n_upper > t.n_lower),
        min(20.0, t.word_chars / n) / 20,
        distinct / n,
        float(distinct**2 < t.n_words),
        t.n_dup_lines / max(1, len(t.lines)),
        t.n_repeat_words / n,
        np.log1p(t.n_words) / 10,
        float(t.n_words < 5),
    ]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 and more counts as good."""
        raw = ((x - self.mean) / self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip((raw - self.threshold) / self.spread, -500, 500)))


def fit_pairs(x: np.ndarray, y: np.ndarray, pairs: int, ridge: float = 1e-3, steps: int = 25, seed: int = 7) -> QualityModel:
    """Newton's method on the logistic loss of feature differences."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - mean) / scale
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    rng = np.random.default_rng(seed)
    d = z[rng.choice(good, pairs)] - z[rng.choice(bad, pairs)]
    w = np.zeros(d.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(d @ w, -500, 500)))  # chance that the bad one wins
        step = np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d / pairs + ridge * np.eye(len(w)), d.T @ p / pairs - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    raw = z @ w
    return QualityModel(mean, scale, w, float(np.quantile(raw, len(bad) / len(y))), float(raw.std() / 4 + 1e-9))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", sample_rows: int = 20_000) -> DataFrame:
    """The texts of at most about `sample_rows` labels. So few are broadcast, and no text is shuffled."""
    return docs.join(F.broadcast(bounded_sample(labels, sample_rows)), id_col)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample_rows: int = 20_000,
        pairs: int = 100_000) -> QualityModel | None:
    """Learns from at most about `sample_rows` labelled rows, whose features go to the driver
    (some 300 bytes a row), and `pairs` preference pairs. None if a label is missing altogether."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(text_col, F.col(label_col).cast("int").alias("y"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t) for t in byte_texts(batch.column(0))]
            yield pa.record_batch([pa.array(x, pa.list_(pa.float64())), batch.column(1)], ["x", "y"])

    found = bounded_sample(rows, sample_rows).mapInArrow(describe, "x array<double>, y int").toPandas()
    if found["y"].nunique() < 2:
        return None
    return fit_pairs(np.stack(found["x"].to_list()), found["y"].to_numpy(), pairs)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", into: str = "quality_score") -> DataFrame:
    """Adds a column `into` with the score from 0 to 1."""
    if model is None:
        return docs.withColumn(into, F.lit(0.5))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            x = [features(t) for t in byte_texts(batch)]
            yield pa.array(model.score(np.array(x)) if x else [], pa.float64())

    return docs.withColumn(into, score.asNondeterministic()(F.col(text_col)))
