"""Document quality from a regularised quadratic discriminant.

Each class is a Gaussian over transformed document statistics, with its covariance shrunk
towards the pooled diagonal.  The score is the class log-density difference: Mahalanobis
distances solved with Cholesky factors that are computed once, when the model is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.labelled import is_held_out, training_sample
from gridspark.llm.tables import read_table

ACCEPT_FROM = 0.3
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:'\"()?-"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; an empty one has those of zero words.

    Shares are counted per word or letter and taken as log(0.02 + share), which spreads
    the small shares that tell clean texts from damaged ones.
    """
    data = (text or "").encode()
    words = data.split()
    n = max(len(words), 1)

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    size = max(sum(map(len, words)), 1)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shares = [count(_UPPER) / size, count(_SYMBOLS) / n, count(_MARKS) / n, count(_DIGITS) / size,
              repeats / n]
    return [*np.log(0.02 + np.array(shares)), np.log(size / n), len(set(words)) / n ** 0.9,
            np.log1p(len(words))]


@dataclass
class QuadraticDiscriminant:
    """Per class a mean, the inverse Cholesky factor of its covariance, and a constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1)
                   for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.2) -> QuadraticDiscriminant:
    """Fit both classes; a class without rows takes the pooled mean and covariance."""
    width = rows.shape[1] if rows.size else len(statistics(""))
    rows = rows.reshape(-1, width)
    spread = rows.var(0) + 0.1 if len(rows) else np.ones(width)
    means, factors, constants = [], [], []
    for y in (0, 1):
        own = rows[labels == y] if (labels == y).any() else rows
        mean = own.mean(0) if len(own) else np.zeros(width)
        scatter = (own - mean).T @ (own - mean) / max(len(own), 1)
        covariance = (1 - shrinkage) * scatter + shrinkage * np.diag(spread)
        lower = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(((labels == y).sum() + 1) / (len(labels) + 2))
                         - np.log(np.diag(lower)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(factors), np.array(constants))


def fit_on_texts(texts: list[str], labels: list[int]) -> QuadraticDiscriminant:
    return fit(np.array([statistics(t) for t in texts], float), np.array(labels, int))


def quality_column(model: QuadraticDiscriminant):
    """A column function that scores texts with ``model``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1))
                         if len(texts) else [], dtype="float64")
    return score


def fit_quality(docs: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on at most 4,000 labelled documents of each class, none of them held out."""
    return fit_on_texts(*training_sample(docs, labels, "quality", per_class=4000, max_chars=10_000))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score >= 0.3) per document.

    Null and empty texts are scored as texts of zero words; repeated rows score alike.
    """
    return (docs.select("doc_id", is_held_out().alias("held_out"),
                        quality_column(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int")))


def quality_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit on labelled documents that are not held out, then score every document."""
    docs = read_table(spark, data_root, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, data_root, "labels")))
