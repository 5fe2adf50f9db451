"""Toxicity scores from subword-bag embeddings.

A document is the average of the vectors of its character n-grams; a linear softmax on
that average gives the probability of toxicity.  Vectors and softmax are trained
together.  An unseen misspelling shares most n-grams, and so most of its vector, with the
word it distorts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.labelled import is_held_out, training_sample
from gridspark.llm.tables import read_table

BUCKETS = 1 << 17
NGRAM_BYTES = (4, 5, 6)
PIECE_BYTES = 1 << 20
MIN_STEPS = 400            # small samples are gone through more often
PENALTY = 0.007            # for the length of each n-gram's vector, per pass over the sample


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Hash buckets of all n-grams in ``data`` that do not reach across a word boundary."""
    inner_space = np.concatenate(([0], np.cumsum(data == 32)))
    found = []
    for n in NGRAM_BYTES:
        count = len(data) - n + 1
        if count <= 0:
            continue
        code = np.full(count, n, np.uint64)
        for k in range(n):
            code = code * np.uint64(1099511628211) + data[k:k + count]
        code ^= code >> np.uint64(29)
        whole = inner_space[n - 1:n - 1 + count] == inner_space[1:1 + count]
        found.append((code[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def subwords(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's n-grams, piece by piece, so that memory does not grow with it.

    Words are lower-cased and joined by single spaces; an n-gram may start or end with the
    space beside a word.
    """
    data = b" " + b" ".join((text or "").lower().encode().split()) + b" "
    overlap = max(NGRAM_BYTES) - 1
    for start in range(0, len(data), PIECE_BYTES):
        yield _ngram_buckets(np.frombuffer(data[start:start + PIECE_BYTES + overlap], np.uint8))


@dataclass
class SubwordModel:
    """The trained model, folded into one log-odds weight per n-gram bucket."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = count = 0
        for buckets in subwords(text):
            total += float(self.weights[buckets].sum())
            count += len(buckets)
        odds = self.bias + total / max(count, 1)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(texts: list[str], labels: list[int], dim: int = 4, epochs: int = 8,
        rate: float = 5.0, batch: int = 64, seed: int = 7, penalty: float = PENALTY) -> SubwordModel:
    """Train n-gram vectors and the softmax over their average jointly (Adagrad).

    Every n-gram can get a vector, however few documents hold it.  A penalty on the length of each
    vector holds back noise: a vector stays zero unless its documents agree on a label.  The penalty
    per pass is fixed, so what a few documents teach does not fade as the sample grows.  With no
    labelled texts, or one class only, every score is that class's share.
    """
    y = np.asarray(labels, np.int64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    prior = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return SubwordModel(np.zeros(BUCKETS, np.float32), prior)
    bags = []
    for text in texts:
        found, counts = np.unique(np.concatenate(list(subwords(text))), return_counts=True)
        bags.append((found.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, dim)).astype(np.float32)
    softmax = rng.normal(0, 1, (dim, 2)).astype(np.float32)
    bias = np.array([-prior / 2, prior / 2], np.float32)
    seen_v, seen_s, seen_b = np.full(BUCKETS, 1e-8, np.float32), np.full((dim, 2), 1e-8), np.full(2, 1e-8)
    epochs = max(epochs, MIN_STEPS * batch // len(bags))
    per_step = penalty / -(-len(bags) // batch)
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        step = rate * (1 - epoch / epochs)
        for start in range(0, len(order), batch):
            picked = order[start:start + batch]
            sizes = [len(bags[i][0]) for i in picked]
            at = np.concatenate([bags[i][0] for i in picked])
            part = np.concatenate([bags[i][1] for i in picked])
            doc = np.repeat(np.arange(len(picked)), sizes)
            rows = vectors[at] * part[:, None]
            mean = np.stack([np.bincount(doc, rows[:, k], len(picked)) for k in range(dim)], 1)
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(picked)), y[picked]] -= 1
            to_mean = error @ softmax.T
            change = np.stack([np.bincount(at, part * to_mean[doc, k], BUCKETS) for k in range(dim)], 1)
            seen_v += (change ** 2).mean(1)
            pace = step / np.sqrt(seen_v)
            vectors -= (pace[:, None] * change).astype(np.float32)
            length = np.sqrt((vectors ** 2).sum(1)) + 1e-12
            vectors *= np.maximum(0, 1 - per_step * pace / length)[:, None].astype(np.float32)
            for value, slope, seen in ((softmax, mean.T @ error, seen_s), (bias, error.sum(0), seen_b)):
                seen += slope ** 2
                value -= 0.1 * step * slope / np.sqrt(seen)
    toward = softmax[:, 1] - softmax[:, 0]
    return SubwordModel((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))


def cross_validated_loss(texts: list[str], labels: list[int], penalty: float, folds: int = 4) -> float:
    """Mean log loss of a penalty when every fold is scored by a model of the other folds.

    ``PENALTY`` is the one with the smallest loss on training documents; held-out documents
    have no part in the choice.
    """
    fold = np.random.default_rng(0).permutation(len(texts)) % folds
    losses = []
    for left_out in range(folds):
        model = fit([t for t, f in zip(texts, fold) if f != left_out],
                    [y for y, f in zip(labels, fold) if f != left_out], penalty=penalty)
        losses += [-np.log(max(s if y else 1 - s, 1e-9)) for s, y in (
            (model.score(t), y) for t, y, f in zip(texts, labels, fold) if f == left_out)]
    return float(np.mean(losses))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score >= 0.5) per document.

    Null and empty texts get the score of an empty bag; repeated rows get equal scores.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return (docs.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Fit on labelled documents that are not held out, then score every document."""
    docs = read_table(spark, data_root, "documents")
    texts, y = training_sample(docs, read_table(spark, data_root, "labels"), "toxic",
                               per_class=4000, max_chars=10_000)
    return score_toxicity(docs, fit(texts, y))
