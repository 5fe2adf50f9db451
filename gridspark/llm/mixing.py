"""Mixing document sources to target weights by fitting word budgets.

Each source gets a share of all words by weight, never more than a set number of passes
over its own text.  Whole passes take every document; the rest of a budget is a bounded
subset-sum problem over document lengths, solved on the counts of documents per exact
length, and answered by seeded picks among the documents of each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.tables import read_table, stored

MAX_PASSES = 3
EXACT_BUDGET = 4096        # words that the knapsack fills at least
KNAPSACK_BITS = 1 << 31    # 256 MB for all its sums, when it is enlarged
HASH_BINS = 1024


def word_targets(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Split ``sum(sizes)`` by weight; no source exceeds ``max_passes`` times its size.

    What a capped source cannot take is shared again among the others by weight.
    """
    total, targets = float(sum(sizes)), [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    while open_:
        share = sum(weights[i] for i in open_)
        capped = [i for i in open_ if total * weights[i] / share > max_passes * sizes[i]]
        if not capped:
            for i in open_:
                targets[i] = total * weights[i] / share
            break
        for i in capped:
            targets[i] = float(max_passes * sizes[i])
        total -= sum(targets[i] for i in capped)
        open_ = [i for i in open_ if i not in capped]
    return targets


def _filled(lengths: np.ndarray, counts: np.ndarray, taken: np.ndarray, left: int, exact: int) -> tuple[np.ndarray, int]:
    """``taken`` with documents of up to ``left`` more words, and the words still missing.

    The longest documents that fit go first, until at most ``exact`` words are left; those are
    filled by a bounded knapsack, whose reachable sums are the bits of an integer.  ``exact`` is
    at least twice the greatest length, so the knapsack always gets all that is left.
    """
    taken = taken.copy()
    order = np.argsort(-lengths)
    for i in order:
        if left <= exact:
            break
        more = int(min(counts[i] - taken[i], (left - exact // 2) // lengths[i]))
        if more > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    sums, steps, full = 1, [], (1 << left + 1) - 1
    for i in order[::-1]:
        size, free = int(lengths[i]), int(counts[i] - taken[i])
        if size > left or sums >> left & 1:
            break
        power = 1
        while free > 0:                       # a count in binary parts: 1, 2, 4, ... documents
            part = min(power, free)
            if part * size <= left:
                more = sums | sums << part * size & full
                if more != sums:
                    steps.append((i, part, sums))
                    sums = more
            free -= part
            power *= 2
    best = at = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken, left - best


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come close to ``budget``.

    First an equal part of every length, then what ``_filled`` finds for the rest.  While words
    are missing that the lengths could still make up, its knapsack gets a larger share of the
    rest, up to all of it or what KNAPSACK_BITS allow.  The sum never exceeds the budget.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    part = (counts * (budget / total)).astype(np.int64)
    left = budget - int((lengths * part).sum())
    step = int(np.gcd.reduce(lengths))        # all sums are multiples of it
    most = KNAPSACK_BITS // int(np.ceil(np.log2(counts + 1)).sum())
    exact = max(EXACT_BUDGET, 2 * int(lengths.max()))
    taken, missing = _filled(lengths, counts, part, left, exact)
    while missing >= step and exact < min(left, most):
        exact = min(4 * exact, most)
        other, short = _filled(lengths, counts, part, left, exact)
        if short < missing:
            taken, missing = other, short
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """How many words the mix takes from each document: one output row per input row.

    ``weights`` go to the sources by code point (null last), repeating.  ``size`` counts a
    document's words, ``source_size`` and ``target`` those of its source and its budget,
    ``taken`` the words taken, with repeats.  Documents without words take part with zero.
    The plan needs one row per source on the driver; all else stays distributed.  Equal
    input and seed give the same mix.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long").alias("size")).withColumn(
            "bin", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(HASH_BINS)).cast("int")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["n"] for r in totals]
    targets = word_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_passes)
    passes = [int(t // n) if n else 0 for t, n in zip(targets, sizes)]
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], n, t, p, round(t - p * n)) for r, n, t, p in zip(totals, sizes, targets, passes)],
        "source string, source_size long, target double, passes long, budget long")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        picks = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), int(group["budget"].iloc[0]))
        return group[["source", "size"]].assign(picks=picks)

    # Documents per source and exact length, split by hash so that a length shared by very
    # many documents is still counted and ranked in small parts.
    parts = sized.where("size > 0").groupBy("source", "size", "bin").agg(F.count("*").alias("n"))
    per_length = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    picks = (per_length.join(F.broadcast(plan.select("source", "budget")).withColumnRenamed("source", "s"),
                             F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .groupBy("source").applyInPandas(fit, "source string, size long, picks long"))
    earlier = (Window.partitionBy("source", "size").orderBy("bin")
               .rowsBetween(Window.unboundedPreceding, -1))
    quotas = (parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("p")
              .join(picks.alias("k"), F.col("p.source").eqNullSafe(F.col("k.source"))
                    & (F.col("p.size") == F.col("k.size")))
              .select(F.col("p.source").alias("s"), F.col("p.size").alias("z"), F.col("bin").alias("b"),
                      (F.col("picks") - F.col("before")).alias("quota")).where("quota > 0"))
    ranked = sized.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "bin").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")))
    chosen = (ranked.join(quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                          & (F.col("bin") == F.col("b")), "left")
              .withColumn("extra", (F.col("rank") <= F.coalesce("quota", F.lit(0))).cast("long"))
              .select("doc_id", "source", "size", "extra"))
    return (chosen.join(F.broadcast(plan.withColumnRenamed("source", "s")),
                        F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target",
                    ((F.col("passes") + F.col("extra")) * F.col("size")).alias("taken"), "source"))


def document_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """The mix of all stored documents with source weights 1, 2 and 3."""
    return mix_sources(read_table(spark, data_root, "documents"))
