"""Exact top-k inner-product search.

Vectors are compared block by block.  Inside a block they are taken by descending length,
in coordinates rotated so that the first ones carry most of the energy.  The partial sum
over these plus the Cauchy-Schwarz bound of the rest rules out most vectors; the exact
integer product decides among those left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridspark.llm.tables import read_table

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
STEP = 1024
SCALE = 256
ROTATION_SAMPLE = 5_000


def quantised(vectors: pd.Series) -> np.ndarray:
    """Components as whole numbers, floor(256 * x)."""
    return np.floor(np.stack(vectors.to_list()).astype(np.float64) * SCALE)


def rotation_of(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes by descending singular value."""
    return np.linalg.svd(vectors.T @ vectors)[0]


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of each query's ``k`` best rows; ties go to smaller ids.

    A vector is never its own neighbour.  Products are exact while they stay below 2**53.
    """
    head = max(1, rows.shape[1] // 2)
    length = np.linalg.norm(rows, axis=1)
    order = np.lexsort((ids, -length))
    rows, ids, length = rows[order], ids[order], length[order]
    turned, asked = rows @ rotation, queries @ rotation
    rest, asked_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asked[:, head:], axis=1)
    asked_length = np.linalg.norm(queries, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    for at in range(0, len(rows), STEP):
        part = slice(at, at + STEP)
        slack = 1e-6 * (1 + asked_length * length[at])
        live = np.flatnonzero(asked_length * length[at] + slack >= scores[:, -1])
        if not len(live):
            break                              # all further vectors are shorter
        bound = asked[live, :head] @ turned[part, :head].T + np.outer(asked_rest[live], rest[part])
        q, c = np.nonzero(bound + slack[live, None] >= scores[live, -1:])
        q, c = live[q], c + at
        keep = query_ids[q] != ids[c]
        q, c = q[keep], c[keep]
        if 4 * len(q) > len(live) * STEP:      # most pairs are left: one product serves all
            product = (queries[live] @ rows[part].T)[np.searchsorted(live, q), c - at]
        else:
            product = np.einsum("ij,ij->i", queries[q], rows[c])
        every_q = np.concatenate([np.repeat(np.arange(len(queries)), k), q])
        every_s = np.concatenate([scores.ravel(), product])
        every_n = np.concatenate([names.ravel(), ids[c]])
        best = np.lexsort((every_n, -every_s, every_q))
        first = np.searchsorted(every_q[best], np.arange(len(queries)))
        best = best[first[:, None] + np.arange(k)]
        scores, names = every_s[best], every_n[best]
    q, rank = np.nonzero(np.isfinite(scores))
    return q, names[q, rank], scores[q, rank]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both frames have ``vec_id`` and ``embedding``.  Vectors that are null, empty, without an
    id, or hold a null or non-finite component take no part; vectors of different length never
    meet.  A repeated query is asked once; repeated vectors are found as often as they occur.
    Fewer than ``k`` others give fewer rows.  Every block of queries meets every block of
    vectors once, and only the ``k`` best of a block leave its task.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def clean(frame: DataFrame) -> DataFrame:
        return (frame.where("vec_id is not null and embedding is not null").where((F.size("embedding") > 0) & usable)
                .select("vec_id", "embedding", F.size("embedding").alias("width")))

    rows, asked = clean(vectors), clean(queries).distinct()
    row_blocks = max(1, -(-rows.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).toPandas()
    axes = {int(width): rotation_of(quantised(group["embedding"])) for width, group in sample.groupby("width")}

    def spread(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = int(left["width"].iloc[0])
        query_ids = left["vec_id"].to_numpy()
        q, ids, scores = best_in_block(
            quantised(left["embedding"]), query_ids, quantised(right["embedding"]),
            right["vec_id"].to_numpy(), axes.get(width, np.eye(width)), k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids, "score": scores.astype(np.int64)})

    keys = ["width", "row_block", "query_block"]
    found = (spread(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
             .cogroup(spread(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(compare, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_root: str) -> DataFrame:
    """The five nearest of all stored embeddings for each whose id is divisible by 50."""
    vectors = read_table(spark, data_root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
