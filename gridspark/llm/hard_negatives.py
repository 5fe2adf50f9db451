"""Hard negatives: for an anchor and one of its nearest rows of the same label, the rows of
other labels that score almost as high.

Both searches are threshold joins inside blocks.  An inverted index, one column of values a
dimension, leaves out a row's last dimensions as long as their norm cannot lift a product to
the lowest threshold asked.  Partial scores are accumulated over slices of the index, and rows
whose remaining norm reaches no threshold any more are dropped.  Each anchor's threshold starts
high and is lowered until all its windows of scores are full or exhausted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.tables import stored
from gridspark.llm.vector_search import quantised

ROW_BLOCK = 4096
ANCHOR_BLOCK = 2048
SLICE = 8                  # dimensions accumulated between two prunings
PAIRS_AT_ONCE = 50_000
SLACK = 1e-3               # products are whole numbers, bounds are rounded


def norms_from(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's dimensions from every position on; the last column is 0."""
    squares = np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


class PartialIndex:
    """Rows by dimension, the most energetic first, without what the threshold covers."""

    def __init__(self, rows: np.ndarray, longest: float, lowest: float):
        """``longest`` is the length of the longest query, ``lowest`` the smallest score asked."""
        self.order = np.argsort(-(rows ** 2).sum(0), kind="stable")
        self.rest = norms_from(rows[:, self.order])
        covered = self.rest[:, :-1] * longest < lowest
        self.columns = np.where(covered, 0, rows[:, self.order]).T.copy()
        self.left_out = np.where(covered, self.rest[:, :-1], 0).max(axis=1)

    def bounds(self, queries: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Upper bounds of all products; -inf for some that stay below the query's ``lowest``."""
        queries = queries[:, self.order]
        rest = norms_from(queries)
        alive = np.arange(self.columns.shape[1])
        partial = np.outer(rest[:, 0], self.left_out) + SLACK
        for at in range(0, len(self.columns), SLICE):
            end = min(at + SLICE, len(self.columns))
            partial += queries[:, at:end] @ self.columns[at:end, alive]
            useful = (partial + np.outer(rest[:, end], self.rest[alive, end]) >= lowest[:, None]).any(axis=0)
            if 2 * useful.sum() < len(alive):
                alive, partial = alive[useful], partial[:, useful]
        if len(alive) == self.columns.shape[1]:
            return partial
        full = np.full((len(queries), self.columns.shape[1]), -np.inf)
        full[:, alive] = partial
        return full


def products(queries: np.ndarray, rows: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Products of the pairs ``queries[q]`` and ``rows[r]``; exact below 2**53."""
    parts = [np.einsum("ij,ij->i", queries[q[at:at + PAIRS_AT_ONCE]], rows[r[at:at + PAIRS_AT_ONCE]])
             for at in range(0, len(q), PAIRS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0)


def fill_windows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray,
                 low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` first rows of every window: positions of query, window and row, and the score.

    ``low`` and ``high`` (query x window) bound a window's scores, ends included; ``allowed``
    (query x row) tells which rows count.  Higher scores come first, ties by smaller id.
    """
    floor, windows = low.min(axis=1), low.shape[1]
    longest = np.linalg.norm(queries, axis=1).max()
    bounds = PartialIndex(rows, longest, floor.min()).bounds(queries, floor)
    bounds[~allowed] = -np.inf
    waiting, depth, found = np.arange(len(queries)), 4 * k, []
    while len(waiting):
        held, level = bounds[waiting], floor[waiting]
        if depth < len(rows):
            level = np.maximum(level, np.partition(held, -depth, axis=1)[:, -depth])
        q, r = np.nonzero((held >= level[:, None]) & (held > -np.inf))
        score = products(queries, rows, waiting[q], r)
        pair, window = np.nonzero((score[:, None] >= low[waiting[q]]) & (score[:, None] <= high[waiting[q]]))
        slot = q[pair] * windows + window
        order = np.lexsort((ids[r[pair]], -score[pair], slot))
        pair, slot = pair[order], slot[order]
        # Above the threshold all rows are known; a window is full when k of them lie in it.
        sure = np.bincount(slot[score[pair] >= level[q[pair]]], minlength=len(waiting) * windows)
        full = (sure.reshape(-1, windows) >= k) | (level[:, None] <= low[waiting])
        done = full.all(axis=1)
        keep = done[q[pair]] & (np.arange(len(slot)) - np.searchsorted(slot, slot) < k)
        pair, slot = pair[keep], slot[keep]
        found.append((waiting[q[pair]], slot % windows, r[pair], score[pair]))
        waiting, depth = waiting[~done], depth * 8
    return tuple(np.concatenate(part) for part in zip(*found))


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``embedding`` and its ``width``, one row an id.

    Rows without id, label or vector, or with a null or non-finite component, are left out.
    Of several rows with one id, that with the smallest label and vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.*", F.size("row.embedding").alias("width")))


def in_blocks(anchors: DataFrame, rows: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both frames cut into blocks such that each anchor meets each row of equal ``by`` once."""
    def blocks(frame: DataFrame, name: str, size: int) -> DataFrame:
        return frame.groupBy(*by).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    counts = stored(blocks(anchors, "anchor_blocks", ANCHOR_BLOCK).join(blocks(rows, "row_blocks", ROW_BLOCK), by),
                    "block-counts")

    def spread(frame: DataFrame, own: str, other: str) -> DataFrame:
        return (frame.join(counts, by).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .drop("anchor_blocks", "row_blocks"))
    return (spread(anchors, "anchor_block", "row_block"), spread(rows, "row_block", "anchor_block"),
            [*by, "anchor_block", "row_block"])


def nearest_of_label(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``positive_id`` and ``positive_score`` of each anchor's ``k`` best other rows of its label."""
    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")
        anchor_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        anywhere = np.full((len(asked), 1), np.inf)
        q, _, r, score = fill_windows(quantised(asked["embedding"]), quantised(held["embedding"]), ids,
                                      anchor_ids[:, None] != ids, -anywhere, anywhere, k)
        return pd.DataFrame({"anchor_id": anchor_ids[q], "positive_id": ids[r], "positive_score": score.astype("int64")})

    left, right, keys = in_blocks(anchors, rows, ["width", "label"])
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "anchor_id long, positive_id long, positive_score long"))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def hard_negatives(vectors: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor in ``anchor_ids`` (``vec_id``) and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; scores are inner products of
    components rounded down to 256ths, as whole numbers.  An anchor's positives are its
    ``positives`` best other rows of the same label.  Its negatives are the ``negatives`` best rows of
    other labels whose score is at most the positive's and at least ``least_percent`` of it.
    Ties go to smaller ids.  Fewer rows are returned where there are fewer, and none for a
    negative positive score.  See ``usable_rows`` for nulls and repeated ids; vectors of
    different length never meet.
    """
    rows = stored(usable_rows(vectors), "labelled-vectors")
    anchors = stored(rows.join(anchor_ids.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    nearest = stored(nearest_of_label(anchors, rows, positives), "positives")
    windows = (nearest.groupBy(F.col("anchor_id").alias("vec_id"))      # at most ``positives`` entries each
               .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
               .selectExpr("vec_id", "found.positive_id as positive_ids", "found.positive_score as positive_scores"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        if asked.empty or held.empty:
            return pd.DataFrame({name: [] for name in columns}, dtype="int64")
        low, high = np.full((2, len(asked), positives), np.inf)          # unused windows hold nothing
        names = np.zeros(low.shape, np.int64)
        for at, (own, scores) in enumerate(zip(asked["positive_ids"], asked["positive_scores"])):
            names[at, :len(own)], high[at, :len(own)] = own, scores
            low[at, :len(own)] = np.where(scores < 0, np.inf, -(-scores * least_percent // 100))
        anchors, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        other = asked["label"].to_numpy()[:, None] != held["label"].to_numpy()
        q, window, r, score = fill_windows(quantised(asked["embedding"]), quantised(held["embedding"]), ids,
                                           other, low, high, negatives)
        return pd.DataFrame(dict(zip(columns, (anchors[q], names[q, window], ids[r],
                                               high[q, window].astype("int64"), score.astype("int64")))))

    left, right, keys = in_blocks(anchors.join(windows, "vec_id"), rows, ["width"])
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
