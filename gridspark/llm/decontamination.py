"""Documents that contain passages of a benchmark.

Windows as long as a benchmark item are fingerprinted with SimHash.  A multi-index over
eight blocks of 8 bits finds every item whose fingerprint lies within the radius, and the
exact weighted similarity of the shingles verifies it.  Only windows aligned with an anchor
are looked at: a shingle that few items hold, or one of an item's rarest.  Any similar
passage holds at least one of its item's anchors.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.shingles import shingle_hashes, simhash
from gridspark.llm.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
ITEMS_PER_PASS = 2000
# Texts of similarity 0.8 differ in some 10 of 64 bits, rarely in more than 20.  Of eight
# blocks, one then differs in at most two bits.
RADIUS = 20
BLOCKS = 8
BLOCK_RADIUS = RADIUS // BLOCKS
FEW_ITEMS = 8
_FILTER_BITS = 20


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared shingle weight over total weight; a shingle weighs as often as it occurs."""
    return (a & b).total() / max((a | b).total(), 1)


def anchors(shingles: list[int], holders: Counter) -> list[int]:
    """Positions of an item's shingles where windows are aligned.

    They are all that at most FEW_ITEMS items hold (``holders`` counts them), and as many of the
    rarest as a similar passage cannot lack, so that phrases common to many items start no windows.
    """
    rarest = sorted(range(len(shingles)), key=lambda at: holders[shingles[at]])
    missing = int(len(shingles) * (1 - MIN_SIMILARITY) + 1e-9)
    return [at for place, at in enumerate(rarest) if place <= missing or holders[shingles[at]] <= FEW_ITEMS]


class BenchmarkIndex:
    """Fingerprints and shingles of benchmark items, searchable from inside a task."""

    def __init__(self, items: list[tuple[int, str]]):
        hashed = [(item, shingle_hashes(text, SHINGLE_WORDS)) for item, text in items]
        hashed = [(item, h) for item, h in hashed if len(h)]
        self.items = [item for item, _ in hashed]
        self.sizes = [len(h) for _, h in hashed]
        self.weights = [Counter(h.tolist()) for _, h in hashed]
        self.prints = np.array([simhash(h) for _, h in hashed], np.uint64)
        self.offsets: dict[int, set[tuple[int, int]]] = defaultdict(set)
        holders = Counter(value for weights in self.weights for value in weights)
        for _, h in hashed:
            values = h.tolist()
            for at in anchors(values, holders):
                self.offsets[values[at]].add((len(values), at))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        known = np.fromiter(self.offsets, np.uint64, len(self.offsets))
        self.filter[(known >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        # Per block and value of its 8 bits, the items that differ there in at most BLOCK_RADIUS.
        self.near = [[np.flatnonzero(np.bitwise_count(own ^ np.uint64(value)) <= BLOCK_RADIUS).astype(np.int32)
                      for value in range(256)]
                     for own in (self.prints >> np.uint64(8 * block) & np.uint64(255) for block in range(BLOCKS))]

    def within_radius(self, value: int) -> set[int]:
        """All items whose fingerprint differs from ``value`` in at most RADIUS bits."""
        found = np.concatenate([self.near[block][value >> 8 * block & 255] for block in range(BLOCKS)])
        return set(found[np.bitwise_count(self.prints[found] ^ np.uint64(value)) <= RADIUS].tolist())

    def matches(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """Per item found in ``text``: best similarity and the window's first and last shingle."""
        hashes = shingle_hashes(text, SHINGLE_WORDS)
        maybe = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        windows = {(min(max(at - offset, 0), max(len(hashes) - size, 0)), size)
                   for at, value in zip(maybe.tolist(), hashes[maybe].tolist())
                   for size, offset in self.offsets.get(value, ())}
        best: dict[int, tuple[float, int, int]] = {}
        for start, size in sorted(windows):
            window = hashes[start:start + size]
            candidates = self.within_radius(simhash(window))
            if not candidates:
                continue
            weights = Counter(window.tolist())
            for i in candidates:
                similarity = weighted_similarity(weights, self.weights[i])
                if similarity >= MIN_SIMILARITY and similarity > best.get(self.items[i], (0.0,))[0]:
                    best[self.items[i]] = (similarity, start, start + len(window) - 1)
        return best


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    index = BenchmarkIndex([(r["item_id"], r["text"]) for r in items.collect()])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, item, *found) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for item, found in index.matches(text).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInPandas(
        search, "doc_id long, item_id long, similarity double, first_word long, last_word long")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``similarity`` is that of the best window, ``first_word`` and ``last_word`` are where
    its first and last five-word shingles start.  Null and empty texts match nothing; an
    item of fewer than five words matches only documents that consist of it.  Large
    benchmarks are searched in passes of about 2,000 items, which bounds what is broadcast.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.union, [_search(docs, items.where(part == i)) for i in range(passes)])


def leaked_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    return benchmark_passages(read_table(spark, data_root, "documents"),
                              read_table(spark, data_root, "benchmark"))
