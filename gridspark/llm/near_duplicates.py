"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded as bit counts of two-bit segments.  The Manhattan distance of
two embeddings never exceeds the Hamming distance of the fingerprints, so pairs within the
radius agree on all segments of at least half of the bands.  A grid with one cell per
choice of bands and their counts finds these pairs; the exact distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.shingles import shingle_hashes, simhash
from gridspark.llm.tables import read_table, row_key, stored

BLOCK = 8192              # fingerprints of one cell that are compared with each other in one task
ROWS_PER_TASK = 400_000
SMALL_CELL = 8
NO_ID = 1 << 62             # component names from here on stand for documents without ids


def fingerprints(docs: DataFrame, shingle_words: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``carry`` and the SimHash ``fp`` (signed 64 bits) of every document."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = [simhash(shingle_hashes(text, shingle_words)) for text in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))
    return docs.select("doc_id", *carry, fingerprint("text").alias("fp"))


def band_masks(bands: int) -> list[int]:
    """Bit masks of ``bands`` runs of whole two-bit segments that cover 64 bits."""
    edges = [2 * round(32 * i / bands) for i in range(bands + 1)]
    return [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]


def grid_cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and grid cell; pairs within ``max_bits`` share a cell.

    With twice as many bands as differing bits, half of the bands have equal counts.
    """
    bands = band_masks(max(2 * max_bits, 2))
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    # Bit counts of all 32 segments at once, two bits each.
    every_other = F.lit(0x5555555555555555)
    low, high = F.col("fp").bitwiseAND(every_other), F.shiftrightunsigned("fp", 1).bitwiseAND(every_other)
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    keys = [F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(signed(sum(chosen)))))
            for i, chosen in enumerate(combinations(bands, len(bands) - max_bits))]
    return (prints.withColumn("counts", counts)
            .select("fp", "node", F.explode(F.array(*keys)).alias("cell")))


def split_large_cells(cells: DataFrame) -> DataFrame:
    """Replaces cells of over BLOCK rows by one cell per pair of blocks, so no task holds a
    whole large cell and every pair of its rows still meets."""
    large = (cells.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
             .select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "cell", F.least(other, own), F.greatest(other, own)))
    return (cells.join(large, "cell", "left")
            .select("fp", "node", F.explode(F.when(F.col("blocks").isNull(), F.array("cell"))
                                            .otherwise(others)).alias("cell")))


def linking_edges(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect the same fingerprints as all pairs within ``max_bits`` would.

    Each fingerprint is compared only with those that are not connected yet, so a dense
    group costs little more than one pass.
    """
    edges, left, queue = [], np.arange(1, len(prints)), [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
        if near.any():
            edges += [(at, int(i)) for i in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return edges


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (``a``, ``b``) between nodes of ``prints`` (``fp`` distinct, ``node``) that join
    everything linked by fingerprints within ``max_bits``."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cell", kind="stable")
        cell, node = group["cell"].to_numpy(), group["node"].to_numpy()
        fp = group["fp"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        sizes = np.diff(np.append(starts, len(cell)))
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        a, b = [], []
        for step in range(1, SMALL_CELL):
            first = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:])
            near = first[np.bitwise_count(fp[first] ^ fp[first + step]) <= max_bits]
            a.append(node[near])
            b.append(node[near + step])
        for at, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            found = np.array(linking_edges(fp[at:at + size], max_bits), np.int64).reshape(-1, 2)
            a.append(node[at + found[:, 0]])
            b.append(node[at + found[:, 1]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    cells = split_large_cells(grid_cells(prints, max_bits))
    tasks = max(16, prints.count() * 20 // ROWS_PER_TASK)
    return (cells.withColumn("task", F.pmod("cell", F.lit(tasks)))
            .groupBy("task").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex), ``component_id`` and the columns ``carry`` for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    component is named by its smallest ``doc_id``.  Null and empty texts have fingerprint
    zero and are linked like any other.  Equal fingerprints are one node of the search, so
    copies are never compared with each other.  Rows with one id are one document, and linked.
    A component whose documents all lack an id is named by a number from 2**62 on, made from
    a fingerprint.
    """
    marked = stored(fingerprints(docs, shingle_words, carry), "fingerprints")
    made_up = F.col("fp").bitwiseAND(F.lit(NO_ID - 1)).bitwiseOR(F.lit(NO_ID))
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("lowest"))
                    .select("fp", F.coalesce("lowest", made_up).alias("node")), "distinct-fingerprints")
    components = connected_components(links(prints, max_bits))
    named = prints.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", *carry)


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, that with the smallest id.

    Rows without an id stay only where no other row of their component has one.
    """
    # Groups are built on row keys, so that different texts under one id stay apart.
    named = docs.select(row_key().alias("doc_id"), "text", F.col("doc_id").alias("own_id"))
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))["doc_id"]
    kept = (near_duplicates(named, shingle_words, max_bits, carry=("own_id",))
            .groupBy("component_id").agg(first.alias("_kept")))
    # Equal rows share a key, so the join alone would keep all of them.
    return (docs.withColumn("_kept", row_key()).join(kept.select("_kept"), "_kept", "left_semi")
            .dropDuplicates(["_kept"]).drop("_kept"))


def document_copies(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicates(read_table(spark, data_root, "documents"))
