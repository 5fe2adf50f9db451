"""Removal of byte strings that repeat anywhere in a corpus.

Every byte that lies in a 200-byte string occurring at two places is removed.  The search
groups strings by hash: within a task, strings are named by hashing the pair of names of their
halves, and Spark groups by these names at three lengths: 32, 193 and 200 bytes.  Strings whose
name is unique drop out.  No suffix array is built and no ranks are sorted.

One row per byte would be far too many, so windows of 200 bytes are ranked in runs:

* The anchor of a window is its 32-byte string with the smallest name.  Equal windows have
  equal anchors, and neighbouring windows share one.  Runs with a unique anchor drop out.
* If a whole run occurs twice, so does each window in it.  This settles most repeated text.
* Runs that share an anchor but differ are cut into blocks of eight windows.  Blocks are
  ranked in the same way, by the 193 bytes that their windows have in common.
* What is left is ranked window by window, by all 200 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read_table, row_key, stored

LENGTH = 200
ANCHOR = 32
BLOCK = 8
PIECE = 1 << 16
_POSITION = np.uint64((1 << 18) - 1)


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the strings made of two named halves."""
    name = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ right >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
    name ^= name >> np.uint64(32)
    name *= np.uint64(0xD6E8FEB86659FD93)
    return name ^ name >> np.uint64(31)


def anchor_names(data: np.ndarray) -> np.ndarray:
    """The name of the 32 bytes at each position, by doubling from single bytes."""
    name = data.astype(np.uint64)
    for step in (1, 2, 4):                     # up to eight bytes, a name is the string itself
        name = name[:-step] | name[step:] << np.uint64(8 * step)
    for step in (8, 16):
        name = pair_names(name[:-step], name[step:])
    return name


def string_names(names: np.ndarray, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The names of the strings of ``length`` (128 to 256) bytes that start at ``at``."""
    def doubled(at: np.ndarray, length: int) -> np.ndarray:
        if length == ANCHOR:
            return names[at]
        return pair_names(doubled(at, length // 2), doubled(at + length // 2, length // 2))
    return pair_names(doubled(at, 128), doubled(at + length - 128, 128))


def run_names(names: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The names of whole runs: ``count`` windows from ``first`` on."""
    return pair_names(string_names(names, first), string_names(names, first + count - 1) + count.astype(np.uint64))


def pieces(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces of a text that together hold each of its windows once."""
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        yield start, np.frombuffer(data, np.uint8, min(PIECE + LENGTH - 1, len(data) - start), start)


def anchored_runs(piece: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, how far the anchor
    lies behind the first window, and the names of the anchor and of the whole run."""
    names = anchor_names(piece)
    smallest = names & ~_POSITION | np.arange(len(names), dtype=np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if width > span:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    anchor = (smallest & _POSITION).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    count = np.diff(np.append(first, len(anchor)))
    at = anchor[first]
    return first, count, at - first, names[at], run_names(names, first, count)


RUN_SCHEMA = "doc_id long, first int, count int, lead int, weight int, core long, whole long"
_RUN_COLUMNS = [field.split()[0] for field in RUN_SCHEMA.split(", ")]


def _signed(names: np.ndarray) -> np.ndarray:
    return names.view(np.int64)


def document_runs(docs: DataFrame) -> DataFrame:
    """All windows of all documents, as anchored runs."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(np.full(len(run[0]), doc_id), run[0] + start, *run[1:])
                     for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for start, piece in pieces((text or "").encode())
                     for run in [anchored_runs(piece)]]
            if found:
                doc_id, first, count, lead, core, whole = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"doc_id": doc_id, "first": first, "count": count, "lead": lead, "weight": 1,
                                    "core": _signed(core), "whole": _signed(whole)})
    return docs.select("doc_id", "text").mapInPandas(find, RUN_SCHEMA)


def settle(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Runs known to be repeated, and runs still open.

    A run with a unique core has no repeated window.  Runs with equal cores are repeated
    where they are equal as a whole; of each kind of different ones a single run stays open,
    with weight 2 if it stands for several.
    """
    cores = (runs.groupBy("core").agg(F.sum("weight").alias("n"), F.min("whole").alias("low"),
                                      F.max("whole").alias("high"))
             .where("n > 1").select("core", (F.col("low") == F.col("high")).alias("alike")))
    shared = stored(runs.join(cores, "core"), f"{name}-shared")
    mixed = shared.where("not alike")
    kinds = (mixed.groupBy("core", "whole").agg(F.sum("weight").alias("n"), F.min(F.struct("doc_id", "first")).alias("one"))
             .select("core", "whole", (F.col("n") > 1).alias("several"), "one"))
    known = stored(mixed.join(kinds, ["core", "whole"]), f"{name}-mixed")
    repeated = (shared.where("alike").select("doc_id", "first", "count")
                .union(known.where("several").select("doc_id", "first", "count")))
    still_open = (known.where(F.struct("doc_id", "first") == F.col("one"))
                  .withColumn("weight", F.when(F.col("several"), 2).otherwise(1)))
    return repeated, still_open.select(*runs.columns)


def with_context(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` with the bytes that their windows cover."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, packed, found in batch.itertuples(index=False):
                data = unpack(packed)
                rows += [(doc_id, r["first"], r["count"], r["lead"], r["weight"],
                          data[r["first"]:r["first"] + r["count"] + LENGTH - 1]) for r in found]
            yield pd.DataFrame(rows, columns=["doc_id", "first", "count", "lead", "weight", "context"])

    per_document = runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "count", "lead", "weight")).alias("runs"))
    return packed_texts(docs).join(per_document, "doc_id").mapInPandas(
        cut, "doc_id long, first int, count int, lead int, weight int, context binary")


def packed_texts(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, compressed text, which halves what joins on documents shuffle, and ``others``."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=3).compress
        return texts.map(lambda text: compress((text or "").encode()))
    return docs.select("doc_id", pack("text").alias("packed"), *others)


def finer_runs(runs: DataFrame, block: int) -> DataFrame:
    """Runs with ``context`` cut into blocks of ``block`` windows, aligned to the anchor.

    ``parent`` is the first window of the run that a block comes from.  A block's core is what
    all its windows would have in common if it were complete.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            size = batch["context"].map(len).to_numpy()
            names = anchor_names(np.frombuffer(b"".join(batch["context"]) + bytes(ANCHOR), np.uint8))
            counts = batch["count"].to_numpy()
            row = np.repeat(np.arange(len(batch)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            behind = batch["lead"].to_numpy()[row] - within
            number = row * LENGTH + behind // block
            at = np.flatnonzero(np.concatenate(([True], number[1:] != number[:-1])))
            count = np.diff(np.append(at, len(row)))
            row, within, behind = row[at], within[at], behind[at]
            start = (np.cumsum(size) - size)[row] + within
            core = string_names(names, start + behind % block, LENGTH - block + 1)
            parent = batch["first"].to_numpy()[row]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[row], "first": parent + within, "count": count,
                "lead": behind, "weight": batch["weight"].to_numpy()[row], "core": _signed(core),
                "whole": _signed(run_names(names, start, count) if block > 1 else core), "parent": parent})
    return runs.select("doc_id", "first", "count", "lead", "weight", "context").mapInPandas(cut, RUN_SCHEMA + ", parent int")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``first``, ``count``): runs of windows that all occur elsewhere too."""
    settled, left = settle(stored(document_runs(docs), "runs"), "runs")
    contexts = stored(with_context(docs, left), "run-contexts")
    by_block, left = settle(stored(finer_runs(contexts, BLOCK), "blocks"), "blocks")
    parents = contexts.select("doc_id", F.col("first").alias("parent"), "context")
    # A block's context is the part of its run's context that its windows cover.
    narrowed = left.join(parents, ["doc_id", "parent"]).withColumn(
        "context", F.substring("context", F.col("first") - F.col("parent") + 1, F.col("count") + LENGTH - 1))
    windows = stored(finer_runs(narrowed, 1), "windows")
    names = windows.groupBy("core").agg(F.sum("weight").alias("n")).where("n > 1").select("core")
    by_window = windows.join(names, "core").select("doc_id", "first", "count")
    return settled.union(by_block).union(by_window)


def covered_spans(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal byte spans that the given runs of windows cover."""
    order = np.argsort(first, kind="stable")
    start = first[order]
    end = np.maximum.accumulate(start + count[order] + LENGTH - 1)
    new = np.concatenate(([True], start[1:] > end[:-1]))
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte that a 200-byte string covers which also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed spans),
    ``kept_sha256`` and ``kept`` (the remaining bytes) per document.  Texts are judged as
    they came in, as UTF-8 bytes; strings do not reach across documents.  Null texts are
    empty, and texts under 200 bytes stay whole.  Repeated rows are copies of each other, and
    ids may be null or stand for several texts.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, doc_id, runs in batch.itertuples(index=False):
                data, removed, spans = unpack(packed), 0, 0
                kept = data
                if runs is not None and len(runs):
                    start, end = covered_spans(np.array([r["first"] for r in runs], np.int64),
                                               np.array([r["count"] for r in runs], np.int64))
                    edges = zip([0, *end.tolist()], [*start.tolist(), len(data)])
                    kept, removed, spans = b"".join(data[a:b] for a, b in edges), int((end - start).sum()), len(start)
                rows.append((doc_id, len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    # Inside, a document goes by its row key.  Equal rows find the same runs; a set holds them once.
    named = docs.select(row_key().alias("doc_id"), "text", F.col("doc_id").alias("own_id"))
    per_document = repeated_runs(named).groupBy("doc_id").agg(F.collect_set(F.struct("first", "count")).alias("runs"))
    return packed_texts(named, "own_id").join(per_document, "doc_id", "left").drop("doc_id").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def text_without_repeats(spark: SparkSession, data_root: str) -> DataFrame:
    """What stays of each stored document once repeated strings are removed."""
    return remove_repeats(read_table(spark, data_root, "documents")).drop("kept")
