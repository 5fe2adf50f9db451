"""Bounded labelled samples on which the document classifiers are fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str,
                    per_class: int, max_chars: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    The documents are those with the smallest hashed ids among labelled rows that are not
    held out, so reruns draw the same ones.  Documents longer than ``max_chars`` are left
    out of the sample, which bounds the memory it takes; scoring has no such limit.  Rows
    with a null label or text are ignored.
    """
    known = labels.where(~is_held_out()).select("doc_id", F.col(label).cast("int").alias("y"))
    chosen = reduce(DataFrame.union, [
        known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for y in (0, 1)])
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id")       # at most 2 * per_class ids
            .select("doc_id", "text", "y").toPandas().sort_values("doc_id"))
    return rows["text"].tolist(), rows["y"].tolist()
