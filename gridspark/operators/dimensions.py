"""Node registry lookups: one record per node, joins to it, orphans.

Spark broadcasts a lookup where its size allows that and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _sort_key(columns: list[str], nulls_last: bool) -> Column:
    parts = []
    for c in columns:
        if nulls_last:
            parts.append(F.col(c).isNull().alias(f"_{c}_null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def one_record_per_node(nodes: DataFrame, order: list[str], keep: list[str] | None = None,
                        nulls_last: bool = True) -> DataFrame:
    """One registry record per node id: the record whose ``order`` tuple is smallest.

    Booleans order false before true.  ``keep`` lists the columns to return besides
    node_id (default: the ``order`` columns).  Records are reduced with a grouped
    min, which combines map-side, so repeated node ids never fan out a later join.
    """
    keep = keep or order
    payload = list(dict.fromkeys(order + [c for c in keep if c not in order]))
    best = (nodes.groupBy("node_id")
            .agg(F.min(F.struct(_sort_key(order, nulls_last).alias("k"),
                                *[F.col(c) for c in payload])).alias("r")))
    return best.select("node_id", *[F.col(f"r.{c}").alias(c) for c in keep])


def with_node_attributes(readings: DataFrame, nodes: DataFrame, order: list[str],
                         keep: list[str]) -> DataFrame:
    """Inner-join readings to one registry record per node; unknown nodes drop out."""
    return readings.join(one_record_per_node(nodes, order, keep), "node_id", "inner")


def orphan_readings(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node id missing from the registry, the number of readings that name it."""
    known = nodes.select("node_id").distinct()
    return (readings.join(known, "node_id", "left_anti")
            .groupBy("node_id").agg(F.count(F.lit(1)).alias("skipped_readings")))


def region_capacity_totals(nodes: DataFrame) -> DataFrame:
    """Installed capacity per region from the registry, each node counted once."""
    one = one_record_per_node(nodes, ["region", "node_type", "is_renewable", "capacity_mw"])
    return (one.where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(F.sum("capacity_mw").cast("double").alias("total_capacity_mw"),
                 F.count(F.lit(1)).alias("node_count")))
