"""Stretches without readings that are long for the node's usual reading interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.series import previous_values


def reporting_gaps(clean: DataFrame, factor: float = 5.0) -> DataFrame:
    """One row per stretch without readings longer than ``factor`` times the node's usual interval.

    The usual interval is the median time between neighbouring distinct timestamps.  It is taken
    from counts per interval length, of which even a busy node has few.  The stretch from a
    node's last reading to the latest reading of any node counts too; its meter is still silent
    and ``gap_end`` is NULL.  Nodes with fewer than two timestamps have no usual interval and
    no rows.
    """
    times = clean.where("node_id IS NOT NULL AND reading_timestamp IS NOT NULL").select("node_id", "reading_timestamp").distinct()
    steps = (previous_values(times, "node_id", ["reading_timestamp"], ["reading_timestamp"])
             .where("prev_reading_timestamp IS NOT NULL")
             .select("node_id", F.col("prev_reading_timestamp").alias("gap_start"), F.col("reading_timestamp").alias("gap_end"))
             .withColumn("_micros", F.unix_micros("gap_end") - F.unix_micros("gap_start")))
    usual = (steps.groupBy("node_id", "_micros").agg(F.count(F.lit(1)).alias("_n"), F.max("gap_end").alias("_last"))
             .groupBy("node_id").agg(F.percentile("_micros", 0.5, F.col("_n")).alias("_usual"), F.max("_last").alias("_last")))
    latest = times.agg(F.max("reading_timestamp").alias("_latest"))
    silent = usual.join(latest, F.lit(True)).select(                        # one row on the right
        "node_id", F.col("_last").alias("gap_start"), F.lit(None).cast("timestamp").alias("gap_end"),
        (F.unix_micros("_latest") - F.unix_micros("_last")).alias("_micros"), "_usual")
    return (steps.join(usual.select("node_id", "_usual"), "node_id").unionByName(silent)
            .where(F.col("_micros") > F.lit(float(factor)) * F.col("_usual"))
            .select("node_id", "gap_start", "gap_end", (F.col("_micros") / 1e6).alias("gap_seconds"),
                    (F.col("_usual") / 1e6).alias("usual_interval_seconds")))
