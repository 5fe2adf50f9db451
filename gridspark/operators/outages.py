"""Outage episodes: runs of consecutive readings flagged as outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.dimensions import with_node_attributes
from gridspark.operators.series import flagged_runs

SERIES_ORDER = ["reading_timestamp", "reading_id"]


def outage_episodes(clean: DataFrame, hours_per_reading: float = 1.0,
                    bucket_unit: str = "day") -> DataFrame:
    """One row per outage episode of a node, each reading counting as one step.

    Readings without a timestamp are outside the series.  duration_hours is the
    number of readings in the episode times ``hours_per_reading``; gaps between
    readings are not filled.
    """
    series = clean.where(F.col("reading_timestamp").isNotNull()).select(
        "node_id", *SERIES_ORDER, "outage_flag")
    runs = flagged_runs(series, "node_id", SERIES_ORDER, "outage_flag", bucket_unit)
    return runs.select(
        "node_id",
        F.col("run_start.reading_id").alias("first_reading_id"),
        F.col("run_start.reading_timestamp").alias("episode_start"),
        F.col("run_end.reading_timestamp").alias("episode_end"),
        F.col("run_rows").alias("outage_readings"),
        (F.col("run_rows") * F.lit(float(hours_per_reading))).alias("duration_hours"))


def top_outage_nodes(episodes: DataFrame, nodes: DataFrame, k: int = 5) -> DataFrame:
    """The k nodes with the most outage hours, with episode count and registry attributes."""
    per_node = (episodes.groupBy("node_id")
                .agg(F.sum("duration_hours").alias("total_outage_hours"),
                     F.count(F.lit(1)).alias("total_outage_events")))
    named = with_node_attributes(per_node, nodes, ["region", "node_type", "node_name"],
                                 ["node_name", "node_type", "region"])
    return (named.orderBy(F.desc("total_outage_hours"), F.desc("total_outage_events"), "node_id")
            .limit(k)
            .select("node_id", "node_name", "node_type", "region", "total_outage_hours",
                    "total_outage_events"))


def regional_outage_timeline(episodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per region and UTC hour, how many nodes and how much of their capacity were out.

    A node is out in every hour that its episode touches, hours without a reading included, and
    counts once however many of its episodes an hour holds.  Nodes that are unknown or have no
    region drop out; a missing capacity counts as 0.
    """
    hours = F.sequence(F.date_trunc("hour", "episode_start"), F.date_trunc("hour", "episode_end"), F.expr("INTERVAL 1 HOUR"))
    out = episodes.select("node_id", F.explode(hours).alias("hour")).distinct()
    placed = with_node_attributes(out, nodes, ["region", "node_type", "node_name", "capacity_mw"], ["region", "capacity_mw"])
    return (placed.where(F.col("region").isNotNull()).groupBy("region", "hour")
            .agg(F.count(F.lit(1)).alias("nodes_out"),
                 F.coalesce(F.sum("capacity_mw"), F.lit(0)).cast("decimal(20,2)").alias("capacity_out_mw")))
