"""Per-node health scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import as_double, exact_ratio
from gridspark.operators.dimensions import one_record_per_node


def node_health_scorecard(clean: DataFrame, nodes: DataFrame, episodes: DataFrame,
                          anomalies: DataFrame, spikes: DataFrame) -> DataFrame:
    """One row per registered node: readings, utilisation, outage episodes and hours,
    anomalous and spiking readings.  Every input is reduced to one row per node
    before the joins, so the joins are between per-node tables."""
    base = one_record_per_node(nodes, ["region", "node_type", "node_name", "capacity_mw"],
                               ["region", "node_type", "capacity_mw"])
    usage = (clean.groupBy("node_id")
             .agg(F.count(F.lit(1)).alias("reading_count"),
                  F.sum("consumption_mwh").alias("_sum"),
                  F.count("consumption_mwh").alias("_n")))
    outages = (episodes.groupBy("node_id")
               .agg(F.count(F.lit(1)).alias("outage_episodes"),
                    F.sum("duration_hours").alias("outage_hours")))
    anomalous = anomalies.groupBy("node_id").agg(F.count(F.lit(1)).alias("anomaly_readings"))
    spiking = spikes.groupBy("node_id").agg(F.count(F.lit(1)).alias("spike_readings"))
    j = (base.join(usage, "node_id", "left").join(outages, "node_id", "left")
         .join(anomalous, "node_id", "left").join(spiking, "node_id", "left"))
    zero = F.lit(0).cast("long")
    return j.select(
        "node_id", "region", "node_type",
        F.coalesce("reading_count", zero).alias("reading_count"),
        as_double(exact_ratio("_sum", F.col("_n") * F.col("capacity_mw"), 2, factor=100))
        .alias("utilisation_pct"),
        F.coalesce("outage_episodes", zero).alias("outage_episodes"),
        F.coalesce("outage_hours", F.lit(0.0)).alias("outage_hours"),
        F.coalesce("anomaly_readings", zero).alias("anomaly_readings"),
        F.coalesce("spike_readings", zero).alias("spike_readings"))
