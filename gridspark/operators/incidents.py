"""Incidents: alerts of one node that follow each other closely.

An incident is kept as an interval with its counts.  Intervals merge by the same rule as
single alerts, so incidents can be built from parts: from the alerts of one task, of one
micro-batch, or from incidents delivered earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30
INCIDENT_COLUMNS = ["node_id", "incident_start", "incident_end", "alerts", "outage_alerts"]


def _micros(minutes: float) -> int:
    return int(minutes * 60_000_000)


def alert_intervals(alerts: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Alerts folded into one interval per node and stretch of ``gap_minutes`` on the clock.

    Alerts within a stretch always belong together.  The aggregate combines map-side, so
    later steps see a few dozen rows per node and day, however many alerts a node raises.
    """
    stretch = F.floor(F.unix_micros("event_time") / _micros(gap_minutes))
    return (alerts.groupBy("node_id", stretch.alias("_stretch"))
            .agg(F.min("event_time").alias("incident_start"), F.max("event_time").alias("incident_end"),
                 F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("alert_type") == "Outage").alias("outage_alerts"))
            .select(*INCIDENT_COLUMNS))


def merge_intervals(intervals: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Joins intervals of a node that are at most ``gap_minutes`` apart and adds up their counts."""
    series = Window.partitionBy("node_id").orderBy("incident_start", "incident_end")
    reached = F.max(F.unix_micros("incident_end")).over(series.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("incident_start") - reached > _micros(gap_minutes), F.lit(True))
    return (intervals.withColumn("_starts", starts.cast("int"))
            .withColumn("_incident", F.sum("_starts").over(series.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("node_id", "_incident")
            .agg(F.min("incident_start").alias("incident_start"), F.max("incident_end").alias("incident_end"),
                 F.sum("alerts").alias("alerts"), F.sum("outage_alerts").alias("outage_alerts"))
            .select(*INCIDENT_COLUMNS))


def alert_incidents(alerts: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per incident: an alert at most ``gap_minutes`` after the one before it joins
    its incident.  A NULL node is a node like any other."""
    return merge_intervals(alert_intervals(alerts, gap_minutes), gap_minutes)
