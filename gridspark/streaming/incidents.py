"""Live incidents: alerts merged into incidents that later alerts may extend or join.

Incidents are stored by the day they start on, each day in two slots that take turns.  A
micro-batch reads the newest version of each day from before itself, merges its alerts, and
writes the days it changed to their other slot.  Work per batch therefore follows the
incidents of the days touched, not the length of the log, and a batch that is run again
after a stop reads and writes the same versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridspark.operators import alerts, incidents
from gridspark.streaming.monitoring import TRIGGER, newly_arrived, start_first_arrivals

STORE_SCHEMA = ("node_id string, incident_start timestamp, incident_end timestamp, alerts long, "
                "outage_alerts long, batch_id long, day date, slot int")
NEVER = 1 << 62


def _newest_versions(stored: DataFrame, before: int) -> DataFrame:
    """``day``, ``slot`` and ``batch_id`` of each day's newest version from before a batch."""
    return (stored.where(F.col("batch_id") < before).groupBy("day")
            .agg(F.max(F.struct("batch_id", "slot")).alias("v")).select("day", "v.slot", "v.batch_id"))


def read_incidents(spark: SparkSession, path: str, before: int = NEVER) -> DataFrame:
    """The incidents delivered to ``path`` so far, or up to a batch."""
    stored = spark.read.schema(STORE_SCHEMA).parquet(path)
    return (stored.join(_newest_versions(stored, before), ["day", "slot", "batch_id"])
            .where("alerts > 0").select(*incidents.INCIDENT_COLUMNS))


def _create_store(spark: SparkSession, path: str) -> None:
    """An empty day far in the past makes the store readable before the first incident."""
    (spark.sql("SELECT CAST(NULL AS string) node_id, CAST(NULL AS timestamp) incident_start, "
               "CAST(NULL AS timestamp) incident_end, 0L alerts, 0L outage_alerts, -1L batch_id, "
               "DATE'1900-01-01' day, 0 slot")
     .write.mode("ignore").partitionBy("day", "slot").parquet(path))


def incident_writer(path: str, gap_minutes: float = incidents.GAP_MINUTES):
    """foreachBatch writer that merges a batch's alerts into the incidents stored at ``path``."""
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_minutes * 60.0))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = incidents.alert_intervals(alerts.detect_alerts(newly_arrived(batch)), gap_minutes).persist()
        try:
            first, last = fresh.agg(F.min("incident_start"), F.max("incident_end")).first()
            if first is None:
                return
            stored = spark.read.schema(STORE_SCHEMA).parquet(path)
            known = read_incidents(spark, path, batch_id)
            nodes = fresh.select(F.col("node_id").alias("_node")).distinct()
            met = (known.where((F.col("incident_end") >= F.lit(first) - gap) & (F.col("incident_start") <= F.lit(last) + gap))
                   .join(nodes, F.col("node_id").eqNullSafe(F.col("_node")), "left_semi"))
            merged = incidents.merge_intervals(fresh.union(met), gap_minutes)
            day = F.to_date("incident_start").alias("day")
            # A day whose incidents all joined others still needs a new, empty version.
            days = merged.select(day).union(met.select(day)).distinct()
            replaced = met.select(F.col("node_id").alias("_node"), F.col("incident_start").alias("_start"))
            kept = (known.withColumn("day", day).join(days, "day", "left_semi").drop("day")
                    .join(replaced, F.col("node_id").eqNullSafe(F.col("_node")) & (F.col("incident_start") == F.col("_start")),
                          "left_anti"))
            empty = days.selectExpr("day", "CAST(NULL AS string) node_id", "CAST(NULL AS timestamp) incident_start",
                                    "CAST(NULL AS timestamp) incident_end", "0L alerts", "0L outage_alerts")
            rows = kept.union(merged).withColumn("day", day).unionByName(empty)
            slots = _newest_versions(stored, batch_id).select("day", (1 - F.col("slot")).alias("slot"))
            (rows.join(slots, "day", "left").withColumn("slot", F.coalesce("slot", F.lit(0)))
             .withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "slot").parquet(path))
        finally:
            fresh.unpersist()
    return write


def start_incidents(decoded: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                    trigger: str = TRIGGER, gap_minutes: float = incidents.GAP_MINUTES) -> StreamingQuery:
    """Keep the incidents at ``path`` current with a decoded event stream; re-sent readings count once."""
    _create_store(decoded.sparkSession, path)
    return start_first_arrivals(decoded, "alert_incidents", incident_writer(path, gap_minutes), checkpoint,
                                available_now, trigger)
