"""Deduplication of landed readings and key-constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark import schemas


def latest_copy_per_reading(landed: DataFrame, key: str = "reading_id",
                            arrival: str = "event_time") -> DataFrame:
    """Keep the last-arriving copy of each reading and drop the arrival column.

    The copy with the greatest arrival time wins; equal arrivals fall back to the
    larger payload (column by column, NULL smallest), so the choice is deterministic
    and recomputing it anywhere in a plan picks the same row.  ``row_number() = 1``
    is planned as a partial group limit before the shuffle and a final one after
    it, so a reading delivered many times shuffles at most one copy per map task.
    """
    payload = [c for c in landed.columns if c not in (key, arrival)]
    tie_break = [F.desc_nulls_last(c) for c in payload]
    newest = Window.partitionBy(key).orderBy(F.desc_nulls_last(arrival), *tie_break)
    return (landed.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).select(key, *payload))


def clean_readings(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean readings: one row per reading id, its latest arrival, in the clean layout.

    ``columns`` names what a report reads besides the reading id.  Nothing else is then
    scanned, shuffled or sorted, and copies with equal arrival are told apart by these alone.
    """
    wanted = schemas.CLEAN_COLUMNS if columns is None else \
        [c for c in schemas.CLEAN_COLUMNS if c == "reading_id" or c in columns]
    return latest_copy_per_reading(landed.select("event_time", *wanted)).select(*wanted)


def duplicate_report(landed: DataFrame) -> DataFrame:
    """Per node: landed rows, distinct readings, replayed, corrected and repeated rows.

    Three grouped aggregations, each combining map-side: distinct whole rows, then
    distinct payloads per reading, then readings per node.  A reading belongs to the
    smallest node id among its copies.
    """
    payload = [c for c in landed.columns if c not in ("event_time",)]
    rows = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("n"))
    per_payload = (rows.groupBy(*payload)
                   .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows")))
    per_reading = (per_payload.groupBy("reading_id")
                   .agg(F.sum("n").alias("n"),
                        F.sum("distinct_rows").alias("distinct_rows"),
                        F.count(F.lit(1)).alias("payloads"),
                        F.min("node_id").alias("node_id")))
    return (per_reading.groupBy("node_id")
            .agg(F.sum("n").cast("long").alias("landed_rows"),
                 F.count(F.lit(1)).alias("distinct_readings"),
                 F.count_if(F.col("n") > 1).alias("replayed_readings"),
                 F.count_if(F.col("payloads") > 1).alias("corrected_readings"),
                 F.sum(F.col("n") - F.col("distinct_rows")).cast("long").alias("repeated_rows")))


def key_violations(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows breaking a declared single-column primary key.

    One row per key value held by more than one row, and one row (key_value NULL)
    counting rows whose key is NULL.
    """
    counts = table.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    bad = counts.where(F.col(key).isNull() | (F.col("copies") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("string").alias("key_value"), "copies")
