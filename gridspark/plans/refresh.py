"""Incremental maintenance of the hourly node summary.

Two date-partitioned catalog tables are kept: the clean readings store and the
hourly summary built from it.  A refresh takes newly landed rows, works out the
dates they touch (the new date of every reading they carry and the date its
stored version had), rebuilds the clean readings and the hourly summary of those
dates only, and overwrites exactly those date partitions.  Other dates keep
their files.  A touched date left without readings is overwritten with nothing,
so its groups disappear.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.functions import utc_date
from gridspark.operators import dedup, summaries
from gridspark.plans.loads import HOURLY_SUMMARY_COLUMNS
from gridspark.session import new_job_folder
from gridspark.sources import sinks, tables

DATE = "summary_date"
# The partition of readings without a timestamp.
NO_DATE = datetime.date(1900, 1, 1)


def _dated_clean(clean: DataFrame) -> DataFrame:
    return clean.select(*schemas.CLEAN_COLUMNS, F.coalesce(utc_date("reading_timestamp"), F.lit(NO_DATE)).alias(DATE))


def _dated_hourly(clean: DataFrame) -> DataFrame:
    return summaries.hourly_node_summary(clean).select(
        *HOURLY_SUMMARY_COLUMNS, F.coalesce(F.to_date("hour_bucket"), F.lit(NO_DATE)).alias(DATE))


def build_hourly_store(spark: SparkSession, landed: DataFrame, clean_table: str,
                       hourly_table: str, folder: str) -> None:
    """Create both tables from an initial load of landed readings."""
    clean = _dated_clean(dedup.clean_readings(landed))
    sinks.save_table(sinks.rebalanced(clean, [DATE]), clean_table,
                     f"{folder}/clean", partition_by=[DATE])
    stored = spark.table(clean_table)
    hourly = _dated_hourly(stored)
    sinks.save_table(sinks.rebalanced(hourly, [DATE]), hourly_table,
                     f"{folder}/hourly", partition_by=[DATE])


def _overwrite_dates(spark: SparkSession, rows: DataFrame, table: str, dates: list) -> None:
    """Replace the partitions of ``dates`` in ``table`` with ``rows``."""
    columns = spark.table(table).columns
    (rows.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .insertInto(table))
    present = {r[0] for r in rows.select(DATE).distinct().collect()}
    select = ", ".join(c for c in columns if c != DATE)
    for d in dates:
        if d not in present:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({DATE} = DATE'{d.isoformat()}') "
                      f"SELECT {select} FROM {{rows}} WHERE false", rows=rows)


def refresh_hourly_store(spark: SparkSession, increment: DataFrame, clean_table: str,
                         hourly_table: str) -> list:
    """Apply newly landed rows (all arriving after the stored ones); returns the
    touched dates.

    The summary is replaced before the clean readings.  Until these are replaced they still tell
    which dates the readings come from, so a refresh that stopped halfway can be run again.
    """
    winners = _dated_clean(dedup.clean_readings(increment))
    stored = spark.table(clean_table)
    ids = winners.select("reading_id")
    touched = (winners.select(DATE)
               .union(stored.join(ids, "reading_id", "left_semi").select(DATE))
               .distinct())
    # one row per calendar day touched by this increment
    dates = [r[0] for r in touched.collect()]
    kept = stored.where(F.col(DATE).isin(dates)).join(ids, "reading_id", "left_anti")
    # materialised before the clean table it was read from is overwritten
    rebuilt = kept.unionByName(winners).checkpoint()
    _overwrite_dates(spark, _dated_hourly(rebuilt), hourly_table, dates)
    _overwrite_dates(spark, rebuilt, clean_table, dates)
    return dates


def hourly_summary_refresh(spark: SparkSession, root: str,
                           cutoff: str = "2024-10-01T00:00:00Z",
                           clean_table: str = "clean_readings_store",
                           hourly_table: str = "hourly_node_summary_store",
                           output: str | None = None) -> DataFrame:
    """Build the hourly summary from rows landed before ``cutoff``, then refresh it
    with the rows landed since; returns the stored summary after the refresh."""
    output = output or new_job_folder(spark, "hourly_summary_refresh")
    landed = tables.readings(spark, root)
    cut = F.to_timestamp(F.lit(cutoff))
    build_hourly_store(spark, landed.where(F.col("event_time") < cut), clean_table,
                       hourly_table, output)
    refresh_hourly_store(spark, landed.where(F.col("event_time") >= cut), clean_table,
                         hourly_table)
    return spark.table(hourly_table).select(*HOURLY_SUMMARY_COLUMNS)
