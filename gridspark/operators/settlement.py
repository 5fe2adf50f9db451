"""Consumption as it was published and as it is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import utc_date

PAYLOAD = ["node_id", "reading_timestamp", "consumption_mwh"]


def consumption_restatements(landed: DataFrame, publication_hours: int = 24) -> DataFrame:
    """Node-days whose total changed after its publication, ``publication_hours`` after the day's end.

    Publications are a day apart, so of the copies of a reading that arrive between two of them
    only the last one matters.  Copies are reduced to these first; a reading sent again and again
    then holds at most one row per day.
    """
    period = utc_date(F.col("event_time") - F.make_dt_interval(hours=F.lit(publication_hours)))
    last = (landed.select("reading_id", "event_time", *PAYLOAD).groupBy("reading_id", period.alias("period"))
            .agg(F.max(F.struct("event_time", *PAYLOAD)).alias("copy")))
    replaced = F.lead("period").over(Window.partitionBy("reading_id").orderBy("period"))
    versions = (last.withColumn("replaced", replaced)
                .select("period", "replaced", "copy.*").withColumn("date", utc_date("reading_timestamp"))
                .where(F.col("date").isNotNull()))
    current = F.col("replaced").isNull()
    published = (F.col("period") <= F.col("date")) & (current | (F.col("replaced") > F.col("date")))
    totals = versions.where(current | published).groupBy("node_id", "date").agg(
        F.sum(F.when(published, F.col("consumption_mwh"))).cast("decimal(28,4)").alias("published_mwh"),
        F.sum(F.when(current, F.col("consumption_mwh"))).cast("decimal(28,4)").alias("current_mwh"),
        F.count_if(published).alias("published_readings"), F.count_if(current).alias("current_readings"))
    return totals.where(~F.col("published_mwh").eqNullSafe(F.col("current_mwh")))
