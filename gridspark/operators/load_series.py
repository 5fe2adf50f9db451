"""Hourly load curves from irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import mean, utc_hour


def hourly_load_series(clean: DataFrame, longest_gap_hours: int = 24) -> DataFrame:
    """Mean consumption per node and hour; hours without readings between two that are at most
    ``longest_gap_hours`` apart lie on the straight line between these and are marked.

    Readings are reduced to hours before the window, so a busy node holds one row per hour there.
    """
    hours = (clean.where("reading_timestamp IS NOT NULL AND consumption_mwh IS NOT NULL")
             .groupBy("node_id", utc_hour("reading_timestamp").alias("hour"))
             .agg(mean("consumption_mwh").alias("load"), F.count(F.lit(1)).alias("readings")))
    following = F.lead(F.struct("hour", "load")).over(Window.partitionBy("node_id").orderBy("hour"))
    steps = hours.withColumn("next", following).withColumn(
        "apart", F.expr("CAST((unix_seconds(next.hour) - unix_seconds(hour)) / 3600 AS int)"))
    filled = F.when(F.col("apart") <= longest_gap_hours, F.col("apart") - 1).otherwise(0)
    each = steps.select("*", F.explode(F.sequence(F.lit(0), F.coalesce(filled, F.lit(0)))).alias("step"))
    measured = F.col("step") == 0
    on_line = F.col("load") + (F.col("next.load") - F.col("load")) * F.col("step") / F.col("apart")
    return each.select(
        "node_id", (F.col("hour") + F.make_dt_interval(hours=F.col("step"))).alias("hour"),
        F.when(measured, F.col("load")).otherwise(on_line).alias("consumption_mwh"),
        F.when(measured, F.col("readings")).otherwise(0).alias("readings"), (~measured).alias("estimated"))
