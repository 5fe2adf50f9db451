"""Forecast of each node's consumption from its level and the shape of a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _median(value: Column) -> Column:
    return F.percentile_approx(value, F.lit(0.5), F.lit(10_000))


def load_forecast(clean: DataFrame, days: int = 30) -> DataFrame:
    """Forecasts for the readings of the last ``days`` days, learnt from all readings before.

    Consumption follows the hour of day in the same shape everywhere.  The shape is the median,
    over all nodes, of a reading's share of its node's mean; a node's level is the median of its
    readings with the shape taken out, so outliers move neither.  Nodes without history get the
    median level of all nodes.  Everything is learnt by mergeable aggregates, so a busy node is
    never gathered in one task.

    Returns the readings' own columns, ``predicted_mwh`` and ``node_mean_mwh``, the forecast by the node's
    mean consumption (of all readings, for nodes without history) to compare with.
    """
    valid = (clean.where("consumption_mwh IS NOT NULL AND reading_timestamp IS NOT NULL")
             .select("reading_id", "node_id", "reading_timestamp", "consumption_mwh"))
    cutoff = valid.agg((F.max("reading_timestamp") - F.make_dt_interval(F.lit(days))).alias("_cutoff"))
    timed = valid.join(cutoff, F.lit(True)).withColumn("_hour", F.hour("reading_timestamp"))    # one row on the right
    known = timed.where("reading_timestamp <= _cutoff").withColumn("_mwh", F.col("consumption_mwh").cast("double"))

    means = known.groupBy("node_id").agg(F.avg("_mwh").alias("_mean"))
    shape = (known.join(means, "node_id").where("_mean > 0").groupBy("_hour")
             .agg(_median(F.col("_mwh") / F.col("_mean")).alias("_shape")).where("_shape > 0"))
    levels = (known.join(shape, "_hour").groupBy("node_id")
              .agg(_median(F.col("_mwh") / F.col("_shape")).alias("_level")))
    overall = levels.agg(_median(F.col("_level")).alias("_any_level"))
    overall_mean = known.agg(F.avg("_mwh").alias("_any_mean"))
    later = (timed.where("reading_timestamp > _cutoff").join(levels, "node_id", "left").join(means, "node_id", "left")
             .join(shape, "_hour", "left").join(overall, F.lit(True)).join(overall_mean, F.lit(True)))
    zero = F.lit(0.0)
    return later.select(
        "reading_id", "node_id", "reading_timestamp", "consumption_mwh",
        (F.coalesce("_level", "_any_level", zero) * F.coalesce("_shape", F.lit(1.0))).alias("predicted_mwh"),
        F.coalesce("_mean", "_any_mean", zero).alias("node_mean_mwh"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: readings, and the mean absolute errors of the forecast and of the node means."""
    error = lambda column: F.avg(F.abs(F.col("consumption_mwh").cast("double") - F.col(column)))
    return forecast.agg(F.count(F.lit(1)).alias("readings"), error("predicted_mwh").alias("forecast_error"),
                        error("node_mean_mwh").alias("node_mean_error"))
