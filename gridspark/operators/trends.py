"""Rolling averages, surges and moving averages over daily totals.

Daily totals are aggregated first (map-side combined), so the per-node or
per-region windows below run over at most one row per calendar day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import as_double, exact_ratio, half_up
from gridspark.operators.dimensions import with_node_attributes


def rolling_daily_consumption(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the current and up to ``days - 1`` preceding daily rows of each node."""
    w = Window.partitionBy("node_id").orderBy("reading_date").rowsBetween(-(days - 1), 0)
    return daily.select(
        "node_id", "reading_date", "daily_consumption_mwh",
        F.avg("daily_consumption_mwh").over(w).alias("rolling_7day_avg_mwh"),
        F.count(F.lit(1)).over(w).alias("days_in_window"))


def latest_day_per_node(daily: DataFrame) -> DataFrame:
    """Each node's most recent day with readings and that day's consumption."""
    latest = daily.groupBy("node_id").agg(
        F.max(F.struct("reading_date", "daily_consumption_mwh")).alias("r"))
    return latest.select("node_id", F.col("r.reading_date").alias("reading_date"),
                         F.col("r.daily_consumption_mwh").alias("daily_consumption_mwh"))


def _exact(daily_total: str) -> Column:
    """A daily total as the decimal it was before it became a double; readings have four places."""
    return F.col(daily_total).cast("decimal(20,4)")


def consumption_surges(daily: DataFrame, nodes: DataFrame, factor: float = 1.2, days: int = 7) -> DataFrame:
    """Nodes whose latest day exceeds ``factor`` times the mean of it and up to ``days - 1`` days before.

    Compared and rounded as exact decimals, so a day of exactly ``factor`` times the mean is no surge.
    """
    w = Window.partitionBy("node_id").orderBy("reading_date").rowsBetween(-(days - 1), 0)
    mwh = _exact("daily_consumption_mwh")
    rolling = daily.select("node_id", "reading_date", mwh.alias("_mwh"), F.sum(mwh).over(w).cast("decimal(22,4)").alias("_sum"),
                           F.count(mwh).over(w).cast("decimal(4,0)").alias("_n"), F.count(F.lit(1)).over(w).alias("days_in_window"))
    latest = (rolling.groupBy("node_id")
              .agg(F.max(F.struct("reading_date", "_mwh", "_sum", "_n", "days_in_window")).alias("r")).select("node_id", "r.*"))
    surging = latest.where(F.col("_mwh") * F.col("_n") > F.lit(Decimal(str(factor))) * F.col("_sum"))
    named = with_node_attributes(surging, nodes, ["region", "node_type", "node_name"],
                                 ["node_name", "node_type", "region"])
    above = (F.col("_mwh") * F.col("_n") - F.col("_sum")).cast("decimal(26,4)")
    return named.select(
        "node_id", "node_name", "node_type", "region", "reading_date",
        as_double(half_up("_mwh", 2)).alias("daily_consumption_mwh"),
        as_double(exact_ratio("_sum", "_n", 2)).alias("rolling_7day_avg_mwh"),
        "days_in_window",
        as_double(exact_ratio(above, "_sum", 2, factor=100)).alias("pct_above_avg"))


def generation_moving_avg(daily_region: DataFrame, days: int = 30) -> DataFrame:
    """Per region: daily generation and its mean over the current and ``days - 1``
    preceding daily rows, averaged exactly and then rounded half up."""
    w = Window.partitionBy("region").orderBy("reading_date").rowsBetween(-(days - 1), 0)
    mwh = _exact("daily_generation_mwh")
    return daily_region.select(
        "region", "reading_date",
        as_double(half_up(mwh, 2)).alias("daily_generation_mwh"),
        as_double(exact_ratio(F.sum(mwh).over(w).cast("decimal(22,4)"), F.count(mwh).over(w).cast("decimal(4,0)"), 2))
        .alias("moving_avg_30day_mwh"),
        F.count(F.lit(1)).over(w).alias("days_in_window"))


def generation_moving_avg_joined(clean: DataFrame, nodes: DataFrame, days: int = 30) -> DataFrame:
    """Per registry region and day: generation rounded to 2 places first, then its
    moving average over the current and ``days - 1`` preceding rows."""
    enriched = with_node_attributes(
        clean.where(F.col("reading_timestamp").isNotNull())
        .select("node_id", "reading_timestamp", "generation_mwh"),
        nodes, ["region", "node_type", "is_renewable"], ["region"])
    daily = (enriched.groupBy("region", F.date_trunc("day", "reading_timestamp").alias("day"))
             .agg(half_up(F.sum("generation_mwh"), 2).alias("g")))
    w = Window.partitionBy("region").orderBy("day").rowsBetween(-(days - 1), 0)
    return daily.select(
        "region", "day", as_double("g").alias("daily_generation_mwh"),
        as_double(exact_ratio(F.sum("g").over(w), F.count("g").over(w), 2))
        .alias("moving_avg_30d"))

