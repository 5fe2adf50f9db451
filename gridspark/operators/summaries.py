"""Hourly, daily and regional summaries of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import as_double, exact_ratio, half_up, mean, utc_date, utc_hour
from gridspark.operators.dimensions import with_node_attributes

# Registry record used when a node id has several: smallest of these columns.
ENRICH_ORDER = ["region", "node_type", "is_renewable"]


def _count() -> F.Column:
    return F.count(F.lit(1))


def hourly_consumption_stats(clean: DataFrame) -> DataFrame:
    """Per node and calendar hour: mean, min and max consumption and the reading count."""
    ts = F.col("reading_timestamp")
    return (clean.groupBy("node_id", F.year(ts).alias("year"), F.month(ts).alias("month"),
                          F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"))
            .agg(mean("consumption_mwh").alias("avg_consumption_mwh"),
                 as_double(F.min("consumption_mwh")).alias("min_consumption_mwh"),
                 as_double(F.max("consumption_mwh")).alias("max_consumption_mwh"),
                 _count().alias("reading_count")))


def hourly_node_counts(clean: DataFrame) -> DataFrame:
    """Per node and hour: totals, mean voltage and power factor, flag and row counts."""
    return (clean.groupBy("node_id", utc_hour("reading_timestamp").alias("hour"))
            .agg(as_double(F.sum("consumption_mwh")).alias("total_consumption_mwh"),
                 as_double(F.sum("generation_mwh")).alias("total_generation_mwh"),
                 mean("voltage_kv").alias("avg_voltage_kv"),
                 mean("power_factor").alias("avg_power_factor"),
                 F.count_if(F.col("outage_flag")).alias("outage_count"),
                 F.count_if(F.col("is_peak_demand")).alias("peak_demand_count"),
                 _count().alias("reading_count")))


def hourly_node_summary(clean: DataFrame) -> DataFrame:
    """Per node, type, region and hour bucket: totals, means, readings and outage readings."""
    return (clean.groupBy("node_id", "node_type", "region",
                          utc_hour("reading_timestamp").alias("hour_bucket"))
            .agg(as_double(F.sum("consumption_mwh")).alias("total_consumption_mwh"),
                 as_double(F.sum("generation_mwh")).alias("total_generation_mwh"),
                 as_double(F.sum("net_flow_mwh")).alias("total_net_flow_mwh"),
                 mean("power_factor").alias("avg_power_factor"),
                 mean("voltage_kv").alias("avg_voltage_kv"),
                 mean("frequency_hz").alias("avg_frequency_hz"),
                 _count().alias("reading_count"),
                 F.count_if(F.col("outage_flag")).alias("outage_readings")))


def daily_node_consumption(clean: DataFrame) -> DataFrame:
    """Daily consumption per node, the base series of rolling averages and surges."""
    return (clean.where(F.col("reading_timestamp").isNotNull())
            .groupBy("node_id", utc_date("reading_timestamp").alias("reading_date"))
            .agg(as_double(F.sum("consumption_mwh")).alias("daily_consumption_mwh"),
                 _count().alias("reading_count")))


def daily_region_generation(clean: DataFrame) -> DataFrame:
    """Daily generation per region, from the region recorded on each reading."""
    return (clean.where(F.col("region").isNotNull() & F.col("reading_timestamp").isNotNull())
            .groupBy("region", utc_date("reading_timestamp").alias("reading_date"))
            .agg(as_double(F.sum("generation_mwh")).alias("daily_generation_mwh")))


def node_consumption_stats(clean: DataFrame) -> DataFrame:
    """Per node: mean and sample standard deviation of consumption, and the value count."""
    return (clean.groupBy("node_id")
            .agg(mean("consumption_mwh").alias("mean_consumption"),
                 F.stddev_samp("consumption_mwh").alias("std_consumption"),
                 F.count("consumption_mwh").alias("reading_count")))


def daily_renewable_share(clean: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per day and region: total and renewable generation and the renewable percentage.

    Sums stay decimal until the final rounding; the share is NULL when the total is 0.
    """
    enriched = with_node_attributes(clean.drop("region", "node_type"), nodes, ENRICH_ORDER,
                                    ["region", "is_renewable"])
    gen = F.col("generation_mwh")
    sums = (enriched.groupBy(utc_date("reading_timestamp").alias("reading_date"), "region")
            .agg(F.sum(gen).alias("total"),
                 F.coalesce(F.sum(F.when(F.col("is_renewable"), gen)),
                            F.lit(0).cast("decimal(28,4)")).alias("renewable")))
    return sums.select(
        "reading_date", "region",
        as_double(half_up("total", 2)).alias("total_generation_mwh"),
        as_double(half_up("renewable", 2)).alias("renewable_generation_mwh"),
        as_double(exact_ratio("renewable", "total", 2, factor=100)).alias("renewable_pct"))


def regional_daily_summary(readings: DataFrame, nodes: DataFrame,
                           date_col: str = "date") -> DataFrame:
    """Per region, node type and date: sums, mean power factor and outage/reading counts.

    ``readings`` carries node_id, ``date_col``, consumption_mwh, generation_mwh,
    net_flow_mwh, power_factor and outage_flag.  Each reading takes region, type and
    renewable flag from one registry record; unknown nodes drop out.  NULL measures
    count as 0 in sums.  Arithmetic stays exact until the final rounding.
    """
    enriched = with_node_attributes(
        readings.select("node_id", F.col(date_col).alias("date"), "consumption_mwh",
                        "generation_mwh", "net_flow_mwh", "power_factor", "outage_flag"),
        nodes, ENRICH_ORDER, ENRICH_ORDER)
    zero = F.lit(0)
    sums = (enriched.groupBy("region", "node_type", "date")
            .agg(F.sum(F.coalesce("consumption_mwh", zero)).alias("c"),
                 F.sum(F.coalesce("generation_mwh", zero)).alias("g"),
                 F.sum(F.coalesce("net_flow_mwh", zero)).alias("n"),
                 F.sum("power_factor").alias("pf_sum"),
                 F.count("power_factor").alias("pf_n"),
                 F.count_if(F.col("outage_flag")).alias("outage_count"),
                 F.sum(F.when(F.col("is_renewable"), F.coalesce("generation_mwh", zero))
                       .otherwise(zero)).alias("r"),
                 _count().alias("reading_count")))
    return sums.select(
        "region", "node_type", "date",
        as_double(half_up("c", 4)).alias("total_consumption_mwh"),
        as_double(half_up("g", 4)).alias("total_generation_mwh"),
        as_double(half_up("n", 4)).alias("net_flow_mwh"),
        as_double(exact_ratio("pf_sum", "pf_n", 6)).alias("avg_power_factor"),
        "outage_count",
        as_double(half_up("r", 4)).alias("renewable_generation_mwh"),
        "reading_count")


def top_renewable_generators(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k region/node-type pairs with the largest renewable generation overall."""
    totals = (summary.groupBy("region", "node_type")
              .agg(F.sum("renewable_generation_mwh").alias("total_renewable")))
    return totals.orderBy(F.desc("total_renewable"), "region", "node_type").limit(k)
