"""Alert rules and windowed monitors.

Every function here is a plain transform, so the same code runs on a batch
DataFrame (a backfill over history) and on a streaming DataFrame (live
monitoring).  Time windows are Spark's ``window()``: [start, end), aligned to
the epoch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import as_double, exact_ratio, mean, utc_date
from gridspark.operators.dimensions import with_node_attributes

# Normal frequency band in Hz; values strictly outside it raise an alert.
FREQUENCY_LOW = Decimal("49.8")
FREQUENCY_HIGH = Decimal("50.2")
# Registry record used by the live monitors when a node id has several.
MONITOR_ORDER = ["region", "node_type"]
ALERT_TYPES = ("Outage", "Frequency Deviation")


def _dec(value) -> F.Column:
    d = Decimal(str(value))
    return F.lit(d)


def alert_rule(low=FREQUENCY_LOW, high=FREQUENCY_HIGH) -> F.Column:
    """True for an outage or a frequency strictly outside [low, high]; NULL frequency
    does not alert."""
    f = F.col("frequency_hz")
    return (F.coalesce(F.col("outage_flag"), F.lit(False))
            | F.coalesce((f < _dec(low)) | (f > _dec(high)), F.lit(False)))


def alert_type() -> F.Column:
    return F.when(F.coalesce(F.col("outage_flag"), F.lit(False)), F.lit("Outage")) \
        .otherwise(F.lit("Frequency Deviation"))


def detect_alerts(readings: DataFrame, low=FREQUENCY_LOW, high=FREQUENCY_HIGH) -> DataFrame:
    """Stateless alert rule: rows that report an outage or an out-of-band frequency,
    with their alert type.  Keeps every column of the input."""
    return readings.where(alert_rule(low, high)).withColumn("alert_type", alert_type())


def overvoltage_threshold(factor: float = 1.15) -> F.Column:
    """Exact limit of the mean voltage, ``factor`` x ``nominal_voltage_kv``."""
    return F.col("nominal_voltage_kv").cast("decimal(20,6)") * _dec(factor)


def peak_threshold(factor: float = 0.8) -> F.Column:
    """Exact limit of a region's consumption, ``factor`` x ``total_capacity_mw``."""
    return F.col("total_capacity_mw").cast("decimal(20,6)") * _dec(factor)


def overvoltage_windows(events: DataFrame, nodes: DataFrame, voltages: DataFrame,
                        time_col: str = "event_time", window: str = "1 minute",
                        factor: float = 1.15) -> DataFrame:
    """Per node and tumbling window: mean voltage strictly above ``factor`` x nominal.

    The threshold is compared as an exact decimal (1.15 x 100 kV is exactly 115).
    """
    typed = with_node_attributes(events.select(time_col, "node_id", "voltage_kv"), nodes,
                                 MONITOR_ORDER, ["node_type"])
    joined = typed.join(voltages, "node_type", "inner")
    agg = (joined.groupBy(F.window(time_col, window).alias("w"), "node_id", "node_type",
                          "nominal_voltage_kv")
           .agg(F.sum("voltage_kv").alias("_sum"), F.count("voltage_kv").alias("_n")))
    threshold = overvoltage_threshold(factor)
    # mean > threshold, compared without dividing: sum > threshold x count
    above = F.col("_sum") > threshold * F.col("_n")
    return (agg.where(above & (F.col("_n") > 0))
            .select(F.col("w.end").alias("window_end"), "node_id", "node_type",
                    F.try_divide(F.col("_sum").cast("double"), F.col("_n")).alias("avg_voltage_kv"),
                    "nominal_voltage_kv", as_double(threshold).alias("overvoltage_threshold_kv")))


def peak_demand_windows(events: DataFrame, nodes: DataFrame, capacity: DataFrame,
                        time_col: str = "event_time", window: str = "1 minute",
                        factor: float = 0.8, only_peaks: bool = True) -> DataFrame:
    """Per region and tumbling window: total consumption against ``factor`` x capacity."""
    placed = with_node_attributes(events.select(time_col, "node_id", "consumption_mwh"), nodes,
                                  MONITOR_ORDER, ["region"])
    joined = placed.join(capacity, "region", "inner")
    agg = (joined.groupBy(F.window(time_col, window).alias("w"), "region", "total_capacity_mw")
           .agg(F.sum("consumption_mwh").alias("_sum")))
    threshold = peak_threshold(factor)
    is_peak = F.col("_sum").cast("decimal(30,10)") > threshold
    out = agg.where(is_peak) if only_peaks else agg
    return out.select(F.col("w.end").alias("window_end"), "region",
                      as_double("_sum").alias("total_consumption_mwh"), "total_capacity_mw",
                      as_double(threshold).alias("peak_threshold_mwh"),
                      is_peak.cast("int").alias("is_peak_window"))


def rolling_consumption_windows(events: DataFrame, time_col: str = "event_time",
                                length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Per node and hopping window: mean consumption and event count."""
    agg = (events.groupBy(F.window(time_col, length, slide).alias("w"), "node_id")
           .agg(mean("consumption_mwh").alias("_avg"), F.count(F.lit(1)).alias("reading_count")))
    return agg.select(F.col("w.end").alias("window_end"), "node_id",
                      as_double("_avg").alias("rolling_avg_consumption_mwh"), "reading_count")


def renewable_mix_windows(events: DataFrame, nodes: DataFrame, time_col: str = "event_time",
                          window: str = "1 minute") -> DataFrame:
    """Per region and tumbling window: total and renewable generation and the share.

    The share is 0 unless the total is positive.
    """
    placed = with_node_attributes(events.select(time_col, "node_id", "generation_mwh"), nodes,
                                  MONITOR_ORDER, ["region", "is_renewable"])
    gen = F.col("generation_mwh")
    agg = (placed.groupBy(F.window(time_col, window).alias("w"), "region")
           .agg(F.sum(gen).alias("_total"),
                F.sum(F.when(F.col("is_renewable"), gen)).alias("_ren")))
    ren = F.coalesce(F.col("_ren"), F.lit(0).cast(agg.schema["_total"].dataType))
    share = F.when(F.col("_total") > 0, exact_ratio(ren, F.col("_total"), 2, factor=100)) \
        .otherwise(F.lit(0))
    return agg.select(F.col("w.end").alias("window_end"), "region",
                      as_double("_total").alias("total_generation_mwh"),
                      as_double(ren).alias("renewable_generation_mwh"),
                      as_double(share).alias("renewable_pct"))


def hourly_event_summary(events: DataFrame, time_col: str = "event_time",
                         window: str = "1 hour") -> DataFrame:
    """Per node and tumbling hour: totals, means and flag and event counts."""
    agg = (events.groupBy(F.window(time_col, window).alias("w"), "node_id")
           .agg(as_double(F.sum("consumption_mwh")).alias("total_consumption_mwh"),
                as_double(F.sum("generation_mwh")).alias("total_generation_mwh"),
                mean("voltage_kv").alias("avg_voltage_kv"),
                mean("power_factor").alias("avg_power_factor"),
                F.count_if(F.col("outage_flag")).alias("outage_count"),
                F.count_if(F.col("is_peak_demand")).alias("peak_demand_count"),
                F.count(F.lit(1)).alias("reading_count")))
    return agg.select(F.col("w.start").alias("window_start"), "node_id",
                      "total_consumption_mwh", "total_generation_mwh", "avg_voltage_kv",
                      "avg_power_factor", "outage_count", "peak_demand_count", "reading_count")


def late_event_audit(decoded: DataFrame, tolerance_seconds: float = 20.0) -> DataFrame:
    """Per node and arrival hour: events, events later than the tolerance, largest lag."""
    lag = (F.unix_micros("event_time") - F.unix_micros("reading_timestamp")) / F.lit(1_000_000.0)
    return (decoded.withColumn("_lag", lag)
            .groupBy("node_id", F.date_trunc("hour", "event_time").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("_lag") > F.lit(float(tolerance_seconds))).alias("late_events"),
                 F.max("_lag").alias("max_lag_seconds")))


def detected_vs_logged(clean: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Per node and day: alerts the rule finds in readings against outage and
    frequency alerts in the alert log (exact repeats of a log row count once)."""
    detected = (detect_alerts(clean)
                .where(F.col("node_id").isNotNull() & F.col("reading_timestamp").isNotNull())
                .groupBy("node_id", utc_date("reading_timestamp").alias("alert_date"))
                .agg(F.count(F.lit(1)).alias("detected_alerts")))
    logged = (alert_log.distinct()
              .where(F.col("alert_type").isin(*ALERT_TYPES) & F.col("node_id").isNotNull()
                     & F.col("alert_timestamp").isNotNull())
              .groupBy("node_id", utc_date("alert_timestamp").alias("alert_date"))
              .agg(F.count(F.lit(1)).alias("logged_alerts")))
    both = detected.join(logged, ["node_id", "alert_date"], "full_outer")
    return both.select("node_id", "alert_date",
                       F.coalesce("detected_alerts", F.lit(0)).cast("long").alias("detected_alerts"),
                       F.coalesce("logged_alerts", F.lit(0)).cast("long").alias("logged_alerts"))


def alert_resolution_stats(alert_log: DataFrame) -> DataFrame:
    """Per alert type and normalised severity: raised, resolved, invalid resolutions
    and mean minutes to resolve."""
    a = alert_log.distinct().withColumn("severity", F.lower(F.trim("severity")))
    minutes = (F.unix_micros("resolution_timestamp") - F.unix_micros("alert_timestamp")) \
        / F.lit(60_000_000.0)
    resolved = F.coalesce(F.col("is_resolved"), F.lit(False))
    valid = resolved & F.col("resolution_timestamp").isNotNull() \
        & F.col("alert_timestamp").isNotNull() & (minutes >= 0)
    return (a.groupBy("alert_type", "severity")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(resolved).alias("resolved"),
                 F.count_if(resolved & (F.col("resolution_timestamp") < F.col("alert_timestamp")))
                 .alias("invalid_resolutions"),
                 F.avg(F.when(valid, minutes)).alias("mean_minutes_to_resolve")))


def alert_history_lookup(alert_log: DataFrame, node_id: str, alert_type_name: str,
                         start: str, end: str) -> DataFrame:
    """Alerts of one node and type raised in [start, end); filters push down to the scan."""
    return alert_log.where(
        (F.col("node_id") == node_id) & (F.col("alert_type") == alert_type_name)
        & (F.col("alert_timestamp") >= F.to_timestamp(F.lit(start)))
        & (F.col("alert_timestamp") < F.to_timestamp(F.lit(end))))
