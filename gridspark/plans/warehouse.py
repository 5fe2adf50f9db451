"""Warehouse reports over clean readings, the node registry and the alert log.

Every job reads the landed readings and deduplicates them to clean readings
(latest arrival per reading id) before analysing them, because replayed and
corrected deliveries would otherwise be counted more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators import (alerts, anomalies, audit, dedup, dimensions, health, outages,
                                 summaries, trends, utilisation)
from gridspark.session import new_job_folder
from gridspark.sources import tables


# Landed columns that groups of reports read.
CONSUMPTION = ["node_id", "reading_timestamp", "consumption_mwh"]
PLACED_CONSUMPTION = [*CONSUMPTION, "region", "node_type"]
GENERATION = ["node_id", "reading_timestamp", "generation_mwh"]
REGION_GENERATION = ["region", "reading_timestamp", "generation_mwh"]
OUTAGES = ["node_id", "reading_timestamp", "outage_flag"]
ALERT_INPUTS = ["node_id", "reading_timestamp", "consumption_mwh", "voltage_kv", "frequency_hz", "outage_flag"]


def clean(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Clean readings, or the given columns of them, derived from the landed ones under ``root``."""
    return dedup.clean_readings(tables.readings(spark, root), columns)


def hourly_consumption_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.hourly_consumption_stats(clean(spark, root, CONSUMPTION))


def daily_renewable_share(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_renewable_share(clean(spark, root, GENERATION), tables.nodes(spark, root))


def daily_node_consumption(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_node_consumption(clean(spark, root, CONSUMPTION))


def daily_region_generation(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_region_generation(clean(spark, root, REGION_GENERATION))


def node_consumption_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.node_consumption_stats(clean(spark, root, ["node_id", "consumption_mwh"]))


def underutilised_nodes(spark: SparkSession, root: str, below: float = 20.0) -> DataFrame:
    return utilisation.underutilised_nodes(clean(spark, root, ["node_id", "consumption_mwh"]), tables.nodes(spark, root), below)


def utilisation_bands(spark: SparkSession, root: str) -> DataFrame:
    return utilisation.utilisation_bands(clean(spark, root, ["node_id", "consumption_mwh"]), tables.nodes(spark, root))


def decommission_candidates(spark: SparkSession, root: str) -> DataFrame:
    return utilisation.decommission_candidates(clean(spark, root, ["node_id", "consumption_mwh"]), tables.nodes(spark, root))


def anomaly_count(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.anomaly_count(clean(spark, root, ["node_id", "consumption_mwh"]))


def region_capacity_totals(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.region_capacity_totals(tables.nodes(spark, root))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.orphan_readings(clean(spark, root, ["node_id"]), tables.nodes(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.row_counts({"grid_nodes": tables.nodes(spark, root),
                             "power_readings": tables.readings(spark, root),
                             "alert_history": tables.alerts(spark, root)})


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    landed = tables.readings(spark, root)
    cleaned = dedup.clean_readings(landed)
    return audit.stage_audit([
        ("power_readings", landed, "landed readings appended by the event stream"),
        ("clean_readings", cleaned, "power_readings deduplicated to the latest arrival per reading"),
        ("hourly_node_summary", summaries.hourly_node_summary(cleaned),
         "clean_readings summarised per node and hour"),
        ("grid_nodes", tables.nodes(spark, root), "node registry as loaded"),
    ])


def latest_landed_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return audit.latest_rows(tables.readings(spark, root), k)


def table_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return audit.preview(tables.readings(spark, root), n)


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_report(tables.readings(spark, root))


def alert_resolution_stats(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_resolution_stats(tables.alerts(spark, root))


def detected_vs_logged_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.detected_vs_logged(clean(spark, root, ALERT_INPUTS), tables.alerts(spark, root))


def historical_alert_scan(spark: SparkSession, root: str) -> DataFrame:
    return alerts.detect_alerts(clean(spark, root, ALERT_INPUTS)).select(
        "reading_id", "node_id", "reading_timestamp", "outage_flag", "frequency_hz",
        "voltage_kv", "consumption_mwh", "alert_type")


def historical_overvoltage_scan(spark: SparkSession, root: str) -> DataFrame:
    return alerts.overvoltage_windows(clean(spark, root, ["node_id", "reading_timestamp", "voltage_kv"]),
                                      tables.nodes(spark, root),
                                      tables.nominal_voltages(spark, root),
                                      time_col="reading_timestamp")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return (dedup.key_violations(tables.nodes(spark, root), "grid_nodes", "node_id")
            .unionByName(dedup.key_violations(tables.alerts(spark, root), "alert_history",
                                              "alert_id"))
            .unionByName(dedup.key_violations(clean(spark, root, []), "clean_readings",
                                              "reading_id")))


def outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    return outages.outage_episodes(clean(spark, root, OUTAGES))


def top_outage_nodes(spark: SparkSession, root: str) -> DataFrame:
    return outages.top_outage_nodes(outages.outage_episodes(clean(spark, root, OUTAGES)),
                                    tables.nodes(spark, root))


def rolling_7day_consumption(spark: SparkSession, root: str) -> DataFrame:
    daily = summaries.daily_node_consumption(clean(spark, root, CONSUMPTION))
    return trends.rolling_daily_consumption(daily, 7)


def consumption_surges(spark: SparkSession, root: str) -> DataFrame:
    daily = summaries.daily_node_consumption(clean(spark, root, CONSUMPTION))
    return trends.consumption_surges(daily, tables.nodes(spark, root))


def latest_day_per_node(spark: SparkSession, root: str) -> DataFrame:
    return trends.latest_day_per_node(summaries.daily_node_consumption(clean(spark, root, CONSUMPTION)))


def zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.zscore_anomalies(clean(spark, root, PLACED_CONSUMPTION))


def zscore_anomalies_abs(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.zscore_anomalies_abs(clean(spark, root, CONSUMPTION))


def anomaly_severity(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.anomaly_severity(clean(spark, root, PLACED_CONSUMPTION))


def demand_spikes(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.demand_spikes(clean(spark, root, PLACED_CONSUMPTION))


def top_spikes(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.top_spikes(clean(spark, root, CONSUMPTION))


def generation_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    return trends.generation_moving_avg(summaries.daily_region_generation(clean(spark, root, REGION_GENERATION)))


def generation_moving_avg_joined(spark: SparkSession, root: str) -> DataFrame:
    return trends.generation_moving_avg_joined(clean(spark, root, GENERATION), tables.nodes(spark, root))


def stored_clean(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Clean readings written once to ``folder`` (Parquet) and read back, for jobs that
    use them in several branches: each branch then scans the stored columns it needs
    instead of repeating the deduplication shuffle, and the lineage is cut."""
    clean(spark, root).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def node_health_scorecard(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    output = output or new_job_folder(spark, "node_health_scorecard")
    c = stored_clean(spark, root, f"{output}/clean")
    return health.node_health_scorecard(
        c, tables.nodes(spark, root), outages.outage_episodes(c),
        anomalies.zscore_anomalies(c), anomalies.demand_spikes(c))


# Reference SQL (DuckDB, over the stored tables as views) stating what the jobs above
# return.  CLEAN_READINGS_CTE is the deduplication every report starts from: the latest
# arrival per reading id, equal arrivals resolved by the larger payload, as the job does.
_PAYLOAD_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in
    ["node_id", "reading_timestamp", "consumption_mwh", "generation_mwh", "net_flow_mwh",
     "voltage_kv", "frequency_hz", "power_factor", "temperature_c", "is_peak_demand",
     "outage_flag", "region", "node_type"])
CLEAN_READINGS_CTE = f"""clean AS (
  SELECT reading_id, node_id, timezone('UTC', reading_timestamp) AS reading_timestamp,
         consumption_mwh, generation_mwh, net_flow_mwh, voltage_kv, frequency_hz,
         power_factor, temperature_c, is_peak_demand, outage_flag, region, node_type
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_id
                                     ORDER BY event_time DESC, {_PAYLOAD_ORDER}) AS rn
        FROM power_readings)
  WHERE rn = 1)"""
# One registry record per node id: the smallest (region, node_type, is_renewable).
ENRICH_NODES_CTE = """enrich_nodes AS (
  SELECT node_id, region, node_type, is_renewable FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
                                 node_type NULLS LAST, is_renewable NULLS LAST) AS rn
    FROM grid_nodes) WHERE rn = 1)"""


def exact_ratio_sql(n: str, d: str, places: int, factor: int = 1) -> str:
    """Half-up rounding of n * factor / d to ``places``, with integer arithmetic
    (both operands scaled by 10^6 to integers; inputs have at most 6 places)."""
    scale = 2 * factor * 10 ** places
    ni, di = f"CAST(({n}) * 1000000 AS HUGEINT)", f"CAST(({d}) * 1000000 AS HUGEINT)"
    return (f"(CASE WHEN ({d}) <> 0 THEN sign({ni}) * sign({di}) * "
            f"((abs({ni}) * {scale} + abs({di})) // (2 * abs({di}))) / {10 ** places} END)")


HOURLY_CONSUMPTION_STATS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT node_id, CAST(year(reading_timestamp) AS INTEGER) AS year,
       CAST(month(reading_timestamp) AS INTEGER) AS month,
       CAST(day(reading_timestamp) AS INTEGER) AS day,
       CAST(hour(reading_timestamp) AS INTEGER) AS hour,
       CAST(avg(consumption_mwh) AS DOUBLE) AS avg_consumption_mwh,
       CAST(min(consumption_mwh) AS DOUBLE) AS min_consumption_mwh,
       CAST(max(consumption_mwh) AS DOUBLE) AS max_consumption_mwh,
       count(*) AS reading_count
FROM clean GROUP BY ALL"""

_DAILY_NODE_BODY = """SELECT node_id, CAST(reading_timestamp AS DATE) AS reading_date,
       CAST(sum(consumption_mwh) AS DOUBLE) AS daily_consumption_mwh, count(*) AS reading_count
FROM clean WHERE reading_timestamp IS NOT NULL GROUP BY ALL"""
DAILY_NODE_CONSUMPTION_SQL = f"""WITH {CLEAN_READINGS_CTE}
{_DAILY_NODE_BODY}"""

DAILY_REGION_GENERATION_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT region, CAST(reading_timestamp AS DATE) AS reading_date,
       CAST(sum(generation_mwh) AS DOUBLE) AS daily_generation_mwh
FROM clean WHERE region IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL"""

NODE_CONSUMPTION_STATS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT node_id, CAST(avg(consumption_mwh) AS DOUBLE) AS mean_consumption,
       stddev_samp(CAST(consumption_mwh AS DOUBLE)) AS std_consumption,
       count(consumption_mwh) AS reading_count
FROM clean GROUP BY node_id"""

HISTORICAL_ALERT_SCAN_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT reading_id, node_id, reading_timestamp, outage_flag, frequency_hz, voltage_kv,
       consumption_mwh,
       CASE WHEN outage_flag THEN 'Outage' ELSE 'Frequency Deviation' END AS alert_type
FROM clean
WHERE coalesce(outage_flag, false) OR frequency_hz < 49.8 OR frequency_hz > 50.2"""

ORPHAN_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT node_id, count(*) AS skipped_readings FROM clean
WHERE node_id NOT IN (SELECT node_id FROM grid_nodes) GROUP BY node_id"""

TABLE_ROW_COUNTS_SQL = """SELECT 'grid_nodes' AS table_name, count(*) AS row_count FROM grid_nodes
UNION ALL SELECT 'power_readings', count(*) FROM power_readings
UNION ALL SELECT 'alert_history', count(*) FROM alert_history"""

REGION_CAPACITY_TOTALS_SQL = """SELECT region, CAST(sum(capacity_mw) AS DOUBLE) AS total_capacity_mw,
       count(*) AS node_count
FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
             node_type NULLS LAST, is_renewable NULLS LAST, capacity_mw NULLS LAST) AS rn
      FROM grid_nodes)
WHERE rn = 1 AND region IS NOT NULL GROUP BY region"""

ALERT_RESOLUTION_STATS_SQL = """WITH a AS (SELECT DISTINCT * FROM alert_history)
SELECT alert_type, lower(trim(severity)) AS severity, count(*) AS alerts,
       count(*) FILTER (WHERE is_resolved) AS resolved,
       count(*) FILTER (WHERE is_resolved AND resolution_timestamp < alert_timestamp)
         AS invalid_resolutions,
       avg(epoch_us(resolution_timestamp) / 60000000.0 - epoch_us(alert_timestamp) / 60000000.0)
         FILTER (WHERE is_resolved AND resolution_timestamp >= alert_timestamp)
         AS mean_minutes_to_resolve
FROM a GROUP BY ALL"""

DETECTED_VS_LOGGED_ALERTS_SQL = f"""WITH {CLEAN_READINGS_CTE},
detected AS (
  SELECT node_id, CAST(reading_timestamp AS DATE) AS alert_date, count(*) AS n FROM clean
  WHERE (coalesce(outage_flag, false) OR frequency_hz < 49.8 OR frequency_hz > 50.2)
    AND node_id IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL),
logged AS (
  SELECT node_id, CAST(timezone('UTC', alert_timestamp) AS DATE) AS alert_date, count(*) AS n
  FROM (SELECT DISTINCT * FROM alert_history)
  WHERE alert_type IN ('Outage', 'Frequency Deviation') AND node_id IS NOT NULL
    AND alert_timestamp IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.node_id, l.node_id) AS node_id, coalesce(d.alert_date, l.alert_date) AS alert_date,
       coalesce(d.n, 0) AS detected_alerts, coalesce(l.n, 0) AS logged_alerts
FROM detected d FULL OUTER JOIN logged l ON d.node_id = l.node_id AND d.alert_date = l.alert_date"""

KEY_VIOLATIONS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT 'grid_nodes' AS table_name, node_id AS key_value, count(*) AS copies FROM grid_nodes
GROUP BY node_id HAVING count(*) > 1 OR node_id IS NULL
UNION ALL SELECT 'alert_history', alert_id, count(*) FROM alert_history
GROUP BY alert_id HAVING count(*) > 1 OR alert_id IS NULL
UNION ALL SELECT 'clean_readings', reading_id, count(*) FROM clean
GROUP BY reading_id HAVING count(*) > 1 OR reading_id IS NULL"""

LATEST_DAY_PER_NODE_SQL = f"""WITH {CLEAN_READINGS_CTE},
daily AS ({_DAILY_NODE_BODY})
SELECT node_id, reading_date, daily_consumption_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY reading_date DESC) AS rn FROM daily)
WHERE rn = 1"""

ROLLING_7DAY_CONSUMPTION_SQL = f"""WITH {CLEAN_READINGS_CTE},
daily AS ({_DAILY_NODE_BODY})
SELECT node_id, reading_date, daily_consumption_mwh,
       avg(daily_consumption_mwh) OVER w AS rolling_7day_avg_mwh,
       count(*) OVER w AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY node_id ORDER BY reading_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

ANOMALY_COUNT_SQL = f"""WITH {CLEAN_READINGS_CTE},
s AS (SELECT node_id, avg(consumption_mwh) AS m, stddev_samp(CAST(consumption_mwh AS DOUBLE)) AS sd
      FROM clean GROUP BY node_id)
SELECT count(*) AS anomaly_count FROM clean JOIN s USING (node_id)
WHERE consumption_mwh IS NOT NULL AND sd IS NOT NULL AND sd <> 0
  AND abs(CAST(consumption_mwh AS DOUBLE) - CAST(m AS DOUBLE)) > 3 * sd"""

DUPLICATE_READINGS_REPORT_SQL = """WITH per_reading AS (
  SELECT reading_id, min(node_id) AS node_id, count(*) AS n,
         count(DISTINCT (event_time, node_id, reading_timestamp, consumption_mwh, generation_mwh,
                         net_flow_mwh, voltage_kv, frequency_hz, power_factor, temperature_c,
                         is_peak_demand, outage_flag, region, node_type)) AS distinct_rows,
         count(DISTINCT (node_id, reading_timestamp, consumption_mwh, generation_mwh,
                         net_flow_mwh, voltage_kv, frequency_hz, power_factor, temperature_c,
                         is_peak_demand, outage_flag, region, node_type)) AS payloads
  FROM power_readings GROUP BY reading_id)
SELECT node_id, sum(n) AS landed_rows, count(*) AS distinct_readings,
       count(*) FILTER (WHERE n > 1) AS replayed_readings,
       count(*) FILTER (WHERE payloads > 1) AS corrected_readings,
       sum(n - distinct_rows) AS repeated_rows
FROM per_reading GROUP BY node_id"""

DAILY_RENEWABLE_SHARE_SQL = f"""WITH {CLEAN_READINGS_CTE}, {ENRICH_NODES_CTE},
sums AS (
  SELECT CAST(c.reading_timestamp AS DATE) AS reading_date, n.region,
         sum(c.generation_mwh) AS total,
         coalesce(sum(c.generation_mwh) FILTER (WHERE n.is_renewable), 0) AS renewable
  FROM clean c JOIN enrich_nodes n USING (node_id) GROUP BY ALL)
SELECT reading_date, region, CAST(round(total, 2) AS DOUBLE) AS total_generation_mwh,
       CAST(round(renewable, 2) AS DOUBLE) AS renewable_generation_mwh,
       CAST({exact_ratio_sql('renewable', 'total', 2, 100)} AS DOUBLE) AS renewable_pct
FROM sums"""

REGIONAL_DAILY_SUMMARY_LANDED_SQL = f"""WITH {CLEAN_READINGS_CTE}, {ENRICH_NODES_CTE},
sums AS (
  SELECT n.region, n.node_type, CAST(c.reading_timestamp AS DATE) AS date,
         sum(coalesce(consumption_mwh, 0)) AS c, sum(coalesce(generation_mwh, 0)) AS g,
         sum(coalesce(net_flow_mwh, 0)) AS nf, sum(power_factor) AS pf, count(power_factor) AS pfn,
         count(*) FILTER (WHERE outage_flag) AS outage_count,
         sum(CASE WHEN n.is_renewable THEN coalesce(generation_mwh, 0) ELSE 0 END) AS r,
         count(*) AS reading_count
  FROM clean c JOIN enrich_nodes n USING (node_id)
  WHERE c.reading_timestamp IS NOT NULL GROUP BY ALL)
SELECT region, node_type, date, CAST(round(c, 4) AS DOUBLE) AS total_consumption_mwh,
       CAST(round(g, 4) AS DOUBLE) AS total_generation_mwh, CAST(round(nf, 4) AS DOUBLE) AS net_flow_mwh,
       CAST({exact_ratio_sql('pf', 'pfn', 6)} AS DOUBLE) AS avg_power_factor, outage_count,
       CAST(round(r, 4) AS DOUBLE) AS renewable_generation_mwh, reading_count
FROM sums"""

HOURLY_NODE_SUMMARY_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT node_id, node_type, region, date_trunc('hour', reading_timestamp) AS hour_bucket,
       CAST(sum(consumption_mwh) AS DOUBLE) AS total_consumption_mwh,
       CAST(sum(generation_mwh) AS DOUBLE) AS total_generation_mwh,
       CAST(sum(net_flow_mwh) AS DOUBLE) AS total_net_flow_mwh,
       CAST(avg(power_factor) AS DOUBLE) AS avg_power_factor,
       CAST(avg(voltage_kv) AS DOUBLE) AS avg_voltage_kv,
       CAST(avg(frequency_hz) AS DOUBLE) AS avg_frequency_hz,
       count(*) AS reading_count, count(*) FILTER (WHERE outage_flag) AS outage_readings
FROM clean GROUP BY ALL"""

HOURLY_NODE_COUNTS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT node_id, date_trunc('hour', reading_timestamp) AS hour,
       CAST(sum(consumption_mwh) AS DOUBLE) AS total_consumption_mwh,
       CAST(sum(generation_mwh) AS DOUBLE) AS total_generation_mwh,
       CAST(avg(voltage_kv) AS DOUBLE) AS avg_voltage_kv,
       CAST(avg(power_factor) AS DOUBLE) AS avg_power_factor,
       count(*) FILTER (WHERE outage_flag) AS outage_count,
       count(*) FILTER (WHERE is_peak_demand) AS peak_demand_count, count(*) AS reading_count
FROM clean GROUP BY ALL"""

_NUMBERED_SERIES_CTE = """numbered AS (
  SELECT node_id, reading_id, reading_timestamp, coalesce(outage_flag, false) AS f,
         row_number() OVER (PARTITION BY node_id ORDER BY reading_timestamp, reading_id) AS r1,
         row_number() OVER (PARTITION BY node_id, coalesce(outage_flag, false)
                            ORDER BY reading_timestamp, reading_id) AS r2
  FROM clean WHERE reading_timestamp IS NOT NULL)"""
_EPISODES_BODY = """SELECT node_id, arg_min(reading_id, r1) AS first_reading_id,
       min(reading_timestamp) AS episode_start, max(reading_timestamp) AS episode_end,
       count(*) AS outage_readings, count(*) * 1.0 AS duration_hours
FROM numbered WHERE f GROUP BY node_id, r1 - r2"""
OUTAGE_EPISODES_SQL = f"""WITH {CLEAN_READINGS_CTE},
{_NUMBERED_SERIES_CTE}
{_EPISODES_BODY}"""

DEMAND_SPIKES_SQL = f"""WITH {CLEAN_READINGS_CTE},
s AS (SELECT *, lag(consumption_mwh) OVER (PARTITION BY node_id
                                           ORDER BY reading_timestamp, reading_id) AS prev
      FROM clean WHERE reading_timestamp IS NOT NULL)
SELECT reading_id, node_id, node_type, region, reading_timestamp,
       CAST(round(consumption_mwh, 3) AS DOUBLE) AS consumption_mwh,
       CAST(round(prev, 3) AS DOUBLE) AS prev_hour_consumption,
       CAST(round(consumption_mwh - prev, 3) AS DOUBLE) AS hour_delta_mwh,
       CAST({exact_ratio_sql('consumption_mwh - prev', 'prev', 2, 100)} AS DOUBLE) AS pct_change
FROM s WHERE consumption_mwh IS NOT NULL AND prev IS NOT NULL
  AND abs(consumption_mwh - prev) > 0.5 * abs(prev)"""

ALERT_HISTORY_LOOKUP_SQL = """SELECT alert_id, node_id, alert_type, severity,
       timezone('UTC', alert_timestamp) AS alert_timestamp,
       timezone('UTC', resolution_timestamp) AS resolution_timestamp,
       is_resolved, affected_mw, resolution_action
FROM alert_history
WHERE node_id = 'NODE0000001' AND alert_type = 'Outage'
  AND alert_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND alert_timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'"""

LANDED_UTC_COLUMNS = """timezone('UTC', event_time) AS event_time, reading_id, node_id,
       timezone('UTC', reading_timestamp) AS reading_timestamp, consumption_mwh, generation_mwh,
       net_flow_mwh, voltage_kv, frequency_hz, power_factor, temperature_c, is_peak_demand,
       outage_flag, region, node_type"""
LATEST_LANDED_EVENTS_SQL = f"""SELECT {LANDED_UTC_COLUMNS} FROM power_readings
ORDER BY event_time DESC, reading_id LIMIT 20"""

GENERATION_MOVING_AVG_SQL = f"""WITH {CLEAN_READINGS_CTE},
daily AS (
  SELECT region, CAST(reading_timestamp AS DATE) AS reading_date, sum(generation_mwh) AS g
  FROM clean WHERE region IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL)
SELECT region, reading_date, CAST(round(g, 2) AS DOUBLE) AS daily_generation_mwh,
       round(avg(CAST(g AS DOUBLE)) OVER w, 2) AS moving_avg_30day_mwh,
       count(*) OVER w AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY region ORDER BY reading_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

TOP_OUTAGE_NODES_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_NUMBERED_SERIES_CTE},
episodes AS ({_EPISODES_BODY}),
named AS (
  SELECT node_id, node_name, node_type, region FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
                                 node_type NULLS LAST, node_name NULLS LAST) AS rn
    FROM grid_nodes) WHERE rn = 1)
SELECT node_id, node_name, node_type, region, sum(duration_hours) AS total_outage_hours,
       count(*) AS total_outage_events
FROM episodes JOIN named USING (node_id)
GROUP BY ALL ORDER BY total_outage_hours DESC, total_outage_events DESC, node_id LIMIT 5"""

_NODE_STATS_CTE = """stats AS (
  SELECT node_id, avg(consumption_mwh) AS m, stddev_samp(CAST(consumption_mwh AS DOUBLE)) AS sd
  FROM clean GROUP BY node_id)"""


def _beyond_sigma_sql(sigma: float) -> str:
    return f"""beyond AS (
  SELECT c.*, m, sd, (CAST(consumption_mwh AS DOUBLE) - CAST(m AS DOUBLE)) / sd AS z
  FROM clean c JOIN stats USING (node_id)
  WHERE consumption_mwh IS NOT NULL AND sd IS NOT NULL AND sd <> 0
    AND abs(CAST(consumption_mwh AS DOUBLE) - CAST(m AS DOUBLE)) > {sigma} * sd)"""


ZSCORE_ANOMALIES_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_NODE_STATS_CTE}, {_beyond_sigma_sql(3)}
SELECT reading_id, node_id, node_type, region, reading_timestamp,
       CAST(round(consumption_mwh, 3) AS DOUBLE) AS consumption_mwh,
       round(CAST(m AS DOUBLE), 3) AS mean_consumption, round(sd, 3) AS std_consumption,
       round(z, 2) AS z_score
FROM beyond"""

ZSCORE_ANOMALIES_ABS_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_NODE_STATS_CTE}, {_beyond_sigma_sql(3)}
SELECT reading_id, node_id, reading_timestamp, consumption_mwh,
       round(CAST(m AS DOUBLE), 4) AS node_mean, round(sd, 4) AS node_std,
       round(abs(z), 2) AS z_score
FROM beyond"""

ANOMALY_SEVERITY_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_NODE_STATS_CTE}, {_beyond_sigma_sql(1.5)}
SELECT reading_id, node_id, node_type, region, reading_timestamp,
       CAST(round(consumption_mwh, 3) AS DOUBLE) AS consumption_mwh,
       round(CAST(m AS DOUBLE), 3) AS mean_consumption, round(sd, 3) AS std_consumption,
       round(z, 2) AS z_score,
       CASE WHEN abs(z) > 3 THEN 'CRITICAL — 3 sigma' WHEN abs(z) > 2 THEN 'HIGH — 2 sigma'
            ELSE 'MODERATE — 1.5 sigma' END AS anomaly_severity
FROM beyond"""

TOP_SPIKES_SQL = f"""WITH {CLEAN_READINGS_CTE},
s AS (SELECT *, lag(consumption_mwh) OVER (PARTITION BY node_id
                                           ORDER BY reading_timestamp, reading_id) AS prev
      FROM clean WHERE reading_timestamp IS NOT NULL)
SELECT reading_id, node_id, reading_timestamp, consumption_mwh AS current_consumption,
       prev AS prev_consumption,
       CAST({exact_ratio_sql('abs(consumption_mwh - prev)', 'prev', 1, 100)} AS DOUBLE) AS pct_change,
       CASE WHEN consumption_mwh > 1.5 * prev THEN 'SPIKE UP'
            WHEN consumption_mwh < 0.5 * prev THEN 'SPIKE DOWN' END AS spike_type
FROM s WHERE consumption_mwh IS NOT NULL AND prev IS NOT NULL
  AND abs(consumption_mwh - prev) > 0.5 * prev
ORDER BY pct_change DESC NULLS LAST, node_id, reading_timestamp, reading_id LIMIT 20"""

_UTILISATION_CTE = f"""per_node AS (
  SELECT node_id, sum(consumption_mwh) AS s, count(consumption_mwh) AS n FROM clean GROUP BY node_id),
util AS (
  SELECT r.node_id, r.node_name, r.node_type, r.region, r.capacity_mw,
         s, n, CASE WHEN n > 0 AND capacity_mw <> 0 THEN s * 100 / (n * capacity_mw) END AS u_approx,
         {exact_ratio_sql('s', 'n * capacity_mw', 2, 100)} AS pct
  FROM per_node JOIN (SELECT DISTINCT node_id, node_name, node_type, region, capacity_mw
                      FROM grid_nodes) r USING (node_id))"""


def _below_sql(limit: int) -> str:
    """Unrounded utilisation strictly below ``limit``, compared exactly."""
    return f"(n > 0 AND capacity_mw > 0 AND s * 100 < {limit} * n * capacity_mw)"


UTILISATION_BANDS_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_UTILISATION_CTE}
SELECT node_id, node_name, node_type, region, capacity_mw,
       CAST({exact_ratio_sql('s', 'n', 4)} AS DOUBLE) AS avg_consumption_mwh,
       CAST(pct AS DOUBLE) AS utilisation_pct,
       CASE WHEN {_below_sql(20)} THEN 'DECOMMISSION CANDIDATE'
            WHEN {_below_sql(50)} THEN 'LOW UTILISATION'
            WHEN {_below_sql(80)} THEN 'NORMAL' ELSE 'HIGH UTILISATION' END AS utilisation_status
FROM util"""

DECOMMISSION_CANDIDATES_SQL = f"""SELECT * FROM ({UTILISATION_BANDS_SQL}) WHERE utilisation_pct < 20"""

UNDERUTILISED_NODES_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_UTILISATION_CTE}
SELECT node_id, node_name, node_type, region, capacity_mw,
       CAST({exact_ratio_sql('s', 'n', 3)} AS DOUBLE) AS avg_consumption_mwh,
       CAST(pct AS DOUBLE) AS utilisation_pct
FROM util WHERE {_below_sql(20)} ORDER BY u_approx"""

CONSUMPTION_SURGES_SQL = f"""WITH {CLEAN_READINGS_CTE},
daily AS ({_DAILY_NODE_BODY}),
roll AS (SELECT *, avg(daily_consumption_mwh) OVER w AS r, count(*) OVER w AS k FROM daily
         WINDOW w AS (PARTITION BY node_id ORDER BY reading_date
                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id
                                                      ORDER BY reading_date DESC) AS rn FROM roll)
           WHERE rn = 1),
named AS (SELECT node_id, node_name, node_type, region FROM (
            SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
                                         node_type NULLS LAST, node_name NULLS LAST) AS rn
            FROM grid_nodes) WHERE rn = 1)
SELECT node_id, node_name, node_type, region, reading_date,
       round(daily_consumption_mwh, 2) AS daily_consumption_mwh, round(r, 2) AS rolling_7day_avg_mwh,
       k AS days_in_window,
       round(CASE WHEN r <> 0 THEN (daily_consumption_mwh - r) * 100.0 / r END, 2) AS pct_above_avg
FROM latest JOIN named USING (node_id) WHERE daily_consumption_mwh > 1.2 * r"""

GENERATION_MOVING_AVG_JOINED_SQL = f"""WITH {CLEAN_READINGS_CTE}, {ENRICH_NODES_CTE},
daily AS (SELECT n.region, date_trunc('day', c.reading_timestamp) AS day,
                 round(sum(c.generation_mwh), 2) AS g
          FROM clean c JOIN enrich_nodes n USING (node_id)
          WHERE c.reading_timestamp IS NOT NULL GROUP BY ALL)
SELECT region, day, CAST(g AS DOUBLE) AS daily_generation_mwh,
       CAST({exact_ratio_sql('sum(g) OVER w', 'count(g) OVER w', 2)} AS DOUBLE) AS moving_avg_30d
FROM daily
WINDOW w AS (PARTITION BY region ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

HISTORICAL_OVERVOLTAGE_SCAN_SQL = f"""WITH {CLEAN_READINGS_CTE},
typed AS (SELECT node_id, node_type FROM (
            SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
                                         node_type NULLS LAST) AS rn FROM grid_nodes) WHERE rn = 1),
j AS (SELECT c.node_id, t.node_type, v.nominal_voltage_kv, c.voltage_kv,
             time_bucket(INTERVAL 1 minute, c.reading_timestamp) AS ws
      FROM clean c JOIN typed t USING (node_id) JOIN nominal_voltages v ON v.node_type = t.node_type
      WHERE c.reading_timestamp IS NOT NULL)
SELECT ws + INTERVAL 1 minute AS window_end, node_id, node_type,
       CAST(sum(voltage_kv) AS DOUBLE) / count(voltage_kv) AS avg_voltage_kv, nominal_voltage_kv,
       CAST(CAST(nominal_voltage_kv AS DECIMAL(20,6)) * 1.15 AS DOUBLE) AS overvoltage_threshold_kv
FROM j GROUP BY ALL
HAVING count(voltage_kv) > 0
   AND sum(voltage_kv) > CAST(nominal_voltage_kv AS DECIMAL(20,6)) * 1.15 * count(voltage_kv)"""

NODE_HEALTH_SCORECARD_SQL = f"""WITH {CLEAN_READINGS_CTE}, {_NUMBERED_SERIES_CTE},
episodes AS ({_EPISODES_BODY}), {_NODE_STATS_CTE}, {_beyond_sigma_sql(3)},
spikes AS (
  SELECT node_id FROM (
    SELECT node_id, consumption_mwh AS c,
           lag(consumption_mwh) OVER (PARTITION BY node_id ORDER BY reading_timestamp, reading_id) AS p
    FROM clean WHERE reading_timestamp IS NOT NULL)
  WHERE c IS NOT NULL AND p IS NOT NULL AND abs(c - p) > 0.5 * abs(p)),
base AS (
  SELECT node_id, region, node_type, capacity_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
                                 node_type NULLS LAST, node_name NULLS LAST,
                                 capacity_mw NULLS LAST) AS rn FROM grid_nodes) WHERE rn = 1),
usage AS (SELECT node_id, count(*) AS rc, sum(consumption_mwh) AS s, count(consumption_mwh) AS n
          FROM clean GROUP BY node_id),
outs AS (SELECT node_id, count(*) AS e, sum(duration_hours) AS h FROM episodes GROUP BY node_id),
an AS (SELECT node_id, count(*) AS a FROM beyond GROUP BY node_id),
sp AS (SELECT node_id, count(*) AS k FROM spikes GROUP BY node_id)
SELECT node_id, region, node_type, coalesce(rc, 0) AS reading_count,
       CAST({exact_ratio_sql('s', 'n * capacity_mw', 2, 100)} AS DOUBLE) AS utilisation_pct,
       coalesce(e, 0) AS outage_episodes, CAST(coalesce(h, 0) AS DOUBLE) AS outage_hours,
       coalesce(a, 0) AS anomaly_readings, coalesce(k, 0) AS spike_readings
FROM base LEFT JOIN usage USING (node_id) LEFT JOIN outs USING (node_id)
LEFT JOIN an USING (node_id) LEFT JOIN sp USING (node_id)"""
