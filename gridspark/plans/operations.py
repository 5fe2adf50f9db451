"""Reports for settlement, planning and the control room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators import load_series, operations_report, settlement
from gridspark.plans.warehouse import CLEAN_READINGS_CTE, ENRICH_NODES_CTE, clean, exact_ratio_sql
from gridspark.session import new_job_folder
from gridspark.sources import sinks, tables


def daily_consumption_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Node-days whose consumption changed after it was published, for corrected settlements."""
    return settlement.consumption_restatements(tables.readings(spark, root))


def hourly_load_series(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store every node's hourly consumption, short gaps estimated, as planners' load curves."""
    output = output or new_job_folder(spark, "hourly_load_series")
    readings = clean(spark, root, ["node_id", "reading_timestamp", "consumption_mwh"])
    sinks.replace_parquet(load_series.hourly_load_series(readings), output)
    return spark.read.parquet(output)


def regional_operations_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store the control room's report per region and day, one folder per date."""
    output = output or new_job_folder(spark, "regional_operations_report")
    readings = clean(spark, root, ["node_id", "reading_timestamp", "consumption_mwh", "generation_mwh", "outage_flag"])
    report = operations_report.operations_report(readings, tables.nodes(spark, root), tables.alerts(spark, root))
    sinks.replace_parquet(report, output, partition_by=["date"], balance=False)
    return spark.read.schema(report.schema).parquet(output).select(*report.columns)


# Reference SQL (DuckDB) for the reports above.

DAILY_CONSUMPTION_RESTATEMENTS_SQL = f"""WITH {CLEAN_READINGS_CTE},
copies AS (SELECT reading_id, node_id, timezone('UTC', event_time) AS arrived, consumption_mwh,
                  timezone('UTC', reading_timestamp) AS read_at FROM power_readings),
days AS (SELECT DISTINCT reading_id, CAST(read_at AS DATE) AS date FROM copies WHERE read_at IS NOT NULL),
then_known AS (
  SELECT d.date, c.*, row_number() OVER (PARTITION BY d.reading_id, d.date ORDER BY arrived DESC, c.node_id DESC NULLS LAST,
                                         read_at DESC NULLS LAST, consumption_mwh DESC NULLS LAST) AS place
  FROM days d JOIN copies c ON c.reading_id = d.reading_id AND c.arrived < d.date + INTERVAL 2 day),
published AS (SELECT node_id, date, sum(consumption_mwh) AS mwh, count(*) AS n FROM then_known
              WHERE place = 1 AND CAST(read_at AS DATE) = date GROUP BY ALL),
now_known AS (SELECT node_id, CAST(reading_timestamp AS DATE) AS date, sum(consumption_mwh) AS mwh, count(*) AS n
              FROM clean WHERE reading_timestamp IS NOT NULL GROUP BY ALL)
SELECT node_id, date, CAST(p.mwh AS DECIMAL(28,4)) AS published_mwh, CAST(c.mwh AS DECIMAL(28,4)) AS current_mwh,
       coalesce(p.n, 0) AS published_readings, coalesce(c.n, 0) AS current_readings
FROM published p FULL JOIN now_known c USING (node_id, date) WHERE p.mwh IS DISTINCT FROM c.mwh"""

HOURLY_LOAD_SERIES_SQL = f"""WITH {CLEAN_READINGS_CTE},
hours AS (SELECT node_id, date_trunc('hour', reading_timestamp) AS hour,
                 CAST(sum(consumption_mwh) AS DOUBLE) / count(*) AS level, count(*) AS n
          FROM clean WHERE reading_timestamp IS NOT NULL AND consumption_mwh IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lead(hour) OVER w AS next_hour, lead(level) OVER w AS next_level
          FROM hours WINDOW w AS (PARTITION BY node_id ORDER BY hour)),
gaps AS (SELECT *, unnest(generate_series(hour + INTERVAL 1 hour, next_hour - INTERVAL 1 hour, INTERVAL 1 hour)) AS missing
         FROM steps WHERE next_hour <= hour + INTERVAL 24 hour)
SELECT node_id, hour, level AS consumption_mwh, n AS readings, false AS estimated FROM hours
UNION ALL
SELECT node_id, missing, level + (next_level - level) * date_diff('hour', hour, missing) / date_diff('hour', hour, next_hour), 0, true
FROM gaps"""

REGIONAL_OPERATIONS_REPORT_SQL = f"""WITH {CLEAN_READINGS_CTE}, {ENRICH_NODES_CTE},
placed AS (SELECT n.region, n.is_renewable, c.*, CAST(reading_timestamp AS DATE) AS date FROM clean c
           JOIN enrich_nodes n ON n.node_id = c.node_id WHERE n.region IS NOT NULL AND reading_timestamp IS NOT NULL),
logged AS (SELECT n.region, a.* FROM (SELECT DISTINCT * REPLACE (timezone('UTC', alert_timestamp) AS alert_timestamp,
             timezone('UTC', resolution_timestamp) AS resolution_timestamp) FROM alert_history) a
           JOIN enrich_nodes n ON n.node_id = a.node_id WHERE n.region IS NOT NULL AND alert_timestamp IS NOT NULL),
days AS (SELECT region, date FROM placed UNION SELECT region, CAST(alert_timestamp AS DATE) FROM logged),
totals AS (SELECT region, date, sum(consumption_mwh) AS used, coalesce(sum(generation_mwh), 0) AS made,
                  coalesce(sum(generation_mwh) FILTER (WHERE is_renewable), 0) AS renewable,
                  count(DISTINCT node_id) FILTER (WHERE outage_flag) AS out FROM placed GROUP BY ALL),
peaks AS (SELECT region, date, date_trunc('hour', reading_timestamp) AS hour FROM placed GROUP BY 1, 2, 3
          QUALIFY row_number() OVER (PARTITION BY region, date ORDER BY coalesce(sum(consumption_mwh), 0) DESC, hour) = 1)
SELECT d.region, d.date, CAST(coalesce(t.used, 0) AS DECIMAL(28,4)) AS consumption_mwh,
       CAST(coalesce(t.made, 0) AS DECIMAL(28,4)) AS generation_mwh,
       CAST({exact_ratio_sql('t.renewable', 't.made', 2, 100)} AS DOUBLE) AS renewable_pct, p.hour AS peak_hour,
       coalesce(t.out, 0) AS outage_nodes,
       (SELECT count(*) FROM logged l WHERE l.region = d.region AND CAST(l.alert_timestamp AS DATE) = d.date) AS alerts_raised,
       (SELECT count(*) FROM logged l WHERE l.region = d.region AND l.alert_timestamp < d.date + INTERVAL 1 day
          AND (l.is_resolved IS DISTINCT FROM true OR l.resolution_timestamp >= d.date + INTERVAL 1 day)) AS alerts_open
FROM days d LEFT JOIN totals t ON t.region = d.region AND t.date = d.date
LEFT JOIN peaks p ON p.region = d.region AND p.date = d.date"""
