"""Reports for investigating disturbances, silent meters, the registry and coming demand."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas
from gridspark.operators import asof, forecast, gaps, outages, registry_history
from gridspark.plans.warehouse import CLEAN_READINGS_CTE, OUTAGE_EPISODES_SQL, OUTAGES, clean
from gridspark.session import new_job_folder
from gridspark.sources import tables

log = logging.getLogger("gridspark.investigations")

CONTEXT = ["consumption_mwh", "voltage_kv", "frequency_hz", "outage_flag"]


def alert_reading_context(spark: SparkSession, root: str) -> DataFrame:
    """Each logged alert with the node's last reading at or before it, however old."""
    logged = tables.alerts(spark, root).select("alert_id", "node_id", "alert_type", "alert_timestamp").distinct()
    readings = clean(spark, root, ["node_id", "reading_timestamp", *CONTEXT])
    found = asof.latest_before(logged, readings, "node_id", "alert_timestamp", "reading_timestamp", "reading_id",
                               ["reading_id", "reading_timestamp", *CONTEXT])
    return found.selectExpr(*logged.columns, "reading_id", "reading_timestamp",
                            "(unix_micros(alert_timestamp) - unix_micros(reading_timestamp)) / 1e6D AS reading_age_seconds",
                            *CONTEXT)


def regional_outage_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per region and hour, the nodes and the capacity that were out at the same time."""
    return outages.regional_outage_timeline(outages.outage_episodes(clean(spark, root, OUTAGES)), tables.nodes(spark, root))


def node_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches without readings that exceed five times a node's usual interval."""
    return gaps.reporting_gaps(clean(spark, root, ["node_id", "reading_timestamp"]))


def node_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """The attributes on which the registry's records of one node differ."""
    return registry_history.registry_history(tables.nodes(spark, root))


def node_load_forecast(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Forecast the last 30 days' consumption from the time before and log the error next to
    that of the node means."""
    output = output or new_job_folder(spark, "node_load_forecast")
    readings = clean(spark, root, ["node_id", "reading_timestamp", "consumption_mwh"])
    forecast.load_forecast(readings).write.mode("overwrite").parquet(output)
    stored = spark.read.parquet(output)
    error = forecast.forecast_error(stored).first()
    log.info("forecast of %d readings: mean absolute error %s MWh, by node means %s MWh", *error)
    return stored.drop("node_mean_mwh")


# Reference SQL (DuckDB) for the reports above.
ALERT_READING_CONTEXT_SQL = f"""WITH {CLEAN_READINGS_CTE},
logged AS (SELECT DISTINCT alert_id, node_id, alert_type, timezone('UTC', alert_timestamp) AS alert_timestamp
           FROM alert_history),
matched AS (
  SELECT l.*, r.reading_id, r.reading_timestamp, {', '.join(f'r.{c}' for c in CONTEXT)},
         row_number() OVER (PARTITION BY l.alert_id, l.node_id, l.alert_type, l.alert_timestamp
                            ORDER BY r.reading_timestamp DESC NULLS LAST, r.reading_id DESC) AS place
  FROM logged l LEFT JOIN clean r ON r.node_id = l.node_id AND r.reading_timestamp <= l.alert_timestamp)
SELECT alert_id, node_id, alert_type, alert_timestamp, reading_id, reading_timestamp,
       (epoch_us(alert_timestamp) - epoch_us(reading_timestamp)) / 1e6 AS reading_age_seconds, {', '.join(CONTEXT)}
FROM matched WHERE place = 1"""

REGIONAL_OUTAGE_TIMELINE_SQL = f"""WITH episodes AS ({OUTAGE_EPISODES_SQL}),
records AS (SELECT node_id, region, capacity_mw, row_number() OVER (
              PARTITION BY node_id ORDER BY region NULLS LAST, node_type NULLS LAST, node_name NULLS LAST,
                                            capacity_mw NULLS LAST) AS place FROM grid_nodes),
hours AS (SELECT DISTINCT node_id, unnest(generate_series(date_trunc('hour', episode_start),
                                                          date_trunc('hour', episode_end), INTERVAL 1 hour)) AS hour
          FROM episodes)
SELECT r.region, h.hour, count(*) AS nodes_out,
       CAST(coalesce(sum(r.capacity_mw), 0) AS DECIMAL(20,2)) AS capacity_out_mw
FROM hours h JOIN records r ON r.node_id = h.node_id AND r.place = 1
WHERE r.region IS NOT NULL GROUP BY ALL"""

NODE_REPORTING_GAPS_SQL = f"""WITH {CLEAN_READINGS_CTE},
times AS (SELECT DISTINCT node_id, reading_timestamp AS t FROM clean WHERE reading_timestamp IS NOT NULL),
steps AS (SELECT node_id, t, lead(t) OVER (PARTITION BY node_id ORDER BY t) AS next FROM times),
usual AS (SELECT node_id, median(epoch_us(next) - epoch_us(t)) AS micros FROM steps WHERE next IS NOT NULL GROUP BY node_id),
stretches AS (SELECT node_id, t, next, epoch_us(coalesce(next, (SELECT max(t) FROM times))) - epoch_us(t) AS micros FROM steps)
SELECT s.node_id, s.t AS gap_start, s.next AS gap_end, s.micros / 1e6 AS gap_seconds,
       u.micros / 1e6 AS usual_interval_seconds
FROM stretches s JOIN usual u USING (node_id) WHERE s.micros > 5 * u.micros"""

_ATTRIBUTES = [c for c in schemas.NODE_COLUMNS if c != "node_id"]
_RECORD_ORDER = "region NULLS LAST, node_type NULLS LAST"
NODE_REGISTRY_HISTORY_SQL = f"""WITH records AS (
  SELECT *, rank() OVER (PARTITION BY node_id ORDER BY {_RECORD_ORDER}) = 1 AS best FROM (SELECT DISTINCT * FROM grid_nodes)),
entries AS ({' UNION ALL '.join(f"SELECT node_id, '{c}' AS attribute, CAST({c} AS VARCHAR) AS value, best FROM records"
                                for c in _ATTRIBUTES)}),
counted AS (SELECT node_id, attribute, value, count(*) AS records, bool_or(best) AS picked FROM entries GROUP BY ALL)
SELECT * FROM counted QUALIFY count(*) OVER (PARTITION BY node_id, attribute) > 1"""
