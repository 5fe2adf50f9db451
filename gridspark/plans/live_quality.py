"""Quality of the live outputs: rows that late events changed, and delays until delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import latency, lateness
from gridspark.plans.live import DECODED_EVENTS_CTE
from gridspark.session import new_job_folder
from gridspark.sources import events, tables

TIMED_OUTPUTS = ["frequency_outage_alerts", "land_grid_events", "overvoltage_alerts", "peak_demand_windows",
                 "rolling_consumption_15m", "renewable_mix_1m"]


def late_window_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the live outputs whose rows lack events dropped as late."""
    log = tables.event_log(spark, root)
    return lateness.late_window_corrections(
        events.decode_events(log), log, tables.nodes(spark, root), tables.nominal_voltages(spark, root),
        tables.region_capacity(spark, root))


def window_alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delays of each live output, measured from the stored log of its batches.

    All outputs look at the same events, and several steps at the same contributions; both are
    stored, so that each event is decoded and placed in its windows once.
    """
    folder = new_job_folder(spark, "window_alert_latency")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    decoded = stored(events.decode_events(tables.event_log(spark, root)).select(*latency.EVENT_COLUMNS), "events")
    contributed = stored(latency.contributions(
        decoded, tables.nodes(spark, root), tables.nominal_voltages(spark, root),
        tables.region_capacity(spark, root)), "contributions")
    outputs = spark.range(1).select(F.explode(F.array(*map(F.lit, TIMED_OUTPUTS))).alias("output_name"))
    return latency.alert_latency(contributed, tables.deliveries(spark, root), outputs)


# Reference SQL (DuckDB).  Each output's windows are listed with all their events first.
_WINDOWED_EVENTS_CTE = f"""{DECODED_EVENTS_CTE},
seen AS (SELECT seq_no, timezone('UTC', max(enqueued_time) OVER (ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING
                                                                 AND 1 PRECEDING)) AS seen FROM grid_events),
records AS (SELECT node_id, region, node_type, is_renewable, row_number() OVER (
              PARTITION BY node_id ORDER BY region NULLS LAST, node_type NULLS LAST) AS place FROM grid_nodes),
e AS (SELECT d.*, s.seen, r.node_id IS NOT NULL AS known, r.region, r.is_renewable, v.nominal_voltage_kv, c.total_capacity_mw,
             time_bucket(INTERVAL 1 minute, event_time) + INTERVAL 1 minute AS minute_end
      FROM decoded d JOIN seen s USING (seq_no) LEFT JOIN records r ON r.node_id = d.node_id AND r.place = 1
      LEFT JOIN nominal_voltages v ON v.node_type = r.node_type LEFT JOIN region_capacity c ON c.region = r.region),
w AS (SELECT 'overvoltage_alerts' AS output_name, minute_end AS window_end, node_id AS group_key, * FROM e
      WHERE nominal_voltage_kv IS NOT NULL
      UNION ALL SELECT 'peak_demand_windows', minute_end, region, * FROM e WHERE total_capacity_mw IS NOT NULL
      UNION ALL SELECT 'renewable_mix_1m', minute_end, region, * FROM e WHERE known
      UNION ALL SELECT 'hourly_summary_stream', time_bucket(INTERVAL 1 hour, event_time) + INTERVAL 1 hour, node_id, * FROM e
      UNION ALL SELECT 'rolling_consumption_15m', time_bucket(INTERVAL 5 minute, event_time) + to_minutes(k), node_id, e.*
      FROM e, unnest([5, 10, 15]) AS t(k))"""

_HAS_ROW = """CASE output_name
    WHEN 'overvoltage_alerts' THEN count(voltage_kv) FILTER (WHERE {0}) > 0 AND sum(voltage_kv) FILTER (WHERE {0})
         > CAST(any_value(nominal_voltage_kv) AS DECIMAL(18,6)) * 1.15 * count(voltage_kv) FILTER (WHERE {0})
    WHEN 'peak_demand_windows' THEN sum(consumption_mwh) FILTER (WHERE {0})
         > CAST(any_value(total_capacity_mw) AS DECIMAL(18,6)) * 0.8
    ELSE count(*) FILTER (WHERE {0}) > 0 END"""
_ALL, _KEPT = "true", "NOT late"
LATE_WINDOW_CORRECTIONS_SQL = f"""WITH {_WINDOWED_EVENTS_CTE},
marked AS (SELECT *, coalesce(seen >= window_end + INTERVAL 20 second, false) AS late FROM w),
rows AS (
  SELECT output_name, window_end, group_key, coalesce({_HAS_ROW.format(_ALL)}, false) AS in_batch,
         coalesce({_HAS_ROW.format(_KEPT)}, false) AS in_stream, count(*) FILTER (WHERE late) AS dropped_events,
         max((epoch_us(seen) - epoch_us(window_end)) / 1e6) FILTER (WHERE late) AS max_late_seconds,
         CASE output_name
           WHEN 'overvoltage_alerts' THEN sum(voltage_kv) * count(voltage_kv) FILTER (WHERE NOT late)
                <> sum(voltage_kv) FILTER (WHERE NOT late) * count(voltage_kv)
           WHEN 'peak_demand_windows' THEN sum(consumption_mwh) <> sum(consumption_mwh) FILTER (WHERE NOT late)
           WHEN 'renewable_mix_1m' THEN sum(generation_mwh) IS DISTINCT FROM sum(generation_mwh) FILTER (WHERE NOT late)
                OR coalesce(sum(generation_mwh) FILTER (WHERE is_renewable), 0)
                   <> coalesce(sum(generation_mwh) FILTER (WHERE is_renewable AND NOT late), 0)
           ELSE true END AS differs
  FROM marked GROUP BY output_name, window_end, group_key)
SELECT output_name, window_end, group_key, in_batch, in_stream, dropped_events, max_late_seconds
FROM rows WHERE dropped_events > 0 AND (in_batch <> in_stream OR (in_batch AND differs))"""

WINDOW_ALERT_LATENCY_SQL = f"""WITH {_WINDOWED_EVENTS_CTE},
delivered_rows AS (SELECT output_name, window_end, group_key FROM w WHERE output_name <> 'hourly_summary_stream'
                   GROUP BY ALL HAVING {_HAS_ROW.format(_ALL)}),
contributions AS (
  SELECT w.output_name, w.seq_no, w.event_time, w.window_end
  FROM w JOIN delivered_rows d ON d.output_name = w.output_name AND d.window_end = w.window_end
                              AND d.group_key IS NOT DISTINCT FROM w.group_key
  UNION ALL SELECT 'land_grid_events', seq_no, event_time, NULL FROM e WHERE known
  UNION ALL SELECT 'frequency_outage_alerts', seq_no, event_time, NULL FROM e
  WHERE outage_flag OR frequency_hz < 49.8 OR frequency_hz > 50.2),
log AS (SELECT output_name, first_seq_no, last_seq_no, timezone('UTC', watermark_time) AS watermark,
               timezone('UTC', committed_time) AS committed FROM delivery_log WHERE committed_time IS NOT NULL),
reads AS (SELECT c.output_name, c.seq_no, min(l.committed) AS read_time
          FROM (SELECT DISTINCT output_name, seq_no FROM contributions) c JOIN log l
            ON l.output_name = c.output_name AND c.seq_no BETWEEN l.first_seq_no AND l.last_seq_no GROUP BY ALL),
ends AS (SELECT c.output_name, c.window_end, min(l.committed) AS delivery_time
         FROM (SELECT DISTINCT output_name, window_end FROM contributions) c JOIN log l
           ON l.output_name = c.output_name AND l.watermark >= c.window_end GROUP BY ALL),
timed AS (SELECT c.*, r.read_time, CASE WHEN c.window_end IS NULL THEN r.read_time ELSE d.delivery_time END AS delivered
          FROM contributions c LEFT JOIN reads r USING (output_name, seq_no)
          LEFT JOIN ends d ON d.output_name = c.output_name AND d.window_end = c.window_end),
delays AS (SELECT *, CASE WHEN read_time <= delivered THEN (epoch_us(delivered) - epoch_us(event_time)) / 1e6 END AS delay
           FROM timed)
SELECT o.output_name, count(seq_no) AS contributions, count(seq_no) - count(delay) AS missed,
       count(*) FILTER (WHERE delay > 30) AS over_target, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM unnest({TIMED_OUTPUTS}) AS o(output_name) LEFT JOIN delays d ON d.output_name = o.output_name GROUP BY ALL"""
