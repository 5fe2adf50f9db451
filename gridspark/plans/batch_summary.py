"""The daily regional summary: parse uploaded reading files, enrich each reading from
the node registry and write one row per region, node type and date.

Plan shape: scan -> parse and validate (narrow) -> broadcast join to one registry
record per node -> partial aggregate -> one shuffle on (region, node_type, date) ->
final aggregate -> write partitioned by date.  Only the small per-group partial
aggregates cross the network.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import utc_date
from gridspark.operators import dedup, dimensions, summaries
from gridspark.session import new_job_folder
from gridspark.sources import csv_lines, sinks, tables

log = logging.getLogger("gridspark.batch_summary")

SUMMARY_ORDER = ["region", "node_type", "date", "total_consumption_mwh", "total_generation_mwh",
                 "net_flow_mwh", "avg_power_factor", "outage_count", "renewable_generation_mwh",
                 "reading_count"]


def parsed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded reading lines parsed the batch job's way, numbers as exact decimals."""
    return csv_lines.batch_reading_lines(tables.csv_lines(spark, root))


def readings_batch_parse(spark: SparkSession, root: str) -> DataFrame:
    p = parsed_readings(spark, root)
    numbers = ["consumption_mwh", "generation_mwh", "net_flow_mwh", "power_factor"]
    return p.select(*[F.col(c).cast("double").alias(c) if c in numbers else c for c in p.columns])


def write_summary(spark: SparkSession, summary: DataFrame, folder: str) -> DataFrame:
    """Replace the summary at ``folder``: one directory per date, rows ordered by
    region and node type inside each file.  Returns the stored rows."""
    # a date holds at most one row per region and node type after aggregation
    sinks.replace_parquet(summary, folder, partition_by=["date"],
                          sort_within=["date", "region", "node_type"], balance=False)
    return spark.read.schema(summary.schema).parquet(folder).select(*SUMMARY_ORDER)


def log_skipped_readings(spark: SparkSession, readings: DataFrame, nodes: DataFrame,
                         folder: str) -> None:
    """Store the per-node count of readings skipped for an unknown node id and log totals."""
    skipped = dimensions.orphan_readings(readings, nodes)
    skipped.write.mode("overwrite").parquet(folder)
    totals = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("nodes"),
                                            F.sum("skipped_readings").alias("readings")).first()
    log.info("skipped %s readings of %s unknown node ids (per node: %s)",
             totals["readings"] or 0, totals["nodes"], folder)


def regional_daily_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Batch job: uploaded reading lines -> daily summary per region and node type."""
    output = output or new_job_folder(spark, "regional_daily_summary")
    readings = parsed_readings(spark, root)
    nodes = tables.nodes(spark, root)
    log_skipped_readings(spark, readings, nodes, f"{output}/skipped_readings")
    summary = summaries.regional_daily_summary(readings, nodes)
    return write_summary(spark, summary, f"{output}/summary")


def top_renewable_generators(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    summary = summaries.regional_daily_summary(parsed_readings(spark, root),
                                               tables.nodes(spark, root))
    return summaries.top_renewable_generators(summary, k)


def regional_daily_summary_landed(spark: SparkSession, root: str,
                                  output: str | None = None) -> DataFrame:
    """The same summary computed from deduplicated landed readings."""
    output = output or new_job_folder(spark, "regional_daily_summary_landed")
    cleaned = dedup.clean_readings(tables.readings(spark, root))
    dated = (cleaned.where(F.col("reading_timestamp").isNotNull())
             .withColumn("date", utc_date("reading_timestamp")))
    summary = summaries.regional_daily_summary(dated, tables.nodes(spark, root))
    return write_summary(spark, summary, f"{output}/summary")


# Reference SQL (DuckDB, over the stored tables as views) for the jobs above.
# CSV_FIELDS_CTE splits each uploaded line into unquoted fields: a field is a
# double-quoted text (doubled quotes inside) or a run without comma or quote.
CSV_FIELDS_CTE = """fields AS (
  SELECT file_name, line_no, len(raw) AS n, raw,
         list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"')
                                            AND ends_with(x, '"')
                                       THEN replace(substring(x, 2, length(x) - 2), '""', '"')
                                       ELSE x END) AS t
  FROM (SELECT file_name, line_no,
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
        FROM reading_csv_lines))"""
_PLAIN = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_NUMBERS = {"consumption_mwh": 4, "generation_mwh": 5, "net_flow_mwh": 6, "power_factor": 9}


def _batch_number(name: str, pos: int) -> str:
    return (f"CASE WHEN t[{pos}] = '' THEN CAST(0 AS DECIMAL(38,10)) "
            f"ELSE TRY_CAST(t[{pos}] AS DECIMAL(38,10)) END AS {name}")


BATCH_READINGS_CTE = f"""{CSV_FIELDS_CTE},
batch AS (
  SELECT file_name, line_no, t[1] AS reading_id, t[2] AS node_id,
         CAST(try_strptime(substring(t[3], 1, 10), '%Y-%m-%d') AS DATE) AS date,
         {', '.join(_batch_number(k, v) for k, v in _NUMBERS.items())},
         coalesce(lower(trim(t[12], ' ')) = 'true', false) AS outage_flag
  FROM fields
  WHERE n >= 12 AND line_no <> 1 AND t[1] <> 'reading_id'
    AND regexp_full_match(substring(t[3], 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(substring(t[3], 1, 10), '%Y-%m-%d') IS NOT NULL
    AND {' AND '.join(f"(t[{p}] = '' OR regexp_full_match(t[{p}], {_PLAIN}))" for p in _NUMBERS.values())})"""

READINGS_BATCH_PARSE_SQL = f"""WITH {BATCH_READINGS_CTE}
SELECT file_name, line_no, reading_id, node_id, date,
       {', '.join(f'CAST({k} AS DOUBLE) AS {k}' for k in _NUMBERS)}, outage_flag
FROM batch"""

_ENRICH_NODES_CTE = """enrich_nodes AS (
  SELECT node_id, region, node_type, is_renewable FROM (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY region NULLS LAST,
                                 node_type NULLS LAST, is_renewable NULLS LAST) AS rn
    FROM grid_nodes) WHERE rn = 1)"""


def _summary_sql(readings_cte: str, source: str) -> str:
    from gridspark.plans.warehouse import exact_ratio_sql
    return f"""WITH {readings_cte}, {_ENRICH_NODES_CTE},
sums AS (
  SELECT n.region, n.node_type, r.date,
         sum(coalesce(consumption_mwh, 0)) AS c, sum(coalesce(generation_mwh, 0)) AS g,
         sum(coalesce(net_flow_mwh, 0)) AS nf, sum(power_factor) AS pf, count(power_factor) AS pfn,
         count(*) FILTER (WHERE outage_flag) AS outage_count,
         sum(CASE WHEN n.is_renewable THEN coalesce(generation_mwh, 0) ELSE 0 END) AS r,
         count(*) AS reading_count
  FROM {source} r JOIN enrich_nodes n USING (node_id) GROUP BY ALL)
SELECT region, node_type, date, CAST(round(c, 4) AS DOUBLE) AS total_consumption_mwh,
       CAST(round(g, 4) AS DOUBLE) AS total_generation_mwh, CAST(round(nf, 4) AS DOUBLE) AS net_flow_mwh,
       CAST({exact_ratio_sql('pf', 'pfn', 6)} AS DOUBLE) AS avg_power_factor, outage_count,
       CAST(round(r, 4) AS DOUBLE) AS renewable_generation_mwh, reading_count
FROM sums"""


REGIONAL_DAILY_SUMMARY_SQL = _summary_sql(BATCH_READINGS_CTE, "batch")

TOP_RENEWABLE_GENERATORS_SQL = f"""SELECT region, node_type, sum(renewable_generation_mwh) AS total_renewable
FROM ({REGIONAL_DAILY_SUMMARY_SQL})
GROUP BY region, node_type ORDER BY total_renewable DESC, region, node_type LIMIT 5"""
