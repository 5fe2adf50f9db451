"""Loading and storing tables: clean readings, CSV loads (lenient and all-or-nothing),
CSV export round trip, the bucketed readings layout, stored summaries and the
alert history store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark import schemas
from gridspark.functions import utc_date
from gridspark.operators import alerts, dedup, summaries
from gridspark.session import new_job_folder
from gridspark.sources import csv_lines, sinks, tables

log = logging.getLogger("gridspark.loads")

READING_LOAD_COLUMNS = ["file_name", "line_no", "reading_id", "node_id", "reading_timestamp",
                        *schemas.MEASURES, *schemas.FLAGS]
HOURLY_SUMMARY_COLUMNS = ["node_id", "node_type", "region", "hour_bucket",
                          "total_consumption_mwh", "total_generation_mwh", "total_net_flow_mwh",
                          "avg_power_factor", "avg_voltage_kv", "avg_frequency_hz",
                          "reading_count", "outage_readings"]


def clean_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rebuild the clean readings table from the landed readings, replacing it."""
    output = output or new_job_folder(spark, "clean_readings")
    landed = tables.readings(spark, root)
    sinks.replace_parquet(dedup.clean_readings(landed), output)
    stored = spark.read.parquet(output)
    log.info("clean readings: %d landed rows -> %d clean rows", landed.count(), stored.count())
    return stored


def readings_csv_load_lenient(spark: SparkSession, root: str,
                              output: str | None = None) -> DataFrame:
    """Load uploaded reading files; invalid lines go to a quarantine table with a reason."""
    output = output or new_job_folder(spark, "readings_csv_load")
    lines = tables.csv_lines(spark, root)
    parsed = csv_lines.reading_lines(lines)
    csv_lines.rejected_lines(parsed).write.mode("append").parquet(f"{output}/quarantine")
    csv_lines.valid_rows(parsed).write.mode("append").parquet(f"{output}/readings")
    loaded = spark.read.parquet(f"{output}/readings")
    log.info("loaded %d lines, rejected %d", loaded.count(),
             spark.read.parquet(f"{output}/quarantine").count())
    return loaded.select(*READING_LOAD_COLUMNS)


class InvalidLinesError(ValueError):
    """An all-or-nothing load found invalid lines; nothing was written."""


def load_readings_strict(spark: SparkSession, lines: DataFrame, target: str,
                         show: int = 5) -> DataFrame:
    """Load reading lines into ``target`` only if every non-header line is valid.

    Validation runs over all lines before anything is written; on any invalid line
    the load raises ``InvalidLinesError`` naming up to ``show`` offending lines and
    leaves ``target`` untouched.
    """
    parsed = csv_lines.reading_lines(lines)
    bad = (parsed.where(F.col("reason").isNotNull())
           .select("file_name", "line_no", "reason").limit(show).collect())
    if bad:
        where = "; ".join(f"{r['file_name']} line {r['line_no']}: {r['reason']}" for r in bad)
        raise InvalidLinesError(f"load aborted, invalid lines found ({where})")
    csv_lines.valid_rows(parsed).write.mode("append").parquet(target)
    return spark.read.parquet(target).select(*READING_LOAD_COLUMNS)


def load_csv_folder(spark: SparkSession, path: str, schema: StructType, key: str, output: str) -> DataFrame:
    """Load the CSV files under ``path`` into a typed table at ``output``, skipping and
    counting invalid records."""
    records = csv_lines.read_csv_folder(spark, path, schema, key)
    records.where("reason is null").drop("reason").write.mode("overwrite").parquet(output)
    loaded = spark.read.schema(schema).parquet(output)
    log.info("loaded %d records, skipped %d", loaded.count(), records.where("reason is not null").count())
    return loaded


def load_registry_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load node registry CSV files."""
    return load_csv_folder(spark, path, schemas.NODE_SCHEMA, "node_id",
                           output or new_job_folder(spark, "registry_csv_load"))


def load_alert_csv(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load alert log CSV files."""
    return load_csv_folder(spark, path, schemas.ALERT_SCHEMA, "alert_id",
                           output or new_job_folder(spark, "alert_csv_load"))


def read_landed_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read exported landed CSV files with the fixed landed schema.

    FAILFAST makes the first malformed row abort the read; every column is read and
    written, so every row is parsed.  An unquoted empty field is NULL, a quoted one is empty
    text; quoted text may hold line breaks.
    """
    return (spark.read.schema(schemas.LANDED_SCHEMA).option("header", True)
            .option("mode", "FAILFAST").option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", "\u0001").option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))


def landed_csv_round_trip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export landed readings as quoted CSV with a header, reload them strictly with the
    fixed landed schema and check that the row counts agree."""
    output = output or new_job_folder(spark, "landed_csv")
    landed = tables.readings(spark, root)
    sinks.export_csv(sinks.landed_csv_text(landed), f"{output}/export")
    read_landed_csv_strict(spark, f"{output}/export").write.mode("overwrite") \
        .parquet(f"{output}/reloaded")
    reloaded = spark.read.schema(schemas.LANDED_SCHEMA).parquet(f"{output}/reloaded")
    source_rows, reloaded_rows = landed.count(), reloaded.count()
    if source_rows != reloaded_rows:
        raise InvalidLinesError(f"reloaded {reloaded_rows} rows, exported {source_rows}")
    log.info("round trip: %d rows exported and reloaded", reloaded_rows)
    return reloaded


def readings_table_layout(spark: SparkSession, root: str, buckets: int = 4,
                          table: str = "clean_readings_by_date",
                          output: str | None = None) -> DataFrame:
    """Store clean readings partitioned by reading date and bucketed by node id.

    Size ``buckets`` so that one date of one bucket is a few hundred MB.  Rows are
    rebalanced on (date, bucket id) first, so each date directory holds one sorted
    file per bucket (more only for a bucket too large for one task).
    Joins and aggregations on node_id over the table then need no shuffle, and date
    filters prune directories.
    """
    output = output or new_job_folder(spark, "readings_layout")
    cleaned = dedup.clean_readings(tables.readings(spark, root)) \
        .withColumn("reading_date", utc_date("reading_timestamp"))
    # the bucket id Spark assigns (Murmur3 hash of node_id modulo buckets); writer
    # tasks take whole (date, bucket) pairs, so each pair is one file, unless a pair
    # is too large for one task (a busy node), which adaptive execution splits
    bucket = F.pmod(F.hash("node_id"), F.lit(buckets))
    laid_out = sinks.rebalanced(cleaned, ["reading_date", bucket])
    sinks.save_table(laid_out, table, output, partition_by=["reading_date"],
                     buckets=(buckets, "node_id"), sort_by=["node_id", "reading_timestamp"])
    return spark.table(table).select(*schemas.CLEAN_COLUMNS, "reading_date")


def _stored_summary(spark: SparkSession, summary: DataFrame, table: str, output: str,
                    columns: list[str], hour_col: str) -> DataFrame:
    dated = summary.withColumn("summary_date", F.to_date(hour_col))
    # at most one row per node and hour in a date; hash-spread so dates write in parallel
    sinks.save_table(dated.repartition(sinks.writer_tasks(dated), "summary_date"), table, output,
                     partition_by=["summary_date"])
    return spark.table(table).select(*columns)


def hourly_node_summary(spark: SparkSession, root: str, table: str = "hourly_node_summary",
                        output: str | None = None) -> DataFrame:
    """Materialise the per-node hourly summary of clean readings as a date-partitioned table."""
    output = output or new_job_folder(spark, "hourly_node_summary")
    cleaned = dedup.clean_readings(tables.readings(spark, root))
    return _stored_summary(spark, summaries.hourly_node_summary(cleaned), table, output,
                           HOURLY_SUMMARY_COLUMNS, "hour_bucket")


def hourly_node_counts(spark: SparkSession, root: str, table: str = "hourly_node_counts",
                       output: str | None = None) -> DataFrame:
    """Store per-node hourly totals and counts of clean readings as a summary table."""
    output = output or new_job_folder(spark, "hourly_node_counts")
    cleaned = dedup.clean_readings(tables.readings(spark, root))
    s = summaries.hourly_node_counts(cleaned)
    return _stored_summary(spark, s, table, output, s.columns, "hour")


def store_alert_history(alert_log: DataFrame, path: str) -> None:
    """Store the alert log partitioned by alert type, each file sorted by node and time,
    so type filters prune directories and node and time filters skip row groups."""
    sinks.replace_parquet(alert_log, path, partition_by=["alert_type"],
                          sort_within=["alert_type", "node_id", "alert_timestamp"])


def alert_history_lookup(spark: SparkSession, root: str, node_id: str = "NODE0000001",
                         alert_type: str = "Outage", start: str = "2024-03-01T00:00:00Z",
                         end: str = "2024-04-01T00:00:00Z", output: str | None = None) -> DataFrame:
    """Alert history of one node and type within [start, end), read from the stored log."""
    output = output or new_job_folder(spark, "alert_history")
    source = tables.alerts(spark, root)
    store_alert_history(source, output)
    stored = spark.read.schema(source.schema).parquet(output)
    return alerts.alert_history_lookup(stored, node_id, alert_type, start, end) \
        .select(*schemas.ALERT_COLUMNS)



# Reference SQL (DuckDB, over the stored tables as views) for the loads above.
def _typed_field(name: str, pos: int, kind: str) -> str:
    text = f"(CASE WHEN raw[{pos}] NOT IN ('', 'NULL', 'null') AND t[{pos}] <> '' THEN t[{pos}] END)"
    plain = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
    if kind == "timestamp":
        pattern = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?'")
        core = f"replace(replace({text}, 'T', ' '), 'Z', '')"
        parsed = (f"CASE WHEN regexp_full_match({text}, {pattern}) THEN coalesce("
                  f"try_strptime({core}, '%Y-%m-%d %H:%M:%S'), try_strptime({core}, '%Y-%m-%d %H:%M:%S.%f')) END")
    elif kind.startswith("decimal"):
        parsed = f"CASE WHEN regexp_full_match({text}, {plain}) THEN TRY_CAST({text} AS {kind.upper()}) END"
    elif kind == "boolean":
        parsed = (f"CASE lower(trim({text}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END")
    else:
        parsed = text
    return f"{text} AS _text_{name}, {parsed} AS {name}"


_LOAD_LAYOUT = [("reading_id", "string"), ("node_id", "string"), ("reading_timestamp", "timestamp")] + \
    [(m, t.simpleString()) for m, t in schemas.MEASURE_TYPES.items()] + \
    [(f, "boolean") for f in schemas.FLAGS]


def _lenient_sql() -> str:
    from gridspark.plans.batch_summary import CSV_FIELDS_CTE
    typed = ", ".join(_typed_field(n, i + 1, k) for i, (n, k) in enumerate(_LOAD_LAYOUT))
    valid = " AND ".join(f"(_text_{n} IS NULL OR {n} IS NOT NULL)" for n, _ in _LOAD_LAYOUT)
    return f"""WITH {CSV_FIELDS_CTE},
typed AS (SELECT file_name, line_no, n, {typed} FROM fields WHERE line_no <> 1)
SELECT file_name, line_no, {', '.join(n for n, _ in _LOAD_LAYOUT)}
FROM typed WHERE n = 12 AND reading_id IS NOT NULL AND {valid}"""


READINGS_CSV_LOAD_LENIENT_SQL = _lenient_sql()

_PAYLOAD_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.CLEAN_COLUMNS[1:])
CLEAN_READINGS_SQL = f"""SELECT reading_id, node_id, timezone('UTC', reading_timestamp) AS reading_timestamp,
       {', '.join(schemas.CLEAN_COLUMNS[3:])}
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id
                                   ORDER BY event_time DESC, {_PAYLOAD_ORDER}) AS rn
      FROM power_readings)
WHERE rn = 1"""

READINGS_TABLE_LAYOUT_SQL = f"""SELECT *, CAST(reading_timestamp AS DATE) AS reading_date
FROM ({CLEAN_READINGS_SQL})"""

def _round_trip_sql() -> str:
    from gridspark.plans.warehouse import LANDED_UTC_COLUMNS
    return f"SELECT {LANDED_UTC_COLUMNS} FROM power_readings"


LANDED_CSV_ROUND_TRIP_SQL = _round_trip_sql()
