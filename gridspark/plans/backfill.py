"""Backfill of the readings history with uploaded readings that the live feed never delivered."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.operators import dedup
from gridspark.operators.dimensions import one_record_per_node
from gridspark.plans.warehouse import CLEAN_READINGS_CTE
from gridspark.plans.loads import READINGS_CSV_LOAD_LENIENT_SQL
from gridspark.session import new_job_folder
from gridspark.sources import csv_lines, sinks, tables

log = logging.getLogger("gridspark.backfill")


def uploaded_readings(valid: DataFrame, nodes: DataFrame) -> DataFrame:
    """Valid uploaded lines as clean readings: the first line of each reading, with the region
    and node type of its registry record; both are NULL for unknown nodes."""
    columns = [c for c in schemas.CLEAN_COLUMNS if c not in ("region", "node_type")]
    first = valid.groupBy("reading_id").agg(F.min(F.struct("file_name", "line_no", *columns[1:])).alias("r"))
    return (first.select("reading_id", *[f"r.{c}" for c in columns[1:]])
            .join(one_record_per_node(nodes, ["region", "node_type"]), "node_id", "left").select(*schemas.CLEAN_COLUMNS))


def backfill(history: str, uploaded: DataFrame) -> int:
    """Append the ``uploaded`` readings whose ids the table at ``history`` lacks; returns their number.

    Stored readings are never changed, so the same files can be backfilled again without effect,
    also after a run that stopped before its rows were committed.
    """
    spark = uploaded.sparkSession
    stored = spark.read.parquet(history)
    before = stored.count()
    uploaded.join(stored.select("reading_id"), "reading_id", "left_anti").select(*stored.columns).write.mode("append").parquet(history)
    return spark.read.parquet(history).count() - before


def readings_backfill(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One history of clean and uploaded readings, stored as a table; invalid lines are quarantined."""
    output = output or new_job_folder(spark, "readings_backfill")
    sinks.replace_parquet(dedup.clean_readings(tables.readings(spark, root)), f"{output}/history")
    # Lines are parsed once; both outputs read the stored parse.
    csv_lines.reading_lines(tables.csv_lines(spark, root)).write.mode("overwrite").parquet(f"{output}/parsed")
    parsed = spark.read.parquet(f"{output}/parsed")
    csv_lines.rejected_lines(parsed).write.mode("overwrite").parquet(f"{output}/quarantine")
    added = backfill(f"{output}/history", uploaded_readings(csv_lines.valid_rows(parsed), tables.nodes(spark, root)))
    log.info("backfill: %d readings added, %d lines quarantined", added, spark.read.parquet(f"{output}/quarantine").count())
    return spark.read.parquet(f"{output}/history").select(*schemas.CLEAN_COLUMNS)


_UPLOADED = ", ".join(f"f.{c}" for c in schemas.CLEAN_COLUMNS if c not in ("region", "node_type"))
READINGS_BACKFILL_SQL = f"""WITH {CLEAN_READINGS_CTE},
uploads AS ({READINGS_CSV_LOAD_LENIENT_SQL}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY file_name, line_no) AS upload FROM uploads),
records AS (SELECT node_id, region, node_type, row_number() OVER (
              PARTITION BY node_id ORDER BY region NULLS LAST, node_type NULLS LAST) AS place FROM grid_nodes)
SELECT {', '.join(schemas.CLEAN_COLUMNS)} FROM clean
UNION ALL
SELECT {_UPLOADED}, r.region, r.node_type
FROM firsts f LEFT JOIN records r ON r.node_id = f.node_id AND r.place = 1
WHERE f.upload = 1 AND f.reading_id NOT IN (SELECT reading_id FROM clean)"""
