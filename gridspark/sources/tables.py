"""Typed readers for the stored grid tables.

Each reader selects the table's declared columns in a fixed order, so Parquet
scans read only those columns and later projections prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas

TABLE_COLUMNS = {
    "grid_nodes": schemas.NODE_COLUMNS,
    "nominal_voltages": ["node_type", "nominal_voltage_kv"],
    "region_capacity": ["region", "total_capacity_mw"],
    "power_readings": schemas.LANDED_COLUMNS,
    "grid_events": [f.name for f in schemas.EVENT_LOG_SCHEMA.fields],
    "delivery_log": ["batch_id", "output_name", "first_seq_no", "last_seq_no", "watermark_time", "committed_time"],
    "reading_csv_lines": ["file_name", "line_no", "line"],
    "alert_history": schemas.ALERT_COLUMNS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name)).select(*TABLE_COLUMNS[name])


def nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_nodes")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings, one row per arrival, duplicates included."""
    return read_table(spark, root, "power_readings")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_history")


def nominal_voltages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nominal_voltages")


def region_capacity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_capacity")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_csv_lines")


def event_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_events")


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Batches in which the live outputs read the event log, one row per attempt."""
    return read_table(spark, root, "delivery_log")
