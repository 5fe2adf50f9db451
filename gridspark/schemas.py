"""Column layouts and types of the grid tables and of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Measures of a reading and their landed decimal types, in the reading layout order.
MEASURE_TYPES = {
    "consumption_mwh": T.DecimalType(18, 4),
    "generation_mwh": T.DecimalType(18, 4),
    "net_flow_mwh": T.DecimalType(18, 4),
    "voltage_kv": T.DecimalType(10, 3),
    "frequency_hz": T.DecimalType(10, 3),
    "power_factor": T.DecimalType(5, 3),
    "temperature_c": T.DecimalType(6, 2),
}
MEASURES = list(MEASURE_TYPES)
FLAGS = ["is_peak_demand", "outage_flag"]

# Field order of an uploaded reading CSV line and of an event body.
READING_FIELDS = ["reading_id", "node_id", "timestamp", *MEASURES, *FLAGS]

# Clean readings: one row per reading id (landed readings without event_time).
CLEAN_COLUMNS = ["reading_id", "node_id", "reading_timestamp", *MEASURES, *FLAGS,
                 "region", "node_type"]
LANDED_COLUMNS = ["event_time", *CLEAN_COLUMNS]

LANDED_SCHEMA = T.StructType(
    [T.StructField("event_time", T.TimestampType()),
     T.StructField("reading_id", T.StringType()),
     T.StructField("node_id", T.StringType()),
     T.StructField("reading_timestamp", T.TimestampType())]
    + [T.StructField(m, t) for m, t in MEASURE_TYPES.items()]
    + [T.StructField(f, T.BooleanType()) for f in FLAGS]
    + [T.StructField("region", T.StringType()), T.StructField("node_type", T.StringType())])

NODE_COLUMNS = ["node_id", "node_name", "node_type", "region", "state", "capacity_mw",
                "is_renewable", "commission_year", "maintenance_schedule", "lat", "lon"]

ALERT_COLUMNS = ["alert_id", "node_id", "alert_type", "severity", "alert_timestamp",
                 "resolution_timestamp", "is_resolved", "affected_mw", "resolution_action"]



def _text_table(columns: list[str], **typed: T.DataType) -> T.StructType:
    """A table whose columns are text except for the ``typed`` ones."""
    return T.StructType([T.StructField(c, typed.get(c, T.StringType())) for c in columns])


NODE_SCHEMA = _text_table(
    NODE_COLUMNS, capacity_mw=T.DecimalType(10, 2), is_renewable=T.BooleanType(),
    commission_year=T.IntegerType(), lat=T.DecimalType(9, 6), lon=T.DecimalType(9, 6))
ALERT_SCHEMA = _text_table(
    ALERT_COLUMNS, alert_timestamp=T.TimestampType(), resolution_timestamp=T.TimestampType(),
    is_resolved=T.BooleanType(), affected_mw=T.DecimalType(10, 2))

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Every value of an event body is a JSON string; decoding reads them as text first.
EVENT_BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])

# Decoded events: typed readings with the log position and arrival time.
DECODED_COLUMNS = ["seq_no", "event_time", "reading_id", "node_id", "reading_timestamp",
                   *MEASURES, *FLAGS]

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
