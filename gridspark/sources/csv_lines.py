"""Parsing of uploaded CSV files held as text lines (file_name, line_no, line).

Lines are split with a quote-aware regular expression and validated with
built-in expressions, so a file's lines are parsed in parallel across tasks and
every rejected line keeps its file, line number and reason.  Spark's CSV reader
is not used for validation because its error modes depend on which columns a
query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark import schemas
from gridspark.functions import (lenient_flag, parse_utc_timestamp, plain_number,
                                 split_csv_fields, strict_flag, unquote)

# Text that stands for a missing value in uploaded reading files.
NULL_TOKENS = ("", "NULL", "null")

READING_LINE_TYPES: list[tuple[str, T.DataType]] = (
    [("reading_id", T.StringType()), ("node_id", T.StringType()),
     ("timestamp", T.TimestampType())]
    + list(schemas.MEASURE_TYPES.items())
    + [(f, T.BooleanType()) for f in schemas.FLAGS])


def _fields(lines: DataFrame) -> DataFrame:
    """Add ``_f``, the array of raw fields of each line.

    The array comes out of a generator (exploding a one-element array), which the
    optimizer does not inline into later filters and projections; the split then
    runs once per line instead of once per field reference.
    """
    return lines.select("*", F.explode(F.array(split_csv_fields("line"))).alias("_f"))


def _field(i: int) -> Column:
    return unquote(F.get(F.col("_f"), i))


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """``text`` converted to ``dtype``, or NULL where it does not convert."""
    if isinstance(dtype, T.TimestampType):
        return parse_utc_timestamp(text)
    if isinstance(dtype, T.DecimalType):
        return F.when(plain_number(text), text.try_cast(dtype))
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return strict_flag(text)
    return text


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Typed records of the CSV files under ``path`` and a rejection ``reason`` each.

    Every file starts with a header line; quoted text may hold commas, quotes and line
    breaks.  Empty fields, NULL and null load as NULL.  A record is valid if it has as many
    fields as ``schema``, its ``key`` is not NULL and every other text converts.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema]).add("_malformed", "string")
    raw = (spark.read.schema(texts).option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_malformed").csv(path))
    clean = {f.name: F.when(~F.col(f.name).isin(*NULL_TOKENS), F.col(f.name)) for f in schema}
    problems = [F.when(F.col("_malformed").isNotNull(), F.lit(f"expected {len(schema)} fields")),
                F.when(clean[key].isNull(), F.lit(f"missing {key}"))]
    problems += [F.when(clean[f.name].isNotNull() & typed_value(clean[f.name], f.dataType).isNull(),
                        F.lit(f"bad {f.name}")) for f in schema]
    return raw.select(*[typed_value(clean[f.name], f.dataType).alias(f.name) for f in schema],
                      F.coalesce(*problems).alias("reason"))


def typed_fields(lines: DataFrame, layout: list[tuple[str, T.DataType]],
                 required: tuple[str, ...] = (), null_tokens=NULL_TOKENS) -> DataFrame:
    """Parse each line into the typed columns of ``layout`` and a rejection ``reason``.

    A line is valid when it has exactly ``len(layout)`` fields, no ``required`` field
    is NULL and every non-NULL field converts: timestamps by ``parse_utc_timestamp``,
    decimals as plain numbers fitting the type (rounded half up to its scale),
    booleans as true/false in any case.  ``reason`` is NULL for valid lines.

    The field texts come out of a generator, so conversions and the checks that
    build ``reason`` (and any filter on it) read columns instead of repeating the
    unquoting of every field inside each expression.
    """
    f = _fields(lines)
    texts = []
    for i in range(len(layout)):
        raw = F.get(F.col("_f"), i)
        text = unquote(raw)
        texts.append(F.when(~raw.isin(*null_tokens) & (text != F.lit("")), text).alias(f"_text{i}"))
    t = f.select("file_name", "line_no", "line",
                 F.inline(F.array(F.struct(F.size("_f").alias("_n"), *texts))))
    typed = []
    for i, (name, dtype) in enumerate(layout):
        typed.append(typed_value(F.col(f"_text{i}"), dtype).alias(name))
    t = t.select("file_name", "line_no", "line", "_n", *[f"_text{i}" for i in range(len(layout))], *typed)
    problems = [F.when(F.col("_n") != len(layout),
                       F.concat(F.lit(f"expected {len(layout)} fields, found "),
                                F.col("_n").cast("string")))]
    for i, (name, _) in enumerate(layout):
        text = F.col(f"_text{i}")
        if name in required:
            problems.append(F.when(text.isNull(), F.lit(f"missing {name}")))
        problems.append(F.when(text.isNotNull() & F.col(name).isNull(), F.lit(f"bad {name}")))
    return t.select("file_name", "line_no", "line", *[name for name, _ in layout],
                    F.coalesce(*problems).alias("reason"))


def reading_lines(lines: DataFrame) -> DataFrame:
    """Typed readings (and a rejection reason) from uploaded reading files.

    Line 1 of each file is its header and is skipped.  ``timestamp`` is renamed
    ``reading_timestamp``.
    """
    body = lines.where(F.col("line_no") != 1)
    parsed = typed_fields(body, READING_LINE_TYPES, required=("reading_id",))
    return parsed.withColumnRenamed("timestamp", "reading_timestamp")


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason (a quarantine table)."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def batch_reading_lines(lines: DataFrame, layout: list[str] | None = None,
                        number_type: str = "decimal(38,10)") -> DataFrame:
    """Readings as the batch summary job parses them.

    Lines with fewer fields than ``layout`` (extra fields are ignored), headers, lines
    with a non-empty but non-numeric consumption, generation, net flow or power factor,
    or whose timestamp does not start with a valid yyyy-MM-dd date are dropped.
    Empty numbers are 0; the date is the timestamp's first 10 characters; outage_flag
    is true exactly when the trimmed, lower-cased text is 'true'.  Numbers are kept as
    exact decimals of ``number_type``.
    """
    layout = layout or schemas.READING_FIELDS
    pos = {name: i for i, name in enumerate(layout)}
    f = _fields(lines)
    numbers = ["consumption_mwh", "generation_mwh", "net_flow_mwh", "power_factor"]
    prefix = F.substring(_field(pos["timestamp"]), 1, 10)
    day = F.when(prefix.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(prefix, "yyyy-MM-dd"))
    cols = [F.col("file_name"), F.col("line_no"),
            _field(pos["reading_id"]).alias("reading_id"),
            _field(pos["node_id"]).alias("node_id"), day.alias("date")]
    ok = ((F.size("_f") >= len(layout)) & (F.col("line_no") != 1)
          & (_field(pos["reading_id"]) != F.lit("reading_id")) & day.isNotNull())
    for n in numbers:
        text = _field(pos[n])
        ok = ok & ((text == F.lit("")) | plain_number(text))
        cols.append(F.when(text == F.lit(""), F.lit(0).cast(number_type))
                    .otherwise(text.try_cast(number_type)).alias(n))
    cols.append(lenient_flag(_field(pos["outage_flag"])).alias("outage_flag"))
    return f.where(ok).select(*cols)


def node_registry_lines(lines: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """Node attributes the batch summary needs, parsed from registry CSV lines.

    Lines with fewer than 7 fields are dropped (extra fields are ignored); capacity is
    a number, empty meaning 0, and a non-number drops the line; is_renewable is true
    exactly when the trimmed, lower-cased text is 'true'.  Repeated node ids are kept.
    """
    layout = layout or schemas.NODE_COLUMNS
    pos = {name: i for i, name in enumerate(layout)}
    f = _fields(lines)
    cap = _field(pos["capacity_mw"])
    ok = (F.size("_f") >= 7) & ((cap == F.lit("")) | plain_number(cap))
    return f.where(ok).select(
        _field(pos["node_id"]).alias("node_id"),
        _field(pos["node_type"]).alias("node_type"),
        _field(pos["region"]).alias("region"),
        F.when(cap == F.lit(""), F.lit(0.0)).otherwise(cap.try_cast("double")).alias("capacity_mw"),
        lenient_flag(_field(pos["is_renewable"])).alias("is_renewable"))
