"""Writers: replaced tables, date-partitioned summaries, bucketed layouts, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark import schemas

CSV_ROWS_PER_FILE = 250_000


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    sort_within: list[str] | None = None, balance: bool = True) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    With ``partition_by``, rows are first rebalanced on those columns, so a task
    writes whole partition values (one file per value rather than one per task and
    value) while adaptive execution splits any value too large for one task and
    merges small ones; then rows are sorted within tasks by ``sort_within``.
    ``balance=False`` hash-partitions over the session's shuffle partition count
    instead, for aggregated rows whose size per partition value is bounded, so that
    many small partition values are written by parallel tasks.
    """
    out = df
    if partition_by:
        out = rebalanced(out, partition_by) if balance else \
            out.repartition(writer_tasks(out), *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def writer_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rebalanced(df: DataFrame, columns: list) -> DataFrame:
    """Hash-partition on ``columns`` with adaptive size balancing: partitions larger
    than the advisory size are split (a hot key spreads over several tasks) and
    small ones are merged."""
    names = []
    for i, c in enumerate(columns):
        if isinstance(c, str):
            names.append(c)
        else:
            df = df.withColumn(f"_rebalance{i}", c)
            names.append(f"_rebalance{i}")
    out = df.hint("rebalance", *names)
    extra = [n for n in names if n.startswith("_rebalance")]
    return out.drop(*extra) if extra else out


def save_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None,
               buckets: tuple[int, str] | None = None, sort_by: list[str] | None = None) -> None:
    """Register ``df`` as catalog table ``name`` stored at ``path``, replacing any previous
    version.  ``buckets`` = (count, column) distributes rows by hash of the column."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(buckets[0], buckets[1])
        if sort_by:
            writer = writer.sortBy(*sort_by)
    # Set on the session for this write: a writer option would stay with the table and make
    # later inserts replace all of it as well.
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "static")
    try:
        writer.saveAsTable(name)
    finally:
        conf.set(mode, before)


def landed_csv_text(landed: DataFrame) -> DataFrame:
    """Landed readings formatted for CSV export: text quoted (quotes doubled), NULL as
    an empty unquoted field, timestamps ISO-8601 UTC with microseconds, booleans
    true/false, decimals in plain notation."""
    cols = []
    for field in schemas.LANDED_SCHEMA.fields:
        c = F.col(field.name)
        kind = field.dataType.typeName()
        if kind == "string":
            v = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        elif kind == "timestamp":
            v = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        elif kind == "boolean":
            v = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        else:
            v = c.cast("string")
        cols.append(v.alias(field.name))
    return landed.select(*cols)


def export_csv(formatted: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write pre-formatted text columns as CSV files with a header line each.

    Quoting is already applied to the values, so rows are written as plain text, which
    keeps commas, quotes and line breaks inside them as they are.  Such files can only be
    read from their start, by one task each, so none has more than ``rows_per_file`` rows.
    """
    line = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in formatted.columns])
    # The lower 33 bits number the rows of a task, which starts a file every rows_per_file rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % rows_per_file == 0
    header = F.lit(",".join(formatted.columns) + "\n")
    (formatted.select(F.when(first, F.concat(header, line)).otherwise(line).alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(path))
