"""Load checks: row counts, audit listings, newest rows and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (repeated rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def stage_audit(stages: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per pipeline stage: table name, row count and where its rows come from."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows"))
             .select(F.lit(name).alias("table_name"), "total_rows",
                     F.lit(source).alias("pipeline_source"))
             for name, df, source in stages]
    return reduce(DataFrame.unionByName, parts)


def latest_rows(landed: DataFrame, k: int = 20) -> DataFrame:
    """The k newest landed rows by arrival time (ties by reading id)."""
    return landed.orderBy(F.desc("event_time"), "reading_id").limit(k)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to n rows, in no particular order."""
    return df.limit(n)
