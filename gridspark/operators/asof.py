"""As-of join: for each probe, the last row of its key's series at or before the probe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(probes: DataFrame, series: DataFrame, key: str, probe_time: str, series_time: str,
                  tie: str, values: list[str], bucket_unit: str = "day") -> DataFrame:
    """``probes`` with ``values`` of the ``series`` row that has the same ``key`` and the latest
    ``series_time`` not after ``probe_time``; among equal times that with the greatest ``tie``.

    Values are copied as they are, NULLs included.  Probes without such a row, or with a NULL
    key or time, stay with NULL values.  A key's rows are searched bucket by bucket, so no task
    holds a busy key's whole history; the last row of each bucket is carried to later ones
    through a table with one row per key and bucket.
    """
    searched = probes.where(F.col(key).isNotNull() & F.col(probe_time).isNotNull())
    wanted = searched.select(key).distinct()
    held = series.where(F.col(series_time).isNotNull()).join(wanted, key, "left_semi")
    bucket = lambda time: F.date_trunc(bucket_unit, time)
    row = F.struct(F.col(series_time).alias("_at"), F.col(tie).alias("_tie"), *values)

    def none(frame: DataFrame, value: Column) -> Column:
        return F.lit(None).cast(frame.select(value).schema[0].dataType)

    probe = F.struct(*probes.columns)
    both = (held.select(key, bucket(series_time).alias("_bucket"), row.alias("_row"), none(probes, probe).alias("_probe"),
                        F.col(series_time).alias("_time"))
            .union(searched.select(key, bucket(probe_time), none(held, row), probe, probe_time)))
    # Rows come before probes of the same instant.
    in_order = (Window.partitionBy(key, "_bucket").orderBy("_time", F.col("_probe").isNotNull(), "_row._tie")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_found", F.last("_row", ignorenulls=True).over(in_order)).where(F.col("_probe").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "_bucket").agg(F.max("_row").alias("_last"))
               .select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    matched = (found.join(carried, [key, "_bucket"])
               .withColumn("_match", F.coalesce("_found", "_carried"))
               .select("_probe.*", *[F.col(f"_match.{v}").alias(v) for v in values]))
    rest = probes.where(F.col(key).isNull() | F.col(probe_time).isNull())
    return matched.unionByName(rest, allowMissingColumns=True)
