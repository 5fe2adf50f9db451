"""Reading corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import new_job_folder

# Rows handed to a Python worker at once.  Documents may be long, so batches stay small.
TEXT_ROWS_PER_BATCH = "256"


def read_table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """One Parquet table of ``data_root``; sets the batch size that long texts need."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS_PER_BATCH)
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def row_key() -> Column:
    """Names a document by its id and text, since ids may be null or repeated.  Equal rows share it."""
    return F.xxhash64("doc_id", "text")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor costs only its own tasks and
    several consumers do not compute the frame again.
    """
    spark = frame.sparkSession
    path = new_job_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
