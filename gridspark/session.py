"""Session settings and job output folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every gridspark job relies on: UTC so that dates and hours are UTC
# calendar units, and adaptive execution so that shuffles coalesce and skewed
# join partitions are split at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "gridspark",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a session with the settings gridspark expects."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``settings`` to what runs inside the block, then restore the session's own."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The folder for job outputs, which all executors must be able to reach.

    The first that is set of ``gridspark.output.dir``, the session's checkpoint folder,
    and the warehouse folder.  Jobs never use a machine-local temporary folder.
    """
    root = (spark.conf.get("gridspark.output.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run of ``job``, under the shared root."""
    return f"{shared_root(spark)}/gridspark/{job}-{uuid.uuid4().hex[:12]}"
