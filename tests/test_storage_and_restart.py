"""Stored layouts, checkpoint restarts and repeat-safe delivery."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gridspark.operators import dedup
from gridspark.plans import loads
from gridspark.sources import tables


def test_readings_layout_prunes_dates_and_keeps_node_locality(spark, sf001, tmp_path):
    stored = loads.readings_table_layout(spark, sf001, buckets=4, table="layout_test",
                                         output=str(tmp_path / "layout"))
    clean = dedup.clean_readings(tables.readings(spark, sf001))
    assert stored.count() == clean.count() == stored.select("reading_id").distinct().count()
    day = stored.where(F.col("reading_date").isNotNull()).select("reading_date").first()[0]
    one_day = spark.table("layout_test").where(F.col("reading_date") == day)
    assert "PartitionFilters: [isnotnull(reading_date" in one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == clean.where(F.to_date("reading_timestamp") == day).count()
    node = clean.select("node_id").first()[0]
    assert spark.table("layout_test").where(F.col("node_id") == node).count() == \
        clean.where(F.col("node_id") == node).count()
    per_node = spark.table("layout_test").groupBy("node_id").count()
    assert "Exchange" not in per_node._jdf.queryExecution().executedPlan().toString()


def _split_log(root, folder):
    log = pq.read_table(os.path.join(root, "grid_events.parquet")).sort_by("seq_no")
    half = log.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    pq.write_table(log.slice(0, half), os.path.join(folder, "grid_events_a.parquet"))
    return log.slice(half)


def test_refresh_rewrites_only_touched_dates(spark, sf001, tmp_path):
    from gridspark.plans import refresh

    def files_by_date(folder):
        out = {}
        for d in os.listdir(folder):
            if d.startswith("summary_date="):
                out[d] = sorted(f for f in os.listdir(os.path.join(folder, d)) if f.endswith(".parquet"))
        return out

    landed = tables.readings(spark, sf001)
    cut = F.to_timestamp(F.lit("2024-10-01T00:00:00Z"))
    refresh.build_hourly_store(spark, landed.where(F.col("event_time") < cut),
                               "refresh_clean_test", "refresh_hourly_test", str(tmp_path))
    before = files_by_date(str(tmp_path / "hourly"))
    touched = refresh.refresh_hourly_store(spark, landed.where(F.col("event_time") >= cut),
                                           "refresh_clean_test", "refresh_hourly_test")
    after = files_by_date(str(tmp_path / "hourly"))
    touched_dirs = {f"summary_date={d.isoformat()}" for d in touched if d is not None}
    untouched = set(before) - touched_dirs
    assert untouched and touched_dirs
    assert all(before[d] == after[d] for d in untouched)
    assert any(before.get(d) != after.get(d) for d in touched_dirs)


def test_a_refresh_that_stopped_halfway_can_be_run_again(spark, sf001, tmp_path, monkeypatch):
    from gridspark.plans import refresh

    landed = tables.readings(spark, sf001)
    old = landed.where("event_time < '2024-01-15'")
    # Made-up corrections move stored readings to other dates.
    moved = (old.where(F.col("reading_timestamp").isNotNull()).orderBy("reading_id").limit(20)
             .withColumns({"reading_timestamp": F.col("reading_timestamp") + F.expr("INTERVAL 40 DAYS"),
                           "event_time": F.to_timestamp(F.lit("2030-01-01"))}))
    names = "halfway_clean_test", "halfway_hourly_test"
    refresh.build_hourly_store(spark, old, *names, str(tmp_path))
    overwrite, done = refresh._overwrite_dates, []

    def stops_after_one(*args):
        if done:
            raise RuntimeError("stopped")
        done.append(overwrite(*args))

    monkeypatch.setattr(refresh, "_overwrite_dates", stops_after_one)
    with pytest.raises(RuntimeError):
        refresh.refresh_hourly_store(spark, moved, *names)
    monkeypatch.setattr(refresh, "_overwrite_dates", overwrite)
    refresh.refresh_hourly_store(spark, moved, *names)
    expected = refresh._dated_hourly(refresh._dated_clean(dedup.clean_readings(old.union(moved))))
    stored = spark.table(names[1]).select(*expected.columns)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))


def _log_in_parts(root, folder):
    """The tables under ``root`` with the event log stored as a folder of two files."""
    os.makedirs(folder / "grid_events.parquet")
    log = pq.read_table(os.path.join(root, "grid_events.parquet"))
    half = log.num_rows // 2
    for i, part in enumerate([log.slice(0, half), log.slice(half)]):
        pq.write_table(part, folder / "grid_events.parquet" / f"part-{i}.parquet")
    for name in ("grid_nodes", "nominal_voltages", "region_capacity"):
        os.symlink(os.path.join(root, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def _without_events(root, folder):
    folder.mkdir()
    pq.write_table(pq.read_table(os.path.join(root, "grid_events.parquet")).slice(0, 0), folder / "grid_events.parquet")
    for name in ("grid_nodes", "nominal_voltages", "region_capacity"):
        os.symlink(os.path.join(root, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


def test_latency_report_decodes_the_log_once(spark, sf001):
    from gridspark.plans import live_quality
    report = live_quality.window_alert_latency(spark, sf001)
    assert "from_json" not in report._jdf.queryExecution().toString()
    assert report.count() == 6
