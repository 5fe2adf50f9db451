"""Hand-worked rows for the investigation, backfill and live quality jobs."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.operators import asof, forecast, gaps, outages, registry_history, trends
from gridspark.plans import backfill, investigations
from gridspark.sources import csv_lines, tables

START = datetime(2024, 5, 1, 22, 0, tzinfo=timezone.utc)


def at(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def minutes(moment):
    return None if moment is None else (moment.astimezone(timezone.utc) - START).total_seconds() / 60


def test_last_reading_before_each_alert(spark):
    readings = [("R1", "A", at(0), 1), ("R3", "A", at(10), None), ("R2", "A", at(10), 2), ("R4", "B", at(5), 4),
                ("R5", "A", None, 5), ("R6", "A", at(3000), 6)]
    alerts = [("x", "A", at(10)), ("x", "A", at(9)), ("late", "A", at(2999)), ("early", "A", at(-1)),
              ("other", "C", at(10)), ("space", "A ", at(10)), ("none", None, at(10)), ("never", "A", None)]
    found = asof.latest_before(
        spark.createDataFrame(alerts, "alert string, node string, t timestamp"),
        spark.createDataFrame(readings, "reading string, node string, rt timestamp, value int"),
        "node", "t", "rt", "reading", ["reading", "value"])
    assert {(r["alert"], minutes(r["t"])): (r["reading"], r["value"]) for r in found.collect()} == {
        ("x", 10): ("R3", None), ("x", 9): ("R1", 1), ("late", 2999): ("R3", None), ("early", -1): (None, None),
        ("other", 10): (None, None), ("space", 10): (None, None), ("none", 10): (None, None), ("never", None): (None, None)}
    assert found.count() == len(alerts)


def test_outage_hours_count_a_node_once(spark):
    episodes = spark.createDataFrame(
        [("A", at(5), at(10)), ("A", at(50), at(130)), ("B", at(59), at(61)), ("X", at(0), at(5)), ("N", at(0), at(5))],
        "node_id string, episode_start timestamp, episode_end timestamp")
    nodes = spark.createDataFrame(
        [("A", "a", "T", "West", Decimal(5)), ("A", "a", "T", "West", Decimal(9)), ("B", "b", "T", "West", None),
         ("N", "n", "T", None, Decimal(1))], "node_id string, node_name string, node_type string, region string, capacity_mw decimal(10,2)")
    rows = outages.regional_outage_timeline(episodes, nodes).collect()
    assert sorted((r["region"], minutes(r["hour"]), r["nodes_out"], float(r["capacity_out_mw"])) for r in rows) == [
        ("West", 0, 2, 5.0), ("West", 60, 2, 5.0), ("West", 120, 1, 5.0)]


def test_reporting_gaps(spark):
    times = {"A": [0, 10, 20, 30, 90, 100], "B": [0, 10, 60, 2000], "C": [5], "D": [0, 10, 20, 70]}
    rows = [(f"{node}{t}", node, at(t)) for node, ts in times.items() for t in ts]
    readings = spark.createDataFrame(rows + rows[:3], "reading_id string, node_id string, reading_timestamp timestamp")
    found = {(r["node_id"], minutes(r["gap_start"]), minutes(r["gap_end"]), r["gap_seconds"] / 60, r["usual_interval_seconds"] / 60)
             for r in gaps.reporting_gaps(readings).collect()}
    # B is usually 50 minutes apart, D's gap of 50 is exactly five times its usual 10.
    assert found == {("A", 30, 90, 60, 10), ("A", 100, None, 1900, 10), ("B", 60, 2000, 1940, 50), ("D", 70, None, 1930, 10)}


def test_registry_differences(spark):
    record = dict.fromkeys(schemas.NODE_COLUMNS) | {"node_id": "A", "node_type": "T", "region": "West",
                                                   "capacity_mw": Decimal("450.00"), "is_renewable": True}
    rows = [record, record, record | {"capacity_mw": Decimal("0.00"), "region": None}, record | {"region": "west"},
            record | {"node_id": "B"}, record | {"node_id": "B"}]
    nodes = spark.createDataFrame([tuple(r[f.name] for f in schemas.NODE_SCHEMA) for r in rows], schemas.NODE_SCHEMA)
    assert set(map(tuple, registry_history.registry_history(nodes).collect())) == {
        ("A", "capacity_mw", "450.00", 2, True), ("A", "capacity_mw", "0.00", 1, False),
        ("A", "region", "West", 1, True), ("A", "region", "west", 1, False), ("A", "region", None, 1, False)}


@pytest.fixture(scope="module")
def readings(spark, sf01):
    return investigations.clean(spark, sf01, ["node_id", "reading_timestamp", "consumption_mwh"]).persist()


def test_forecast_beats_node_means(readings):
    error = forecast.forecast_error(forecast.load_forecast(readings)).first()
    assert error["readings"] > 1000
    assert error["forecast_error"] < 0.55 * error["node_mean_error"]


def test_forecast_sees_nothing_after_the_cutoff(spark, readings):
    cutoff = readings.agg(F.max("reading_timestamp") - F.expr("INTERVAL 30 DAYS")).first()[0]
    new = spark.createDataFrame([("new1", "UNSEEN", None, None), ("new2", "UNSEEN", None, None)], readings.schema)
    new = new.withColumns({"reading_timestamp": F.lit(cutoff) + F.expr("INTERVAL 1 DAY"), "consumption_mwh": F.lit(7).cast("decimal(18,4)")})
    every = readings.unionByName(new)
    changed = every.withColumn("consumption_mwh", F.when(F.col("reading_timestamp") > F.lit(cutoff), F.lit(1).cast("decimal(18,4)"))
                               .otherwise(F.col("consumption_mwh")))
    before, after = ({r["reading_id"]: r["predicted_mwh"] for r in forecast.load_forecast(frame).collect()}
                     for frame in (every, changed))
    after = {key: after[key] for key in before}             # NULL consumption also became 1
    assert before == pytest.approx(after)
    assert before["new1"] == before["new2"] > 0


def test_backfill_twice_changes_nothing(spark, sf001, tmp_path):
    history = backfill.readings_backfill(spark, sf001, str(tmp_path))
    rows = sorted(map(tuple, history.collect()), key=str)
    parsed = csv_lines.reading_lines(tables.csv_lines(spark, sf001))
    uploaded = backfill.uploaded_readings(csv_lines.valid_rows(parsed), tables.nodes(spark, sf001))
    assert backfill.backfill(str(tmp_path / "history"), uploaded) == 0
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "history")).select(*history.columns).collect()), key=str) == rows
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.count() == csv_lines.rejected_lines(parsed).count() > 0
    assert quarantine.columns == ["file_name", "line_no", "line", "reason"]


def log_of(spark, rows):
    """A made-up event log of (position, arrival in seconds, node, consumption)."""
    body = lambda node, mwh: json.dumps(dict.fromkeys(schemas.READING_FIELDS, "") | {"node_id": node, "consumption_mwh": mwh})
    return spark.createDataFrame([(seq, 0, START + timedelta(seconds=s), node, body(node, mwh)) for seq, s, node, mwh in rows],
                                 schemas.EVENT_LOG_SCHEMA)


NODES = [("A", "a", "T", "West", None, None, True, None, None, None, None)]
LATE_LOG = [(1, 10, "A", "5"), (2, 79, "A", "1"), (3, 30, "A", "0"), (4, 80, "A", "1"), (5, 31, "A", "0"), (6, 32, "A", "7"),
            (7, 900, "Z", "1"), (8, 700, "Z", "1")]


def test_a_day_of_exactly_the_factor_is_no_surge(spark):
    days = [("A", 1, 55.1016), ("A", 2, 82.6524), ("B", 1, 55.1016), ("B", 2, 82.6525), ("C", 1, 10.0), ("C", 2, 10.0), ("C", 3, 40.0)]
    daily = spark.createDataFrame(days, "node_id string, day int, daily_consumption_mwh double").selectExpr(
        "node_id", "date_add(DATE'2024-01-01', day) AS reading_date", "daily_consumption_mwh")
    nodes = spark.createDataFrame([(n, *r[1:]) for n in "ABC" for r in NODES], schemas.NODE_SCHEMA)
    found = {r["node_id"]: (r["rolling_7day_avg_mwh"], r["pct_above_avg"]) for r in trends.consumption_surges(daily, nodes).collect()}
    assert found == {"B": (68.88, 20.0), "C": (20.0, 100.0)}


def test_moving_average_rounds_ties_up(spark):
    daily = spark.createDataFrame([("West", 1, 933.1102), ("West", 2, 368.3198)], "region string, day int, daily_generation_mwh double")
    rows = trends.generation_moving_avg(daily.selectExpr("region", "date_add(DATE'2024-01-01', day) AS reading_date", "daily_generation_mwh"))
    assert [r["moving_avg_30day_mwh"] for r in rows.orderBy("reading_date").collect()] == [933.11, 650.72]
