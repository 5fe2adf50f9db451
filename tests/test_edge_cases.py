"""Small hand-built inputs for thresholds, NULLs, ties and series edges."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.operators import alerts, dedup, outages, trends
from gridspark.sources import csv_lines, sinks
from gridspark.plans import loads

T0 = dt.datetime(2024, 1, 1)


def clean_rows(spark, series, node="N1", start=T0, step_hours=1, **extra):
    """Clean readings of one node with the given consumptions (None allowed)."""
    rows = []
    for i, c in enumerate(series):
        ts = start + dt.timedelta(hours=step_hours * i)
        row = {k: None for k in schemas.CLEAN_COLUMNS}
        row.update(reading_id=f"{node}-{i:04d}", node_id=node, reading_timestamp=ts,
                   consumption_mwh=None if c is None else Decimal(str(c)),
                   outage_flag=False, region="Northeast", node_type="Substation")
        for k, v in extra.items():
            row[k] = v[i] if isinstance(v, list) else v
        rows.append(row)
    schema = schemas.LANDED_SCHEMA
    fields = [f for f in schema.fields if f.name != "event_time"]
    from pyspark.sql.types import StructType
    return spark.createDataFrame([tuple(r[f.name] for f in fields) for r in rows], StructType(fields))


def test_alert_band_is_exclusive(spark):
    df = clean_rows(spark, [1, 1, 1, 1, 1], frequency_hz=[Decimal("49.79"), Decimal("49.8"),
                                                          Decimal("50.2"), Decimal("50.21"), None])
    got = {r.reading_id: r.alert_type for r in alerts.detect_alerts(df).collect()}
    assert got == {"N1-0000": "Frequency Deviation", "N1-0003": "Frequency Deviation"}


def test_outage_wins_over_frequency(spark):
    df = clean_rows(spark, [1], frequency_hz=Decimal("49.0"), outage_flag=True)
    assert [r.alert_type for r in alerts.detect_alerts(df).collect()] == ["Outage"]


def test_outage_runs_split_on_false_and_null(spark):
    flags = [True, True, False, True, None, True, True, True]
    df = clean_rows(spark, [1] * len(flags), outage_flag=flags)
    eps = sorted((r.first_reading_id, r.outage_readings)
                 for r in outages.outage_episodes(df).collect())
    assert eps == [("N1-0000", 2), ("N1-0003", 1), ("N1-0005", 3)]


def test_outage_runs_cross_day_buckets_and_gaps(spark):
    # 30 hourly readings span two days; one run crosses midnight, and a 3-day gap
    # between two flagged readings does not break a run (steps are rows).
    flags = [False] * 20 + [True] * 8 + [False, True]
    df = clean_rows(spark, [1] * 30, outage_flag=flags).unionByName(
        clean_rows(spark, [1], start=T0 + dt.timedelta(days=4), outage_flag=True)
        .withColumn("reading_id", F.lit("N1-9999")))
    eps = sorted((r.first_reading_id, r.outage_readings, r.duration_hours)
                 for r in outages.outage_episodes(df).collect())
    assert eps == [("N1-0020", 8, 8.0), ("N1-0029", 2, 2.0)]


def test_rolling_window_counts_rows_not_days(spark):
    dates = [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 9, 10, 20, 30)]
    daily = spark.createDataFrame([("N1", d, 1.0, 1) for d in dates],
                                  "node_id string, reading_date date, daily_consumption_mwh double, reading_count long")
    last = trends.rolling_daily_consumption(daily).orderBy(F.desc("reading_date")).first()
    assert last.days_in_window == 7


def test_latest_copy_wins_and_is_idempotent(spark):
    rows = [(dt.datetime(2024, 1, 2), "R1", "N1", T0, Decimal("1.0000")),
            (dt.datetime(2024, 1, 3), "R1", "N1", T0, Decimal("2.0000")),
            (dt.datetime(2024, 1, 3), "R2", "N1", T0, Decimal("3.0000")),
            (dt.datetime(2024, 1, 3), "R2", "N1", T0, Decimal("3.0000"))]
    df = spark.createDataFrame(rows, "event_time timestamp, reading_id string, node_id string, "
                                     "reading_timestamp timestamp, consumption_mwh decimal(18,4)")
    once = dedup.latest_copy_per_reading(df)
    assert sorted((r.reading_id, float(r.consumption_mwh)) for r in once.collect()) == \
        [("R1", 2.0), ("R2", 3.0)]
    again = dedup.latest_copy_per_reading(once.withColumn("event_time", F.lit(T0)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


# Lines below are made up for the test: quoting, junk numbers, wrong field counts.
CSV_LINES = [
    ",".join(schemas.READING_FIELDS),
    'R1,"NODE1",2024-03-05 14:00:00,1.00005,2,3,4,5,6,7, TRUE ,false',
    'R2,NODE1,2024-03-05T14:00:00Z,NULL,null,,4,5,6,7,true,FALSE',
    'R3,NODE1,2024-13-05T14:00:00Z,1,2,3,4,5,6,7,true,false',
    'R4,NODE1,2024-03-05T14:00:00Z,"1,234.5",2,3,4,5,6,7,true,false',
    'R5,NODE1,2024-03-05T14:00:00Z,abc,2,3,4,5,6,7,true,false',
    'R6,NODE1,2024-03-05T14:00:00Z,1,2,3,4,5,6,7,true',
    'R7,NODE1,2024-03-05T14:00:00Z,1,2,3,4,5,6,7,true,false,extra',
    '',
    ',NODE1,2024-03-05T14:00:00Z,1,2,3,4,5,6,7,true,false',
    'R8,NODE1,2024-03-05T14:00:00Z,1,2,3,4,5,6,7,yes,false',
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(CSV_LINES)],
                                 "file_name string, line_no long, line string")


def test_lenient_load_keeps_valid_lines_with_reasons(spark):
    parsed = csv_lines.reading_lines(_lines(spark))
    valid = {r.reading_id: r for r in csv_lines.valid_rows(parsed).collect()}
    assert set(valid) == {"R1", "R2"}
    assert valid["R1"].consumption_mwh == Decimal("1.0001")
    assert valid["R1"].node_id == "NODE1" and valid["R1"].is_peak_demand is True
    assert valid["R2"].consumption_mwh is None and valid["R2"].generation_mwh is None
    assert valid["R1"].reading_timestamp == dt.datetime(2024, 3, 5, 14)
    rejected = csv_lines.rejected_lines(parsed).count()
    assert rejected == len(CSV_LINES) - 1 - 2


def test_strict_load_aborts_and_writes_nothing(spark, tmp_path):
    target = str(tmp_path / "readings")
    with pytest.raises(loads.InvalidLinesError, match="f.csv line"):
        loads.load_readings_strict(spark, _lines(spark), target)
    assert not (tmp_path / "readings").exists()


def test_batch_parse_is_lenient_on_empty_numbers(spark):
    got = {r.reading_id: r for r in csv_lines.batch_reading_lines(_lines(spark)).collect()}
    assert "R2" not in got            # NULL is not a number
    assert "R3" not in got            # month 13
    assert "R4" not in got and "R5" not in got and "R6" not in got
    assert got["R7"].outage_flag is False and got["R1"].consumption_mwh == Decimal("1.00005")
    assert got["R8"].outage_flag is False


# Event bodies below are made up for the test: broken JSON, junk values, odd flags.
BODIES = [
    '{"reading_id":"E1","node_id":"N1","timestamp":"2025-01-06T00:00:21Z","consumption_mwh":"1.5",'
    '"voltage_kv":"NaN","frequency_hz":"49.7","is_peak_demand":" TRUE ","outage_flag":"1"}',
    '{"reading_id":"E2","node_id":"N1","timestamp":"2025-01-06 00:00:21","consumption_mwh":"1.2.3"}',
    '{"reading_id":"E3","node_id":"N1","timestamp":"06/01/2025 00:00","consumption_mwh":"-"}',
    '{"reading_id":"E4","node_id":"N1","timest',
    '[1, 2]',
]


def test_overvoltage_threshold_is_exact(spark):
    nodes = spark.createDataFrame([("N1", "Northeast", "Sub")], "node_id string, region string, node_type string")
    volts = spark.createDataFrame([("Sub", 100.0)], "node_type string, nominal_voltage_kv double")
    ev = spark.createDataFrame(
        [(T0, "N1", Decimal("115")), (T0 + dt.timedelta(minutes=1), "N1", Decimal("116")),
         (T0 + dt.timedelta(minutes=2), "N1", Decimal("114.9")),
         (T0 + dt.timedelta(minutes=2, seconds=5), "N1", Decimal("115.1"))],
        "event_time timestamp, node_id string, voltage_kv decimal(18,6)")
    got = [r.avg_voltage_kv for r in alerts.overvoltage_windows(ev, nodes, volts).collect()]
    assert got == [116.0]


def test_hopping_windows_hold_each_event_three_times(spark):
    ev = spark.createDataFrame([(T0 + dt.timedelta(minutes=6), "N1", Decimal("2"))],
                               "event_time timestamp, node_id string, consumption_mwh decimal(18,6)")
    ends = sorted(r.window_end for r in alerts.rolling_consumption_windows(ev).collect())
    assert ends == [T0 + dt.timedelta(minutes=m) for m in (10, 15, 20)]


def test_landed_csv_reload_fails_on_a_bad_row(spark, tmp_path):
    # a made-up export whose second data row has a non-numeric consumption
    header = ",".join(schemas.LANDED_COLUMNS)
    good = ('2024-01-01T00:00:05.000000Z,"R1","N1",2024-01-01T00:00:00.000000Z,1.5000,0.0000,'
            '1.5000,100.000,50.000,0.950,10.00,true,false,"West","Substation"')
    bad = good.replace("1.5000,0.0000", "abc,0.0000").replace('"R1"', '"R2"')
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part-0.csv").write_text("\n".join([header, good, bad]) + "\n")
    df = loads.read_landed_csv_strict(spark, str(tmp_path / "export"))
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        df.collect()
    ok = loads.read_landed_csv_strict(spark, str(tmp_path / "export")).limit(1).collect()[0]
    assert ok.reading_id == "R1" and ok.consumption_mwh == Decimal("1.5000")
    assert ok.event_time == dt.datetime(2024, 1, 1, 0, 0, 5)


def test_landed_csv_keeps_any_text(spark, tmp_path):
    # Invented region names with everything that CSV treats specially.
    regions = ["West, North", 'the "old" grid', "two\nlines", "\r\n", "", None, "  spaced ", "back\\slash", '"', ","]
    empty = dict.fromkeys(schemas.LANDED_COLUMNS)
    rows = [tuple((empty | {"reading_id": f"R{i}", "region": r}).values()) for i, r in enumerate(regions)]
    landed = spark.createDataFrame(rows, schemas.LANDED_SCHEMA).repartition(3)
    sinks.export_csv(sinks.landed_csv_text(landed), str(tmp_path / "export"))
    back = loads.read_landed_csv_strict(spark, str(tmp_path / "export")).collect()
    assert {r.reading_id: r.region for r in back} == {f"R{i}": r for i, r in enumerate(regions)}
    assert len(back) == len(regions)


def test_window_size_is_a_parameter(spark):
    nodes = spark.createDataFrame([("N1", "Northeast", "Sub")], "node_id string, region string, node_type string")
    volts = spark.createDataFrame([("Sub", 100.0)], "node_type string, nominal_voltage_kv double")
    ev = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=1), "N1", Decimal("120")),
         (T0 + dt.timedelta(minutes=4), "N1", Decimal("112"))],
        "event_time timestamp, node_id string, voltage_kv decimal(18,6)")
    one = [r.window_end for r in alerts.overvoltage_windows(ev, nodes, volts).collect()]
    five = [(r.window_end, r.avg_voltage_kv)
            for r in alerts.overvoltage_windows(ev, nodes, volts, window="5 minutes").collect()]
    assert one == [T0 + dt.timedelta(minutes=2)]
    assert five == [(T0 + dt.timedelta(minutes=5), 116.0)]


def test_exact_ratio_matches_decimal_half_up(spark):
    import random
    from decimal import ROUND_HALF_UP

    from gridspark.functions import exact_ratio

    rng = random.Random(11)
    pairs = [(Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("2.675"), 1), (Decimal("1"), 0),
             (Decimal("-1.005"), 1), (Decimal("19.995"), -1)]
    pairs += [(Decimal(rng.randrange(-10**6, 10**6)) / 1000, rng.choice([1, 3, 7, 8, 40, 625]))
              for _ in range(300)]
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(18,4), d long")
    got = [r.q for r in df.select(exact_ratio("n", "d", 2).alias("q")).collect()]
    for (n, d), q in zip(pairs, got):
        want = None if d == 0 else (n / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert q == want, (n, d, q, want)


@pytest.mark.parametrize("report,unread", [
    ("daily_node_consumption", ["generation_mwh", "region", "voltage_kv"]),
    ("outage_episodes", ["consumption_mwh", "region"]),
    ("orphan_readings", ["reading_timestamp", "consumption_mwh"]),
])
def test_reports_scan_only_what_they_read(spark, sf001, report, unread):
    from gridspark.plans import warehouse
    plan = getattr(warehouse, report)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "power_readings" in line and "FileScan parquet" in line]
    assert scans and not any(column in scan.split("Batched")[0] for scan in scans for column in unread)


def test_broken_quotes_reject_a_line(spark):
    from gridspark.functions import split_csv_fields
    # Lines with broken quotes are made up for this test.
    lines = ['a,"b,""c""",', '"12.5', 'N"1x,2', '"a"b,c', '', '"' + "x" * 1_000_000 + '",1']
    got = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_csv_fields("line").alias("f")).collect()]
    assert got[:5] == [["a", '"b,""c"""', ""], [], [], [], [""]] and len(got[5]) == 2
    from gridspark.functions import parse_utc_timestamp
    stamps = spark.createDataFrame([("2024-03-05T14:00:00Z",), ("2024-03-05 14:00:00",), ("2024-03-05T14:00:00.5Z",),
                                    ("2024-03-05T14:00:00.123456Z",)], "t string")
    assert [r.p is not None for r in stamps.select(parse_utc_timestamp("t").alias("p")).collect()] == [True, True, False, False]


def test_saving_a_table_again_leaves_no_old_partitions(spark, tmp_path):
    from gridspark.sources import sinks
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string")
    sinks.save_table(rows, "saved_twice", f"{tmp_path}/t", partition_by=["day"])
    sinks.save_table(rows.where("v = 1"), "saved_twice", f"{tmp_path}/t", partition_by=["day"])
    assert [r.v for r in spark.table("saved_twice").collect()] == [1]


def test_a_corrected_timestamp_moves_a_reading_out_of_the_dateless_partition(spark, tmp_path):
    from gridspark.plans import refresh
    reading = clean_rows(spark, [5]).withColumn("event_time", F.lit(T0)).select(*schemas.LANDED_COLUMNS)
    dateless = reading.withColumn("reading_timestamp", F.lit(None).cast("timestamp"))
    refresh.build_hourly_store(spark, dateless, "dated_clean", "dated_hourly", str(tmp_path))
    later = reading.withColumn("event_time", F.lit(T0 + dt.timedelta(days=1)))
    refresh.refresh_hourly_store(spark, later, "dated_clean", "dated_hourly")
    assert [r.reading_timestamp for r in spark.table("dated_clean").collect()] == [T0]
    assert [r.hour_bucket for r in spark.table("dated_hourly").collect()] == [T0]


def test_preview_shows_stored_rows(spark, sf001):
    from gridspark.plans import warehouse
    from gridspark.sources import tables
    shown = warehouse.table_preview(spark, sf001, n=7)
    assert shown.count() == 7
    assert shown.exceptAll(tables.readings(spark, sf001).select(*shown.columns)).count() == 0


def test_load_audit_counts_every_stage(spark, sf001):
    from gridspark.plans import warehouse
    from gridspark.sources import tables
    landed = tables.readings(spark, sf001)
    counts = {r[0]: r[1] for r in warehouse.load_audit(spark, sf001).collect()}
    assert counts["power_readings"] == landed.count()
    assert counts["clean_readings"] == landed.select("reading_id").distinct().count()


def test_csv_export_limits_the_rows_of_a_file(spark, tmp_path):
    rows = [tuple((dict.fromkeys(schemas.LANDED_COLUMNS) | {"reading_id": f"R{i}", "region": "two\nlines"}).values())
            for i in range(5)]
    landed = spark.createDataFrame(rows, schemas.LANDED_SCHEMA).coalesce(1)
    sinks.export_csv(sinks.landed_csv_text(landed), str(tmp_path / "export"), rows_per_file=2)
    texts = [p.read_text() for p in (tmp_path / "export").glob("part-*")]
    assert sorted(t.count('"R') for t in texts) == [1, 2, 2]
    assert all(t.startswith("event_time,") for t in texts)
    back = loads.read_landed_csv_strict(spark, str(tmp_path / "export")).collect()
    assert sorted(map(tuple, back), key=lambda r: r[1]) == rows
