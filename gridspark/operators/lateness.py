"""What the lateness tolerance of the windowed live outputs costs: events that came too late
for their window, and the rows that differ for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.alerts import MONITOR_ORDER, overvoltage_threshold, peak_threshold
from gridspark.operators.dimensions import with_node_attributes

TOLERANCE_SECONDS = 20.0
LOG_BLOCK = 100_000


def latest_arrival_before(log: DataFrame, block: int = LOG_BLOCK) -> DataFrame:
    """``seq_no``, ``enqueued_time`` and ``_seen``, the latest arrival at any smaller log position.

    The running maximum is taken inside blocks of positions, in parallel.  Only the blocks'
    own maxima, one row per ``block`` log rows, are run over in one task.
    """
    cut = log.select("seq_no", "enqueued_time", F.floor(F.col("seq_no") / block).alias("_block"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy("_block").agg(F.max("enqueued_time").alias("_latest"))
              .select("_block", F.max("_latest").over(earlier).alias("_before")))
    inside = Window.partitionBy("_block").orderBy("seq_no").rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_inside", F.max("enqueued_time").over(inside)).join(before, "_block")
            .select("seq_no", "enqueued_time", F.greatest("_inside", "_before").alias("_seen")))


def with_late_arrivals(decoded: DataFrame, log: DataFrame, tolerance_seconds: float = TOLERANCE_SECONDS) -> DataFrame:
    """Decoded events with ``_seen``, for those late enough to miss a window, else NULL."""
    late = (latest_arrival_before(log)
            .where(F.unix_micros("_seen") - F.unix_micros("enqueued_time") >= int(tolerance_seconds * 1e6))
            .select("seq_no", "_seen"))
    return decoded.join(late, "seq_no", "left")


def _sums(events: DataFrame, tolerance_seconds: float, keys: list[str], measures: dict[str, Column],
          length: str, slide: str | None = None) -> DataFrame:
    """Per window and key, each measure's sum and count over all events and over those in time,
    for windows that lost an event."""
    behind = F.unix_micros("_seen") - F.unix_micros("window_end")
    kept = F.coalesce(behind < int(tolerance_seconds * 1e6), F.lit(True))
    cut = events.withColumn("window_end", F.window("event_time", length, slide or length)["end"]).withColumns(
        {"_behind": behind, "_kept": kept})
    sums = [column for name, value in measures.items() for column in (
        F.sum(value).alias(f"{name}_all"), F.count(value).alias(f"{name}_all_n"),
        F.sum(F.when(F.col("_kept"), value)).alias(f"{name}_kept"),
        F.count(F.when(F.col("_kept"), value)).alias(f"{name}_kept_n"))]
    return (cut.groupBy("window_end", *keys)
            .agg(F.count_if("_kept").alias("kept_events"), F.count_if(~F.col("_kept")).alias("dropped_events"),
                 (F.max(F.when(~F.col("_kept"), F.col("_behind"))) / 1e6).alias("max_late_seconds"), *sums)
            .where("dropped_events > 0"))


def _corrections(name: str, sums: DataFrame, key: str, in_batch: Column, in_stream: Column, differs: Column) -> DataFrame:
    found = sums.select(F.lit(name).alias("output_name"), "window_end", F.col(key).alias("group_key"),
                        F.coalesce(in_batch, F.lit(False)).alias("in_batch"),
                        F.coalesce(in_stream, F.lit(False)).alias("in_stream"),
                        "dropped_events", "max_late_seconds", differs.alias("_differs"))
    return found.where("in_batch <> in_stream OR (in_batch AND _differs)").drop("_differs")


def late_window_corrections(decoded: DataFrame, log: DataFrame, nodes: DataFrame, voltages: DataFrame,
                            capacity: DataFrame, tolerance_seconds: float = TOLERANCE_SECONDS) -> DataFrame:
    """Window rows that change when events are dropped as late.

    An event is dropped from a window if an event at a smaller log position arrived
    ``tolerance_seconds`` or more after the window's end.  The batch result counts all events.  Sums
    and means are compared as exact decimals.  ``max_late_seconds`` tells by how much the tolerance
    would have to grow.  How the log is cut into files or batches makes no difference.
    """
    events = with_late_arrivals(decoded, log, tolerance_seconds)
    placed = with_node_attributes(events, nodes, MONITOR_ORDER, ["region", "node_type", "is_renewable"])
    any_all, any_kept, always = F.lit(True), F.col("kept_events") > 0, F.lit(True)

    volts = _sums(placed.join(voltages, "node_type"), tolerance_seconds, ["node_id", "nominal_voltage_kv"],
                  {"v": F.col("voltage_kv")}, "1 minute")
    above = lambda part: (F.col(f"v_{part}_n") > 0) & (F.col(f"v_{part}") > overvoltage_threshold() * F.col(f"v_{part}_n"))
    # Equal means: sum x other count on both sides, in decimals wide enough for the exact product.
    product = lambda part, other: F.col(f"v_{part}").cast("decimal(30,12)") * F.col(f"v_{other}_n").cast("decimal(7,0)")
    demand = _sums(placed.join(capacity, "region"), tolerance_seconds, ["region", "total_capacity_mw"],
                   {"c": F.col("consumption_mwh")}, "1 minute")
    generation = _sums(placed, tolerance_seconds, ["region"], {
        "g": F.col("generation_mwh"), "r": F.when(F.col("is_renewable"), F.col("generation_mwh"))}, "1 minute")
    rolling = _sums(events, tolerance_seconds, ["node_id"], {}, "15 minutes", "5 minutes")
    hourly = _sums(events, tolerance_seconds, ["node_id"], {}, "1 hour")
    renewable = lambda part: F.coalesce(F.col(f"r_{part}"), F.lit(0))
    return reduce(DataFrame.union, [
        _corrections("overvoltage_alerts", volts, "node_id", above("all"), above("kept"),
                     product("all", "kept") != product("kept", "all")),
        _corrections("peak_demand_windows", demand, "region", F.col("c_all") > peak_threshold(),
                     F.col("c_kept") > peak_threshold(), F.col("c_all") != F.col("c_kept")),
        # These rows count their events, so any dropped one shows.
        _corrections("rolling_consumption_15m", rolling, "node_id", any_all, any_kept, always),
        _corrections("renewable_mix_1m", generation, "region", any_all, any_kept,
                     ~F.col("g_all").eqNullSafe(F.col("g_kept")) | (renewable("all") != renewable("kept"))),
        _corrections("hourly_summary_stream", hourly, "node_id", any_all, any_kept, always)])
