"""The control room's daily report per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions import as_double, exact_ratio, utc_date, utc_hour
from gridspark.operators.dimensions import with_node_attributes
from gridspark.operators.summaries import ENRICH_ORDER

AMOUNT = "decimal(28,4)"


def _total(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT)


def regional_demand(clean: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per region and date: consumption, generation, renewable share, peak hour and nodes with outages.

    Readings are reduced to one row per node and hour before they meet the registry.
    """
    node_hours = (clean.where("reading_timestamp IS NOT NULL")
                  .groupBy("node_id", utc_hour("reading_timestamp").alias("hour"))
                  .agg(_total("consumption_mwh").alias("used"), _total("generation_mwh").alias("made"),
                       F.coalesce(F.bool_or("outage_flag"), F.lit(False)).alias("out"))
                  .withColumn("date", utc_date("hour")))
    first_out = F.min(F.when(F.col("out"), F.col("hour"))).over(Window.partitionBy("node_id", "date"))
    placed = with_node_attributes(node_hours.withColumn("first_out", first_out), nodes, ENRICH_ORDER,
                                  ["region", "is_renewable"]).where("region IS NOT NULL")
    hours = placed.groupBy("region", "date", "hour").agg(
        _total("used").alias("used"), _total("made").alias("made"),
        _total(F.when(F.col("is_renewable"), F.col("made"))).alias("renewable"),
        F.count_if(F.col("first_out") == F.col("hour")).alias("newly_out"))
    peak = F.min_by("hour", F.struct(-F.col("used"), "hour"))
    return hours.groupBy("region", "date").agg(
        _total("used").alias("consumption_mwh"), _total("made").alias("generation_mwh"),
        as_double(exact_ratio(F.sum("renewable"), F.sum("made"), 2, factor=100)).alias("renewable_pct"),
        peak.alias("peak_hour"), F.sum("newly_out").alias("outage_nodes"))


def operations_report(clean: DataFrame, nodes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Demand per region and date with the alerts raised that day and those open at its end.

    An alert counts as opened on its date and as closed on that of its resolution; the sum of both
    up to a date is what is open.  A resolved alert without a resolution time was never open at a
    day's end.
    """
    logged = with_node_attributes(alerts.distinct().where("alert_timestamp IS NOT NULL"), nodes, ENRICH_ORDER,
                                  ["region"]).where("region IS NOT NULL")
    raised, solved = utc_date("alert_timestamp"), utc_date("resolution_timestamp")
    resolved = F.coalesce("is_resolved", F.lit(False))
    lasting = ~resolved | F.coalesce(solved > raised, F.lit(False))
    changes = F.array(F.struct(raised.alias("date"), F.lit(1).alias("raised"), lasting.cast("int").alias("open")),
                      F.struct(F.when(resolved & lasting, solved).alias("date"), F.lit(0).alias("raised"), F.lit(-1).alias("open")))
    daily = (logged.select("region", F.inline(changes)).where("date IS NOT NULL").groupBy("region", "date")
             .agg(F.sum("raised").alias("alerts_raised"), F.sum("open").alias("opened")))
    so_far = Window.partitionBy("region").orderBy("date")
    both = regional_demand(clean, nodes).withColumn("read", F.lit(True)).join(daily, ["region", "date"], "full")
    zero = F.lit(0)
    return (both.withColumn("alerts_open", F.coalesce(F.sum("opened").over(so_far), zero))
            .where("read OR alerts_raised > 0")
            .select("region", "date", *[F.coalesce(c, zero).cast(AMOUNT).alias(c) for c in ("consumption_mwh", "generation_mwh")],
                    "renewable_pct", "peak_hour", F.coalesce("outage_nodes", zero).cast("long").alias("outage_nodes"),
                    F.coalesce("alerts_raised", zero).cast("long").alias("alerts_raised"), "alerts_open"))
