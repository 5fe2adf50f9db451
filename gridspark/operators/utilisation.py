"""Capacity utilisation of node records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import as_double, exact_ratio

RECORD = ["node_id", "node_name", "node_type", "region", "capacity_mw"]


def utilisation_by_record(clean: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per distinct registry record (node id, name, type, region, capacity): the sum
    and count of its readings' consumption.

    Readings are summed per node first, so the join to the registry sees one row per
    node rather than one per reading; a node with several records contributes its
    totals to each of them.
    """
    per_node = (clean.groupBy("node_id")
                .agg(F.sum("consumption_mwh").alias("_sum"),
                     F.count("consumption_mwh").alias("_n")))
    records = nodes.select(*RECORD).distinct()
    return per_node.join(records, "node_id", "inner")


def _utilisation(rec: DataFrame, mean_places: int) -> DataFrame:
    cap = F.col("capacity_mw")
    return rec.select(
        *RECORD,
        as_double(exact_ratio("_sum", "_n", mean_places)).alias("avg_consumption_mwh"),
        # unrounded utilisation as an exact decimal quotient, for thresholds
        F.try_divide(F.try_divide(F.col("_sum"), F.col("_n")) * F.lit(100),
                     F.when(cap != 0, cap)).alias("_util"),
        as_double(exact_ratio("_sum", F.col("_n") * cap, 2, factor=100)).alias("utilisation_pct"))


def underutilised_nodes(clean: DataFrame, nodes: DataFrame, below: float = 20.0) -> DataFrame:
    """Records whose unrounded utilisation is strictly below ``below`` percent."""
    u = _utilisation(utilisation_by_record(clean, nodes), 3)
    return (u.where(F.col("_util") < F.lit(below))
            .orderBy("_util", "node_id", "node_name", "node_type", "region", "capacity_mw")
            .select(*RECORD, "avg_consumption_mwh", "utilisation_pct"))


def _status(util) -> F.Column:
    return (F.when(util < 20, F.lit("DECOMMISSION CANDIDATE"))
            .when(util < 50, F.lit("LOW UTILISATION"))
            .when(util < 80, F.lit("NORMAL"))
            .otherwise(F.lit("HIGH UTILISATION")))


def utilisation_bands(clean: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every record with its utilisation band; NULL utilisation falls through to HIGH."""
    u = _utilisation(utilisation_by_record(clean, nodes), 4)
    return u.select(*RECORD, "avg_consumption_mwh", "utilisation_pct",
                    _status(F.col("_util")).alias("utilisation_status"))


def decommission_candidates(clean: DataFrame, nodes: DataFrame, below: float = 20.0) -> DataFrame:
    """Utilisation bands of records whose utilisation, rounded to 2 places, is below ``below``."""
    return utilisation_bands(clean, nodes).where(F.col("utilisation_pct") < F.lit(below))
