"""What changed between the records that the registry holds for one node."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def registry_history(nodes: DataFrame, pick_order: tuple[str, ...] = ("region", "node_type")) -> DataFrame:
    """One row per node, attribute and value, for attributes on which the node's records differ.

    Repeated records count once.  ``records`` counts the records with that value, NULL being a value.
    ``picked`` tells whether a record with the smallest ``pick_order``, NULL last, holds it: lookups
    use such a record, and two picked values of an attribute mean that their choice is open.
    """
    attributes = [c for c in nodes.columns if c != "node_id"]
    of_node = Window.partitionBy("node_id")
    rank = F.struct(*[x for c in pick_order for x in (F.col(c).isNull(), F.col(c))])
    records = (nodes.distinct().withColumn("_rank", rank)
               .withColumns({"_records": F.count(F.lit(1)).over(of_node), "_best": F.min("_rank").over(of_node)})
               .where("_records > 1"))
    entries = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in attributes])
    values = (records.select("node_id", F.col("_rank").eqNullSafe(F.col("_best")).alias("_picked"), F.inline(entries))
              .groupBy("node_id", "attribute", "value")
              .agg(F.count(F.lit(1)).alias("records"), F.max("_picked").alias("picked")))
    held = F.count(F.lit(1)).over(Window.partitionBy("node_id", "attribute"))
    return values.withColumn("_values", held).where("_values > 1").drop("_values")
