"""Search-class preference per age band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.state import first_per_key


def weighted_preference(weights: DataFrame, class_weight: DataFrame, model: str = "declared",
                        feature: str = "search_class") -> DataFrame:
    """Per band: sum over classes of weight x class weight, and the top class.

    ``class_weight`` is ``(class, class_weight)``; a class without a weight
    counts 0.  The top class has the greatest positive product (smallest
    name by code point on ties); null when no product is positive.
    """
    w = weights.filter((F.col("model") == model) & (F.col("feature") == feature)).select(
        F.col("value").alias("class"), "band", "weight")
    cw = class_weight.select("class", F.col("class_weight").cast("decimal(6,3)").alias("cw"))
    prod = w.join(cw, "class", "left").withColumn(
        "p", (F.col("weight") * F.coalesce(F.col("cw"), F.lit(0))))
    totals = prod.groupBy("band").agg(F.sum("p").cast("decimal(10,4)").alias("total"))
    pos = prod.filter(F.col("p") > 0).withColumn("_neg", -F.col("p"))
    top = first_per_key(pos.select("band", "_neg", "class"), "band", ["_neg", "class"]).select(
        "band", F.col("class").alias("top_class"))
    return totals.join(top, "band", "left").select("band", "total", "top_class")
