"""Readers of the profiling weight files and word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHT = "decimal(6,3)"
_LINE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))


def read_weights(lines: DataFrame, line: str = "line") -> DataFrame:
    """Weight-file lines ``{value: {band: weight}}`` as ``(..., value, band, weight)``.

    Columns other than ``line`` (such as model and feature) are kept.
    Weights may be numbers or quoted numbers; lines that do not parse and
    weights that are not numbers give no row; repeated lines give one row.
    """
    keep = [c for c in lines.columns if c != line]
    parsed = lines.select(*keep, F.from_json(F.col(line), _LINE).alias("_m"))
    rows = (parsed.select(*keep, F.explode("_m").alias("value", "_bands"))
            .select(*keep, "value", F.explode("_bands").alias("band", "_w"))
            .select(*keep, "value", "band", F.col("_w").try_cast(WEIGHT).alias("weight"))
            .filter(F.col("weight").isNotNull()))
    return rows.distinct()


def read_weight_text(spark, path: str, model: str, feature: str) -> DataFrame:
    """A weight file on storage (one JSON line per value) for one model and feature."""
    lines = spark.read.text(path).select(
        F.lit(model).alias("model"), F.lit(feature).alias("feature"), F.col("value").alias("line"))
    return read_weights(lines)


def read_word_file(spark, path: str) -> DataFrame:
    """A word-list file, one entry per line, as distinct non-empty words."""
    return (spark.read.text(path).select(F.col("value").alias("word"))
            .filter(F.col("word") != "").distinct())
