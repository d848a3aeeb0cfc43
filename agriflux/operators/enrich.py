"""Calibration and range flags, both driven by small rule tables keyed by exact reading type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.session import lookup_join


def calibrate(df: DataFrame, rules: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``raw_value`` keeps the input value; ``value = raw_value * mult + off`` where a rule exists.

    Types without a rule pass through; null stays null and NaN stays NaN.
    """
    r = rules.select("reading_type", F.col("mult").alias("_mult"), F.col("off").alias("_off"))
    joined = lookup_join(df.withColumn("raw_value", F.col("value")), r, "reading_type", "left", max_rows=max_rows)
    value = F.when(F.col("_mult").isNotNull(), F.col("raw_value") * F.col("_mult") + F.col("_off")) \
        .otherwise(F.col("raw_value"))
    return joined.withColumn("value", value).drop("_mult", "_off")


def flag_anomalies(df: DataFrame, rules: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``anomalous_reading``: value below ``min_value`` or above ``max_value`` of its type's rule.

    The bounds are normal. Types without a rule, null and NaN values are never anomalous.
    """
    r = rules.select("reading_type", F.col("min_value").alias("_lo"), F.col("max_value").alias("_hi"))
    joined = lookup_join(df, r, "reading_type", "left", max_rows=max_rows)
    v = F.col("value")
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    flag = F.when(v.isNull() | F.isnan(v), F.lit(False)).otherwise(F.coalesce(outside, F.lit(False)))
    return joined.withColumn("anomalous_reading", flag).drop("_lo", "_hi")
