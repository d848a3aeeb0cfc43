"""Daily and rolling means per series, and the two published summary tables.

A series is ``(sensor_id, reading_type)``. Daily rows are a partial aggregate (one row per
series and local date), so the rolling window runs over days, not readings: a window
partition holds one series' observed days, however many readings a hot sensor sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriflux.settings import SERIES_KEYS

DAILY_KEYS = (*SERIES_KEYS, "date")


def daily_means(df: DataFrame) -> DataFrame:
    """``daily_avg_value`` and ``daily_record_count`` per series and local date."""
    return df.groupBy(*DAILY_KEYS).agg(
        F.avg("value").alias("daily_avg_value"),
        F.count(F.lit(1)).alias("daily_record_count"),
    )


def rolling_means(daily: DataFrame, days: int = 7) -> DataFrame:
    """Adds ``rolling_7day_avg``: the unweighted mean of the series' last ``days`` observed daily means.

    The frame counts rows (observed days), not calendar days; shorter frames start a series.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date").rowsBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7day_avg", F.avg("daily_avg_value").over(w))


DAILY_STATS = ("daily_avg_value", "daily_record_count", "rolling_7day_avg")


def daily_by_sensor_day(daily: DataFrame) -> DataFrame:
    """The daily rows folded to one row per ``(date, sensor_id)``: a map from type to its stats."""
    stats = F.struct(*[F.col(c) for c in DAILY_STATS])
    return daily.groupBy("date", "sensor_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("reading_type"), stats))).alias("_daily"))


def attach_daily(df: DataFrame, daily: DataFrame, cluster: bool = False) -> DataFrame:
    """Each row gets its series-day statistics; the row count is unchanged.

    The join key is ``(date, sensor_id)``, the layout of the published partitions. The right
    side is an aggregate far smaller than the rows: adaptive execution broadcasts it when it is
    small, and otherwise sort-merge joins it, splitting a skewed sensor-day over several tasks.
    ``cluster=True`` asks for the sort-merge join always, so its shuffle also clusters the rows
    by ``(date, sensor_id)`` for a partitioned write that then needs no shuffle of its own.
    """
    right = daily_by_sensor_day(daily)
    if cluster:
        right = right.hint("shuffle_merge")
    joined = df.join(right, ["date", "sensor_id"], "left")
    stats = F.element_at(F.col("_daily"), F.col("reading_type"))
    return joined.withColumns({c: stats[c] for c in DAILY_STATS}).drop("_daily")


def daily_summary(df: DataFrame) -> DataFrame:
    """Per local date, sensor and type: mean, extremes, counted values, anomalies, mean battery."""
    return df.groupBy("date", *SERIES_KEYS).agg(
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count("value").alias("record_count"),
        F.count_if(F.col("anomalous_reading")).alias("anomaly_count"),
        F.avg("battery_level").alias("avg_battery_level"),
    )


def sensor_summary(df: DataFrame) -> DataFrame:
    """Per series: mean, sample std (null for one row), extremes, anomalies, first and last instant."""
    return df.groupBy(*SERIES_KEYS).agg(
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("anomalous_reading")).alias("total_anomalies"),
        F.min("timestamp_dt").alias("first_reading"),
        F.max("timestamp_dt").alias("last_reading"),
    )
