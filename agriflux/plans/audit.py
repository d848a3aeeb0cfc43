"""Audit counts of one batch's cleaning and transform, in a single pass over the distinct rows.

Every count is a filter of the cleaning frame (the distinct rows with each decision spelled
out), so one aggregation by reading type gives them all; the per-type partial counts are
then summed, and only types with capped values get an outlier metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.functions.timestamps import parses
from agriflux.operators.cleaning import cleaning_frame
from agriflux.operators.enrich import calibrate, flag_anomalies
from agriflux.settings import Settings

_TOTALS = ("rows_in", "duplicates_removed", "batteries_filled", "incomplete_dropped", "rows_after_cleaning",
           "bad_timestamps_dropped", "rows_out", "anomalies")


def clean_audit(raw: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame,
                settings: Settings = Settings()) -> DataFrame:
    """``(metric, value)`` rows: rows in, repeats removed, batteries filled, rows dropped,
    rows after cleaning, outliers per type, unparsable timestamps, rows out and anomalies."""
    frame = cleaning_frame(raw, settings).withColumn("value", F.col("capped_value"))
    flagged = flag_anomalies(calibrate(frame, calibration_rules, settings.broadcast_rows), range_rules,
                             settings.broadcast_rows)
    complete = ~F.col("incomplete")
    ok_time = parses("timestamp")
    per_type = flagged.groupBy("reading_type").agg(
        F.sum("copies").alias("rows_in"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicates_removed"),
        F.count_if(F.col("battery_was_missing")).alias("batteries_filled"),
        F.count_if(F.col("incomplete")).alias("incomplete_dropped"),
        F.count_if(complete).alias("rows_after_cleaning"),
        F.count_if(complete & F.col("is_outlier")).alias("outliers"),
        F.count_if(complete & ~ok_time).alias("bad_timestamps_dropped"),
        F.count_if(complete & ok_time).alias("rows_out"),
        F.count_if(complete & ok_time & F.col("anomalous_reading")).alias("anomalies"),
    )
    totals = per_type.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _TOTALS])
    head = totals.unpivot([], list(_TOTALS), "metric", "value")
    outliers = per_type.filter(F.col("outliers") > 0).select(
        F.concat(F.lit("outliers_"), F.col("reading_type")).alias("metric"), F.col("outliers").cast("bigint").alias("value"))
    return head.unionByName(outliers)
