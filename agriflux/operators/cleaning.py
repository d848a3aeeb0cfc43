"""Cleaning a batch: remove repeats, fill battery with the median, drop incomplete rows, cap outliers.

The order matters and is kept: the median is taken over the distinct rows before incomplete
ones are dropped, and the per-type moments over the rows that remain. Every statistic belongs
to one batch; pass ``by=("batch_id",)`` to clean many batches at once, each on its own.

Scale notes. Deduplication is the one full shuffle (hashed on all seven data columns, so a hot
sensor spreads over many tasks). The median and the moments are aggregates with map-side
partial results; the moments come back as a lookup of one row per type (and batch), shipped to
every task when its size is proven small, so no window ever gathers a whole reading type into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.functions.missing import is_missing, missing_to_null
from agriflux.functions.timestamps import parse_instant
from agriflux.session import lookup_join, materialize
from agriflux.settings import DATA_COLUMNS, Settings

INCOMPLETE_KEYS = ("sensor_id", "timestamp", "reading_type", "value")


def dedupe(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct combination of the data columns (nulls equal, NaN equals NaN)."""
    return df.select(*by, *DATA_COLUMNS).distinct()


def dedupe_counted(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows with ``copies``, the number of input rows each one stands for."""
    return df.groupBy(*by, *DATA_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def battery_median(df: DataFrame, by: Sequence[str] = (), exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """Median of the non-missing battery levels (per ``by`` group); null when there are none.

    The exact median interpolates between the two middle values. Its aggregation buffer keeps
    one entry per distinct battery value with its count, which suits a percentage. The
    approximate one (``exact=False``) keeps a bounded sketch for any distribution.
    """
    b = missing_to_null("battery_level")
    agg = F.median(b) if exact else F.percentile_approx(b, F.lit(0.5), F.lit(accuracy)).cast("double")
    return df.groupBy(*by).agg(agg.alias("battery_median"))


def fill_battery(df: DataFrame, medians: DataFrame, by: Sequence[str] = (),
                 max_rows: int = 1_000_000) -> DataFrame:
    """Replace missing (null or NaN) battery levels by the median; adds ``battery_was_missing``."""
    if by:
        joined = lookup_join(df, medians, list(by), "left", max_rows=max_rows)
        med = F.col("battery_median")
    else:
        joined = df
        med = medians.select("battery_median").scalar()
    missing = is_missing("battery_level", floating=True)
    out = joined.withColumns({
        "battery_was_missing": missing & med.isNotNull(),
        "battery_level": F.when(missing, med).otherwise(F.col("battery_level")),
    })
    return out.drop("battery_median") if by else out


def incomplete():
    """True for rows lacking a sensor, timestamp text, reading type or value (null or NaN)."""
    cond = F.lit(False)
    for c in INCOMPLETE_KEYS:
        cond = cond | is_missing(c, floating=(c == "value"))
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a sensor, a timestamp text, a reading type and a value; empty text counts."""
    return df.filter(~incomplete())


def type_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per exact reading type: ``row_count``, ``mean_value``, sample ``std_value`` (null for one row)."""
    return df.groupBy(*by, "reading_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
    )


def attach_moments(df: DataFrame, moments: DataFrame, by: Sequence[str] = (),
                   max_rows: int = 1_000_000, bound: DataFrame | None = None) -> DataFrame:
    return lookup_join(df, moments.select(*by, "reading_type", "mean_value", "std_value"),
                       [*by, "reading_type"], "left", max_rows=max_rows, bound=bound)


def z_score(threshold: float = 3.0):
    """``|value - mean| / std``; null for a single row or no spread."""
    s = F.col("std_value")
    return F.when(s > 0, F.abs(F.col("value") - F.col("mean_value")) / s)


def outlier_flag(threshold: float = 3.0):
    return F.coalesce(z_score(threshold) > F.lit(threshold), F.lit(False))


def capped_value(threshold: float = 3.0, low_outliers: str = "symmetric"):
    """The value after capping: ``mean + t*std`` above the mean, ``mean - t*std`` below.

    ``low_outliers="upper"`` sets every outlier to ``mean + t*std`` whatever its side.
    """
    m, s, v = F.col("mean_value"), F.col("std_value"), F.col("value")
    high = m + F.lit(threshold) * s
    low = m - F.lit(threshold) * s
    side = high if low_outliers == "upper" else F.when(v > m, high).otherwise(low)
    return F.when(outlier_flag(threshold), side).otherwise(v)


def cleaning_frame(raw: DataFrame, settings: Settings = Settings(), by: Sequence[str] = (),
                   materialized: bool = True) -> DataFrame:
    """Distinct rows of the batch with every cleaning decision spelled out.

    Columns: ``by``, the seven data columns (battery filled, value not yet capped), ``copies``,
    ``battery_was_missing``, ``incomplete``, ``mean_value``, ``std_value``, ``z_score``,
    ``is_outlier``, ``capped_value`` and ``instant`` (the parsed timestamp, null when it does
    not parse). Filters of this frame give every cleaning query.

    The distinct rows are written once (``materialized``): the median, the moments and the
    rows themselves each read that copy, so the deduplicating shuffle runs a single time.
    """
    counted = dedupe_counted(raw, (*by, *settings.extra_names)).withColumn("instant", parse_instant("timestamp"))
    if materialized:
        counted = materialize(counted)
    medians = battery_median(counted, by, exact=settings.median == "exact",
                             accuracy=settings.median_accuracy)
    filled = fill_battery(counted, medians, by, max_rows=settings.broadcast_rows)
    flagged = filled.withColumn("incomplete", incomplete())
    moments = type_moments(flagged.filter(~F.col("incomplete")), by)
    bound = (counted if materialized else raw).select(*by, "reading_type").distinct()
    scored = attach_moments(flagged, moments, by, max_rows=settings.broadcast_rows, bound=bound)
    t = settings.z_threshold
    return scored.withColumns({
        "z_score": F.when(~F.col("incomplete"), z_score(t)),
        "is_outlier": ~F.col("incomplete") & outlier_flag(t),
        "capped_value": capped_value(t, settings.low_outliers),
    })


def clean_readings(raw: DataFrame, settings: Settings = Settings(), by: Sequence[str] = (),
                   materialized: bool = True, keep_instant: bool = False) -> DataFrame:
    """The cleaned batch: one row per distinct complete row, values capped per reading type.

    ``keep_instant`` also returns ``instant``, the parsed timestamp, so later steps need not
    parse the text again.
    """
    frame = cleaning_frame(raw, settings, by, materialized)
    cols = [F.col("capped_value").alias("value") if c == "value" else F.col(c) for c in DATA_COLUMNS]
    extra = [*settings.extra_names, "instant"] if keep_instant else settings.extra_names
    return frame.filter(~F.col("incomplete")).select(*by, *cols, *extra)
