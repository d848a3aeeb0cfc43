"""The transform of a batch: clean, localise time, calibrate, flag, and add daily and rolling means.

``transformed_rows`` gives the row-level result (what a curated batch stores) and
``enriched_readings`` adds the series-day statistics. With ``by=("batch_id",)`` many batches
are transformed together, each with its own deduplication, median and moments, while daily
and rolling means run over the union (the history of all batches).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from agriflux.operators.cleaning import clean_readings
from agriflux.operators.enrich import calibrate, flag_anomalies
from agriflux.operators.rollups import attach_daily, daily_means, rolling_means
from agriflux.operators.timeops import BadTimestampError, bad_timestamp_rows, calendar_columns, localize_time
from agriflux.session import materialize
from agriflux.settings import DATA_COLUMNS, Settings

ROW_COLUMNS = (*DATA_COLUMNS, "raw_value", "anomalous_reading", "timestamp_dt", "date", "year", "month", "day")

ENRICHED_COLUMNS = (*DATA_COLUMNS, "raw_value", "anomalous_reading", "timestamp_dt", "date",
                    "daily_avg_value", "daily_record_count", "rolling_7day_avg", "year", "month", "day")

DAILY_COLUMNS = ("sensor_id", "reading_type", "date", "daily_avg_value", "daily_record_count", "rolling_7day_avg")


def rows_from_cleaned(cleaned: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame,
                      settings: Settings = Settings(), by: Sequence[str] = ()) -> DataFrame:
    """Localise, calibrate and flag cleaned rows; unparsable timestamps are left out."""
    if settings.on_bad_timestamp == "raise" and bad_timestamp_rows(cleaned).limit(1).count() > 0:
        raise BadTimestampError("the batch holds timestamps that do not parse")
    local = localize_time(cleaned, settings.local_timezone)
    calibrated = calibrate(local, calibration_rules, max_rows=settings.broadcast_rows)
    flagged = flag_anomalies(calibrated, range_rules, max_rows=settings.broadcast_rows)
    return calendar_columns(flagged, settings.local_timezone).select(*by, *ROW_COLUMNS, *settings.extra_names)


def transformed_rows(raw: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame,
                     settings: Settings = Settings(), by: Sequence[str] = ()) -> DataFrame:
    """Cleaned, localised, calibrated and flagged rows with local calendar columns."""
    cleaned = clean_readings(raw, settings, by, keep_instant=True)
    return rows_from_cleaned(cleaned, calibration_rules, range_rules, settings, by)


def daily_rolling(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Series-day means and counts with the rolling mean of the last observed days."""
    return rolling_means(daily_means(rows), settings.rolling_days).select(*DAILY_COLUMNS)


def with_daily(rows: DataFrame, settings: Settings = Settings(), extra: Sequence[str] = (),
               materialized: bool = True, cluster: bool = False) -> DataFrame:
    """Attach daily and rolling means to transformed rows, in the published column order.

    The rows feed both the daily aggregate and the join, so they are written once first
    (``materialized``) rather than computed twice. ``cluster`` leaves the result clustered
    by ``(date, sensor_id)`` for a partitioned write.
    """
    if materialized:
        rows = materialize(rows)
    return attach_daily(rows, daily_rolling(rows, settings), cluster=cluster).select(
        *extra, *ENRICHED_COLUMNS, *settings.extra_names)


def enriched_readings(raw: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame,
                      settings: Settings = Settings()) -> DataFrame:
    """The full transform of one batch, one output row per cleaned row with a parsable time."""
    return with_daily(transformed_rows(raw, calibration_rules, range_rules, settings), settings)
