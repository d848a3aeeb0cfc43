"""Time handling: parse timestamp text, localise it to the farm's zone, add calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.functions.timestamps import (
    hour_start,
    iso_local_text,
    local_calendar,
    parse_instant,
    whole_seconds,
)


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Adds ``parsed`` (never null) and ``instant`` (the UTC instant, null unless parsed)."""
    return df.withColumn("instant", parse_instant("timestamp")).withColumn(
        "parsed", F.col("instant").isNotNull())


def _instant(df: DataFrame):
    """The parsed instant: the ``instant`` column when present, else parsed from the text."""
    return F.col("instant") if "instant" in df.columns else parse_instant("timestamp")


def bad_timestamp_rows(df: DataFrame) -> DataFrame:
    """Rows whose timestamp text does not parse: the rows ``localize_time`` sets aside."""
    return df.filter(_instant(df).isNull())


class BadTimestampError(ValueError):
    """Raised when a batch holds unparsable timestamps and the job is set to fail on them."""


def localize_time(df: DataFrame, zone: str) -> DataFrame:
    """Parsed rows only: ``timestamp`` becomes local ISO text, ``timestamp_dt`` the whole-second instant.

    Fractions of a second are cut, not rounded, for the text and for every later step.
    """
    kept = df.filter(_instant(df).isNotNull())
    parsed = kept.withColumn("timestamp_dt", whole_seconds(_instant(kept)))
    out = parsed.withColumn("timestamp", iso_local_text("timestamp_dt", zone))
    return out.drop("instant") if "instant" in df.columns else out


def calendar_columns(df: DataFrame, zone: str, ts: str = "timestamp_dt") -> DataFrame:
    """Adds local ``date``, ``year``, ``month`` and ``day``; the local day turns at local midnight."""
    return df.withColumns(local_calendar(ts, zone))


def with_hour_start(df: DataFrame, zone: str, ts: str = "timestamp_dt") -> DataFrame:
    """Adds ``hour_start``, the instant the row's local clock hour began."""
    return df.withColumn("hour_start", hour_start(ts, zone))
