"""Timestamp rules of the readings.

A timestamp text is accepted when it is ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an
optional fraction of 1-9 digits and optionally ``Z`` or ``+HH:MM``/``-HH:MM``, and it names a
real date and time. Text without an offset is UTC. Fractions beyond microseconds are cut.

All expressions are built-in Spark functions, so they run inside whole-stage code generation.
Local-time helpers expect a UTC session (``agriflux.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of timestamp text.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

# Text that already carries its own offset.
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

# Strict parse pattern after normalisation: 'T' separator, optional fraction, offset required.
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(col) -> Column:
    """The UTC instant the text names, to the microsecond; null when it does not parse."""
    text = _c(col)
    with_t = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 100))
    with_offset = F.when(text.rlike(_OFFSET_SUFFIX), with_t).otherwise(F.concat(with_t, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.try_to_timestamp(with_offset, F.lit(_PARSE_FORMAT)))


def parses(col) -> Column:
    """True when the text is an accepted timestamp; false for null text."""
    return F.coalesce(parse_instant(col).isNotNull(), F.lit(False))


def whole_seconds(ts) -> Column:
    """The instant with its fraction of a second cut."""
    return F.timestamp_seconds(F.unix_seconds(_c(ts)))


def local_wallclock(ts, zone: str) -> Column:
    """Local clock reading of the instant, as a timestamp whose UTC rendering is the local time."""
    return F.from_utc_timestamp(_c(ts), zone)


def _offset_seconds(ts, zone: str) -> Column:
    return F.unix_seconds(local_wallclock(ts, zone)) - F.unix_seconds(_c(ts))


def _offset_text(ts, zone: str, colon: bool) -> Column:
    off = _offset_seconds(ts, zone)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    mins = F.abs(off) / 60
    hh = F.lpad(F.floor(mins / 60).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(F.floor(mins), F.lit(60)).cast("string"), 2, "0")
    return F.concat(sign, hh, F.lit(":"), mm) if colon else F.concat(sign, hh, mm)


def iso_local_text(ts, zone: str, colon: bool = False) -> Column:
    """Local ISO text of a whole-second instant: ``2024-01-02T00:00:00+0530`` (or ``+05:30``)."""
    local = local_wallclock(ts, zone)
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), _offset_text(ts, zone, colon))


def local_calendar(ts, zone: str) -> dict[str, Column]:
    """Local calendar columns ``date``, ``year``, ``month``, ``day`` of the instant."""
    local = local_wallclock(ts, zone)
    return {
        "date": F.to_date(local),
        "year": F.year(local),
        "month": F.month(local),
        "day": F.dayofmonth(local),
    }


def hour_start(ts, zone: str) -> Column:
    """The instant at which the local clock hour containing ``ts`` began.

    Computed from the local reading and shifted back, so the two hours of a repeated local
    hour (autumn clock change) stay apart and a half-hour zone starts hours at minute 30 UTC.
    """
    local = local_wallclock(ts, zone)
    into_hour = F.unix_seconds(local) - F.unix_seconds(F.date_trunc("hour", local))
    return F.timestamp_seconds(F.unix_seconds(_c(ts)) - into_hour)
