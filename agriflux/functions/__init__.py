"""Column expressions used by the operators."""

from agriflux.functions.missing import is_missing, missing_to_null
from agriflux.functions.timestamps import (
    TIMESTAMP_PATTERN,
    hour_start,
    iso_local_text,
    local_calendar,
    local_wallclock,
    parse_instant,
    parses,
    whole_seconds,
)

__all__ = [
    "TIMESTAMP_PATTERN",
    "hour_start",
    "is_missing",
    "iso_local_text",
    "local_calendar",
    "local_wallclock",
    "missing_to_null",
    "parse_instant",
    "parses",
    "whole_seconds",
]
