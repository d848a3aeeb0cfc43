"""Readers for the job's inputs: the standard tables, and a real landing folder of uploads."""

from agriflux.sources.tables import (
    read_calibration_rules,
    read_ledger,
    read_listing,
    read_range_rules,
    read_readings,
    rules_from_settings,
)

__all__ = [
    "read_calibration_rules",
    "read_ledger",
    "read_listing",
    "read_range_rules",
    "read_readings",
    "rules_from_settings",
]
