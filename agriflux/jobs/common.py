"""Loading the standard tables for a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from agriflux.session import use_utc
from agriflux.settings import Settings
from agriflux.sources.tables import (
    read_calibration_rules,
    read_ledger,
    read_listing,
    read_range_rules,
    read_readings,
)

# The landing folder the listing table describes: uploads sit directly inside it.
LANDING_DIR = "/landing/raw"

# The farm's zone, as the tables document it.
SETTINGS = Settings(local_timezone="Asia/Kolkata")


@dataclass
class Tables:
    spark: SparkSession
    folder: str

    @property
    def readings(self) -> DataFrame:
        return read_readings(self.spark, self.folder)

    @property
    def listing(self) -> DataFrame:
        return read_listing(self.spark, self.folder)

    @property
    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.folder)

    @property
    def calibration_rules(self) -> DataFrame:
        return read_calibration_rules(self.spark, self.folder)

    @property
    def range_rules(self) -> DataFrame:
        return read_range_rules(self.spark, self.folder)


def tables(spark: SparkSession, folder: str) -> Tables:
    """The standard tables of ``folder``, read lazily, in a UTC session."""
    use_utc(spark)
    return Tables(spark, folder)
