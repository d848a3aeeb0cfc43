"""The job's standard tables, read from a folder that holds ``<name>.parquet`` for each.

* ``readings``           every row of every readable landing file, with its ``file_path``.
* ``landing_files``      the landing folder listing with each file's footer columns and types.
* ``ingest_ledger``      files earlier runs accepted: ``file_path, batch_id, state, processed_at``.
* ``calibration_rules``  ``reading_type, mult, off``.
* ``range_rules``        ``reading_type, min_value, max_value``.

Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.settings import DATA_COLUMNS, Settings

_READING_TYPES = {
    "file_path": "string",
    "sensor_id": "string",
    "timestamp": "string",
    "reading_type": "string",
    "value": "double",
    "battery_level": "double",
    "firmware": "string",
    "rssi_dbm": "double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All landing rows with ``file_path`` and the seven data columns; missing columns are null."""
    df = spark.read.parquet(table_path(folder, "readings"))
    cols = []
    for name in ("file_path",) + DATA_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name).cast(_READING_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(_READING_TYPES[name]).alias(name))
    return df.select(*cols)


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "landing_files")).select(
        "file_path", "size_bytes", "modified_at", "footer_columns", "footer_types")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "ingest_ledger")).select(
        "file_path", "batch_id", "state", "processed_at")


def read_calibration_rules(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "calibration_rules")).select(
        "reading_type", F.col("mult").cast("double"), F.col("off").cast("double"))


def read_range_rules(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "range_rules")).select(
        "reading_type", F.col("min_value").cast("double"), F.col("max_value").cast("double"))


def rules_from_settings(spark: SparkSession, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Calibration and range rule tables built from ``Settings`` (the defaults of the job)."""
    cal = spark.createDataFrame(
        [(t, float(m), float(o)) for t, (m, o) in settings.calibration.items()],
        "reading_type string, mult double, off double")
    rng = spark.createDataFrame(
        [(t, float(lo), float(hi)) for t, (lo, hi) in settings.ranges.items()],
        "reading_type string, min_value double, max_value double")
    return cal, rng
