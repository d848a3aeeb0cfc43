"""Ingest jobs: discovery, the schema gate, per-file profiles and the new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.jobs.common import LANDING_DIR, SETTINGS, tables
from agriflux.jobs.transform import INSTANT_SQL
from agriflux.operators import ingest
from agriflux.session import new_run_dir
from agriflux.sinks.tables import overwrite_table

# DuckDB statements of the ingest checks, over views ``landing_files``, ``readings``, ``ingest_ledger``.
DISCOVER_FILES_SQL = """
SELECT file_path, size_bytes, modified_at FROM landing_files
WHERE starts_with(file_path, '/landing/raw/') AND NOT contains(substr(file_path, 14), '/')
  AND ends_with(file_path, '.parquet')
ORDER BY file_path
"""

_MISSING_LIST_SQL = ("list_sort(list_filter(['sensor_id', 'timestamp', 'reading_type', 'value', 'battery_level'], "
                     "lambda x: NOT list_contains(footer_columns, x)))")

_MISMATCH_LIST_SQL = ("list_sort(list_filter(footer_columns, lambda x, i: "
                      "(x IN ('sensor_id', 'timestamp', 'reading_type') AND footer_types[i] <> 'string') OR "
                      "(x IN ('value', 'battery_level') AND footer_types[i] <> 'double')))")

INGEST_MANIFEST_SQL = f"""
WITH d AS (
  SELECT * FROM landing_files
  WHERE starts_with(file_path, '/landing/raw/') AND NOT contains(substr(file_path, 14), '/')
    AND ends_with(file_path, '.parquet')
), c AS (SELECT file_path, count(*) AS n FROM readings GROUP BY file_path)
SELECT d.file_path,
       CASE WHEN footer_columns IS NULL THEN 'unreadable'
            WHEN len({_MISSING_LIST_SQL}) > 0 THEN 'missing_columns'
            WHEN coalesce(n, 0) = 0 THEN 'empty' ELSE 'accepted' END AS status,
       CASE WHEN footer_columns IS NOT NULL THEN coalesce(n, 0) END AS row_count,
       CASE WHEN footer_columns IS NOT NULL THEN {_MISSING_LIST_SQL} END AS missing_columns,
       CASE WHEN footer_columns IS NOT NULL THEN coalesce({_MISMATCH_LIST_SQL}, []) END AS type_mismatches
FROM d LEFT JOIN c USING (file_path)
"""

UNSEEN_FILES_SQL = """
SELECT file_path, modified_at FROM landing_files
WHERE starts_with(file_path, '/landing/raw/') AND NOT contains(substr(file_path, 14), '/')
  AND ends_with(file_path, '.parquet')
  AND file_path NOT IN (SELECT file_path FROM ingest_ledger)
"""

INGEST_COUNTERS_SQL = f"""
WITH m AS (SELECT * FROM ({INGEST_MANIFEST_SQL}) WHERE file_path NOT IN (SELECT file_path FROM ingest_ledger))
SELECT count(*) FILTER (WHERE status = 'accepted') AS files_loaded,
       CAST(coalesce(sum(row_count) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS rows_loaded,
       count(*) FILTER (WHERE status IN ('unreadable', 'missing_columns')) AS files_failed,
       count(*) FILTER (WHERE status = 'empty') AS files_empty,
       CAST(0 AS BIGINT) AS rows_skipped
FROM m
"""

LOAD_NEW_BATCH_SQL = f"""
SELECT file_path, sensor_id, timestamp, reading_type, value, battery_level, firmware, rssi_dbm
FROM readings
WHERE file_path IN (SELECT file_path FROM ({INGEST_MANIFEST_SQL}) WHERE status = 'accepted')
  AND file_path NOT IN (SELECT file_path FROM ingest_ledger)
"""

FILE_NULL_PROFILE_SQL = f"""
WITH f AS (SELECT file_path FROM ({INGEST_MANIFEST_SQL}) WHERE status IN ('accepted', 'empty')),
p AS (
  SELECT file_path, count(*) AS total_rows,
         count(*) FILTER (WHERE sensor_id IS NULL) AS missing_sensor_id,
         count(*) FILTER (WHERE timestamp IS NULL) AS missing_timestamp,
         count(*) FILTER (WHERE reading_type IS NULL) AS missing_reading_type,
         count(*) FILTER (WHERE value IS NULL) AS missing_value,
         count(*) FILTER (WHERE battery_level IS NULL) AS missing_battery_level
  FROM readings GROUP BY file_path
)
SELECT f.file_path, coalesce(total_rows, 0) AS total_rows,
       coalesce(missing_sensor_id, 0) AS missing_sensor_id, coalesce(missing_timestamp, 0) AS missing_timestamp,
       coalesce(missing_reading_type, 0) AS missing_reading_type, coalesce(missing_value, 0) AS missing_value,
       coalesce(missing_battery_level, 0) AS missing_battery_level,
       CAST(coalesce(missing_sensor_id, 0) + coalesce(missing_timestamp, 0) + coalesce(missing_reading_type, 0)
            + coalesce(missing_value, 0) + coalesce(missing_battery_level, 0) AS BIGINT) AS missing_total
FROM f LEFT JOIN p USING (file_path)
"""

FILE_VALUE_RANGES_SQL = f"""
SELECT file_path, reading_type, min(value) AS min_value, max(value) AS max_value, count(*) AS row_count
FROM readings
WHERE file_path IN (SELECT file_path FROM ({INGEST_MANIFEST_SQL}) WHERE status = 'accepted')
GROUP BY file_path, reading_type
"""

FILE_INGEST_SUMMARY_SQL = f"""
SELECT file_path, count(*) AS total_records, count(DISTINCT sensor_id) AS unique_sensors,
       count(DISTINCT reading_type) AS unique_reading_types,
       min(timestamp COLLATE "binary") AS earliest_timestamp, max(timestamp COLLATE "binary") AS latest_timestamp
FROM readings
WHERE file_path IN (SELECT file_path FROM ({INGEST_MANIFEST_SQL}) WHERE status = 'accepted')
GROUP BY file_path
"""

_NUMERIC_SQL = "['double', 'float', 'int64', 'int32', 'int16', 'int8']"

TYPE_ISSUES_SQL = f"""
WITH m AS (SELECT * FROM ({INGEST_MANIFEST_SQL}) WHERE status = 'accepted'),
f AS (SELECT m.file_path, l.footer_columns, l.footer_types FROM m JOIN landing_files l USING (file_path))
SELECT DISTINCT file_path, 'timestamp' AS column_name, 'Invalid timestamp format' AS issue
FROM readings WHERE file_path IN (SELECT file_path FROM m) AND timestamp IS NOT NULL AND ({INSTANT_SQL}) IS NULL
UNION ALL
SELECT file_path, 'value', 'Value column is not numeric' FROM f
WHERE footer_types IS NOT NULL AND NOT list_contains({_NUMERIC_SQL}, footer_types[list_position(footer_columns, 'value')])
UNION ALL
SELECT file_path, 'battery_level', 'Battery level column is not numeric' FROM f
WHERE footer_types IS NOT NULL AND NOT list_contains({_NUMERIC_SQL}, footer_types[list_position(footer_columns, 'battery_level')])
"""


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return ingest.file_manifest(ingest.discover_files(t.listing, LANDING_DIR), t.readings)


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Parquet files directly in the landing folder, as a ``*.parquet`` listing sees them, by path."""
    listing = tables(spark, tables_dir).listing
    return (ingest.discover_files(listing, LANDING_DIR)
            .select("file_path", "size_bytes", "modified_at").orderBy("file_path"))


def unseen_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered files no earlier run recorded; a new run must consider them."""
    t = tables(spark, tables_dir)
    return ingest.unseen_files(ingest.discover_files(t.listing, LANDING_DIR), t.ledger).select(
        "file_path", "modified_at")


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every discovered file; failed files are also written, with reasons, to a quarantine list."""
    manifest = _manifest(spark, tables_dir)
    out = new_run_dir(spark, "manifest")
    overwrite_table(ingest.failed_reason(manifest), f"{out}/failed_files")
    return manifest.select("file_path", "status", "row_count", "missing_columns", "type_mismatches")


def _new_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    unseen = ingest.unseen_files(ingest.discover_files(t.listing, LANDING_DIR), t.ledger)
    return ingest.file_manifest(unseen, t.readings)


def ingest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one incremental load does: files loaded, rows loaded, files failed, empty files, rows skipped."""
    return ingest.load_counters(_new_manifest(spark, tables_dir))


def load_new_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the newly accepted files, united by column name, with each row's source file."""
    t = tables(spark, tables_dir)
    return ingest.load_batch(t.readings, _new_manifest(spark, tables_dir), SETTINGS.broadcast_rows)


def file_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per required column for each file past the schema check (advisory)."""
    t = tables(spark, tables_dir)
    return ingest.file_null_profile(t.readings, _manifest(spark, tables_dir))


def file_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value range and rows per accepted file and reading type."""
    t = tables(spark, tables_dir)
    return ingest.file_value_ranges(t.readings, _manifest(spark, tables_dir), SETTINGS.broadcast_rows)


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct sensors and types, earliest and latest timestamp text per accepted file."""
    t = tables(spark, tables_dir)
    return ingest.file_ingest_summary(t.readings, _manifest(spark, tables_dir), SETTINGS.broadcast_rows)


def type_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable timestamps and non-numeric value or battery columns, per accepted file."""
    t = tables(spark, tables_dir)
    return ingest.type_issues(t.readings, _manifest(spark, tables_dir), SETTINGS.broadcast_rows)
