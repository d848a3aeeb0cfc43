"""Quality report jobs over the transformed batch (all of ``readings`` as one batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agriflux.jobs.common import SETTINGS, tables
from agriflux.jobs.transform import (
    ENRICHED_READINGS_SQL,
    INSTANT_SQL,
    LOCALIZE_TIME_SQL,
    TRANSFORMED_ROWS_SQL,
    localize_time,
    transformed_rows,
)
from agriflux.operators import quality, rollups
from agriflux.plans import report
from agriflux.session import new_run_dir
from agriflux.sources.tables import table_path
from agriflux.streaming.gaps import gap_alert_stream, read_gaps

# Start of the local (+05:30) clock hour of ``timestamp_dt``, as a UTC instant.
_HOUR_START_SQL = ("(date_trunc('hour', timestamp_dt + INTERVAL '5 hours 30 minutes') "
                   "- INTERVAL '5 hours 30 minutes')")

DAILY_SUMMARY_SQL = f"""
SELECT date, sensor_id, reading_type, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       count(value) AS record_count, count(*) FILTER (WHERE anomalous_reading) AS anomaly_count,
       avg(battery_level) AS avg_battery_level
FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY date, sensor_id, reading_type
"""

SENSOR_SUMMARY_SQL = f"""
SELECT sensor_id, reading_type, avg(value) AS avg_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (WHERE anomalous_reading) AS total_anomalies,
       min(timestamp_dt) AS first_reading, max(timestamp_dt) AS last_reading
FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY sensor_id, reading_type
"""

# The issue text's number formatting is open, so this statement covers the numeric columns.
RANGE_ISSUE_BOUNDS_SQL = f"""
WITH e AS (SELECT reading_type, min(value) AS lo, max(value) AS hi FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY reading_type),
j AS (SELECT * FROM e JOIN range_rules USING (reading_type))
SELECT reading_type, 'min' AS bound, lo AS actual, min_value AS expected FROM j WHERE lo < min_value
UNION ALL
SELECT reading_type, 'max' AS bound, hi AS actual, max_value AS expected FROM j WHERE hi > max_value
"""

HOURLY_COUNTS_SQL = f"""
SELECT sensor_id, reading_type, {_HOUR_START_SQL} AS hour_start, count(*) AS record_count
FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY ALL
"""

EXPECTED_HOUR_GRID_SQL = f"""
WITH h AS ({HOURLY_COUNTS_SQL}),
s AS (SELECT sensor_id, reading_type, min(hour_start) AS a, max(hour_start) AS b FROM h GROUP BY ALL),
g AS (SELECT sensor_id, reading_type, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_start FROM s)
SELECT g.sensor_id, g.reading_type, g.hour_start, coalesce(h.record_count, 0) AS record_count
FROM g LEFT JOIN h USING (sensor_id, reading_type, hour_start)
"""

MISSING_HOURS_SQL = f"""
SELECT sensor_id, reading_type, hour_start FROM ({EXPECTED_HOUR_GRID_SQL}) WHERE record_count = 0
"""

GAP_REPORT_SQL = f"""
SELECT sensor_id, reading_type, count(*) AS expected_hours, count(*) FILTER (WHERE record_count > 0) AS actual_hours,
       count(*) FILTER (WHERE record_count = 0) AS missing_hours
FROM ({EXPECTED_HOUR_GRID_SQL}) GROUP BY ALL HAVING count(*) FILTER (WHERE record_count = 0) > 0
"""

MISSING_VALUE_PCT_SQL = """
SELECT reading_type, 100.0 * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) AS missing_pct
FROM readings WHERE reading_type IS NOT NULL GROUP BY reading_type
"""

ANOMALY_PCT_SQL = f"""
SELECT reading_type, 100.0 * count(*) FILTER (WHERE anomalous_reading) / count(*) AS anomaly_pct
FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY reading_type
"""

SENSOR_COVERAGE_SQL = f"""
SELECT sensor_id,
       strftime(min(timestamp_dt) + INTERVAL '5 hours 30 minutes', '%Y-%m-%dT%H:%M:%S') || '+05:30' AS start_time,
       strftime(max(timestamp_dt) + INTERVAL '5 hours 30 minutes', '%Y-%m-%dT%H:%M:%S') || '+05:30' AS end_time,
       (epoch(max(timestamp_dt)) - epoch(min(timestamp_dt))) / 3600.0 AS duration_hours
FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY sensor_id
"""

SENSOR_DAY_COVERAGE_SQL = f"""
WITH l AS (SELECT sensor_id, timestamp_dt + INTERVAL '5 hours 30 minutes' AS t FROM ({LOCALIZE_TIME_SQL})),
d AS (SELECT sensor_id, CAST(t AS DATE) AS date, list_sort(list(DISTINCT hour(t))) AS hours FROM l GROUP BY ALL),
s AS (SELECT sensor_id, min(date) AS a, max(date) AS b FROM d GROUP BY sensor_id),
g AS (SELECT sensor_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT sensor_id, date, coalesce(len(hours), 0) AS hours_with_readings, coalesce(hours, []) AS hours
FROM g LEFT JOIN d USING (sensor_id, date)
"""

# Gaps before each series' newest hour, over complete rows with a timestamp that parses.
NEWEST_GAPS_SQL = f"""
WITH p AS (SELECT sensor_id, reading_type, ({INSTANT_SQL}) AS timestamp_dt FROM readings
           WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
             AND value IS NOT NULL AND NOT isnan(value)),
h AS (SELECT DISTINCT sensor_id, reading_type, {_HOUR_START_SQL} AS hour FROM p WHERE timestamp_dt IS NOT NULL),
n AS (SELECT *, lag(hour) OVER s AS previous, lead(hour) OVER s IS NULL AS newest FROM h
      WINDOW s AS (PARTITION BY sensor_id, reading_type ORDER BY hour))
SELECT sensor_id, reading_type, hour AS newest_hour, previous AS previous_hour,
       date_diff('hour', previous, hour) - 1 AS missing_hours
FROM n WHERE newest AND date_diff('hour', previous, hour) > 1
"""

DATASET_TOTALS_SQL = f"""
WITH t AS ({TRANSFORMED_ROWS_SQL})
SELECT count(*) AS total_records, count(DISTINCT sensor_id) AS unique_sensors,
       (SELECT list(reading_type ORDER BY reading_type) FROM (SELECT DISTINCT reading_type FROM t)) AS reading_types
FROM t
"""

QUALITY_METRICS_SQL = f"""
WITH t AS ({ENRICHED_READINGS_SQL})
SELECT 'total_records' AS metric, CAST(count(*) AS DOUBLE) AS value FROM t
UNION ALL SELECT 'unique_sensors', CAST(count(DISTINCT sensor_id) AS DOUBLE) FROM t
UNION ALL SELECT 'missing_values_pct_' || reading_type,
                 100.0 * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*) FROM t GROUP BY reading_type
UNION ALL SELECT 'anomaly_pct_' || reading_type, 100.0 * count(*) FILTER (WHERE anomalous_reading) / count(*)
          FROM t GROUP BY reading_type
"""


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, sensor and type: mean, extremes, counts, anomalies, mean battery.

    The summary table is written (replacing the previous one) and returned as read back.
    """
    out = new_run_dir(spark, "daily_summary")
    return report.write_and_read(rollups.daily_summary(transformed_rows(spark, tables_dir)), out)


def sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: mean, spread, extremes, anomaly total, first and last reading; written and read back."""
    out = new_run_dir(spark, "sensor_summary")
    return report.write_and_read(rollups.sensor_summary(transformed_rows(spark, tables_dir)), out)


def range_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types whose calibrated values leave their configured range, with the offending extreme."""
    t = tables(spark, tables_dir)
    return quality.range_issues(transformed_rows(spark, tables_dir), t.range_rules, SETTINGS.broadcast_rows)


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hourly_counts(transformed_rows(spark, tables_dir), SETTINGS.local_timezone)


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per series and local clock hour."""
    return _hourly(spark, tables_dir)


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with missing hours between first and last reading, worst first."""
    return quality.gap_report(_hourly(spark, tables_dir))


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each missing local hour of each series, for backfill requests and outage review."""
    return quality.missing_hours(_hourly(spark, tables_dir))


def expected_hour_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of every series from first to last reading, with its count (0 where none)."""
    return quality.expected_hour_grid(_hourly(spark, tables_dir))


def missing_value_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of raw rows with a missing value, per reading type."""
    return quality.missing_value_pct(tables(spark, tables_dir).readings)


def anomaly_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of transformed rows flagged out of range, per reading type."""
    return quality.anomaly_pct(transformed_rows(spark, tables_dir))


def sensor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading per sensor as local text, and the span in hours."""
    return quality.sensor_coverage(transformed_rows(spark, tables_dir), SETTINGS.local_timezone)


def sensor_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with readings per sensor and local day, to spot gateways that drop out at night."""
    return quality.sensor_day_hours(localize_time(spark, tables_dir), SETTINGS.local_timezone)


def stream_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch readings as a stream for series that were silent before their newest hour.

    Reads what is there, then stops; returns the gaps that stand once all of it is read.
    """
    schema = tables(spark, tables_dir).readings.schema
    # a pattern, as a stream takes a single file only that way
    arriving = spark.readStream.schema(schema).parquet(f"{table_path(tables_dir, 'readings')}*")
    out = new_run_dir(spark, "gap-alerts")
    gap_alert_stream(arriving, f"{out}/job", f"{out}/checkpoint", SETTINGS.local_timezone).awaitTermination()
    return read_gaps(spark, f"{out}/job")


def dataset_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct sensors and sorted reading types of the transformed batch."""
    return quality.dataset_totals(transformed_rows(spark, tables_dir))


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric table, written as one CSV with header ``metric,value`` and read back."""
    out = new_run_dir(spark, "quality_metrics")
    return report.write_metrics_and_read(quality.quality_metrics(transformed_rows(spark, tables_dir)), out)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full quality report of the batch as one row of sections; the metric CSV is written too."""
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "quality_report")
    return report.quality_report(t.readings, t.calibration_rules, t.range_rules, SETTINGS, out_dir=out)


def data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and anomaly percentages per type and time coverage per sensor, as one nested row."""
    return report.data_profile(transformed_rows(spark, tables_dir), SETTINGS)
