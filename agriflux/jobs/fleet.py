"""Fleet jobs over the standard tables: who reports, who drifts, what is out of range, what came twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.jobs.common import LANDING_DIR, SETTINGS, tables
from agriflux.jobs.ingest import INGEST_MANIFEST_SQL
from agriflux.jobs.transform import (
    DAILY_MEANS_SQL,
    INSTANT_SQL,
    LOCAL_SHIFT_SQL,
    LOCALIZE_TIME_SQL,
    TRANSFORMED_ROWS_SQL,
    daily_means,
    localize_time,
    transformed_rows,
)
from agriflux.operators import fleet, ingest, timeops, uploads

FLEET_ACTIVITY_SQL = f"""
WITH a AS (SELECT DISTINCT sensor_id, CAST(timestamp_dt + {LOCAL_SHIFT_SQL} AS DATE) AS date FROM ({LOCALIZE_TIME_SQL})),
d AS (SELECT DISTINCT date FROM a),
s AS (SELECT sensor_id, min(date) AS first_date, max(date) AS last_date FROM a GROUP BY sensor_id)
SELECT d.date, count(DISTINCT sensor_id) FILTER (WHERE a.date = d.date) AS active_sensors,
       count(DISTINCT sensor_id) FILTER (WHERE a.date > d.date - 7) AS active_7d,
       count(DISTINCT sensor_id) AS active_30d,
       (SELECT count(*) FROM s WHERE first_date = d.date) AS first_seen,
       (SELECT count(*) FROM s WHERE last_date = d.date) AS last_seen
FROM d JOIN a ON a.date BETWEEN d.date - 29 AND d.date GROUP BY d.date
"""

SENSOR_DRIFT_SQL = f"""
WITH m AS ({DAILY_MEANS_SQL}),
p AS (SELECT reading_type, date, median(daily_avg_value) AS middle FROM m GROUP BY reading_type, date),
v AS (SELECT sensor_id, reading_type, list(daily_avg_value - middle ORDER BY date) AS l
      FROM m JOIN p USING (reading_type, date) GROUP BY sensor_id, reading_type)
SELECT sensor_id, reading_type, len(l) AS days, list_avg(l[:7]) AS early_deviation, list_avg(l[-7:]) AS late_deviation,
       CASE WHEN len(l) >= 14 THEN list_avg(l[-7:]) - list_avg(l[:7]) END AS drift
FROM v
"""

ANOMALY_INCIDENTS_SQL = f"""
WITH r AS (SELECT t.*, CASE WHEN anomalous_reading THEN greatest(min_value - value, value - max_value) END AS excess
           FROM ({TRANSFORMED_ROWS_SQL}) t LEFT JOIN range_rules USING (reading_type)),
i AS (SELECT sensor_id, reading_type, timestamp_dt AS moment, bool_or(anomalous_reading) AS bad,
             count(*) FILTER (WHERE anomalous_reading) AS n, max(excess) AS worst
      FROM r GROUP BY sensor_id, reading_type, timestamp_dt),
s AS (SELECT *, lead(moment) OVER w AS following, count(*) FILTER (WHERE NOT bad) OVER w AS normal_before
      FROM i WINDOW w AS (PARTITION BY sensor_id, reading_type ORDER BY moment))
SELECT sensor_id, reading_type, min(moment) AS started_at, max(moment) AS last_anomaly_at,
       CASE WHEN count(following) = count(*) THEN max(following) END AS resolved_at,
       CAST(sum(n) AS BIGINT) AS anomalous_readings, max(worst) AS worst_excess
FROM s WHERE bad GROUP BY sensor_id, reading_type, normal_before
"""

_TYPE_HOURS_SQL = f"""
SELECT sensor_id, reading_type, avg(value) AS mean,
       date_trunc('hour', timestamp_dt + {LOCAL_SHIFT_SQL}) - {LOCAL_SHIFT_SQL} AS hour_start
FROM ({TRANSFORMED_ROWS_SQL}) GROUP BY sensor_id, reading_type, hour_start
"""

HOURLY_CONDITIONS_SQL = f"""
WITH m AS ({_TYPE_HOURS_SQL}),
h AS (SELECT DISTINCT sensor_id, hour_start FROM m
      WHERE reading_type IN ('temperature', 'humidity', 'soil_moisture', 'light_intensity'))
SELECT h.sensor_id, h.hour_start, t.mean AS temperature, u.mean AS humidity, s.mean AS soil_moisture, l.mean AS light_intensity,
       CAST(date_diff('hour', least(t.hour_start, u.hour_start, s.hour_start, l.hour_start), h.hour_start) AS BIGINT) AS stale_hours
FROM h ASOF LEFT JOIN (SELECT * FROM m WHERE reading_type = 'temperature') t ON h.sensor_id = t.sensor_id AND h.hour_start >= t.hour_start
ASOF LEFT JOIN (SELECT * FROM m WHERE reading_type = 'humidity') u ON h.sensor_id = u.sensor_id AND h.hour_start >= u.hour_start
ASOF LEFT JOIN (SELECT * FROM m WHERE reading_type = 'soil_moisture') s ON h.sensor_id = s.sensor_id AND h.hour_start >= s.hour_start
ASOF LEFT JOIN (SELECT * FROM m WHERE reading_type = 'light_intensity') l ON h.sensor_id = l.sensor_id AND h.hour_start >= l.hour_start
"""

OVERLAPPING_UPLOADS_SQL = f"""
WITH f AS (SELECT DISTINCT file_path, modified_at, sensor_id, reading_type, ({INSTANT_SQL}) AS instant
           FROM readings JOIN ({INGEST_MANIFEST_SQL}) m USING (file_path) JOIN landing_files USING (file_path)
           WHERE m.status = 'accepted' AND sensor_id IS NOT NULL AND reading_type IS NOT NULL AND instant IS NOT NULL),
n AS (SELECT file_path, count(*) AS readings FROM f GROUP BY file_path)
SELECT b.file_path, a.file_path AS earlier_file_path, any_value(readings) AS readings, count(*) AS shared_readings,
       100.0 * count(*) / any_value(readings) AS shared_pct
FROM f b JOIN f a USING (sensor_id, reading_type, instant) JOIN n ON n.file_path = b.file_path
WHERE b.modified_at > a.modified_at OR (b.modified_at = a.modified_at AND b.file_path > a.file_path)
GROUP BY b.file_path, a.file_path
"""


def fleet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that report per day, week and month, and those that appear or fall silent."""
    local = timeops.calendar_columns(localize_time(spark, tables_dir), SETTINGS.local_timezone)
    return fleet.fleet_activity(local)


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that move away from their peers and so need calibration."""
    return fleet.sensor_drift(daily_means(spark, tables_dir))


def anomaly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per incident of out-of-range readings, in place of many flags."""
    rules = tables(spark, tables_dir).range_rules
    return fleet.anomaly_incidents(transformed_rows(spark, tables_dir), rules, SETTINGS.broadcast_rows)


def hourly_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, humidity, soil moisture and light of each sensor and hour, for irrigation decisions."""
    return fleet.hourly_conditions(transformed_rows(spark, tables_dir), SETTINGS.local_timezone)


def overlapping_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landing files that repeat readings of an earlier one."""
    t = tables(spark, tables_dir)
    found = ingest.discover_files(t.listing, LANDING_DIR)
    accepted = ingest.file_manifest(found, t.readings).filter(F.col("status") == ingest.ACCEPTED).select("file_path")
    return uploads.overlapping_uploads(timeops.parse_timestamps(t.readings), found.join(accepted, "file_path", "left_semi"),
                                       SETTINGS.broadcast_rows)
