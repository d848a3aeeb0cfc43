"""Time, calibration and enrichment jobs over the whole ``readings`` table as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.jobs.cleaning import CLEAN_READINGS_SQL
from agriflux.jobs.common import SETTINGS, tables
from agriflux.operators import cleaning, enrich, rollups, timeops
from agriflux.plans import transform
from agriflux.session import new_run_dir
from agriflux.settings import DATA_COLUMNS
from agriflux.sinks.tables import overwrite_table

# DuckDB expression: the UTC instant named by the text column ``timestamp`` (null unless it parses).
INSTANT_SQL = (
    r"CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') "
    r"THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') "
    r"+ to_microseconds(CAST(rpad(substr(regexp_extract(timestamp, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)) "
    r"- to_minutes(CAST(CASE WHEN regexp_matches(timestamp, '[+-]\d{2}:\d{2}$') "
    r"THEN (CASE WHEN substr(timestamp, -6, 1) = '-' THEN -1 ELSE 1 END) "
    r"* (CAST(substr(timestamp, -5, 2) AS INTEGER) * 60 + CAST(substr(timestamp, -2, 2) AS INTEGER)) "
    r"ELSE 0 END AS BIGINT)) END"
)

# Asia/Kolkata has kept +05:30 without daylight saving since 1945.
LOCAL_SHIFT_SQL = "INTERVAL '5 hours 30 minutes'"

PARSE_TIMESTAMPS_SQL = f"""
SELECT file_path, timestamp, coalesce(({INSTANT_SQL}) IS NOT NULL, false) AS parsed, ({INSTANT_SQL}) AS instant
FROM readings
"""

BAD_TIMESTAMP_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL}) WHERE ({INSTANT_SQL}) IS NULL
"""



def transform_sql(clean_sql: str, key: str = "") -> dict[str, str]:
    """Localised and fully transformed rows over cleaned rows, as SQL (``key`` is carried along)."""
    k = f"{key}, " if key else ""
    lk = f"l.{key}, " if key else ""
    localize = f"""
WITH p AS (SELECT *, date_trunc('second', ({INSTANT_SQL})) AS ts FROM ({clean_sql}))
SELECT {k}sensor_id, strftime(ts + {LOCAL_SHIFT_SQL}, '%Y-%m-%dT%H:%M:%S') || '+0530' AS timestamp,
       reading_type, value, battery_level, firmware, rssi_dbm, ts AS timestamp_dt
FROM p WHERE ts IS NOT NULL
"""
    calibrated = "CASE WHEN c.mult IS NOT NULL THEN l.value * c.mult + c.off ELSE l.value END"
    rows = f"""
WITH l AS ({localize})
SELECT {lk}l.sensor_id, l.timestamp, l.reading_type, {calibrated} AS value,
       l.battery_level, l.firmware, l.rssi_dbm, l.value AS raw_value,
       coalesce({calibrated} < g.min_value OR {calibrated} > g.max_value, false) AS anomalous_reading,
       l.timestamp_dt, CAST(l.timestamp_dt + {LOCAL_SHIFT_SQL} AS DATE) AS date,
       CAST(year(l.timestamp_dt + {LOCAL_SHIFT_SQL}) AS INTEGER) AS year,
       CAST(month(l.timestamp_dt + {LOCAL_SHIFT_SQL}) AS INTEGER) AS month,
       CAST(day(l.timestamp_dt + {LOCAL_SHIFT_SQL}) AS INTEGER) AS day
FROM l LEFT JOIN calibration_rules c ON l.reading_type = c.reading_type
       LEFT JOIN range_rules g ON l.reading_type = g.reading_type
"""
    return {"localize": localize, "rows": rows}


def rolling_sql(rows_sql: str) -> str:
    """Daily means, counts and rolling means of the last seven observed days over transformed rows."""
    return f"""
WITH t AS ({rows_sql}),
d AS (SELECT sensor_id, reading_type, date, avg(value) AS daily_avg_value, count(*) AS daily_record_count
      FROM t GROUP BY sensor_id, reading_type, date)
SELECT sensor_id, reading_type, date, daily_avg_value, daily_record_count,
       avg(daily_avg_value) OVER (PARTITION BY sensor_id, reading_type ORDER BY date
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM d
"""


_ONE_BATCH = transform_sql(CLEAN_READINGS_SQL)
LOCALIZE_TIME_SQL = _ONE_BATCH["localize"]
TRANSFORMED_ROWS_SQL = _ONE_BATCH["rows"]

CALENDAR_COLUMNS_SQL = f"""
WITH l AS ({LOCALIZE_TIME_SQL})
SELECT sensor_id, timestamp_dt, CAST(timestamp_dt + {LOCAL_SHIFT_SQL} AS DATE) AS date,
       CAST(year(timestamp_dt + {LOCAL_SHIFT_SQL}) AS INTEGER) AS year,
       CAST(month(timestamp_dt + {LOCAL_SHIFT_SQL}) AS INTEGER) AS month,
       CAST(day(timestamp_dt + {LOCAL_SHIFT_SQL}) AS INTEGER) AS day
FROM l
"""

CALIBRATE_VALUES_SQL = """
SELECT r.file_path, r.sensor_id, r.timestamp, r.reading_type, r.value AS raw_value,
       CASE WHEN c.mult IS NOT NULL THEN r.value * c.mult + c.off ELSE r.value END AS value
FROM readings r LEFT JOIN calibration_rules c ON r.reading_type = c.reading_type
"""

FLAG_RANGE_ANOMALIES_SQL = f"""
SELECT v.file_path, v.sensor_id, v.timestamp, v.reading_type, v.value,
       CASE WHEN v.value IS NULL OR isnan(v.value) THEN false
            ELSE coalesce(v.value < g.min_value OR v.value > g.max_value, false) END AS anomalous_reading
FROM ({CALIBRATE_VALUES_SQL}) v LEFT JOIN range_rules g ON v.reading_type = g.reading_type
"""

ROLLING_7DAY_MEANS_SQL = rolling_sql(TRANSFORMED_ROWS_SQL)

DAILY_MEANS_SQL = f"""
SELECT sensor_id, reading_type, date, daily_avg_value, daily_record_count FROM ({ROLLING_7DAY_MEANS_SQL})
"""

ENRICHED_READINGS_SQL = f"""
WITH t AS ({TRANSFORMED_ROWS_SQL}), r AS ({ROLLING_7DAY_MEANS_SQL})
SELECT t.sensor_id, t.timestamp, t.reading_type, t.value, t.battery_level, t.firmware, t.rssi_dbm,
       t.raw_value, t.anomalous_reading, t.timestamp_dt, t.date, r.daily_avg_value, r.daily_record_count,
       r.rolling_7day_avg, t.year, t.month, t.day
FROM t JOIN r USING (sensor_id, reading_type, date)
"""

DAILY_ROLLING_SLICE_SQL = f"""
WITH p AS (
  SELECT sensor_id, reading_type, value, CAST(({INSTANT_SQL}) + {LOCAL_SHIFT_SQL} AS DATE) AS date
  FROM readings
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
    AND value IS NOT NULL AND NOT isnan(value)
),
d AS (SELECT sensor_id, reading_type, date, avg(value) AS daily_avg_value, count(*) AS daily_record_count
      FROM p WHERE date IS NOT NULL GROUP BY sensor_id, reading_type, date)
SELECT *, avg(daily_avg_value) OVER (PARTITION BY sensor_id, reading_type ORDER BY date
                                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM d
"""


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's timestamp text, whether it parses, and the UTC instant it names."""
    rows = tables(spark, tables_dir).readings.select("file_path", "timestamp")
    return timeops.parse_timestamps(rows).select("file_path", "timestamp", "parsed", "instant")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_readings(tables(spark, tables_dir).readings, SETTINGS, keep_instant=True)


def bad_timestamp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose timestamp does not parse, set aside instead of failing the run.

    The quarantined rows and their count are written to a fresh folder; the rows are
    returned as read back from it.
    """
    bad = timeops.bad_timestamp_rows(_cleaned(spark, tables_dir)).select(*DATA_COLUMNS)
    out = new_run_dir(spark, "quarantine")
    overwrite_table(bad, f"{out}/rows")
    written = spark.read.schema(bad.schema).parquet(f"{out}/rows")
    overwrite_table(written.agg(F.count(F.lit(1)).alias("quarantined_rows")), f"{out}/count")
    return written


def localize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with local ISO text and the whole-second instant; unparsable rows left out."""
    return timeops.localize_time(_cleaned(spark, tables_dir), SETTINGS.local_timezone) \
        .select(*DATA_COLUMNS, "timestamp_dt")


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date, year, month and day of each localised row."""
    local = timeops.localize_time(_cleaned(spark, tables_dir), SETTINGS.local_timezone)
    return timeops.calendar_columns(local, SETTINGS.local_timezone).select(
        "sensor_id", "timestamp_dt", "date", "year", "month", "day")


def calibrate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its uncalibrated and calibrated value."""
    t = tables(spark, tables_dir)
    out = enrich.calibrate(t.readings, t.calibration_rules, max_rows=SETTINGS.broadcast_rows)
    return out.select("file_path", "sensor_id", "timestamp", "reading_type", "raw_value", "value")


def flag_range_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calibrated raw row flagged when outside its type's normal range."""
    t = tables(spark, tables_dir)
    cal = enrich.calibrate(t.readings, t.calibration_rules, max_rows=SETTINGS.broadcast_rows)
    out = enrich.flag_anomalies(cal, t.range_rules, max_rows=SETTINGS.broadcast_rows)
    return out.select("file_path", "sensor_id", "timestamp", "reading_type", "value", "anomalous_reading")


def transformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return transform.transformed_rows(t.readings, t.calibration_rules, t.range_rules, SETTINGS)


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full transform of the batch with daily and rolling seven-day means per series."""
    return transform.with_daily(transformed_rows(spark, tables_dir), SETTINGS)


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean calibrated value and reading count per series and local date."""
    return rollups.daily_means(transformed_rows(spark, tables_dir))


def rolling_7day_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series-day's mean and count beside the mean of its last seven observed daily means."""
    return transform.daily_rolling(transformed_rows(spark, tables_dir), SETTINGS)


def daily_rolling_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and rolling means in local time from the raw rows: no dedupe, capping or calibration."""
    raw = cleaning.drop_incomplete(tables(spark, tables_dir).readings)
    local = timeops.localize_time(raw, SETTINGS.local_timezone)
    dated = timeops.calendar_columns(local, SETTINGS.local_timezone)
    return transform.daily_rolling(dated, SETTINGS)
