"""Cleaning jobs over the whole ``readings`` table taken as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.jobs.common import SETTINGS, tables
from agriflux.operators import cleaning
from agriflux.settings import DATA_COLUMNS, Settings

# DuckDB statements of the cleaning steps. ``cleaning_sql`` writes them over any source of raw rows,
# optionally cleaned per batch (``key``, for example ``batch_id``); the constants use ``readings``.
_DATA = "sensor_id, timestamp, reading_type, value, battery_level, firmware, rssi_dbm"


def cleaning_sql(source: str = "readings", key: str = "") -> dict[str, str]:
    """The distinct, battery-filled, complete and cleaned rows and the type moments, as SQL."""
    k = f"{key}, " if key else ""
    distinct = f"SELECT DISTINCT {k}{_DATA} FROM {source}"
    join_med = f"JOIN med USING ({key})" if key else "CROSS JOIN med"
    group_med = f"GROUP BY {key}" if key else ""
    filled = f"""
WITH distinct_rows AS ({distinct}),
med AS (
  SELECT {k}median(battery_level) FILTER (WHERE battery_level IS NOT NULL AND NOT isnan(battery_level)) AS m
  FROM distinct_rows {group_med}
)
SELECT {k}sensor_id, timestamp, reading_type, value,
       CASE WHEN battery_level IS NULL OR isnan(battery_level) THEN med.m ELSE battery_level END AS battery_level,
       firmware, rssi_dbm
FROM distinct_rows {join_med}
"""
    complete = f"""
SELECT * FROM ({filled})
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
"""
    moments = f"""
SELECT {k}reading_type, count(*) AS row_count, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM ({complete})
GROUP BY {k}reading_type
"""
    clean = f"""
WITH complete AS ({complete}), moments AS ({moments})
SELECT {k}c.sensor_id, c.timestamp, c.reading_type,
       CASE WHEN m.std_value > 0 AND abs(c.value - m.mean_value) / m.std_value > 3
            THEN CASE WHEN c.value > m.mean_value THEN m.mean_value + 3 * m.std_value
                      ELSE m.mean_value - 3 * m.std_value END
            ELSE c.value END AS value,
       c.battery_level, c.firmware, c.rssi_dbm
FROM complete c JOIN moments m USING ({k}reading_type)
"""
    return {"distinct": distinct, "filled": filled, "complete": complete, "moments": moments, "clean": clean}


_ONE_BATCH = cleaning_sql()
DISTINCT_READINGS_SQL = _ONE_BATCH["distinct"]
BATTERY_FILLED_SQL = _ONE_BATCH["filled"]
COMPLETE_ROWS_SQL = _ONE_BATCH["complete"]
TYPE_MOMENTS_SQL = _ONE_BATCH["moments"]
CLEAN_READINGS_SQL = _ONE_BATCH["clean"]

OUTLIER_SCORES_SQL = f"""
WITH complete AS ({COMPLETE_ROWS_SQL}), moments AS ({TYPE_MOMENTS_SQL})
SELECT c.sensor_id, c.timestamp, c.reading_type, c.value, c.battery_level, c.firmware, c.rssi_dbm,
       CASE WHEN m.std_value > 0 THEN abs(c.value - m.mean_value) / m.std_value END AS z_score,
       coalesce(CASE WHEN m.std_value > 0 THEN abs(c.value - m.mean_value) / m.std_value END > 3, false) AS is_outlier
FROM complete c JOIN moments m USING (reading_type)
"""

CAP_OUTLIERS_SYMMETRIC_SQL = f"""
WITH complete AS ({COMPLETE_ROWS_SQL}), moments AS ({TYPE_MOMENTS_SQL})
SELECT c.sensor_id, c.timestamp, c.reading_type, c.value AS value_before,
       CASE WHEN c.value > m.mean_value THEN m.mean_value + 3 * m.std_value
            ELSE m.mean_value - 3 * m.std_value END AS value_after
FROM complete c JOIN moments m USING (reading_type)
WHERE m.std_value > 0 AND abs(c.value - m.mean_value) / m.std_value > 3
"""

CAP_OUTLIERS_UPPER_SQL = f"""
WITH complete AS ({COMPLETE_ROWS_SQL}), moments AS ({TYPE_MOMENTS_SQL})
SELECT c.sensor_id, c.timestamp, c.reading_type, c.value AS value_before,
       m.mean_value + 3 * m.std_value AS value_after
FROM complete c JOIN moments m USING (reading_type)
WHERE m.std_value > 0 AND abs(c.value - m.mean_value) / m.std_value > 3
"""

DROP_INCOMPLETE_SQL = """
SELECT file_path, sensor_id, timestamp, reading_type, value, battery_level, firmware, rssi_dbm
FROM readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
"""


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats removed across the batch, copies of re-uploaded files included."""
    return cleaning.dedupe(tables(spark, tables_dir).readings)


def battery_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows with missing battery levels set to the batch's exact median."""
    t = tables(spark, tables_dir)
    distinct = cleaning.dedupe(t.readings)
    filled = cleaning.fill_battery(distinct, cleaning.battery_median(distinct))
    return filled.select(*DATA_COLUMNS)


def battery_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's battery median from a bounded-memory quantile sketch (rank error below 1%)."""
    distinct = cleaning.dedupe(tables(spark, tables_dir).readings)
    return cleaning.battery_median(distinct, exact=False, accuracy=SETTINGS.median_accuracy)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, repeats included, that have a sensor, time text, type and value."""
    return cleaning.drop_incomplete(tables(spark, tables_dir).readings)


def _frame(spark: SparkSession, tables_dir: str, settings: Settings = SETTINGS) -> DataFrame:
    return cleaning.cleaning_frame(tables(spark, tables_dir).readings, settings)


def type_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation per exact reading type of the cleaned rows."""
    t = tables(spark, tables_dir)
    distinct = cleaning.dedupe(t.readings)
    filled = cleaning.fill_battery(distinct, cleaning.battery_median(distinct))
    return cleaning.type_moments(cleaning.drop_incomplete(filled))


def outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned row with its z-score against its type and whether it is an outlier."""
    frame = _frame(spark, tables_dir).filter(~F.col("incomplete"))
    return frame.select(*DATA_COLUMNS, "z_score", "is_outlier")


def _capped(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    frame = _frame(spark, tables_dir, settings).filter(F.col("is_outlier"))
    return frame.select("sensor_id", "timestamp", "reading_type",
                        F.col("value").alias("value_before"), F.col("capped_value").alias("value_after"))


def cap_outliers_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlier with its capped value, three standard deviations above or below the mean."""
    return _capped(spark, tables_dir, SETTINGS)


def cap_outliers_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlier set to mean plus three standard deviations, whatever its side."""
    return _capped(spark, tables_dir, Settings(local_timezone=SETTINGS.local_timezone, low_outliers="upper"))


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned batch: distinct, battery filled, complete, outliers capped."""
    return cleaning.clean_readings(tables(spark, tables_dir).readings, SETTINGS)
