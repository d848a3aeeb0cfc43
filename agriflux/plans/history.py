"""Curated history: every batch's transformed rows kept side by side, keyed by ``batch_id``.

A batch is cleaned on its own (its own deduplication, median and moments), so two batches
never deduplicate against each other. Daily and rolling means, summaries and published
partitions are then computed over the union of all batches, so a late file updates the days
it belongs to. All batches are transformed in one plan grouped by ``batch_id``; no loop runs
over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriflux.functions.timestamps import local_calendar
from agriflux.operators.ingest import ACCEPTED
from agriflux.operators.ledger import next_batch_id
from agriflux.operators.rollups import DAILY_KEYS, attach_daily
from agriflux.plans.transform import ENRICHED_COLUMNS, daily_rolling, transformed_rows
from agriflux.session import lookup_join
from agriflux.settings import DATA_COLUMNS, SERIES_KEYS, Settings
from agriflux.sinks.tables import overwrite_partitions

CURATED_COLUMNS = ("batch_id", *DATA_COLUMNS, "raw_value", "anomalous_reading", "timestamp_dt", "date")

CURATED_SCHEMA = (
    "sensor_id string, timestamp string, reading_type string, value double, battery_level double, "
    "firmware string, rssi_dbm double, raw_value double, anomalous_reading boolean, timestamp_dt timestamp, "
    "date date, batch_id bigint"
)


def batch_assignment(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """``file_path, batch_id`` for every accepted file: its ledger batch, or one new batch for the rest."""
    accepted = manifest.filter(F.col("status") == ACCEPTED).select("file_path")
    recorded = accepted.join(ledger.select("file_path", "batch_id"), "file_path", "inner")
    new = (accepted.join(ledger.select("file_path"), "file_path", "left_anti")
           .withColumn("batch_id", next_batch_id(ledger).cast("bigint")))
    return recorded.unionByName(new)


def rows_with_batch(readings: DataFrame, assignment: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Readings rows of the assigned files, each tagged with its file's batch id."""
    return lookup_join(readings, assignment, "file_path", "inner", max_rows=max_rows)


def curated_rows(rows: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame,
                 settings: Settings = Settings()) -> DataFrame:
    """Each batch transformed alone, without daily columns: the rows a curated partition stores."""
    out = transformed_rows(rows, calibration_rules, range_rules, settings, by=("batch_id",))
    return out.select(*CURATED_COLUMNS, *settings.extra_names)


def write_curated(curated: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write curated rows under ``batch_id=`` folders; a retry replaces only its own batch."""
    if replace_all:
        curated.write.mode("overwrite").option("compression", "snappy").partitionBy("batch_id").parquet(path)
    else:
        overwrite_partitions(curated, path, "batch_id")


def read_curated(spark: SparkSession, path: str, settings: Settings = Settings()) -> DataFrame:
    schema = ", ".join([CURATED_SCHEMA, *(f"`{name}` {kind}" for name, kind in settings.extra_columns)])
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.select(*CURATED_COLUMNS, *settings.extra_names)


def publishable(history: DataFrame, settings: Settings = Settings(), cluster: bool = True,
                daily: DataFrame | None = None) -> DataFrame:
    """Curated rows with local calendar parts and their series-day means.

    ``daily`` holds the means; without it they are computed over the given history.

    With ``cluster`` the result comes out hash-clustered by ``(date, sensor_id)``, ready for
    ``publish(..., clustered=True)``.
    """
    dated = history.withColumns({k: v for k, v in local_calendar("timestamp_dt", settings.local_timezone).items()
                                 if k != "date"})
    daily = daily_rolling(dated, settings) if daily is None else daily
    return attach_daily(dated, daily, cluster=cluster).select(*ENRICHED_COLUMNS, *settings.extra_names)


def day_completeness(history: DataFrame) -> DataFrame:
    """How each local date filled up batch by batch: rows added, rows so far and their share of all."""
    added = history.groupBy("date", "batch_id").agg(F.count(F.lit(1)).alias("rows_added"))
    day = Window.partitionBy("date")
    so_far = F.sum("rows_added").over(day.orderBy("batch_id"))
    return (added.withColumn("rows_so_far", so_far)
            .withColumn("complete_pct", F.col("rows_so_far") * 100.0 / F.sum("rows_added").over(day)))


def touched_partitions(batch: DataFrame) -> DataFrame:
    """The ``(date, sensor_id)`` partitions that hold rows of a batch."""
    return batch.select("date", "sensor_id").distinct()


def partitions_to_rewrite(history: DataFrame, touched: DataFrame, settings: Settings = Settings(),
                          max_rows: int = 1_000_000) -> DataFrame:
    """Partitions of ``history`` that a change to the ``touched`` ones reaches.

    A changed, new or vanished day counts in the rolling means of its series' next observed days, which
    may sit in partitions the batch itself never touched. ``history`` needs series and dates alone.
    """
    sensors = touched.select("sensor_id").distinct()
    days = lookup_join(history.select(*DAILY_KEYS), sensors, "sensor_id", "left_semi", max_rows=max_rows).distinct()
    series = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    frames = days.withColumn("_first", F.coalesce(F.lag("date", settings.rolling_days - 1).over(series),
                                                  F.lit("0001-01-01").cast("date")))
    changes = (days.select(*SERIES_KEYS).distinct().join(touched, "sensor_id")
               .select(*DAILY_KEYS, F.lit(None).cast("date").alias("_first"), F.col("date").alias("_changed")))
    both = frames.withColumn("_changed", F.lit(None).cast("date")).unionByName(changes)
    return (both.withColumn("_changed", F.max("_changed").over(series)).filter("_changed >= _first")
            .select("date", "sensor_id").distinct())


def rewrite_rows(history: DataFrame, partitions: DataFrame, settings: Settings = Settings(),
                 max_rows: int = 1_000_000) -> DataFrame:
    """Enriched rows of the given partitions, with means recomputed over the sensors' whole history."""
    sensors = partitions.select("sensor_id").distinct()
    hist = lookup_join(history, sensors, "sensor_id", "left_semi", max_rows=max_rows)
    enriched = publishable(hist, settings)
    return lookup_join(enriched, partitions, ["date", "sensor_id"], "left_semi", max_rows=max_rows)
