"""Scheduled runs, ledger bookkeeping and curated history over the standard tables.

Each run job works in a fresh job folder under the shared ``spark.checkpoint.dir``, seeded
with the ledger table, and returns what the run reports or what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriflux.jobs.cleaning import cleaning_sql
from agriflux.jobs.common import LANDING_DIR, SETTINGS, tables
from agriflux.jobs.ingest import INGEST_MANIFEST_SQL
from agriflux.jobs.transform import rolling_sql, transform_sql
from agriflux.operators import ingest, ledger, quality, rollups
from agriflux.plans import compaction, history, partials, pipeline, repair
from agriflux.plans.transform import ENRICHED_COLUMNS, daily_rolling
from agriflux.session import new_run_dir
from agriflux.sinks.published import publish, read_published
from agriflux.streaming.landing import catch_up, from_readings

_NEXT_BATCH_SQL = "(SELECT coalesce(max(batch_id), 0) + 1 FROM ingest_ledger)"

# Accepted discovered files with their batch: the ledger's, or the next id for files it lacks.
_ASSIGNMENT_SQL = f"""
SELECT m.file_path, coalesce(g.batch_id, {_NEXT_BATCH_SQL}) AS batch_id
FROM ({INGEST_MANIFEST_SQL}) m LEFT JOIN ingest_ledger g USING (file_path)
WHERE m.status = 'accepted'
"""

_HISTORY = transform_sql(cleaning_sql(f"(SELECT a.batch_id, r.* FROM readings r JOIN ({_ASSIGNMENT_SQL}) a "
                                      f"USING (file_path)) AS batch_rows", "batch_id")["clean"], "batch_id")

_NEW_FILES_SQL = f"""
SELECT file_path FROM ({INGEST_MANIFEST_SQL})
WHERE status = 'accepted' AND file_path NOT IN (SELECT file_path FROM ingest_ledger)
"""

_NEW_BATCH = transform_sql(cleaning_sql(f"(SELECT {_NEXT_BATCH_SQL} AS batch_id, r.* FROM readings r "
                                        f"WHERE file_path IN ({_NEW_FILES_SQL})) AS batch_rows", "batch_id")["clean"],
                           "batch_id")

HISTORY_DAILY_ROLLING_SQL = rolling_sql(_HISTORY["rows"])

HISTORY_SENSOR_SUMMARY_SQL = f"""
SELECT sensor_id, reading_type, avg(value) AS avg_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (WHERE anomalous_reading) AS total_anomalies,
       min(timestamp_dt) AS first_reading, max(timestamp_dt) AS last_reading
FROM ({_HISTORY["rows"]}) GROUP BY sensor_id, reading_type
"""

HISTORY_DAILY_SUMMARY_SQL = f"""
SELECT date, sensor_id, reading_type, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       count(*) AS record_count, count(*) FILTER (WHERE anomalous_reading) AS anomaly_count,
       avg(battery_level) AS avg_battery_level
FROM ({_HISTORY["rows"]}) GROUP BY date, sensor_id, reading_type
"""

DAY_COMPLETENESS_SQL = f"""
WITH h AS ({_HISTORY["rows"]})
SELECT a.date, a.batch_id, count(*) FILTER (WHERE b.batch_id = a.batch_id) AS rows_added,
       count(*) FILTER (WHERE b.batch_id <= a.batch_id) AS rows_so_far,
       100.0 * count(*) FILTER (WHERE b.batch_id <= a.batch_id) / count(*) AS complete_pct
FROM (SELECT DISTINCT date, batch_id FROM h) a JOIN h b USING (date) GROUP BY a.date, a.batch_id
"""

HISTORY_QUALITY_METRICS_SQL = f"""
WITH h AS ({_HISTORY["rows"]}),
b AS (SELECT batch_id, sensor_id, reading_type, value, anomalous_reading FROM h
      UNION ALL SELECT NULL, sensor_id, reading_type, value, anomalous_reading FROM h)
SELECT batch_id, 'total_records' AS metric, CAST(count(*) AS DOUBLE) AS value FROM b GROUP BY batch_id
UNION ALL SELECT batch_id, 'unique_sensors', count(DISTINCT sensor_id) FROM b GROUP BY batch_id
UNION ALL SELECT batch_id, 'missing_values_pct_' || reading_type,
                 100.0 * count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*)
          FROM b GROUP BY batch_id, reading_type
UNION ALL SELECT batch_id, 'anomaly_pct_' || reading_type, 100.0 * count(*) FILTER (WHERE anomalous_reading) / count(*)
          FROM b GROUP BY batch_id, reading_type
"""

CURATED_BATCH_WRITE_SQL = f"""
SELECT batch_id, sensor_id, timestamp, reading_type, value, battery_level, firmware, rssi_dbm, raw_value,
       anomalous_reading, timestamp_dt, date
FROM ({_NEW_BATCH["rows"]})
"""

AFFECTED_PARTITIONS_SQL = f"""
SELECT DISTINCT date, sensor_id FROM ({_NEW_BATCH["rows"]})
"""

_UNSEEN_MANIFEST_SQL = f"""
SELECT * FROM ({INGEST_MANIFEST_SQL}) WHERE file_path NOT IN (SELECT file_path FROM ingest_ledger)
"""

INCREMENTAL_RUN_SQL = f"""
WITH m AS ({_UNSEEN_MANIFEST_SQL}),
c AS (
  SELECT count(*) AS files_seen, count(*) FILTER (WHERE status = 'accepted') AS files_loaded,
         count(*) FILTER (WHERE status IN ('unreadable', 'missing_columns')) AS files_failed,
         count(*) FILTER (WHERE status = 'empty') AS files_empty,
         CAST(coalesce(sum(row_count) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS rows_loaded
  FROM m
)
SELECT {_NEXT_BATCH_SQL} AS batch_id, files_seen, files_loaded, files_failed, files_empty, rows_loaded,
       (SELECT count(*) FROM ({_NEW_BATCH["rows"]})) AS rows_processed
FROM c WHERE files_loaded > 0
"""

_ALL_ACCEPTED = transform_sql(cleaning_sql(
    f"(SELECT r.* FROM readings r WHERE file_path IN (SELECT file_path FROM ({INGEST_MANIFEST_SQL}) "
    f"WHERE status = 'accepted')) AS batch_rows")["clean"])

FULL_REBUILD_RUN_SQL = f"""
WITH m AS ({INGEST_MANIFEST_SQL}),
c AS (
  SELECT count(*) AS files_seen, count(*) FILTER (WHERE status = 'accepted') AS files_loaded,
         count(*) FILTER (WHERE status IN ('unreadable', 'missing_columns')) AS files_failed,
         count(*) FILTER (WHERE status = 'empty') AS files_empty,
         CAST(coalesce(sum(row_count) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS rows_loaded
  FROM m
)
SELECT {_NEXT_BATCH_SQL} AS batch_id, files_seen, files_loaded, files_failed, files_empty, rows_loaded,
       (SELECT count(*) FROM ({_ALL_ACCEPTED["rows"]})) AS rows_processed
FROM c WHERE files_loaded > 0
"""

_PENDING_SQL = f"""
SELECT g.file_path, g.batch_id, m.status, m.row_count
FROM ingest_ledger g LEFT JOIN ({INGEST_MANIFEST_SQL}) m USING (file_path)
WHERE g.state = 'pending'
"""

_PENDING_BATCH = transform_sql(cleaning_sql(
    f"(SELECT p.batch_id, r.* FROM readings r JOIN ({_PENDING_SQL}) p USING (file_path) "
    f"WHERE p.status = 'accepted') AS batch_rows", "batch_id")["clean"], "batch_id")

RESUME_PENDING_BATCH_SQL = f"""
WITH c AS (
  SELECT batch_id, count(*) AS files_seen, count(*) FILTER (WHERE status = 'accepted') AS files_loaded,
         count(*) FILTER (WHERE status IS NULL OR status IN ('unreadable', 'missing_columns')) AS files_failed,
         count(*) FILTER (WHERE status = 'empty') AS files_empty,
         CAST(coalesce(sum(row_count) FILTER (WHERE status = 'accepted'), 0) AS BIGINT) AS rows_loaded
  FROM ({_PENDING_SQL}) GROUP BY batch_id
),
n AS (SELECT batch_id, count(*) AS rows_processed FROM ({_PENDING_BATCH["rows"]}) GROUP BY batch_id)
SELECT c.batch_id, files_seen, files_loaded, files_failed, files_empty, rows_loaded,
       coalesce(rows_processed, 0) AS rows_processed
FROM c LEFT JOIN n USING (batch_id) WHERE files_loaded > 0
"""

LEDGER_RECONCILE_SQL = """
WITH j AS (SELECT g.file_path, g.batch_id, g.state, g.processed_at, l.modified_at, l.file_path AS listed
           FROM ingest_ledger g LEFT JOIN landing_files l USING (file_path))
SELECT file_path, batch_id, 'missing_file' AS issue FROM j WHERE listed IS NULL
UNION ALL SELECT file_path, batch_id, 'rewritten' FROM j WHERE modified_at > processed_at
UNION ALL SELECT file_path, batch_id, 'pending' FROM j WHERE state = 'pending'
"""


_REWRITTEN_SQL = """
SELECT g.file_path, g.batch_id FROM ingest_ledger g JOIN landing_files l USING (file_path)
WHERE g.state = 'committed' AND l.modified_at > g.processed_at
"""

# Accepted files of the batches that loaded an older version of some file.
_REDONE_FILES_SQL = f"""
SELECT g.file_path, g.batch_id, m.row_count FROM ingest_ledger g JOIN ({INGEST_MANIFEST_SQL}) m USING (file_path)
WHERE m.status = 'accepted' AND g.batch_id IN (SELECT batch_id FROM ({_REWRITTEN_SQL}))
"""

_REDONE_ROWS = transform_sql(cleaning_sql(f"(SELECT a.batch_id, r.* FROM readings r JOIN ({_REDONE_FILES_SQL}) a "
                                          f"USING (file_path)) AS batch_rows", "batch_id")["clean"], "batch_id")

RELOAD_REWRITTEN_FILES_SQL = f"""
WITH w AS (SELECT batch_id, count(*) AS files_rewritten FROM ({_REWRITTEN_SQL}) GROUP BY batch_id),
f AS (SELECT batch_id, count(*) AS files_loaded, CAST(sum(row_count) AS BIGINT) AS rows_loaded
      FROM ({_REDONE_FILES_SQL}) GROUP BY batch_id),
n AS (SELECT batch_id, count(*) AS rows_processed FROM ({_REDONE_ROWS["rows"]}) GROUP BY batch_id)
SELECT batch_id, files_rewritten, coalesce(files_loaded, 0) AS files_loaded, coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(rows_processed, 0) AS rows_processed
FROM w LEFT JOIN f USING (batch_id) LEFT JOIN n USING (batch_id)
"""

RECALIBRATE_HISTORY_SQL = f"""
WITH h AS (
  SELECT h.reading_type, h.raw_value AS before, coalesce(h.raw_value * c.mult + c.off, h.raw_value) AS after, min_value, max_value
  FROM ({_HISTORY["rows"]}) h LEFT JOIN calibration_rules c USING (reading_type) LEFT JOIN range_rules g USING (reading_type)
),
f AS (SELECT *, coalesce(before < min_value OR before > max_value, false) AS was,
             coalesce(after < min_value OR after > max_value, false) AS now FROM h)
SELECT reading_type, count(*) AS record_count, avg(before) AS old_avg, avg(after) AS new_avg,
       count(*) FILTER (WHERE now AND NOT was) AS newly_flagged, count(*) FILTER (WHERE was AND NOT now) AS newly_cleared
FROM f GROUP BY reading_type
"""

# Means per series and date without (before) and with (after) the new batch, and the dates it has rows on.
PUBLISHED_CHANGES_SQL = f"""
WITH h AS MATERIALIZED ({_HISTORY["rows"]}),
before AS ({rolling_sql(f"SELECT * FROM h WHERE batch_id <> {_NEXT_BATCH_SQL}")}),
after AS ({rolling_sql("SELECT * FROM h")}),
fresh AS (SELECT DISTINCT sensor_id, reading_type, date, true AS gained FROM h WHERE batch_id = {_NEXT_BATCH_SQL}),
a AS (SELECT after.*, gained, count(gained) OVER (PARTITION BY sensor_id, reading_type ORDER BY date
                                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS reached
      FROM after LEFT JOIN fresh USING (sensor_id, reading_type, date))
SELECT a.sensor_id, a.reading_type, a.date,
       CASE WHEN b.date IS NULL THEN 'added' WHEN gained THEN 'updated' ELSE 'rolling' END AS change,
       b.daily_avg_value AS old_daily_avg, a.daily_avg_value AS new_daily_avg,
       b.rolling_7day_avg AS old_rolling_avg, a.rolling_7day_avg AS new_rolling_avg
FROM a LEFT JOIN before b USING (sensor_id, reading_type, date) WHERE reached > 0
"""

# Recorded files that are still there, each in its committed batch.
_COMMITTED_BATCHES = transform_sql(cleaning_sql(
    f"(SELECT g.batch_id, r.* FROM readings r JOIN ({INGEST_MANIFEST_SQL}) m USING (file_path) "
    f"JOIN ingest_ledger g USING (file_path) WHERE m.status = 'accepted' AND g.state = 'committed') AS batch_rows",
    "batch_id")["clean"], "batch_id")

WITHDRAW_BATCH_SQL = f"""
WITH h AS ({_COMMITTED_BATCHES["rows"]}),
c AS (SELECT date, sensor_id, count(*) AS n,
             count(*) FILTER (WHERE batch_id = (SELECT max(batch_id) FROM ingest_ledger WHERE state = 'committed')) AS removed
      FROM h GROUP BY date, sensor_id)
SELECT date, sensor_id, removed AS rows_removed, n - removed AS rows_left FROM c WHERE removed > 0
"""

# New files, each upload day a batch.
_BACKLOG_SQL = f"""
SELECT m.file_path, m.row_count, CAST(l.modified_at AS DATE) AS upload_date,
       {_NEXT_BATCH_SQL} - 1 + dense_rank() OVER (ORDER BY CAST(l.modified_at AS DATE)) AS batch_id
FROM ({_UNSEEN_MANIFEST_SQL}) m JOIN landing_files l USING (file_path) WHERE m.status = 'accepted'
"""

_BACKLOG_ROWS = transform_sql(cleaning_sql(f"(SELECT a.batch_id, r.* FROM readings r JOIN ({_BACKLOG_SQL}) a "
                                           f"USING (file_path)) AS batch_rows", "batch_id")["clean"], "batch_id")

CATCH_UP_STREAM_SQL = f"""
WITH f AS (SELECT batch_id, upload_date, count(*) AS files_loaded, CAST(sum(row_count) AS BIGINT) AS rows_loaded
           FROM ({_BACKLOG_SQL}) GROUP BY ALL),
n AS (SELECT batch_id, count(*) AS rows_processed, count(*) FILTER (WHERE anomalous_reading) AS anomaly_count
      FROM ({_BACKLOG_ROWS["rows"]}) GROUP BY batch_id)
SELECT batch_id, upload_date, files_loaded, rows_loaded, coalesce(rows_processed, 0) AS rows_processed,
       coalesce(anomaly_count, 0) AS anomaly_count
FROM f LEFT JOIN n USING (batch_id)
"""

# All that compaction reports but the number of files, which depends on their sizes.
CLOSED_MONTHS_SQL = f"""
WITH h AS ({_HISTORY["rows"]})
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT (date, sensor_id)) AS partitions,
       count(*) AS record_count, min(timestamp_dt) AS first_reading, max(timestamp_dt) AS last_reading
FROM h WHERE date < (SELECT date_trunc('month', max(date)) FROM h) GROUP BY 1
"""


def _run(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    t = tables(spark, tables_dir)
    root = new_run_dir(spark, f"run-{mode}")
    return pipeline.run_batch(spark, t.readings, t.listing, t.ledger, t.calibration_rules, t.range_rules,
                              root, LANDING_DIR, mode=mode, settings=SETTINGS)


def incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load files the ledger lacks, transform, assess and publish them, then commit them."""
    return _run(spark, tables_dir, pipeline.INCREMENTAL)


def full_rebuild_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every output from all accepted files as one new committed batch."""
    return _run(spark, tables_dir, pipeline.FULL)


def resume_pending_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish the ledger's pending batch from its recorded files, then mark it committed."""
    return _run(spark, tables_dir, pipeline.RESUME)


def ledger_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after a run appends its newly accepted files under the next batch id."""
    t = tables(spark, tables_dir)
    run_start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    root = new_run_dir(spark, "ledger")
    layout = pipeline.Layout(root)
    current = pipeline.current_ledger(spark, layout, t.ledger)
    unseen = ingest.unseen_files(ingest.discover_files(t.listing, LANDING_DIR), current)
    accepted = ingest.file_manifest(unseen, t.readings).filter(F.col("status") == ingest.ACCEPTED)
    new = ledger.ledger_rows(accepted.select("file_path"), ledger.next_batch_id(current), ledger.COMMITTED, run_start)
    new.checkpoint().write.mode("append").partitionBy("batch_id").parquet(layout.ledger)
    return pipeline.current_ledger(spark, layout)


def ledger_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose file is gone, was rewritten after loading, or whose batch never finished."""
    t = tables(spark, tables_dir)
    return ledger.reconcile(t.ledger, t.listing)


def _assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    manifest = ingest.file_manifest(ingest.discover_files(t.listing, LANDING_DIR), t.readings)
    return history.batch_assignment(manifest, t.ledger)


def _curated_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    rows = history.rows_with_batch(t.readings, _assignment(spark, tables_dir), SETTINGS.broadcast_rows)
    return history.curated_rows(rows, t.calibration_rules, t.range_rules, SETTINGS)


def _new_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed rows of the accepted files the ledger lacks, tagged with the next batch id."""
    t = tables(spark, tables_dir)
    unseen = ingest.unseen_files(ingest.discover_files(t.listing, LANDING_DIR), t.ledger)
    accepted = ingest.file_manifest(unseen, t.readings).filter(F.col("status") == ingest.ACCEPTED)
    assign = accepted.select("file_path", ledger.next_batch_id(t.ledger).cast("bigint").alias("batch_id"))
    rows = history.rows_with_batch(t.readings, assign, SETTINGS.broadcast_rows)
    return history.curated_rows(rows, t.calibration_rules, t.range_rules, SETTINGS)


def curated_batch_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the new batch's transformed rows to its own curated partition; returned as read back."""
    root = new_run_dir(spark, "curated")
    path = f"{root}/curated"
    history.write_curated(_new_batch(spark, tables_dir), path)
    return history.read_curated(spark, path)


def affected_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published (local date, sensor) partitions the new batch touches."""
    return history.touched_partitions(_new_batch(spark, tables_dir))


def history_daily_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and rolling means per series over the curated history of all batches."""
    return daily_rolling(_curated_all(spark, tables_dir), SETTINGS)


def history_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series summary over the curated history of all batches."""
    return rollups.sensor_summary(_curated_all(spark, tables_dir))


def history_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary per date, sensor and type over the curated history of all batches."""
    return rollups.daily_summary(_curated_all(spark, tables_dir))


def day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each local date filled up batch by batch, to decide when late uploads stop to matter."""
    return history.day_completeness(_curated_all(spark, tables_dir))


def history_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality metric table per batch and over all batches, for trend dashboards."""
    return quality.batch_metrics(_curated_all(spark, tables_dir))


def late_file_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the recorded batches, then merge the new batch into that history.

    The partitions the new batch touches, and those whose rolling means it changes, are
    rewritten with all their reading types and recomputed means; the rewritten partitions are
    returned as read back.
    """
    t = tables(spark, tables_dir)
    root = new_run_dir(spark, "upsert")
    curated_path, published_path = f"{root}/curated", f"{root}/published"
    everything = _curated_all(spark, tables_dir)
    new_id = ledger.next_batch_id(t.ledger)
    history.write_curated(everything.filter(F.col("batch_id") != new_id), curated_path, replace_all=True)
    publish(history.publishable(history.read_curated(spark, curated_path), SETTINGS), published_path,
            replace_all=True, clustered=True)
    history.write_curated(everything.filter(F.col("batch_id") == new_id), curated_path)
    stored = history.read_curated(spark, curated_path)
    mine = stored.filter(F.col("batch_id") == new_id)
    parts = history.partitions_to_rewrite(stored, history.touched_partitions(mine), SETTINGS,
                                          SETTINGS.broadcast_rows)
    parts = parts.checkpoint()
    publish(history.rewrite_rows(stored, parts, SETTINGS, SETTINGS.broadcast_rows), published_path,
            clustered=True)
    rewritten = read_published(spark, published_path).join(parts, ["date", "sensor_id"], "left_semi")
    return rewritten.select(*ENRICHED_COLUMNS)


def reload_rewritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the recorded batches, then redo those that loaded an older version of a file; one row per redone batch."""
    t = tables(spark, tables_dir)
    root = new_run_dir(spark, "reload")
    layout = pipeline.Layout(root)
    pipeline.current_ledger(spark, layout, t.ledger)
    recorded = _curated_all(spark, tables_dir).filter(F.col("batch_id") != ledger.next_batch_id(t.ledger))
    history.write_curated(recorded, layout.curated, replace_all=True)
    pipeline.publish_all(spark, layout, SETTINGS)
    return repair.reload_rewritten(
        spark, t.listing, ingest.discover_files(t.listing, LANDING_DIR),
        lambda files: (ingest.file_manifest(files, t.readings, SETTINGS.broadcast_rows), t.readings),
        t.calibration_rules, t.range_rules, root, SETTINGS)


def recalibrate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all batches uncalibrated, then apply the calibration rules; what that changes, per reading type."""
    t = tables(spark, tables_dir)
    root = new_run_dir(spark, "recalibrate")
    layout = pipeline.Layout(root)
    rows = history.rows_with_batch(t.readings, _assignment(spark, tables_dir), SETTINGS.broadcast_rows)
    uncalibrated = history.curated_rows(rows, t.calibration_rules.limit(0), t.range_rules, SETTINGS)
    history.write_curated(uncalibrated, layout.curated, replace_all=True)
    pipeline.publish_all(spark, layout, SETTINGS)
    return repair.recalibrate(spark, t.calibration_rules, t.range_rules, root, SETTINGS)


def published_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily and rolling means that the new batch adds or changes, with old and new value."""
    t = tables(spark, tables_dir)
    layout = pipeline.Layout(new_run_dir(spark, "changes"))
    partials.day_parts(_curated_all(spark, tables_dir)).write.partitionBy("batch_id").parquet(layout.parts)
    new_id = pipeline.next_batch(spark, layout, t.ledger)
    pipeline.record_changes(spark, layout, new_id, SETTINGS)
    return pipeline.read_changes(spark, layout, new_id)


def withdraw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the committed batches, then take the newest back; what that removes per date and sensor."""
    t = tables(spark, tables_dir)
    root = new_run_dir(spark, "withdraw")
    layout = pipeline.Layout(root)
    committed = t.ledger.filter(F.col("state") == ledger.COMMITTED)
    newest = committed.agg(F.max("batch_id")).first()[0]
    pipeline.current_ledger(spark, layout, t.ledger)
    files = _assignment(spark, tables_dir).join(committed.select("file_path"), "file_path", "left_semi")
    rows = history.rows_with_batch(t.readings, files, SETTINGS.broadcast_rows)
    history.write_curated(history.curated_rows(rows, t.calibration_rules, t.range_rules, SETTINGS), layout.curated, replace_all=True)
    pipeline.publish_all(spark, layout, SETTINGS)
    return repair.withdraw(spark, newest or 0, root, SETTINGS)


def catch_up_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work off the files the ledger lacks as a stream, each upload day a batch; one row per day."""
    t = tables(spark, tables_dir)
    return catch_up(spark, ingest.discover_files(t.listing, LANDING_DIR), from_readings(t.listing, t.readings),
                    t.calibration_rules, t.range_rules, new_run_dir(spark, "catch-up"), t.ledger, SETTINGS, days_at_once=28)


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all batches, then merge the files of all months but the newest; one row per closed month."""
    root = new_run_dir(spark, "compact")
    layout = pipeline.Layout(root)
    history.write_curated(_curated_all(spark, tables_dir), layout.curated, replace_all=True)
    pipeline.publish_all(spark, layout, SETTINGS)
    return compaction.compact_closed_months(spark, root, SETTINGS)
