"""Scheduled runs of the whole job: load new landing files, transform, assess, publish, commit.

Layout of a job folder (``root``):

* ``ledger/batch_id=N``          ledger rows, seeded once from the ledger the job starts from
* ``curated/batch_id=N``         transformed rows of each batch
* ``parts/batch_id=N``           partial aggregates of each batch, merged into means and summaries
* ``unpublished/batch_id=N``     partitions that a stopped run may have left out of date
* ``changes/batch_id=N``         daily and rolling means that a batch added or changed
* ``withdrawn/batch_id=N``       what taking a batch back removed
* ``epochs``                     which batch each micro-batch of a stream became
* ``published/date=D/sensor_id=S`` enriched readings served to analysts
* ``compacted``                  local dates published whole, as few large files
* ``backlog/batch_id=N``         files of an upload day that a stream is to load
* ``daily_summary``, ``sensor_summary``  summary tables over the whole history
* ``quarantine/files/batch_id=N``  failed files with reasons (retried by the next run)
* ``quarantine/rows/batch_id=N``   cleaned rows whose timestamp does not parse
* ``reports/batch_id=N``           the batch's metric CSV
* ``rebuilds``                     when full rebuilds started and finished

Every write replaces only what its own batches had, and the ledger is written last, so a run that
stops part-way is simply run again: the same files form the same batch id, which overwrites rather
than adds, and nothing is lost or doubled. A full rebuild replaces history before it is done, so one
that stopped is finished first by whatever run comes next. Readings of earlier batches are read only
for the published partitions that change. Each stage reads the copy written before it, which cuts the
lineage; a lost executor recomputes from files, not from the start of the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from agriflux.operators import ingest
from agriflux.operators.cleaning import clean_readings
from agriflux.operators.ledger import COMMITTED, LEDGER_SCHEMA, WITHDRAWN, ledger_rows, pending_rows
from agriflux.operators.quality import quality_metrics
from agriflux.operators.timeops import bad_timestamp_rows
from agriflux.plans.history import (
    CURATED_COLUMNS,
    partitions_to_rewrite,
    publishable,
    read_curated,
    touched_partitions,
    write_curated,
)
from agriflux.plans.partials import (
    PARTS_SCHEMA,
    day_parts,
    mean_changes,
    merged_daily_summary,
    merged_rolling,
    merged_sensor_summary,
)
from agriflux.plans.transform import rows_from_cleaned
from agriflux.session import lookup_join, materialize, use_utc
from agriflux.settings import DATA_COLUMNS, Settings
from agriflux.sinks.published import publish, publish_whole_day
from agriflux.sinks.tables import overwrite_partitions, overwrite_table, replace_batches, write_metric_csv

RUN_SCHEMA = ("batch_id bigint, files_seen bigint, files_loaded bigint, files_failed bigint, "
              "files_empty bigint, rows_loaded bigint, rows_processed bigint")

EPOCHS_SCHEMA = "stream string, epoch bigint, batch_id bigint"
CHANGES_SCHEMA = ("sensor_id string, reading_type string, date date, change string, old_daily_avg double, "
                  "new_daily_avg double, old_rolling_avg double, new_rolling_avg double")
COMPACTED_SCHEMA = "date date, finished boolean"
UNPUBLISHED_SCHEMA = "date date, sensor_id string, batch_id bigint"

INCREMENTAL = "incremental"
FULL = "full"
RESUME = "resume"


@dataclass(frozen=True)
class Layout:
    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def parts(self) -> str:
        return f"{self.root}/parts"

    @property
    def unpublished(self) -> str:
        return f"{self.root}/unpublished"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def withdrawn(self) -> str:
        return f"{self.root}/withdrawn"

    @property
    def epochs(self) -> str:
        return f"{self.root}/epochs"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def backlog(self) -> str:
        return f"{self.root}/backlog"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def daily_summary(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def sensor_summary(self) -> str:
        return f"{self.root}/sensor_summary"

    @property
    def failed_files(self) -> str:
        return f"{self.root}/quarantine/files"

    @property
    def bad_rows(self) -> str:
        return f"{self.root}/quarantine/rows"

    @property
    def rebuilds(self) -> str:
        return f"{self.root}/rebuilds"

    def report(self, batch_id: int) -> str:
        return f"{self.root}/reports/batch_id={batch_id}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the job folder, empty before its first write."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def next_batch(spark: SparkSession, layout: Layout, ledger: DataFrame) -> int:
    """A batch id that neither the ledger nor a stream has taken."""
    taken = ledger.select("batch_id").union(read_rows(spark, layout.epochs, EPOCHS_SCHEMA).select("batch_id"))
    return taken.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).first()[0]


def batch_of_epoch(spark: SparkSession, layout: Layout, stream: str, epoch: int) -> int:
    """The batch that a stream's micro-batch became, or a new id, noted before it is used."""
    known = read_rows(spark, layout.epochs, EPOCHS_SCHEMA).filter((F.col("stream") == stream) & (F.col("epoch") == epoch))
    if found := known.first():
        return found["batch_id"]
    batch = next_batch(spark, layout, current_ledger(spark, layout))
    spark.createDataFrame([(stream, epoch, batch)], EPOCHS_SCHEMA).write.mode("append").parquet(layout.epochs)
    return batch


def current_ledger(spark: SparkSession, layout: Layout, start: DataFrame | None = None) -> DataFrame:
    """The job folder's ledger; on first use it is seeded with ``start`` (the ledger to continue)."""
    if not _exists(spark, layout.ledger):
        seed = start if start is not None else spark.createDataFrame([], LEDGER_SCHEMA)
        seed.select("file_path", "batch_id", "state", "processed_at").write.mode("overwrite") \
            .partitionBy("batch_id").parquet(layout.ledger)
    return spark.read.schema(LEDGER_SCHEMA).option("basePath", layout.ledger).parquet(layout.ledger) \
        .select("file_path", "batch_id", "state", "processed_at")


def _note_rebuild(spark: SparkSession, layout: Layout, change: int) -> None:
    """Note the start (1) or the end (-1) of a full rebuild."""
    spark.createDataFrame([(change,)], "change int").write.mode("append").parquet(layout.rebuilds)


def _rebuild_unfinished(spark: SparkSession, layout: Layout) -> bool:
    return _exists(spark, layout.rebuilds) and spark.read.parquet(layout.rebuilds).agg(F.sum("change")).first()[0] > 0


def _counters(files: DataFrame) -> dict:
    st = F.col("status")
    row = files.agg(
        F.count(F.lit(1)).alias("files_seen"),
        F.count_if(st == ingest.ACCEPTED).alias("files_loaded"),
        F.count_if(st.isNull() | st.isin(*ingest.FAILED)).alias("files_failed"),
        F.count_if(st == ingest.EMPTY).alias("files_empty"),
        F.coalesce(F.sum(F.when(st == ingest.ACCEPTED, F.col("row_count"))), F.lit(0)).alias("rows_loaded"),
    ).first()
    return row.asDict()


def _failed(files: DataFrame) -> DataFrame:
    reason = (F.when(F.col("status").isNull(), F.lit("file no longer in the landing folder"))
              .when(F.col("status") == ingest.UNREADABLE, F.lit("no readable Parquet footer"))
              .when(F.col("status") == ingest.NOT_LOADABLE, F.lit("cells or rows that cannot be read"))
              .otherwise(F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", "))))
    return (files.filter(F.col("status").isNull() | F.col("status").isin(*ingest.FAILED))
            .select("file_path", F.coalesce("status", F.lit("missing_file")).alias("status"), reason.alias("reason")))


# Checks listed files and finds their rows: the manifest of the files, and readings that include theirs.
Loader = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def run_batch(spark: SparkSession, readings: DataFrame, listing: DataFrame, start_ledger: DataFrame,
              calibration_rules: DataFrame, range_rules: DataFrame, root: str, landing_dir: str,
              mode: str = INCREMENTAL, settings: Settings = Settings(), commit: bool = True,
              run_start: dt.datetime | None = None) -> DataFrame:
    """One run over a landing folder whose listing and rows are tables; see ``run_files``."""
    def load(files: DataFrame) -> tuple[DataFrame, DataFrame]:
        return ingest.file_manifest(files, readings, settings.broadcast_rows), readings

    return run_files(spark, ingest.discover_files(listing, landing_dir), load, start_ledger, calibration_rules,
                     range_rules, root, mode, settings, commit, run_start)


def run_files(spark: SparkSession, discovered: DataFrame, load: Loader, start_ledger: DataFrame | None,
              calibration_rules: DataFrame, range_rules: DataFrame, root: str, mode: str = INCREMENTAL,
              settings: Settings = Settings(), commit: bool = True, run_start: dt.datetime | None = None) -> DataFrame:
    """One run over discovered landing files; returns one row per batch processed (none when idle).

    ``mode``: ``incremental`` loads accepted files the ledger lacks; ``full`` rebuilds every
    output from all accepted files but withdrawn ones as one new batch and rewrites the ledger; ``resume``
    finishes the ledger's pending batch from its recorded files. ``commit=False`` does all
    writes but leaves the ledger unchanged (a dry run; running again repeats the same batch).
    A pending batch without any loadable file is reported with zeros and committed; a rebuild
    without one is reported and changes nothing. Only the files in question are checked and read.
    """
    use_utc(spark)
    layout = Layout(root)
    unfinished = _rebuild_unfinished(spark, layout)
    mode = FULL if unfinished else mode
    run_start = run_start or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger = current_ledger(spark, layout, start_ledger)
    if mode == RESUME:
        wanted = pending_rows(ledger).select("file_path", "batch_id")
        found = discovered.join(wanted.select("file_path"), "file_path", "left_semi")
    elif mode == FULL:
        found = ingest.unseen_files(discovered, ledger.filter(F.col("state") == WITHDRAWN))
    elif mode == INCREMENTAL:
        found = ingest.unseen_files(discovered, ledger)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    manifest, readings = load(found)
    manifest = manifest.persist()
    if mode == RESUME:
        ids = [r[0] for r in wanted.select("batch_id").distinct().orderBy("batch_id").collect()]
        plans = [(b, wanted.filter(F.col("batch_id") == b).select("file_path").join(manifest, "file_path", "left"))
                 for b in ids]
    else:
        plans = [(next_batch(spark, layout, ledger), manifest)]

    results = []
    for batch_id, files in plans:
        stats = _counters(files)
        if stats["files_loaded"] == 0 and mode == INCREMENTAL:
            replace_batches(_tagged(_failed(files), batch_id), layout.failed_files, [batch_id])
            continue
        rows = 0
        if stats["files_loaded"]:
            if mode == FULL and not unfinished:
                _note_rebuild(spark, layout, 1)
            rows = _process(spark, layout, batch_id, files, readings, calibration_rules, range_rules,
                            settings, replace_all=(mode == FULL))
            if mode != FULL:
                record_changes(spark, layout, batch_id, settings)
        if commit and (stats["files_loaded"] or mode != FULL):
            _commit(spark, layout, ledger, batch_id, files, mode, run_start)
            if mode == FULL:
                _note_rebuild(spark, layout, -1)
        results.append((batch_id, stats["files_seen"], stats["files_loaded"], stats["files_failed"],
                        stats["files_empty"], int(stats["rows_loaded"]), rows))
    manifest.unpersist()
    return spark.createDataFrame(results, RUN_SCHEMA)


def _tagged(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _process(spark: SparkSession, layout: Layout, batch_id: int, files: DataFrame, readings: DataFrame,
             calibration_rules: DataFrame, range_rules: DataFrame, settings: Settings,
             replace_all: bool) -> int:
    replace_batches(_tagged(_failed(files), batch_id), layout.failed_files, [batch_id])
    accepted = files.filter(F.col("status") == ingest.ACCEPTED).select("file_path")
    batch = ingest.rows_of_files(readings, accepted, settings.broadcast_rows)
    return process_rows(spark, layout, batch_id, batch, calibration_rules, range_rules, settings, replace_all)


def process_rows(spark: SparkSession, layout: Layout, batch_id: int, batch: DataFrame,
                 calibration_rules: DataFrame, range_rules: DataFrame, settings: Settings = Settings(),
                 replace_all: bool = False) -> int:
    """Transform one loaded batch and publish it; returns the number of transformed rows."""
    done = process_batches(spark, layout, [batch_id], _tagged(batch, batch_id), calibration_rules, range_rules,
                           settings, replace_all)
    return done.get(batch_id, 0)


def process_batches(spark: SparkSession, layout: Layout, batches: Sequence[int], rows: DataFrame,
                    calibration_rules: DataFrame, range_rules: DataFrame, settings: Settings = Settings(),
                    replace_all: bool = False) -> dict[int, int]:
    """Transform loaded batches (tagged ``batch_id``), each alone, in place of what they had before.

    Quarantines unparsable rows, brings all outputs up to date (see ``replace_history``) and writes each
    batch's metric CSV. Returns the number of transformed rows of each batch that has any.
    """
    cleaned = clean_readings(rows, settings, by=("batch_id",), keep_instant=True)
    replace_batches(bad_timestamp_rows(cleaned).select("batch_id", *DATA_COLUMNS, *settings.extra_names),
                    layout.bad_rows, batches)
    curated = rows_from_cleaned(cleaned, calibration_rules, range_rules, settings, by=("batch_id",))
    replace_history(spark, layout, batches, curated.select(*CURATED_COLUMNS, *settings.extra_names), settings, replace_all)
    mine = read_curated(spark, layout.curated, settings)
    for batch_id in batches:
        write_metric_csv(quality_metrics(mine.filter(F.col("batch_id") == batch_id)), layout.report(batch_id))
    counts = read_rows(spark, layout.parts, PARTS_SCHEMA).filter(F.col("batch_id").isin(*batches))
    return dict(counts.groupBy("batch_id").agg(F.sum("records")).collect())


def replace_history(spark: SparkSession, layout: Layout, batches: Sequence[int], curated: DataFrame,
                    settings: Settings = Settings(), replace_all: bool = False) -> None:
    """Put transformed rows in place of those that ``batches`` had, and bring all outputs up to date.

    Republishes the partitions that their old or new rows touch and later days whose rolling means
    change, and refreshes both summaries from partial aggregates. The partitions of the old rows are
    noted before anything is replaced, so that a retry after a stop still mends them. ``replace_all``
    drops all other batches.
    """
    if replace_all:
        write_curated(curated, layout.curated, replace_all=True)
        publish_all(spark, layout, settings)
        return
    mine = F.col("batch_id").isin(*batches)
    (read_rows(spark, layout.parts, PARTS_SCHEMA).filter(mine).select("date", "sensor_id", "batch_id").distinct()
     .write.mode("append").partitionBy("batch_id").parquet(layout.unpublished))
    replace_batches(curated, layout.curated, batches)
    history = read_curated(spark, layout.curated, settings)
    replace_batches(day_parts(history.filter(mine)), layout.parts, batches)
    history, parts = read_curated(spark, layout.curated, settings), read_rows(spark, layout.parts, PARTS_SCHEMA)
    touched = (touched_partitions(parts.filter(mine))
               .union(touched_partitions(read_rows(spark, layout.unpublished, UNPUBLISHED_SCHEMA).filter(mine)))
               .distinct().checkpoint())
    republish(layout, history, parts, touched, settings)
    write_summaries(layout, parts)
    for batch_id in batches:
        overwrite_table(spark.createDataFrame([], "date date, sensor_id string"), f"{layout.unpublished}/batch_id={batch_id}")


def publish_all(spark: SparkSession, layout: Layout, settings: Settings = Settings()) -> None:
    """Make every output anew from the curated history."""
    history = read_curated(spark, layout.curated, settings)
    day_parts(history).write.mode("overwrite").partitionBy("batch_id").parquet(layout.parts)
    parts = read_rows(spark, layout.parts, PARTS_SCHEMA)
    publish(publishable(history, settings, daily=merged_rolling(parts, settings)), layout.published,
            settings.partition_columns, replace_all=True, clustered=True)
    if _exists(spark, layout.compacted):
        overwrite_table(spark.createDataFrame([], COMPACTED_SCHEMA), layout.compacted)
    write_summaries(layout, parts)


def record_changes(spark: SparkSession, layout: Layout, batch_id: int, settings: Settings = Settings()) -> None:
    """Keep which published means a batch added or changed, for tables that follow them; a retry replaces the list."""
    parts = read_rows(spark, layout.parts, PARTS_SCHEMA)
    overwrite_table(mean_changes(parts, batch_id, settings), f"{layout.changes}/batch_id={batch_id}")


def read_changes(spark: SparkSession, layout: Layout, batch_id: int) -> DataFrame:
    """What ``record_changes`` kept of a batch."""
    return read_rows(spark, f"{layout.changes}/batch_id={batch_id}", CHANGES_SCHEMA)


def write_summaries(layout: Layout, parts: DataFrame) -> None:
    """Replace both summary tables, merged from the partial aggregates of all batches."""
    overwrite_table(merged_daily_summary(parts), layout.daily_summary)
    overwrite_table(merged_sensor_summary(parts), layout.sensor_summary)


def publish_days(layout: Layout, history: DataFrame, parts: DataFrame, dates: Sequence[dt.date], settings: Settings = Settings(),
                 write: Callable[[DataFrame, dt.date], None] | None = None) -> None:
    """Publish whole local dates anew from the curated history, each as few large files unless ``write`` differs.

    Rows are enriched once for all dates; each date is then one small copy, several at a time.
    """
    if not dates:
        return
    write = write or (lambda rows, date: publish_whole_day(rows, layout.published, date))
    days = F.col("date").isin(*dates)
    rows = materialize(publishable(history.filter(days), settings, daily=merged_rolling(parts, settings).filter(days)))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda date: write(rows.filter(F.col("date") == date), date), dates))


def republish(layout: Layout, history: DataFrame, parts: DataFrame, touched: DataFrame, settings: Settings) -> None:
    """Rewrite the published partitions that a change to the ``touched`` ones reaches.

    Means come from the partial aggregates of the touched sensors, rows from the rewritten partitions
    alone. A date that was compacted is written whole again, and so is one of which a partition
    has no rows left.
    """
    most, keys, spark = settings.broadcast_rows, ["date", "sensor_id"], parts.sparkSession
    sensors = lookup_join(parts, touched.select("sensor_id").distinct(), "sensor_id", "left_semi", max_rows=most)
    changed = partitions_to_rewrite(sensors, touched, settings, most).checkpoint()
    whole = [r["date"] for r in read_rows(spark, layout.compacted, COMPACTED_SCHEMA).select("date").distinct()
             .join(changed.union(touched), "date", "left_semi").collect()]
    apart = ~F.col("date").isin(*whole) if whole else F.lit(True)
    changed = changed.filter(apart)
    first, last = changed.agg(F.min("date"), F.max("date")).first()
    if first is not None:
        rows = lookup_join(history.filter(F.col("date").between(first, last)), changed, keys, "left_semi", max_rows=most)
        publish(publishable(rows, settings, daily=merged_rolling(sensors, settings)), layout.published,
                settings.partition_columns, clustered=True)
    emptied = [r["date"] for r in touched.filter(apart).join(parts, keys, "left_anti").select("date").distinct().collect()]
    if emptied and tuple(settings.partition_columns) != ("date", "sensor_id"):
        publish(publishable(history, settings, daily=merged_rolling(parts, settings)), layout.published,
                settings.partition_columns, replace_all=True, clustered=True)
        return
    publish_days(layout, history, parts, emptied, settings, lambda rows, date: publish(
        rows.drop("date"), f"{layout.published}/date={date}", ["sensor_id"], replace_all=True))
    publish_days(layout, history, parts, whole, settings)


def _commit(spark: SparkSession, layout: Layout, ledger: DataFrame, batch_id: int, files: DataFrame,
            mode: str, run_start: dt.datetime) -> None:
    """Record the batch in the ledger, the last write of a run."""
    if mode == RESUME:
        rows = (ledger.filter(F.col("batch_id") == batch_id)
                .withColumn("state", F.lit(COMMITTED)))
        overwrite_partitions(rows.checkpoint(), layout.ledger, "batch_id")
        return
    accepted = files.filter(F.col("status") == ingest.ACCEPTED).select("file_path")
    new = ledger_rows(accepted, batch_id, COMMITTED, run_start)
    if mode == FULL:
        new.union(ledger.filter(F.col("state") == WITHDRAWN).select(new.columns)).checkpoint().write.mode("overwrite").partitionBy("batch_id").parquet(layout.ledger)
    else:
        overwrite_partitions(new, layout.ledger, "batch_id")
