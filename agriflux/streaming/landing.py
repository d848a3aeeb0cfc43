"""Streams of landing files.

The stream carries files, not rows: each new file goes to exactly one micro-batch, which reads
the footers and rows of its own files with the ordinary readers. So files that arrive late or
differ in their column types are treated as in a scheduled run. Each micro-batch runs the
ordinary batch operators inside ``foreachBatch`` and writes its output
under its own epoch, replacing it on a replay; the checkpoint makes a restarted stream skip
files it has already processed. ``trigger(availableNow=True)`` processes what is there, then
stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agriflux.operators import ingest
from agriflux.operators.ledger import COMMITTED, PENDING, ledger_rows, pending_rows
from agriflux.plans import pipeline
from agriflux.plans.history import rows_with_batch
from agriflux.plans.partials import PARTS_SCHEMA
from agriflux.session import use_utc
from agriflux.settings import Settings
from agriflux.sources.landing import load_landing, with_footers
from agriflux.sinks.tables import overwrite_partitions, replace_batches

# Checks a micro-batch's files and finds their rows: their manifest, and readings that include theirs.
Loader = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

BACKLOG_SCHEMA = "file_path string, row_count bigint, upload_date date, first_batch bigint, batch_id bigint"
ENTRY_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as they arrive directly in ``landing_dir``; their contents are not read here."""
    reader = spark.readStream.format("binaryFile").schema(ENTRY_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir).select("path", "modificationTime", "length")


def load_arrivals(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Manifest of the arrived files, and the rows of those with all required columns."""
    return load_landing(with_footers(files).persist())


def from_readings(listing: DataFrame, readings: DataFrame) -> Loader:
    """A loader for arrivals whose listing and rows are tables."""
    def load(files: DataFrame) -> tuple[DataFrame, DataFrame]:
        listed = listing.join(files, "file_path", "left_semi")
        return ingest.file_manifest(listed, readings), readings

    return load


def _accepted_rows(files: DataFrame, load: Loader) -> DataFrame:
    """Rows of the micro-batch's files that pass the schema gate of their footers."""
    manifest, rows = load(files)
    return ingest.load_batch(rows, manifest)


def file_summary_stream(files: DataFrame, sink_path: str, checkpoint_path: str, load: Loader = load_arrivals,
                        available_now: bool = True) -> StreamingQuery:
    """Per accepted file: rows, distinct sensors and types, least and greatest timestamp text.

    ``files`` is a stream of files (see ``landing_stream``) and ``load`` reads those of a
    micro-batch. Results go to ``sink_path``, one partition per micro-batch.
    """
    def each_batch(batch: DataFrame, epoch: int) -> None:
        summary = ingest.summarize_files(_accepted_rows(batch, load))
        overwrite_partitions(summary.withColumn("epoch", F.lit(epoch).cast("bigint")), sink_path, "epoch")

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_file_summaries(spark: SparkSession, sink_path: str) -> DataFrame:
    return (spark.read.schema("file_path string, total_records bigint, unique_sensors bigint, "
                              "unique_reading_types bigint, earliest_timestamp string, latest_timestamp string, "
                              "epoch bigint")
            .parquet(sink_path).drop("epoch"))


def publishing_stream(files: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame, root: str,
                      checkpoint_path: str, start_ledger: DataFrame | None = None, settings: Settings = Settings(),
                      load: Loader = load_arrivals, available_now: bool = True) -> StreamingQuery:
    """Clean, enrich and publish each micro-batch of newly arrived files as its own batch.

    The job folder ``root`` has the layout of ``agriflux.plans.pipeline`` and may serve scheduled runs
    as well. A micro-batch takes the next free batch id, noted before it is used, so a replay rewrites
    the same batch and no other run takes its id. Files that the ledger records under another batch
    are left out. Curated rows, published partitions and summaries are brought up to date as in a
    scheduled run, and the files are recorded in the ledger last. ``start_ledger`` is the ledger
    that a new job folder continues.
    """
    layout = pipeline.Layout(root)
    pipeline.current_ledger(files.sparkSession, layout, start_ledger)

    def each_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch_id = pipeline.batch_of_epoch(spark, layout, checkpoint_path, epoch)
        others = pipeline.current_ledger(spark, layout).filter(F.col("batch_id") != batch_id).select("file_path")
        accepted = _accepted_rows(batch, load).join(others, "file_path", "left_anti").persist()
        loaded = accepted.select("file_path").distinct()
        pipeline.process_rows(spark, layout, batch_id, accepted, calibration_rules, range_rules, settings)
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        replace_batches(ledger_rows(loaded, batch_id, COMMITTED, stamp), layout.ledger, [batch_id])
        accepted.unpersist()

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _plan_backlog(spark: SparkSession, layout: pipeline.Layout, discovered: DataFrame, load: Loader) -> int | None:
    """Give each upload day of the new files a batch id, oldest first, and reserve it; the first id, or none.

    A plan that was not worked off is continued. One that had reserved nothing yet is made anew.
    """
    ledger = pipeline.current_ledger(spark, layout).checkpoint()
    plan = pipeline.read_rows(spark, layout.backlog, BACKLOG_SCHEMA)
    reserved = plan.join(pending_rows(ledger).select("batch_id"), "batch_id", "left_semi")
    first = reserved.agg(F.max("first_batch")).first()[0]
    if first is None:
        manifest, _ = load(ingest.unseen_files(discovered, ledger))
        new = (manifest.filter(F.col("status") == ingest.ACCEPTED)
               .select("file_path", "row_count", F.to_date("modified_at").alias("upload_date")).checkpoint())
        if new.isEmpty():
            return None
        first = pipeline.next_batch(spark, layout, ledger)
        days = new.select("upload_date").distinct().select(
            "upload_date", F.lit(first).cast("bigint").alias("first_batch"),
            (F.row_number().over(Window.orderBy("upload_date")) + (first - 1)).cast("bigint").alias("batch_id"))
        overwrite_partitions(new.join(days, "upload_date").repartition("batch_id"), layout.backlog, "batch_id")
        plan = pipeline.read_rows(spark, layout.backlog, BACKLOG_SCHEMA)
    unreserved = plan.filter(F.col("first_batch") == first).join(ledger, "file_path", "left_anti")
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    overwrite_partitions(ledger_rows(unreserved, F.col("batch_id"), PENDING, stamp), layout.ledger, "batch_id")
    return first


def catch_up(spark: SparkSession, discovered: DataFrame, load: Loader, calibration_rules: DataFrame, range_rules: DataFrame,
             root: str, start_ledger: DataFrame | None = None, settings: Settings = Settings(),
             days_at_once: int = 7) -> DataFrame:
    """Work off all new landing files as a stream, each upload day (UTC) as a batch of its own.

    The ledger holds the files of all days as pending before the first is loaded, so scheduled runs leave
    them alone and take later batch ids. A micro-batch brings up to ``days_at_once`` days; they are published
    and committed together. After a stop, the next call goes on with the days still pending, and nothing is
    lost or doubled. Returns one row per day: its files and rows, transformed rows, and anomalies.
    """
    use_utc(spark)
    layout = pipeline.Layout(root)
    pipeline.current_ledger(spark, layout, start_ledger)
    first = _plan_backlog(spark, layout, discovered, load)

    def each_batch(announced: DataFrame, epoch: int) -> None:
        session = announced.sparkSession
        waiting = (pending_rows(pipeline.current_ledger(session, layout))
                   .join(announced.select("batch_id").distinct(), "batch_id", "left_semi").checkpoint())
        batches = sorted(r["batch_id"] for r in waiting.select("batch_id").distinct().collect())
        if not batches:
            return
        _, readings = load(discovered.join(waiting.select("file_path"), "file_path", "left_semi"))
        rows = rows_with_batch(readings, waiting.select("file_path", "batch_id"), settings.broadcast_rows)
        pipeline.process_batches(session, layout, batches, rows, calibration_rules, range_rules, settings)
        overwrite_partitions(waiting.withColumn("state", F.lit(COMMITTED)), layout.ledger, "batch_id")

    if first is not None:
        (spark.readStream.schema(BACKLOG_SCHEMA).option("maxFilesPerTrigger", days_at_once).parquet(layout.backlog)
         .writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/backlog_stream")
         .trigger(availableNow=True).start().awaitTermination())
    done = pipeline.read_rows(spark, layout.parts, PARTS_SCHEMA).groupBy("batch_id").agg(
        F.sum("records").alias("rows_processed"), F.sum("anomalies").alias("anomaly_count"))
    return (pipeline.read_rows(spark, layout.backlog, BACKLOG_SCHEMA).filter(F.col("first_batch") == F.lit(first))
            .groupBy("batch_id", "upload_date").agg(F.count("*").alias("files_loaded"), F.sum("row_count").alias("rows_loaded"))
            .join(done, "batch_id", "left").fillna(0, ["rows_processed", "anomaly_count"]))
