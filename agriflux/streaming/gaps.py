"""Alerts on series that were silent before their newest reading, from a stream of readings.

The gap before a series' newest hour depends only on its two newest hours with readings, in
whatever order readings arrive. So the stream keeps these two for each series, never the hours
before them, and its state grows with the number of series alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agriflux.operators.cleaning import drop_incomplete
from agriflux.operators.quality import newest_gaps, newest_hours
from agriflux.operators.timeops import localize_time, with_hour_start
from agriflux.settings import SERIES_KEYS
from agriflux.sinks.tables import overwrite_partitions, overwrite_table

HOURS = "sensor_id string, reading_type string, hour_start timestamp"


def _hours_path(root: str, epoch: int) -> str:
    """Where the hours known after a micro-batch are kept, until the second one after it takes their place."""
    return f"{root}/hours/{epoch % 2}"


def _read_hours(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """The newest hours known after micro-batch ``epoch``; none before the first."""
    if epoch < 0:
        return spark.createDataFrame([], HOURS)
    return spark.read.schema(HOURS).parquet(_hours_path(root, epoch))


def gap_alert_stream(readings: DataFrame, root: str, checkpoint_path: str, zone: str,
                     available_now: bool = True) -> StreamingQuery:
    """Alert, per micro-batch, on its series that now have a gap before their newest hour.

    Alerts go to ``root/alerts``, one partition per micro-batch. Incomplete rows and unparsable
    timestamps are left out. Each micro-batch writes its hours beside those of the one before, so
    a replay after a failure starts from the same state and loses or repeats nothing. Older ones are
    written over: however long the stream runs, two copies of the state are kept.
    """
    def each_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        hours = with_hour_start(localize_time(drop_incomplete(batch), zone), zone)
        arrived = newest_hours(hours).persist()
        overwrite_table(newest_hours(_read_hours(spark, root, epoch - 1).unionByName(arrived)), _hours_path(root, epoch))
        alerts = newest_gaps(_read_hours(spark, root, epoch)).join(arrived, list(SERIES_KEYS), "left_semi")
        overwrite_partitions(alerts.withColumn("epoch", F.lit(epoch).cast("bigint")), f"{root}/alerts", "epoch")
        arrived.unpersist()

    writer = readings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The gaps that stand after the newest micro-batch."""
    states = spark.read.schema(HOURS).option("recursiveFileLookup", True).parquet(f"{root}/hours")
    return newest_gaps(newest_hours(states))
