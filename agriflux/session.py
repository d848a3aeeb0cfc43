"""Session conventions shared by every job.

* Instants are ``TimestampType`` values. Local clock text, local dates and local hours are
  derived with ``from_utc_timestamp`` and formatted in a UTC session, so ``use_utc`` pins
  ``spark.sql.session.timeZone`` before a job builds its plan.
* Jobs that write (curated batches, published partitions, reports, ledgers) place their
  folders under the shared folder named by ``spark.checkpoint.dir``; that folder also holds
  ``checkpoint()`` data that cuts long lineages.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; local-time columns are computed explicitly."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that setting
    (a test or a laptop run) gets a fresh folder of its own; a cluster session must name a
    folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="agriflux-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/agriflux-runs/{name}-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting after ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = 1_000_000, bound: DataFrame | None = None) -> DataFrame:
    """Join a lookup table, shipping it to every task only when its size is proven small.

    ``bound`` is a cheap frame whose row count bounds the lookup's (for instance the distinct
    keys of the big side); without it the lookup itself is counted. Beyond the limit the join
    is left to the shuffle strategies, where adaptive execution splits skewed keys.
    """
    probe = small if bound is None else bound
    if row_count_at_most(probe, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it from there.

    Used where several branches of a plan read the same expensive intermediate (the
    deduplicated batch feeds the median, the moments and the main path): each branch then
    scans the written columns instead of repeating the shuffle that made them, and a lost
    executor rereads files rather than recomputing the lineage.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/agriflux-stage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
