"""Landing files that bring readings which another file already brought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.session import lookup_join, materialize

READING_KEYS = ("sensor_id", "reading_type", "instant")


def overlapping_uploads(readings: DataFrame, files: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Pairs of files with readings in common: the later file, the earlier one, and the share it repeats.

    ``readings`` has ``file_path`` and the keys of a reading; one with a null key doesn't count. ``files``
    has ``file_path, modified_at``; of two files changed at once, the greater path is the later. Readings
    are first counted per set of files that hold them, so pairs are formed per set and not per reading.
    """
    rows = lookup_join(readings.na.drop(subset=list(READING_KEYS)), files.select("file_path", "modified_at"),
                       "file_path", "inner", max_rows=max_rows)
    holders = F.array_sort(F.collect_set(F.struct("modified_at", "file_path")))
    sets = materialize(rows.groupBy(*READING_KEYS).agg(holders.alias("files"))
                       .groupBy("files").agg(F.count(F.lit(1)).alias("readings")))
    totals = (sets.select(F.explode("files.file_path").alias("file_path"), "readings")
              .groupBy("file_path").agg(F.sum("readings").alias("readings")))
    placed = sets.filter(F.size("files") > 1).select(F.posexplode("files.file_path").alias("place", "file_path"), "files", "readings")
    pairs = (placed.select("file_path", F.explode(F.slice("files.file_path", F.lit(1), F.col("place"))).alias("earlier_file_path"), "readings")
             .groupBy("file_path", "earlier_file_path").agg(F.sum("readings").alias("shared_readings")))
    return pairs.join(totals, "file_path").select(
        "file_path", "earlier_file_path", "readings", "shared_readings",
        (F.col("shared_readings") * 100.0 / F.col("readings")).alias("shared_pct"))
