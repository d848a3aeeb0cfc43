"""Plain table writes: summaries, quarantine lists, metric reports and ledgers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` (Snappy, Spark's default codec)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(*partition_columns)
     .parquet(path))


def replace_batches(df: DataFrame, path: str, batches: Sequence[int], key: str = "batch_id") -> None:
    """Replace what the table holds of the given batches; one without rows in ``df`` keeps none."""
    if len(batches) == 1:
        overwrite_table(df.drop(key), f"{path}/{key}={batches[0]}")
        return
    for batch in batches:
        overwrite_table(df.limit(0).drop(key), f"{path}/{key}={batch}")
    overwrite_partitions(df, path, key)


def write_metric_csv(metrics: DataFrame, path: str) -> None:
    """One CSV file with header ``metric,value`` and no index column; the table is small.

    Whitespace is kept, so a type name with a trailing space stays its own metric.
    """
    (metrics.select("metric", "value").coalesce(1)
     .write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
