"""The ingest ledger: which landing files each run accepted, under which batch id and state.

A ledger row is ``file_path, batch_id, state, processed_at``. Identity is the exact path, so
a file rewritten in place after it was recorded is not loaded again; failed and empty files
are never recorded, so the next run retries them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMITTED = "committed"
PENDING = "pending"
WITHDRAWN = "withdrawn"

LEDGER_SCHEMA = "file_path string, batch_id bigint, state string, processed_at timestamp"


def next_batch_id(ledger: DataFrame) -> Column:
    """One more than the largest recorded batch id (1 for an empty ledger), as a scalar column."""
    return ledger.agg((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).alias("b")).scalar()


def ledger_rows(files: DataFrame, batch_id, state: str, processed_at: dt.datetime) -> DataFrame:
    """Ledger rows for ``files`` (a ``file_path`` frame) under one batch id, state and instant."""
    b = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return files.select(
        "file_path",
        b.cast("bigint").alias("batch_id"),
        F.lit(state).alias("state"),
        F.lit(processed_at).cast("timestamp").alias("processed_at"),
    )


def reconcile(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Ledger rows with problems: ``missing_file``, ``rewritten`` (modified after loading) and ``pending``."""
    joined = ledger.join(listing.select("file_path", "modified_at"), "file_path", "left")
    issues = F.array(
        F.when(F.col("modified_at").isNull(), F.lit("missing_file")),
        F.when(F.col("modified_at") > F.col("processed_at"), F.lit("rewritten")),
        F.when(F.col("state") == F.lit(PENDING), F.lit("pending")),
    )
    return (joined.select("file_path", "batch_id", F.explode(issues).alias("issue"))
            .filter(F.col("issue").isNotNull()))


def pending_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("state") == F.lit(PENDING))
