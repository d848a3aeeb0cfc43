"""File-level checks of a landing folder.

The listing (``landing_files`` shape) carries each entry's footer columns and physical types,
so the schema gate needs no second read of the data. Row-level facts per file (row counts,
null profiles, ranges) are partial aggregates by ``file_path`` over the readings; a file's
rows are combined map-side before the shuffle, so a very large file is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriflux.functions.timestamps import parses
from agriflux.session import lookup_join
from agriflux.settings import DATA_COLUMNS, EXPECTED_FOOTER_TYPES, NUMERIC_FOOTER_TYPES, REQUIRED_COLUMNS

ACCEPTED = "accepted"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
UNREADABLE = "unreadable"
NOT_LOADABLE = "not_loadable"
FAILED = (UNREADABLE, MISSING_COLUMNS, NOT_LOADABLE)


def is_discovered(path: Column, landing_dir: str) -> Column:
    """A non-recursive ``*.parquet`` listing: directly in the folder, lower-case extension."""
    prefix = landing_dir.rstrip("/") + "/"
    name = F.substring(path, len(prefix) + 1, 1 << 20)
    return path.startswith(prefix) & ~name.contains("/") & path.endswith(".parquet")


def discover_files(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Entries a ``*.parquet`` glob of the folder sees, zero-byte and unreadable ones included."""
    return listing.filter(is_discovered(F.col("file_path"), landing_dir))


def unseen_files(discovered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Discovered files whose exact path no ledger row holds, in any state."""
    return discovered.join(ledger.select("file_path"), "file_path", "left_anti")


def _missing_required(footer: Column) -> Column:
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.array_sort(F.array_except(required, footer))


def with_required_columns(listing: DataFrame) -> DataFrame:
    """Files whose footer is readable and has every required column."""
    return listing.filter(F.size(_missing_required(F.col("footer_columns"))) == 0)


def _type_mismatches(columns: Column, types: Column) -> Column:
    def wrong(name: Column, kind: Column) -> Column:
        cond = F.lit(False)
        for col, expected in EXPECTED_FOOTER_TYPES.items():
            cond = cond | ((name == F.lit(col)) & (kind != F.lit(expected)))
        return F.when(cond, name)

    flagged = F.zip_with(columns, types, wrong)
    found = F.array_sort(F.array_distinct(F.filter(flagged, lambda n: n.isNotNull())))
    return F.coalesce(found, F.array().cast("array<string>"))


def rows_per_file(readings: DataFrame) -> DataFrame:
    return readings.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))


def file_manifest(discovered: DataFrame, readings: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Status of each discovered file: accepted, empty, missing_columns or unreadable.

    Columns: ``file_path, status, row_count, missing_columns, type_mismatches`` plus the
    listing columns ``size_bytes, modified_at, footer_columns, footer_types``. Only rows of these
    files are counted.
    """
    return manifest_of(discovered, rows_per_file(rows_of_files(readings, discovered, max_broadcast_rows)))


def manifest_of(discovered: DataFrame, counts: DataFrame) -> DataFrame:
    """``file_manifest`` from known row counts (``file_path, row_count``)."""
    joined = discovered.join(counts, "file_path", "left")
    footer = F.col("footer_columns")
    missing = _missing_required(footer)
    status = (F.when(footer.isNull(), F.lit(UNREADABLE))
              .when(F.size(missing) > 0, F.lit(MISSING_COLUMNS))
              .when(F.coalesce(F.col("row_count"), F.lit(0)) == 0, F.lit(EMPTY))
              .otherwise(F.lit(ACCEPTED)))
    return joined.select(
        "file_path",
        status.alias("status"),
        F.when(footer.isNotNull(), F.coalesce(F.col("row_count"), F.lit(0))).cast("bigint").alias("row_count"),
        F.when(footer.isNotNull(), missing).alias("missing_columns"),
        F.when(footer.isNotNull(), _type_mismatches(footer, F.col("footer_types"))).alias("type_mismatches"),
        "size_bytes", "modified_at", "footer_columns", "footer_types",
    )


def failed_reason(manifest: DataFrame) -> DataFrame:
    """Failed files with a readable reason, to be set aside and retried by the next run."""
    reason = (F.when(F.col("status") == UNREADABLE, F.lit("no readable Parquet footer"))
              .otherwise(F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", "))))
    return (manifest.filter(F.col("status").isin(UNREADABLE, MISSING_COLUMNS))
            .select("file_path", "status", reason.alias("reason")))


def load_counters(manifest: DataFrame) -> DataFrame:
    """One row: files loaded, rows loaded, files failed, empty files, rows skipped (always 0)."""
    st = F.col("status")
    return manifest.agg(
        F.count_if(st == ACCEPTED).alias("files_loaded"),
        F.coalesce(F.sum(F.when(st == ACCEPTED, F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.count_if(st.isin(UNREADABLE, MISSING_COLUMNS)).alias("files_failed"),
        F.count_if(st == EMPTY).alias("files_empty"),
        F.lit(0).cast("bigint").alias("rows_skipped"),
    )


def rows_of_files(readings: DataFrame, files: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """The readings rows of the given files (a ``file_path`` frame), repeats included."""
    keys = files.select("file_path").distinct()
    return lookup_join(readings, keys, "file_path", "left_semi", max_rows=max_broadcast_rows,
                       bound=files.select("file_path"))


def load_batch(readings: DataFrame, manifest: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of the accepted files of a manifest: ``file_path`` and the seven data columns."""
    accepted = manifest.filter(F.col("status") == ACCEPTED)
    return rows_of_files(readings, accepted, max_broadcast_rows).select("file_path", *DATA_COLUMNS)


def checked_files(manifest: DataFrame) -> DataFrame:
    """Files that pass the schema gate (accepted or empty)."""
    return manifest.filter(F.col("status").isin(ACCEPTED, EMPTY))


def file_null_profile(readings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Null cells per required column for every file past the schema gate (NaN is not null)."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in REQUIRED_COLUMNS]
    per_file = readings.groupBy("file_path").agg(*aggs)
    files = checked_files(manifest).select("file_path")
    out = files.join(per_file, "file_path", "left")
    counts = [F.coalesce(F.col(f"missing_{c}"), F.lit(0)).cast("bigint").alias(f"missing_{c}") for c in REQUIRED_COLUMNS]
    total = sum((F.coalesce(F.col(f"missing_{c}"), F.lit(0)) for c in REQUIRED_COLUMNS), F.lit(0))
    return out.select("file_path", F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                      *counts, total.cast("bigint").alias("missing_total"))


def file_value_ranges(readings: DataFrame, manifest: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per accepted file and exact reading type: min and max value (NaN ranks highest), rows."""
    rows = rows_of_files(readings, manifest.filter(F.col("status") == ACCEPTED), max_broadcast_rows)
    return rows.groupBy("file_path", "reading_type").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("row_count"),
    )


def file_ingest_summary(readings: DataFrame, manifest: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per accepted file: rows, distinct sensors and types, least and greatest timestamp text."""
    rows = rows_of_files(readings, manifest.filter(F.col("status") == ACCEPTED), max_broadcast_rows)
    return summarize_files(rows)


def summarize_files(rows: DataFrame) -> DataFrame:
    """The summary of each file, from one of each of its series.

    Distinct sensors and types are counted among the series: counted among the rows, every row would be
    sorted three times over.
    """
    series = rows.groupBy("file_path", "sensor_id", "reading_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )
    return series.groupBy("file_path").agg(
        F.sum("records").alias("total_records"),
        F.count_distinct("sensor_id").alias("unique_sensors"),
        F.count_distinct("reading_type").alias("unique_reading_types"),
        F.min("earliest").alias("earliest_timestamp"),
        F.max("latest").alias("latest_timestamp"),
    )


TIMESTAMP_ISSUE = "Invalid timestamp format"
VALUE_ISSUE = "Value column is not numeric"
BATTERY_ISSUE = "Battery level column is not numeric"


def type_issues(readings: DataFrame, manifest: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Per accepted file: unparsable timestamps, and value or battery columns typed non-numeric."""
    accepted = manifest.filter(F.col("status") == ACCEPTED)
    rows = rows_of_files(readings, accepted, max_broadcast_rows)
    bad_ts = (rows.filter(F.col("timestamp").isNotNull() & ~parses("timestamp"))
              .select("file_path").distinct()
              .select("file_path", F.lit("timestamp").alias("column_name"), F.lit(TIMESTAMP_ISSUE).alias("issue")))
    aligned = F.size("footer_columns") == F.size("footer_types")
    kinds = F.when(aligned, F.map_from_arrays(F.col("footer_columns"), F.col("footer_types")))
    numeric = F.array(*[F.lit(t) for t in NUMERIC_FOOTER_TYPES])
    col_issues = accepted.select(
        "file_path",
        F.explode(F.array(
            F.when(~F.array_contains(numeric, F.element_at(kinds, F.lit("value"))),
                   F.struct(F.lit("value").alias("column_name"), F.lit(VALUE_ISSUE).alias("issue"))),
            F.when(~F.array_contains(numeric, F.element_at(kinds, F.lit("battery_level"))),
                   F.struct(F.lit("battery_level").alias("column_name"), F.lit(BATTERY_ISSUE).alias("issue"))),
        )).alias("i")).filter(F.col("i").isNotNull()).select("file_path", "i.column_name", "i.issue")
    return bad_ts.unionByName(col_issues)
