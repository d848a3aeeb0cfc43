"""The quality report of a batch and its profile section.

The report is a long table, one row per finding, rather than one nested record: gap and
coverage sections grow with the number of series and sensors, so they stay distributed
rows all the way to the writer. Sections share one written copy of the transformed rows,
which cuts the lineage and lets each section read only the columns it needs.

Report columns: ``section, sensor_id, reading_type, metric, value, detail``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from agriflux.operators import quality
from agriflux.operators.cleaning import clean_readings
from agriflux.operators.ingest import BATTERY_ISSUE, TIMESTAMP_ISSUE, VALUE_ISSUE
from agriflux.operators.timeops import bad_timestamp_rows
from agriflux.plans.transform import rows_from_cleaned
from agriflux.settings import Settings
from agriflux.sinks.tables import overwrite_table, write_metric_csv

REPORT_COLUMNS = ("section", "sensor_id", "reading_type", "metric", "value", "detail")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing it) and return it as read back, with the same schema."""
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_metrics_and_read(metrics: DataFrame, path: str) -> DataFrame:
    """Write the metric table as one CSV with header ``metric,value`` and return it read back."""
    write_metric_csv(metrics, path)
    return (metrics.sparkSession.read.option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema("metric string, value double").csv(path))


def _rows(section: str, df: DataFrame, **cols) -> DataFrame:
    base = {"section": F.lit(section), "sensor_id": F.lit(None).cast("string"),
            "reading_type": F.lit(None).cast("string"), "metric": F.lit(None).cast("string"),
            "value": F.lit(None).cast("double"), "detail": F.lit(None).cast("string")}
    base.update(cols)
    return df.select(*[base[c].alias(c) for c in REPORT_COLUMNS])


def _unpivot(section: str, df: DataFrame, keys: dict, metrics: list[str]) -> DataFrame:
    parts = [_rows(section, df, metric=F.lit(m), value=F.col(m).cast("double"), **keys) for m in metrics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_type_issues(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Batch-level type issues: unparsable timestamps among the cleaned rows, non-numeric columns."""
    spark = raw.sparkSession
    ts = (bad_timestamp_rows(cleaned).limit(1)
          .select(F.lit("timestamp").alias("column_name"), F.lit(TIMESTAMP_ISSUE).alias("issue")))
    static = []
    types = {f.name: f.dataType for f in raw.schema.fields}
    if not isinstance(types.get("value"), NumericType):
        static.append(("value", VALUE_ISSUE))
    if not isinstance(types.get("battery_level"), NumericType):
        static.append(("battery_level", BATTERY_ISSUE))
    return ts.unionByName(spark.createDataFrame(static, "column_name string, issue string"))


def quality_report(raw: DataFrame, calibration_rules: DataFrame, range_rules: DataFrame,
                   settings: Settings = Settings(), out_dir: str | None = None) -> DataFrame:
    """Run time, totals, type issues, range issues, gaps and profile of a batch, as report rows.

    With ``out_dir`` the transformed rows are written there once and every section reads that
    copy; the metric CSV goes to ``out_dir/metrics``.
    """
    zone = settings.local_timezone
    cleaned = clean_readings(raw, settings, keep_instant=True)
    rows = rows_from_cleaned(cleaned, calibration_rules, range_rules, settings)
    if out_dir is not None:
        rows = write_and_read(rows, f"{out_dir}/rows")
    generated = dt.datetime.now(dt.timezone.utc).isoformat()
    run = _rows("run", rows.limit(1), metric=F.lit("generated_at"), detail=F.lit(generated))
    totals = quality.dataset_totals(rows)
    sections = [
        run,
        _unpivot("totals", totals, {}, ["total_records", "unique_sensors"]),
        _rows("totals", totals.select(F.explode("reading_types").alias("t")),
              metric=F.lit("reading_type"), reading_type=F.col("t")),
        _rows("type_issues", batch_type_issues(raw, cleaned), metric=F.col("column_name"), detail=F.col("issue")),
        _rows("range_issues", quality.range_issues(rows, range_rules, settings.broadcast_rows),
              reading_type=F.col("reading_type"), metric=F.col("bound"), value=F.col("actual"),
              detail=F.col("issue")),
        _unpivot("time_gaps", quality.gap_report(quality.hourly_counts(rows, zone)),
                 {"sensor_id": F.col("sensor_id"), "reading_type": F.col("reading_type")},
                 ["expected_hours", "actual_hours", "missing_hours"]),
    ]
    profile = data_profile(rows, settings)
    sections.append(_rows("profile", profile, sensor_id=F.col("sensor_id"), reading_type=F.col("reading_type"),
                          metric=F.col("metric"), value=F.col("value"), detail=F.col("detail")))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    if out_dir is not None:
        write_metric_csv(quality.quality_metrics(rows), f"{out_dir}/metrics")
        out = write_and_read(out, f"{out_dir}/report")
    return out


def data_profile(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Missing-value and anomaly percentages per type and time coverage per sensor.

    Columns ``section, sensor_id, reading_type, metric, value, detail``: one row per type and
    percentage, and three rows per sensor (start and end as local text, span in hours).
    """
    per_type = rows.groupBy("reading_type").agg(
        (F.count_if(F.col("value").isNull() | F.isnan("value")) * 100.0 / F.count(F.lit(1))).alias("missing_pct"),
        (F.count_if(F.col("anomalous_reading")) * 100.0 / F.count(F.lit(1))).alias("anomaly_pct"))
    cov = quality.sensor_coverage(rows, settings.local_timezone)
    parts = [
        _rows("missing_value_percentages", per_type, reading_type=F.col("reading_type"),
              metric=F.lit("missing_pct"), value=F.col("missing_pct")),
        _rows("anomaly_percentages", per_type, reading_type=F.col("reading_type"),
              metric=F.lit("anomaly_pct"), value=F.col("anomaly_pct")),
        _rows("time_coverage", cov, sensor_id=F.col("sensor_id"), metric=F.lit("start_time"),
              detail=F.col("start_time")),
        _rows("time_coverage", cov, sensor_id=F.col("sensor_id"), metric=F.lit("end_time"),
              detail=F.col("end_time")),
        _rows("time_coverage", cov, sensor_id=F.col("sensor_id"), metric=F.lit("duration_hours"),
              value=F.col("duration_hours")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
