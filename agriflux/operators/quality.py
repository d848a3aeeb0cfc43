"""Quality checks of a transformed batch: ranges, hourly gaps, profile, totals and the metric table.

Gap checks work on hourly counts, a partial aggregate of one row per series and local hour.
Missing hours come from the distance between consecutive observed hours of a series (a
``lead`` over that series' hours), so only the missing hours themselves are generated; no
full grid is built and joined, and a series' window holds hours, never raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriflux.functions.missing import is_missing
from agriflux.functions.timestamps import iso_local_text, local_wallclock
from agriflux.operators.timeops import with_hour_start
from agriflux.session import lookup_join
from agriflux.settings import SERIES_KEYS


def range_issues(df: DataFrame, rules: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Types whose least value is below, or greatest above, their configured range.

    One row per breached bound: ``reading_type, bound ('min'|'max'), actual, expected, issue``.
    """
    extremes = df.groupBy("reading_type").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    joined = lookup_join(extremes, rules, "reading_type", "inner", max_rows=max_rows)
    low = F.when(F.col("lo") < F.col("min_value"),
                 F.struct(F.lit("min").alias("bound"), F.col("lo").alias("actual"),
                          F.col("min_value").alias("expected")))
    high = F.when(F.col("hi") > F.col("max_value"),
                  F.struct(F.lit("max").alias("bound"), F.col("hi").alias("actual"),
                           F.col("max_value").alias("expected")))
    rows = (joined.select("reading_type", F.explode(F.array(low, high)).alias("b"))
            .filter(F.col("b").isNotNull())
            .select("reading_type", "b.bound", "b.actual", "b.expected"))
    issue = F.when(F.col("bound") == "min",
                   F.format_string("Min value %s below expected %s", F.col("actual"), F.col("expected"))) \
        .otherwise(F.format_string("Max value %s above expected %s", F.col("actual"), F.col("expected")))
    return rows.withColumn("issue", issue)


def hourly_counts(df: DataFrame, zone: str) -> DataFrame:
    """Readings per series and local clock hour (``hour_start`` is the instant the hour began)."""
    return (with_hour_start(df, zone).groupBy(*SERIES_KEYS, "hour_start")
            .agg(F.count(F.lit(1)).alias("record_count")))


def gap_report(hourly: DataFrame) -> DataFrame:
    """Series with hours lacking readings between their first and last hour, worst first.

    ``expected_hours`` spans first to last hour inclusive, ``actual_hours`` counts hours with
    readings, ``missing_hours`` is their difference. Series without a gap give no row.
    """
    per_series = hourly.groupBy(*SERIES_KEYS).agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count(F.lit(1)).alias("actual_hours"),
    )
    expected = ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600).cast("bigint") + 1
    return (per_series
            .select(*SERIES_KEYS, expected.alias("expected_hours"), "actual_hours")
            .withColumn("missing_hours", F.col("expected_hours") - F.col("actual_hours"))
            .filter(F.col("missing_hours") > 0)
            .orderBy(F.desc("missing_hours"), *SERIES_KEYS))


def missing_hours(hourly: DataFrame, stretch: int = 4096) -> DataFrame:
    """Each hour without readings between a series' first and last hour: ``sensor_id, reading_type, hour_start``.

    A gap is first cut into stretches of so many hours, then into hours, so that a sensor whose clock
    was reset by centuries makes many small rows and no huge one.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("hour_start")
    begin = F.unix_seconds("hour_start")
    gaps = (hourly.select(*SERIES_KEYS, begin.alias("begin"), ((F.lead(begin).over(w) - begin) / 3600 - 1).cast("bigint").alias("hours"))
            .filter("hours > 0"))
    cut = gaps.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("hours"), F.lit(stretch).cast("bigint"))).alias("first"))
    nth = F.explode(F.sequence(F.col("first"), F.least(F.col("hours"), F.col("first") + (stretch - 1)))).alias("nth")
    return cut.select(*SERIES_KEYS, "begin", nth).select(*SERIES_KEYS, F.timestamp_seconds(F.col("begin") + F.col("nth") * 3600).alias("hour_start"))


def expected_hour_grid(hourly: DataFrame) -> DataFrame:
    """Every hour from a series' first to last, with its reading count (0 where none arrived)."""
    missing = missing_hours(hourly).withColumn("record_count", F.lit(0).cast("bigint"))
    return hourly.select(*SERIES_KEYS, "hour_start", "record_count").unionByName(missing)


def missing_value_pct(df: DataFrame) -> DataFrame:
    """Per non-null reading type: percentage of rows whose value is null or NaN."""
    return (df.filter(F.col("reading_type").isNotNull()).groupBy("reading_type")
            .agg((F.count_if(is_missing("value", floating=True)) * 100.0 / F.count(F.lit(1))).alias("missing_pct")))


def anomaly_pct(df: DataFrame) -> DataFrame:
    """Per reading type: percentage of rows flagged anomalous."""
    return df.groupBy("reading_type").agg(
        (F.count_if(F.col("anomalous_reading")) * 100.0 / F.count(F.lit(1))).alias("anomaly_pct"))


def sensor_coverage(df: DataFrame, zone: str) -> DataFrame:
    """Per sensor (all its types): first and last reading as local ISO text and the span in hours."""
    span = df.groupBy("sensor_id").agg(F.min("timestamp_dt").alias("a"), F.max("timestamp_dt").alias("b"))
    return span.select(
        "sensor_id",
        iso_local_text("a", zone, colon=True).alias("start_time"),
        iso_local_text("b", zone, colon=True).alias("end_time"),
        ((F.unix_micros("b") - F.unix_micros("a")) / 3.6e9).alias("duration_hours"),
    )


def sensor_day_hours(df: DataFrame, zone: str) -> DataFrame:
    """Per sensor and local date from its first reading to its last: the clock hours with readings.

    ``hours`` lists them ascending, ``hours_with_readings`` counts them; a date without readings has
    an empty list and 0. Only the dates missing between two observed ones are generated.
    """
    local = local_wallclock("timestamp_dt", zone)
    seen = (df.groupBy("sensor_id", F.to_date(local).alias("seen"))
            .agg(F.array_sort(F.collect_set(F.hour(local))).alias("seen_hours")))
    following = F.lead("seen").over(Window.partitionBy("sensor_id").orderBy("seen"))
    dates = F.sequence("seen", F.coalesce(F.date_sub(following, 1), "seen"))
    hours = F.when(F.col("date") == F.col("seen"), F.col("seen_hours")).otherwise(F.array().cast("array<int>"))
    return (seen.withColumn("dates", dates).select("*", F.explode("dates").alias("date"))
            .select("sensor_id", "date", F.size(hours).cast("bigint").alias("hours_with_readings"), hours.alias("hours")))


def dataset_totals(df: DataFrame) -> DataFrame:
    """One row: rows, distinct sensors and the sorted list of distinct reading types.

    The type list is gathered from the distinct types (a small set), never from the rows.
    """
    totals = df.agg(F.count(F.lit(1)).alias("total_records"),
                    F.count_distinct("sensor_id").alias("unique_sensors"))
    types = (df.select("reading_type").distinct()
             .agg(F.array_sort(F.collect_list("reading_type")).alias("reading_types")))
    return totals.crossJoin(types)


def quality_metrics(df: DataFrame) -> DataFrame:
    """The report's ``(metric, value)`` table: totals, then missing and anomaly percentages per type."""
    totals = df.agg(F.count(F.lit(1)).cast("double").alias("total_records"),
                    F.count_distinct("sensor_id").cast("double").alias("unique_sensors"))
    head = totals.unpivot([], ["total_records", "unique_sensors"], "metric", "value")
    per_type = df.groupBy("reading_type").agg(
        (F.count_if(is_missing("value", floating=True)) * 100.0 / F.count(F.lit(1))).alias("missing_pct"),
        (F.count_if(F.col("anomalous_reading")) * 100.0 / F.count(F.lit(1))).alias("anomaly_pct"),
    ).filter(F.col("reading_type").isNotNull())
    missing = per_type.select(F.concat(F.lit("missing_values_pct_"), "reading_type").alias("metric"),
                              F.col("missing_pct").alias("value"))
    anomalies = per_type.select(F.concat(F.lit("anomaly_pct_"), "reading_type").alias("metric"),
                                F.col("anomaly_pct").alias("value"))
    return head.unionByName(missing).unionByName(anomalies)


def batch_metrics(history: DataFrame) -> DataFrame:
    """The metric table of every batch and, with null ``batch_id``, of all batches together.

    Rows are first counted per batch and series; totals and percentages come from those counts.
    """
    series = history.groupBy("batch_id", *SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_missing("value", floating=True)).alias("missing"),
        F.count_if(F.col("anomalous_reading")).alias("anomalies"),
    )
    totals = series.cube("batch_id", "reading_type").agg(
        F.grouping("reading_type").alias("all_types"), F.count_distinct("sensor_id").alias("sensors"),
        *[F.sum(c).alias(c) for c in ("records", "missing", "anomalies")])

    def metric(name, value):
        return F.struct(name.alias("metric"), value.cast("double").alias("value"))

    def share(prefix, part):
        return metric(F.concat(F.lit(prefix), "reading_type"), F.col(part) * 100.0 / F.col("records"))

    rows = F.when(F.col("all_types") == 1, F.array(metric(F.lit("total_records"), F.col("records")),
                                                   metric(F.lit("unique_sensors"), F.col("sensors")))) \
        .otherwise(F.array(share("missing_values_pct_", "missing"), share("anomaly_pct_", "anomalies")))
    return totals.select("batch_id", F.inline(rows))


def newest_hours(hourly: DataFrame) -> DataFrame:
    """Each series' two newest distinct hours with readings, one row each."""
    newest = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("hour_start"))
    distinct = hourly.select(*SERIES_KEYS, "hour_start").distinct()
    return distinct.withColumn("_rank", F.row_number().over(newest)).filter("_rank <= 2").drop("_rank")


def newest_gaps(newest: DataFrame) -> DataFrame:
    """Series with missing hours between the two rows that ``newest_hours`` returns for them."""
    ends = newest.groupBy(*SERIES_KEYS).agg(F.max("hour_start").alias("newest_hour"),
                                            F.min("hour_start").alias("previous_hour"))
    apart = F.unix_seconds("newest_hour") - F.unix_seconds("previous_hour")
    return ends.withColumn("missing_hours", F.floor(apart / 3600) - 1).filter("missing_hours > 0")
