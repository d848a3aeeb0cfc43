"""What the fleet of sensors is doing: activity, drift from peers, incidents, and conditions side by side.

Windows run over hours, days or incidents, never over raw readings, so a sensor that sends a third of
all rows weighs no more than its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriflux.operators.rollups import DAILY_KEYS
from agriflux.operators.timeops import with_hour_start
from agriflux.session import lookup_join
from agriflux.settings import SERIES_KEYS

CONDITIONS = ("temperature", "humidity", "soil_moisture", "light_intensity")


def fleet_activity(rows: DataFrame) -> DataFrame:
    """Per local ``date`` with rows: distinct sensors that day and in the 7 and 30 days ending with it,
    and how many sensors were seen for the first or the last time.

    A sensor counts in a span of days from each of its dates until the span is over or its next date
    takes over. So distinct counts are running sums over one row per date, exact at any fleet size.
    """
    days = rows.select("sensor_id", "date").distinct()
    sensor = Window.partitionBy("sensor_id").orderBy("date")
    days = days.withColumns({"before": F.lag("date").over(sensor), "after": F.lead("date").over(sensor)})

    def change(date, **counts):
        names = ("active_sensors", "active_7d", "active_30d", "first_seen", "last_seen")
        return F.struct(date.alias("date"), *[F.lit(counts.get(n, 0)).cast("bigint").alias(n) for n in names])

    changes = F.array(
        change(F.col("date"), active_sensors=1, active_7d=1, active_30d=1,
               first_seen=F.col("before").isNull().cast("int"), last_seen=F.col("after").isNull().cast("int")),
        change(F.least(F.date_add("date", 7), "after"), active_7d=-1),
        change(F.least(F.date_add("date", 30), "after"), active_30d=-1))
    daily = days.select(F.inline(changes)).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("active_sensors", "active_7d", "active_30d", "first_seen", "last_seen")])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumns({c: F.sum(c).over(so_far) for c in ("active_7d", "active_30d")})
            .filter("active_sensors > 0"))


def sensor_drift(daily: DataFrame, days: int = 7) -> DataFrame:
    """How far each series moved away from its peers between its first and its last observed ``days``.

    A day's deviation is its mean less the median of all series of that type on that date. ``drift``
    is the late less the early mean deviation; null while the two spans overlap. The median comes from
    the ranks of a sort, which can spill, however many sensors share a type.
    """
    peers = Window.partitionBy("reading_type", "date")
    ranked = daily.select(*DAILY_KEYS, "daily_avg_value",
                          (F.row_number().over(peers.orderBy("daily_avg_value")) * 2).alias("twice_rank"))
    size = F.count(F.lit(1)).over(peers)
    middle = F.avg(F.when(F.col("twice_rank").between(F.col("series"), F.col("series") + 2), F.col("daily_avg_value")))
    deviations = (ranked.withColumn("series", size)
                  .select(*DAILY_KEYS, (F.col("daily_avg_value") - middle.over(peers)).alias("deviation")))
    series = Window.partitionBy(*SERIES_KEYS)
    placed = deviations.withColumns({"nth": F.row_number().over(series.orderBy("date")),
                                     "nth_last": F.row_number().over(series.orderBy(F.desc("date")))})
    return (placed.groupBy(*SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg(F.when(F.col("nth") <= days, F.col("deviation"))).alias("early_deviation"),
                 F.avg(F.when(F.col("nth_last") <= days, F.col("deviation"))).alias("late_deviation"))
            .withColumn("drift", F.when(F.col("days") >= 2 * days, F.col("late_deviation") - F.col("early_deviation"))))


def _joined_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Neighbouring runs of the same kind, anomalous or normal, made one within each group of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    turned = (~F.lag("anomalous").over(order).eqNullSafe(F.col("anomalous"))).cast("int")
    numbered = runs.withColumn("turned", turned).withColumn("run", F.sum("turned").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("started_at").alias("started_at"), F.max("last_anomaly_at").alias("last_anomaly_at"),
        F.bool_or("anomalous").alias("anomalous"), F.sum("anomalous_readings").alias("anomalous_readings"),
        F.max("worst_excess").alias("worst_excess")).drop("run")


def anomaly_incidents(rows: DataFrame, range_rules: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Unbroken runs of out-of-range instants per series, with their end, size and worst excess.

    ``resolved_at`` is the series' next instant after the run, null while the incident is open; silence
    doesn't end one. Runs are formed per day first, then joined across days, so one series' long
    history is never sorted as a whole.
    """
    bounds = range_rules.select("reading_type", "min_value", "max_value")
    excess = F.when(F.col("anomalous_reading"), F.greatest(F.col("min_value") - F.col("value"), F.col("value") - F.col("max_value")))
    instants = (lookup_join(rows, bounds, "reading_type", max_rows=max_rows)
                .groupBy(*DAILY_KEYS, F.col("timestamp_dt").alias("started_at"))
                .agg(F.bool_or("anomalous_reading").alias("anomalous"),
                     F.count_if("anomalous_reading").alias("anomalous_readings"), F.max(excess).alias("worst_excess"))
                .withColumn("last_anomaly_at", F.col("started_at")))
    runs = _joined_runs(_joined_runs(instants, DAILY_KEYS), SERIES_KEYS)
    following = F.lead("started_at").over(Window.partitionBy(*SERIES_KEYS).orderBy("started_at"))
    return (runs.withColumn("resolved_at", following).filter("anomalous")
            .select(*SERIES_KEYS, "started_at", "last_anomaly_at", "resolved_at", "anomalous_readings", "worst_excess"))


def hourly_conditions(rows: DataFrame, zone: str, types: Sequence[str] = CONDITIONS) -> DataFrame:
    """Each sensor's hourly means of several reading types side by side, last known ones carried forward.

    ``stale_hours`` is the age of the oldest mean shown. Hours without rows of these types give no row.
    """
    hours = (with_hour_start(rows.filter(F.col("reading_type").isin(*types)), zone).groupBy("sensor_id", "hour_start")
             .agg(*[F.avg(F.when(F.col("reading_type") == t, F.col("value"))).alias(t) for t in types]))
    so_far = Window.partitionBy("sensor_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    known = [F.last(F.when(F.col(t).isNotNull(), F.col("hour_start")), ignorenulls=True).over(so_far) for t in types]
    age = (F.unix_seconds("hour_start") - F.unix_seconds(F.least(*known))) / 3600
    return hours.select("sensor_id", "hour_start", *[F.last(t, ignorenulls=True).over(so_far).alias(t) for t in types],
                        age.cast("bigint").alias("stale_hours"))
