"""Gap alerts from a stream whose readings arrive late and out of order."""

import os

from pyspark.sql import functions as F

from agriflux.operators.quality import missing_hours
from agriflux.streaming.gaps import gap_alert_stream, read_gaps

COLUMNS = "sensor_id string, timestamp string, reading_type string, value double"


def test_late_readings_shorten_and_close_gaps(spark, scratch_dir):
    # made-up readings, one list for each arriving file
    arrivals = [
        [("a", "2024-01-01 00:10:00"), ("a", "2024-01-01 09:10:00"), ("b", "2024-01-01 00:10:00")],
        [("a", "2024-01-01 05:10:00"), ("b", "2024-01-01 03:10:00"), ("b", "not a time"), (None, "2024-01-01 08:10:00")],
        [("b", "2024-01-01 01:10:00"), ("b", "2024-01-01 02:10:00"), ("b", "2024-01-01 02:10:00")],
    ]

    def watch():
        readings = spark.readStream.schema(COLUMNS).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        gap_alert_stream(readings, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", "Asia/Kolkata").awaitTermination()
        return {(r.sensor_id, r.missing_hours) for r in read_gaps(spark, f"{scratch_dir}/out").collect()}

    expected = [{("a", 8)}, {("a", 3), ("b", 2)}, {("a", 3)}]
    for rows, gaps in zip(arrivals, expected):
        (spark.createDataFrame([(sensor, time, "soil", 1.0) for sensor, time in rows], COLUMNS).coalesce(1)
         .write.mode("append").parquet(f"{scratch_dir}/in"))
        assert watch() == gaps
    alerts = spark.read.parquet(f"{scratch_dir}/out/alerts").collect()
    assert {(r.epoch, r.sensor_id, r.missing_hours) for r in alerts} == {(0, "a", 8), (1, "a", 3), (1, "b", 2)}
    assert sorted(os.listdir(f"{scratch_dir}/out/hours")) == ["0", "1"]


def test_a_gap_of_centuries_is_listed_hour_by_hour(spark):
    hourly = spark.createDataFrame([("a", "soil", "0001-01-01 00:30:00"), ("a", "soil", "2024-01-01 00:30:00"), ("a", "soil", "2024-01-01 01:30:00"),
                                    ("b", "soil", "2024-01-01 00:30:00"), ("b", "soil", "2024-01-01 02:30:00")],
                                   "sensor_id string, reading_type string, at string").withColumn("hour_start", F.to_timestamp("at"))
    found = missing_hours(hourly).groupBy("sensor_id").agg(
        F.count("*"), F.count_distinct("hour_start"), F.min("hour_start").cast("string"), F.max("hour_start").cast("string")).collect()
    hours = 738885 * 24 - 1  # days from year 1 to 2024
    assert sorted(map(tuple, found)) == [("a", hours, hours, "0001-01-01 01:30:00", "2023-12-31 23:30:00"),
                                         ("b", 1, 1, "2024-01-01 01:30:00", "2024-01-01 01:30:00")]
