"""Fleet jobs against independent DuckDB statements, and hand-worked cases of their edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agriflux.jobs import fleet as jobs
from agriflux.operators import fleet, uploads
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

CASES = [
    (jobs.fleet_activity, jobs.FLEET_ACTIVITY_SQL),
    (jobs.sensor_drift, jobs.SENSOR_DRIFT_SQL),
    (jobs.anomaly_incidents, jobs.ANOMALY_INCIDENTS_SQL),
    (jobs.hourly_conditions, jobs.HOURLY_CONDITIONS_SQL),
    (jobs.overlapping_uploads, jobs.OVERLAPPING_UPLOADS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, job.__name__)


def test_an_incident_runs_on_over_midnight_and_silence(spark):
    # made-up readings: out of range late on one day and early on a later one
    flags = [("01 22", False), ("01 23", True), ("04 01", True), ("04 02", False), ("04 03", True)]
    rows = spark.createDataFrame([("a", "soil", 120.0 if bad else 50.0, bad, f"2024-01-{at}:00:00") for at, bad in flags],
                                 "sensor_id string, reading_type string, value double, anomalous_reading boolean, at string")
    rows = rows.select("*", F.to_timestamp("at").alias("timestamp_dt"), F.to_date("at").alias("date"))
    rules = spark.createDataFrame([("soil", 0.0, 100.0)], "reading_type string, min_value double, max_value double")
    found = sorted(tuple(r)[2:] for r in fleet.anomaly_incidents(rows, rules).collect())
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    assert found == [(at(1, 23), at(4, 1), at(4, 2), 2, 20.0), (at(4, 3), at(4, 3), None, 1, 20.0)]
    assert fleet.anomaly_incidents(rows.limit(0), rules).count() == 0


def test_files_changed_at_once_are_ordered_by_path(spark):
    at, other = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    readings = spark.createDataFrame(
        [("b", "s", "t", at), ("b", "s", "t", at), ("b", "s", "t", other), ("a", "s", "t", at), ("a", None, "t", other)],
        "file_path string, sensor_id string, reading_type string, instant timestamp")
    files = spark.createDataFrame([("a", at), ("b", at)], "file_path string, modified_at timestamp")
    assert [tuple(r) for r in uploads.overlapping_uploads(readings, files).collect()] == [("b", "a", 2, 1, 50.0)]
