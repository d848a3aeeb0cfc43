"""Plan checks: no Python on readings, windows keyed by series, small lookups broadcast, pruning."""

import os

from agriflux.jobs import quality, transform
from agriflux.jobs.common import SETTINGS, tables
from agriflux.operators import cleaning, ingest
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_runs_without_python(spark):
    p = plan(transform.enriched_readings(spark, tables_dir("sf0.001")))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_rule_lookups_are_broadcast(spark):
    p = plan(transform.flag_range_anomalies(spark, tables_dir("sf0.001")))
    assert p.count("BroadcastHashJoin") >= 2


def test_windows_are_keyed_by_series(spark):
    for df in (transform.rolling_7day_means(spark, tables_dir("sf0.001")),
               quality.missing_hours(spark, tables_dir("sf0.001"))):
        text = df._jdf.queryExecution().executedPlan().toString()
        for line in text.splitlines():
            if "Window [" in line:
                assert "[sensor_id" in line.split("windowspecdefinition")[-1] or "sensor_id" in line


def test_dedupe_shuffle_is_not_repeated(spark):
    t = tables(spark, tables_dir("sf0.001"))
    cleaned = cleaning.clean_readings(t.readings, SETTINGS)
    p = plan(cleaned)
    assert "Exchange hashpartitioning(sensor_id" not in p


def test_file_summaries_do_not_multiply_rows_to_count_distinct_ones(spark):
    t = tables(spark, tables_dir("sf0.001"))
    steps = plan(ingest.summarize_files(t.readings)).splitlines()
    expanded = next(i for i, line in enumerate(steps) if "Expand" in line)
    assert any("Aggregate(key" in line and "sensor_id" in line for line in steps[expanded + 1:])
