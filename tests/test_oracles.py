"""Each job against an independent DuckDB statement of what it returns, on real table sets.

``sf0.001`` is the smallest set; ``odd`` holds nulls, repeated rows and repeated keys.
"""

import pytest

from agriflux.jobs import  quality, runs, transform
from tests.compare import assert_matches_sql
from tests.conftest import tables_dir

RUNS = [
    (runs.incremental_run, runs.INCREMENTAL_RUN_SQL),
    (runs.full_rebuild_run, runs.FULL_REBUILD_RUN_SQL),
    (runs.resume_pending_batch, runs.RESUME_PENDING_BATCH_SQL),
    (runs.reload_rewritten_files, runs.RELOAD_REWRITTEN_FILES_SQL),
    (runs.recalibrate_history, runs.RECALIBRATE_HISTORY_SQL),
    (runs.published_changes, runs.PUBLISHED_CHANGES_SQL),
    (runs.withdraw_batch, runs.WITHDRAW_BATCH_SQL),
    (runs.catch_up_stream, runs.CATCH_UP_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", RUNS, ids=[c[0].__name__ for c in RUNS])
def test_run_reports_match_sql(spark, job, sql):
    folder = tables_dir("sf0.001")
    assert_matches_sql(job(spark, folder), sql, folder, job.__name__)


def test_closed_months_keep_all_rows(spark):
    folder = tables_dir("sf0.001")
    months = runs.compact_history(spark, folder)
    assert_matches_sql(months.drop("files"), runs.CLOSED_MONTHS_SQL, folder, "compact_history")


def test_range_issue_bounds(spark):
    folder = tables_dir("sf0.001")
    df = quality.range_issues(spark, folder).select("reading_type", "bound", "actual", "expected")
    assert_matches_sql(df, quality.RANGE_ISSUE_BOUNDS_SQL, folder, "range_issues")
