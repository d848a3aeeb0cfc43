"""Jobs without a fixed SQL statement, checked against brute-force versions of their rules."""

import duckdb
from pyspark.sql import functions as F

from agriflux.jobs import cleaning, quality, runs
from tests.compare import duck
from tests.conftest import tables_dir


def test_approximate_median_rank_is_within_one_percent(spark):
    folder = tables_dir("sf0.001")
    approx = cleaning.battery_median_approx(spark, folder).first().battery_median
    con = duck(folder)
    values = sorted(v for (v,) in con.execute(
        "SELECT battery_level FROM (SELECT DISTINCT sensor_id, timestamp, reading_type, value, battery_level, "
        "firmware, rssi_dbm FROM readings) WHERE battery_level IS NOT NULL AND NOT isnan(battery_level)").fetchall())
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == approx]
    assert ranks and any(abs(r - n / 2) <= 0.01 * n for r in ranks)


def test_ledger_commit_appends_only(spark):
    folder = tables_dir("sf0.001")
    out = runs.ledger_commit(spark, folder)
    con = duck(folder)
    old = {r[0]: r[1:] for r in con.execute("SELECT file_path, batch_id, state FROM ingest_ledger").fetchall()}
    new_max = max(b for b, _ in old.values()) + 1
    got = {r.file_path: (r.batch_id, r.state, r.processed_at) for r in out.collect()}
    for path, (batch, state) in old.items():
        assert got[path][:2] == (batch, state)
    added = {p: v for p, v in got.items() if p not in old}
    expected = {r[0] for r in con.execute(
        "SELECT file_path FROM landing_files l WHERE starts_with(file_path, '/landing/raw/') "
        "AND NOT contains(substr(file_path, 14), '/') AND ends_with(file_path, '.parquet') "
        "AND footer_columns IS NOT NULL "
        "AND list_has_all(footer_columns, ['sensor_id', 'timestamp', 'reading_type', 'value', 'battery_level']) "
        "AND file_path IN (SELECT file_path FROM readings) "
        "AND file_path NOT IN (SELECT file_path FROM ingest_ledger)").fetchall()}
    assert set(added) == expected
    assert {v[0] for v in added.values()} == {new_max} and {v[1] for v in added.values()} == {"committed"}
    assert len({v[2] for v in added.values()}) == 1


def test_report_sections_agree_with_their_queries(spark):
    folder = tables_dir("sf0.001")
    report = quality.quality_report(spark, folder)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert {"run", "totals", "range_issues", "time_gaps", "profile"} <= sections
    gaps = quality.gap_report(spark, folder)
    missing = report.filter((F.col("section") == "time_gaps") & (F.col("metric") == "missing_hours"))
    assert missing.count() == gaps.count()
    assert missing.agg(F.sum("value")).first()[0] == gaps.agg(F.sum("missing_hours")).first()[0]
    total = report.filter((F.col("section") == "totals") & (F.col("metric") == "total_records")).first().value
    assert total == quality.dataset_totals(spark, folder).first().total_records
    profile = quality.data_profile(spark, folder)
    cov = profile.filter((F.col("section") == "time_coverage") & (F.col("metric") == "start_time"))
    assert cov.count() == quality.sensor_coverage(spark, folder).count()


def test_missing_value_share_counts_nan(spark):
    folder = tables_dir("odd")
    got = {r.reading_type: r.missing_pct for r in quality.missing_value_pct(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT reading_type, value FROM read_parquet('{folder}/readings.parquet') "
                       "WHERE reading_type IS NOT NULL").fetchall()
    totals, missing = {}, {}
    for t, v in rows:
        totals[t] = totals.get(t, 0) + 1
        missing[t] = missing.get(t, 0) + (v is None or v != v)
    assert got.keys() == totals.keys()
    for t in totals:
        assert abs(got[t] - 100.0 * missing[t] / totals[t]) < 1e-9
