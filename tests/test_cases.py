"""Hand-worked cases for every boundary of the cleaning, time, calibration and gap rules."""

import datetime as dt
import math

import pytest

from agriflux.operators import cleaning, enrich, quality, rollups, timeops
from agriflux.operators.timeops import BadTimestampError
from agriflux.plans import transform
from agriflux.settings import DATA_COLUMNS, Settings
from agriflux.sources.tables import rules_from_settings

SCHEMA = ("sensor_id string, timestamp string, reading_type string, value double, battery_level double, "
          "firmware string, rssi_dbm double")


def raw(spark, rows):
    full = []
    for r in rows:
        d = {"sensor_id": "S1", "timestamp": "2024-01-01 00:00:00", "reading_type": "temperature",
             "value": 1.0, "battery_level": 50.0, "firmware": None, "rssi_dbm": None}
        d.update(r)
        full.append(tuple(d[c] for c in DATA_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)


def at(i):
    return f"2024-01-01 {i // 60:02d}:{i % 60:02d}:00"


def test_median_taken_after_dedupe_and_before_drop(spark):
    df = raw(spark, [
        {"battery_level": 10.0, "timestamp": at(1)},
        {"battery_level": 10.0, "timestamp": at(1)},
        {"battery_level": 20.0, "timestamp": at(2)},
        {"battery_level": 30.0, "timestamp": at(3)},
        {"battery_level": 100.0, "timestamp": at(4), "value": None},
        {"battery_level": None, "timestamp": at(5)},
    ])
    out = cleaning.clean_readings(df, Settings()).orderBy("timestamp").collect()
    assert [r.battery_level for r in out] == [10.0, 20.0, 30.0, 25.0]


def test_all_batteries_missing_stay_null(spark):
    df = raw(spark, [{"battery_level": None, "timestamp": at(i)} for i in range(3)])
    assert {r.battery_level for r in cleaning.clean_readings(df).collect()} == {None}


def test_nan_battery_is_filled_and_nan_value_dropped(spark):
    df = raw(spark, [{"battery_level": float("nan"), "timestamp": at(1)},
                     {"battery_level": 40.0, "timestamp": at(2)},
                     {"value": float("nan"), "battery_level": None, "timestamp": at(3)}])
    out = cleaning.clean_readings(df).orderBy("timestamp").collect()
    assert [r.battery_level for r in out] == [40.0, 40.0]


def test_exact_repeats_with_nan_collapse(spark):
    df = raw(spark, [{"rssi_dbm": float("nan")}, {"rssi_dbm": float("nan")}, {"rssi_dbm": None}])
    assert cleaning.dedupe(df).count() == 2
    assert cleaning.dedupe(cleaning.dedupe(df)).count() == 2


def _outlier_frame(spark, values):
    return raw(spark, [{"value": v, "timestamp": at(i)} for i, v in enumerate(values)])


def test_high_outlier_capped(spark):
    out = cleaning.clean_readings(_outlier_frame(spark, [0.0] * 10 + [11.0])).collect()
    top = max(r.value for r in out)
    assert top == pytest.approx(1 + 3 * 3.3166247903554, rel=1e-9)
    assert top == pytest.approx(10.949874, abs=1e-6)


def test_low_outlier_symmetric_and_upper(spark):
    df = _outlier_frame(spark, [0.0] * 10 + [-11.0])
    low = min(r.value for r in cleaning.clean_readings(df).collect())
    assert low == pytest.approx(-10.949874, abs=1e-6)
    upper = cleaning.clean_readings(df, Settings(low_outliers="upper")).collect()
    assert max(r.value for r in upper) == pytest.approx(8.949874, abs=1e-6)


def test_too_few_rows_have_no_outlier(spark):
    frame = cleaning.cleaning_frame(_outlier_frame(spark, [0.0] * 9 + [1000.0]))
    rows = frame.collect()
    assert max(r.z_score for r in rows) == pytest.approx(2.846050, abs=1e-6)
    assert not any(r.is_outlier for r in rows)


def test_no_spread_or_single_row(spark):
    assert {r.value for r in cleaning.clean_readings(_outlier_frame(spark, [5.0] * 12)).collect()} == {5.0}
    one = cleaning.cleaning_frame(_outlier_frame(spark, [5.0])).collect()
    assert one[0].z_score is None and one[0].is_outlier is False


def test_day_boundary_text_and_dates(spark):
    df = raw(spark, [{"timestamp": "2024-01-01 18:29:59"}, {"timestamp": "2024-01-01 18:30:00.987"}])
    out = timeops.calendar_columns(timeops.localize_time(df, "Asia/Kolkata"), "Asia/Kolkata") \
        .orderBy("timestamp_dt").collect()
    assert [r.timestamp for r in out] == ["2024-01-01T23:59:59+0530", "2024-01-02T00:00:00+0530"]
    assert [r.date for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert out[1].timestamp_dt == dt.datetime(2024, 1, 1, 18, 30, 0)


def test_repeated_local_hour_in_autumn(spark):
    zone = "America/New_York"
    df = raw(spark, [{"timestamp": "2024-11-03 05:30:00"}, {"timestamp": "2024-11-03 06:30:00"}])
    local = timeops.localize_time(df, zone).orderBy("timestamp_dt").collect()
    assert [r.timestamp for r in local] == ["2024-11-03T01:30:00-0400", "2024-11-03T01:30:00-0500"]
    hourly = quality.hourly_counts(timeops.localize_time(df, zone), zone)
    assert hourly.count() == 2
    assert quality.gap_report(hourly).count() == 0


def test_offsets_and_formats_parse(spark):
    texts = ["2025-07-03 14:05:09", "2025-07-03T14:05:09.123456", "2025-07-03T14:05:09.123Z",
             "2025-07-03T19:35:09+05:30", "2025-07-03 14:05:09.123456789"]
    bad = ["", "N/A", "null", "1751328000", "12:30:00", "2025/07/14 10:00", "2025-06-31 10:00:00",
           "2025-07-03 25:00:00", "2025-07-03T14:05:09+0530", "2025-07-03T14:05:60"]
    df = spark.createDataFrame([(t,) for t in texts + bad + [None]], "timestamp string")
    got = {r.timestamp: r for r in timeops.parse_timestamps(df).collect()}
    for t in texts:
        assert got[t].parsed, t
        assert got[t].instant.replace(microsecond=0) == dt.datetime(2025, 7, 3, 14, 5, 9)
    assert got["2025-07-03 14:05:09.123456789"].instant.microsecond == 123456
    for t in bad:
        assert got[t].parsed is False and got[t].instant is None, t
    assert got[None].parsed is False


def test_bad_timestamp_raise_or_drop(spark):
    df = raw(spark, [{"timestamp": "junk"}, {"timestamp": at(1)}])
    cal, rng = rules_from_settings(spark, Settings())
    with pytest.raises(BadTimestampError):
        transform.transformed_rows(df, cal, rng, Settings(on_bad_timestamp="raise"))
    assert transform.transformed_rows(df, cal, rng, Settings()).count() == 1
    cleaned = cleaning.clean_readings(df)
    assert [r.timestamp for r in timeops.bad_timestamp_rows(cleaned).collect()] == ["junk"]


def test_calibrate_then_flag(spark):
    cal = spark.createDataFrame([("temperature", 0.5, -25.0)], "reading_type string, mult double, off double")
    _, rng = rules_from_settings(spark, Settings())
    df = raw(spark, [{"value": 170.0, "timestamp": at(1)}, {"value": 172.0, "timestamp": at(2)},
                     {"value": 1e6, "reading_type": "ph", "timestamp": at(3)}])
    out = enrich.flag_anomalies(enrich.calibrate(df, cal), rng).orderBy("timestamp").collect()
    assert [(r.raw_value, r.value, r.anomalous_reading) for r in out] == [
        (170.0, 60.0, False), (172.0, 61.0, True), (1e6, 1e6, False)]


def test_nan_and_null_values_are_not_anomalous(spark):
    _, rng = rules_from_settings(spark, Settings())
    df = raw(spark, [{"value": float("nan")}, {"value": None, "timestamp": at(1)}])
    assert {r.anomalous_reading for r in enrich.flag_anomalies(df, rng).collect()} == {False}


def test_range_messages(spark):
    _, rng = rules_from_settings(spark, Settings())
    df = raw(spark, [{"reading_type": "humidity", "value": -1.0}, {"reading_type": "humidity", "value": 101.0},
                     {"reading_type": "ph", "value": 1e6}])
    out = {r.bound: r for r in quality.range_issues(df, rng).collect()}
    assert out["min"].issue == "Min value -1.0 below expected 0.0"
    assert out["max"].issue == "Max value 101.0 above expected 100.0"
    assert len(out) == 2


def _daily(spark, pairs):
    return spark.createDataFrame([("S1", "t", d, v) for d, v in pairs],
                                 "sensor_id string, reading_type string, date date, value double")


def test_rolling_mean_counts_observed_days(spark):
    days = [(dt.date(2024, 1, d), float(d)) for d in range(1, 8)] + [(dt.date(2024, 1, 20), 8.0)]
    out = transform.daily_rolling(_daily(spark, days)).orderBy("date").collect()
    assert [r.rolling_7day_avg for r in out] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_rolling_mean_is_a_mean_of_means(spark):
    rows = [(dt.date(2024, 1, 1), 0.0)] * 3 + [(dt.date(2024, 1, 2), 8.0)]
    out = transform.daily_rolling(_daily(spark, rows)).orderBy("date").collect()
    assert out[-1].rolling_7day_avg == 4.0
    assert [r.daily_record_count for r in out] == [3, 1]


def _hours(spark, times, zone="Asia/Kolkata"):
    df = raw(spark, [{"timestamp": t} for t in times])
    return quality.hourly_counts(timeops.localize_time(df, zone), zone)


def test_gap_grid_uses_local_hours(spark):
    hourly = _hours(spark, ["2024-01-01 00:10:00", "2024-01-01 00:40:00", "2024-01-01 03:10:00"])
    gap = quality.gap_report(hourly).collect()
    assert [(r.expected_hours, r.actual_hours, r.missing_hours) for r in gap] == [(4, 3, 1)]
    missing = quality.missing_hours(hourly).collect()
    assert [r.hour_start for r in missing] == [dt.datetime(2024, 1, 1, 1, 30)]
    grid = quality.expected_hour_grid(hourly).collect()
    assert sum(r.record_count for r in grid) == 3 and len(grid) == 4


def test_no_gap_series_are_absent(spark):
    assert quality.gap_report(_hours(spark, ["2024-01-01 00:10:00"])).count() == 0
    every = [f"2024-01-01 {h:02d}:45:00" for h in range(5)]
    assert quality.gap_report(_hours(spark, every)).count() == 0
    assert quality.missing_hours(_hours(spark, every)).count() == 0


def test_one_row_series_summary_and_coverage(spark):
    cal, rng = rules_from_settings(spark, Settings())
    rows = transform.transformed_rows(raw(spark, [{"timestamp": at(1)}]), cal, rng)
    s = rollups.sensor_summary(rows).collect()[0]
    assert s.std_value is None
    c = quality.sensor_coverage(rows, "Asia/Kolkata").collect()[0]
    assert c.duration_hours == 0.0 and c.start_time == "2024-01-01T05:31:00+05:30"


def test_missing_value_pct_on_raw_rows(spark):
    df = raw(spark, [{"value": None}, {"value": float("nan")}, {"value": 1.0}, {"value": 2.0},
                     {"reading_type": None, "value": None}])
    out = {r.reading_type: r.missing_pct for r in quality.missing_value_pct(df).collect()}
    assert out == {"temperature": 50.0}


def test_transform_keeps_row_count(spark):
    cal, rng = rules_from_settings(spark, Settings())
    df = raw(spark, [{"timestamp": at(i), "value": float(i)} for i in range(30)])
    rows = transform.transformed_rows(df, cal, rng)
    enriched = transform.with_daily(rows)
    assert enriched.count() == rows.count() == 30
    daily = rollups.daily_means(rows).collect()
    assert sum(r.daily_record_count for r in daily) == 30
    assert not math.isnan(enriched.first().rolling_7day_avg)
