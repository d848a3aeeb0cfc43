"""A real landing folder: listing with footers, the schema gate and reading accepted files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture
def landing(scratch_dir):
    d = os.path.join(scratch_dir, "raw")
    os.makedirs(os.path.join(d, "archive"))
    good = pa.table({"sensor_id": ["a/b", "007"], "timestamp": ["2024-01-01 00:00:00", "2024-01-01 01:00:00"],
                     "reading_type": ["temperature", "humidity"], "value": [1.0, 2.0], "battery_level": [50.0, None]})
    pq.write_table(good, os.path.join(d, "good file.parquet"))
    pq.write_table(good.drop(["battery_level"]), os.path.join(d, "nobattery.parquet"))
    pq.write_table(good.slice(0, 0), os.path.join(d, "empty.parquet"))
    with open(os.path.join(d, "junk.parquet"), "wb") as fh:
        fh.write(b"made up for the test: these bytes are not Parquet")
    with open(os.path.join(d, "notes.txt"), "w") as fh:
        fh.write("notes")
    pq.write_table(good, os.path.join(d, "archive", "old.parquet"))
    typed = pa.table({"sensor_id": ["x"], "timestamp": pa.array([1700000000123456789], type=pa.timestamp("ns")),
                      "reading_type": ["ph"], "value": pa.array([7], type=pa.int64()), "battery_level": [1.0],
                      "firmware": ["1.0"]})
    pq.write_table(typed, os.path.join(d, "typed+extra.parquet"))
    return d


def test_stream_takes_late_files_of_every_column_type(spark, scratch_dir):
    from agriflux.streaming.landing import file_summary_stream, landing_stream, read_file_summaries
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)

    def upload(name, times, values):
        pq.write_table(pa.table({"sensor_id": ["A"], "timestamp": times, "reading_type": ["t"], "value": values,
                                 "battery_level": [1.0]}), os.path.join(folder, name))

    def follow():
        file_summary_stream(landing_stream(spark, folder), os.path.join(scratch_dir, "out"),
                            os.path.join(scratch_dir, "checkpoint")).awaitTermination()
        return {os.path.basename(r.file_path): r.earliest_timestamp
                for r in read_file_summaries(spark, os.path.join(scratch_dir, "out")).collect()}

    upload("text.parquet", ["2024-01-01 00:00:00"], [1.0])
    assert set(follow()) == {"text.parquet"}
    upload("whole numbers.parquet", ["2024-01-02 00:00:00"], pa.array([2], pa.int64()))
    upload("nanos.parquet", pa.array([1751551509999999999], pa.timestamp("ns")), [1.0])
    upload("micros.parquet", pa.array([1751551509999999], pa.timestamp("us")), [1.0])
    assert follow() == {"text.parquet": "2024-01-01 00:00:00", "whole numbers.parquet": "2024-01-02 00:00:00",
                        "nanos.parquet": "2025-07-03 14:05:09.999999999", "micros.parquet": "2025-07-03 14:05:09.999999"}
