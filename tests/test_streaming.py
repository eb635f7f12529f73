"""Streaming jobs end where the batch jobs do, across batches and restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from tripzones.plans import jobs, stream_runs


@pytest.fixture(scope="module")
def growing(spark, tiny, tmp_path_factory):
    """A data folder whose trip table arrives as several files, in two steps."""
    root = str(tmp_path_factory.mktemp("arriving"))
    staged = os.path.join(root, "staged")
    records = spark.read.parquet(os.path.join(tiny, "trip_records.parquet"))
    # Shuffled arrival order, so copies and late rows land in different files.
    records.orderBy(F.xxhash64(*records.columns)).repartition(6).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    data = os.path.join(root, "data")
    os.makedirs(os.path.join(data, "trip_records.parquet"))
    os.makedirs(os.path.join(data, "trip_csv_lines.parquet"))
    for name in ("gazetteer.parquet",):
        shutil.copy(os.path.join(tiny, name), os.path.join(data, name))
    lines = spark.read.parquet(os.path.join(tiny, "trip_csv_lines.parquet"))
    lines.repartition(3).write.mode("overwrite").parquet(os.path.join(root, "lines"))
    line_parts = sorted(p for p in os.listdir(os.path.join(root, "lines")) if p.endswith(".parquet"))

    def arrive(first: bool):
        chosen = parts[:3] if first else parts[3:]
        for p in chosen:
            shutil.copy(os.path.join(staged, p), os.path.join(data, "trip_records.parquet", p))
        chosen = line_parts[:1] if first else line_parts[1:]
        for p in chosen:
            shutil.copy(os.path.join(root, "lines", p), os.path.join(data, "trip_csv_lines.parquet", p))

    return data, arrive


PAIRS = [
    ("stream_rides_by_date", "rides_by_date"),
    ("stream_rides_by_hour", "rides_by_hour"),
    ("stream_duration_by_hour", "duration_by_hour"),
    ("stream_rides_by_weekday", "rides_by_weekday"),
    ("stream_rides_by_date_hour", "rides_by_date_hour"),
    ("stream_late_rows", "late_trip_rows"),
    ("stream_clean_trips", "clean_trips"),
    ("stream_ingest_trip_csv", "ingest_trip_csv"),
    ("stream_route_counts", "popular_routes"),
]


def test_streams_resume_and_match_batch(spark, growing):
    data, arrive = growing
    arrive(True)
    for stream_name, _ in PAIRS + [("stream_dedup_trips", None), ("stream_pickup_zone_counts", None)]:
        getattr(stream_runs, stream_name)(spark, data, max_files_per_trigger=1).count()
    arrive(False)
    for stream_name, batch_name in PAIRS:
        got, cols = rows_of_spark(getattr(stream_runs, stream_name)(spark, data, max_files_per_trigger=1))
        want, want_cols = rows_of_spark(getattr(jobs, batch_name)(spark, data))
        assert cols == want_cols, stream_name
        assert diff(got, want) == ([], []), stream_name
    zones = {r.zone: r.n_trips for r in jobs.fit_pickup_zones(spark, data).collect()}
    assert {r.zone: r.n_trips for r in stream_runs.stream_pickup_zone_counts(spark, data).collect()} == zones
    dedup = stream_runs.stream_dedup_trips(spark, data, max_files_per_trigger=1)
    records = spark.read.parquet(os.path.join(data, "trip_records.parquet"))
    assert diff(rows_of_spark(dedup)[0], rows_of_spark(records.distinct())[0]) == ([], [])


def test_stream_zone_and_route_counts_match_batch(spark, tiny):
    zones_now = {r.zone: r.n_trips for r in jobs.fit_pickup_zones(spark, tiny).collect()}
    streamed = {r.zone: r.n_trips for r in stream_runs.stream_pickup_zone_counts(spark, tiny).collect()}
    assert streamed == zones_now
    got = rows_of_spark(stream_runs.stream_route_counts(spark, tiny))[0]
    want = rows_of_spark(jobs.popular_routes(spark, tiny))[0]
    assert diff(got, want) == ([], [])


def test_batch_failing_midway_is_rewritten_not_duplicated(spark, tiny, tmp_path):
    from pyspark.errors import StreamingQueryException

    from tripzones.schema import RECORD_SCHEMA
    from tripzones.streaming import jobs as streams
    from tripzones.streaming.sources import table_stream

    src = str(tmp_path / "src")
    spark.read.parquet(os.path.join(tiny, "trip_records.parquet")).repartition(3).write.parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    state = {"failed": False}

    def second(batch):
        # Fails once, after the first table of the batch has been written.
        if not state["failed"]:
            state["failed"] = True
            raise RuntimeError("simulated executor loss")
        return batch

    def run():
        q = streams.start_split(table_stream(spark, src, RECORD_SCHEMA, 1), {"a": lambda b: b, "b": second}, out, ckpt)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    with pytest.raises(StreamingQueryException):
        run()
    run()
    records = spark.read.parquet(src)
    for name in ("a", "b"):
        got = streams.read_appended(spark, f"{out}/{name}", records.columns)
        assert diff(rows_of_spark(got)[0], rows_of_spark(records)[0]) == ([], []), name


def test_streams_over_an_empty_table_give_empty_results(spark, tiny, tmp_path):
    data = str(tmp_path / "empty")
    records = spark.read.parquet(os.path.join(tiny, "trip_records.parquet"))
    records.limit(0).write.parquet(os.path.join(data, "trip_records.parquet"))
    assert stream_runs.stream_rides_by_hour(spark, data).count() == 0
    assert stream_runs.stream_clean_trips(spark, data).columns == records.columns
    assert stream_runs.stream_dedup_trips(spark, data).count() == 0


def test_continuous_trigger_keeps_result_current(spark, tiny, tmp_path):
    from tripzones.operators import cleaning, reports
    from tripzones.schema import RECORD_SCHEMA
    from tripzones.streaming import jobs as streams
    from tripzones.streaming.sources import table_stream

    src = os.path.join(tiny, "trip_records.parquet")
    trips = cleaning.clean_trips(table_stream(spark, src, RECORD_SCHEMA))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = streams.start_aggregate(reports.rides_by_hour(trips), out, ckpt, available_now=False,
                                processing_time="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = rows_of_spark(spark.read.parquet(f"{out}/result"))[0]
    want = rows_of_spark(jobs.rides_by_hour(spark, tiny))[0]
    assert diff(got, want) == ([], [])
