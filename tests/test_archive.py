"""The trip archive: each trip once, and only months with new trips are rewritten."""

import datetime as dt
import os

import pytest

from compare import diff, expected, rows_of_spark
from rows import trips
from tripzones.plans import archive, jobs
from tripzones.schema import RECORD_COLUMNS
from tripzones.sources import tables


def _files(path):
    return {month: {f: os.stat(os.path.join(path, month, f)).st_mtime_ns for f in os.listdir(os.path.join(path, month))}
            for month in os.listdir(path) if month.startswith("pickup_month=")}


def _rows(spark, path):
    return sorted(map(str, archive.read_archive(spark, path).collect()))


def test_loading_again_changes_nothing_and_other_months_stay_untouched(spark, tmp_path):
    path = str(tmp_path / "archive")
    march = dt.datetime(2014, 3, 1, 0, 0, 1)
    first = trips(spark, {}, {}, {"trip_distance": float("nan")}, {"trip_distance": float("nan")}, {"tolls_amount": -0.0},
                  {"pickup_datetime": march}, {"pickup_datetime": None, "vendor_id": None})
    archive.merge_trips(spark, path, first)
    rows, files = _rows(spark, path), _files(path)
    assert len(rows) == 4 and set(files) == {"pickup_month=2014-01", "pickup_month=2014-03", "pickup_month=__HIVE_DEFAULT_PARTITION__"}

    archive.merge_trips(spark, path, first)
    assert _rows(spark, path) == rows

    files = _files(path)
    late = trips(spark, {"pickup_datetime": march, "source_file": "z.csv"}, {"pickup_datetime": march, "vendor_id": "cmt"})
    archive.merge_trips(spark, path, late)
    now = _files(path)
    assert {m for m in now if now[m] != files[m]} == {"pickup_month=2014-03"}
    found = archive.read_archive(spark, path).where("pickup_month = '2014-03'").select("vendor_id", "source_file").collect()
    assert sorted(map(tuple, found)) == [("CMT", "trips_2014-01.csv"), ("cmt", "trips_2014-01.csv")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_of_both_tables(spark, data_root, tmp_path, scale):
    data_dir = os.path.join(data_root, scale)
    got, columns = rows_of_spark(archive.build_trip_archive(spark, data_dir))
    assert columns == [*RECORD_COLUMNS, "pickup_month"]
    delivered = jobs.ingest_trip_csv(spark, data_dir).withColumnRenamed("file_name", "source_file").select(*RECORD_COLUMNS)
    want = expected(tmp_path, "distinct_trips", trips=tables.trip_records(spark, data_dir).union(delivered))
    assert diff(got, want) == ([], [])
