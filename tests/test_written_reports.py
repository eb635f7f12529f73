"""Jobs that write their result: the files hold the rows that the job returns."""

import os
import shutil

import pytest

from tripzones.plans import jobs

REPORTS = {
    "profile_raw_trips": False, "profile_clean_trips": False, "rides_by_weekday": False, "rides_by_date": False, "rides_by_hour": False,
    "duration_by_hour": False, "duration_by_weekday": False, "popular_routes": True, "route_stats_by_weekday": True,
    "route_stats_by_hour": True, "zone_catalog": True,
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_written_as_csv_with_header(spark, tiny, name):
    rows = getattr(jobs, name)(spark, tiny)
    path = jobs.report_path(spark, tiny, name, REPORTS[name])
    back = spark.read.option("header", True).option("multiLine", True).csv(path)
    assert back.columns == rows.columns
    text = lambda x: "" if x is None else x.strftime("%m/%d/%Y") if hasattr(x, "strftime") else str(x)
    first = rows.columns[0]
    assert [x or "" for (x,) in back.select(first).collect()] == [text(x) for (x,) in rows.select(first).collect()]


def test_saved_tables_follow_a_file_replaced_in_place(spark, tiny, tmp_path):
    shutil.copyfile(os.path.join(tiny, "trip_records.parquet"), tmp_path / "trip_records.parquet")
    before = jobs.count_clean_trips(spark, str(tmp_path)).first()[0]
    few = spark.read.parquet(os.path.join(tiny, "trip_records.parquet")).limit(300).toPandas()
    few.to_parquet(tmp_path / "trip_records.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(str(tmp_path))
    assert 0 < jobs.count_clean_trips(spark, str(tmp_path)).first()[0] < before
