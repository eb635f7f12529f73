"""The whole run writes eleven outputs equal to the separate reports."""

import os

from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from tripzones.operators import reports
from tripzones.plans import jobs
from tripzones.plans.report_run import OUTPUTS, REPORTS, run_trip_report, update_trip_reports
from tripzones.schema import TRIP_COLUMNS
from tripzones.sources import csv_lines, tables
from tripzones.sources.sinks import replace_parts

SAME_AS = {
    "quality_raw": "profile_raw_trips",
    "quality_clean": "profile_clean_trips",
    "zone_catalog": "zone_catalog",
    "popular_routes": "popular_routes",
    "rides_by_weekday": "rides_by_weekday",
    "route_stats_by_weekday": "route_stats_by_weekday",
    "route_stats_by_hour": "route_stats_by_hour",
    "rides_by_date": "rides_by_date",
    "rides_by_hour": "rides_by_hour",
    "duration_by_hour": "duration_by_hour",
    "duration_by_weekday": "duration_by_weekday",
}


def test_run_outputs_match_reports_and_rerun_is_stable(spark, tiny, tmp_path):
    out = str(tmp_path / "run")
    trips, places = tables.trip_records(spark, tiny), tables.gazetteer(spark, tiny)
    first = {r.output: r.n_rows for r in run_trip_report(spark, trips, places, out).collect()}
    assert sorted(first) == sorted(OUTPUTS)
    for output, job in SAME_AS.items():
        want = getattr(jobs, job)(spark, tiny)
        assert first[output] == want.count(), output
        written = spark.read.option("header", True).schema(want.schema).option("dateFormat", "MM/dd/yyyy").option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            os.path.join(out, output))
        # The files keep "" apart from null, but Spark's CSV reader reads both as null.
        got_rows = [tuple(None if v == "" else v for v in r) for r in rows_of_spark(written)[0]]
        want_rows = [tuple(None if v == "" else v for v in r) for r in rows_of_spark(want)[0]]
        assert diff(got_rows, want_rows) == ([], []), output
    ordered = spark.read.option("header", True).csv(os.path.join(out, "rides_by_hour")).collect()
    counts = [int(r.n_trips) for r in ordered]
    assert counts == sorted(counts, reverse=True)
    again = {r.output: r.n_rows for r in run_trip_report(spark, trips, places, out).collect()}
    assert again == first


def test_run_from_monthly_csv_files_matches_table_run(spark, tiny, tmp_path):
    from tripzones.plans.report_run import run_trip_report_from_csv
    from tripzones.schema import TRIP_COLUMNS

    records = tables.trip_records(spark, tiny)
    csv_dir = str(tmp_path / "csv")
    # One CSV folder per source month, header row first, fields in schema order.
    (records.select(*TRIP_COLUMNS, "source_file").write.partitionBy("source_file")
     .option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_dir))
    from_csv = run_trip_report_from_csv(spark, f"{csv_dir}/*/*.csv", os.path.join(tiny, "gazetteer.parquet"),
                                        str(tmp_path / "out_csv"))
    from_table = run_trip_report(spark, records, tables.gazetteer(spark, tiny), str(tmp_path / "out_table"))
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_table.collect()))
    for name in ("popular_routes", "route_stats_by_hour", "quality_clean"):
        # Means and deviations are compared to 9 significant digits: sums run
        # in another order when the input is split differently.
        a, b = (
            [tuple(f"{float(v):.9g}" if k in ("mean", "stddev", "avg_duration_min", "avg_distance", "avg_fare",
                                              "avg_cost") and v not in (None, "NaN") else v
                   for k, v in r.asDict().items())
             for r in spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / out / name)).collect()]
            for out in ("out_csv", "out_table")
        )
        if name == "quality_clean":
            # CSV cannot tell an empty flag from a missing one: read back, '' is
            # null and gets filled, so only that column's minimum may differ.
            a = [r[:4] + r[5:] if r[0] == "store_and_fwd_flag" else r for r in a]
            b = [r[:4] + r[5:] if r[0] == "store_and_fwd_flag" else r for r in b]
        assert sorted(a, key=repr) == sorted(b, key=repr), name


def test_csv_files_are_parsed_like_delivered_lines(spark, data_root, tmp_path):
    lines = tables.trip_csv_lines(spark, os.path.join(data_root, "odd"))
    for name, own in lines.orderBy("file_name", "line_no").toPandas().groupby("file_name"):
        (tmp_path / name).write_text("".join(line + "\n" for line in own.drop_duplicates("line_no").line))
    want, _ = rows_of_spark(csv_lines.parse_trip_lines(lines.dropDuplicates(["file_name", "line_no"])).select(*TRIP_COLUMNS))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for part in (size, "10000"):  # whole files, and files read in many stretches
            spark.conf.set("spark.sql.files.maxPartitionBytes", part)
            got, _ = rows_of_spark(csv_lines.read_trip_files(spark, str(tmp_path)))
            assert diff(got, want) == ([], [])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_updates_end_the_same_in_any_order_and_when_repeated(spark, tiny, tmp_path):
    trips, places, lines = tables.trip_records(spark, tiny), tables.gazetteer(spark, tiny), tables.trip_csv_lines(spark, tiny)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    assert len(files) > 1
    update = lambda name, new: update_trip_reports(spark, trips, places, new, str(tmp_path / name / "state"), str(tmp_path / name / "reports"))
    at_once = {r.output: r.n_rows for r in update("once", lines).collect()}
    for name in [files[-1], *files]:
        singly = update("singly", lines.where(F.col("file_name") == name))
    assert {r.output: r.n_rows for r in singly.collect()} == at_once

    all_trips = jobs.enrich_trips(spark, tiny).union(jobs.enrich_new_trips(spark, tiny))
    assert sorted(at_once) == sorted(REPORTS)
    for name in REPORTS:
        want = getattr(reports, name)(all_trips)
        for way in ("once", "singly"):
            written = spark.read.option("header", True).schema(want.schema).option("dateFormat", "MM/dd/yyyy").option(
                "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / way / "reports" / name))
            assert diff(rows_of_spark(written)[0], rows_of_spark(want)[0]) == ([], []), name
    rejected = spark.read.parquet(str(tmp_path / "singly" / "state" / "rejects")).select("file_name", "line_no", "reason", "line")
    assert diff(rows_of_spark(rejected)[0], rows_of_spark(jobs.ingest_rejects(spark, tiny))[0]) == ([], [])


def test_each_delivered_file_is_kept_in_one_piece(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select((F.col("id") % 5).alias("file"), "id")
    replace_parts(rows, str(tmp_path / "kept"), "file")
    assert len(list((tmp_path / "kept").glob("file=*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "kept")).count() == 400


def test_only_lines_with_quotes_are_searched_for_them(spark):
    line = 'a,"b,c",,"d"'  # made up
    df = spark.createDataFrame([(line,), (line.replace('"', ""),), ("",), (None,)], "line string")
    fields = [r[0] for r in df.select(csv_lines.split_fields(F.col("line"))).collect()]
    assert fields == [["a", '"b,c"', "", '"d"'], ["a", "b", "c", "", "d"], [""], None]
    assert "WHEN contains(line" in str(csv_lines.split_fields(F.col("line")))
