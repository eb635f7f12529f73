from tripzones.sources import csv_lines

HEADER = " vendor_id, pickup_datetime"
GOOD = "VTS,2015-01-01 02:12:15,2015-01-01 02:22:54,1,3.29,-73.965870,40.788499,1,,-73.950654,40.826503,CSH,15.0,0.5,0.5,0.00,0.00,16.00"


def _lines(spark, texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no bigint, line string")


def test_parse_binds_by_position(spark):
    texts = [
        HEADER,
        "",
        GOOD,
        '"CMT", 2015-01-01 02:12:15 ,2015-02-30 02:22:54,n/a,$7.50,12..5,40.7,1,N,-73.9,40.8,CRD',
        GOOD + ",extra field, more",
        '"A,B",2015-01-01 02:12:15',
    ]
    rows = {r.line_no: r for r in csv_lines.parse_trip_lines(_lines(spark, texts)).collect()}
    assert sorted(rows) == [3, 4, 5, 6]
    g = rows[3]
    assert g.vendor_id == "VTS" and g.store_and_fwd_flag is None and abs(g.total_amount - 16.0) < 1e-6
    b = rows[4]
    assert b.vendor_id == "CMT" and b.pickup_datetime.day == 1 and b.dropoff_datetime is None
    assert b.passenger_count is None and b.trip_distance is None and b.pickup_longitude is None
    assert b.fare_amount is None and b.total_amount is None
    assert rows[5].total_amount == rows[3].total_amount
    assert rows[6].vendor_id == "A,B" and rows[6].dropoff_datetime is None
    rej = {r.line_no: r.reason for r in csv_lines.reject_lines(_lines(spark, texts)).collect()}
    assert rej == {4: "short", 5: "extra", 6: "short"}


def test_bad_value_reason(spark):
    bad = GOOD.replace("3.29", "3..29")
    rej = csv_lines.reject_lines(_lines(spark, [HEADER, bad, GOOD])).collect()
    assert [(r.line_no, r.reason, r.line) for r in rej] == [(2, "bad_value", bad)]


def test_blank_numeric_field_is_empty_not_bad(spark):
    blank_tip = GOOD.replace(",0.00,0.00,16.00", ",  ,0.00,16.00")
    rows = csv_lines.parse_trip_lines(_lines(spark, [HEADER, blank_tip])).collect()
    assert rows[0].tip_amount is None and rows[0].tolls_amount == 0.0
    assert csv_lines.reject_lines(_lines(spark, [HEADER, blank_tip])).count() == 0


def test_monthly_csv_reader_binds_by_position(spark, tmp_path):
    from tripzones.sources import tables

    path = tmp_path / "trips_2015-01.csv"
    # Header names differ from the schema on purpose; values are made up for the test.
    path.write_text("\n".join([
        " VendorID,pickup,dropoff,n,dist,plon,plat,rc,flag,dlon,dlat,pay,fare,sur,tax,tip,tolls,total",
        GOOD,
        "",
        GOOD.replace("3.29", "n/a"),
        "CMT,2015-01-02 10:00:00,2015-01-02 10:30:00,2",
        GOOD + ",extra",
    ]) + "\n")
    rows = tables.read_trip_csv(spark, str(path)).collect()
    assert len(rows) == 4
    assert rows[0].vendor_id == "VTS" and abs(rows[0].trip_distance - 3.29) < 1e-6
    assert rows[1].trip_distance is None and abs(rows[1].total_amount - 16.0) < 1e-6
    assert rows[2].passenger_count == 2 and rows[2].trip_distance is None and rows[2].total_amount is None
    assert abs(rows[3].total_amount - 16.0) < 1e-6
