import contextlib
import io
import math

from rows import trips
from tripzones.operators import cleaning


def test_strict_bounds_null_and_nan_fail(spark):
    df = trips(
        spark,
        {},
        {"pickup_latitude": 38.0},
        {"pickup_latitude": 43.0},
        {"pickup_latitude": 0.0, "pickup_longitude": 0.0},
        {"pickup_latitude": None},
        {"pickup_latitude": math.nan},
        {"dropoff_longitude": -71.0},
        {"dropoff_latitude": 43.99},
    )
    kept = cleaning.clean_trips(df).collect()
    assert [r.pickup_latitude for r in kept] == [40.75, 40.75]
    q = cleaning.box_filter_quarantine(df).collect()
    assert [r.reject_reason for r in q] == [
        "pickup_latitude", "pickup_latitude", "pickup_latitude", "pickup_latitude", "pickup_latitude",
        "dropoff_longitude",
    ]
    assert len(kept) + len(q) == df.count()


def test_only_null_flag_is_filled(spark):
    df = trips(spark, {"store_and_fwd_flag": None}, {"store_and_fwd_flag": ""}, {"store_and_fwd_flag": " "},
               {"store_and_fwd_flag": "Y"})
    flags = [r.store_and_fwd_flag for r in cleaning.clean_trips(df).collect()]
    assert flags == ["N", "", " ", "Y"]


def test_columns_and_repeats_kept(spark):
    df = trips(spark, {}, {})
    out = cleaning.clean_trips(df)
    assert out.columns == df.columns
    assert out.count() == 2


def test_box_filter_reaches_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    trips(spark, {}, {"pickup_latitude": 0.0}).write.parquet(path)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cleaning.clean_trips(spark.read.parquet(path)).explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(pickup_latitude,38.0)" in pushed[0]
    assert "LessThan(dropoff_longitude,-71.0)" in pushed[0]


def test_count_trips(spark):
    assert cleaning.count_trips(trips(spark, {}, {}, {"pickup_latitude": None})).first().n_trips == 3
    assert cleaning.count_trips(cleaning.clean_trips(trips(spark, {}, {"pickup_latitude": None}))).first()[0] == 1


def test_copies_are_counted_whatever_their_nulls_and_zeros(spark):
    from tripzones.operators import quality

    nan = float("nan")
    rows = trips(
        spark, {}, {}, {"tip_amount": 0.0}, {"tip_amount": -0.0}, {"tip_amount": nan}, {"tip_amount": nan}, {"tip_amount": nan},
        {"vendor_id": None, "rate_code": "CMT"}, {"vendor_id": "CMT", "rate_code": None}, {"fare_amount": 7.0})
    found = quality.duplicate_trip_rows(rows)
    assert sorted(r.n_copies for r in found.collect()) == [2, 2, 3] and found.columns == [*rows.columns, "n_copies"]
    assert {r.check_name: r.n_rows for r in quality.trip_quality_flags(rows).collect()}["repeated_row"] == 4
    assert {r.n_total for r in quality.trip_quality_flags(rows.limit(0)).collect()} == {0}
