import datetime as dt

import pytest

from tripzones.functions import (
    date_label,
    duration_minutes,
    great_circle_miles,
    iso_weekday,
    net_cost,
    snap_to_grid,
    weekday_name,
)
from tripzones.functions.address import area_label, parse_address, postcode


def test_weekday_monday_one_sunday_seven(spark):
    df = spark.createDataFrame([(dt.datetime(2014, 1, 5, 12),), (dt.datetime(2014, 1, 6, 12),), (None,)],
                               "ts timestamp_ntz")
    got = df.select(iso_weekday("ts").alias("d"), weekday_name("ts").alias("n")).collect()
    assert [(r.d, r.n) for r in got] == [(7, "Sun"), (1, "Mon"), (None, None)]


def test_duration_whole_seconds_and_no_zone_shift(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2014, 1, 1, 0, 0, 0, 900000), dt.datetime(2014, 1, 1, 0, 0, 1, 100000)),
            (dt.datetime(2014, 3, 9, 1, 55), dt.datetime(2014, 3, 9, 3, 5)),
            (dt.datetime(2014, 3, 9, 3, 5), dt.datetime(2014, 3, 9, 1, 55)),
            (None, dt.datetime(2014, 3, 9, 1, 55)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r.d for r in df.select(duration_minutes("a", "b").alias("d")).collect()]
    assert got[0] == pytest.approx(1 / 60, rel=1e-6)
    assert got[1:] == [70.0, -70.0, None]


def test_cost_is_float_difference(spark):
    df = spark.createDataFrame([(12.3, 2.1), (5.0, None)], "t float, p float")
    got = [r.c for r in df.select(net_cost("t", "p").cast("double").alias("c")).collect()]
    assert got[0] == pytest.approx(10.200000762939453, abs=1e-12)
    assert got[1] is None


def test_grid_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(40.8125,), (-73.8125,)], "x float")
    got = [r.r for r in df.select(snap_to_grid("x").cast("double").alias("r")).collect()]
    assert got == pytest.approx([40.813, -73.813], abs=1e-5)


def test_great_circle(spark):
    df = spark.createDataFrame([(40.758, -73.985, 40.645, -73.785), (40.7, -73.9, 40.7, -73.9),
                                (None, -73.9, 40.7, -73.9)], "a double, b double, c double, d double")
    got = [r.m for r in df.select(great_circle_miles("a", "b", "c", "d").alias("m")).collect()]
    assert got[0] == pytest.approx(13.069593, abs=1e-5)
    assert got[1] == 0.0 and got[2] is None
    sym = df.select(great_circle_miles("c", "d", "a", "b").alias("m")).first().m
    assert sym == pytest.approx(got[0], rel=1e-12)


def test_date_label(spark):
    df = spark.createDataFrame([(dt.datetime(2014, 12, 31, 23),)], "ts timestamp_ntz")
    assert df.select(date_label("ts")).first()[0] == "12/31/2014"


# Made-up geocoder answers covering the parser's edge cases.
PAYLOADS = [
    ('{"address":{"commercial":"Dock Market","neighbourhood":"Old Quay","postcode":"10001"}}', "Dock Market", "10001"),
    ('{"address":{"neighbourhood":"Elm Rise","suburb":"Southside","postcode":"10002:10003"}}', "Elm Rise", "10002"),
    ('{"address":{"commercial":null,"road":"Cedar Way","postcode":"10015"}}', None, "10015"),
    ('{"address":{"road":"Birch Lane","postcode":"10014-1234"}}', "Birch Lane", "10014-1234"),
    ('{"address":{"neighbourhood":"West Bank","postcode":"07030"}}', "West Bank", "07030"),
    ('{"address":{"suburb":"North Hill","postcode":""}}', "North Hill", None),
    ('{"address":{"suburb":"\\u00d1and\\u00fa"}}', "Ñandú", None),
    ('{"address":{"road":"  Quarry Way "}}', "  Quarry Way ", None),
    ('{"address":"somewhere"}', None, None),
    ('{"error":"Unable to geocode"}', None, None),
    ('{"address":{"road":"Ash Road","postcode":"1', None, None),
]


def test_address_parsing(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "payload string")
    m = parse_address("payload")
    got = df.select(area_label(m).alias("a"), postcode(m).alias("p"), m.isNotNull().alias("ok")).collect()
    assert [(r.a, r.p) for r in got] == [(a, p) for _, a, p in PAYLOADS]
    assert [r.ok for r in got][-3:] == [False, False, False]
