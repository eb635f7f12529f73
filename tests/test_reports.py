import datetime as dt

from pyspark.sql import functions as F

from rows import trips
from tripzones.operators import geocode, reports


def _routes(spark, pairs):
    return spark.createDataFrame(
        [(a, b, dt.datetime(2014, 1, 6, 8), dt.datetime(2014, 1, 6, 8, 30), 2.0, 10.0, 12.0, 2.0, 40.7)
         for a, b in pairs],
        "pickup_area string, dropoff_area string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "trip_distance float, fare_amount float, total_amount float, tip_amount float, pickup_latitude float",
    )


def test_same_area_filter_keeps_null_areas(spark):
    df = _routes(spark, [("a", "a"), ("a", "b"), (None, "b"), ("a", None), (None, None), ("a", "b")])
    got = [tuple(r) for r in reports.popular_routes(df).collect()]
    assert got == [("a", "b", 2), (None, None, 1), (None, "b", 1), ("a", None, 1)]


def test_route_report_matches_cube_rollup(spark):
    df = _routes(spark, [("a", "b"), ("a", "b"), ("b", "a"), (None, "a")]).withColumns(
        {"pickup_zone": F.lit(0), "dropoff_zone": F.lit(1)})
    direct = reports.route_stats_by_hour(df).collect()
    cube = reports.route_stats_by_hour(reports.demand_cube(df)).collect()
    assert direct == cube
    assert reports.popular_routes(df).collect() == reports.popular_routes(reports.demand_cube(df)).collect()


def test_rides_by_date_chronological_across_years(spark):
    df = trips(spark, {"pickup_datetime": dt.datetime(2015, 1, 1, 1)}, {"pickup_datetime": dt.datetime(2014, 12, 31, 23)},
               {"pickup_datetime": None})
    got = [r.pickup_date for r in reports.rides_by_date(df).collect()]
    assert got == [None, dt.date(2014, 12, 31), dt.date(2015, 1, 1)]


def test_descending_reports_break_ties_on_keys(spark):
    df = trips(spark, {"pickup_datetime": dt.datetime(2014, 1, 6, 5)}, {"pickup_datetime": dt.datetime(2014, 1, 6, 3)})
    assert [r.hour for r in reports.rides_by_hour(df).collect()] == [3, 5]


def test_time_reports_sum_to_row_count(spark, sf001):
    from tripzones.plans import jobs

    n = jobs.count_clean_trips(spark, sf001).first().n_trips
    for fn in (jobs.rides_by_hour, jobs.rides_by_date, jobs.rides_by_weekday, jobs.rides_by_weekday_hour):
        assert fn(spark, sf001).agg(F.sum("n_trips")).first()[0] == n


def test_catalog_keeps_first_zone_per_area(spark):
    named = spark.createDataFrame(
        [("pickup", 0, 1.0, 2.0, 1, "x", "1"), ("pickup", 1, 1.0, 2.0, 2, None, "2"),
         ("dropoff", 0, 1.0, 2.0, 3, "x", "3"), ("dropoff", 1, 1.0, 2.0, 4, None, "4"),
         ("dropoff", 2, 1.0, 2.0, 5, "y", "11420")],
        "side string, zone int, center_lon double, center_lat double, place_id bigint, area string, postcode string",
    )
    got = [(r.side, r.zone, r.area) for r in geocode.zone_catalog(named).collect()]
    assert got == [("pickup", 0, "x"), ("pickup", 1, None), ("dropoff", 2, "y")]
    renamed = geocode.with_airport_override(named).where(F.col("postcode") == "11420").first().area
    assert renamed == "JFK Terminal"


def test_airport_trip_counts_both_directions(spark):
    df = _routes(spark, [("JFK Terminal", "a"), ("a", "JFK Terminal"), ("JFK Terminal", "JFK Terminal")])
    got = {(r.direction, r.n_trips) for r in reports.airport_trips_by_hour(df).collect()}
    assert got == {("from", 2), ("to", 2)}


def test_top_routes_per_hour_limits_each_hour(spark):
    df = _routes(spark, [("a", "b")] * 3 + [("b", "c")] * 2 + [("c", "d"), ("d", "e")])
    got = reports.top_routes_per_hour(df, per_hour=3).collect()
    assert [(r.route_rank, r.pickup_area, r.n_trips) for r in got] == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]


def test_busiest_cell_ties_go_to_smaller_cell(spark):
    from tripzones.operators import quality

    df = trips(
        spark,
        {"pickup_longitude": -73.9, "pickup_latitude": 40.7},
        {"pickup_longitude": -73.9, "pickup_latitude": 40.7},
        {"pickup_longitude": -74.0, "pickup_latitude": 40.8},
        {"pickup_longitude": -74.0, "pickup_latitude": 40.8},
        {"pickup_longitude": -73.5, "pickup_latitude": 40.6},
        {"pickup_datetime": None},
    )
    r = quality.busiest_pickup_cell_by_month(df).collect()
    assert len(r) == 1
    assert (round(r[0].cell_lon, 3), round(r[0].cell_lat, 3), r[0].n_trips, r[0].month_trips) == (-74.0, 40.8, 2, 5)
    assert r[0].share == 0.4


def test_route_fare_per_mile_weighs_by_miles(spark):
    df = _routes(spark, [("a", "b"), ("a", "b"), ("a", "a")]).withColumn(
        "trip_distance", F.when(F.col("pickup_area") == "a", F.lit(2.0)).cast("float"))
    df = df.withColumn("fare_amount", F.lit(10.0).cast("float"))
    rows = reports.route_fare_per_mile(df).collect()
    assert [(r.pickup_area, r.dropoff_area, r.n_trips, r.fare_per_mile) for r in rows] == [("a", "b", 2, 5.0)]


def test_new_trips_by_zone_accounts_for_every_clean_new_trip(spark, tiny):
    from tripzones.operators import cleaning, enrich
    from tripzones.plans import jobs, steps
    from tripzones.schema import SIDES, TRIP_COLUMNS
    from tripzones.sources import tables

    counted = jobs.new_trips_by_zone(spark, tiny).agg(F.sum("n_trips")).first()[0]
    new = cleaning.clean_trips(jobs.ingest_trip_csv(spark, tiny).select(*TRIP_COLUMNS))
    records = tables.trip_records(spark, tiny)
    centres = {s: steps.saved_centres(spark, records, s) for s in SIDES}
    names = enrich.zone_names(steps.saved_name_rows(spark, records, tables.gazetteer(spark, tiny)))
    same = enrich.enrich_trips(new, centres, names).where(F.col("pickup_area") == F.col("dropoff_area")).count()
    assert counted + same == new.count()
