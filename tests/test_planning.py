"""Planning jobs against reference SQL over the saved trips, and learned results on trips held out by time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, expected, rows_of_spark
from rows import trips
from tripzones.operators import demand, durations
from tripzones.plans import jobs, planning, steps
from tripzones.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_taxi_balance(spark, data_dir, tmp_path):
    centres = steps.saved_centres(spark, tables.trip_records(spark, data_dir), "pickup")
    areas = {r.pickup_zone: r.pickup_area for r in jobs.enrich_trips(spark, data_dir).select("pickup_zone", "pickup_area").distinct().collect()}
    ends = []
    for t in jobs.enrich_trips(spark, data_dir).toPandas().itertuples():
        for side, way in (("pickup", -1), ("dropoff", 1)):
            x, y = float(getattr(t, f"{side}_cell_lon")), float(getattr(t, f"{side}_cell_lat"))
            zone = min(centres, key=lambda c: ((x - c[1]) ** 2 + (y - c[2]) ** 2, c[0]))[0]
            time = getattr(t, f"{side}_datetime")
            ends.append((zone, areas[zone], time.to_pydatetime() if time == time else None, way))
    ends = spark.createDataFrame(ends, "zone int, area string, time timestamp_ntz, way int")
    got, _ = rows_of_spark(planning.zone_taxi_balance(spark, data_dir))
    assert diff(got, expected(tmp_path, "taxi_balance", ends=ends)) == ([], [])


def test_unusual_durations(spark, data_dir, tmp_path):
    got, _ = rows_of_spark(planning.unusual_duration_trips(spark, data_dir))
    assert got and diff(got, expected(tmp_path, "unusual_durations", enriched_trips=jobs.enrich_trips(spark, data_dir))) == ([], [])


def test_trip_on_a_bound_is_usual(spark):
    start = dt.datetime(2014, 1, 1)
    rows = [(start, start + dt.timedelta(seconds=s), None, "B") for s in (100, 100, 200, 200, 350, 351)]
    enriched = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_area string, dropoff_area string")
    assert durations.route_duration_bounds(enriched.withColumn("duration_s", F.lit(7))).select("low_s", "high_s").collect() == [(7.0, 7.0)]
    # Quartiles 100 and 350: nothing lies outside -275 and 725.
    assert durations.unusual_durations(enriched).isEmpty()
    more = enriched.union(spark.createDataFrame([(start, start + dt.timedelta(seconds=s), None, "B") for s in (150, 150, 150, 150, 225, 226)], enriched.schema))
    # Quartiles 150 and 225 (third of twelve, ninth of twelve): 337.5 is the upper bound.
    assert sorted(r.duration_s for r in durations.unusual_durations(more).collect()) == [350, 351]


def test_route_year_comparison(spark, data_dir, tmp_path):
    got, _ = rows_of_spark(planning.route_year_comparison(spark, data_dir))
    want = expected(tmp_path, "route_year_comparison", new_trips=jobs.enrich_new_trips(spark, data_dir), enriched_trips=jobs.enrich_trips(spark, data_dir))
    assert got and diff(got, want) == ([], [])


def test_duration_prediction_beats_the_median(spark, sf001):
    found = planning.predict_trip_duration(spark, sf001)
    assert found.where("predicted_min is null or isnan(predicted_min) or predicted_min < 0").isEmpty()
    seconds = F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")
    median = jobs.clean_trips(spark, sf001).where(seconds > 0).agg(F.median(seconds / 60)).first()[0]
    ours, plain = found.where("duration_min > 0").agg(
        F.median(F.abs(F.col("predicted_min") - F.col("duration_min"))), F.median(F.abs(median - F.col("duration_min")))).first()
    assert ours <= 0.6 * plain


def test_prediction_looks_at_nothing_that_is_unknown_at_pickup(spark):
    end = dt.datetime(2014, 1, 6, 8, 30)
    learned = durations.learn_durations(trips(spark, *({"dropoff_datetime": end + dt.timedelta(minutes=i), "dropoff_longitude": -73.9 + i / 100} for i in range(20))))
    new = trips(spark, {}, {"dropoff_datetime": None, "trip_distance": 99.0, "fare_amount": None, "total_amount": -1.0}, {"pickup_datetime": None, "passenger_count": None})
    first, same, untimed = (r.predicted_min for r in durations.predict_durations(learned, new).collect())
    assert first == same and untimed >= 0


def test_forecast_follows_weekday_and_hour(spark):
    monday = dt.datetime(2014, 1, 6, 8, 5)
    centres = [(0, -73.98, 40.75), (1, -73.0, 41.0)]
    year = [{"pickup_datetime": monday + dt.timedelta(days=7 * week)} for week in (0, 0, 1, 3)]
    learned = demand.learn_demand(trips(spark, *year), centres)
    assert learned.count() == 2 * 7 * 24
    new = trips(spark, {"pickup_datetime": dt.datetime(2015, 1, 5, 23, 59)}, {"pickup_datetime": None})
    found = {(r.zone, r.hour_start.hour): (r.n_trips, r.expected_trips) for r in demand.forecast_demand(learned, new, centres).collect()}
    assert len(found) == 48 and found[0, 8] == (0, 1.0) and found[0, 23] == (1, 0.0) and found[1, 8] == (0, 0.0)


def test_learning_demand_rounds_each_coordinate_once(spark):
    learned = demand.learn_demand(trips(spark, {}), [(i, -74.0 + i / 10, 40.7) for i in range(12)])
    plan = learned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("round(") == 2


def test_forecast_error(spark, sf001):
    found = planning.forecast_zone_demand(spark, sf001).toPandas()
    total = found.n_trips.sum()
    found["expected"] = found.expected_trips * total / found.expected_trips.sum()
    pairs = found.groupby(["zone", found.hour_start.dt.hour])[["n_trips", "expected"]].sum()
    assert (pairs.n_trips - pairs.expected).abs().sum() <= 0.05 * total + (len(pairs) * total) ** 0.5
