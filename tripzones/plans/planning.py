"""Jobs for planning: where taxis gather, what demand and travel times to expect, and how routes change.

Each is ``job(spark, data_dir) -> DataFrame``, like those of :mod:`tripzones.plans.jobs`, and reuses the saved
cleaned trips, zones and names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.functions.time import duration_minutes
from tripzones.operators import demand, durations, geocode, hot_spots, reports, sharing
from tripzones.operators.enrich import zone_names
from tripzones.plans import jobs, steps
from tripzones.plans.workspace import saved_table
from tripzones.sources import tables


def _pickup_centres(spark: SparkSession, data_dir: str) -> demand.Centres:
    return steps.saved_centres(spark, tables.trip_records(spark, data_dir), "pickup")


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied taxis leaving and reaching each pickup zone by the hour, to see where empty ones gather or run short."""
    named = steps.saved_name_rows(spark, tables.trip_records(spark, data_dir), tables.gazetteer(spark, data_dir))
    areas = zone_names(named).where("side = 'pickup'")
    return demand.taxi_balance(jobs.clean_trips(spark, data_dir), _pickup_centres(spark, data_dir), areas)


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups expected in each zone and hour of the newly ingested dates, learned from the year before, beside the actual ones."""
    centres = _pickup_centres(spark, data_dir)
    key = (steps.trips_key(tables.trip_records(spark, data_dir)), centres)
    learned = saved_table(spark, "learned-demand", key, lambda: demand.learn_demand(jobs.clean_trips(spark, data_dir), centres))
    return demand.forecast_demand(learned, jobs.clean_new_trips(spark, data_dir), centres)


def unusual_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that last unusually short or long for their route, which distort the mean travel times."""
    return durations.unusual_durations(jobs.enrich_trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel time of each newly ingested trip as foreseen at pickup, learned from the year before, beside the true one."""
    model = durations.learn_durations(jobs.clean_trips(spark, data_dir))
    true = duration_minutes("pickup_datetime", "dropoff_datetime").cast("double").alias("duration_min")
    return durations.predict_durations(model, jobs.clean_new_trips(spark, data_dir)).select("file_name", "line_no", true, "predicted_min")


def route_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's trips, travel time and fare in the newly ingested months against the same months a year earlier."""
    return reports.route_year_comparison(jobs.enrich_new_trips(spark, data_dir), jobs.enrich_trips(spark, data_dir))


def zone_names_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area where most trips of each zone really start or end, to check the name taken at its centre."""
    places = tables.gazetteer(spark, data_dir)
    return geocode.zone_names_by_trips(jobs.cell_zone_map(spark, data_dir), places, jobs.name_zone_centres(spark, data_dir))


def pickup_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of neighbouring busy pickup cells, to see where taxi stands would serve most trips."""
    return hot_spots.hot_spots(steps.cells_of(spark, tables.trip_records(spark, data_dir), "pickup"))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips could have shared a taxi with another trip, by pickup hour."""
    return sharing.shareable_trips(jobs.clean_trips(spark, data_dir))
