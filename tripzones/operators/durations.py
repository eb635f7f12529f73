"""Travel times: trips that last unusually long or short for their route, and predictions at pickup."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.geo import great_circle_miles
from tripzones.functions.time import duration_seconds
from tripzones.operators.zones import point_features

ROUTE = ["pickup_area", "dropoff_area"]


def route_duration_bounds(trips: DataFrame, reach: float = 1.5) -> DataFrame:
    """(pickup_area, dropoff_area, low_s, high_s): what lies beyond the quartiles by `reach` times their distance.

    Quartiles are exact, for all routes at once: trips are counted per route and second first, and running sums of
    these counts find each quartile. `trips` needs duration_s; null areas are areas of their own.
    """
    counts = trips.groupBy(*ROUTE, "duration_s").agg(F.count("*").alias("n"))
    route = Window.partitionBy(*ROUTE)
    counts = counts.withColumns({
        "up_to": F.sum("n").over(route.orderBy("duration_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum("n").over(route),
    })
    quartile = lambda quarters: F.min(F.when(4 * F.col("up_to") >= quarters * F.col("total"), F.col("duration_s")))
    found = counts.groupBy(*ROUTE).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    spread = reach * (F.col("q3") - F.col("q1"))
    return found.select(*ROUTE, (F.col("q1") - spread).alias("low_s"), (F.col("q3") + spread).alias("high_s"))


def unusual_durations(trips: DataFrame) -> DataFrame:
    """Enriched trips that last less than their route's low_s or more than its high_s; a trip on a bound isn't listed.

    Trips without both times are left out, repeated trips each give a row.
    """
    timed = trips.select("pickup_datetime", "dropoff_datetime", *ROUTE, duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration_s"))
    timed = timed.where(F.col("duration_s").isNotNull())
    bounds = route_duration_bounds(timed).withColumnsRenamed({c: f"_{c}" for c in ROUTE})
    same = F.col("pickup_area").eqNullSafe(F.col("_pickup_area")) & F.col("dropoff_area").eqNullSafe(F.col("_dropoff_area"))
    outside = (F.col("duration_s") < F.col("low_s")) | (F.col("duration_s") > F.col("high_s"))
    return timed.join(bounds, same & outside).select("pickup_datetime", "dropoff_datetime", *ROUTE, "duration_s", "low_s", "high_s")


def _with_features(trips: DataFrame) -> DataFrame:
    """Adds the vector `features`: both points, their distance, and the time of day and week; an unknown time counts as average."""
    miles = great_circle_miles("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    hour = F.hour("pickup_datetime") + F.minute("pickup_datetime") / 60
    day, week = hour / 24 * 2 * math.pi, (F.weekday("pickup_datetime") + hour / 24) / 7 * 2 * math.pi
    waves = {"day_sin": F.sin(day), "day_cos": F.cos(day), "half_day_sin": F.sin(2 * day), "half_day_cos": F.cos(2 * day), "week_sin": F.sin(week), "week_cos": F.cos(week)}
    own = {"miles": miles, "root_miles": F.sqrt(miles), "log_miles": F.log(miles + 0.3)} | {name: F.coalesce(wave, F.lit(0.0)) for name, wave in waves.items()}
    trips = point_features(trips.withColumns(own), "pickup_longitude", "pickup_latitude", "pickup_point")
    trips = point_features(trips, "dropoff_longitude", "dropoff_latitude", "dropoff_point")
    return VectorAssembler(inputCols=["pickup_point", "dropoff_point", *own], outputCol="features").transform(trips).drop("pickup_point", "dropoff_point", *own)


def learn_durations(trips: DataFrame) -> LinearRegressionModel:
    """Regression of the logarithm of travel time on what is known at pickup, from cleaned trips with a positive duration.

    The logarithm keeps the few trips that last for days from bending the fit. It takes one pass over the trips.
    """
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    usable = _with_features(trips.where(seconds > 0)).select("features", F.log(seconds / 60).alias("log_minutes"))
    return LinearRegression(labelCol="log_minutes", solver="normal", regParam=1e-6).fit(usable)


def predict_durations(model: LinearRegressionModel, trips: DataFrame, longest_min: float = 1440.0) -> DataFrame:
    """Adds predicted_min, from 0 to `longest_min`, to trips with both points. Times of arrival and amounts play no part."""
    predicted = F.exp(F.least(F.col("prediction"), F.lit(math.log(longest_min))))
    return model.transform(_with_features(trips)).withColumn("predicted_min", predicted).drop("features", "prediction")
