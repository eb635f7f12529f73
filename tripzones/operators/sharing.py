"""Trips that could have shared a taxi: picked up and dropped off close to each other at about the same time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.functions.geo import EARTH_RADIUS_KM, MILES_PER_KM, great_circle_miles
from tripzones.functions.time import hour_of_day
from tripzones.operators.cleaning import DROPOFF_BOX, PICKUP_BOX, Box

_MILES_PER_DEGREE = EARTH_RADIUS_KM * MILES_PER_KM * math.pi / 180
_TRIP = ["pickup_datetime", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]


def _degrees(miles: float, box: Box) -> list[tuple[float, float]]:
    """For latitude and longitude: degrees that never exceed `miles` within the box, and degrees that always reach them."""
    near, far = sorted((abs(box.lat_lo), abs(box.lat_hi)))
    if box.lat_lo < 0 < box.lat_hi:
        near = 0.0
    step = miles / _MILES_PER_DEGREE
    return [(step, step), (step / math.cos(math.radians(near)), step / math.cos(math.radians(far)))]


def _block(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size))


def shareable_trips(trips: DataFrame, minutes: int = 10, miles: float = 0.5, pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> DataFrame:
    """Per pickup hour: hour, n_trips, n_shareable (trips that fit at least one other trip) and their share.

    Two trips fit if they start at most `minutes` apart and both their pickup and drop-off points are at most
    `miles` apart. Rows with equal pickup time and points are one trip; trips without pickup time are left out.
    All points must lie inside the boxes, as those of cleaned trips do.

    Trips are first counted in cells so small that any two trips in one fit. Only a trip alone in its cell is
    looked up among the others, in blocks of time and place, and only until one that fits is found. So the work
    stays in proportion to the trips where very many start from one stand.
    """
    time = F.unix_timestamp("pickup_datetime")
    spans = [(minutes * 60, minutes * 60), *_degrees(miles, pickup), *_degrees(miles, dropoff)]
    values = [time, *(F.col(c).cast("double") for c in _TRIP[1:])]
    trips = trips.where(F.col("pickup_datetime").isNotNull()).select(*_TRIP).distinct()

    # Both sides of a cell at 0.7 of the reach keep its diagonal within it.
    small = [_block(v, sure * (0.7 if i else 1)).alias(f"c{i}") for i, (v, (sure, _)) in enumerate(zip(values, spans, strict=True))]
    cells = trips.groupBy(hour_of_day("pickup_datetime").alias("hour"), *small).agg(F.count("*").alias("n"), F.min(F.struct(*_TRIP)).alias("trip"))

    # A block is four reaches wide. Trips that are looked up go to every block that they reach into.
    reaches = [reach * (1 + 1e-6 if i else 1) for i, (_, reach) in enumerate(spans)]
    blocks = [f"b{i}" for i in range(len(spans))]
    others = trips.select(*_TRIP, *(_block(v, 4 * r).alias(b) for v, r, b in zip(values, reaches, blocks, strict=True)))
    alone = cells.where("n = 1").select("hour", "trip.*")
    for value, reach, block in zip(values, reaches, blocks, strict=True):
        alone = alone.withColumn(block, F.explode(F.sequence(_block(value - reach, 4 * reach), _block(value + reach, 4 * reach))))
    a, b = alone.alias("a"), others.alias("b")

    def apart(column: str) -> Column:
        return F.abs(F.col(f"a.{column}").cast("double") - F.col(f"b.{column}").cast("double"))

    fits = F.abs(F.unix_timestamp("a.pickup_datetime") - F.unix_timestamp("b.pickup_datetime")) <= minutes * 60
    for column, reach in zip(_TRIP[1:], reaches[1:], strict=True):
        fits &= apart(column) <= reach
    fits &= F.struct(*(f"a.{c}" for c in _TRIP)) != F.struct(*(f"b.{c}" for c in _TRIP))
    for side in ("pickup", "dropoff"):
        fits &= great_circle_miles(*(f"{t}.{side}_{c}" for t in "ab" for c in ("latitude", "longitude"))) <= miles
    for block in blocks:
        fits &= F.col(f"a.{block}") == F.col(f"b.{block}")
    found = a.join(b, fits, "left_semi").select("hour", *_TRIP).distinct()

    counted = cells.select("hour", "n", F.when(F.col("n") > 1, F.col("n")).otherwise(0).alias("fitting"))
    hours = counted.union(found.select("hour", F.lit(0), F.lit(1))).groupBy("hour")
    return hours.agg(F.sum("n").alias("n_trips"), F.sum("fitting").alias("n_shareable")).withColumn("share", F.col("n_shareable") / F.col("n_trips"))
