"""Reverse geocoding against a gazetteer table, and zone naming.

The answers of an address service are a table of places with their JSON
payloads, and "the address at a point" is the nearest place by
great-circle distance (ties to the smaller place id).

Nearest-place search is an equi-join on a grid, never a cross join: for a
search radius r, every place is copied into the grid buckets (of side r) that
its r-neighbourhood touches, each point looks only in its own bucket, and the
exact haversine distance filters and ranks the candidates.  The bucket reach
is conservative -- latitude differences are bounded by r directly and
longitude differences through the haversine formula at the highest latitude
in reach -- so no place within r is missed.  Searches without a radius
use several grids at once (:func:`nearest_place_anywhere`).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.address import area_label, parse_address, postcode
from tripzones.functions.geo import EARTH_RADIUS_KM, MILES_PER_KM, great_circle_miles

AIRPORT_POSTCODE = "11420"
AIRPORT_AREA = "JFK Terminal"
# Great-circle miles per degree of arc on the sphere used for distances.
MILES_PER_DEGREE = EARTH_RADIUS_KM * MILES_PER_KM * math.pi / 180.0
HALF_CIRCUMFERENCE_MILES = EARTH_RADIUS_KM * MILES_PER_KM * math.pi
# Gazetteers above this many grid copies are shuffled instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def parse_gazetteer(places: DataFrame) -> DataFrame:
    """(place_id, readable, area, postcode) from each place's JSON answer."""
    return places.select(
        "place_id",
        parse_address("payload").alias("_address"),
    ).select(
        "place_id",
        F.col("_address").isNotNull().alias("readable"),
        area_label("_address").alias("area"),
        postcode("_address").alias("postcode"),
    )


def _grid(radius_miles: float) -> tuple[float, float, int]:
    """Height and width of the buckets for a search radius, in degrees, and how many of them go around the earth."""
    step = radius_miles / MILES_PER_DEGREE
    around = max(1, math.floor(360.0 / step))
    return step, 360.0 / around, around


def _bucket(lat: Column, lon: Column, radius_miles: float) -> list[Column]:
    """The grid bucket of a point; longitudes 180 and -180 are the same place."""
    height, width, around = _grid(radius_miles)
    return [F.floor(lat / height).alias("by"), F.pmod(F.floor((lon + 180.0) / width), F.lit(around)).alias("bx")]


def _place_buckets(places: DataFrame, radius_miles: float) -> DataFrame:
    """Each place once per grid bucket within ``radius_miles`` of it, also across longitude 180."""
    height, width, around = _grid(radius_miles)
    hav = math.sin(math.radians(min(height, 180.0)) / 2) ** 2
    lat = F.col("lat").cast("double")
    lon = F.col("lon").cast("double")
    far_lat = F.least(F.abs(lat) + F.lit(height), F.lit(90.0))
    denom = F.cos(F.radians(lat)) * F.cos(F.radians(far_lat))
    ratio = F.when(denom > F.lit(0.0), F.lit(hav) / denom).otherwise(F.lit(2.0))
    dlon = F.when(ratio >= F.lit(1.0), F.lit(180.0)).otherwise(F.degrees(F.lit(2.0) * F.asin(F.sqrt(ratio))))
    west = F.floor((F.col("p_lon") + 180.0 - F.col("_dlon")) / width)
    east = F.least(F.floor((F.col("p_lon") + 180.0 + F.col("_dlon")) / width), west + F.lit(around - 1))
    return (
        places.select("place_id", lat.alias("p_lat"), lon.alias("p_lon"), dlon.alias("_dlon"))
        .withColumn("by", F.explode(F.sequence(F.floor((F.col("p_lat") - height) / height), F.floor((F.col("p_lat") + height) / height))))
        .withColumn("bx", F.explode(F.transform(F.sequence(west, east), lambda x: F.pmod(x, F.lit(around)))))
        .drop("_dlon")
    )


def _sized(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only when the table is proven small by counting it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def nearest_places(points: DataFrame, places: DataFrame, keys: list[str], lat: str, lon: str,
                   max_miles: float) -> DataFrame:
    """For each point with a place within ``max_miles``: keys, place_id, distance_miles.

    Points without such a place are left out (callers left-join back).
    """
    pts = points.select(
        *keys,
        F.col(lat).cast("double").alias("q_lat"),
        F.col(lon).cast("double").alias("q_lon"),
    ).where(F.col("q_lat").isNotNull() & F.col("q_lon").isNotNull())
    pts = pts.select("*", *_bucket(F.col("q_lat"), F.col("q_lon"), max_miles))
    buckets = _sized(_place_buckets(places, max_miles), BROADCAST_MAX_ROWS)
    cands = pts.join(buckets, ["by", "bx"]).withColumn(
        "distance_miles", great_circle_miles("q_lat", "q_lon", "p_lat", "p_lon")
    ).where(F.col("distance_miles") <= F.lit(max_miles))
    return _nearest(cands, keys)


def _nearest(candidates: DataFrame, keys: list[str]) -> DataFrame:
    best = candidates.groupBy(*keys).agg(F.min(F.struct("distance_miles", "place_id")).alias("_b"))
    return best.select(*keys, F.col("_b.place_id").alias("place_id"), F.col("_b.distance_miles").alias("distance_miles"))


def nearest_place_anywhere(points: DataFrame, places: DataFrame, keys: list[str], lat: str, lon: str,
                           start_miles: float = 1.0) -> DataFrame:
    """Nearest place of every point, at any distance: keys, place_id, distance_miles.

    Grids for radii that grow fourfold, up to half way around the earth, are searched in two joins. The first
    finds each point's finest grid with a place in reach of its bucket. That place is less than four radii away,
    so the next grid holds the nearest one. Points without coordinates are left out, and so are all points if
    there is no place.
    """
    radii = [start_miles]
    while radii[-1] < HALF_CIRCUMFERENCE_MILES:
        radii.append(min(4.0 * radii[-1], HALF_CIRCUMFERENCE_MILES * 1.0001))
    levels = [_place_buckets(places, r).withColumn("level", F.lit(i)) for i, r in enumerate(radii)]
    buckets = _sized(reduce(DataFrame.unionByName, levels), BROADCAST_MAX_ROWS)
    y, x = F.col(lat).cast("double"), F.col(lon).cast("double")
    grids = F.array(*[F.struct(F.lit(i).alias("level"), *_bucket(F.col("q_lat"), F.col("q_lon"), r)) for i, r in enumerate(radii)])
    pts = points.select(*keys, y.alias("q_lat"), x.alias("q_lon")).where(F.col("q_lat").isNotNull() & F.col("q_lon").isNotNull()).withColumn("grids", grids)
    in_reach = pts.select(*keys, "q_lat", "q_lon", "grids", F.inline("grids")).join(buckets.select("level", "by", "bx").distinct(), ["level", "by", "bx"], "left_semi")
    finest = in_reach.groupBy(*keys, "q_lat", "q_lon").agg(F.min(F.struct("level", "grids")).alias("first"))
    chosen = F.get("first.grids", F.least(F.col("first.level") + 1, F.lit(len(radii) - 1)))
    cands = finest.select(*keys, "q_lat", "q_lon", F.inline(F.array(chosen))).join(buckets, ["level", "by", "bx"])
    return _nearest(cands.withColumn("distance_miles", great_circle_miles("q_lat", "q_lon", "p_lat", "p_lon")), keys)


def geocode_points(points: DataFrame, places: DataFrame, keys: list[str], lat: str, lon: str,
                   max_miles: float = 0.5) -> DataFrame:
    """Points with place_id, area, postcode and distance_miles of the nearest
    place within ``max_miles`` (all null when there is none)."""
    hits = nearest_places(points, places, keys, lat, lon, max_miles)
    named = hits.join(_sized(parse_gazetteer(places).select("place_id", "area", "postcode"), BROADCAST_MAX_ROWS),
                      "place_id", "left")
    return points.join(named, keys, "left")


def name_zone_centres(zones: dict[str, DataFrame], places: DataFrame, digits: int = 3) -> DataFrame:
    """(side, zone, center_lon, center_lat, place_id, area, postcode) per zone.

    Each centre is rounded half to even to ``digits`` decimals before the
    nearest-place search; area and postcode come from the place's payload.
    """
    sides = [
        z.select(F.lit(side).alias("side"), "zone", "center_lon", "center_lat")
        for side, z in zones.items()
    ]
    centres = sides[0]
    for s in sides[1:]:
        centres = centres.unionByName(s)
    centres = centres.withColumns(
        {"q_lon": F.bround("center_lon", digits), "q_lat": F.bround("center_lat", digits)}
    )
    near = nearest_place_anywhere(centres, places, ["side", "zone"], "q_lat", "q_lon")
    names = parse_gazetteer(places).select("place_id", "area", "postcode")
    return (
        centres.join(near, ["side", "zone"], "left")
        .join(names, "place_id", "left")
        .select("side", F.col("zone").cast("int").alias("zone"), "center_lon", "center_lat",
                "place_id", "area", "postcode")
        .orderBy(F.col("side").desc(), "zone")
    )


def with_airport_override(named: DataFrame, postcode_value: str = AIRPORT_POSTCODE,
                          area_value: str = AIRPORT_AREA) -> DataFrame:
    """Area becomes ``area_value`` where the postcode is exactly ``postcode_value``."""
    return named.withColumn(
        "area", F.when(F.col("postcode") == F.lit(postcode_value), F.lit(area_value)).otherwise(F.col("area"))
    )


def zone_catalog(named: DataFrame) -> DataFrame:
    """Pickup zones then drop-off zones by id, keeping the first zone per area.

    Null areas count as one label.  Areas are compared exactly.  The window
    is partitioned by area over a table of at most 2k rows.
    """
    side_rank = F.when(F.col("side") == F.lit("pickup"), F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy("area").orderBy(side_rank, "zone")
    return (
        named.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("side", "zone", F.col("center_lon").alias("longitude"), F.col("center_lat").alias("latitude"),
                "area", "postcode")
        .orderBy(side_rank, "zone")
    )


def union_zones(pickup: DataFrame, dropoff: DataFrame) -> DataFrame:
    """Pickup zones then drop-off zones, duplicates kept, tagged with their side.

    ``side_rank`` (0 for pickups, 1 for drop-offs) keeps the order explicit,
    since a union promises none.
    """
    return (
        pickup.withColumns({"side": F.lit("pickup"), "side_rank": F.lit(0)})
        .unionByName(dropoff.withColumns({"side": F.lit("dropoff"), "side_rank": F.lit(1)}))
    )


def zone_names_by_trips(cells: DataFrame, places: DataFrame, named: DataFrame) -> DataFrame:
    """The area where most trips of each zone start or end, beside the zone's name.

    ``cells`` is (side, zone, cell_lon, cell_lat, n_trips), ``named`` (side, zone, area). A cell belongs to the
    area of its nearest place, however far. Areas compare exactly, ties go to the smaller text, and a null area
    equals nothing: (side, zone, zone_area, n_trips, n_same, main_area, n_main).
    """
    near = nearest_place_anywhere(cells.select("cell_lon", "cell_lat").distinct(), places, ["cell_lon", "cell_lat"], "cell_lat", "cell_lon")
    areas = near.join(parse_gazetteer(places).select("place_id", "area"), "place_id").select("cell_lon", "cell_lat", "area")
    per_area = cells.join(areas, ["cell_lon", "cell_lat"], "left").groupBy("side", "zone", "area").agg(F.sum("n_trips").alias("n"))
    known = F.col("area").isNotNull()
    return (
        per_area.join(F.broadcast(named.select("side", "zone", F.col("area").alias("zone_area"))), ["side", "zone"], "left")
        .groupBy("side", "zone", "zone_area")
        .agg(
            F.sum("n").alias("n_trips"),
            F.coalesce(F.sum(F.when(F.col("area") == F.col("zone_area"), F.col("n"))), F.lit(0)).alias("n_same"),
            F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "area"))).alias("main"),
        )
        .select("side", "zone", "zone_area", "n_trips", "n_same", F.col("main.area").alias("main_area"), F.coalesce(-F.col("main.n"), F.lit(0)).alias("n_main"))
    )
