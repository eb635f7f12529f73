"""Demand and travel-time reports.

Every report is one ``groupBy().agg()`` (partial aggregation on each task, a
small hash shuffle of group keys, then a range-partitioned sort of the few
result rows).  Reports accept either trip rows or a *demand cube*: trips
pre-aggregated by (pickup zone, drop-off zone, pickup date, hour) with counts
and per-measure sums (:func:`demand_cube`).  The cube holds at most
zones x zones x dates x 24 rows however many trips there are, so a run that
needs many reports scans the trips once and rolls every report up from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.geo import great_circle_miles
from tripzones.functions.time import (
    duration_minutes,
    hour_of_day,
    iso_weekday,
    month_label,
    net_cost,
    pickup_date,
    weekday_name,
)

AIRPORT_AREA = "JFK Terminal"
MEASURES = {
    "avg_duration_min": "duration_min",
    "avg_distance": "trip_distance",
    "avg_fare": "fare_amount",
    "avg_cost": "cost",
}
CUBE_TRIPS = "_trips"
CUBE_KEYS = ["pickup_zone", "dropoff_zone", "pickup_area", "dropoff_area", "pickup_date", "hour"]


def with_time_features(trips: DataFrame) -> DataFrame:
    """Adds dow, day_name, hour, pickup_date, duration_min and cost."""
    return trips.withColumns(
        {
            "dow": iso_weekday("pickup_datetime"),
            "day_name": weekday_name("pickup_datetime"),
            "hour": hour_of_day("pickup_datetime"),
            "pickup_date": pickup_date("pickup_datetime"),
            "duration_min": duration_minutes("pickup_datetime", "dropoff_datetime"),
            "cost": net_cost("total_amount", "tip_amount"),
        }
    )


def trip_time_features(trips: DataFrame) -> DataFrame:
    """Pickup and drop-off times, amounts and the derived calendar, duration and cost columns."""
    return with_time_features(trips).select(
        "pickup_datetime", "dropoff_datetime", "total_amount", "tip_amount",
        "dow", "day_name", "hour", "pickup_date", "duration_min", "cost",
    )


# ---------------------------------------------------------------- cube


def demand_cube(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pre-aggregate enriched trips by route, pickup date and hour, and by the columns in ``by``.

    Keeps what every report needs: trip and pickup-latitude counts and, per
    measure, the sum and count of non-null values.
    """
    t = trips if "hour" in trips.columns else with_time_features(trips)
    aggs = [F.count(F.lit(1)).alias(CUBE_TRIPS), F.count("pickup_latitude").alias("_lat")]
    for m in MEASURES.values():
        x = F.col(m).cast("double")
        aggs += [F.sum(x).alias(f"_sum_{m}"), F.count(x).alias(f"_cnt_{m}")]
    keys = [*by, *(k for k in CUBE_KEYS if k in t.columns)]
    return t.groupBy(*keys).agg(*aggs).withColumns(
        {"dow": (F.weekday("pickup_date") + 1).cast("int"), "day_name": weekday_name("pickup_date")}
    )


def _is_cube(df: DataFrame) -> bool:
    return CUBE_TRIPS in df.columns


def _n_trips(df: DataFrame) -> Column:
    return F.sum(CUBE_TRIPS).cast("bigint") if _is_cube(df) else F.count(F.lit(1))


def _n_lat(df: DataFrame) -> Column:
    return F.sum("_lat").cast("bigint") if _is_cube(df) else F.count("pickup_latitude")


def _mean(df: DataFrame, measure: str) -> Column:
    if _is_cube(df):
        n = F.sum(f"_cnt_{measure}")
        return F.when(n > 0, F.sum(f"_sum_{measure}") / n)
    return F.avg(F.col(measure).cast("double"))


def _prepare(trips: DataFrame) -> DataFrame:
    if _is_cube(trips) or "hour" in trips.columns:
        return trips
    return with_time_features(trips)


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# ---------------------------------------------------------------- time reports


def rides_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per pickup weekday, counted as non-null pickup latitudes."""
    t = _prepare(trips)
    return t.groupBy("dow").agg(_n_lat(t).alias("n_trips")).orderBy(*_asc("dow"))


def rides_by_date(trips: DataFrame) -> DataFrame:
    """Trips per pickup calendar date, chronological (across years)."""
    t = _prepare(trips)
    return t.groupBy("pickup_date").agg(_n_trips(t).alias("n_trips")).orderBy(*_asc("pickup_date"))


def rides_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour, busiest first."""
    t = _prepare(trips)
    return (
        t.groupBy("hour")
        .agg(_n_trips(t).alias("n_trips"))
        .orderBy(F.col("n_trips").desc(), *_asc("hour"))
    )


def duration_by_hour(trips: DataFrame) -> DataFrame:
    """Mean ride duration per pickup hour, longest first."""
    t = _prepare(trips)
    return (
        t.groupBy("hour")
        .agg(_mean(t, "duration_min").alias("avg_duration_min"))
        .orderBy(F.col("avg_duration_min").desc_nulls_last(), *_asc("hour"))
    )


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Mean ride duration per pickup weekday, longest first."""
    t = _prepare(trips)
    return (
        t.groupBy("dow", "day_name")
        .agg(_mean(t, "duration_min").alias("avg_duration_min"))
        .orderBy(F.col("avg_duration_min").desc_nulls_last(), *_asc("dow"))
    )


def rides_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup weekday and hour of day."""
    t = _prepare(trips)
    return t.groupBy("dow", "hour").agg(_n_trips(t).alias("n_trips")).orderBy(*_asc("dow", "hour"))


def rides_by_date_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per pickup date and hour."""
    t = _prepare(trips)
    return (
        t.groupBy("pickup_date", "hour")
        .agg(_n_trips(t).alias("n_trips"), _mean(t, "duration_min").alias("avg_duration_min"))
        .orderBy(*_asc("pickup_date", "hour"))
    )


# ---------------------------------------------------------------- route reports


def different_areas(origin: str = "pickup_area", dest: str = "dropoff_area") -> Column:
    """False only when both areas are non-null and equal; null never equals anything."""
    return F.coalesce(F.col(origin) != F.col(dest), F.lit(True))


def route_trips(trips: DataFrame) -> DataFrame:
    """Trips (or cube rows) whose two areas are not both known and equal."""
    return _prepare(trips).where(different_areas())


def popular_routes(trips: DataFrame, limit: int | None = None) -> DataFrame:
    """Trips per directed route between different areas, busiest first."""
    t = route_trips(trips)
    out = (
        t.groupBy("pickup_area", "dropoff_area")
        .agg(_n_trips(t).alias("n_trips"))
        .orderBy(F.col("n_trips").desc(), *_asc("pickup_area", "dropoff_area"))
    )
    return out.limit(limit) if limit is not None else out


def _route_means(t: DataFrame) -> list[Column]:
    return [_mean(t, m).alias(name) for name, m in MEASURES.items()]


def route_stats_by_weekday(trips: DataFrame) -> DataFrame:
    """Mean duration, distance, fare and cost per route and pickup weekday."""
    t = route_trips(trips)
    return (
        t.groupBy("pickup_area", "dropoff_area", "dow", "day_name")
        .agg(*_route_means(t))
        .orderBy(*_asc("pickup_area", "dropoff_area", "dow"))
    )


def route_stats_by_hour(trips: DataFrame) -> DataFrame:
    """Mean duration, distance, fare and cost per route and pickup hour."""
    t = route_trips(trips)
    return (
        t.groupBy("pickup_area", "dropoff_area", "hour")
        .agg(*_route_means(t))
        .orderBy(*_asc("pickup_area", "dropoff_area", "hour"))
    )


def zone_demand_by_hour(trips: DataFrame) -> DataFrame:
    """Pickups per pickup area and hour, same-area trips included."""
    t = _prepare(trips)
    return (
        t.groupBy("pickup_area", "hour")
        .agg(
            _n_trips(t).alias("n_trips"),
            _mean(t, "duration_min").alias("avg_duration_min"),
            _mean(t, "cost").alias("avg_cost"),
        )
        .orderBy(*_asc("pickup_area", "hour"))
    )


def top_routes_per_hour(trips: DataFrame, per_hour: int = 3) -> DataFrame:
    """The busiest routes between different areas within each pickup hour.

    The ranking window is partitioned by hour over per-(hour, route) counts,
    which are at most 25 x routes rows whatever the trip count.
    """
    t = route_trips(trips)
    counts = t.groupBy("hour", "pickup_area", "dropoff_area").agg(_n_trips(t).alias("n_trips"))
    w = Window.partitionBy("hour").orderBy(F.col("n_trips").desc(), *_asc("pickup_area", "dropoff_area"))
    return (
        counts.withColumn("route_rank", F.row_number().over(w))
        .where(F.col("route_rank") <= per_hour)
        .select("hour", "route_rank", "pickup_area", "dropoff_area", "n_trips")
        .orderBy(*_asc("hour", "route_rank"))
    )


def monthly_route_counts(trips: DataFrame) -> DataFrame:
    """Trips per route and pickup month; late rows count in their pickup month."""
    t = route_trips(trips)
    month = month_label("pickup_date") if _is_cube(t) else month_label("pickup_datetime")
    return (
        t.withColumn("pickup_month", month)
        .groupBy("pickup_area", "dropoff_area", "pickup_month")
        .agg(_n_trips(t).alias("n_trips"))
        .orderBy(F.col("pickup_month").asc_nulls_first(), F.col("n_trips").desc(),
                 *_asc("pickup_area", "dropoff_area"))
    )


def airport_trips_by_hour(trips: DataFrame, airport_area: str = AIRPORT_AREA) -> DataFrame:
    """Trips from and to the airport area per pickup hour.

    A trip with both ends at the airport counts once in each direction.
    """
    t = _prepare(trips)
    direction = F.explode(
        F.array(
            F.when(F.col("pickup_area") == F.lit(airport_area), F.lit("from")),
            F.when(F.col("dropoff_area") == F.lit(airport_area), F.lit("to")),
        )
    )
    return (
        t.select("*", direction.alias("direction"))
        .where(F.col("direction").isNotNull())
        .groupBy("direction", "hour")
        .agg(
            _n_trips(t).alias("n_trips"),
            _mean(t, "duration_min").alias("avg_duration_min"),
            _mean(t, "cost").alias("avg_cost"),
        )
        .orderBy(*_asc("direction", "hour"))
    )


def with_great_circle(trips: DataFrame) -> DataFrame:
    """Adds ``great_circle_miles`` computed from the row's own coordinates."""
    return trips.withColumn(
        "great_circle_miles",
        great_circle_miles("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    )


def route_distance_comparison(trips: DataFrame) -> DataFrame:
    """Per route: metered miles against straight-line miles."""
    t = route_trips(trips)
    if "great_circle_miles" not in t.columns:
        t = with_great_circle(t)
    out = t.groupBy("pickup_area", "dropoff_area").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_trip_distance"),
        F.avg("great_circle_miles").alias("avg_great_circle_miles"),
    )
    return out.withColumn(
        "detour_ratio",
        F.when(F.col("avg_great_circle_miles") != F.lit(0.0),
               F.col("avg_trip_distance") / F.col("avg_great_circle_miles")),
    ).orderBy(*_asc("pickup_area", "dropoff_area"))


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Mean trip speed in miles per hour per pickup hour.

    Only trips with a positive duration and a positive metered distance count;
    ``n_trips`` is how many did.  Speed per trip is miles over hours.
    """
    t = _prepare(trips)
    mph = F.col("trip_distance").cast("double") / (F.col("duration_min").cast("double") / F.lit(60.0))
    ok = (F.col("duration_min") > 0) & (F.col("trip_distance") > 0)
    return (
        t.where(ok)
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_trips"), F.avg(mph).alias("avg_mph"))
        .orderBy(*_asc("hour"))
    )


def route_fare_per_mile(trips: DataFrame) -> DataFrame:
    """Per route between different areas: fare paid per metered mile.

    Summed fare over summed distance of the trips that have both, so long
    trips weigh in proportion to their miles; null when no such trip has
    miles.
    """
    t = route_trips(trips).where(F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull())
    miles = F.sum(F.col("trip_distance").cast("double"))
    return (
        t.groupBy("pickup_area", "dropoff_area")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            miles.alias("total_miles"),
            F.when(miles > 0, F.sum(F.col("fare_amount").cast("double")) / miles).alias("fare_per_mile"),
        )
        .orderBy(*_asc("pickup_area", "dropoff_area"))
    )


def route_year_comparison(new_trips: DataFrame, earlier_trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean fare per route and month of `new_trips`, beside those of the same month a year earlier.

    Both are enriched with the same zones and names. Only months with a new trip are compared. A route that
    was travelled in one of the years only has 0 trips and null means for the other; null areas match each other.
    """
    month = month_label("pickup_datetime")
    months = new_trips.select(month.alias("pickup_month")).where(F.col("pickup_month").isNotNull()).distinct()
    a_year_on = month_label(F.add_months(F.to_date("pickup_datetime"), 12))
    columns = ["pickup_area", "dropoff_area", F.col("duration_min").cast("double").alias("duration"), F.col("fare_amount").cast("double").alias("fare")]
    both = new_trips.where(different_areas()).select(month.alias("pickup_month"), F.lit(True).alias("new"), *columns).union(
        earlier_trips.where(different_areas()).select(a_year_on.alias("pickup_month"), F.lit(False).alias("new"), *columns)
    )
    new, before = F.col("new"), ~F.col("new")
    return both.join(months, "pickup_month", "left_semi").groupBy("pickup_month", "pickup_area", "dropoff_area").agg(
        F.count_if(new).alias("n_trips"), F.count_if(before).alias("n_before"),
        F.avg(F.when(new, F.col("duration"))).alias("avg_duration_min"), F.avg(F.when(before, F.col("duration"))).alias("avg_duration_before"),
        F.avg(F.when(new, F.col("fare"))).alias("avg_fare"), F.avg(F.when(before, F.col("fare"))).alias("avg_fare_before"),
    )
