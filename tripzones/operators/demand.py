"""How trips are spread over zones and hours: the balance of taxis, and forecasts of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.geo import snap_to_grid
from tripzones.functions.time import hour_of_day, hour_start, iso_weekday
from tripzones.operators.zones import nearest_zone
from tripzones.schema import SIDES

Centres = list[tuple[int, float, float]]


def _placed(trips: DataFrame, centres: Centres, *sides: str, digits: int = 3) -> DataFrame:
    """Add the zone of each side (pickup_zone, dropoff_zone), -1 where a coordinate is missing.

    Cells are columns of their own before, so that a coordinate isn't rounded again for each centre. Zones are never
    null: before a join by zone, Spark would look for nulls right at the scan, and work out all of this there for each use.
    """
    cells = {f"{side}_{c}": snap_to_grid(f"{side}_{name}", digits) for side in sides for c, name in (("x", "longitude"), ("y", "latitude"))}
    return trips.withColumns(cells).withColumns({f"{side}_zone": F.coalesce(nearest_zone(f"{side}_x", f"{side}_y", centres), F.lit(-1)) for side in sides})


def taxi_balance(trips: DataFrame, centres: Centres, areas: DataFrame) -> DataFrame:
    """Occupied taxis that leave and reach each zone by the hour, and how many more have come than gone so far.

    Both ends of a trip are placed in the same zones. `areas` is (zone, area), a row per zone. An end
    without a time isn't counted. One row per zone and hour with an end: zone, hour_start, area, n_left,
    n_arrived and balance, the running sum of n_arrived - n_left. Ends are summed by zone and hour before the
    running sum, so its window holds one row per hour however many trips there are.
    """
    ends = F.array(
        F.struct(F.col("pickup_zone").alias("zone"), hour_start("pickup_datetime").alias("hour_start"), F.lit(1).alias("left"), F.lit(0).alias("arrived")),
        F.struct(F.col("dropoff_zone").alias("zone"), hour_start("dropoff_datetime").alias("hour_start"), F.lit(0).alias("left"), F.lit(1).alias("arrived")),
    )
    hours = (
        _placed(trips, centres, *SIDES).select(F.inline(ends)).where(F.col("hour_start").isNotNull() & (F.col("zone") >= 0))
        .groupBy("zone", "hour_start").agg(F.sum("left").alias("n_left"), F.sum("arrived").alias("n_arrived"))
    )
    so_far = Window.partitionBy("zone").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hours.withColumn("balance", F.sum(F.col("n_arrived") - F.col("n_left")).over(so_far))
        .join(F.broadcast(areas.select("zone", "area")), "zone", "left")
        .select("zone", "hour_start", "area", "n_left", "n_arrived", "balance")
    )


def learn_demand(trips: DataFrame, centres: Centres) -> DataFrame:
    """Mean pickups per zone, weekday and hour of day: (zone, dow, hour, expected_trips), a row for each.

    The mean is over all dates of that weekday between the first and last pickup; quiet hours count as 0.
    """
    counts = (
        _placed(trips.where(F.col("pickup_datetime").isNotNull()), centres, "pickup")
        .select(F.col("pickup_zone").alias("zone"), F.to_date("pickup_datetime").alias("date"), hour_of_day("pickup_datetime").alias("hour"))
        .groupBy("zone", "date", "hour").agg(F.count("*").alias("n"))
    )
    first, last = counts.agg(F.min("date"), F.max("date")).first()
    ids = F.array(*[F.lit(zone) for zone, _, _ in sorted(centres)])
    slots = (
        trips.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("dow"), F.explode(ids).alias("zone"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    if first is None:
        return slots.select("zone", "dow", "hour", F.lit(0.0).alias("expected_trips"))
    days = F.size(F.filter(F.sequence(F.lit(first), F.lit(last)), lambda day: F.weekday(day) + 1 == F.col("dow")))
    sums = counts.groupBy("zone", iso_weekday("date").alias("dow"), "hour").agg(F.sum("n").alias("n"))
    return slots.join(sums, ["zone", "dow", "hour"], "left").select(
        "zone", "dow", "hour", F.coalesce(F.col("n") / F.greatest(days, F.lit(1)), F.lit(0.0)).alias("expected_trips")
    )


def forecast_demand(learned: DataFrame, new_trips: DataFrame, centres: Centres) -> DataFrame:
    """Forecast and actual pickups of every zone and hour on the dates of `new_trips`: zone, hour_start, n_trips, expected_trips.

    `learned` is the table of `learn_demand`. Only the dates come from the new trips, and their counts are set beside the forecast.
    """
    new = new_trips.where(F.col("pickup_datetime").isNotNull())
    actual = _placed(new, centres, "pickup").groupBy(F.col("pickup_zone").alias("zone"), hour_start("pickup_datetime").alias("hour_start")).agg(F.count("*").alias("n_trips"))
    dates = new.select(F.to_date("pickup_datetime").alias("date")).distinct()
    hours = dates.withColumn("dow", iso_weekday("date")).join(F.broadcast(learned), "dow")  # at most 7 x 24 rows a zone
    hours = hours.withColumn("hour_start", F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), "hour", F.lit(0), F.lit(0)))
    return hours.join(actual, ["zone", "hour_start"], "left").select(
        "zone", "hour_start", F.coalesce("n_trips", F.lit(0)).alias("n_trips"), "expected_trips"
    )
