"""The enriched trip table every report reads.

Cleaned trips gain grid cells, pickup and drop-off zones, area labels and
postcodes (with the airport rename), weekday, duration and cost.  Zones and
names are at most k rows per side: assignment is an arithmetic expression
over the k literal centres and names arrive through a broadcast join of the
k-row name table.  The enrichment is a narrow map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.functions.geo import snap_to_grid
from tripzones.functions.time import duration_minutes, iso_weekday, net_cost, weekday_name
from tripzones.operators.geocode import AIRPORT_AREA, AIRPORT_POSTCODE, with_airport_override
from tripzones.operators.zones import nearest_zone
from tripzones.schema import ANALYSIS_COLUMNS, SIDES

ENRICHED_COLUMNS = ANALYSIS_COLUMNS + [
    "pickup_cell_lon", "pickup_cell_lat", "dropoff_cell_lon", "dropoff_cell_lat",
    "pickup_zone", "dropoff_zone", "pickup_area", "dropoff_area",
    "pickup_postcode", "dropoff_postcode", "dow", "day_name", "duration_min", "cost",
]


def zone_names(named: DataFrame, airport_postcode: str = AIRPORT_POSTCODE,
               airport_area: str = AIRPORT_AREA) -> DataFrame:
    """(side, zone, area, postcode) with the airport rename applied."""
    return with_airport_override(named.select("side", "zone", "area", "postcode"), airport_postcode, airport_area)


def _side_names(names: DataFrame, side: str) -> DataFrame:
    return names.where(F.col("side") == F.lit(side)).select(
        F.col("zone").cast("int").alias(f"{side}_zone"),
        F.col("area").alias(f"{side}_area"),
        F.col("postcode").alias(f"{side}_postcode"),
    )


def enrich_trips(clean: DataFrame, centres: dict[str, list[tuple[int, float, float]]],
                 names: DataFrame, digits: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned trips with cells, zones, names, weekday, duration and cost, and the columns in ``keep``.

    ``centres`` maps side to the (zone, lon, lat) list of its fitted zones;
    ``names`` is the (side, zone, area, postcode) table after the airport
    rename, at most k rows per side.  Names join on the zone id as a
    broadcast of those k rows: the join also keeps the optimizer from
    inlining the zone expression into every use of the area.
    """
    t = clean.select(*ANALYSIS_COLUMNS, *keep)
    cols = {}
    for side in SIDES:
        cols[f"{side}_cell_lon"] = snap_to_grid(f"{side}_longitude", digits)
        cols[f"{side}_cell_lat"] = snap_to_grid(f"{side}_latitude", digits)
    t = t.withColumns(cols)
    t = t.withColumns(
        {f"{side}_zone": nearest_zone(f"{side}_cell_lon", f"{side}_cell_lat", centres[side]) for side in SIDES}
    )
    for side in SIDES:
        t = t.join(F.broadcast(_side_names(names, side)), f"{side}_zone", "left")
    t = t.withColumns(
        {
            "dow": iso_weekday("pickup_datetime"),
            "day_name": weekday_name("pickup_datetime"),
            "duration_min": duration_minutes("pickup_datetime", "dropoff_datetime"),
            "cost": net_cost("total_amount", "tip_amount"),
        }
    )
    return t.select(*ENRICHED_COLUMNS, *keep)


def attach_by_key(trips: DataFrame, derived: DataFrame, key: str | list[str]) -> DataFrame:
    """Columns computed apart from the trips, joined back on a real key.

    The key must identify a row on both sides and be assigned before the
    frames fork; generated ids from two separate numberings do not line up.
    Columns that can be computed from the row itself need no join at all
    (see :func:`tripzones.operators.reports.with_great_circle`).
    """
    return trips.join(derived, key, "inner")
