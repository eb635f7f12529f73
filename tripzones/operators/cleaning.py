"""Coordinate boxes, flag fill and the reject quarantine.

The box predicate is a conjunction of strict range comparisons on the raw
float columns, so Catalyst pushes it into the Parquet scan (row-group
statistics prune whole groups) and it runs inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """Open latitude/longitude box: a point passes when strictly inside."""

    lat_lo: float
    lat_hi: float
    lon_lo: float
    lon_hi: float


# Cleaning boxes of the trip analysis (degrees): pickups must fall in the first,
# drop-offs in the wider second one.
PICKUP_BOX = Box(lat_lo=38.0, lat_hi=43.0, lon_lo=-75.0, lon_hi=-72.0)
DROPOFF_BOX = Box(lat_lo=36.0, lat_hi=44.0, lon_lo=-76.0, lon_hi=-71.0)

FLAG_DEFAULTS = {"store_and_fwd_flag": "N"}


def _between(c: str, lo: float, hi: float) -> Column:
    # NaN compares above every number, so it fails the upper bound; null
    # gives null, which a filter treats as false.
    return (F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))


def _inside(c: str, lo: float, hi: float) -> Column:
    return F.coalesce(_between(c, lo, hi), F.lit(False))


def box_checks(pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> list[tuple[str, Column]]:
    """(column, passes) in the order a rejected row reports its first failure."""
    return [
        ("pickup_latitude", _inside("pickup_latitude", pickup.lat_lo, pickup.lat_hi)),
        ("pickup_longitude", _inside("pickup_longitude", pickup.lon_lo, pickup.lon_hi)),
        ("dropoff_latitude", _inside("dropoff_latitude", dropoff.lat_lo, dropoff.lat_hi)),
        ("dropoff_longitude", _inside("dropoff_longitude", dropoff.lon_lo, dropoff.lon_hi)),
    ]


def within_bounds(pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> Column:
    """True when both points lie strictly inside their boxes (null when a
    coordinate is null, which filters treat as false).

    A plain conjunction of comparisons, so a ``where`` on it is pushed into
    the Parquet scan as ``PushedFilters``.
    """
    return (
        _between("pickup_latitude", pickup.lat_lo, pickup.lat_hi)
        & _between("pickup_longitude", pickup.lon_lo, pickup.lon_hi)
        & _between("dropoff_latitude", dropoff.lat_lo, dropoff.lat_hi)
        & _between("dropoff_longitude", dropoff.lon_lo, dropoff.lon_hi)
    )


def outside_bounds(pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> Column:
    """True when a point is outside its box or a coordinate is null."""
    return ~F.coalesce(within_bounds(pickup, dropoff), F.lit(False))


def fill_defaults(df: DataFrame, defaults: dict[str, str] = FLAG_DEFAULTS) -> DataFrame:
    """Replace nulls only; '' and blank strings stay as they are."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})


def clean_trips(trips: DataFrame, pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX,
                defaults: dict[str, str] = FLAG_DEFAULTS) -> DataFrame:
    """Rows inside both boxes, with the store-and-forward flag filled.

    Repeats are kept; every column keeps its name, type and position.
    """
    return fill_defaults(trips.where(within_bounds(pickup, dropoff)), defaults)


def reject_reason(pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> Column:
    """Name of the first failing box check, null when the row passes."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(box_checks(pickup, dropoff)):
        expr = F.when(~ok, F.lit(name)).otherwise(expr)
    return expr


def box_filter_quarantine(trips: DataFrame, pickup: Box = PICKUP_BOX,
                          dropoff: Box = DROPOFF_BOX) -> DataFrame:
    """Rows the boxes drop, unchanged, with the first bound they break."""
    return trips.where(outside_bounds(pickup, dropoff)).withColumn(
        "reject_reason", reject_reason(pickup, dropoff)
    )


def count_trips(trips: DataFrame) -> DataFrame:
    """One row, ``n_trips``: the number of rows, repeats counted."""
    return trips.agg(F.count(F.lit(1)).alias("n_trips"))


def analysis_columns(trips: DataFrame, keep: list[str] | None = None,
                     rename: dict[str, str] | None = None) -> DataFrame:
    """The eleven trip columns the analysis reads (or ``keep``), renamed by ``rename``."""
    from tripzones.schema import ANALYSIS_COLUMNS

    out = trips.select(*(keep or ANALYSIS_COLUMNS))
    return out.withColumnsRenamed(rename) if rename else out
