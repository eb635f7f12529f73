"""Column expressions: calendar, duration, money, grid, distance and address parsing.

All are native Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from tripzones.functions.address import area_label, parse_address, postcode
from tripzones.functions.geo import great_circle_miles, snap_to_grid
from tripzones.functions.time import (
    date_label,
    duration_minutes,
    hour_of_day,
    iso_weekday,
    month_label,
    net_cost,
    pickup_date,
    weekday_name,
)

__all__ = [
    "area_label",
    "date_label",
    "duration_minutes",
    "great_circle_miles",
    "hour_of_day",
    "iso_weekday",
    "month_label",
    "net_cost",
    "parse_address",
    "pickup_date",
    "postcode",
    "snap_to_grid",
    "weekday_name",
]
