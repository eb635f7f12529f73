"""Grid cells and great-circle distance as native expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripzones.functions._util import col

# Earth radius in km and miles per km used for straight-line trip distance.
EARTH_RADIUS_KM = 6373.0
MILES_PER_KM = 0.62137


def snap_to_grid(c, digits: int = 3) -> Column:
    """Round a coordinate half away from zero; a float column stays float."""
    return F.round(col(c), digits)


def great_circle_miles(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM,
                       miles_per_km: float = MILES_PER_KM) -> Column:
    """Haversine distance in miles between two points given in degrees.

    Inputs are widened to double.  The haversine term is clamped to [0, 1]
    so rounding can never push ``sqrt(1 - a)`` out of its domain; the clamp
    keeps nulls null (``least``/``greatest`` would skip them).
    """
    p1, q1, p2, q2 = (F.radians(col(x).cast("double")) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((q2 - q1) / 2), 2)
    a = F.when(a.isNull(), F.lit(None)).otherwise(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.lit(radius_km) * c * F.lit(miles_per_km)
