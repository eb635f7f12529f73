"""Strict parsing of numeric text.

``try_cast`` alone accepts Java-isms such as ``1d``, ``0x``-free ``Infinity``
or ``NaN``; a field only counts as a number when, after trimming blanks, it is
plain decimal notation with an optional exponent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripzones.functions._util import col

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def looks_numeric(c) -> Column:
    return parse_number(c, "double").isNotNull()


def parse_number(c, dtype: str = "double") -> Column:
    """Text to ``dtype`` (float, double or int); null unless it reads as a number."""
    text = F.trim(col(c))
    integral = dtype in ("int", "integer", "bigint", "long")
    # The cast (which pays for a failed parse) only sees text the regex accepted.
    return F.when(text.rlike(INTEGER_PATTERN if integral else DECIMAL_PATTERN), text.try_cast(dtype))


def parse_timestamp(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to timestamp_ntz; null for other forms or
    dates that do not exist."""
    text = F.trim(col(c))
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
