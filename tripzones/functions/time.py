"""Calendar, duration and cost expressions.

Trip times are wall-clock ``timestamp_ntz`` values; every expression here reads
them as written, with no session time-zone shift.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripzones.functions._util import col

# Short English weekday names, Monday first (weekday 1 .. 7).
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def iso_weekday(ts) -> Column:
    """Weekday of a timestamp, Monday = 1 ... Sunday = 7."""
    return (F.weekday(col(ts)) + F.lit(1)).cast("int")


def weekday_name(ts) -> Column:
    """'Mon' ... 'Sun', independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    dow = iso_weekday(ts)
    return F.when(dow.isNotNull(), F.try_element_at(names, dow))


def hour_of_day(ts) -> Column:
    return F.hour(col(ts)).cast("int")


def pickup_date(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col(ts))


def date_label(ts, fmt: str = "MM/dd/yyyy") -> Column:
    """Calendar date as text; group and sort on :func:`pickup_date`, format last."""
    return F.date_format(col(ts), fmt)


def month_label(ts) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def duration_minutes(start, end) -> Column:
    """End minus start, each cut to whole epoch seconds, over 60, as float.

    Negative durations are kept; null when either time is null.
    """
    secs = F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))
    return (secs / F.lit(60.0)).cast("float")


def net_cost(total="total_amount", tip="tip_amount") -> Column:
    """Fare paid without the tip; null if either amount is null."""
    return (col(total) - col(tip)).cast("float")


def hour_start(ts) -> Column:
    """A timestamp cut to its full hour."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def duration_seconds(start, end) -> Column:
    """End minus start, each cut to whole seconds; negative durations are kept."""
    return F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))
