"""Data-quality checks on landed trip records.

Every check is a column predicate evaluated in one scan; repeated rows are
found apart, by hash first and then by the whole row.  Counting with ``groupBy`` uses
map-side partial counts, so a hot key (one row copied many times, or one
airport cell holding a tenth of all trips) is merged on each task before it
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.functions.geo import snap_to_grid
from tripzones.functions.time import month_label
from tripzones.operators.cleaning import DROPOFF_BOX, PICKUP_BOX, Box, outside_bounds, within_bounds
from tripzones.schema import RECORD_COLUMNS, SOURCE_FILE

SOURCE_FILE_PATTERN = r"^trips_([0-9]{4}-[0-9]{2})\.csv$"


def file_month(c: str = SOURCE_FILE) -> Column:
    """'YYYY-MM' named by a monthly file 'trips_YYYY-MM.csv', else null."""
    m = F.regexp_extract(F.col(c), SOURCE_FILE_PATTERN, 1)
    return F.when(m != F.lit(""), m)


def is_late() -> Column:
    """Pickup month before the month of the file the row arrived in."""
    return F.coalesce(month_label("pickup_datetime") < file_month(), F.lit(False))


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * F.lit(12) + F.substring(month, 6, 2).cast("int")


def late_trip_rows(records: DataFrame) -> DataFrame:
    """Late rows per (source_file, pickup_month) with the months between."""
    late = records.where(is_late()).select(
        SOURCE_FILE, month_label("pickup_datetime").alias("pickup_month"), file_month().alias("_fm")
    )
    return (
        late.groupBy(SOURCE_FILE, "pickup_month", "_fm")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            SOURCE_FILE,
            "pickup_month",
            (_month_index(F.col("_fm")) - _month_index(F.col("pickup_month"))).cast("int").alias("months_late"),
            "n_rows",
        )
        .orderBy(SOURCE_FILE, "pickup_month")
    )


def duplicate_trip_rows(records: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Groups of identical rows with more than one member, and their size.

    Grouping treats nulls as equal and NaN as equal to NaN. Most rows have no copy, so hashes are counted first:
    only rows whose hash occurs again are grouped by all their columns.
    """
    cols = list(cols or [c for c in RECORD_COLUMNS if c in records.columns])
    hashed = records.select(*cols, F.xxhash64(*cols).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    return (
        hashed.join(again.hint("shuffle_hash"), "_hash", "left_semi").groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def trip_quality_flags(records: DataFrame, pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> DataFrame:
    """Rows failing each of eleven checks, with the input row count."""
    flag = F.col("store_and_fwd_flag")
    checks = {
        "outside_box": outside_bounds(pickup, dropoff),
        "null_pickup_time": F.col("pickup_datetime").isNull(),
        "null_dropoff_time": F.col("dropoff_datetime").isNull(),
        "negative_duration": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "null_flag": flag.isNull(),
        "blank_flag": F.trim(flag) == F.lit(""),
        "null_tip": F.col("tip_amount").isNull(),
        "negative_fare": F.col("fare_amount") < F.lit(0.0),
        "zero_distance": F.col("trip_distance") == F.lit(0.0),
        "late_row": is_late(),
    }
    # Every copy after the first.
    repeated = duplicate_trip_rows(records).agg(F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).alias("repeated_row"))
    counts = records.agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()],
    ).crossJoin(repeated)
    order = ["outside_box", "null_pickup_time", "null_dropoff_time", "negative_duration", "null_flag",
             "blank_flag", "null_tip", "negative_fare", "zero_distance", "repeated_row", "late_row"]
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n_rows"))
                           for n in order])),
        "n_total",
    )


def rides_by_source_file(records: DataFrame, pickup: Box = PICKUP_BOX, dropoff: Box = DROPOFF_BOX) -> DataFrame:
    """Per source file: rows received, rows inside the boxes, late rows."""
    return (
        records.groupBy(SOURCE_FILE)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(within_bounds(pickup, dropoff)).alias("n_clean"),
            F.count_if(is_late()).alias("n_late"),
        )
        .orderBy(F.col(SOURCE_FILE).asc_nulls_first())
    )


def busiest_pickup_cell_by_month(clean: DataFrame, digits: int = 3) -> DataFrame:
    """Per pickup month: the busiest pickup cell and its share of the month.

    Counts per (month, cell) come first; the winner per month is then one
    more aggregation -- the largest (n_trips, -lon, -lat) struct, so ties go
    to the smaller longitude, then latitude -- merged partially on every
    task, never a window holding all of a month's cells.
    """
    counts = (
        clean.where(F.col("pickup_datetime").isNotNull())
        .select(
            month_label("pickup_datetime").alias("pickup_month"),
            snap_to_grid("pickup_longitude", digits).alias("cell_lon"),
            snap_to_grid("pickup_latitude", digits).alias("cell_lat"),
        )
        .groupBy("pickup_month", "cell_lon", "cell_lat")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    best = counts.groupBy("pickup_month").agg(
        F.max(F.struct(F.col("n_trips"), -F.col("cell_lon"), -F.col("cell_lat"))).alias("_b"),
        F.sum("n_trips").alias("month_trips"),
    )
    return best.select(
        "pickup_month",
        (-F.col("_b")["col2"]).cast("float").alias("cell_lon"),
        (-F.col("_b")["col3"]).cast("float").alias("cell_lat"),
        F.col("_b")["n_trips"].alias("n_trips"),
        "month_trips",
        (F.col("_b")["n_trips"] / F.col("month_trips")).alias("share"),
    ).orderBy("pickup_month")
