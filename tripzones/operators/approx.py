"""Approximate statistics with bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the mergeable sketch behind ``percentile_approx``; both aggregate partially
on every task, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzones.functions.geo import snap_to_grid
from tripzones.functions.time import duration_minutes, hour_of_day, month_label, net_cost
from tripzones.operators.quantiles import approx_quantiles
from tripzones.operators.reports import route_trips

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def _pickup_cell(digits: int = 3):
    return F.struct(snap_to_grid("pickup_longitude", digits).alias("x"), snap_to_grid("pickup_latitude", digits).alias("y"))


def approx_distinct_pickup_cells(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct pickup cells per pickup hour, plus an all-trips row with null hour.

    One pass: a rollup over hour gives the per-hour groups and the grand
    total together; trips without a pickup time appear only in the total.
    """
    t = clean.select(hour_of_day("pickup_datetime").alias("hour"), F.xxhash64(_pickup_cell()).alias("cell"))
    out = t.rollup("hour").agg(F.approx_count_distinct("cell", rsd).alias("n_cells"), F.grouping_id().alias("_g"))
    return (
        out.where((F.col("_g") == 1) | F.col("hour").isNotNull())
        .select("hour", F.col("n_cells").cast("bigint").alias("n_cells"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def approx_distinct_routes_by_month(clean: DataFrame, rsd: float = DISTINCT_RSD, digits: int = 3) -> DataFrame:
    """HyperLogLog count of distinct (pickup cell, drop-off cell) pairs per pickup month."""
    pair = F.xxhash64(
        snap_to_grid("pickup_longitude", digits), snap_to_grid("pickup_latitude", digits),
        snap_to_grid("dropoff_longitude", digits), snap_to_grid("dropoff_latitude", digits),
    )
    return (
        clean.select(month_label("pickup_datetime").alias("pickup_month"), pair.alias("pair"))
        .groupBy("pickup_month")
        .agg(F.approx_count_distinct("pair", rsd).cast("bigint").alias("n_pairs"))
        .orderBy(F.col("pickup_month").asc_nulls_first())
    )


def approx_duration_quantiles_by_hour(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based median and 90th percentile of duration per pickup hour."""
    d = duration_minutes("pickup_datetime", "dropoff_datetime").cast("double")
    q = F.percentile_approx("d", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        clean.select(hour_of_day("pickup_datetime").alias("hour"), d.alias("d"))
        .groupBy("hour")
        .agg(F.count("d").alias("n"), q.alias("q"))
        .select("hour", "n",
                F.when(F.col("n") > 0, F.col("q")[0]).alias("p50"),
                F.when(F.col("n") > 0, F.col("q")[1]).alias("p90"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def approx_route_duration_median(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based median duration per route between different areas."""
    t = route_trips(enriched).withColumn("d", F.col("duration_min").cast("double"))
    return (
        t.groupBy("pickup_area", "dropoff_area")
        .agg(F.count("d").alias("n"), F.percentile_approx("d", 0.5, accuracy).alias("m"))
        .select("pickup_area", "dropoff_area", "n", F.when(F.col("n") > 0, F.col("m")).alias("median_duration_min"))
        .orderBy(F.col("pickup_area").asc_nulls_first(), F.col("dropoff_area").asc_nulls_first())
    )


def approx_amount_percentiles(clean: DataFrame, probs=(0.01, 0.5, 0.9, 0.99),
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based percentiles of fare, tip, total and cost (NaN and nulls ignored)."""
    t = clean.select("fare_amount", "tip_amount", "total_amount", net_cost().alias("cost"))
    return approx_quantiles(t, ["fare_amount", "tip_amount", "total_amount", "cost"], probs, accuracy)


def top_cells(cells: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest of (cell_lon, cell_lat, n_trips) cell counts, ranked 1..n.

    The top-n is a ``TakeOrderedAndProject`` that keeps n rows per task, so
    memory stays bounded by n whatever the number of cells; numbering the n
    kept rows needs one ordered window over n rows only.
    """
    top = cells.orderBy(F.col("n_trips").desc(), "cell_lon", "cell_lat").limit(n)
    w = Window.orderBy(F.col("n_trips").desc(), "cell_lon", "cell_lat")
    return top.select(F.row_number().over(w).cast("int").alias("cell_rank"), "cell_lon", "cell_lat",
                      F.col("n_trips").alias("est_trips"))


def top_pickup_cells(clean: DataFrame, n: int = 20, digits: int = 3) -> DataFrame:
    """The ``n`` busiest pickup cells with their trip counts.

    Per-cell counts are partial-aggregated on every task before the top-n;
    the counts are exact, which is within any sketch's error bound.
    """
    counts = (
        clean.select(snap_to_grid("pickup_longitude", digits).alias("cell_lon"),
                     snap_to_grid("pickup_latitude", digits).alias("cell_lat"))
        .groupBy("cell_lon", "cell_lat")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    return top_cells(counts, n)
