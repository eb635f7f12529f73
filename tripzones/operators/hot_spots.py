"""Hot spots: neighbouring busy cells joined into areas of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busy_cells(cells: DataFrame) -> tuple[DataFrame, int]:
    """The fullest cells that together hold half of all trips, and how many trips there are.

    Cells with equal counts are busy together or not at all. Running sums go over the distinct counts, of which
    n trips can have no more than the square root of 2 n.
    """
    held = cells.groupBy("n_trips").agg(F.sum("n_trips").alias("held"))
    so_far = held.select("n_trips", "held", F.sum("held").over(Window.orderBy(F.desc("n_trips"))).alias("so_far"))
    so_far = so_far.withColumn("total", F.sum("held").over(Window.partitionBy()))
    least, total = so_far.agg(F.min(F.when(F.expr("2 * (so_far - held) < total"), F.col("n_trips"))), F.max("total")).first()
    return cells.where(F.col("n_trips") >= F.lit(least)), total or 0


def hot_spots(cells: DataFrame, digits: int = 3) -> DataFrame:
    """One row for each group of busy cells that touch, also at corners, directly or through others.

    `cells` holds cell_lon, cell_lat (rounded to `digits` decimals) and n_trips, one row per cell. Returns the
    fullest cell of each hot spot (peak_lon, peak_lat; ties go to the smaller longitude, then latitude), n_cells,
    n_trips and their share of all trips. No cells give no hot spots.
    """
    busy, total = busy_cells(cells)
    x, y = (F.round(F.col(c).cast("double") * 10**digits).cast("long").alias(name) for c, name in (("cell_lon", "x"), ("cell_lat", "y")))
    along = Window.partitionBy("y").orderBy("x")
    begins = F.coalesce(F.col("x") - F.lag("x").over(along) > 1, F.lit(True))
    # Cells side by side on one latitude form a strip, named after its first cell.
    strips = (
        busy.select("*", x, y)
        .withColumn("begins", begins)
        .withColumn("first_x", F.max(F.when(F.col("begins"), F.col("x"))).over(along))
        .withColumn("strip", F.col("y") * F.lit(1000 * 10**digits) + F.col("first_x"))
        .select("cell_lon", "cell_lat", "n_trips", "x", "y", "strip")
        .checkpoint()
    )
    above = strips.select(F.explode(F.sequence(F.col("x") - 1, F.col("x") + 1)).alias("x"), (F.col("y") + 1).alias("y"), F.col("strip").alias("b"))
    links = strips.join(above, ["x", "y"]).select(F.col("strip").alias("a"), "b").distinct()
    spots = strips.join(connected(links), F.col("strip") == F.col("node"), "left")
    return (
        spots.groupBy(F.coalesce("least", "strip").alias("spot"))
        .agg(F.min(F.struct(-F.col("n_trips"), "cell_lon", "cell_lat")).alias("peak"), F.count("*").alias("n_cells"), F.sum("n_trips").alias("n_trips"))
        .select(
            F.col("peak.cell_lon").alias("peak_lon"), F.col("peak.cell_lat").alias("peak_lat"),
            "n_cells", "n_trips", (F.col("n_trips") / F.lit(total)).alias("share"),
        )
    )


def connected(links: DataFrame) -> DataFrame:
    """The least node that each node of `links` (a, b) reaches: node, least. Nodes without links are left out.

    In each pass every node passes all its neighbours on to the least of them. Paths get shorter by half, so
    long and winding groups take few passes. Each pass is checkpointed.
    """
    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.union(pairs.select("b", "a"))

    links, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        for neighbours in (both_ways, lambda pairs: pairs):
            near = neighbours(links)
            least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
            moved = near.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            links = moved.where("a > b").distinct()
        links = links.checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = now
