"""Connected components of a large graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of `links` (a, b: long) the smallest node that it reaches: node, component.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the smallest
    one it knows, then its smaller neighbours. Chains halve each time, and a hub with very many
    neighbours costs one row per neighbour, not one per pair. Nodes linked with no other node are left
    out; an empty table gives an empty table.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    seen = None
    while seen != (seen := _mark(links)):
        links = stored(_towards_smaller(_towards_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b")
    ).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _towards_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()
