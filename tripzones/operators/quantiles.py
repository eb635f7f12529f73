"""Exact and approximate quantiles of numeric columns.

Approximate quantiles use ``percentile_approx``, a mergeable sketch that Spark
aggregates partially on every task.

Exact quantiles avoid ``percentile_disc``, which gathers a whole group into
one task's buffer.  A sketch brackets each quantile first; the second and last
pass counts the values inside the brackets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUANTILE_SCHEMA = "column_name string, probability double, n bigint, value double"


def _usable(c: str):
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def approx_quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """(column_name, probability, n, value) from ``percentile_approx``.

    Nulls and NaN are ignored; ``value`` is a value of the column whose rank
    is within ``n / accuracy`` of ``probability * n``.
    """
    probs = [float(p) for p in probs]
    parts = []
    for c in cols:
        x = _usable(c)
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("n"),
                F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]), accuracy).alias("qs"),
            )
        )
    wide = df.agg(F.array(*parts).alias("s")).select(F.inline("s"))
    return wide.select(
        "column_name",
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "probability"),
        "n",
        "qs",
    ).select(
        "column_name",
        "probability",
        "n",
        F.when(F.col("n") > 0, F.col("qs")[F.col("i")]).alias("value"),
    )


def _target_rank(p: float, n: int) -> int:
    """Smallest rank r with r >= p * n (at least one)."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def exact_quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Smallest value v with at least ``p * n`` values <= v, per column and p.

    Nulls and NaN are ignored; a column with no usable value gives n 0 and a null value. Two passes over the
    data: a sketch brackets each quantile, then the values inside the brackets are counted, and those below
    them. A bracket holds about 4 / ``accuracy`` of the values, and each distinct one makes a row.
    """
    spark: SparkSession = df.sparkSession
    probs = [float(p) for p in probs]
    reach = 2 / accuracy  # the sketch is off by half of that at most
    ends = [F.lit(min(max(p + way * reach, 0.0), 1.0)) for p in probs for way in (-1, 1)]
    sketch = [F.struct(F.count(_usable(c)).alias("n"), F.percentile_approx(_usable(c), F.array(*ends), accuracy).alias("ends")).alias(c) for c in cols]
    head = df.agg(*sketch).first()
    targets = []
    for c in cols:
        for i, p in enumerate(probs):
            if head[c]["n"]:
                low = head[c]["ends"][2 * i] if p > reach else -math.inf
                high = head[c]["ends"][2 * i + 1] if p < 1 - reach else math.inf
                targets.append((c, p, _target_rank(p, head[c]["n"]), low, high))
    # At most a row for each column and probability.
    bounds = F.broadcast(spark.createDataFrame(targets, "column_name string, probability double, r bigint, low double, high double"))

    # A row per value; those below a bracket all count as null, which sorts first.
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _usable(c).alias("v")) for c in cols]))).where(F.col("v").isNotNull())
    counts = (
        values.join(bounds, "column_name").where(F.col("v") <= F.col("high"))
        .groupBy("column_name", "probability", "r", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    )
    up_to = F.sum("n").over(Window.partitionBy("column_name", "probability").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = counts.withColumn("up_to", up_to).where(F.col("up_to") >= F.col("r")).groupBy("column_name", "probability").agg(F.min("v").alias("v"))
    value = {(r["column_name"], r["probability"]): r["v"] for r in found.collect()}
    rows = [(c, p, int(head[c]["n"]), value.get((c, p))) for c in cols for p in probs]
    return spark.createDataFrame(rows, QUANTILE_SCHEMA)
