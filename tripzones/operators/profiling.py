"""Quality reports: count, mean, deviation and range of every column.

Each report is a single aggregation pass over the input with one aggregate
per (column, statistic); the one-row result is then unpivoted into one row
per column.  Spark computes partial aggregates on every task and merges a
handful of rows, so the cost is one scan regardless of data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tripzones.functions.numbers import parse_number
from tripzones.schema import NUMERIC_COLUMNS, PROFILE_COLUMNS

PROFILE_SCHEMA = "column_name string, n bigint, mean double, stddev double, min string, max string"


def _column_stats(df: DataFrame, name: str, keep: Column | None = None, value: Column | None = None) -> Column:
    """Statistics of one column over the rows where ``keep`` holds (all rows if None).

    ``value`` replaces the column's expression (for example a null fill).
    """
    dtype = df.schema[name].dataType
    c = F.col(name) if value is None else value
    if keep is not None:
        c = F.when(keep, c)
    if isinstance(dtype, StringType):
        # Mean and deviation over the values that read as numbers; range by
        # code point (Spark compares UTF-8 bytes, which orders by code point).
        num = parse_number(c, "double")
        mean, std = F.avg(num), F.stddev_samp(num)
        lo, hi = F.min(c), F.max(c)
    elif isinstance(dtype, NumericType):
        num = c.cast("double")
        mean, std = F.avg(num), F.stddev_samp(num)
        # Float text is the shortest decimal that reads back as the same float.
        lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
    else:
        raise TypeError(f"cannot profile column {name} of type {dtype.simpleString()}")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(c).alias("n"),
        mean.alias("mean"),
        std.alias("stddev"),
        lo.alias("min"),
        hi.alias("max"),
    )


def profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One typed row per column: n, mean, sample stddev, min and max.

    ``n`` counts non-null values, NaN included; NaN sorts above every number,
    so a column holding NaN reports NaN mean, deviation and maximum.
    """
    cols = list(cols or [c for c in PROFILE_COLUMNS if c in df.columns])
    stats = [_column_stats(df, c).alias(f"s{i}") for i, c in enumerate(cols)]
    return df.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))


def profile_before_and_after(df: DataFrame, keep: Column, fills: dict[str, str],
                             cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The quality report of ``df`` and of its rows where ``keep`` holds with
    ``fills`` applied to nulls -- both from one scan.

    Equal to ``profile(df)`` and ``profile(fill_defaults(df.where(keep)))``;
    the second pass over the cleaned rows is folded into the first as
    conditional aggregates.  The result is two rows per column, so it is
    collected and returned as two small DataFrames.
    """
    spark = df.sparkSession
    cols = list(cols or [c for c in PROFILE_COLUMNS if c in df.columns])
    # The keep flag and the filled values are projected once, so each
    # aggregate refers to a column instead of repeating the expressions.
    base = df.select(
        *cols,
        F.coalesce(keep, F.lit(False)).alias("_keep"),
        *[F.coalesce(F.col(c), F.lit(v)).alias(f"_fill_{c}") for c, v in fills.items() if c in cols],
    )
    before = [_column_stats(base, c) for c in cols]
    after = [
        _column_stats(base, c, F.col("_keep"), F.col(f"_fill_{c}") if c in fills else None)
        for c in cols
    ]
    row = base.agg(F.array(*before).alias("b"), F.array(*after).alias("a")).first()
    return (spark.createDataFrame([tuple(r) for r in row["b"]], PROFILE_SCHEMA),
            spark.createDataFrame([tuple(r) for r in row["a"]], PROFILE_SCHEMA))


def profile_by_group(df: DataFrame, group: str, cols: list[str] | None = None) -> DataFrame:
    """Numeric statistics per (group, column): n, mean, stddev, min, max as double."""
    cols = list(cols or [c for c in NUMERIC_COLUMNS if c in df.columns])
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    return df.groupBy(group).agg(F.array(*stats).alias("stats")).select(group, F.inline("stats"))
