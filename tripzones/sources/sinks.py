"""Report and table sinks.

Every write replaces earlier output (``mode("overwrite")``), so a job that
is stopped and rerun leaves the same files as an uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV folder with a header row; dates written as MM/dd/yyyy.

    Reports are small (bounded by their group keys), so by default they are
    coalesced into one ordered part file; ``coalesce`` keeps a sorted
    result's order because it concatenates partitions in order.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        # Texts are written exactly: no trimming, and '' stays distinct from null.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "MM/dd/yyyy")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def write_reports(reports: dict[str, DataFrame], out_dir: str, at_once: int = 4) -> dict[str, int]:
    """Write each report to its folder in ``out_dir``, several at a time, and return how many rows each has."""

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        seen = Observation()
        write_report(df.coalesce(1).observe(seen, F.count(F.lit(1)).alias("n")), f"{out_dir}/{name}")
        return name, seen.get["n"]

    with ThreadPoolExecutor(at_once) as pool:
        return dict(pool.map(write, reports.items()))


def replace_parts(df: DataFrame, path: str, part: str, spread: Column | None = None) -> None:
    """Write ``df`` into a Parquet table divided by ``part``, in place of the parts that it has rows for.

    Rows of a part meet in one task, or in one for each value of ``spread``. Else every task would write a
    file for every part, and the number of files would grow by the square of the input.
    """
    df.repartition(part, *([] if spread is None else [spread])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
