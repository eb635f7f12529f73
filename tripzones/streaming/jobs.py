"""Streaming operators: start a query that keeps an output folder current.

Every ``start_*`` function takes a streaming DataFrame, an output folder and
a checkpoint folder, and returns the started ``StreamingQuery``.  Appending
jobs write each micro-batch to ``<out>/<table>/batch_id=<n>`` with overwrite,
so re-running batch n after a failure replaces, never duplicates, its rows.
Aggregating jobs run in complete mode and replace the result table after
each batch; state lives in the checkpoint, so a restart resumes the counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripzones.operators import cleaning
from tripzones.sources import csv_lines

BATCH_COLUMN = "batch_id"


def _writer(df: DataFrame, checkpoint: str, mode: str, available_now: bool, processing_time: str | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        return w.trigger(availableNow=True)
    if processing_time:
        return w.trigger(processingTime=processing_time)
    return w


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_appended(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """All batches appended under ``path``, without the batch column.

    Before the first batch has written anything the table is empty, with
    ``schema`` when given.
    """
    from tripzones.plans.workspace import path_exists

    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.option("basePath", path).parquet(path).select(*columns)


def start_split(stream: DataFrame, outputs: dict[str, callable], out_dir: str, checkpoint: str,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Route every micro-batch through several batch transforms, one table each.

    ``outputs`` maps a table name to a function of the batch DataFrame.  The
    batch is persisted once so the source is read once per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, transform in outputs.items():
                _write_batch(transform(batch), f"{out_dir}/{name}", batch_id)
        finally:
            batch.unpersist()

    return _writer(stream, checkpoint, "append", available_now, processing_time).foreachBatch(write).start()


def start_clean(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Cleaned rows to ``<out>/clean``, box rejects to ``<out>/quarantine``."""
    return start_split(
        stream,
        {"clean": cleaning.clean_trips, "quarantine": cleaning.box_filter_quarantine},
        out_dir, checkpoint, **trigger,
    )


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Typed trips to ``<out>/trips``, rejected lines to ``<out>/rejects``.

    A file's header is its line 1, a property of the row itself, so parsing
    needs no state and batches may split files anywhere.
    """
    return start_split(
        lines,
        {"trips": csv_lines.parse_trip_lines, "rejects": csv_lines.reject_lines},
        out_dir, checkpoint, **trigger,
    )


def _dedup_key(df: DataFrame) -> dict[str, Column]:
    """Key columns equal exactly when rows are copies: NaN is one value, -0.0 is 0.0."""
    keys = {}
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("float", "double"):
            c = F.when(F.isnan(c), F.lit(float("nan")).cast(f.dataType)).otherwise(c + F.lit(0.0).cast(f.dataType))
        keys[f"_k_{f.name}"] = c
    return keys


def start_dedup(stream: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """One copy of every distinct row to ``<out>/dedup``.

    Rows are grouped by all their values, so each task merges its own copies
    before the shuffle and a row copied very often doesn't pile up in one
    task. Copies may arrive at any distance: the state holds every distinct
    row (use the RocksDB provider for large tables) and the times of its first
    and latest batch. A row is let through in the batch where these are equal.
    A batch that runs again keeps its time, so a restart changes nothing.
    """
    keys = _dedup_key(stream)
    seen = stream.withColumns(keys).withColumn("_seen", F.current_timestamp())
    groups = seen.groupBy(*keys).agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_latest"))
    rows = [F.col(f"_k_{c}").alias(c) for c in stream.columns]

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where("_first = _latest").select(*rows), f"{out_dir}/dedup", batch_id)

    available_now, processing_time = trigger.get("available_now", True), trigger.get("processing_time")
    return _writer(groups, checkpoint, "update", available_now, processing_time).foreachBatch(write).start()


def start_aggregate(result: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Keep ``<out>/result`` equal to the aggregate over all rows seen so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result")

    return _writer(result, checkpoint, "complete", available_now, processing_time).foreachBatch(write).start()
