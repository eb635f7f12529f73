"""An archive of trips as a Parquet table divided by pickup month, to which deliveries are merged.

A trip is kept once, however often it is delivered, so loading a file again changes nothing. A delivery only
rewrites the months that its trips were picked up in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripzones.functions.time import month_label
from tripzones.plans import jobs
from tripzones.plans.workspace import artifact_path, input_files, path_exists
from tripzones.schema import RECORD_SCHEMA, SOURCE_FILE, TRIP_COLUMNS
from tripzones.sources import tables
from tripzones.sources.sinks import replace_parts, write_table

MONTH = "pickup_month"
ARCHIVE_SCHEMA = StructType([*RECORD_SCHEMA.fields, StructField(MONTH, StringType(), True)])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived trips: the 18 trip columns, source_file and pickup_month. A filter on the month reads that month only."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip (equal in all 18 trip columns), with the first of its source files by code point, and its pickup_month.

    Nulls equal each other, and so do NaN, and 0 and -0. A late row belongs to the month of its pickup. Copies
    are merged within each task before rows are shuffled.
    """
    return trips.groupBy(*TRIP_COLUMNS).agg(F.min(SOURCE_FILE).alias(SOURCE_FILE)).withColumn(MONTH, month_label("pickup_datetime"))


def merge_trips(spark: SparkSession, archive: str, trips: DataFrame) -> None:
    """Merge `trips` (the 18 trip columns and source_file) into the table at `archive`, or start it with them.

    The months concerned are first written to a folder of this merge's own, then take the place of the old ones.
    Whatever tasks or executors are lost, the archive stays as it was until all are written. Should Spark's
    driver stop while months are being replaced, that folder still holds them whole. Two merges into one archive
    must not run at the same time.
    """
    columns = [*TRIP_COLUMNS, SOURCE_FILE]
    trips = trips.select(*columns)
    if path_exists(spark, archive):
        # A row per calendar month: few, however many trips there are.
        months = [r[0] for r in trips.select(month_label("pickup_datetime")).distinct().collect()]
        concerned = F.col(MONTH).isin([m for m in months if m])
        if None in months:
            concerned |= F.col(MONTH).isNull()
        trips = trips.union(read_archive(spark, archive).where(concerned).select(*columns))
    staging = artifact_path(spark, "archive-merges", archive, uuid.uuid4().hex)
    # Files of a useful size: small months in one, a large one in several.
    write_table(distinct_trips(trips).hint("rebalance", MONTH), staging, [MONTH])
    replace_parts(read_archive(spark, staging), archive, MONTH)


def build_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The past year's trips and the newly delivered monthly files in one archive, each trip once."""
    records = tables.trip_records(spark, data_dir)
    delivered = jobs.ingest_trip_csv(spark, data_dir).withColumnRenamed("file_name", SOURCE_FILE)
    archive = artifact_path(spark, "trip-archive", input_files(records), input_files(delivered))
    merge_trips(spark, archive, records)
    merge_trips(spark, archive, delivered)
    return read_archive(spark, archive)
