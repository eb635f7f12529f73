"""Table readers.  Paths are always arguments; nothing here names a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripzones.schema import TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of the landed monthly files, with ``source_file``."""
    return read_table(spark, data_dir, "trip_records")


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places (place_id, lon, lat, payload) with reverse-geocoder answers."""
    return read_table(spark, data_dir, "gazetteer")


def trip_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines (file_name, line_no, line) of newer monthly CSV files."""
    return read_table(spark, data_dir, "trip_csv_lines")


def read_trip_csv(spark: SparkSession, paths, schema=TRIP_SCHEMA) -> DataFrame:
    """Monthly trip CSV files as one typed table.

    The schema is declared, never inferred; fields bind by position and each
    file's header line is skipped whatever its names.  Unparseable fields
    become null and the row is kept (PERMISSIVE).
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(paths)
    )
