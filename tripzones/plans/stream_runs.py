"""Streaming jobs over the trip tables: ``job(spark, data_dir) -> DataFrame``.

Each job streams its input table from ``data_dir`` (files are picked up as
they arrive), processes everything available, stops, and returns the table
it keeps current.  Progress and output live under the shared folder, keyed by
the input; running the job again resumes from the saved progress, so rows are
neither lost nor counted twice.  ``max_files_per_trigger`` bounds the batch
size; ``available_now=False`` with ``processing_time`` keeps a job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripzones.operators import cleaning, quality, reports, zones
from tripzones.operators.enrich import enrich_trips, zone_names
from tripzones.plans import steps
from tripzones.plans.workspace import artifact_path, key_of, path_exists
from tripzones.schema import RECORD_COLUMNS, RECORD_SCHEMA, SIDES, TRIP_COLUMNS
from tripzones.sources import tables
from tripzones.sources import csv_lines
from tripzones.sources.csv_lines import KEYS
from tripzones.streaming import jobs as streams
from tripzones.streaming.sources import table_stream

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _folders(spark: SparkSession, name: str, data_dir: str, table: str) -> tuple[str, str, str]:
    # Keyed by the table's location, not its files: a stream's input grows,
    # and new files must resume the same progress.
    path = tables.table_path(data_dir, table)
    base = artifact_path(spark, f"streams/{name}", path)
    return path, f"{base}/out", f"{base}/checkpoint"


def _trips(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _aggregate(spark: SparkSession, data_dir: str, name: str, build, order,
               max_files_per_trigger: int | None = None) -> DataFrame:
    path, out, ckpt = _folders(spark, name, data_dir, "trip_records")
    stream = cleaning.clean_trips(_trips(spark, path, max_files_per_trigger))
    result = build(stream)
    _run(streams.start_aggregate(result, out, ckpt))
    return _result(spark, out, result.schema).orderBy(*order)


def _result(spark: SparkSession, out: str, schema) -> DataFrame:
    """The aggregate table; empty with ``schema`` before the first batch."""
    if not path_exists(spark, f"{out}/result"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/result")


def _asc(*cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def stream_rides_by_date(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per pickup date."""
    return _aggregate(spark, data_dir, "rides_by_date", reports.rides_by_date, _asc("pickup_date"),
                      max_files_per_trigger)


def stream_rides_by_hour(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per pickup hour."""
    return _aggregate(spark, data_dir, "rides_by_hour", reports.rides_by_hour,
                      [F.col("n_trips").desc(), *_asc("hour")], max_files_per_trigger)


def stream_duration_by_hour(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean ride duration per pickup hour."""
    return _aggregate(spark, data_dir, "duration_by_hour", reports.duration_by_hour,
                      [F.col("avg_duration_min").desc_nulls_last(), *_asc("hour")], max_files_per_trigger)


def stream_rides_by_weekday(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per pickup weekday."""
    return _aggregate(spark, data_dir, "rides_by_weekday", reports.rides_by_weekday, _asc("dow"),
                      max_files_per_trigger)


def stream_rides_by_date_hour(spark: SparkSession, data_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips and mean duration per pickup date and hour; late rows update past hours."""
    return _aggregate(spark, data_dir, "rides_by_date_hour", reports.rides_by_date_hour,
                      _asc("pickup_date", "hour"), max_files_per_trigger)


def stream_late_rows(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running late-row counts per (source_file, pickup_month); no cleaning applies."""
    path, out, ckpt = _folders(spark, "late_rows", data_dir, "trip_records")
    result = quality.late_trip_rows(_trips(spark, path, max_files_per_trigger))
    _run(streams.start_aggregate(result, out, ckpt))
    return _result(spark, out, result.schema).orderBy("source_file", "pickup_month")


def stream_pickup_zone_counts(spark: SparkSession, data_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per saved pickup zone."""
    # The stream counts cells, which never change; zones are looked up when the counts are read, so
    # a new fit applies to all trips at once.
    cells = _aggregate(spark, data_dir, "pickup_cell_counts", _cell_counts, ["cell_lon", "cell_lat"], max_files_per_trigger)
    centres = steps.saved_centres(spark, tables.trip_records(spark, data_dir), "pickup")
    zone = zones.nearest_zone("cell_lon", "cell_lat", centres).alias("zone")
    return cells.groupBy(zone).agg(F.sum("n_trips").alias("n_trips")).orderBy("zone")


def _cell_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy(
        F.round("pickup_longitude", 3).alias("cell_lon"), F.round("pickup_latitude", 3).alias("cell_lat")
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def stream_route_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running trips per directed named route, with saved zones and names.

    Progress belongs to one set of zones and names: after a new fit the stream starts over.
    """
    records = tables.trip_records(spark, data_dir)
    centres = {s: steps.saved_centres(spark, records, s) for s in SIDES}
    rows = steps.saved_name_rows(spark, records, tables.gazetteer(spark, data_dir))
    names = zone_names(rows)
    version = key_of(centres, sorted(map(str, rows.collect())))

    def build(stream):
        return reports.popular_routes(enrich_trips(stream, centres, names))

    return _aggregate(spark, data_dir, f"route_counts/{version}", build,
                      [F.col("n_trips").desc(), *_asc("pickup_area", "dropoff_area")], max_files_per_trigger)


def stream_clean_trips(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned rows appended as trip rows arrive; box rejects go to a quarantine."""
    path, out, ckpt = _folders(spark, "clean_trips", data_dir, "trip_records")
    _run(streams.start_clean(_trips(spark, path, max_files_per_trigger), out, ckpt))
    return streams.read_appended(spark, f"{out}/clean", RECORD_COLUMNS, RECORD_SCHEMA)


def stream_clean_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine kept by :func:`stream_clean_trips`."""
    _, out, _ = _folders(spark, "clean_trips", data_dir, "trip_records")
    stream_clean_trips(spark, data_dir)
    schema = StructType(RECORD_SCHEMA.fields + [StructField("reject_reason", StringType())])
    return streams.read_appended(spark, f"{out}/quarantine", RECORD_COLUMNS + ["reject_reason"], schema)


def stream_dedup_trips(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One copy of every distinct trip row, whatever the distance between copies."""
    path, out, ckpt = _folders(spark, "dedup_trips", data_dir, "trip_records")
    _run(streams.start_dedup(_trips(spark, path, max_files_per_trigger), out, ckpt))
    return streams.read_appended(spark, f"{out}/dedup", RECORD_COLUMNS, RECORD_SCHEMA)


def stream_ingest_trip_csv(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV lines parsed into typed trips as they arrive; rejects quarantined."""
    path, out, ckpt = _folders(spark, "ingest_trip_csv", data_dir, "trip_csv_lines")
    lines = table_stream(spark, path, spark.createDataFrame([], LINE_SCHEMA).schema, max_files_per_trigger)
    _run(streams.start_ingest(lines, out, ckpt))
    schema = csv_lines.parse_trip_lines(spark.createDataFrame([], LINE_SCHEMA)).schema
    return streams.read_appended(spark, f"{out}/trips", KEYS + TRIP_COLUMNS, schema)


def stream_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject quarantine kept by :func:`stream_ingest_trip_csv`."""
    _, out, _ = _folders(spark, "ingest_trip_csv", data_dir, "trip_csv_lines")
    stream_ingest_trip_csv(spark, data_dir)
    schema = csv_lines.reject_lines(spark.createDataFrame([], LINE_SCHEMA)).schema
    return streams.read_appended(spark, f"{out}/rejects", KEYS + ["reason", "line"], schema)
