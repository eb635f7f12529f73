"""Saved steps shared by the per-report jobs and the whole run.

Cleaned trips, fitted zones and zone names are saved once per input (see
:mod:`tripzones.plans.workspace`) so every job over the same input reads the
same zones and names: reports computed separately agree with each other and
with the whole run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.operators import cleaning, geocode, zones
from tripzones.plans.workspace import artifact_path, input_files, is_saved, saved_table
from tripzones.schema import SIDES

K = zones.DEFAULT_K
SEED = zones.DEFAULT_SEED
RESTARTS = 16


def trips_key(trips: DataFrame) -> tuple:
    return tuple(input_files(trips))


def saved_clean(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Cleaned trips, written once to the shared folder and read back."""
    key = (trips_key(trips), cleaning.PICKUP_BOX, cleaning.DROPOFF_BOX)
    return saved_table(spark, "clean", key, lambda: cleaning.clean_trips(trips))


def saved_cells(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """(side, cell_lon, cell_lat, n_trips) of the cleaned trips, both sides from one scan."""
    key = (trips_key(trips), cleaning.PICKUP_BOX, cleaning.DROPOFF_BOX)
    return saved_table(spark, "cells", key, lambda: zones.side_cell_counts(saved_clean(spark, trips)))


def cells_of(spark: SparkSession, trips: DataFrame, side: str) -> DataFrame:
    """(cell_lon, cell_lat, n_trips) of one side; the side filter reaches the Parquet scan."""
    return saved_cells(spark, trips).where(F.col("side") == F.lit(side)).select("cell_lon", "cell_lat", "n_trips")


def _zone_path(spark: SparkSession, trips: DataFrame, side: str, k: int, restarts: int, seed: int) -> str:
    return artifact_path(spark, "zones", trips_key(trips), side, k, seed, restarts)


def _fit_side(spark: SparkSession, trips: DataFrame, side: str, k: int, restarts: int, seed: int) -> DataFrame:
    def build():
        return zones.fit_zones_on_cells(cells_of(spark, trips, side), k=k, restarts=restarts, seed=seed).zones

    return saved_table(spark, "zones", (trips_key(trips), side, k, seed, restarts), build)


def saved_zones(spark: SparkSession, trips: DataFrame, side: str, k: int = K, restarts: int = RESTARTS,
                seed: int = SEED) -> DataFrame:
    """The zone table of one side, fitted once on the cleaned trips' cells.

    When neither side is saved yet both are fitted at once, from two driver
    threads: each fit is a chain of small jobs, and Spark runs the two chains
    side by side on the executors.
    """
    path = _zone_path(spark, trips, side, k, restarts, seed)
    if not is_saved(spark, path):
        todo = [s for s in SIDES if not is_saved(spark, _zone_path(spark, trips, s, k, restarts, seed))]
        saved_cells(spark, trips)  # shared input of both fits, written once before they start
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for f in [pool.submit(_fit_side, spark, trips, s, k, restarts, seed) for s in todo]:
                f.result()
    return spark.read.parquet(path)


_CENTRES: dict[str, list[tuple[int, float, float]]] = {}


def saved_centres(spark: SparkSession, trips: DataFrame, side: str, k: int = K, restarts: int = RESTARTS,
                  seed: int = SEED) -> list[tuple[int, float, float]]:
    """(zone, lon, lat) of the saved zones of one side.

    A saved table never changes once written (its key names its inputs), so
    the k centres are remembered per saved location for this process.
    """
    path = artifact_path(spark, "zones", trips_key(trips), side, k, seed, restarts)
    if path not in _CENTRES:
        _CENTRES[path] = zones.centres_of(saved_zones(spark, trips, side, k, restarts, seed))
    return _CENTRES[path]


def saved_names(spark: SparkSession, trips: DataFrame, places: DataFrame, k: int = K, restarts: int = RESTARTS,
                seed: int = SEED) -> DataFrame:
    """(side, zone, center_lon, center_lat, place_id, area, postcode) of both sides."""

    def build():
        fitted = {s: saved_zones(spark, trips, s, k, restarts, seed) for s in SIDES}
        return geocode.name_zone_centres(fitted, places)

    key = (trips_key(trips), tuple(input_files(places)), k, seed, restarts)
    return saved_table(spark, "names", key, build)


_NAMES: dict[str, list[tuple]] = {}
NAME_SCHEMA = "side string, zone int, center_lon double, center_lat double, place_id bigint, area string, postcode string"


def saved_name_rows(spark: SparkSession, trips: DataFrame, places: DataFrame, k: int = K,
                    restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    """The saved zone names as a local table of at most 2k rows.

    Remembered per saved location like the centres; a local table broadcasts
    without a Spark job to gather it.
    """
    path = artifact_path(spark, "names", trips_key(trips), tuple(input_files(places)), k, seed, restarts)
    if path not in _NAMES:
        named = saved_names(spark, trips, places, k, restarts, seed)
        _NAMES[path] = [tuple(r) for r in named.select(
            "side", "zone", "center_lon", "center_lat", "place_id", "area", "postcode").collect()]
    return spark.createDataFrame(_NAMES[path], NAME_SCHEMA)
