"""The whole analysis as one run: profile, clean, zone, name, report, write.

Order matters and follows the analysis: profile the raw trips, clean them,
profile again, fit pickup and drop-off zones once, name the zone centres,
write the catalogue (before the airport rename), enrich the trips with the
renamed areas, and write eight demand and travel-time reports.

The trips are scanned a fixed number of times however many reports there
are: one pass for both quality profiles, the cleaning write, one pass over the
cleaned trips for the cell counts of both sides, and one pass that folds the
enriched trips into a demand cube (route x date x hour, a few hundred
thousand rows at most) from which all eight reports roll up.  Cleaned trips, zones, names and the cube are
saved in the shared folder keyed by the input, so a run restarted after a
stop resumes after its last finished step; every output is written with
overwrite, so the rerun leaves the same files as an uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.llm.storage import stored
from tripzones.operators import cleaning, geocode, profiling, reports
from tripzones.plans import steps
from tripzones.operators.enrich import enrich_trips, zone_names
from tripzones.plans.workspace import input_files, saved_table
from tripzones.schema import SIDES
from tripzones.sources import csv_lines
from tripzones.sources.sinks import replace_parts, write_reports

REPORTS = [
    "popular_routes",
    "rides_by_weekday",
    "route_stats_by_weekday",
    "route_stats_by_hour",
    "rides_by_date",
    "rides_by_hour",
    "duration_by_hour",
    "duration_by_weekday",
]
OUTPUTS = ["quality_raw", "quality_clean", "zone_catalog", *REPORTS]


def _saved_cube(spark: SparkSession, trips: DataFrame, places: DataFrame, k: int, restarts: int, seed: int) -> DataFrame:
    """The demand cube of the trips, with the zones and names fitted on them."""

    def build() -> DataFrame:
        centres = {side: steps.saved_centres(spark, trips, side, k, restarts, seed) for side in SIDES}
        names = zone_names(steps.saved_name_rows(spark, trips, places, k, restarts, seed))
        return reports.demand_cube(enrich_trips(steps.saved_clean(spark, trips), centres, names))

    key = (tuple(input_files(trips)), tuple(input_files(places)), cleaning.PICKUP_BOX, cleaning.DROPOFF_BOX, k, restarts, seed)
    return saved_table(spark, "run-cube", key, build)


def _cube_reports(cube: DataFrame) -> dict[str, DataFrame]:
    return {name: getattr(reports, name)(cube) for name in REPORTS}


def _written(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "output string, n_rows bigint")


def run_trip_report(spark: SparkSession, trips: DataFrame, places: DataFrame, out_dir: str,
                    k: int = steps.K, restarts: int = steps.RESTARTS, seed: int = steps.SEED) -> DataFrame:
    """Write the eleven outputs under ``out_dir``; return (output, n_rows) per output."""
    out_dir = out_dir.rstrip("/")
    raw_profile, clean_profile = profiling.profile_before_and_after(
        trips, cleaning.within_bounds(), cleaning.FLAG_DEFAULTS)
    with ThreadPoolExecutor(1) as pool:
        # The fits leave executors idle between their short jobs; the profiles fill the gaps.
        profiles = pool.submit(write_reports, {"quality_raw": raw_profile, "quality_clean": clean_profile}, out_dir, 1)
        named = steps.saved_names(spark, trips, places, k, restarts, seed)
        cube = _saved_cube(spark, trips, places, k, restarts, seed)
        counts = write_reports({"zone_catalog": geocode.zone_catalog(named)} | _cube_reports(cube), out_dir)
        return _written(spark, profiles.result() | counts)


def run_trip_report_from_csv(spark: SparkSession, trip_files: str | list[str], gazetteer_path: str, out_dir: str, **kw) -> DataFrame:
    """The same run over monthly trip CSV files, parsed once and saved for all its steps."""
    trips = csv_lines.read_trip_files(spark, trip_files)
    return run_trip_report(spark, saved_table(spark, "csv-trips", tuple(input_files(trips)), lambda: trips),
                           spark.read.parquet(gazetteer_path), out_dir, **kw)


def update_trip_reports(spark: SparkSession, trips: DataFrame, places: DataFrame, delivered: DataFrame, state_dir: str, out_dir: str,
                        k: int = steps.K, restarts: int = steps.RESTARTS, seed: int = steps.SEED) -> DataFrame:
    """Take in files of ``delivered`` lines (file_name, line_no, line) and write the eight reports over all trips so far.

    Zones and names stay those fitted on ``trips``. ``state_dir`` keeps a demand cube and the rejected lines of
    every file delivered so far, so an update reads the new files only. A file that comes again takes the place
    of what was kept of it. Returns (output, n_rows) per report.
    """
    centres = {side: steps.saved_centres(spark, trips, side, k, restarts, seed) for side in SIDES}
    names = zone_names(steps.saved_name_rows(spark, trips, places, k, restarts, seed))
    # Parsed once and written: a filter on parsed trips would parse the lines again for each bound that it checks.
    parsed = stored(csv_lines.parse_trip_lines(delivered), "delivered-trips")
    new = enrich_trips(cleaning.clean_trips(parsed), centres, names, keep=("file_name",))
    replace_parts(csv_lines.reject_lines(delivered), f"{state_dir}/rejects", "file_name", spread=F.floor(F.col("line_no") / 1_000_000))
    replace_parts(reports.demand_cube(new, by=("file_name",)), f"{state_dir}/cubes", "file_name")
    cube = _saved_cube(spark, trips, places, k, restarts, seed)
    kept = spark.read.schema(cube.schema).parquet(f"{state_dir}/cubes").drop("file_name")
    return _written(spark, write_reports(_cube_reports(cube.unionByName(kept)), out_dir.rstrip("/")))
