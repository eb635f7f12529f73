"""One job per report: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame (fitting zones and naming them run eagerly, once, and are saved in
the shared folder for every later job; see :mod:`tripzones.plans.workspace`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.operators import approx, cleaning, geocode, profiling, quality, quantiles, reports, zones
from tripzones.operators.enrich import enrich_trips as enrich, zone_names
from tripzones.plans import steps
from tripzones.plans.workspace import artifact_path, input_files, is_saved, saved_table
from tripzones.schema import COORDINATE_COLUMNS, NUMERIC_COLUMNS, SIDES, SOURCE_FILE
from tripzones.sources import csv_lines, tables
from tripzones.sources.sinks import write_report


# ---------------------------------------------------------------- shared steps


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_records(spark, data_dir)


def _records_key(spark: SparkSession, data_dir: str) -> tuple:
    return steps.trips_key(_records(spark, data_dir))


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.gazetteer(spark, data_dir)


def _report_key(spark: SparkSession, data_dir: str, named: bool) -> tuple:
    """What a report is made from: the trips and, where it names places, the gazetteer."""
    key = (_records_key(spark, data_dir), cleaning.PICKUP_BOX, cleaning.DROPOFF_BOX)
    return (*key, tuple(input_files(_places(spark, data_dir))), steps.K, steps.SEED, steps.RESTARTS) if named else key


def report_path(spark: SparkSession, data_dir: str, name: str, named: bool = False) -> str:
    """Folder of the CSV that the report job ``name`` writes."""
    return artifact_path(spark, f"reports/{name}", *_report_key(spark, data_dir, named))


def _written(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame], named: bool = False) -> DataFrame:
    """Compute a small report once, write it as a CSV with a header, and return it in order."""
    table = saved_table(spark, f"report-tables/{name}", _report_key(spark, data_dir, named), lambda: build().coalesce(1))
    path = report_path(spark, data_dir, name, named)
    if not is_saved(spark, path):
        write_report(table, path)
    return table


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips inside both coordinate boxes with the flag filled, saved for reuse."""
    return steps.saved_clean(spark, _records(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return steps.saved_zones(spark, _records(spark, data_dir), side)


def fit_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve pickup zones: least-squares k-means of pickup cells weighted by trips."""
    return _zones(spark, data_dir, "pickup").orderBy("zone")


def fit_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve drop-off zones, fitted apart from the pickup zones."""
    return _zones(spark, data_dir, "dropoff").orderBy("zone")


def name_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area label and postcode of every zone centre from the nearest gazetteer place."""
    named = steps.saved_names(spark, _records(spark, data_dir), _places(spark, data_dir))
    return named.orderBy(F.col("side").desc(), "zone")


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with cells, zones, areas, postcodes, weekday, duration and cost."""

    def build() -> DataFrame:
        records = _records(spark, data_dir)
        centres = {s: steps.saved_centres(spark, records, s) for s in SIDES}
        names = zone_names(steps.saved_name_rows(spark, records, _places(spark, data_dir)))
        return enrich(clean_trips(spark, data_dir), centres, names)

    return saved_table(spark, "enriched", _report_key(spark, data_dir, named=True), build)


# ---------------------------------------------------------------- profiles and cleaning


def count_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips left after the flag fill and the coordinate boxes."""
    return cleaning.count_trips(clean_trips(spark, data_dir))


def profile_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the raw trips: n, mean, deviation and range of every non-time column."""
    return _written(spark, data_dir, "profile_raw_trips", lambda: profiling.profile(_records(spark, data_dir)))


def profile_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same quality report over the cleaned trips."""
    return _written(spark, data_dir, "profile_clean_trips", lambda: profiling.profile(clean_trips(spark, data_dir)))


def box_filter_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the coordinate boxes drop, unchanged, with the first bound each breaks."""
    key = _report_key(spark, data_dir, named=False)
    return saved_table(spark, "quarantine", key, lambda: cleaning.box_filter_quarantine(_records(spark, data_dir)))


def coordinate_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the four raw coordinate columns, used to choose the boxes."""
    return quantiles.exact_quantiles(_records(spark, data_dir).select(*COORDINATE_COLUMNS), COORDINATE_COLUMNS)


def coordinate_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error 1e-4 n) of the four raw coordinate columns."""
    return quantiles.approx_quantiles(_records(spark, data_dir), COORDINATE_COLUMNS, accuracy=10000)


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, hour, date, duration and cost without tip of every cleaned trip."""
    return reports.trip_time_features(clean_trips(spark, data_dir))


def trip_great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line (haversine) miles of every cleaned trip."""
    return reports.with_great_circle(clean_trips(spark, data_dir)).select(
        "pickup_datetime", *COORDINATE_COLUMNS, "trip_distance", "great_circle_miles"
    )


# ---------------------------------------------------------------- data quality


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived in a later month's file than their pickup, per file and pickup month."""
    return quality.late_trip_rows(_records(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical trip rows with more than one copy, and their size."""
    return quality.duplicate_trip_rows(_records(spark, data_dir))


def trip_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each of eleven data-quality checks."""
    return quality.trip_quality_flags(_records(spark, data_dir))


def rides_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly source file: rows received, rows kept by cleaning and late rows."""
    return quality.rides_by_source_file(_records(spark, data_dir))


def profile_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric column statistics of each monthly source file."""
    return profiling.profile_by_group(_records(spark, data_dir), SOURCE_FILE, NUMERIC_COLUMNS).orderBy(
        SOURCE_FILE, "column_name"
    )


# ---------------------------------------------------------------- cells and zones


def _cells(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return steps.cells_of(spark, _records(spark, data_dir), side)


def pickup_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per 0.001-degree pickup cell, busiest first."""
    return zones.busiest_cells_first(_cells(spark, data_dir, "pickup"))


def dropoff_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per 0.001-degree drop-off cell, busiest first."""
    return zones.busiest_cells_first(_cells(spark, data_dir, "dropoff"))


def cell_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone of every used pickup and drop-off cell, with its trip count."""
    parts = []
    for side in SIDES:
        centres = steps.saved_centres(spark, _records(spark, data_dir), side)
        parts.append(
            _cells(spark, data_dir, side)
            .withColumn("zone", zones.nearest_zone("cell_lon", "cell_lat", centres))
            .select(F.lit(side).alias("side"), "cell_lon", "cell_lat", "zone", "n_trips")
        )
    return parts[0].unionByName(parts[1])


def _distinct_zones(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    centres = steps.saved_centres(spark, _records(spark, data_dir), side)
    cells = _cells(spark, data_dir, side)
    return (
        cells.select(zones.nearest_zone("cell_lon", "cell_lat", centres).alias("zone"))
        .where(F.col("zone").isNotNull())
        .distinct()
        .orderBy("zone")
    )


def distinct_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone ids that occur among cleaned trips."""
    return _distinct_zones(spark, data_dir, "pickup")


def distinct_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-off zone ids that occur among cleaned trips."""
    return _distinct_zones(spark, data_dir, "dropoff")


def sweep_pickup_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least within-zone sum of squares of the pickup zoning for k = 10..19."""
    return zones.sweep_k(clean_trips(spark, data_dir), "pickup", range(10, 20), restarts=8, seed=steps.SEED)


def sweep_dropoff_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least within-zone sum of squares of the drop-off zoning for k = 10..14."""
    return zones.sweep_k(clean_trips(spark, data_dir), "dropoff", range(10, 15), restarts=8, seed=steps.SEED)


def choose_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-zone cost for k = 4..20 on both sides and the k at each curve's elbow."""
    return zones.choose_zone_count(clean_trips(spark, data_dir), range(4, 21), restarts=8, seed=steps.SEED)


def zone_catalog_refresh(spark: SparkSession, data_dir: str, months: int = 3) -> DataFrame:
    """Refit and rename zones on the latest ``months`` pickup months and compare with the saved catalogue.

    One row per zone of the new catalogue: its side, zone, centre, area and
    postcode; the saved zone of the same side whose centre is nearest (the
    refit centre assigned like a trip), that zone's area, how far the centre
    moved in miles, and whether the area label changed.
    """
    from tripzones.functions.geo import great_circle_miles

    clean = clean_trips(spark, data_dir)
    last = clean.agg(F.max("pickup_datetime").alias("m")).first()["m"]
    if last is None:
        raise ValueError("no cleaned trips with a pickup time")
    month_index = last.year * 12 + (last.month - 1) - (months - 1)
    since = f"{month_index // 12:04d}-{month_index % 12 + 1:02d}-01 00:00:00"
    recent = clean.where(F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
    fitted = {s: zones.fit_zones(recent, s, k=steps.K, restarts=steps.RESTARTS, seed=steps.SEED).zones for s in SIDES}
    fresh = geocode.name_zone_centres(fitted, _places(spark, data_dir)).withColumnsRenamed(
        {"center_lon": "longitude", "center_lat": "latitude"})
    saved_named = name_zone_centres(spark, data_dir)
    parts = []
    for side in SIDES:
        centres = steps.saved_centres(spark, _records(spark, data_dir), side)
        ref = saved_named.where(F.col("side") == side).select(
            F.col("zone").alias("saved_zone"), F.col("area").alias("saved_area"),
            F.col("center_lon").alias("saved_longitude"), F.col("center_lat").alias("saved_latitude"))
        parts.append(
            fresh.where(F.col("side") == side)
            .withColumn("saved_zone", zones.nearest_zone("longitude", "latitude", centres))
            .join(ref, "saved_zone", "full")
            .withColumn("side", F.lit(side))
        )
    out = parts[0].unionByName(parts[1])
    moved = great_circle_miles("latitude", "longitude", "saved_latitude", "saved_longitude")
    return out.select(
        "side", "zone", "longitude", "latitude", "area", "postcode", "saved_zone", "saved_area",
        moved.alias("moved_miles"),
        F.when(F.col("zone").isNotNull() & F.col("saved_zone").isNotNull(), ~F.col("area").eqNullSafe(F.col("saved_area")))
        .alias("renamed"),
    ).orderBy(F.col("side").desc(), F.col("zone").asc_nulls_last(), "saved_zone")


def parse_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area label and postcode of every gazetteer place from its address answer."""
    return geocode.parse_gazetteer(_places(spark, data_dir))


def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named zones, pickups then drop-offs, keeping the first zone per area label."""
    return _written(spark, data_dir, "zone_catalog", lambda: geocode.zone_catalog(name_zone_centres(spark, data_dir)), named=True)


def geocode_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned pickup cell named from the nearest gazetteer place within half a mile."""
    cells = _cells(spark, data_dir, "pickup")
    out = geocode.geocode_points(cells, _places(spark, data_dir), ["cell_lon", "cell_lat"], "cell_lat", "cell_lon",
                                 max_miles=0.5)
    return out.select("cell_lon", "cell_lat", "n_trips", "place_id", "area", "postcode", "distance_miles")


# ---------------------------------------------------------------- reports over clean trips


def rides_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup weekday (Monday 1)."""
    return _written(spark, data_dir, "rides_by_weekday", lambda: reports.rides_by_weekday(clean_trips(spark, data_dir)))


def rides_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup date, in date order."""
    return _written(spark, data_dir, "rides_by_date", lambda: reports.rides_by_date(clean_trips(spark, data_dir)))


def rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pickup hour, busiest first."""
    return _written(spark, data_dir, "rides_by_hour", lambda: reports.rides_by_hour(clean_trips(spark, data_dir)))


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ride duration in minutes per pickup hour, longest first."""
    return _written(spark, data_dir, "duration_by_hour", lambda: reports.duration_by_hour(clean_trips(spark, data_dir)))


def duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ride duration in minutes per pickup weekday, longest first."""
    return _written(spark, data_dir, "duration_by_weekday", lambda: reports.duration_by_weekday(clean_trips(spark, data_dir)))


def rides_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand grid: cleaned trips per pickup weekday and hour."""
    return reports.rides_by_weekday_hour(clean_trips(spark, data_dir))


def rides_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand series: trips and mean duration per pickup date and hour."""
    return reports.rides_by_date_hour(clean_trips(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean miles per hour of cleaned trips per pickup hour."""
    return reports.speed_by_hour(clean_trips(spark, data_dir))


def busiest_pickup_cell_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest pickup cell of each pickup month and its share of the month."""
    return quality.busiest_pickup_cell_by_month(clean_trips(spark, data_dir))


def approx_distinct_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup cells per pickup hour and overall."""
    return approx.approx_distinct_pickup_cells(clean_trips(spark, data_dir))


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup-to-drop-off cell pairs per pickup month."""
    return approx.approx_distinct_routes_by_month(clean_trips(spark, data_dir))


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of duration per pickup hour."""
    return approx.approx_duration_quantiles_by_hour(clean_trips(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of fare, tip, total and cost."""
    return approx.approx_amount_percentiles(clean_trips(spark, data_dir))


def approx_top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup cells, found with bounded memory."""
    return approx.top_cells(_cells(spark, data_dir, "pickup"), n=20)


# ---------------------------------------------------------------- reports over enriched trips


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed route between different named areas, busiest first."""
    return _written(spark, data_dir, "popular_routes", lambda: reports.popular_routes(enrich_trips(spark, data_dir)), named=True)


def top_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest directed routes between different areas."""
    return reports.popular_routes(enrich_trips(spark, data_dir), limit=10)


def route_stats_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration, distance, fare and cost per route and pickup weekday."""
    return _written(spark, data_dir, "route_stats_by_weekday", lambda: reports.route_stats_by_weekday(enrich_trips(spark, data_dir)), named=True)


def route_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration, distance, fare and cost per route and pickup hour."""
    return _written(spark, data_dir, "route_stats_by_hour", lambda: reports.route_stats_by_hour(enrich_trips(spark, data_dir)), named=True)


def zone_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, mean duration and cost per pickup area and hour."""
    return reports.zone_demand_by_hour(enrich_trips(spark, data_dir))


def route_distance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered miles against straight-line miles per route, to see detours."""
    return reports.route_distance_comparison(enrich_trips(spark, data_dir))


def top_routes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest routes between different areas in each pickup hour."""
    return reports.top_routes_per_hour(enrich_trips(spark, data_dir), per_hour=3)


def monthly_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route and pickup month."""
    return reports.monthly_route_counts(enrich_trips(spark, data_dir))


def airport_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from and to the airport area per pickup hour, with mean duration and cost."""
    return reports.airport_trips_by_hour(enrich_trips(spark, data_dir))


def approx_route_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median ride duration per route between different areas."""
    return approx.approx_route_duration_median(enrich_trips(spark, data_dir))


def trips_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with each trip's own great-circle miles on its row."""
    return reports.with_great_circle(enrich_trips(spark, data_dir)).select(
        "pickup_datetime", *COORDINATE_COLUMNS, "pickup_area", "dropoff_area", "duration_min", "cost",
        "great_circle_miles",
    )


def route_fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per metered mile on each route between different areas."""
    return reports.route_fare_per_mile(enrich_trips(spark, data_dir))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (side, zone): name, trips, mean fare, duration and cost."""
    measures = {"avg_fare": "fare_amount", "avg_duration_min": "duration_min", "avg_cost": "cost"}
    ends = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_zone").alias("zone"), F.col(f"{side}_area").alias("area"),
                 F.col(f"{side}_postcode").alias("postcode"), *[F.col(c).cast("double").alias(c) for c in measures.values()])
        for side in SIDES
    ])
    return (
        enrich_trips(spark, data_dir).select(F.inline(ends)).groupBy("side", "zone", "area", "postcode")
        .agg(F.count(F.lit(1)).alias("n_trips"), *[F.avg(c).alias(name) for name, c in measures.items()])
        .orderBy(F.col("side").desc(), "zone")
    )


# ---------------------------------------------------------------- raw CSV ingest


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trip_csv_lines(spark, data_dir)


def ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips parsed from raw CSV lines, written as a table."""
    lines = _lines(spark, data_dir)
    return saved_table(spark, "ingested", (tuple(input_files(lines)),), lambda: csv_lines.parse_trip_lines(lines))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw data lines that break the 18-field layout or hold an unparseable value."""
    lines = _lines(spark, data_dir)
    return saved_table(spark, "rejects", (tuple(input_files(lines)),), lambda: csv_lines.reject_lines(lines))


def clean_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly ingested trips inside both coordinate boxes."""
    return cleaning.clean_trips(ingest_trip_csv(spark, data_dir))


def enrich_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly ingested trips placed in the saved zones and areas, with the columns of enriched trips."""
    centres = {s: steps.saved_centres(spark, _records(spark, data_dir), s) for s in SIDES}
    names = zone_names(steps.saved_name_rows(spark, _records(spark, data_dir), _places(spark, data_dir)))
    return enrich(clean_new_trips(spark, data_dir), centres, names)


def new_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly ingested trips placed in the saved zones and areas, per route and month."""

    def build():
        return (
            reports.route_trips(enrich_new_trips(spark, data_dir))
            .withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
            .groupBy("pickup_month", "pickup_area", "dropoff_area")
            .agg(F.count(F.lit(1)).alias("n_trips"))
        )

    key = (tuple(input_files(_lines(spark, data_dir))), _records_key(spark, data_dir),
           tuple(input_files(_places(spark, data_dir))), steps.K, steps.SEED, steps.RESTARTS)
    return saved_table(spark, "new-trips-by-zone", key, build).orderBy(
        F.col("pickup_month").asc_nulls_first(), F.col("n_trips").desc(),
        F.col("pickup_area").asc_nulls_first(), F.col("dropoff_area").asc_nulls_first())


# ---------------------------------------------------------------- whole run


def trip_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean, zone, name and report; outputs under the shared folder."""
    from tripzones.plans.report_run import run_trip_report
    from tripzones.plans.workspace import artifact_path

    records = _records(spark, data_dir)
    out = artifact_path(spark, "report-run", _records_key(spark, data_dir), data_dir)
    return run_trip_report(spark, records, _places(spark, data_dir), out).orderBy("output")



def monthly_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the newly delivered monthly files and bring the eight reports up to date, with the saved zones and names."""
    from tripzones.plans.report_run import update_trip_reports

    records, places = _records(spark, data_dir), _places(spark, data_dir)
    out = artifact_path(spark, "report-updates", _report_key(spark, data_dir, named=True))
    return update_trip_reports(spark, records, places, _lines(spark, data_dir), f"{out}/state", f"{out}/reports").orderBy("output")
