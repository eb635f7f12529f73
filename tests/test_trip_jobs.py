"""Jobs over saved trips against plain pandas over the same trips."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from compare import diff, rows_of_spark
from tripzones.plans import jobs, stream_runs
from tripzones.sources.tables import trip_records

ROUTE = ["pickup_area", "dropoff_area"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    t = jobs.enrich_trips(spark, data_dir).toPandas()
    for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount", "duration_min", "cost"):
        t[c] = t[c].astype("float64")
    t["hour"] = t.pickup_datetime.dt.hour
    t["pickup_month"] = t.pickup_datetime.dt.strftime("%Y-%m")
    x1, y1, x2, y2 = (np.radians(t[c].astype("float64")) for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"))
    a = np.sin((y2 - y1) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    t["miles"] = 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a)) * 6373.0 * 0.62137
    return t


def _between_areas(trips):
    return trips[trips.pickup_area.isna() | trips.dropoff_area.isna() | (trips.pickup_area != trips.dropoff_area)]


def _agrees(got, want):
    """Compare a job's rows with a table that has the same columns, null by null."""
    rows, columns = rows_of_spark(got)
    plain = lambda v: None if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) else float(f"{v:.6g}") if isinstance(v, float) else v
    want = [tuple(map(plain, row)) for row in want[columns].astype(object).itertuples(index=False)]
    same_kind = lambda row: tuple(float(v) if isinstance(v, int | float) else v for v in row)
    assert rows and diff(list(map(same_kind, rows)), list(map(same_kind, want))) == ([], [])


def _near_rank(value, values, p, reach):
    """Some rank of `value` among `values` is within reach * n of p * n."""
    values = np.sort(values)
    first, last = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
    return first <= last and first <= (p + reach) * len(values) and last >= (p - reach) * len(values)


def test_distinct_zones(spark, data_dir, enriched):
    for side in ("pickup", "dropoff"):
        got = [r.zone for r in getattr(jobs, f"distinct_{side}_zones")(spark, data_dir).collect()]
        assert got == sorted(enriched[f"{side}_zone"].dropna().unique())


def test_route_and_area_reports(spark, data_dir, enriched):
    routes = _between_areas(enriched).groupby(ROUTE, dropna=False)
    compared = routes.agg(n_trips=("hour", "size"), avg_trip_distance=("trip_distance", "mean"), avg_great_circle_miles=("miles", "mean")).reset_index()
    compared["detour_ratio"] = compared.avg_trip_distance / compared.avg_great_circle_miles.where(compared.avg_great_circle_miles != 0)
    _agrees(jobs.route_distance_comparison(spark, data_dir), compared)
    _agrees(jobs.monthly_route_counts(spark, data_dir), _between_areas(enriched).groupby([*ROUTE, "pickup_month"], dropna=False).size().reset_index(name="n_trips"))
    by_hour = enriched.groupby(["pickup_area", "hour"], dropna=False).agg(
        n_trips=("miles", "size"), avg_duration_min=("duration_min", "mean"), avg_cost=("cost", "mean")).reset_index()
    _agrees(jobs.zone_demand_by_hour(spark, data_dir), by_hour)
    top = [r.n_trips for r in jobs.top_popular_routes(spark, data_dir).collect()]
    assert top == sorted(routes.size(), reverse=True)[:10]


def test_zone_summary(spark, data_dir, enriched):
    sides = [
        enriched.groupby([f"{side}_zone", f"{side}_area", f"{side}_postcode"], dropna=False)
        .agg(n_trips=("hour", "size"), avg_fare=("fare_amount", "mean"), avg_duration_min=("duration_min", "mean"), avg_cost=("cost", "mean"))
        .reset_index().rename(columns=lambda c, side=side: c.removeprefix(f"{side}_")).assign(side=side)
        for side in ("pickup", "dropoff")
    ]
    _agrees(jobs.zone_summary(spark, data_dir), pd.concat(sides))


def test_trips_with_distance(spark, data_dir, enriched):
    _agrees(jobs.trips_with_distance(spark, data_dir).select("pickup_area", "duration_min", "great_circle_miles"), enriched.rename(columns={"miles": "great_circle_miles"}))


def test_approximate_counts(spark, data_dir, enriched):
    cell, pair = ["pickup_cell_lon", "pickup_cell_lat"], ["pickup_cell_lon", "pickup_cell_lat", "dropoff_cell_lon", "dropoff_cell_lat"]
    exact = {hour: len(own.drop_duplicates(cell)) for hour, own in enriched.groupby("hour")} | {None: len(enriched.drop_duplicates(cell))}
    got = {r.hour: r.n_cells for r in jobs.approx_distinct_pickup_cells(spark, data_dir).collect()}
    assert got.keys() == exact.keys() and all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    exact = {month if isinstance(month, str) else None: len(own.drop_duplicates(pair)) for month, own in enriched.groupby("pickup_month", dropna=False)}
    got = {r.pickup_month: r.n_pairs for r in jobs.approx_distinct_routes_by_month(spark, data_dir).collect()}
    assert got.keys() == exact.keys() and all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    busiest = [r.est_trips for r in jobs.approx_top_pickup_cells(spark, data_dir).collect()]
    assert busiest == sorted(enriched.groupby(cell).size(), reverse=True)[:20]


def test_approximate_quantiles(spark, data_dir, enriched):
    # p * n is seldom a whole rank, and few trips have none within 1 % of it, so the next rank counts too.
    for r in jobs.approx_duration_quantiles_by_hour(spark, data_dir).collect():
        own = enriched[enriched.hour.isna() if r.hour is None else enriched.hour == r.hour].duration_min.dropna()
        assert r.n == len(own) and (not r.n or _near_rank(r.p50, own, 0.5, 0.01 + 1 / r.n) and _near_rank(r.p90, own, 0.9, 0.01 + 1 / r.n))
    routes = {tuple(None if isinstance(x, float) else x for x in route): own.duration_min.dropna() for route, own in _between_areas(enriched).groupby(ROUTE, dropna=False)}
    found = jobs.approx_route_duration_median(spark, data_dir).collect()
    assert len(found) == len(routes)
    for r in found:
        own = routes[r.pickup_area, r.dropoff_area]
        assert r.n == len(own) and (not r.n or _near_rank(r.median_duration_min, own, 0.5, 0.01 + 1 / r.n))
    for r in jobs.approx_amount_percentiles(spark, data_dir).collect():
        own = enriched[r.column_name].dropna()
        assert r.n == len(own) and _near_rank(r.value, own.astype("float32").astype("float64"), r.probability, 0.001 + 1 / r.n)
    raw = trip_records(spark, data_dir).toPandas()
    for r in jobs.coordinate_quartiles_approx(spark, data_dir).collect():
        own = raw[r.column_name].dropna().astype("float64")
        assert r.n == len(own) and _near_rank(r.value, own, r.probability, 0.001 + 1 / r.n)


def test_streamed_quarantines_hold_what_the_batch_jobs_reject(spark, data_dir):
    for streamed, batch in ((stream_runs.stream_clean_quarantine, jobs.box_filter_quarantine), (stream_runs.stream_ingest_rejects, jobs.ingest_rejects)):
        want, columns = rows_of_spark(batch(spark, data_dir))
        assert want and diff(rows_of_spark(streamed(spark, data_dir).select(*columns))[0], want) == ([], [])
