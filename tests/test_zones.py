import itertools
import random

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tripzones.operators import zones


def _cells(spark, pts):
    return spark.createDataFrame(pts, "cell_lon float, cell_lat float, n_trips bigint")


def _best_partition_cost(pts, k):
    """Least weighted SSE over all assignments of points to k groups (tiny inputs only)."""
    best = None
    for labels in itertools.product(range(k), repeat=len(pts)):
        if len(set(labels)) != k or labels[0] != 0:
            continue
        cost = 0.0
        for z in range(k):
            g = [p for p, lab in zip(pts, labels) if lab == z]
            w = sum(p[2] for p in g)
            cx = sum(p[0] * p[2] for p in g) / w
            cy = sum(p[1] * p[2] for p in g) / w
            cost += sum(p[2] * ((p[0] - cx) ** 2 + (p[1] - cy) ** 2) for p in g)
        best = cost if best is None else min(best, cost)
    return best


def test_fit_reaches_least_cost_on_small_input(spark):
    rnd = random.Random(3)
    pts = [(float(rnd.randint(0, 40)) / 10, float(rnd.randint(0, 40)) / 10, rnd.randint(1, 9)) for _ in range(8)]
    pts = list({(x, y): (x, y, w) for x, y, w in pts}.values())
    cells = _cells(spark, pts).persist(StorageLevel.MEMORY_AND_DISK)
    centres, _ = zones.fit_centres(cells, k=3, restarts=16)
    got = sum(r.sse for r in zones.zone_table(cells, centres).collect())
    # float cells: compare against brute force over the same float values
    fpts = [(r.cell_lon, r.cell_lat, r.n_trips) for r in cells.collect()]
    assert got == pytest.approx(_best_partition_cost(fpts, 3), rel=1e-9)


def test_fewer_cells_than_k_gives_one_zone_per_cell(spark):
    cells = _cells(spark, [(1.0, 1.0, 3), (0.5, 2.0, 1)])
    centres, cost = zones.fit_centres(cells, k=12)
    assert [c[0] for c in centres] == [0, 1] and centres[0][1] == 0.5 and cost == 0.0


def test_empty_input_is_an_error(spark):
    with pytest.raises(ValueError):
        zones.fit_centres(_cells(spark, []), k=3)


def test_nearest_zone_ties_go_to_lower_zone(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (None, 1.0)], "x double, y double")
    centres = [(0, -1.0, 0.0), (1, 1.0, 0.0), (2, 3.0, 0.0)]
    got = [r.z for r in df.select(zones.nearest_zone("x", "y", centres).alias("z")).collect()]
    assert got == [0, 1, None]


def test_a_point_is_rounded_once_for_all_centres(spark):
    zone = zones.nearest_zone(F.round("x", 3), F.round("y", 3), [(i, float(i), 0.0) for i in range(12)])
    assert str(zone).count("round(") == 2


def test_zones_of_columns_are_plain_arithmetic(spark):
    assert "lambda" not in str(zones.nearest_zone("x", "y", [(0, 0.0, 0.0), (1, 1.0, 0.0)]))


def test_zone_ids_follow_centre_position(spark):
    pts = [(x + dx, y + dy, 1) for x, y in [(5.0, 5.0), (0.0, 0.0), (0.0, 9.0)] for dx in (0, 0.1) for dy in (0, 0.1)]
    fit = zones.fit_zones(
        spark.createDataFrame([(p[0], p[1]) for p in pts], "pickup_longitude float, pickup_latitude float"),
        "pickup", k=3, restarts=8)
    lons = [(c[1], c[2]) for c in fit.centres]
    assert lons == sorted(lons)
    assert fit.zones.agg(F.sum("n_trips")).first()[0] == len(pts)


def test_elbow_picks_where_the_curve_flattens():
    curve = [(10, 5.1), (11, 3.3), (12, 2.0), (13, 1.73), (14, 1.61), (15, 1.54)]
    assert zones.elbow_k(curve) == 12


def test_sweep_cost_matches_fit_cost(spark, sf001):
    from tripzones.plans import jobs

    sweep = {r.k: r.sse for r in jobs.sweep_pickup_k(spark, sf001).collect()}
    fitted = sum(r.sse for r in jobs.fit_pickup_zones(spark, sf001).collect())
    assert sweep[12] == pytest.approx(fitted, rel=1e-9)
    ks = sorted(sweep)
    assert all(sweep[b] <= sweep[a] * 1.01 for a, b in zip(ks, ks[1:]))


def test_cells_map_to_nearest_centre_and_sum_to_zone_counts(spark, sf001):
    from tripzones.plans import jobs

    for side, fit in (("pickup", jobs.fit_pickup_zones), ("dropoff", jobs.fit_dropoff_zones)):
        centres = {r.zone: (r.center_lon, r.center_lat, r.n_trips) for r in fit(spark, sf001).collect()}
        cells = jobs.cell_zone_map(spark, sf001).where(F.col("side") == side).collect()
        per_zone = {}
        for c in cells:
            d = {z: (c.cell_lon - x) ** 2 + (c.cell_lat - y) ** 2 for z, (x, y, _) in centres.items()}
            best = min(d.values())
            assert c.zone == min(z for z, v in d.items() if v == best)
            per_zone[c.zone] = per_zone.get(c.zone, 0) + c.n_trips
        assert per_zone == {z: n for z, (_, _, n) in centres.items()}


def test_enrichment_keeps_every_cleaned_trip(spark, sf001):
    from tripzones.plans import jobs

    n = jobs.count_clean_trips(spark, sf001).first().n_trips
    enriched = jobs.enrich_trips(spark, sf001)
    assert enriched.count() == n
    assert enriched.where(F.col("pickup_zone").isNull() | F.col("dropoff_zone").isNull()).count() == 0
    routes = jobs.popular_routes(spark, sf001).agg(F.sum("n_trips")).first()[0]
    same = enriched.where(F.col("pickup_area") == F.col("dropoff_area")).count()
    assert routes + same == n


def test_fit_keeps_no_cell_whose_move_would_pay(spark):
    rnd = random.Random(8)
    spots = [(rnd.uniform(0, 4), rnd.uniform(0, 4)) for _ in range(9)]
    pts = {(round(rnd.gauss(x, 0.3), 2), round(rnd.gauss(y, 0.3), 2)): rnd.randint(1, 40) for x, y in spots for _ in range(60)}
    cells = _cells(spark, [(x, y, n) for (x, y), n in pts.items()]).repartition(5).persist(StorageLevel.MEMORY_AND_DISK)
    # A sample far smaller than the table must only change where the searches start.
    best = zones.search_centres(cells, [6], sample_cells=60)[6]
    assert best[0] == pytest.approx(zones.search_centres(cells, [6])[6][0], rel=1e-9)
    rows = [(r.cell_lon, r.cell_lat, r.n_trips) for r in cells.collect()]
    zone = [min(range(6), key=lambda z: (x - best[1][z][0]) ** 2 + (y - best[1][z][1]) ** 2) for x, y, _ in rows]
    weight = [sum(n for (_, _, n), z in zip(rows, zone) if z == a) for a in range(6)]
    for (x, y, n), a in zip(rows, zone):
        far = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in best[1]]
        leave = n * weight[a] / (weight[a] - n) * far[a] if weight[a] > n else 0
        assert all(n * weight[b] / (weight[b] + n) * far[b] > leave - 2e-9 * best[0] for b in range(6) if b != a)


def test_search_needs_few_rounds_where_zones_have_no_clear_border(spark, monkeypatch):
    rnd = random.Random(5)
    pts = {(round(rnd.uniform(0, 4), 2), round(rnd.uniform(0, 4), 2)): rnd.randint(1, 9) for _ in range(20_000)}
    cells = _cells(spark, [(x, y, n) for (x, y), n in pts.items()]).repartition(4).persist(StorageLevel.MEMORY_AND_DISK)
    rounds, measure = [], zones._measure
    monkeypatch.setattr(zones, "_measure", lambda *args: rounds.append(1) or measure(*args))
    zones.search_centres(cells, [7], restarts=4)
    assert len(rounds) <= 30


def test_point_features_and_union_and_attach(spark):
    from tripzones.operators import cleaning, enrich, geocode
    from rows import trips

    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "x double, y double")
    v = zones.point_features(df, "x", "y").collect()
    assert len(v) == 1 and list(v[0].features) == [1.0, 2.0]
    p = spark.createDataFrame([(0, 1.0)], "zone int, v double")
    u = geocode.union_zones(p, p).orderBy("side_rank", "zone").collect()
    assert [(r.side, r.side_rank) for r in u] == [("pickup", 0), ("dropoff", 1)]
    t = trips(spark, {}, {}).withColumn("trip_id", F.monotonically_increasing_id())
    t = t.cache()  # one numbering, assigned before the frames fork
    kept = cleaning.analysis_columns(t, ["trip_id", "fare_amount"], {"fare_amount": "fare"})
    assert kept.columns == ["trip_id", "fare"]
    derived = kept.select("trip_id", (F.col("fare") * 2).alias("double_fare"))
    assert enrich.attach_by_key(kept, derived, "trip_id").count() == 2
    t.unpersist()


def test_choose_zone_count_picks_one_k_per_side(spark, tiny):
    from tripzones.plans import jobs

    rows = jobs.choose_zone_count(spark, tiny).collect()
    for side in ("pickup", "dropoff"):
        curve = sorted((r.k, r.sse, r.chosen) for r in rows if r.side == side)
        assert [k for k, _, _ in curve] == list(range(4, 21))
        assert sum(c for _, _, c in curve) == 1
        assert all(b[1] <= a[1] * 1.01 for a, b in zip(curve, curve[1:]))


def test_zone_catalog_refresh_matches_new_zones_to_saved_ones(spark, tiny):
    from tripzones.plans import jobs

    saved = {(r.side, r.zone) for r in jobs.name_zone_centres(spark, tiny).collect()}
    rows = jobs.zone_catalog_refresh(spark, tiny).collect()
    fresh = [(r.side, r.zone) for r in rows if r.zone is not None]
    assert sorted(fresh) == sorted((side, zone) for side in ("pickup", "dropoff") for zone in range(12))
    assert {(r.side, r.saved_zone) for r in rows} == saved
    for r in rows:
        if r.zone is None:
            assert r.moved_miles is None and r.renamed is None
        else:
            assert r.moved_miles >= 0
            assert r.renamed == (r.area != r.saved_area)
