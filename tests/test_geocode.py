import math
import random

from pyspark.sql import functions as F

from tripzones.operators import geocode


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(1.0, max(0.0, a))
    return 6373.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) * 0.62137


def test_nearest_places_match_brute_force(spark):
    rnd = random.Random(11)
    places = [(i, -74.0 + rnd.random() * 0.3, 40.6 + rnd.random() * 0.3) for i in range(60)]
    places.append((1000, places[0][1], places[0][2]))  # same position as place 0: tie to the smaller id
    pts = [(j, 40.6 + rnd.random() * 0.3, -74.0 + rnd.random() * 0.3) for j in range(200)]
    pdf = spark.createDataFrame(places, "place_id bigint, lon double, lat double")
    qdf = spark.createDataFrame(pts, "k int, lat double, lon double")
    for radius in (0.5, 3.0):
        got = {r.k: (r.place_id, r.distance_miles) for r in
               geocode.nearest_places(qdf, pdf, ["k"], "lat", "lon", radius).collect()}
        for k, lat, lon in pts:
            d, pid = min((_hav(lat, lon, plat, plon), pid) for pid, plon, plat in places)
            if d <= radius:
                assert got[k][0] == pid and abs(got[k][1] - d) < 1e-9
            else:
                assert k not in got


def test_nearest_anywhere_reaches_far_places(spark):
    pdf = spark.createDataFrame([(1, 10.0, 50.0), (2, -74.0, 40.7)], "place_id bigint, lon double, lat double")
    qdf = spark.createDataFrame([(0, 49.0, 11.0), (1, 40.71, -74.0), (2, -30.0, 150.0)], "k int, lat double, lon double")
    got = {r.k: r.place_id for r in geocode.nearest_place_anywhere(qdf, pdf, ["k"], "lat", "lon").collect()}
    assert got == {0: 1, 1: 2, 2: 1 if _hav(-30, 150, 50, 10) < _hav(-30, 150, 40.7, -74) else 2}


def test_nearest_anywhere_matches_brute_force_around_the_globe(spark):
    rnd = random.Random(5)
    spot = lambda: (rnd.choice([rnd.uniform(-180, 180), rnd.choice([-180, 180]) * rnd.uniform(0.99, 1)]), rnd.choice([rnd.uniform(-90, 90), rnd.choice([-90, 90]) * rnd.uniform(0.97, 1)]))
    for n in (1, 3, 40, 400):
        places = [(i, *spot()) for i in range(n)]
        points = [(k, *spot()) for k in range(600)] + [(600, 180.0, 0.0), (601, -180.0, 90.0), (602, None, 1.0)]
        found = geocode.nearest_place_anywhere(
            spark.createDataFrame(points, "k int, lon double, lat double"), spark.createDataFrame(places, "place_id bigint, lon double, lat double"), ["k"], "lat", "lon")
        got = {r.k: r.distance_miles for r in found.collect()}
        assert len(got) == len(points) - 1
        for k, lon, lat in points[:-1]:
            assert abs(got[k] - min(_hav(lat, lon, y, x) for _, x, y in places)) < 1e-6


def test_nearest_places_across_longitude_180(spark):
    places = spark.createDataFrame([(1, 179.99, 10.0), (2, -179.95, 10.0)], "place_id bigint, lon double, lat double")
    points = spark.createDataFrame([(1, -179.995, 10.0), (2, 179.0, 10.0)], "k int, lon double, lat double")
    found = geocode.nearest_places(points, places, ["k"], "lat", "lon", 2.0).collect()
    assert [(r.k, r.place_id) for r in found] == [(1, 1)]


def test_zone_names_by_trips(spark):
    answer = lambda area: '{"address":{"road":"%s"}}' % area if area else '{"error":"none"}'
    places = spark.createDataFrame([(1, 0.0, 0.0, answer("A")), (2, 1.0, 0.0, answer("B")), (3, 2.0, 0.0, answer(None))], "place_id bigint, lon double, lat double, payload string")
    cells = spark.createDataFrame(
        [("pickup", 0, 0.1, 0.0, 5), ("pickup", 0, 0.9, 0.0, 5), ("pickup", 0, 2.1, 0.0, 9), ("pickup", 1, 2.2, 0.0, 4), ("dropoff", 0, 1.1, 0.0, 7)],
        "side string, zone int, cell_lon float, cell_lat float, n_trips bigint")
    named = spark.createDataFrame([("pickup", 0, "B"), ("pickup", 1, None), ("dropoff", 0, "A")], "side string, zone int, area string")
    got = geocode.zone_names_by_trips(cells, places, named).collect()
    assert sorted(map(tuple, got)) == [("dropoff", 0, "A", 7, 0, "B", 7), ("pickup", 0, "B", 19, 5, "A", 5), ("pickup", 1, None, 4, 0, None, 0)]


def test_parse_gazetteer_table(spark, sf001):
    from tripzones.sources import tables

    places = tables.gazetteer(spark, sf001)
    out = geocode.parse_gazetteer(places)
    assert out.count() == places.count()
    assert out.where(~F.col("readable") & (F.col("area").isNotNull() | F.col("postcode").isNotNull())).count() == 0


def test_centres_round_half_to_even_before_the_search(spark):
    zones = spark.createDataFrame([(0, -73.9, 40.8125, 1, 0.0)],
                                  "zone int, center_lon double, center_lat double, n_trips bigint, sse double")
    # Made-up places: A sits on the rounded centre, B is nearer the unrounded one.
    places = spark.createDataFrame(
        [(1, -73.9, 40.812, '{"address":{"road":"A"}}'), (2, -73.9, 40.8129, '{"address":{"road":"B"}}')],
        "place_id bigint, lon double, lat double, payload string")
    got = geocode.name_zone_centres({"pickup": zones}, places).collect()
    assert [(r.place_id, r.area, r.center_lat) for r in got] == [(1, "A", 40.8125)]
