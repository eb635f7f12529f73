"""Hot spots against a flood fill, and shareable trips against a comparison of all pairs."""

import datetime as dt
import os
import random

import pytest

from compare import diff, expected, rows_of_spark
from rows import trips
from tripzones.operators.hot_spots import hot_spots
from tripzones.operators.sharing import shareable_trips
from tripzones.plans import jobs, planning


def _flood_fill(cells):
    """Hot spots of {(x, y): trips}, by peak: cells and trips."""
    total, above, busy = sum(cells.values()), 0, {}
    for n in sorted(set(cells.values()), reverse=True):
        if 2 * above < total:
            busy |= {c: n for c, m in cells.items() if m == n}
        above += n * sum(m == n for m in cells.values())
    found = {}
    while busy:
        reached, spot = [next(iter(busy))], {}
        while reached:
            x, y = reached.pop()
            if (x, y) in busy:
                spot[x, y] = busy.pop((x, y))
                reached += [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        found[min(spot, key=lambda c: (-spot[c], c))] = (len(spot), sum(spot.values()))
    return found, total


def _check(cells, found):
    want, total = _flood_fill({(round(r.cell_lon * 1000), round(r.cell_lat * 1000)): r.n_trips for r in cells.collect()})
    rows = found.collect()
    assert {(round(r.peak_lon * 1000), round(r.peak_lat * 1000)): (r.n_cells, r.n_trips) for r in rows} == want and len(rows) == len(want)
    assert all(r.share == r.n_trips / total for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hot_spots_of_all_trips(spark, data_root, name):
    data_dir = os.path.join(data_root, name)
    _check(jobs.pickup_cell_counts(spark, data_dir), planning.pickup_hot_spots(spark, data_dir))


def test_hot_spots_of_any_shape(spark):
    spiral = {(x, y): 50 for x in range(40) for y in range(40) if (x % 4 == 0 or y == (39 if x // 4 % 2 else 0))}
    corner = {(100, 100): 60, (101, 101): 60, (103, 101): 70, (-1, -5): 50}
    few = {(x, 200): 1 for x in range(300)}
    rows = [(x / 1000 - 74, y / 1000 + 40, n) for (x, y), n in (spiral | corner | few).items()]
    cells = spark.createDataFrame(rows, "cell_lon float, cell_lat float, n_trips long")
    _check(cells, hot_spots(cells))
    assert hot_spots(cells.where("false")).count() == 0


def _compare_all_pairs(found, clean, folder):
    got, _ = rows_of_spark(found)
    assert diff(got, expected(folder, "shareable_trips", clean_trips=clean)) == ([], [])
    return sum(r[2] for r in got), sum(r[1] for r in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shareable_trips(spark, data_root, tmp_path, name):
    data_dir = os.path.join(data_root, name)
    _compare_all_pairs(planning.shareable_trips(spark, data_dir), jobs.clean_trips(spark, data_dir), tmp_path)


def test_shareable_trips_where_many_start(spark, tmp_path):
    pick = random.Random(3)
    start = dt.datetime(2014, 1, 6, 23, 0)

    def trip(spread):
        return {
            "pickup_datetime": start + dt.timedelta(seconds=pick.randrange(7200)), "pickup_longitude": -73.79 + pick.uniform(0, spread),
            "pickup_latitude": 40.645 + pick.uniform(0, spread), "dropoff_longitude": -73.9 + pick.uniform(0, spread),
            "dropoff_latitude": 40.7 + pick.uniform(0, spread),
        }

    rows = [trip(0.003) for _ in range(200)] + [trip(0.05) for _ in range(1500)]
    clean = trips(spark, *rows, *rows[-40:], {"pickup_datetime": None})
    fitting, all_trips = _compare_all_pairs(shareable_trips(clean), clean, tmp_path)
    assert 200 < fitting < all_trips == 1700


def test_repeated_rows_share_with_no_one(spark):
    assert [tuple(r) for r in shareable_trips(trips(spark, {}, {})).collect()] == [(8, 1, 0, 0.0)]
    assert shareable_trips(trips(spark, {}).where("false")).count() == 0
