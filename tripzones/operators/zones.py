"""Zone discovery: weighted k-means over 0.001-degree cells.

Trips repeat cells heavily (one airport stand alone can hold a tenth of all
pickups), so fitting works on the distinct cells weighted by their trip count.
The objective -- the sum over trips of squared distance from cell to centre --
is unchanged, while the fitted table shrinks from trips to cells.

A single k-means run stops in a local optimum that depends on its seeding,
and on these layouts it often does (two centres in one district, one centre
spanning two).  :func:`fit_centres` therefore runs many searches side by side
and keeps the cheapest.  Each round is one distributed aggregation over all
cells that serves every search and returns a row per search and zone.

Zone ids are made repeatable: a k-means run numbers clusters by its seeding,
so centres are renumbered by (longitude, latitude).
Assignment of trips to zones is a native expression over the k centres (at
most k literals), never a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.functions.geo import snap_to_grid

ZONE_SCHEMA = "zone int, center_lon double, center_lat double, n_trips bigint, sse double"
DEFAULT_K = 12
DEFAULT_SEED = 1
#: A search at rest goes on if it costs at most this many times the cheapest one at rest.
_PROMISING = 1.001
#: Moves of single cells that save a smaller share of the cost aren't worth a round.
_LEAST_GAIN = 1e-9
#: Cells near a border that a round looks at for each search, and steps that it takes with them at most.
_NEAR_CELLS, _NEAR_STEPS = 4000, 1000


def cell_counts(trips: DataFrame, side: str, digits: int = 3) -> DataFrame:
    """Trips per grid cell of one side: (cell_lon, cell_lat, n_trips), floats kept.

    A ``groupBy`` with map-side partial counts: the hot stand collapses to one
    row per task before the shuffle, so the skew never reaches a reducer.
    """
    return (
        trips.select(
            snap_to_grid(f"{side}_longitude", digits).alias("cell_lon"),
            snap_to_grid(f"{side}_latitude", digits).alias("cell_lat"),
        )
        .groupBy("cell_lon", "cell_lat")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def busiest_cells_first(cells: DataFrame) -> DataFrame:
    """Cells ordered by trips descending, then longitude and latitude."""
    return cells.orderBy(F.col("n_trips").desc(), "cell_lon", "cell_lat")


def nearest_zone(lon, lat, centres: list[tuple[int, float, float]]) -> Column:
    """Id of the nearest centre by squared Euclidean distance in degrees.

    Of equal distances the lower zone counts.  Null when a coordinate is null.
    Columns given by name are compared in plain arithmetic, which Spark compiles;
    that is several times faster.  Any other expression is bound once by a lambda,
    or the rounding of a coordinate to its cell would be repeated for every distance.
    """
    ordered = sorted(centres)

    def nearest(x: Column, y: Column) -> Column:
        far = F.array(*[(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in ((F.lit(float(cx)), F.lit(float(cy))) for _, cx, cy in ordered)])
        place = F.array_position(far, F.array_min(far)).cast("int")
        return F.get(F.array(*[F.lit(int(zone)) for zone, _, _ in ordered]), place - 1)

    x, y = ((F.col(c) if isinstance(c, str) else c).cast("double") for c in (lon, lat))
    if isinstance(lon, str) and isinstance(lat, str):
        return nearest(x, y)
    return F.transform(F.array(F.struct(x.alias("x"), y.alias("y"))), lambda point: nearest(point["x"], point["y"]))[0]


@dataclass
class ZoneFit:
    """Centres ordered by (longitude, latitude); ``zones`` is the zone table."""

    centres: list[tuple[int, float, float]]
    zones: DataFrame
    cost: float


def _renumber(points) -> list[tuple[int, float, float]]:
    ordered = sorted((float(cx), float(cy)) for cx, cy in points)
    return [(i, cx, cy) for i, (cx, cy) in enumerate(ordered)]


def zone_table(cells: DataFrame, centres: list[tuple[int, float, float]]) -> DataFrame:
    """(zone, center_lon, center_lat, n_trips, sse) for the cells' assignment.

    One aggregation: centres are the weighted mean cell of each zone and
    ``sse`` the zone's share of the summed squared distance from trip cell to
    the given centre -- the same point once the centres are converged means.
    """
    ordered = sorted(centres)
    zone = nearest_zone("cell_lon", "cell_lat", ordered)
    pos = F.array_position(F.array(*[F.lit(z) for z, _, _ in ordered]), zone).cast("int")
    cx = F.element_at(F.array(*[F.lit(float(c)) for _, c, _ in ordered]), pos)
    cy = F.element_at(F.array(*[F.lit(float(c)) for _, _, c in ordered]), pos)
    w = F.col("n_trips").cast("double")
    x = F.col("cell_lon").cast("double")
    y = F.col("cell_lat").cast("double")
    return (
        cells.select(zone.alias("zone"), x.alias("x"), y.alias("y"), w.alias("w"), cx.alias("cx"), cy.alias("cy"))
        .groupBy("zone")
        .agg(
            (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("center_lon"),
            (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("center_lat"),
            F.sum("w").cast("bigint").alias("n_trips"),
            F.sum(F.col("w") * ((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)).alias("sse"),
        )
        .select(F.col("zone").cast("int"), "center_lon", "center_lat", "n_trips", "sse")
        .orderBy("zone")
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2


def _sampled_cells(cells: DataFrame, seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` cells, and the weight that each stands for.

    A cell counts by its trips and by their squared distance from the overall
    mean, as few far trips can need a zone of their own.  That over a random
    number is its priority; the highest are kept, and a cell that was unlikely
    to be kept stands for others too.  The random number is a hash of the
    cell, so partitioning doesn't change the sample.
    """
    x, y, w = (F.col(c).cast("double") for c in ("cell_lon", "cell_lat", "n_trips"))
    mean_x, mean_y, square = cells.agg(
        F.sum(w * x) / F.sum(w), F.sum(w * y) / F.sum(w), F.sum(w * (x * x + y * y)) / F.sum(w)).first()
    spread = max(square - mean_x**2 - mean_y**2, 1e-12)
    chance = (F.pmod(F.xxhash64("cell_lon", "cell_lat", F.lit(seed)), F.lit(1 << 40)) + 1) / float(1 << 40)
    share = w * (1 + ((x - mean_x) ** 2 + (y - mean_y) ** 2) / spread)
    rows = (
        cells.select(x.alias("x"), y.alias("y"), w.alias("w"), share.alias("share"), (share / chance).alias("priority"))
        .orderBy(F.desc("priority"), "x", "y").limit(size + 1).collect()
    )
    table = np.array(rows)
    least = table[size, 4] if len(table) > size else 0.0
    table = table[:size]
    return table[:, :2], table[:, 2] * np.maximum(1, least / table[:, 3])


def _spread_centres(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Starting centres from sampled cells: greedy k-means++, swaps, then a few mean steps.

    A swap puts a far cell in place of the centre that is missed least, if
    that lowers the cost.  It undoes the usual trap of two centres sharing
    one cluster while another centre spans two.
    """
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    nearest = _squared_distances(points, centres)[:, 0]
    while len(centres) < k and (nearest > 0).any():
        pull = weights * nearest
        drawn = rng.choice(len(points), 2 + int(np.log(k)), p=pull / pull.sum())
        left = np.minimum(nearest[:, None], _squared_distances(points, points[drawn]))
        best = int((weights @ left).argmin())
        centres, nearest = np.vstack([centres, points[drawn[best]]]), left[:, best]
    far = _squared_distances(points, centres)
    for _ in range(20 * k if 1 < len(centres) and nearest.any() else 0):
        zone, (first, second) = far.argmin(axis=1), np.partition(far, 1, axis=1)[:, :2].T
        pull = weights * first
        cell = points[np.searchsorted(np.cumsum(pull), rng.random() * pull.sum())]
        new = _squared_distances(points, cell[None])[:, 0]
        kept = np.minimum(first, new)
        missed = np.bincount(zone, weights * (np.minimum(second, new) - kept), len(centres))
        if weights @ kept + missed.min() < pull.sum():
            centres[missed.argmin()], far[:, missed.argmin()] = cell, new
    for _ in range(20):
        zone = _squared_distances(points, centres).argmin(axis=1)
        total = np.bincount(zone, weights, len(centres))
        sums = np.column_stack([np.bincount(zone, weights * points[:, i], len(centres)) for i in (0, 1)])
        centres = sums[total > 0] / total[total > 0, None]
    return centres


@dataclass
class _Search:
    """One restart: its centres, and what the last rounds said about them."""

    centres: np.ndarray
    weights: np.ndarray | None = None  # of the zones, once their centres have settled
    cost: float = np.inf
    settled_cost: float = np.inf


def _best_moves(points: np.ndarray, w: np.ndarray, far: np.ndarray, zone: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each zone's best move of a single cell: change of cost, cell (x, y), its weight, and the zone it goes to.

    A cell of weight v that moves from zone a to b changes the cost by
    v*Wb/(Wb+v)*|x-cb|^2 - v*Wa/(Wa-v)*|x-ca|^2, which takes into account
    that both centres follow.
    """
    rows = np.arange(len(w))
    rest = weights[zone] - w
    leave = np.where(rest > 0, w * weights[zone] * far[rows, zone] / np.where(rest > 0, rest, 1), 0)
    join = w[:, None] * weights / (weights + w[:, None]) * far
    join[rows, zone] = np.inf
    target = join.argmin(axis=1)
    change = join[rows, target] - leave
    best = np.tile([np.inf, 0, 0, 0, 0], (len(weights), 1))
    for i in np.flatnonzero(change < 0):
        if change[i] <= best[zone[i], 0]:
            best[zone[i]] = min(tuple(best[zone[i]]), (change[i], *points[i], w[i], target[i]))
    return best


def _after_moves(centres: np.ndarray, weights: np.ndarray, moves: np.ndarray, least: float) -> np.ndarray | None:
    """Centres after the best moves between separate pairs of zones, or None if no move gains ``least``."""
    centres, used = centres.copy(), set()
    for a in np.argsort(moves[:, 0], kind="stable"):
        change, x, y, v, target = moves[a]
        b = int(target)
        if change < -least and not used & {a, b}:
            cell = np.array([x, y])
            centres[a] -= v * (cell - centres[a]) / (weights[a] - v)
            centres[b] += v * (cell - centres[b]) / (weights[b] + v)
            used |= {a, b}
    return centres if used else None


def _near_steps(centres: np.ndarray, sums: np.ndarray, near: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray | None]:
    """Centres after all the steps that the cells near a border decide, and the zones' weights if they rest there.

    ``near`` holds those cells (x, y, weight).  The others keep their zones while no centre is further than half of
    ``reach`` from where it was, so until then every step is the one that a pass over all cells would take.
    """
    points, w = near[:, :2], near[:, 2]

    def by_zone(zone: np.ndarray) -> np.ndarray:
        values = (w, *(w[:, None] * (points - centres[zone])).T)
        return np.column_stack([np.bincount(zone, value, len(centres)) for value in values])

    far = _squared_distances(points, centres)
    others, now, cost = sums[:, :3] - by_zone(far.argmin(axis=1)), centres, sums[:, 3].sum()
    for _ in range(_NEAR_STEPS):
        zone = far.argmin(axis=1)
        total = others + by_zone(zone)
        if (total[:, 0] < 0.5).any():
            return now, None
        means = centres + total[:, 1:] / total[:, :1]
        rests, now = np.abs(means - now).max() <= 1e-12, means
        far = _squared_distances(points, now)
        if rests:
            moved = _after_moves(now, total[:, 0], _best_moves(points, w, far, zone, total[:, 0]), _LEAST_GAIN * cost)
            if moved is None:
                return now, total[:, 0]
            now, far = moved, _squared_distances(points, moved)
        if 2 * np.sqrt(((now - centres) ** 2).sum(axis=1).max()) >= reach:
            break
    return now, None


def _measure(cells: DataFrame, searches: dict[tuple[int, int], _Search], near_cells: int) -> dict[tuple[int, int], tuple[np.ndarray, _Search]]:
    """One pass over the cells for all searches: a row of sums for each zone, and where the search goes next.

    Columns: weight, offset of the mean from the centre times weight (x, y),
    squared distance, then the zone's best single-cell move (see `_best_moves`).
    Tasks add up their own cells and pass on, for each search, these sums and the
    ``near_cells`` cells that are nearest to a border between zones.
    """
    keys = list(searches)
    held = [(searches[key].centres, searches[key].weights) for key in keys]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(centres), 4)) for centres, _ in held]
        moves = [np.tile([np.inf, 0, 0, 0, 0], (len(centres), 1)) for centres, _ in held]
        nears = [np.zeros((0, 4)) for _ in held]
        reaches = [np.inf for _ in held]
        for batch in batches:
            x, y, w = (column.to_numpy() for column in batch.columns)
            points, rows = np.column_stack([x, y]), np.arange(len(x))
            for i, (centres, weights) in enumerate(held):
                far = _squared_distances(points, centres)
                zone = far.argmin(axis=1)
                own = far[rows, zone]
                for column, value in enumerate((w, w * (x - centres[zone, 0]), w * (y - centres[zone, 1]), w * own)):
                    sums[i][:, column] += np.bincount(zone, value, len(centres))
                if weights is not None:
                    found = _best_moves(points, w, far, zone, weights)
                    moves[i] = np.array([min(pair) for pair in zip(map(tuple, moves[i]), map(tuple, found), strict=True)])
                far[rows, zone] = np.inf
                slack = np.sqrt(far.min(axis=1)) - np.sqrt(own)
                close = slack < reaches[i]
                near = np.vstack([nears[i], np.column_stack([x[close], y[close], w[close], slack[close]])])
                if len(near) > near_cells:
                    near = near[np.argpartition(near[:, 3], near_cells)]
                    reaches[i] = near[near_cells, 3]
                nears[i] = near[:near_cells]
        yield pa.record_batch({
            "search": np.arange(len(held)), "reach": np.array(reaches, float),
            "sums": pa.array([x.tobytes() for x in sums], pa.binary()), "moves": pa.array([x.tobytes() for x in moves], pa.binary()),
            "near": pa.array([x[:, :3].tobytes() for x in nears], pa.binary()),
        })

    def go_on(parts: pd.DataFrame) -> pd.DataFrame:
        search = int(parts["search"].iloc[0])
        centres = held[search][0]
        sums = sum(np.frombuffer(x).reshape(-1, 4) for x in parts["sums"])
        moves = np.array([min(rows) for rows in zip(*(map(tuple, np.frombuffer(x).reshape(-1, 5)) for x in parts["moves"]), strict=True)])
        full = sums[:, 0] > 0
        if full.all():
            near = np.vstack([np.frombuffer(x).reshape(-1, 3) for x in parts["near"]])
            after, weights = _near_steps(centres, sums, near, parts["reach"].min())
        else:
            after, weights = centres[full] + sums[full, 1:3] / sums[full, :1], None
        return pd.DataFrame({
            "search": [search], "found": [np.hstack([sums, moves]).tobytes()], "after": [after.tobytes()],
            "weights": [None if weights is None else weights.tobytes()],
        })

    points = cells.select(*[F.col(c).cast("double") for c in ("cell_lon", "cell_lat", "n_trips")])
    rows = (
        points.mapInArrow(add_up, "search long, reach double, sums binary, moves binary, near binary")
        .repartition(min(len(keys), 32), "search").groupBy("search")
        .applyInPandas(go_on, "search long, found binary, after binary, weights binary").collect()
    )
    return {
        keys[search]: (
            np.frombuffer(found).reshape(-1, 9),
            _Search(np.frombuffer(after).reshape(-1, 2), None if weights is None else np.frombuffer(weights)),
        )
        for search, found, after, weights in sorted(rows)
    }


def _settle(cells: DataFrame, searches: dict[tuple[int, int], _Search]) -> dict[tuple[int, int], _Search]:
    """Improve all searches, keyed by (k, number), until nothing lowers their cost.

    Each round is one aggregation over the cells.  Centres go to their zones'
    means; once they rest there, single cells change zones where that lowers
    the cost.  A round takes all the steps that the cells near a border decide,
    so the number of rounds hardly grows with the number of cells.
    Every step lowers the cost, so the rounds end by themselves.
    Of searches of the same k that rest at the same place, one goes on, and
    those that rest above the cheapest stop: moves of single cells gain little.
    """
    near_cells = max(1, _NEAR_CELLS // cells.rdd.getNumPartitions())
    active, done, seen, least = dict(searches), {}, set(), {}
    while active:
        for key, (found, after) in _measure(cells, active, near_cells).items():
            now = active.pop(key)
            weights, cost = found[:, 0], float(found[:, 3].sum())
            full = weights > 0
            if not full.all() or (np.abs(found[:, 1:3] / weights[:, None]).max() > 1e-12 and cost < now.cost):
                active[key] = _Search(after.centres, after.weights, cost, now.settled_cost)
                continue
            if cost >= now.settled_cost:  # the last move gained nothing but rounding
                done[key] = _Search(now.centres, weights, cost)
                continue
            if now.weights is None or (now.weights != weights).any():
                active[key] = _Search(now.centres, weights, cost, now.settled_cost)
                continue
            place = (key[0], *np.round(now.centres[np.lexsort(now.centres.T)], 9).ravel())
            if place in seen or cost > _PROMISING * least.get(key[0], np.inf):
                continue
            seen.add(place)
            least[key[0]] = min(cost, least.get(key[0], np.inf))
            moved = _after_moves(now.centres, weights, found[:, 4:], _LEAST_GAIN * cost)
            if moved is None:
                done[key] = _Search(now.centres, weights, cost)
            else:
                active[key] = _Search(moved, settled_cost=cost)
    return done


def search_centres(cells: DataFrame, ks, restarts: int = 16, seed: int = DEFAULT_SEED,
                   sample_cells: int = 2_000) -> dict[int, tuple[float, list]]:
    """Cheapest centres found for each k: {k: (cost, [(lon, lat), ...])}.

    Every k has ``restarts`` searches.  Only where they start comes from a
    sample (of ``sample_cells`` cells); from there on each round covers all
    cells, and the driver holds no more than the searches' centres.
    """
    points, weights = _sampled_cells(cells, seed, sample_cells)
    starts = {
        (k, i): _Search(_spread_centres(points, weights, k, np.random.default_rng([seed, i, k])))
        for k in sorted({int(k) for k in ks}) for i in range(restarts)
    }
    best: dict[int, tuple[float, list]] = {}
    for (k, _), found in _settle(cells, starts).items():
        candidate = (found.cost, sorted(map(tuple, found.centres.tolist())))
        best[k] = min(best.get(k, candidate), candidate)
    return best


def fit_centres(cells: DataFrame, k: int = DEFAULT_K, restarts: int = 16,
                seed: int = DEFAULT_SEED) -> tuple[list[tuple[int, float, float]], float]:
    """Least-cost k-means centres of weighted cells, renumbered by position.

    ``cells`` is (cell_lon, cell_lat, n_trips) with non-null cells; the caller
    persists it, since every round rescans it.  With at most k distinct cells
    every cell is its own zone.  Empty input is an error.
    """
    few = cells.select("cell_lon", "cell_lat").limit(k + 1).collect()
    if not few:
        raise ValueError("cannot fit zones: no trips with cells")
    if len(few) <= k:
        return _renumber(few), 0.0
    cost, centres = search_centres(cells, [k], restarts, seed)[k]
    return _renumber(centres), cost


def side_cell_counts(trips: DataFrame, digits: int = 3) -> DataFrame:
    """(side, cell_lon, cell_lat, n_trips) of both sides from one scan of the trips."""
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"),
                 snap_to_grid(f"{side}_longitude", digits).alias("cell_lon"),
                 snap_to_grid(f"{side}_latitude", digits).alias("cell_lat"))
        for side in ("pickup", "dropoff")
    ])
    return (
        trips.select(F.inline(sides))
        .groupBy("side", "cell_lon", "cell_lat")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def fit_zones_on_cells(cells: DataFrame, k: int = DEFAULT_K, restarts: int = 16,
                       seed: int = DEFAULT_SEED) -> ZoneFit:
    """Fit zones from (cell_lon, cell_lat, n_trips) of one side."""
    usable = cells.select("cell_lon", "cell_lat", "n_trips").where(
        F.col("cell_lon").isNotNull() & F.col("cell_lat").isNotNull()
        & ~F.isnan("cell_lon") & ~F.isnan("cell_lat")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres, _ = fit_centres(usable, k=k, restarts=restarts, seed=seed)
        rows = zone_table(usable, centres).collect()
    finally:
        usable.unpersist()
    spark = cells.sparkSession
    rows = sorted(rows, key=lambda r: r["zone"])
    table = spark.createDataFrame([tuple(r) for r in rows], ZONE_SCHEMA)
    return ZoneFit(centres=[(r["zone"], r["center_lon"], r["center_lat"]) for r in rows], zones=table,
                   cost=float(sum(r["sse"] for r in rows)))


def fit_zones(trips: DataFrame, side: str, k: int = DEFAULT_K, restarts: int = 16,
              seed: int = DEFAULT_SEED, digits: int = 3) -> ZoneFit:
    """Fit zones of one side from cleaned trips (trips with a cell)."""
    return fit_zones_on_cells(cell_counts(trips, side, digits), k=k, restarts=restarts, seed=seed)


def centres_of(zones: DataFrame) -> list[tuple[int, float, float]]:
    """The (zone, lon, lat) list of a saved zone table (at most k rows)."""
    return sorted((r["zone"], r["center_lon"], r["center_lat"]) for r in zones.select("zone", "center_lon", "center_lat").collect())


def assign_zones(df: DataFrame, centres, lon: str, lat: str, out: str) -> DataFrame:
    """Adds column ``out``: the nearest centre's zone id."""
    return df.withColumn(out, nearest_zone(lon, lat, centres))


def sweep_k(trips: DataFrame, side: str, ks, restarts: int = 8, seed: int = DEFAULT_SEED,
            digits: int = 3) -> DataFrame:
    """Least within-zone sum of squares for each k (at most k centres).

    One search covers every k.
    """
    spark = trips.sparkSession
    cells = cell_counts(trips, side, digits).where(
        F.col("cell_lon").isNotNull() & F.col("cell_lat").isNotNull()
    ).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        n_cells = cells.count()
        if n_cells == 0:
            raise ValueError("cannot fit zones: no trips with cells")
        big = [k for k in ks if k < n_cells]
        best = search_centres(cells, big, restarts, seed) if big else {}
        prev = None
        for k in sorted(ks):
            if k >= n_cells:
                n_zones, sse = n_cells, 0.0
            else:
                n_zones, sse = len(best[k][1]), float(best[k][0])
            # A solution with fewer centres is also one with at most k centres.
            if prev is not None and prev[1] < sse:
                n_zones, sse = prev
            prev = (n_zones, sse)
            rows.append((int(k), int(n_zones), sse))
    finally:
        cells.unpersist()
    return spark.createDataFrame(rows, "k int, n_zones int, sse double")


def elbow_k(curve: list[tuple[int, float]]) -> int:
    """The k after which a cost curve flattens most sharply.

    For each inner point, the drop in cost reaching k divided by the drop
    from k to k + 1; the k with the largest ratio wins (ties to smaller k).
    """
    pts = sorted(curve)
    if len(pts) < 3:
        return pts[0][0]
    best = None
    for (_, c_prev), (k, c), (_, c_next) in zip(pts, pts[1:], pts[2:]):
        before, after = c_prev - c, c - c_next
        ratio = before / after if after > 0 else (float("inf") if before > 0 else 0.0)
        if best is None or ratio > best[0]:
            best = (ratio, k)
    return best[1]


def choose_zone_count(trips: DataFrame, ks=range(4, 21), restarts: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cost curve of both sides and the k each side's elbow picks.

    (side, k, n_zones, sse, chosen): one restart search per side covers every k.
    """
    spark = trips.sparkSession
    rows = []
    for side in ("pickup", "dropoff"):
        curve = sweep_k(trips, side, ks, restarts=restarts, seed=seed).collect()
        pick = elbow_k([(r["k"], r["sse"]) for r in curve])
        rows += [(side, r["k"], r["n_zones"], r["sse"], r["k"] == pick) for r in curve]
    return spark.createDataFrame(rows, "side string, k int, n_zones int, sse double, chosen boolean")


def point_features(df: DataFrame, lon: str, lat: str, out: str = "features") -> DataFrame:
    """Packs a point into an MLlib vector, longitude first, for MLlib models.

    Rows with a null coordinate are left out: the assembler rejects nulls.
    """
    from pyspark.ml.feature import VectorAssembler

    usable = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    return VectorAssembler(inputCols=[lon, lat], outputCol=out).transform(usable)
