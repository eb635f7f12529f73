import math
import random

import pytest
from pyspark.sql import functions as F

from tripzones.operators import profiling, quantiles


def test_profile_strings_and_numbers(spark):
    df = spark.createDataFrame([("1", 1.5), ("2", math.nan), ("10", 3.0), ("x", None)], "s string, v float")
    got = {r.column_name: r for r in profiling.profile(df, ["s", "v"]).collect()}
    s = got["s"]
    assert (s.n, s.min, s.max) == (4, "1", "x")
    assert s.mean == pytest.approx(13 / 3)
    v = got["v"]
    assert v.n == 3 and math.isnan(v.mean) and v.max == "NaN" and v.min == "1.5"


def test_profile_single_value_has_null_stddev(spark):
    df = spark.createDataFrame([(40.645,)], "v float")
    r = profiling.profile(df, ["v"]).first()
    assert r.stddev is None and r.min == "40.645"


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    vals = [float(rnd.randint(-50, 50)) / 4 for _ in range(997)] + [math.nan, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    got = {r.probability: r for r in quantiles.exact_quantiles(df, ["v"], (0.25, 0.5, 0.75, 0.01)).collect()}
    clean = sorted(v for v in vals if v is not None and not math.isnan(v))
    n = len(clean)
    for p, r in got.items():
        need = math.ceil(p * n)
        want = min(v for v in clean if sum(1 for u in clean if u <= v) >= need)
        assert r.n == n and r.value == want


def test_exact_quantiles_empty_column(spark):
    df = spark.createDataFrame([(None,), (math.nan,)], "v double")
    r = quantiles.exact_quantiles(df, ["v"], (0.5,)).first()
    assert r.n == 0 and r.value is None


def test_approx_quantile_rank_error(spark):
    df = spark.range(1, 101).select(F.col("id").cast("double").alias("v"))
    for r in quantiles.approx_quantiles(df, ["v"], (0.25, 0.5, 0.75), accuracy=10).collect():
        assert abs(r.value - r.probability * 100) <= 10


def test_profiles_before_and_after_from_one_scan(spark, sf001):
    from tripzones.operators import cleaning
    from tripzones.sources import tables
    from compare import diff, rows_of_spark

    raw = tables.trip_records(spark, sf001)
    before, after = profiling.profile_before_and_after(raw, cleaning.within_bounds(), cleaning.FLAG_DEFAULTS)
    assert diff(rows_of_spark(before)[0], rows_of_spark(profiling.profile(raw))[0]) == ([], [])
    want = profiling.profile(cleaning.clean_trips(raw))
    assert diff(rows_of_spark(after)[0], rows_of_spark(want)[0]) == ([], [])


def test_exact_quantiles_with_infinities_and_one_value(spark):
    vals = [-math.inf, 1.0, 2.0, 3.0, math.inf, math.inf, math.inf]
    df = spark.createDataFrame([(v, 5.0) for v in vals], "v double, c double")
    got = {(r.column_name, r.probability): r.value for r in
           quantiles.exact_quantiles(df, ["v", "c"], (0.1, 0.5, 0.75)).collect()}
    assert got[("v", 0.1)] == -math.inf and got[("v", 0.5)] == 3.0 and got[("v", 0.75)] == math.inf
    assert got[("c", 0.5)] == 5.0
