"""Profiles: the worked example, and exact quartiles against numpy on skewed data."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import numpy as np
import pytest

from transitlake.operators.profiles import approx_quantiles, exact_quantiles, time_profile


def _ts(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def test_hot_value_in_a_group(spark):
    rng = random.Random(9)
    rows = [("hot", 0)] * 2000 + [("hot", rng.randint(0, 10**9)) for _ in range(3000)] + [("one", 5)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", by=["g"], range_values=100).collect()}
    for group in ("hot", "one"):
        values = [v for g, v in rows if g == group]
        r = got[group]
        assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(_numpy_quartiles(values), rel=1e-12)


def test_worked_example(spark):
    df = spark.createDataFrame([(0,), (1700000000,), (1700000060,), (1700000120,)], "arrival_time long")
    row = time_profile(df, "arrival_time").collect()[0]
    assert row["n"] == 4
    assert row["mean"] == _ts(1275000045)
    assert row["min"] == _ts(0)
    assert (row["p25"], row["p50"], row["p75"]) == (_ts(1275000000), _ts(1700000030), _ts(1700000075))
    assert row["max"] == _ts(1700000120)


def test_skip_zero_drops_absent_times(spark):
    df = spark.createDataFrame([(0,), (10,), (20,)], "arrival_time long")
    row = time_profile(df, "arrival_time", skip_zero=True).collect()[0]
    assert row["n"] == 2 and row["min"] == _ts(10)


def _numpy_quartiles(values):
    return [float(np.quantile(np.array(values, dtype=np.float64), q, method="linear")) for q in (0.25, 0.5, 0.75)]


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy_on_skewed_groups(spark, seed):
    rng = random.Random(seed)
    rows = []
    # One hot value holding a third of the rows, a hot group, a tiny group, and a
    # group whose values are all equal.
    for _ in range(3000):
        rows.append(("hot", 0))
    for _ in range(6000):
        rows.append(("hot", rng.randint(-5000, 5_000_000)))
    rows += [("tiny", 7)]
    rows += [("flat", 42)] * 50
    rows += [("spread", rng.randint(0, 10**12)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, "v", by=["g"], range_values=400).collect()}
    for group in {"hot", "tiny", "flat", "spread"}:
        values = [v for g, v in rows if g == group]
        expected = _numpy_quartiles(values)
        r = got[group]
        assert r["n"] == len(values)
        assert r["min"] == min(values) and r["max"] == max(values)
        assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(expected, rel=1e-12, abs=1e-6)


def test_exact_quantiles_over_whole_column(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 100) for _ in range(2000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    r = exact_quantiles(df, "v", range_values=13).collect()[0]
    present = [v for v in values if v is not None]
    assert r["n"] == len(present)
    assert [r["p25"], r["p50"], r["p75"]] == pytest.approx(_numpy_quartiles(present))


def test_approx_quantiles_rank_error_is_small(spark):
    values = list(range(100_000))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    r = approx_quantiles(df, "v").collect()[0]
    n = len(values)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert abs(r[name] - q * (n - 1)) <= 0.01 * n


def test_profile_of_an_empty_table_is_one_row_of_nulls(spark):
    df = spark.createDataFrame([], "arrival_time long")
    (row,) = time_profile(df, "arrival_time").collect()
    assert row["n"] == 0
    assert all(row[c] is None for c in ("mean", "min", "p25", "p50", "p75", "max"))


def test_mean_is_floored_exactly(spark):
    rows = spark.range(3_000_000).selectExpr("if(id = 0, 0, 1) as arrival_time")
    assert time_profile(rows, "arrival_time").first()["mean"] == _ts(0)
