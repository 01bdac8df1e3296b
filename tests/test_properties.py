"""Properties: exact quartiles equal numpy's for any data and any partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitlake.operators.profiles import exact_quantiles

values = st.lists(
    st.one_of(st.integers(-10**12, 10**12), st.sampled_from([0, 1, 1700000000])), min_size=1, max_size=300
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=values,
    partitions=st.integers(1, 9),
    ranges=st.sampled_from([2, 4, 64]),
)
def test_exact_quantiles_any_partitioning(spark, data, partitions, ranges):
    df = spark.createDataFrame([(v,) for v in data], "v long").repartition(partitions)
    row = exact_quantiles(df, "v", range_values=ranges).collect()[0]
    arr = np.array(data, dtype=np.float64)
    assert row["n"] == len(data)
    assert row["min"] == min(data) and row["max"] == max(data)
    expected = [float(np.quantile(arr, q, method="linear")) for q in (0.25, 0.5, 0.75)]
    # Interpolation of integers up to 1e12 is exact in double to well under a unit.
    assert [row["p25"], row["p50"], row["p75"]] == pytest.approx(expected, abs=1e-3)


def test_agency_subset_is_idempotent(spark):
    from tests.conftest import data_dir
    from tests.rowcompare import assert_same_bag, spark_rows
    from transitlake.operators.schedule import subset_static_gtfs
    from transitlake.plans.schedule_queries import schedule_tables

    tables = schedule_tables(spark, str(data_dir() / "odd"))
    once = subset_static_gtfs(tables, ["NLM"])
    twice = subset_static_gtfs(once, ["NLM"])
    for name in once:
        assert_same_bag(spark_rows(twice[name]), spark_rows(once[name]), name)


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_current_alerts_do_not_depend_on_partitioning(spark, partitions):
    from tests.conftest import data_dir
    from tests.rowcompare import assert_same_bag, spark_rows
    from transitlake.operators.alerts import current_alerts
    from transitlake.sources.tables import read_table

    log = read_table(spark, str(data_dir() / "odd"), "alert_log")
    expected = spark_rows(current_alerts(log))
    shuffled = log.repartition(partitions, "entity_pos")
    assert_same_bag(spark_rows(current_alerts(shuffled)), expected, f"{partitions} partitions")


alert_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),  # entity_id
        st.sampled_from(["R1", "R2", None]),  # route_id
        st.integers(0, 3),  # snapshot (fetch minute)
        st.integers(0, 2),  # entity_pos
        st.integers(0, 1),  # route_pos
        st.sampled_from(["x", "y", None]),  # header_text
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=alert_rows, order=st.permutations([0, 1, 2, 3]))
def test_merging_snapshots_in_any_arrival_order_equals_last_write(spark, rows, order):
    from datetime import datetime, timedelta

    from tests.rowcompare import assert_same_bag, spark_rows
    from transitlake.operators.alerts import current_alerts, merge_alerts
    from transitlake.schemas import ALERT_ROWS_SCHEMA

    t0 = datetime(2026, 3, 2, 8, 0)
    data = [
        (e, "WEATHER", "DETOUR", h, None, r, "s", t0 + timedelta(minutes=m), p, None if r is None else rp)
        for e, r, m, p, rp, h in rows
    ]
    # One snapshot holds one row per (entity, route, positions): repeats are identical rows.
    seen = {}
    for row in data:
        seen.setdefault((row[0], row[5], row[7], row[8], row[9]), row)
    data = list(seen.values())
    log = spark.createDataFrame(data, ALERT_ROWS_SCHEMA)
    expected = spark_rows(current_alerts(log))
    stored = spark.createDataFrame([], ALERT_ROWS_SCHEMA)
    for minute in order:
        batch = [row for row in data if row[7] == t0 + timedelta(minutes=minute)]
        if batch:
            merged = merge_alerts(stored, spark.createDataFrame(batch, ALERT_ROWS_SCHEMA))
            stored = spark.createDataFrame(merged.collect(), ALERT_ROWS_SCHEMA)
    actual = spark_rows(stored.select(log.columns[:8]))
    assert_same_bag(actual, expected, "merged")
