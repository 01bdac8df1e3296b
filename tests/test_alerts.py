"""Current-alert state: last write wins, merges, versions and replays."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from tests.conftest import data_dir
from tests.rowcompare import assert_same_bag, spark_rows
from transitlake.operators.alerts import current_alerts, merge_alerts
from transitlake.schemas import ALERT_COLUMNS, ALERT_ROWS_SCHEMA
from transitlake.sinks import alert_store
from transitlake.sinks.alert_store import read_current_alerts, upsert_alerts
from transitlake.sources.tables import read_table

T0 = datetime(2026, 3, 2, 8, 0)


def rows(spark, data):
    return spark.createDataFrame(data, ALERT_ROWS_SCHEMA)


def test_later_entity_wins_within_a_snapshot(spark):
    df = rows(
        spark,
        [
            ("a", "WEATHER", "DETOUR", "first", None, "R1", "s", T0, 0, 0),
            ("a", "STRIKE", "DETOUR", "second", None, "R1", "s", T0, 1, 0),
        ],
    )
    out = current_alerts(df).collect()
    assert [r["header_text"] for r in out] == ["second"]


def test_newer_snapshot_overwrites_with_nulls(spark):
    df = rows(
        spark,
        [
            ("a", "WEATHER", "DETOUR", "text", "d", "R1", "s", T0, 0, 0),
            ("a", "WEATHER", "DETOUR", None, None, "R1", "s", T0 + timedelta(minutes=1), 0, 0),
        ],
    )
    (r,) = current_alerts(df).collect()
    assert r["header_text"] is None and r["fetched_at"] == T0 + timedelta(minutes=1)


def test_routeless_rows_pile_up_unless_equal(spark):
    data = [("a", "WEATHER", "DETOUR", "t", None, None, "s", T0 + timedelta(minutes=i), 0, None) for i in range(3)]
    df = rows(spark, data)
    assert current_alerts(df, "distinct").count() == 3
    (r,) = current_alerts(df, "equal").collect()
    assert r["fetched_at"] == T0 + timedelta(minutes=2)


def test_alert_missing_later_keeps_its_row(spark):
    df = rows(
        spark,
        [
            ("a", "WEATHER", "DETOUR", "t", None, "R1", "s", T0, 0, 0),
            ("b", "WEATHER", "DETOUR", "t", None, "R2", "s", T0 + timedelta(minutes=1), 0, 0),
        ],
    )
    got = {r["entity_id"]: r["fetched_at"] for r in current_alerts(df).collect()}
    assert got == {"a": T0, "b": T0 + timedelta(minutes=1)}


def test_merging_snapshots_in_any_batching_equals_current_alerts(spark):
    """Merging the history batch by batch, in fetch order or in a shuffled order
    (late files), gives the same table as taking the last write over all rows."""
    log = read_table(spark, str(data_dir() / "odd"), "alert_log").select(ALERT_ROWS_SCHEMA.fieldNames())
    expected = spark_rows(current_alerts(log))
    snapshots = sorted(r["fetched_at"] for r in log.select("fetched_at").distinct().collect())
    rng = random.Random(3)
    cut = sorted(rng.sample(range(1, len(snapshots)), 4))
    groups = [snapshots[a:b] for a, b in zip([0] + cut, cut + [len(snapshots)])]
    rng.shuffle(groups)
    stored = spark.createDataFrame([], ALERT_ROWS_SCHEMA)
    for group in groups:
        merged = merge_alerts(stored, log.where(log["fetched_at"].isin(group)))
        # The test tables are small: rebuild each version from its rows to keep plans short.
        stored = spark.createDataFrame(merged.collect(), ALERT_ROWS_SCHEMA)
    assert_same_bag(spark_rows(stored.select(ALERT_COLUMNS)), expected, "merged batches")


def test_store_merge_with_equal_null_keys_folds_routeless_alerts(spark, scratch):
    store = f"{scratch}/alerts"
    for minute in range(3):
        batch = rows(
            spark,
            [
                ("a", "WEATHER", "DETOUR", f"t{minute}", None, None, "s", T0 + timedelta(minutes=minute), 0, None),
                ("a", "WEATHER", "DETOUR", f"t{minute}", None, "R1", "s", T0 + timedelta(minutes=minute), 0, 0),
            ],
        )
        upsert_alerts(batch, store, null_keys="equal")
    got = sorted((r["route_id"] or "", r["header_text"]) for r in read_current_alerts(spark, store).collect())
    assert got == [("", "t2"), ("R1", "t2")]


def alert(spark, entity: str, minute: int, route: str | None = "R1", text: str = "t"):
    return rows(spark, [(entity, "WEATHER", "DETOUR", text, None, route, "s", T0 + timedelta(minutes=minute), 0, None if route is None else 0)])


@pytest.mark.parametrize("route", ["R1", None])
def test_merges_that_start_from_one_version_both_survive(spark, scratch, monkeypatch, route):
    store = f"{scratch}/alerts"
    upsert_alerts(alert(spark, "first", 0, route), store, buckets=1)
    merge, bases = alert_store._merge, []

    def overtaken(base, *rest):
        """While this merge is computed, another writer reads the same version and publishes first."""
        parts = merge(base, *rest)
        bases.append(base.number)
        if len(bases) == 1:
            monkeypatch.setattr(alert_store, "_merge", merge)
            upsert_alerts(alert(spark, "faster", 1, route), store, writer="fast/1")
            monkeypatch.setattr(alert_store, "_merge", overtaken)
        return parts

    monkeypatch.setattr(alert_store, "_merge", overtaken)
    assert upsert_alerts(alert(spark, "slower", 1, route), store, writer="slow/1") == 3
    assert bases == [1, 2]
    assert sorted(r["entity_id"] for r in read_current_alerts(spark, store).collect()) == ["faster", "first", "slower"]


def test_writers_at_the_same_time_lose_nothing(spark, scratch):
    store = f"{scratch}/alerts"
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda n: upsert_alerts(alert(spark, f"e{n}", n), store, writer=f"w{n}/0"), range(4)))
    assert sorted(versions) == [1, 2, 3, 4]
    assert read_current_alerts(spark, store).count() == 4
