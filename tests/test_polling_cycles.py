"""Polling cycles on one store, merged write batches, and reads of the latest polls."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rowcompare import assert_same_bag, spark_rows
from transitlake.operators.lookups import latest_cycle, latest_polls
from transitlake.plans.ingest import backfill_history, realtime_cycle
from transitlake.plans.realtime_jobs import flatten_feed
from transitlake.schemas import VEHICLE_POSITION_COLUMNS, VEHICLE_POSITIONS_SCHEMA
from transitlake.sinks import history
from transitlake.sources.tables import distinct_payloads, read_payloads

D1, D1_LATER, D2 = datetime(2026, 3, 1, 8), datetime(2026, 3, 1, 9), datetime(2026, 3, 2, 8)


def positions(spark, *polls):
    """Vehicle positions made up for the test: (source, vehicle, poll)."""
    blank = {"string": "", "timestamp": None}
    rows = []
    for source, vehicle, poll in polls:
        row = {f.name: blank.get(f.dataType.simpleString(), 0) for f in VEHICLE_POSITIONS_SCHEMA.fields}
        row = {k: float(v) if VEHICLE_POSITIONS_SCHEMA[k].dataType.simpleString() in ("double", "float") else v for k, v in row.items()}
        rows.append(tuple((row | {"source": source, "vehicle_id": vehicle, "fetched_at": poll}).values()))
    return spark.createDataFrame(rows, VEHICLE_POSITIONS_SCHEMA)


def stored(spark, root):
    rows = history.read_history(spark, root, "vehicle_positions")
    assert rows.columns == VEHICLE_POSITION_COLUMNS
    return sorted((r["source"], r["vehicle_id"], r["fetched_at"]) for r in rows.collect())


def compacted(spark, root):
    return [(str(r["feed_date"]), r["n_rows"], r["batches_before"], r["batches_after"]) for r in history.compact_history(spark, root).collect()]


def test_merging_batches_changes_no_row(spark, scratch):
    history.append_vehicle_positions(positions(spark, ("a", "1", D1), ("a", "1", D1)), scratch, "x")
    history.append_vehicle_positions(positions(spark, ("a", "2", D1_LATER), ("a", "2", D2)), scratch, "y")
    before = stored(spark, scratch)
    assert compacted(spark, scratch) == [("2026-03-01", 3, 2, 1), ("2026-03-02", 1, 1, 1)]
    assert stored(spark, scratch) == before
    assert compacted(spark, scratch) == [("2026-03-01", 3, 1, 1), ("2026-03-02", 1, 1, 1)]
    # Later batches are read beside the merged one, and merged with it the next time.
    history.append_vehicle_positions(positions(spark, ("b", "3", D1)), scratch, "z")
    assert stored(spark, scratch) == sorted(before + [("b", "3", D1)])
    assert compacted(spark, scratch)[0] == ("2026-03-01", 4, 2, 1)
    assert stored(spark, scratch) == sorted(before + [("b", "3", D1)])


def test_an_unfinished_merge_is_not_read(spark, scratch, monkeypatch):
    for batch in ("x", "y"):
        history.append_vehicle_positions(positions(spark, ("a", "1", D1)), scratch, batch)

    def stopped(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(history, "change", stopped)
        history.compact_history(spark, scratch)
    assert stored(spark, scratch) == [("a", "1", D1)] * 2
    assert compacted(spark, scratch) == [("2026-03-01", 2, 2, 1)]


def test_a_replayed_batch_takes_its_own_place_or_that_of_its_merge(spark, scratch):
    for batch in ("stream-s-1", "stream-s-2", "stream-s-2"):
        history.append_vehicle_positions(positions(spark, ("a", batch, D1)), scratch, batch)
    expected = [("a", "stream-s-1", D1), ("a", "stream-s-2", D1)]
    assert stored(spark, scratch) == expected
    history.compact_history(spark, scratch)
    history.append_vehicle_positions(positions(spark, ("a", "stream-s-2", D1)), scratch, "stream-s-2")
    assert stored(spark, scratch) == expected
    history.append_vehicle_positions(positions(spark, ("a", "stream-s-3", D1)), scratch, "stream-s-3")
    assert len(stored(spark, scratch)) == 3


def test_appends_during_a_merge_are_kept(spark, scratch, monkeypatch):
    for batch in ("x", "y"):
        history.append_vehicle_positions(positions(spark, ("a", batch, D1)), scratch, batch)
    change = history.change

    def late(spark, root, build):
        monkeypatch.setattr(history, "change", change)
        history.append_vehicle_positions(positions(spark, ("a", "z", D1)), scratch, "z")
        return change(spark, root, build)

    monkeypatch.setattr(history, "change", late)
    assert compacted(spark, scratch) == [("2026-03-01", 3, 2, 2)]
    assert [vehicle for _, vehicle, _ in stored(spark, scratch)] == ["x", "y", "z"]


def test_reading_a_history_with_many_merged_batches_lists_none_of_them(spark, scratch):
    batch = F.concat(F.lit("b"), F.col("vehicle_id"))
    rows = positions(spark, *(("a", str(n), D1) for n in range(300))).withColumn("batch", batch)
    assert history.append_batches(rows, scratch, "vehicle_positions") == 300
    history.compact_history(spark, scratch)
    read = history.read_history(spark, scratch, "vehicle_positions")
    text = read._jdf.queryExecution().toString()
    assert len(read.inputFiles()) == 1 and " IN (" not in text and "b299" not in text


def test_latest_stored_polls_open_only_the_batches_that_hold_them(spark, scratch):
    log = positions(spark, ("a", "0", D1), ("c", "0", D1), ("c", "1", D1_LATER))
    log.write.parquet(f"{scratch}/log")
    history.attach_history(spark, f"{scratch}/store", "vehicle_positions", f"{scratch}/log")
    history.append_vehicle_positions(positions(spark, ("a", "2", D2), ("a", "2", D2), ("b", "3", D1)), f"{scratch}/store", "x")
    # Lands last, but was fetched before what source a has already.
    history.append_vehicle_positions(positions(spark, ("a", "4", D1_LATER)), f"{scratch}/store", "late")
    found = history.latest_stored_polls(spark, f"{scratch}/store", "vehicle_positions")
    assert sorted(r["vehicle_id"] for r in found.collect()) == ["1", "2", "2", "3"]
    assert not any("batch=late" in file for file in found.inputFiles())


def counts(report):
    return {(r["table"], str(r["feed_date"])): (r["n_before"], r["n_after"]) for r in report.collect()}


def test_rebuilt_days_hold_each_snapshot_once(spark, tables_dir, scratch):
    """One day lost, one stored twice, and one that no snapshot covers."""
    payloads = read_payloads(spark, tables_dir)
    expected = {table: flatten_feed(payloads, table) for table in history.HISTORY_SCHEMAS}
    lost, doubled, uncovered = date(2026, 3, 3), date(2026, 3, 4), date(2026, 3, 1)
    day = F.col("fetched_at").cast("date")
    for table, rows in expected.items():
        kept = rows.where(day != F.lit(lost))
        history.append_history(kept, scratch, table, "first")
        history.append_history(kept.where(day == F.lit(doubled)), scratch, table, "again")
    old = positions(spark, ("a", "1", D1), ("a", "1", D1))
    old.unionByName(positions(spark, ("a", "1", datetime(2026, 3, 4, 1)))).write.parquet(f"{scratch}/log")
    history.attach_history(spark, scratch, "vehicle_positions", f"{scratch}/log")
    report = counts(backfill_history(payloads, scratch, [lost, doubled, uncovered]))
    for table, rows in expected.items():
        more = old if table == "vehicle_positions" else rows.limit(0)
        found = history.read_history(spark, scratch, table)
        assert_same_bag(spark_rows(found), spark_rows(rows.unionByName(more)), table)
        assert report[table, str(lost)][0] == 0 < report[table, str(lost)][1]
        assert report[table, str(doubled)][0] >= 2 * report[table, str(doubled)][1] > 0
    assert report["vehicle_positions", str(uncovered)] == (2, 2)
    again = counts(backfill_history(payloads, scratch, [lost, doubled, uncovered]))
    assert again == {key: (after, after) for key, (_, after) in report.items()}


def test_latest_polls_read_only_the_days_that_hold_them(spark, scratch):
    rows = positions(spark, ("a", "1", D1), ("a", "1", D2), ("a", "2", D2), ("b", "3", D1_LATER))
    history.append_vehicle_positions(rows, scratch, "x")
    kept = history.read_history(spark, scratch, "vehicle_positions", keep_partitions=True)
    # Source b stopped a day before a's latest poll and keeps its last rows.
    found = latest_polls(kept)
    assert sorted(r["vehicle_id"] for r in found.collect()) == ["1", "2", "3"]
    assert found.count() == latest_cycle(kept).count()
    only_a = latest_polls(kept.where("source = 'a'"))._jdf.queryExecution().executedPlan().toString()
    assert "feed_date" in only_a.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert "GreaterThanOrEqual(fetched_at" in only_a


def endpoints(spark, small_dir, served):
    """Recorded snapshots as files to fetch, one of them empty in two halves of the polls."""
    rows = []
    for r in distinct_payloads(read_payloads(spark, small_dir)).orderBy("fetched_at", "feed").collect():
        path = Path(served) / f"{r['snapshot_id']}.pb"
        path.write_bytes(bytes(r["content"]))
        rows.append((r["feed"], r["source"], path.as_uri(), 5.0, r["fetched_at"]))
    schema = "feed string, source string, url string, timeout_s double, fetched_at timestamp"
    half = len(rows) // 2
    return [spark.createDataFrame(part, schema) for part in (rows[:half], rows[half:])]


def test_two_cycles_store_each_poll_once(spark, small_dir, scratch):
    Path(f"{scratch}/served").mkdir()
    parts = endpoints(spark, small_dir, f"{scratch}/served")
    first, second = (
        {r["table"]: r for r in realtime_cycle(part, f"{scratch}/landing", f"{scratch}/store").collect()} for part in parts
    )
    for table in ("trip_updates", "vehicle_positions"):
        assert first[table]["n_stored"] == first[table]["n_rows"]
        assert second[table]["n_stored"] == first[table]["n_rows"] + second[table]["n_rows"]
    assert second["alerts"]["n_stored"] >= first["alerts"]["n_stored"]
    assert sum(r["n_landed"] for r in [*first.values(), *second.values()]) == sum(p.count() for p in parts)


def test_a_failing_endpoint_stops_the_cycle_before_it_stores(spark, scratch):
    missing = [("alerts", "a", Path(f"{scratch}/none.pb").as_uri(), 1.0)]
    broken = spark.createDataFrame(missing, "feed string, source string, url string, timeout_s double")
    with pytest.raises(RuntimeError, match="fetching alerts of a failed"):
        realtime_cycle(broken, f"{scratch}/landing", f"{scratch}/store")
    assert not Path(f"{scratch}/store").exists()
