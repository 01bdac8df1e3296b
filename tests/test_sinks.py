"""History appends, column functions and fetching with an injected transport."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitlake.functions.columns import epoch_to_timestamp, iso_utc, null_if_na, widen_float
from transitlake.plans.ingest import ingest_payloads
from transitlake.plans.realtime_jobs import flatten_feed
from transitlake.sinks.history import HISTORY_SCHEMAS, append_history, append_trip_updates, read_history
from transitlake.sources.fetch import fetch_feeds, fetch_one
from transitlake.sources.tables import read_payloads, read_table


def test_append_keeps_repeats_and_replay_of_a_batch_is_idempotent(spark, scratch):
    log = read_table(spark, str(data_dir() / "sf0.001"), "trip_update_log")
    n = log.count()
    append_trip_updates(log, scratch, "b1")
    append_trip_updates(log, scratch, "b2")  # the same content polled again
    append_trip_updates(log, scratch, "b2")  # b2 replayed
    back = read_history(spark, scratch, "trip_updates")
    assert back.columns == log.columns
    assert back.count() == 2 * n
    assert back.where(F.col("fetched_at").isNull()).count() == 0
    parts = read_history(spark, scratch, "trip_updates", keep_partitions=True)
    assert parts.select("feed_date").distinct().count() >= 1


def test_empty_history_reads_with_schema(spark, scratch):
    df = read_history(spark, f"{scratch}/nothing", "vehicle_positions")
    assert df.count() == 0 and "vehicle_id" in df.columns


def test_ingest_reports_rows_and_quarantine(spark, scratch):
    payloads = read_payloads(spark, str(data_dir() / "sf0.01"))
    report = {r["table"]: (r["n_rows"], r["n_quarantined"]) for r in ingest_payloads(payloads, scratch).collect()}
    assert set(report) == {"trip_updates", "vehicle_positions", "alerts"}
    assert report["trip_updates"][0] == read_history(spark, scratch, "trip_updates").count()
    assert sum(q for _, q in report.values()) >= 1


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 2, 23, 0, 0, 5), 0), (datetime(2026, 2, 23, 0, 0, 5, 120), 1)],
        "t timestamp, k int",
    )
    got = [r[0] for r in df.orderBy("k").select(iso_utc("t")).collect()]
    assert got == ["2026-02-23T00:00:05+00:00", "2026-02-23T00:00:05.000120+00:00"]
    big = spark.createDataFrame([(10**15,), (0,)], "s long").select(epoch_to_timestamp("s").alias("t"))
    assert [r["t"] for r in big.collect()] == [None, datetime(1970, 1, 1)]
    f = spark.createDataFrame([(-33.8688,)], "x float").select(widen_float("x").alias("d")).first()["d"]
    assert f == -33.86880111694336
    na = spark.createDataFrame([("NA",), ("007",), ("",), ("nan",)], "s string").select(null_if_na("s").alias("s"))
    assert [r["s"] for r in na.collect()] == [None, "007", None, None]


class _HttpError(Exception):
    def __init__(self, code):
        super().__init__(f"HTTP {code}")
        self.code = code


def test_fetch_retries_server_errors_then_succeeds():
    calls, pauses = [], []

    def transport(url, headers, timeout):
        calls.append(url)
        if len(calls) < 3:
            raise _HttpError(503)
        return b"body"

    assert fetch_one("u", {}, 1.0, transport, 3, 2.0, sleep=pauses.append) == b"body"
    assert pauses == [2.0, 4.0]


def test_fetch_fails_at_once_on_unauthorised():
    def transport(url, headers, timeout):
        raise _HttpError(401)

    with pytest.raises(_HttpError):
        fetch_one("u", {}, 1.0, transport, 3, 0.0, sleep=lambda s: None)


def test_fetch_feeds_lands_bodies(spark, scratch):
    src = f"{scratch}/served.pb"
    with open(src, "wb") as fh:
        fh.write(b"\x0a\x05\x0a\x03\x32\x2e\x30")
    endpoints = spark.createDataFrame(
        [("alerts", "p", f"file://{src}", 5.0), ("trip_updates", "p", f"file://{scratch}/missing.pb", 5.0)],
        "feed string, source string, url string, timeout_s double",
    )
    rows = {r["feed"]: r for r in fetch_feeds(endpoints, f"{scratch}/landing", backoff_s=0.0).collect()}
    assert rows["alerts"]["n_bytes"] == 7 and rows["alerts"]["error"] is None
    with open(rows["alerts"]["path"], "rb") as fh:
        assert fh.read() == b"\x0a\x05\x0a\x03\x32\x2e\x30"
    assert rows["trip_updates"]["path"] is None and rows["trip_updates"]["error"]


def test_ensure_tables_gives_queryable_empty_tables(spark, scratch):
    from transitlake.sinks.history import ensure_tables

    tables = ensure_tables(spark, f"{scratch}/new-store")
    assert set(tables) == {"trip_updates", "vehicle_positions", "alerts"}
    counts = spark.sql(
        "SELECT (SELECT count(*) FROM trip_updates), (SELECT count(*) FROM vehicle_positions), "
        "(SELECT count(*) FROM alerts)"
    ).first()
    assert tuple(counts) == (0, 0, 0)
    assert "fetched_at" in tables["alerts"].columns


def test_rows_without_a_fetch_time_are_stamped(spark, scratch):
    log = read_table(spark, str(data_dir() / "sf0.001"), "trip_update_log").drop("fetched_at").limit(5)
    append_trip_updates(log, scratch, "stamped")
    back = read_history(spark, scratch, "trip_updates")
    assert back.count() == 5 and back.where(F.col("fetched_at").isNull()).count() == 0
    assert back.select("fetched_at").distinct().count() == 1


def test_attached_history_is_read_with_later_appends(spark, scratch):
    from transitlake.sinks.history import attach_history

    folder = str(data_dir() / "sf0.001")
    log = read_table(spark, folder, "trip_update_log")
    attach_history(spark, scratch, "trip_updates", f"{folder}/trip_update_log.parquet")
    assert read_history(spark, scratch, "trip_updates").count() == log.count()
    append_trip_updates(log, scratch, "later")
    both = read_history(spark, scratch, "trip_updates", keep_partitions=True)
    assert both.count() == 2 * log.count()
    assert {r["batch"] for r in both.select("batch").distinct().collect()} == {"base", "later"}
    assert both.where(F.col("feed_date").isNull()).count() == 0


def test_only_a_local_run_may_use_a_local_scratch_folder():
    from transitlake.session import may_use_local_folder

    assert all(map(may_use_local_folder, ["local", "local[*]", "local[8]"]))
    assert not any(map(may_use_local_folder, ["yarn", "spark://host:7077", "k8s://host", "local-cluster[2,1,1024]"]))


def test_object_store_paths_keep_their_scheme():
    from transitlake.sources.files import pyarrow_uri, with_scheme

    assert pyarrow_uri("s3a://bucket/landing") == "s3://bucket/landing"
    assert pyarrow_uri("hdfs://host/landing") == "hdfs://host/landing"
    assert with_scheme("s3a://bucket/landing/", "bucket/landing", "bucket/landing/a/1.pb") == "s3a://bucket/landing/a/1.pb"
    assert with_scheme("hdfs://host:8020/landing", "/landing", "/landing/a/1.pb") == "hdfs://host:8020/landing/a/1.pb"
    assert with_scheme("/landing", "/landing", "/landing/a/1.pb") == "/landing/a/1.pb"


def _rows_scanned(df) -> int:
    """Run a query; how many rows its file scans handed on, after whole row groups were skipped."""
    execution = df._jdf.queryExecution()
    df.collect()
    leaves = execution.executedPlan().collectLeaves()
    return sum(leaves.apply(n).metrics().apply("numOutputRows").value() for n in range(leaves.size()))


@pytest.mark.parametrize(("table", "key"), [("trip_updates", "trip_id"), ("vehicle_positions", "vehicle_id")])
def test_lookups_skip_files_that_lack_the_key(spark, scratch, table, key):
    """Ids too many for a dictionary, and in every file from the first letter to the last."""
    ids = F.sha2(F.col("id").cast("string"), 256)
    rows = spark.range(0, 150_000, 1, 2).select(ids.alias(key), F.timestamp_seconds(F.lit(1_772_000_000)).alias("fetched_at"))
    missing = [F.lit(None).alias(f.name) for f in HISTORY_SCHEMAS[table].fields if f.name not in rows.columns]
    append_history(rows.select("*", *missing), scratch, table, "b1")
    history = read_history(spark, scratch, table)
    stored, absent = (F.sha2(F.lit(str(n)), 256) for n in (7, -7))
    found = history.where(F.col(key) == spark.range(1).select(stored).first()[0]).select("fetched_at", key)
    assert 0 < _rows_scanned(found) < 150_000 and found.count() == 1
    assert _rows_scanned(history.where(F.col(key) == spark.range(1).select(absent).first()[0]).select("fetched_at", key)) == 0
