"""Store jobs equal compositions of the already-checked pieces."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rowcompare import assert_same_bag, spark_rows
from transitlake.operators.alerts import current_alerts
from transitlake.plans import ingest
from transitlake.plans import realtime_jobs as RJ
from transitlake.schemas import ALERT_ROWS_SCHEMA, TRIP_UPDATE_COLUMNS, VEHICLE_POSITION_COLUMNS
from transitlake.sinks.alert_store import read_current_alerts
from transitlake.sinks.history import read_history
from transitlake.sources.tables import read_payloads, read_table


def folder() -> str:
    return str(data_dir() / "odd")


def test_append_trip_updates_is_the_bag_union(spark, scratch):
    got = ingest.append_trip_updates(spark, folder(), scratch)
    old = read_table(spark, folder(), "trip_update_log").select(TRIP_UPDATE_COLUMNS)
    expected = old.unionByName(RJ.flatten_trip_updates(spark, folder()))
    assert_same_bag(spark_rows(got), spark_rows(expected), "trip updates")


def test_append_vehicle_positions_is_the_bag_union(spark, scratch):
    got = ingest.append_vehicle_positions(spark, folder(), scratch)
    old = read_table(spark, folder(), "vehicle_position_log").select(VEHICLE_POSITION_COLUMNS)
    expected = old.unionByName(RJ.flatten_vehicle_positions(spark, folder()))
    assert_same_bag(spark_rows(got), spark_rows(expected), "positions")


def test_upsert_alerts_equals_last_write_over_everything(spark, scratch):
    got = ingest.upsert_alerts_job(spark, folder(), scratch)
    log = read_table(spark, folder(), "alert_log").select(ALERT_ROWS_SCHEMA.fieldNames())
    expected = current_alerts(log.unionByName(RJ.flatten_alerts(spark, folder())))
    assert_same_bag(spark_rows(got), spark_rows(expected), "alerts")


def test_ingest_cycle_reports_and_stores(spark, scratch):
    report = {r["table"]: r for r in ingest.ingest_cycle(spark, folder(), scratch).collect()}
    flat = {feed: RJ.flatten_feed(read_payloads(spark, folder()), feed) for feed in RJ.FEED_KINDS}
    bad = RJ.quarantine_bad_payloads(spark, folder())
    for feed in RJ.FEED_KINDS:
        assert report[feed]["n_rows"] == flat[feed].count()
        assert report[feed]["n_quarantined"] == bad.where(F.col("feed") == feed).count()
    stored = read_history(spark, scratch, "trip_updates")
    old = read_table(spark, folder(), "trip_update_log")
    assert stored.count() == old.count() + report["trip_updates"]["n_rows"]
    log = read_table(spark, folder(), "alert_log").select(ALERT_ROWS_SCHEMA.fieldNames())
    expected = current_alerts(log.unionByName(flat["alerts"]))
    assert_same_bag(spark_rows(read_current_alerts(spark, f"{scratch}/alerts")), spark_rows(expected), "alerts")


def test_missing_tables_are_created_empty(spark, scratch):
    rows = ingest.stored_columns(spark, folder(), scratch).collect()
    counts = {r["table"]: r["n_rows"] for r in rows}
    assert len(rows) == 35 and counts["alerts"] == counts["vehicle_positions"] == 0
    assert counts["trip_updates"] == spark.read.parquet(f"{folder()}/trip_update_log.parquet").count()
