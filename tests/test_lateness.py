"""Predictions against the timetable."""

from __future__ import annotations

from datetime import datetime

from tests.conftest import data_dir
from transitlake.plans.prediction_queries import scheduled_vs_predicted, scheduled_vs_predicted_by_route
from transitlake.schemas import TRIP_UPDATES_SCHEMA
from transitlake.sources.tables import read_schedule_table

T1 = datetime(2026, 3, 8, 8, 0)
T2 = datetime(2026, 3, 8, 8, 5)
# Noon of 2026-03-08 in New York less 12 hours; the clocks go forward that night.
DAY = 1772985600 - 43200


def made_up_tables(spark, folder):
    """Predictions and a timetable made up for the test."""
    updates = [
        # Two polls of trip A, stop 1, the later one stored twice: one row, from the later poll.
        ("e", "A", "R", "20260308", 1, "S1", DAY + 8 * 3600 + 60, 60, 0, "SCHEDULED", "src", T1),
        ("e", "A", "R", "20260308", 1, "S1", DAY + 8 * 3600 + 120, 120, 0, "SCHEDULED", "src", T2),
        ("e", "A", "R", "20260308", 1, "S1", DAY + 8 * 3600 + 120, 120, 0, "SCHEDULED", "src", T2),
        # Past midnight in the timetable (25:10:00), and without a sequence number.
        ("e", "A", "R", "20260308", 0, "S2", DAY + 25 * 3600 + 600 - 30, -30, 0, "SCHEDULED", "src", T2),
        # No stop id, but only one call has this number.
        ("e", "A", "R", "20260308", 4, "", DAY + 26 * 3600, 0, 0, "SCHEDULED", "src", T2),
        # Served twice and without a number; another stop than planned: nothing to compare with.
        ("e", "A", "R", "20260308", 0, "S5", DAY + 9 * 3600, 0, 0, "SCHEDULED", "src", T2),
        ("e", "A", "R", "20260308", 2, "S1", DAY + 9 * 3600, 0, 0, "SCHEDULED", "src", T2),
        # Absent arrival, untimed stop, unknown trip, no service day.
        ("e", "A", "R", "20260308", 1, "S1", 0, 0, 0, "SCHEDULED", "late", T2),
        ("e", "A", "R", "20260308", 3, "S3", DAY, 0, 0, "SCHEDULED", "src", T2),
        ("e", "Z", "R", "20260308", 1, "S1", DAY, 0, 0, "SCHEDULED", "src", T2),
        ("e", "A", "R", "", 1, "S1", DAY, 0, 0, "SCHEDULED", "src", T2),
    ]
    stop_times = [
        ("A", "8:00:00", "S1", "1"),
        ("A", "8:00:00", "S1", "1"),
        ("A", "25:10:00", "S2", "2"),
        ("A", "", "S3", "3"),
        ("A", "26:00:00", "S4", "4"),
        ("A", "27:00:00", "S5", "5"),
        ("A", "28:00:00", "S5", "6"),
    ]
    tables = {
        "timetabled_update_log": (updates, TRIP_UPDATES_SCHEMA),
        "gtfs_stop_times": (stop_times, "trip_id string, arrival_time string, stop_id string, stop_sequence string"),
        "gtfs_trips": ([("A", "R")], "trip_id string, route_id string"),
        "gtfs_routes": ([("R", "X")], "route_id string, agency_id string"),
        "gtfs_agency": ([("X", "America/New_York")], "agency_id string, agency_timezone string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_latest_prediction_per_stop_call_against_the_timetable(spark, scratch):
    made_up_tables(spark, scratch)
    got = sorted(
        (r["stop_sequence"], r["stop_id"], r["scheduled_arrival"] - DAY, r["lateness_s"], r["fetched_at"])
        for r in scheduled_vs_predicted(spark, scratch).collect()
    )
    assert got == [(0, "S2", 90600, -30, T2), (1, "S1", 28800, 120, T2), (4, "", 93600, 0, T2)]


def test_lateness_by_route(spark, scratch):
    made_up_tables(spark, scratch)
    assert [tuple(r) for r in scheduled_vs_predicted_by_route(spark, scratch).collect()] == [("src", "R", 3, 30.0, -30, 120)]


def test_lateness_equals_the_delay_that_the_feed_reports(spark):
    folder = str(data_dir() / "sf0.01")
    agencies = read_schedule_table(spark, folder, "gtfs_agency").select("agency_id")
    routes = read_schedule_table(spark, folder, "gtfs_routes").join(agencies, "agency_id", "left_semi")
    trips = read_schedule_table(spark, folder, "gtfs_trips").join(routes, "route_id", "left_semi")
    rows = scheduled_vs_predicted(spark, folder).where("arrival_delay <> 0").join(trips, "trip_id", "left_semi")
    n, differing = rows.selectExpr("count(*)", "count_if(lateness_s <> arrival_delay)").first()
    assert n > 1000 and differing == 0
