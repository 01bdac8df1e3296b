"""Each job over the stored tables against the SQL that states its result, run by DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

from datetime import timezone

import pytest

from tests.conftest import data_dir, duck_views
from tests.rowcompare import assert_same_bag, duck_rows, spark_rows
from transitlake.plans import alert_queries as A
from transitlake.plans import history_checks as R
from transitlake.plans import history_queries as H
from transitlake.plans import prediction_queries as P
from transitlake.plans import schedule_checks as C
from transitlake.plans import schedule_queries as S
from transitlake.plans import service_queries as V

CASES = {
    "latest_cycle": (H.latest_cycle, H.LATEST_CYCLE_SQL),
    "latest_cycle_per_route": (H.latest_cycle_per_route, H.LATEST_CYCLE_PER_ROUTE_SQL),
    "latest_vehicle_positions": (H.latest_vehicle_positions, H.LATEST_VEHICLE_POSITIONS_SQL),
    "trip_latest_predictions": (H.trip_latest_predictions, H.TRIP_LATEST_PREDICTIONS_SQL),
    "latest_route_arrivals": (H.latest_route_arrivals, H.LATEST_ROUTE_ARRIVALS_SQL),
    "stop_predictions_latest": (H.stop_predictions_latest, H.STOP_PREDICTIONS_LATEST_SQL),
    "trip_updates_for_route": (H.trip_updates_for_route, H.TRIP_UPDATES_FOR_ROUTE_SQL),
    "trip_updates_for_trip": (H.trip_updates_for_trip, H.TRIP_UPDATES_FOR_TRIP_SQL),
    "positions_for_route": (H.positions_for_route, H.POSITIONS_FOR_ROUTE_SQL),
    "positions_for_vehicle": (H.positions_for_vehicle, H.POSITIONS_FOR_VEHICLE_SQL),
    "agency_trip_updates": (H.agency_trip_updates, H.AGENCY_TRIP_UPDATES_SQL),
    "agency_vehicle_positions": (H.agency_vehicle_positions, H.AGENCY_VEHICLE_POSITIONS_SQL),
    "unscheduled_trip_updates": (H.unscheduled_trip_updates, H.UNSCHEDULED_TRIP_UPDATES_SQL),
    "arrival_time_profile": (H.arrival_time_profile, H.ARRIVAL_TIME_PROFILE_SQL),
    "arrival_time_profile_by_route": (H.arrival_time_profile_by_route, H.ARRIVAL_TIME_PROFILE_BY_ROUTE_SQL),
    "vehicle_freshness_profile": (H.vehicle_freshness_profile, H.VEHICLE_FRESHNESS_PROFILE_SQL),
    "position_lag_profile": (H.position_lag_profile, H.POSITION_LAG_PROFILE_SQL),
    "preview": (H.preview, H.PREVIEW_SQL),
    "iso_fetched_at": (H.iso_fetched_at, H.ISO_FETCHED_AT_SQL),
    "table_counts": (H.table_counts, H.TABLE_COUNTS_SQL),
    "route_delay_summary": (H.route_delay_summary, H.ROUTE_DELAY_SUMMARY_SQL),
    "stale_vehicle_reports": (H.stale_vehicle_reports, H.STALE_VEHICLE_REPORTS_SQL),
    "current_alerts": (A.current_alerts, A.CURRENT_ALERTS_SQL),
    "current_alerts_merged_null_routes": (
        A.current_alerts_merged_null_routes,
        A.CURRENT_ALERTS_MERGED_NULL_ROUTES_SQL,
    ),
    "expired_alerts": (A.expired_alerts, A.EXPIRED_ALERTS_SQL),
    "agency_current_alerts": (A.agency_current_alerts, A.AGENCY_CURRENT_ALERTS_SQL),
    "alerts_for_route": (A.alerts_for_route, A.ALERTS_FOR_ROUTE_SQL),
    "rebuild_current_alerts": (A.rebuild_current_alerts, A.CURRENT_ALERTS_SQL),
    "alert_episodes": (A.alert_episodes, A.ALERT_EPISODES_SQL),
    "prediction_accuracy": (P.prediction_accuracy, P.PREDICTION_ACCURACY_SQL),
    "validate_schedule": (C.validate_schedule, C.VALIDATE_SCHEDULE_SQL),
    "validate_realtime": (R.validate_realtime, R.VALIDATE_REALTIME_SQL),
    "headway_regularity": (V.headway_regularity, V.HEADWAY_REGULARITY_SQL),
    "positions_with_delay": (V.positions_with_delay, V.POSITIONS_WITH_DELAY_SQL),
    "alert_impact": (V.alert_impact, V.ALERT_IMPACT_SQL),
    "filter_routes_by_agency": (S.filter_routes_by_agency, S.FILTER_ROUTES_BY_AGENCY_SQL),
    "trips_of_routes": (S.trips_of_routes, S.TRIPS_OF_ROUTES_SQL),
    "stop_times_of_trips": (S.stop_times_of_trips, S.STOP_TIMES_OF_TRIPS_SQL),
    "stops_of_stop_times": (S.stops_of_stop_times, S.STOPS_OF_STOP_TIMES_SQL),
    "subset_static_gtfs": (S.subset_static_gtfs, S.SUBSET_STATIC_GTFS_SQL),
    "refresh_static": (S.refresh_static, S.REFRESH_STATIC_SQL),
    "trips_for_route": (S.trips_for_route, S.TRIPS_FOR_ROUTE_SQL),
    "stop_times_for_trip": (S.stop_times_for_trip, S.STOP_TIMES_FOR_TRIP_SQL),
    "stop_times_for_stop": (S.stop_times_for_stop, S.STOP_TIMES_FOR_STOP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, sql = CASES[name]
    path = str(data_dir() / folder)
    con = duck_views(path)
    expected = duck_rows(con, sql)
    actual = spark_rows(job(spark, path))
    assert_same_bag(actual, expected, f"{name} on {folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, table, column",
    [
        (H.approx_arrival_time_profile, "trip_update_log", "arrival_time"),
        (H.approx_vehicle_freshness_profile, "vehicle_position_log", '"timestamp"'),
    ],
    ids=["arrival", "freshness"],
)
def test_approx_profiles_stay_within_rank_tolerance(spark, folder, job, table, column):
    path = str(data_dir() / folder)
    con = duck_views(path)
    row = job(spark, path).collect()[0]
    n, lo, hi = con.execute(f"SELECT count(*), min({column}), max({column}) FROM {table}").fetchall()[0]
    mean = con.execute(f"SELECT floor(avg({column}::HUGEINT))::BIGINT FROM {table}").fetchall()[0][0]
    assert row["n"] == n
    assert int(row["min"].replace(tzinfo=timezone.utc).timestamp()) == lo
    assert int(row["max"].replace(tzinfo=timezone.utc).timestamp()) == hi
    assert int(row["mean"].replace(tzinfo=timezone.utc).timestamp()) == mean
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        x = int(row[name].replace(tzinfo=timezone.utc).timestamp())
        below, at_or_below = con.execute(
            f"SELECT count(*) FILTER (WHERE {column} < {x}), count(*) FILTER (WHERE {column} <= {x}) FROM {table}"
        ).fetchall()[0]
        target = q * (n - 1)
        # Some value equal to x has a rank within 0.01*n of the target position.
        assert below - 0.01 * n <= target <= at_or_below - 1 + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distributed_quartiles_match_sql_on_the_tables(spark, folder):
    from transitlake.operators.profiles import exact_quantiles
    from transitlake.sources.tables import read_table

    path = str(data_dir() / folder)
    log = read_table(spark, path, "trip_update_log")
    got = {
        r["route_id"]: (r["n"], r["p25"], r["p50"], r["p75"])
        for r in exact_quantiles(log, "arrival_time", by=["route_id"]).collect()
    }
    expected = duck_views(path).execute(
        "SELECT route_id, count(*), quantile_cont(arrival_time, 0.25), quantile_cont(arrival_time, 0.5), "
        "quantile_cont(arrival_time, 0.75) FROM trip_update_log GROUP BY route_id"
    ).fetchall()
    assert len(got) == len(expected)
    for route, n, p25, p50, p75 in expected:
        assert got[route][0] == n
        assert list(got[route][1:]) == pytest.approx([p25, p50, p75], rel=1e-12)
