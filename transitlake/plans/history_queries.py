"""Questions asked of the stored realtime history.

Each job reads the history tables from a folder of Parquet tables
(``trip_update_log``, ``vehicle_position_log``, plus the schedule tables where
needed) and returns a DataFrame.  The ``*_SQL`` constants state the same result
in plain SQL over those tables; the test suite checks each job against its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.columns import iso_utc, utc_date
from transitlake.operators import lookups as L
from transitlake.operators import profiles as P
from transitlake.operators.schedule import filter_routes_by_agency, trips_of_routes
from transitlake.schemas import TRIP_UPDATE_COLUMNS, VEHICLE_POSITION_COLUMNS
from transitlake.plans.sql_text import na
from transitlake.sources.tables import read_schedule_table, read_table

TRIP_UPDATES = "trip_update_log"
POSITIONS = "vehicle_position_log"


def _trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_UPDATES).select(TRIP_UPDATE_COLUMNS)


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSITIONS).select(VEHICLE_POSITION_COLUMNS)


# --- latest polls -------------------------------------------------------------------


def latest_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of each source's most recent poll in the trip-update history."""
    return L.latest_polls(_trip_updates(spark, folder))


LATEST_CYCLE_SQL = """
SELECT t.* FROM trip_update_log t
JOIN (SELECT source, max(fetched_at) AS m FROM trip_update_log GROUP BY source) x
  ON t.source = x.source AND t.fetched_at = x.m
"""


def latest_cycle_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and route, the rows of the latest poll that mentioned the route."""
    return L.latest_cycle(_trip_updates(spark, folder), by=["source", "route_id"])


LATEST_CYCLE_PER_ROUTE_SQL = """
SELECT t.* FROM trip_update_log t
JOIN (SELECT source, route_id, max(fetched_at) AS m FROM trip_update_log GROUP BY source, route_id) x
  ON t.source = x.source AND t.route_id = x.route_id AND t.fetched_at = x.m
"""


def latest_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each vehicle was last reported: rows at the latest poll per (source, vehicle)."""
    return L.latest_cycle(_positions(spark, folder), by=["source", "vehicle_id"])


LATEST_VEHICLE_POSITIONS_SQL = """
SELECT v.* FROM vehicle_position_log v
JOIN (SELECT source, vehicle_id, max(fetched_at) AS m FROM vehicle_position_log GROUP BY source, vehicle_id) x
  ON v.source = x.source AND v.vehicle_id = x.vehicle_id AND v.fetched_at = x.m
"""


def trip_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The current prediction for every trip: its rows from the latest poll that
    mentioned it; a trip that left the feed keeps its last rows."""
    rows = _trip_updates(spark, folder).where(F.col("trip_id") != "")
    return L.latest_cycle(rows, by=["source", "trip_id"])


TRIP_LATEST_PREDICTIONS_SQL = """
SELECT t.* FROM trip_update_log t
JOIN (SELECT source, trip_id, max(fetched_at) AS m FROM trip_update_log
      WHERE trip_id <> '' GROUP BY source, trip_id) x
  ON t.source = x.source AND t.trip_id = x.trip_id AND t.fetched_at = x.m
"""

ARRIVAL_COLUMNS = [
    "source",
    "fetched_at",
    "trip_id",
    "stop_sequence",
    "stop_id",
    "arrival_time",
    "arrival_delay",
    "departure_time",
    "schedule_relationship",
]


def latest_route_arrivals(spark: SparkSession, folder: str, route: str = "00003") -> DataFrame:
    """Predicted arrivals and delays on one route in each source's latest poll
    (arrival 0 with delay 0 means the arrival was absent)."""
    latest = L.latest_polls(_trip_updates(spark, folder))
    return L.trip_updates_for_route(latest, route).select(ARRIVAL_COLUMNS)


LATEST_ROUTE_ARRIVALS_SQL = f"""
SELECT source, fetched_at, trip_id, stop_sequence, stop_id, arrival_time, arrival_delay,
       departure_time, schedule_relationship
FROM ({LATEST_CYCLE_SQL}) l WHERE route_id = '00003'
"""


def stop_predictions_latest(spark: SparkSession, folder: str, route: str = "00003") -> DataFrame:
    """Predicted arrivals at one stop, any route, in each source's latest poll.

    The stop is the smallest non-empty stop id the given route calls at in those
    polls; it is found and applied as a one-row join, not collected."""
    latest = L.latest_polls(_trip_updates(spark, folder))
    on_route = latest.where((F.col("route_id") == route) & (F.col("stop_id") != ""))
    stop = L.smallest(on_route, "stop_id")
    return L.stop_times_for_stop(latest, stop).select(
        "source",
        "fetched_at",
        "trip_id",
        "route_id",
        "stop_sequence",
        "arrival_time",
        "arrival_delay",
        "departure_time",
        "schedule_relationship",
    )


STOP_PREDICTIONS_LATEST_SQL = f"""
WITH l AS ({LATEST_CYCLE_SQL}),
s AS (SELECT min(stop_id) AS stop_id FROM l WHERE route_id = '00003' AND stop_id <> '')
SELECT source, fetched_at, trip_id, route_id, stop_sequence, arrival_time, arrival_delay,
       departure_time, schedule_relationship
FROM l WHERE stop_id = (SELECT stop_id FROM s)
"""

# --- keyed lookups -----------------------------------------------------------------


def trip_updates_for_route(spark: SparkSession, folder: str, route: str = "00003") -> DataFrame:
    """Everything the trip-update history holds for one route."""
    return L.trip_updates_for_route(_trip_updates(spark, folder), route)


TRIP_UPDATES_FOR_ROUTE_SQL = "SELECT * FROM trip_update_log WHERE route_id = '00003'"


def trip_updates_for_trip(
    spark: SparkSession,
    folder: str,
    route: str = "00003",
    since: str = "2026-02-25 00:00:00",
    until: str = "2026-02-28 00:00:00",
) -> DataFrame:
    """Everything the history holds for one trip within [since, until): the trip
    is the smallest non-empty trip id seen on ``route`` in that window."""
    rows = L.within(_trip_updates(spark, folder), since, until)
    trip = L.smallest(rows.where((F.col("route_id") == route) & (F.col("trip_id") != "")), "trip_id")
    return L.trip_updates_for_trip(rows, trip)


TRIP_UPDATES_FOR_TRIP_SQL = """
WITH w AS (SELECT * FROM trip_update_log
           WHERE fetched_at >= TIMESTAMPTZ '2026-02-25 00:00:00+00'
             AND fetched_at < TIMESTAMPTZ '2026-02-28 00:00:00+00')
SELECT * FROM w WHERE trip_id = (SELECT min(trip_id) FROM w WHERE route_id = '00003' AND trip_id <> '')
"""


def positions_for_route(
    spark: SparkSession, folder: str, route: str = "00003", since: str = "2026-02-26 00:00:00"
) -> DataFrame:
    """Everything the position history holds for one route since a given time."""
    return L.positions_for_route(_positions(spark, folder), route, since=since)


POSITIONS_FOR_ROUTE_SQL = """
SELECT * FROM vehicle_position_log
WHERE route_id = '00003' AND fetched_at >= TIMESTAMPTZ '2026-02-26 00:00:00+00'
"""


def positions_for_vehicle(
    spark: SparkSession,
    folder: str,
    since: str = "2026-02-24 00:00:00",
    until: str = "2026-03-01 00:00:00",
    placeholder: str = "000000",
) -> DataFrame:
    """Everything the position history holds for one vehicle within [since, until):
    the smallest real vehicle id of the window (not the placeholder, and not an
    entity id standing in for a missing vehicle id)."""
    rows = L.within(_positions(spark, folder), since, until)
    real = rows.where((F.col("vehicle_id") != placeholder) & (F.col("vehicle_id") != F.col("entity_id")))
    return L.positions_for_vehicle(rows, L.smallest(real, "vehicle_id"))


POSITIONS_FOR_VEHICLE_SQL = """
WITH w AS (SELECT * FROM vehicle_position_log
           WHERE fetched_at >= TIMESTAMPTZ '2026-02-24 00:00:00+00'
             AND fetched_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')
SELECT * FROM w WHERE vehicle_id =
  (SELECT min(vehicle_id) FROM w WHERE vehicle_id <> '000000' AND vehicle_id <> entity_id)
"""

# --- agencies ------------------------------------------------------------------------


def _kept_routes(spark: SparkSession, folder: str, agency_ids) -> DataFrame:
    return filter_routes_by_agency(read_schedule_table(spark, folder, "gtfs_routes"), agency_ids)


def agency_trip_updates(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Trip-update history restricted to the trips of the chosen agencies' routes;
    trips absent from the schedule never match."""
    trips = trips_of_routes(read_schedule_table(spark, folder, "gtfs_trips"), _kept_routes(spark, folder, agency_ids))
    keys = trips.select(F.col("trip_id").alias("_trip"))
    rows = _trip_updates(spark, folder)
    return rows.join(keys, rows["trip_id"] == keys["_trip"], "left_semi")




AGENCY_TRIP_UPDATES_SQL = f"""
WITH r AS (SELECT {na('route_id')} AS route_id FROM gtfs_routes WHERE {na('agency_id')} = 'NLM'),
t AS (SELECT {na('trip_id')} AS trip_id FROM gtfs_trips
      WHERE {na('route_id')} IN (SELECT route_id FROM r))
SELECT * FROM trip_update_log WHERE trip_id IN (SELECT trip_id FROM t)
"""


def agency_vehicle_positions(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Position history restricted to vehicles on the chosen agencies' routes."""
    keys = _kept_routes(spark, folder, agency_ids).select(F.col("route_id").alias("_route"))
    rows = _positions(spark, folder)
    return rows.join(keys, rows["route_id"] == keys["_route"], "left_semi")


AGENCY_VEHICLE_POSITIONS_SQL = f"""
SELECT * FROM vehicle_position_log WHERE route_id IN
  (SELECT {na('route_id')} FROM gtfs_routes WHERE {na('agency_id')} = 'NLM')
"""


def unscheduled_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Trips in the trip-update history that the static schedule does not know,
    with how often and when they were seen."""
    trips = read_table(spark, folder, "gtfs_trips").select(F.col("trip_id").alias("_trip"))
    rows = _trip_updates(spark, folder).where(F.col("trip_id") != "")
    # Grouped first: the join then meets one row per trip, however often it was polled.
    seen = rows.groupBy("source", "trip_id").agg(
        F.count("*").alias("n_rows"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return seen.join(trips, seen["trip_id"] == trips["_trip"], "left_anti")


UNSCHEDULED_TRIP_UPDATES_SQL = """
SELECT source, trip_id, count(*) AS n_rows, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM trip_update_log
WHERE trip_id <> '' AND trip_id NOT IN (SELECT trip_id FROM gtfs_trips WHERE trip_id IS NOT NULL)
GROUP BY source, trip_id
"""


# --- profiles and quick looks ----------------------------------------------------------


def _profile_sql(table: str, col: str, where: str = "", by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {key}count(*)::BIGINT AS n,
  to_timestamp(floor(avg({col}::HUGEINT))::BIGINT) AS mean,
  to_timestamp(min({col})) AS min,
  to_timestamp(floor(quantile_cont({col}, 0.25))::BIGINT) AS p25,
  to_timestamp(floor(quantile_cont({col}, 0.5))::BIGINT) AS p50,
  to_timestamp(floor(quantile_cont({col}, 0.75))::BIGINT) AS p75,
  to_timestamp(max({col})) AS max
FROM {table} {where} {group}
"""


def arrival_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of predicted arrival times, zeros (absent arrivals) included."""
    return P.arrival_time_profile(_trip_updates(spark, folder))


ARRIVAL_TIME_PROFILE_SQL = _profile_sql("trip_update_log", "arrival_time")


def arrival_time_profile_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, the distribution of predicted arrival times, absent (zero) times left out."""
    return P.arrival_time_profile(_trip_updates(spark, folder), by=["route_id"], skip_zero=True)


ARRIVAL_TIME_PROFILE_BY_ROUTE_SQL = _profile_sql(
    "trip_update_log", "arrival_time", "WHERE arrival_time <> 0", "route_id"
)


def vehicle_freshness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of vehicle-reported timestamps, zeros (absent reports) included."""
    return P.vehicle_freshness_profile(_positions(spark, folder))


VEHICLE_FRESHNESS_PROFILE_SQL = _profile_sql("vehicle_position_log", "timestamp")


def approx_arrival_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """As arrival_time_profile with sketch quartiles (rank error under 0.01%)."""
    return P.arrival_time_profile(_trip_updates(spark, folder), method="approx")


def approx_vehicle_freshness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """As vehicle_freshness_profile with sketch quartiles (rank error under 0.01%)."""
    return P.vehicle_freshness_profile(_positions(spark, folder), method="approx")


def position_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, how far vehicle reports lag the poll that fetched them (seconds)."""
    return P.position_lag_profile(_positions(spark, folder), by=["source"])


POSITION_LAG_PROFILE_SQL = """
WITH l AS (SELECT source, floor(epoch_us(fetched_at) / 1000000)::BIGINT - "timestamp" AS lag
           FROM vehicle_position_log WHERE "timestamp" <> 0)
SELECT source, count(*)::BIGINT AS n, avg(lag::HUGEINT)::DOUBLE AS mean, min(lag) AS min,
  quantile_cont(lag, 0.25) AS p25, quantile_cont(lag, 0.5) AS p50, quantile_cont(lag, 0.75) AS p75,
  max(lag) AS max
FROM l GROUP BY source
"""


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first rows of the trip-update history in a fixed order."""
    return P.preview(
        _trip_updates(spark, folder), n, order_by=["fetched_at", "source", "entity_id", "stop_sequence"]
    )


PREVIEW_SQL = """
SELECT * FROM trip_update_log
ORDER BY fetched_at, source, entity_id, stop_sequence, trip_id, route_id, start_date, stop_id,
  arrival_time, arrival_delay, departure_time, schedule_relationship
LIMIT 20
"""


def iso_fetched_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's fetch time as ISO-8601 text."""
    polls = _trip_updates(spark, folder).select("source", "fetched_at").distinct()
    return polls.select("source", "fetched_at", iso_utc("fetched_at").alias("fetched_at_text"))


ISO_FETCHED_AT_SQL = """
SELECT DISTINCT source, fetched_at,
  strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN epoch_us(fetched_at) % 1000000 = 0 THEN ''
          ELSE '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') END
  || '+00:00' AS fetched_at_text
FROM trip_update_log
"""

STORED_TABLES = {
    "feed_snapshots": None,
    "trip_update_log": None,
    "vehicle_position_log": None,
    "alert_log": None,
    "gtfs_routes": None,
    "gtfs_trips": None,
    "gtfs_stop_times": None,
    "gtfs_stops": None,
}


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each stored table."""
    return P.table_counts({name: read_table(spark, folder, name) for name in STORED_TABLES})


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}')::INTEGER "
    f"AS n_cols FROM {name}"
    for name in STORED_TABLES
)


# --- monitoring ------------------------------------------------------------------------


def route_delay_summary(spark: SparkSession, folder: str, late_after_s: int = 300) -> DataFrame:
    """Per source, route and UTC day of the poll: how many predicted arrivals the
    history holds (absent arrivals left out), their mean and worst delay, and how
    many were later than ``late_after_s`` seconds.  A partial aggregate, so a busy
    route costs one row per task before the shuffle."""
    rows = _trip_updates(spark, folder).where(F.col("arrival_time") != 0)
    return rows.groupBy("source", "route_id", utc_date("fetched_at").alias("day")).agg(
        F.count("*").alias("n_predictions"),
        F.avg("arrival_delay").alias("mean_delay_s"),
        F.max("arrival_delay").alias("max_delay_s"),
        F.count_if(F.col("arrival_delay") > late_after_s).alias("n_late"),
    )


ROUTE_DELAY_SUMMARY_SQL = """
SELECT source, route_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*)::BIGINT AS n_predictions,
  avg(arrival_delay)::DOUBLE AS mean_delay_s, max(arrival_delay) AS max_delay_s,
  count(*) FILTER (WHERE arrival_delay > 300)::BIGINT AS n_late
FROM trip_update_log WHERE arrival_time <> 0
GROUP BY ALL
"""


def stale_vehicle_reports(spark: SparkSession, folder: str, max_lag_s: int = 300) -> DataFrame:
    """Vehicles whose latest poll shows a stale or missing report: the vehicle's
    own timestamp is absent (0) or more than ``max_lag_s`` seconds behind the poll."""
    from transitlake.functions.columns import epoch_seconds

    latest = L.latest_cycle(_positions(spark, folder), by=["source", "vehicle_id"])
    lag = epoch_seconds("fetched_at") - F.col("timestamp")
    return latest.where((F.col("timestamp") == 0) | (lag > max_lag_s)).select(
        "source",
        "vehicle_id",
        "entity_id",
        "route_id",
        "fetched_at",
        "timestamp",
        F.when(F.col("timestamp") != 0, lag).alias("lag_s"),
    )


STALE_VEHICLE_REPORTS_SQL = f"""
SELECT source, vehicle_id, entity_id, route_id, fetched_at, "timestamp",
  CASE WHEN "timestamp" <> 0 THEN floor(epoch_us(fetched_at) / 1000000)::BIGINT - "timestamp" END AS lag_s
FROM ({LATEST_VEHICLE_POSITIONS_SQL}) v
WHERE "timestamp" = 0 OR floor(epoch_us(fetched_at) / 1000000)::BIGINT - "timestamp" > 300
"""
