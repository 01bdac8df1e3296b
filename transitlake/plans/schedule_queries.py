"""Static schedule jobs: agency subsets, lookups and the published schedule.

The schedule tables (``gtfs_routes``, ``gtfs_trips``, ``gtfs_stop_times``,
``gtfs_stops``) hold the CSV text of each member exactly as in the file; jobs
read pandas' NA tokens as NULL, as the schedule reader does for archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import lookups as L
from transitlake.operators import schedule as S
from transitlake.operators.profiles import table_counts
from transitlake.plans.sql_text import na_select
from transitlake.session import scratch_dir
from transitlake.sinks.static_store import read_static_tables, replace_static_tables
from transitlake.sources.tables import read_schedule_table

SOURCE_TABLES = {
    "routes": "gtfs_routes",
    "trips": "gtfs_trips",
    "stop_times": "gtfs_stop_times",
    "stops": "gtfs_stops",
}
ROUTE_COLUMNS = ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type", "route_color"]
TRIP_COLUMNS = ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "block_id"]
STOP_TIME_COLUMNS = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "pickup_type"]
STOP_COLUMNS = ["stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "location_type", "parent_station"]


def schedule_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four schedule tables with NA tokens as NULL."""
    return {name: read_schedule_table(spark, folder, table) for name, table in SOURCE_TABLES.items()}


def _view(table: str, columns: list[str]) -> str:
    return f"(SELECT {na_select(columns)} FROM {table})"


ROUTES_SQL = _view("gtfs_routes", ROUTE_COLUMNS)
TRIPS_SQL = _view("gtfs_trips", TRIP_COLUMNS)
STOP_TIMES_SQL = _view("gtfs_stop_times", STOP_TIME_COLUMNS)
STOPS_SQL = _view("gtfs_stops", STOP_COLUMNS)


def filter_routes_by_agency(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Static routes operated by the chosen agencies."""
    return S.filter_routes_by_agency(read_schedule_table(spark, folder, "gtfs_routes"), agency_ids)


FILTER_ROUTES_BY_AGENCY_SQL = f"SELECT * FROM {ROUTES_SQL} r WHERE agency_id = 'NLM'"


def trips_of_routes(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Static trips that run on the chosen agencies' routes."""
    t = schedule_tables(spark, folder)
    return S.trips_of_routes(t["trips"], S.filter_routes_by_agency(t["routes"], agency_ids))


TRIPS_OF_ROUTES_SQL = f"""
SELECT * FROM {TRIPS_SQL} t
WHERE EXISTS (SELECT 1 FROM ({FILTER_ROUTES_BY_AGENCY_SQL}) r WHERE t.route_id IS NOT DISTINCT FROM r.route_id)
"""


def stop_times_of_trips(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Static stop times of the chosen agencies' trips."""
    t = schedule_tables(spark, folder)
    trips = S.trips_of_routes(t["trips"], S.filter_routes_by_agency(t["routes"], agency_ids))
    return S.stop_times_of_trips(t["stop_times"], trips)


STOP_TIMES_OF_TRIPS_SQL = f"""
SELECT * FROM {STOP_TIMES_SQL} s
WHERE EXISTS (SELECT 1 FROM ({TRIPS_OF_ROUTES_SQL}) t WHERE s.trip_id IS NOT DISTINCT FROM t.trip_id)
"""


def stops_of_stop_times(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Static stops that the chosen agencies' stop times call at."""
    return subset(spark, folder, agency_ids)["stops"]


STOPS_OF_STOP_TIMES_SQL = f"""
SELECT * FROM {STOPS_SQL} p
WHERE EXISTS (SELECT 1 FROM ({STOP_TIMES_OF_TRIPS_SQL}) s WHERE p.stop_id IS NOT DISTINCT FROM s.stop_id)
"""


def subset(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> dict[str, DataFrame]:
    """The four schedule tables cut to the chosen agencies."""
    return S.subset_static_gtfs(schedule_tables(spark, folder), agency_ids)


def subset_static_gtfs(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Rows and columns of each table of the agency subset."""
    return table_counts(subset(spark, folder, agency_ids)).withColumn("n_cols", F.col("n_cols").cast("int"))


def _counts_sql(parts: dict[str, tuple[str, int]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS n_rows, {n_cols}::INTEGER AS n_cols FROM ({sql}) x"
        for name, (sql, n_cols) in parts.items()
    )


SUBSET_STATIC_GTFS_SQL = _counts_sql(
    {
        "routes": (FILTER_ROUTES_BY_AGENCY_SQL, len(ROUTE_COLUMNS)),
        "trips": (TRIPS_OF_ROUTES_SQL, len(TRIP_COLUMNS)),
        "stop_times": (STOP_TIMES_OF_TRIPS_SQL, len(STOP_TIME_COLUMNS)),
        "stops": (STOPS_OF_STOP_TIMES_SQL, len(STOP_COLUMNS)),
    }
)


def trips_for_route(spark: SparkSession, folder: str, route: str = "00003") -> DataFrame:
    """All static trips of one route."""
    return L.trips_for_route(read_schedule_table(spark, folder, "gtfs_trips"), route)


TRIPS_FOR_ROUTE_SQL = f"SELECT * FROM {TRIPS_SQL} t WHERE route_id = '00003'"


def stop_times_for_trip(spark: SparkSession, folder: str, route: str = "00003") -> DataFrame:
    """All static stop times of one trip: the smallest trip id of ``route``."""
    trips = L.trips_for_route(read_schedule_table(spark, folder, "gtfs_trips"), route)
    trip = L.smallest(trips, "trip_id")
    return L.stop_times_for_trip(read_schedule_table(spark, folder, "gtfs_stop_times"), trip)


STOP_TIMES_FOR_TRIP_SQL = f"""
SELECT * FROM {STOP_TIMES_SQL} s
WHERE trip_id = (SELECT min(trip_id) FROM {TRIPS_SQL} t WHERE route_id = '00003')
"""


def stop_times_for_stop(spark: SparkSession, folder: str, stop: str = "0000011") -> DataFrame:
    """All static stop times at one stop."""
    return L.stop_times_for_stop(read_schedule_table(spark, folder, "gtfs_stop_times"), stop)


STOP_TIMES_FOR_STOP_SQL = f"SELECT * FROM {STOP_TIMES_SQL} s WHERE stop_id = '0000011'"


def publish_subset(
    spark: SparkSession, tables: dict[str, DataFrame], store: str, agency_ids, allow_empty: bool = False
) -> DataFrame:
    """Cut ``tables`` to the agencies, publish the four together, and report the
    rows and columns of each stored table as read back.

    The stop-times subset is written once and read back to find the stops, so
    the routes -> trips -> stop times cascade is not computed twice.
    """
    routes = S.filter_routes_by_agency(tables["routes"], agency_ids)
    trips = S.trips_of_routes(tables["trips"], routes)
    replace_static_tables(
        {
            "routes": routes,
            "trips": trips,
            "stop_times": S.stop_times_of_trips(tables["stop_times"], trips),
            "stops": lambda written_stop_times: S.stops_of_stop_times(tables["stops"], written_stop_times),
        },
        store,
        allow_empty=allow_empty,
    )
    stored = read_static_tables(spark, store)
    return table_counts(stored).withColumn("n_cols", F.col("n_cols").cast("int"))


def refresh_static(
    spark: SparkSession, folder: str, agency_ids=("NLM",), store: str | None = None, allow_empty: bool = False
) -> DataFrame:
    """Cut the static schedule to the chosen agencies and replace the four stored
    schedule tables together; reports rows and columns per published table."""
    store = store or scratch_dir(spark, "static-schedule")
    return publish_subset(spark, schedule_tables(spark, folder), store, agency_ids, allow_empty)


REFRESH_STATIC_SQL = SUBSET_STATIC_GTFS_SQL


def refresh_static_from_archives(
    spark: SparkSession,
    archives: DataFrame,
    store: str,
    agency_ids,
    work_dir: str,
    allow_empty: bool = False,
) -> DataFrame:
    """The same refresh, reading the four members from schedule archives
    (``source``, ``path`` rows); archives with different headers are aligned by name."""
    from transitlake.sources.archives import read_gtfs_member

    tables = {
        name: read_gtfs_member(spark, archives, f"{name}.txt", f"{work_dir.rstrip('/')}/{name}")
        for name in SOURCE_TABLES
    }
    return publish_subset(spark, tables, store, agency_ids, allow_empty)
