"""Current-alert jobs over the alert history (``alert_log``).

``alert_log`` holds every flattened alert row of every snapshot, with the feed
positions that order rows within a snapshot.  The current-alerts table is the
last row per (source, entity_id, route_id); route-less rows are kept apart.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import utc_date
from transitlake.operators import alerts as A
from transitlake.operators.lookups import alerts_for_route as lookup_route
from transitlake.operators.lookups import within
from transitlake.operators.schedule import filter_routes_by_agency
from transitlake.plans.sql_text import NA_LIST_SQL
from transitlake.schemas import ALERT_COLUMNS
from transitlake.session import scratch_dir
from transitlake.sinks.alert_store import read_current_alerts, upsert_alerts
from transitlake.sources.tables import read_schedule_table, read_table

ALERT_LOG = "alert_log"


def _alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALERT_LOG).select(
        ALERT_COLUMNS + ["entity_pos", "route_pos"]
    )


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The last row seen per alert key; each route-less row kept as is."""
    return A.current_alerts(_alert_log(spark, folder), null_keys="distinct")


_COLS = ", ".join(ALERT_COLUMNS)

CURRENT_ALERTS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY source, entity_id, route_id
    ORDER BY fetched_at DESC, entity_pos DESC, route_pos DESC NULLS LAST) AS rn
  FROM alert_log WHERE route_id IS NOT NULL) k
WHERE rn = 1
UNION ALL
SELECT {_COLS} FROM alert_log WHERE route_id IS NULL
"""


def current_alerts_merged_null_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts where route-less rows also fold to one row per alert."""
    return A.current_alerts(_alert_log(spark, folder), null_keys="equal")


CURRENT_ALERTS_MERGED_NULL_ROUTES_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY source, entity_id, route_id
    ORDER BY fetched_at DESC, entity_pos DESC, route_pos DESC NULLS LAST) AS rn
  FROM alert_log) k
WHERE rn = 1
"""


def expired_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Current alerts no longer in their source's latest alert snapshot."""
    log = _alert_log(spark, folder)
    return A.expired_alerts(A.current_alerts(log), log)


EXPIRED_ALERTS_SQL = f"""
SELECT c.* FROM ({CURRENT_ALERTS_SQL}) c
JOIN (SELECT source, max(fetched_at) AS m FROM alert_log GROUP BY source) x
  ON c.source = x.source WHERE c.fetched_at < x.m
"""


def agency_current_alerts(spark: SparkSession, folder: str, agency_ids=("NLM",)) -> DataFrame:
    """Current alerts affecting any route of the chosen agencies."""
    routes = filter_routes_by_agency(read_schedule_table(spark, folder, "gtfs_routes"), agency_ids)
    return A.alerts_for_routes(current_alerts(spark, folder), routes)


AGENCY_CURRENT_ALERTS_SQL = f"""
SELECT c.* FROM ({CURRENT_ALERTS_SQL}) c
WHERE c.route_id IN (SELECT route_id FROM gtfs_routes
                     WHERE agency_id = 'NLM' AND route_id NOT IN {NA_LIST_SQL})
"""


def alerts_for_route(spark: SparkSession, folder: str, route: str = "00003") -> DataFrame:
    """Current alerts affecting one route."""
    return lookup_route(current_alerts(spark, folder), route)


ALERTS_FOR_ROUTE_SQL = f"SELECT * FROM ({CURRENT_ALERTS_SQL}) c WHERE route_id = '00003'"


def rebuild_current_alerts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rebuild the stored current-alerts table by replaying the alert history
    through the versioned merge, one UTC day of snapshots per version, in order.

    Merging a day's snapshots at once gives the same table as merging them one
    by one (last write per key is associative; route-less rows are only
    inserted), so each version equals the table as it stood at the end of that
    day.  Only the list of days reaches the driver.
    """
    store = store or scratch_dir(spark, "current-alerts")
    log = _alert_log(spark, folder)
    days = [r["day"] for r in log.select(utc_date("fetched_at").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        # A range of fetch times reaches the scan; a computed day would not.
        upsert_alerts(within(log, since=f"{day} 00:00:00", until=f"{day + timedelta(days=1)} 00:00:00"), store)
    return read_current_alerts(spark, store)


def _numbered_polls(log: DataFrame) -> DataFrame:
    """Each source's polls numbered in order of time: counted within days, plus the days before."""
    polls = log.select("source", "fetched_at", utc_date("fetched_at").alias("day")).distinct()
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = polls.groupBy("source", "day").agg(F.count("*").alias("n"))
    days = days.select("source", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("source", "day").orderBy("fetched_at"))
    return polls.join(days, ["source", "day"]).select("source", "fetched_at", (F.col("before") + in_day).alias("poll"))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each alert was published and withdrawn, and how often its text changed.

    An episode is a run of successive polls of one source that all list the alert; one that
    vanishes for a poll and returns starts a new episode.  ``withdrawn_at`` is the first poll
    without it, NULL while it stands.  Polls are those that listed any alert.
    """
    log = read_table(spark, folder, ALERT_LOG)
    polls = _numbered_polls(log)
    seen = log.join(polls, ["source", "fetched_at"])
    listed = seen.select("source", "entity_id", "poll").distinct()
    # Successive polls keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("source", "entity_id").orderBy("poll"))
    runs = listed.withColumn("run", F.col("poll") - rank)
    episodes = (
        seen.join(runs, ["source", "entity_id", "poll"])
        .groupBy("source", "entity_id", "run")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max("poll").alias("last_poll"),
            (F.max("poll") - F.min("poll") + 1).alias("n_polls"),
            F.count_distinct("route_id").alias("n_routes"),
            F.count_distinct(F.struct("header_text", "description_text")).alias("n_texts"),
        )
    )
    following = polls.select("source", (F.col("poll") - 1).alias("last_poll"), F.col("fetched_at").alias("withdrawn_at"))
    return episodes.join(following, ["source", "last_poll"], "left").select(
        "source", "entity_id", "first_seen", "last_seen", "withdrawn_at", "n_polls", "n_routes", "n_texts"
    )


ALERT_EPISODES_SQL = """
WITH polls AS (
  SELECT source, fetched_at, row_number() OVER (PARTITION BY source ORDER BY fetched_at) AS poll
  FROM (SELECT DISTINCT source, fetched_at FROM alert_log)),
seen AS (
  SELECT a.*, poll, poll - dense_rank() OVER (PARTITION BY a.source, entity_id ORDER BY poll) AS run
  FROM alert_log a JOIN polls p ON a.source = p.source AND a.fetched_at = p.fetched_at),
episodes AS (
  SELECT source, entity_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, max(poll) AS last_poll,
         count(DISTINCT poll) AS n_polls, count(DISTINCT route_id) AS n_routes,
         count(DISTINCT {'h': header_text, 'd': description_text}) AS n_texts
  FROM seen GROUP BY source, entity_id, run)
SELECT e.source, entity_id, first_seen, last_seen, p.fetched_at AS withdrawn_at, n_polls, n_routes, n_texts
FROM episodes e LEFT JOIN polls p ON p.source = e.source AND p.poll = e.last_poll + 1
"""
