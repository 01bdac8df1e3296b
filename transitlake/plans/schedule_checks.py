"""Check a static schedule for broken references and impossible times before publishing it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.operators.lookups import stop_sequence_number
from transitlake.operators.schedule import schedule_seconds
from transitlake.plans.sql_text import na
from transitlake.session import scratch_dir
from transitlake.sources.tables import read_schedule_table


def _without_match(lines: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Lines whose id is NULL or not among the known ones."""
    ids = known.select(F.col(known_column).alias("_known")).distinct()
    return lines.join(ids, lines[column] == ids["_known"], "left_anti")


def _out_of_order(stop_times: DataFrame) -> DataFrame:
    """Lines that arrive earlier than a line of the same trip with a smaller sequence number."""
    timed = stop_times.withColumns(
        {"_seq": stop_sequence_number("stop_sequence"), "_arrival": schedule_seconds("arrival_time")}
    ).dropna(subset=["trip_id", "_seq", "_arrival"])
    before = Window.partitionBy("trip_id").orderBy("_seq").rangeBetween(Window.unboundedPreceding, -1)
    latest = timed.withColumn("_latest", F.max("_arrival").over(before))
    return latest.where("_arrival < _latest").drop("_seq", "_arrival", "_latest")


def validate_schedule(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per rule, how many lines of a static schedule were checked and how many break it.

    The failing lines are written, as JSON beside their rule, to the ``quarantine`` folder,
    which must be new.  Repeated lines count each time; a NULL id fails, a NULL parent does not.
    """
    agency, routes, trips, stop_times, stops = (
        read_schedule_table(spark, folder, f"gtfs_{name}")
        for name in ("agency", "routes", "trips", "stop_times", "stops")
    )
    rules = {
        "route_agency": (routes, _without_match(routes, "agency_id", agency, "agency_id")),
        "trip_route": (trips, _without_match(trips, "route_id", routes, "route_id")),
        "stop_time_trip": (stop_times, _without_match(stop_times, "trip_id", trips, "trip_id")),
        "stop_time_stop": (stop_times, _without_match(stop_times, "stop_id", stops, "stop_id")),
        "stop_parent": (
            stops,
            _without_match(stops.where(F.col("parent_station").isNotNull()), "parent_station", stops, "stop_id"),
        ),
        "trip_without_stops": (trips, _without_match(trips, "trip_id", stop_times, "trip_id")),
        "time_order": (stop_times, _out_of_order(stop_times)),
    }
    failing = [
        failed.select(F.lit(rule).alias("rule"), F.to_json(F.struct(*lines.columns)).alias("line"))
        for rule, (lines, failed) in rules.items()
    ]
    quarantine = quarantine or scratch_dir(spark, "schedule-quarantine")
    reduce(DataFrame.unionByName, failing).write.parquet(quarantine)
    checked = reduce(
        DataFrame.unionByName,
        [lines.agg(F.count("*").alias("n_checked")).withColumn("rule", F.lit(rule)) for rule, (lines, _) in rules.items()],
    )
    failed = spark.read.schema("rule string, line string").parquet(quarantine).groupBy("rule").agg(F.count("*").alias("n"))
    return checked.join(failed, "rule", "left").select("rule", "n_checked", F.coalesce("n", F.lit(0)).alias("n_failed"))


def _missing(rule: str, table: str, column: str, known: str, known_column: str, null_fails: bool = True) -> str:
    fails = f"{na(column)} IS NULL OR" if null_fails else f"{na(column)} IS NOT NULL AND"
    ids = f"SELECT {na(known_column)} FROM {known} WHERE {na(known_column)} IS NOT NULL"
    return f"SELECT '{rule}' AS rule, count(*) AS n_checked, count(*) FILTER (WHERE {fails} {na(column)} NOT IN ({ids})) AS n_failed FROM {table}"


VALIDATE_SCHEDULE_SQL = "\nUNION ALL ".join(
    [
        _missing("route_agency", "gtfs_routes", "agency_id", "gtfs_agency", "agency_id"),
        _missing("trip_route", "gtfs_trips", "route_id", "gtfs_routes", "route_id"),
        _missing("stop_time_trip", "gtfs_stop_times", "trip_id", "gtfs_trips", "trip_id"),
        _missing("stop_time_stop", "gtfs_stop_times", "stop_id", "gtfs_stops", "stop_id"),
        _missing("stop_parent", "gtfs_stops", "parent_station", "gtfs_stops", "stop_id", null_fails=False),
        _missing("trip_without_stops", "gtfs_trips", "trip_id", "gtfs_stop_times", "trip_id"),
        """
SELECT 'time_order', (SELECT count(*) FROM gtfs_stop_times), count(*) FILTER (WHERE arrival < latest) FROM (
  SELECT arrival, max(arrival) OVER (PARTITION BY trip_id ORDER BY seq
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM (SELECT trip_id, try_cast(stop_sequence AS BIGINT) AS seq,
               try_cast(split_part(arrival_time, ':', 1) AS BIGINT) * 3600
               + try_cast(split_part(arrival_time, ':', 2) AS BIGINT) * 60
               + try_cast(split_part(arrival_time, ':', 3) AS BIGINT) AS arrival
        FROM gtfs_stop_times)
  WHERE seq IS NOT NULL AND arrival IS NOT NULL)""",
    ]
)
