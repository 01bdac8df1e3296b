"""Check the stored realtime history against the static schedule and against itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.session import scratch_dir
from transitlake.sources.tables import read_table

# Per rule, the log rows that it applies to. An absent value is stored as '' or 0.
UPDATE_RULES = {
    "trip_unknown": "trip_id <> ''",
    "stop_unknown": "stop_id <> ''",
    "trip_route": "trip_id <> '' AND route_id <> '' AND routes IS NOT NULL",
    "departure_first": "departure_time <> 0 AND arrival_time <> 0",
    "stop_order": "arrival_time <> 0 AND source <> '' AND entity_id <> '' AND trip_id <> '' AND stop_sequence <> 0",
}
POSITION_RULES = {
    "vehicle_trip_unknown": "trip_id <> ''",
    "report_ahead": "timestamp <> 0",
}
# Per rule, which of those rows break it.
BROKEN = {
    "trip_unknown": "routes IS NULL",
    "stop_unknown": "known_stop IS NULL",
    "trip_route": "NOT array_contains(routes, route_id)",
    "departure_first": "departure_time < arrival_time",
    "stop_order": "arrival_time < latest_before",
    "vehicle_trip_unknown": "routes IS NULL",
    "report_ahead": "timestamp_seconds(timestamp) > fetched_at",
}


def _failing(rows: DataFrame, columns: list[str], rules: dict[str, str]) -> DataFrame:
    """One row per log row and rule that it breaks, with the log row as JSON."""
    broken = F.array_compact(F.array(*[F.when(F.expr(f"({applies}) AND ({BROKEN[rule]})"), F.lit(rule)) for rule, applies in rules.items()]))
    return rows.select("source", F.explode(broken).alias("rule"), F.to_json(F.struct(*columns)).alias("line"))


def _checked(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per source and rule, how many rows the rule applies to: one row per source and task crosses the shuffle."""
    counts = rows.groupBy("source").agg(*[F.count_if(F.expr(applies)).alias(rule) for rule, applies in rules.items()])
    return counts.unpivot("source", list(rules), "rule", "n_checked").where("n_checked > 0")


def validate_realtime(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per source and rule, how many rows of the stored history were checked and how many break it.

    The rules find trips and stops that the schedule lacks, trips on another route than planned, departures before the
    arrival, arrivals before that of an earlier stop in the same poll, and vehicle reports from the future.  A rule
    applies only where all values it needs are present.  The failing rows are written, as JSON beside their source and
    rule, to the ``quarantine`` folder, which must be new.  Repeated rows count each time.
    """
    updates = read_table(spark, folder, "trip_update_log")
    positions = read_table(spark, folder, "vehicle_position_log")
    trips = read_table(spark, folder, "gtfs_trips").groupBy("trip_id").agg(F.collect_set("route_id").alias("routes"))
    stops = read_table(spark, folder, "gtfs_stops").select("stop_id", F.lit(True).alias("known_stop")).distinct()

    poll_of_trip = Window.partitionBy("source", "fetched_at", "entity_id", "trip_id").orderBy("stop_sequence")
    before = poll_of_trip.rangeBetween(Window.unboundedPreceding, -1)
    ordered = F.when(F.expr(UPDATE_RULES["stop_order"]), F.col("arrival_time"))
    planned = updates.join(trips, "trip_id", "left")
    judged = planned.join(stops, "stop_id", "left").withColumn("latest_before", F.max(ordered).over(before))
    located = positions.join(trips, "trip_id", "left")

    quarantine = quarantine or scratch_dir(spark, "history-quarantine")
    failing = [_failing(judged, updates.columns, UPDATE_RULES), _failing(located, positions.columns, POSITION_RULES)]
    reduce(DataFrame.unionByName, failing).write.parquet(quarantine)
    failed = spark.read.schema("source string, rule string, line string").parquet(quarantine)
    failed = failed.groupBy("source", "rule").agg(F.count("*").alias("n"))
    checked = _checked(planned, UPDATE_RULES).unionByName(_checked(positions, POSITION_RULES))
    return checked.join(failed, ["source", "rule"], "left").select(
        "source", "rule", "n_checked", F.coalesce("n", F.lit(0)).alias("n_failed")
    )


VALIDATE_REALTIME_SQL = """
WITH timed AS (
  SELECT source, arrival_time,
         max(arrival_time) OVER (PARTITION BY source, fetched_at, entity_id, trip_id ORDER BY stop_sequence
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM trip_update_log
  WHERE arrival_time <> 0 AND source <> '' AND entity_id <> '' AND trip_id <> '' AND stop_sequence <> 0),
judged AS (
  SELECT source, 'trip_unknown' AS rule, trip_id NOT IN (SELECT trip_id FROM gtfs_trips) AS failed
  FROM trip_update_log WHERE trip_id <> ''
  UNION ALL
  SELECT source, 'stop_unknown', stop_id NOT IN (SELECT stop_id FROM gtfs_stops) FROM trip_update_log WHERE stop_id <> ''
  UNION ALL
  SELECT source, 'trip_route', (trip_id, route_id) NOT IN (SELECT (trip_id, route_id) FROM gtfs_trips)
  FROM trip_update_log WHERE trip_id <> '' AND route_id <> '' AND trip_id IN (SELECT trip_id FROM gtfs_trips)
  UNION ALL
  SELECT source, 'departure_first', departure_time < arrival_time
  FROM trip_update_log WHERE departure_time <> 0 AND arrival_time <> 0
  UNION ALL
  SELECT source, 'stop_order', coalesce(arrival_time < latest, false) FROM timed
  UNION ALL
  SELECT source, 'vehicle_trip_unknown', trip_id NOT IN (SELECT trip_id FROM gtfs_trips)
  FROM vehicle_position_log WHERE trip_id <> ''
  UNION ALL
  SELECT source, 'report_ahead', "timestamp" > epoch_us(fetched_at) / 1000000.0
  FROM vehicle_position_log WHERE "timestamp" <> 0)
SELECT source, rule, count(*) AS n_checked, count(*) FILTER (WHERE failed) AS n_failed FROM judged GROUP BY source, rule
"""
