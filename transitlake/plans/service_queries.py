"""How passengers experienced the service: headways, delays at the vehicles, and the effect of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.plans.alert_queries import ALERT_EPISODES_SQL, ALERT_LOG, alert_episodes
from transitlake.plans.prediction_queries import TIMETABLED_UPDATES
from transitlake.schemas import TRIP_UPDATE_COLUMNS, VEHICLE_POSITION_COLUMNS
from transitlake.sources.tables import read_table

HOUR_S = 3600
DAY_US = 24 * HOUR_S * 1_000_000


def headway_regularity(spark: SparkSession, folder: str, log: str = TIMETABLED_UPDATES) -> DataFrame:
    """How evenly each route's vehicles follow one another, and how long passengers wait because of it.

    The last prediction of a call stands for its actual arrival.  A headway is the time between two successive arrivals
    of a route at one stop on one service day.  ``mean_wait`` is the mean wait of passengers who come at random times:
    long gaps catch more of them, so uneven headways raise it.  It is NULL where all vehicles came at once.  The last
    predictions are a partial maximum, and the windows hold one route's calls at one stop and day.
    """
    rows = read_table(spark, folder, log)
    rows = rows.where("arrival_time <> 0 AND route_id <> '' AND trip_id <> '' AND start_date <> '' AND stop_id <> ''")
    calls = rows.groupBy("source", "route_id", "trip_id", "start_date", "stop_sequence", "stop_id").agg(
        F.max(F.struct("fetched_at", "arrival_time"))["arrival_time"].alias("arrival")
    )
    at_stop = Window.partitionBy("source", "route_id", "stop_id", "start_date").orderBy("arrival")
    headways = calls.withColumn("headway", F.col("arrival") - F.lag("arrival").over(at_stop)).dropna(subset=["headway"])
    seconds = F.col("headway").cast("double")
    return headways.groupBy("source", "route_id").agg(
        F.count("*").alias("n_headways"),
        F.avg("headway").alias("mean_headway"),
        F.max("headway").alias("max_headway"),
        F.try_divide(F.sum(seconds * seconds), 2 * F.sum(seconds)).alias("mean_wait"),
    )


HEADWAY_REGULARITY_SQL = """
WITH calls AS (
  SELECT source, route_id, start_date, stop_id,
         arg_max(arrival_time, {'t': fetched_at, 'a': arrival_time}) AS arrival
  FROM timetabled_update_log
  WHERE arrival_time <> 0 AND route_id <> '' AND trip_id <> '' AND start_date <> '' AND stop_id <> ''
  GROUP BY source, route_id, trip_id, start_date, stop_sequence, stop_id),
headways AS (
  SELECT source, route_id,
         arrival - lag(arrival) OVER (PARTITION BY source, route_id, stop_id, start_date ORDER BY arrival) AS h
  FROM calls)
SELECT source, route_id, count(*) AS n_headways, avg(h) AS mean_headway, max(h) AS max_headway,
       CASE WHEN sum(h) > 0 THEN sum(h * h)::DOUBLE / (2 * sum(h))::DOUBLE END AS mean_wait
FROM headways WHERE h IS NOT NULL GROUP BY source, route_id
"""


def positions_with_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle position with the delay and next stop that its trip's latest prediction held at that moment.

    Only predictions of the hour before count, because trip ids return every day.  A poll is sorted into its own clock
    hour and the next one, so a position finds all it needs in its own hour, and a window holds one trip's rows of two hours
    however long the history is.  Without such a poll, or without a stop ahead in it, the columns are NULL.
    """
    trip = ["source", "trip_id"]
    hour = F.floor(F.unix_seconds("fetched_at") / HOUR_S)
    ahead = F.when(F.col("arrival_time") != 0, F.struct("stop_sequence", "arrival_time", "arrival_delay", "stop_id"))
    polls = (
        read_table(spark, folder, "trip_update_log")
        .where("trip_id <> ''")
        .groupBy(*trip, "fetched_at")
        .agg(F.collect_set(ahead).alias("calls"))
        .withColumn("hour", F.explode(F.array(hour, hour + 1)))
        .withColumn("poll", F.struct("fetched_at", "calls"))
    )
    positions = read_table(spark, folder, "vehicle_position_log").where("trip_id <> ''").select(VEHICLE_POSITION_COLUMNS)
    both = positions.withColumns({"hour": hour, "is_position": F.lit(True)}).unionByName(
        polls.drop("calls"), allowMissingColumns=True
    )
    # Rows of the same instant are peers: a poll counts for positions fetched with it.
    until_now = Window.partitionBy(*trip, "hour").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.col("poll.fetched_at")).over(until_now)
    found = both.withColumns({"predicted_at": latest, "last": F.last("poll", ignorenulls=True).over(until_now)}).where("is_position")
    recent = F.unix_micros("fetched_at") - F.unix_micros("predicted_at") <= HOUR_S * 1_000_000
    following = F.filter("last.calls", lambda call: call["stop_sequence"] >= F.col("current_stop_sequence"))
    found = found.withColumn("next", F.when(recent, F.array_min(following)))
    return found.select(
        "source",
        "fetched_at",
        "entity_id",
        "vehicle_id",
        "trip_id",
        "lat",
        "lon",
        F.when(recent, F.col("predicted_at")).alias("predicted_at"),
        F.col("next.stop_id").alias("next_stop_id"),
        F.col("next.arrival_time").alias("next_arrival_time"),
        F.col("next.arrival_delay").alias("delay"),
    )


POSITIONS_WITH_DELAY_SQL = """
WITH positions AS (SELECT row_number() OVER () AS n, * FROM vehicle_position_log WHERE trip_id <> ''),
latest AS (
  SELECT n, max(u.fetched_at) AS predicted_at
  FROM positions p JOIN (SELECT DISTINCT source, trip_id, fetched_at FROM trip_update_log) u
    ON u.source = p.source AND u.trip_id = p.trip_id
   AND u.fetched_at <= p.fetched_at AND u.fetched_at >= p.fetched_at - INTERVAL 1 HOUR
  GROUP BY n),
ahead AS (
  SELECT n, u.stop_id, u.arrival_time, u.arrival_delay,
         row_number() OVER (PARTITION BY n ORDER BY u.stop_sequence, u.arrival_time, u.arrival_delay, u.stop_id) AS nth
  FROM positions p JOIN latest USING (n) JOIN trip_update_log u
    ON u.source = p.source AND u.trip_id = p.trip_id AND u.fetched_at = predicted_at
   AND u.arrival_time <> 0 AND u.stop_sequence >= p.current_stop_sequence)
SELECT source, fetched_at, entity_id, vehicle_id, trip_id, lat, lon, predicted_at,
       a.stop_id AS next_stop_id, a.arrival_time AS next_arrival_time, a.arrival_delay AS delay
FROM positions LEFT JOIN latest USING (n) LEFT JOIN (FROM ahead WHERE nth = 1) a USING (n)
"""


def alert_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Whether arrivals on an alert's routes were later while the alert stood than on the day before it.

    One row per alert episode (see ``alert_episodes``) and route that it names.  Arrivals are summed up per route and poll
    first.  Running totals at an episode's three instants then give its sums, so the work grows with polls and episodes, not
    with their product, and a busy route costs one row per poll.
    """
    route = ["source", "route_id"]
    listed = read_table(spark, folder, ALERT_LOG).where("route_id IS NOT NULL")
    listed = listed.select("source", "entity_id", "route_id", F.col("fetched_at").alias("seen")).distinct()
    episodes = alert_episodes(spark, folder).select("source", "entity_id", "first_seen", "last_seen", "withdrawn_at")
    named = episodes.join(listed, ["source", "entity_id"]).where("seen BETWEEN first_seen AND last_seen").drop("seen", "last_seen").distinct()

    arrivals = read_table(spark, folder, "trip_update_log").where("arrival_time <> 0").select(TRIP_UPDATE_COLUMNS).distinct()
    polls = arrivals.groupBy(*route, F.unix_micros("fetched_at").alias("at")).agg(
        F.count("*").alias("n"), F.sum("arrival_delay").alias("delay")
    )
    start, end_of_time = F.unix_micros("first_seen"), F.lit(2**62)
    instants = F.array(
        F.struct(F.lit("day_before").alias("name"), (start - DAY_US).alias("at")),
        F.struct(F.lit("start").alias("name"), start.alias("at")),
        F.struct(F.lit("end").alias("name"), F.coalesce(F.unix_micros("withdrawn_at"), end_of_time).alias("at")),
    )
    marks = named.select("*", F.inline(instants))
    earlier = Window.partitionBy(*route).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    totals = (
        marks.unionByName(polls, allowMissingColumns=True)
        .withColumns({f"{c}_so_far": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "delay")})
        .where("name IS NOT NULL")
    )

    def between(column: str, first: str, last: str):
        at = {name: F.sum(F.when(F.col("name") == name, F.col(f"{column}_so_far"))) for name in (first, last)}
        return at[last] - at[first]

    sums = totals.groupBy("source", "entity_id", "route_id", "first_seen", "withdrawn_at").agg(
        between("n", "start", "end").alias("n_during"),
        between("delay", "start", "end").alias("sum_during"),
        between("n", "day_before", "start").alias("n_before"),
        between("delay", "day_before", "start").alias("sum_before"),
    )
    return sums.select(
        "source",
        "entity_id",
        "route_id",
        "first_seen",
        "withdrawn_at",
        "n_during",
        F.try_divide("sum_during", "n_during").alias("delay_during"),
        "n_before",
        F.try_divide("sum_before", "n_before").alias("delay_before"),
    )


ALERT_IMPACT_SQL = f"""
WITH episodes AS ({ALERT_EPISODES_SQL}),
named AS (
  SELECT DISTINCT e.source, e.entity_id, a.route_id, first_seen, withdrawn_at
  FROM episodes e JOIN alert_log a ON a.source = e.source AND a.entity_id = e.entity_id
   AND a.fetched_at BETWEEN first_seen AND last_seen
  WHERE a.route_id IS NOT NULL),
arrivals AS (SELECT DISTINCT * FROM trip_update_log WHERE arrival_time <> 0),
found AS (
  SELECT n.*, arrival_delay, u.fetched_at >= first_seen AS during
  FROM named n LEFT JOIN arrivals u ON u.source = n.source AND u.route_id = n.route_id
   AND u.fetched_at >= first_seen - INTERVAL 24 HOUR AND (withdrawn_at IS NULL OR u.fetched_at < withdrawn_at))
SELECT source, entity_id, route_id, first_seen, withdrawn_at,
       count(*) FILTER (WHERE during) AS n_during, avg(arrival_delay) FILTER (WHERE during) AS delay_during,
       count(*) FILTER (WHERE NOT during) AS n_before, avg(arrival_delay) FILTER (WHERE NOT during) AS delay_before
FROM found GROUP BY ALL
"""
