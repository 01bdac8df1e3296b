"""How good the feed's arrival predictions are: against the timetable, and against
what later polls said.

Each job reads ``timetabled_update_log``, the trip-update history of scheduled runs.
A *call* is one run's stop: source, trip, service day, stop sequence and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.operators.lookups import stop_sequence_number
from transitlake.operators.schedule import schedule_seconds
from transitlake.schemas import TRIP_UPDATE_COLUMNS
from transitlake.sources.tables import read_schedule_table, read_table

TIMETABLED_UPDATES = "timetabled_update_log"
CALL = ["source", "trip_id", "start_date", "stop_sequence", "stop_id"]


def prediction_accuracy(spark: SparkSession, folder: str, log: str = TIMETABLED_UPDATES) -> DataFrame:
    """How far arrival predictions were off, by source and lead time in steps of five minutes.

    The last prediction of a call stands for its actual arrival, and every earlier one is
    judged by it.  Calls seen in one poll only give nothing; repeated rows count once.
    The rows are shuffled once, by call; a call has no more rows than polls of its run.
    Errors are counted per distinct value before the quantile, so a busy source stays small.
    """
    rows = read_table(spark, folder, log).select(TRIP_UPDATE_COLUMNS)
    rows = rows.where("arrival_time <> 0 AND trip_id <> '' AND start_date <> '' AND stop_id <> ''")
    distinct = rows.repartition(*CALL).distinct()
    call = Window.partitionBy(*CALL)
    judged = distinct.select(
        "source",
        "fetched_at",
        "arrival_time",
        F.max(F.struct("fetched_at", "arrival_time")).over(call).alias("last"),
    ).where(F.col("fetched_at") < F.col("last.fetched_at"))
    actual = F.col("last.arrival_time")
    lead = actual - F.unix_seconds("fetched_at")
    errors = (
        judged.select(
            "source",
            (F.floor(lead / 300) * 5).cast("long").alias("lead_minutes"),
            (F.col("arrival_time") - actual).alias("error"),
        )
        .groupBy("source", "lead_minutes", "error")
        .agg(F.count("*").alias("times"))
    )
    n = F.sum("times")
    return errors.groupBy("source", "lead_minutes").agg(
        n.alias("n"),
        (F.sum(F.col("error") * F.col("times")) / n).alias("mean_error"),
        (F.sum(F.abs("error") * F.col("times")) / n).alias("mean_abs_error"),
        F.percentile(F.abs("error"), 0.9, F.col("times")).alias("p90_abs_error"),
    )


PREDICTION_ACCURACY_SQL = """
WITH p AS (SELECT DISTINCT * FROM timetabled_update_log
           WHERE arrival_time <> 0 AND trip_id <> '' AND start_date <> '' AND stop_id <> ''),
judged AS (
  SELECT source, fetched_at, arrival_time,
         first(arrival_time) OVER w AS actual, first(fetched_at) OVER w AS last_poll
  FROM p WINDOW w AS (PARTITION BY source, trip_id, start_date, stop_sequence, stop_id
                      ORDER BY fetched_at DESC, arrival_time DESC)),
errors AS (
  SELECT source, 5 * floor((actual - floor(epoch(fetched_at))) / 300)::BIGINT AS lead_minutes,
         arrival_time - actual AS error
  FROM judged WHERE fetched_at < last_poll)
SELECT source, lead_minutes, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
       quantile_cont(abs(error)::DOUBLE, 0.9) AS p90_abs_error
FROM errors GROUP BY source, lead_minutes
"""


def _timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Planned arrivals by (trip, sequence, stop).  Lines that differ only in time count as
    the earliest.  Sequence 0 or stop '' finds a trip's call where only one can be meant."""
    lines = read_schedule_table(spark, folder, "gtfs_stop_times").select(
        F.col("trip_id").alias("_trip"),
        stop_sequence_number("stop_sequence").alias("_seq"),
        F.col("stop_id").alias("_stop"),
        schedule_seconds("arrival_time").alias("_planned"),
    )
    calls = lines.dropna(subset=["_trip", "_seq", "_stop"]).groupBy("_trip", "_seq", "_stop").agg(F.min("_planned").alias("_planned"))
    only = [F.count("*").alias("_n"), F.min("_planned").alias("_planned")]
    by_stop = calls.groupBy("_trip", "_stop").agg(*only, F.min("_seq").alias("_real")).where("_n = 1 AND _real <> 0")
    by_seq = calls.groupBy("_trip", "_seq").agg(*only).where("_n = 1 AND _seq <> 0")
    columns = ["_trip", "_seq", "_stop", "_planned"]
    return (
        calls.unionByName(by_stop.withColumn("_seq", F.lit(0).cast("long")).select(columns))
        .unionByName(by_seq.withColumn("_stop", F.lit("")).select(columns))
        .where(F.col("_planned").isNotNull())
    )


def _trip_zones(spark: SparkSession, folder: str) -> DataFrame:
    trips = read_schedule_table(spark, folder, "gtfs_trips").select("trip_id", "route_id")
    routes = read_schedule_table(spark, folder, "gtfs_routes").select("route_id", "agency_id")
    agencies = read_schedule_table(spark, folder, "gtfs_agency").select("agency_id", "agency_timezone")
    zoned = trips.join(routes, "route_id").join(agencies, "agency_id")
    return zoned.groupBy(F.col("trip_id").alias("_trip")).agg(F.min("agency_timezone").alias("_zone"))


def scheduled_vs_predicted(
    spark: SparkSession, folder: str, log: str = TIMETABLED_UPDATES, default_zone: str = "UTC"
) -> DataFrame:
    """Lateness of the latest prediction for every stop call against the timetable.

    One row per call that the timetable knows at that stop; absent arrivals are left out.
    A prediction without a sequence number or without a stop is matched when the trip has
    only one call that fits.  Timetable times count from noon of the service day, less 12
    hours, in the zone of the trip's agency, or in ``default_zone`` if that is unknown.
    ``arrival_delay`` is the feed's own delay, for comparison.  The latest prediction is a
    partial max, so a busy trip costs one row per call and task before the shuffle.
    """
    rows = read_table(spark, folder, log).where("arrival_time <> 0 AND trip_id <> ''")
    latest = rows.groupBy(*CALL).agg(
        F.max(F.struct("fetched_at", "arrival_time", "arrival_delay", "route_id")).alias("_last")
    )
    plan = _timetable(spark, folder).join(_trip_zones(spark, folder), "_trip", "left")
    same = (
        (latest["trip_id"] == plan["_trip"])
        & (latest["stop_sequence"] == plan["_seq"])
        & (latest["stop_id"] == plan["_stop"])
    )
    day = F.unix_date(F.try_to_timestamp("start_date", F.lit("yyyyMMdd")).cast("date")).cast("long")
    noon = F.to_utc_timestamp(F.timestamp_seconds(day * 86400 + 43200), F.coalesce("_zone", F.lit(default_zone)))
    matched = latest.join(plan, same).withColumn("scheduled_arrival", F.unix_seconds(noon) - 43200 + F.col("_planned"))
    return matched.where(F.col("scheduled_arrival").isNotNull()).select(
        "source",
        "_last.fetched_at",
        "_last.route_id",
        "trip_id",
        "start_date",
        "stop_sequence",
        "stop_id",
        "scheduled_arrival",
        F.col("_last.arrival_time").alias("predicted_arrival"),
        (F.col("_last.arrival_time") - F.col("scheduled_arrival")).alias("lateness_s"),
        "_last.arrival_delay",
    )


def scheduled_vs_predicted_by_route(spark: SparkSession, folder: str, log: str = TIMETABLED_UPDATES) -> DataFrame:
    """Per source and route: matched predictions and their mean and extreme lateness."""
    return (
        scheduled_vs_predicted(spark, folder, log)
        .groupBy("source", "route_id")
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg("lateness_s").alias("mean_lateness_s"),
            F.min("lateness_s").alias("min_lateness_s"),
            F.max("lateness_s").alias("max_lateness_s"),
        )
    )
