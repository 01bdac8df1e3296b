"""Ingest landed snapshots into the stored realtime tables.

``ingest_cycle`` is one poll cycle (or a backlog of them) as a batch job: it
decodes the landed payloads of all three feeds, appends trip updates and
vehicle positions to their histories, merges alerts into the current-alerts
table, quarantines undecodable snapshots with their ids, and reports how many
rows each table received.  The same functions back the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.columns import utc_date
from transitlake.operators import realtime as R
from transitlake.plans.realtime_jobs import FEED_KINDS, FLATTENERS, flatten_feed
from transitlake.session import scratch_dir
from transitlake.sinks import history
from transitlake.sinks.alert_store import read_current_alerts, seed_alerts, upsert_alerts
from transitlake.sources.decode import decode_feed
from transitlake.sources.fetch import fetch_and_land
from transitlake.sources.snapshots import landed_payloads
from transitlake.sources.tables import distinct_payloads, read_payloads, read_table, table_path

QUARANTINE = "quarantine"


def write_quarantine(messages: DataFrame, root: str, batch_id: str) -> dict[str, int]:
    """Record undecodable snapshots (ids, feed, source, size, reason) under the
    batch id; returns how many were set aside per feed."""
    bad = R.quarantine_bad_payloads(messages)
    counted = Observation(f"quarantine_{batch_id}".replace("-", "_"))
    path = f"{root.rstrip('/')}/{QUARANTINE}"
    observed = bad.observe(
        counted, *[F.count_if(F.col("feed") == feed).alias(feed) for feed in FEED_KINDS]
    )
    observed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(path)
    return {feed: int(n or 0) for feed, n in counted.get.items()}


def ingest_payloads(
    payloads: DataFrame, root: str, batch_id: str | None = None, null_keys: str = "distinct"
) -> DataFrame:
    """Decode, store and count one batch of landed payloads.

    Every payload belongs to one feed, so each feed is decoded from its own filtered
    scan, straight into its table, and the decoded backlog is never held.  Bad
    snapshots come from a pass that parses every payload but builds no entities.  Only the
    alert rows are kept (memory, then disk) while they are merged.
    Returns (table, n_rows, n_quarantined).
    """
    spark = payloads.sparkSession
    batch_id = batch_id or history.new_batch_id()
    payloads = distinct_payloads(payloads)

    def flattened(feed: str) -> DataFrame:
        own = payloads.where(F.col("feed") == feed)
        return FLATTENERS[feed](decode_feed(own, on_error="record", kinds=(FEED_KINDS[feed],)))

    n_rows = {}
    for feed in ("trip_updates", "vehicle_positions"):
        n_rows[feed] = history.append_history(flattened(feed), root, feed, batch_id)
    alert_rows = flattened("alerts").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows["alerts"] = int(alert_rows.count())
        upsert_alerts(alert_rows, f"{root.rstrip('/')}/alerts", null_keys)
    finally:
        alert_rows.unpersist()
    n_bad = write_quarantine(decode_feed(payloads, on_error="record", kinds=()), root, batch_id)
    report = [(feed, n_rows[feed], n_bad.get(feed, 0)) for feed in FEED_KINDS]
    return spark.createDataFrame(report, "table string, n_rows bigint, n_quarantined bigint")


def seed_store(spark: SparkSession, folder: str, root: str) -> None:
    """Start a store from existing tables: the trip-update and position logs are
    attached as the histories' base (not copied), and the alert log's current
    state becomes the first alerts version.  A store that already holds data keeps it."""
    history.attach_history(spark, root, "trip_updates", table_path(folder, "trip_update_log"))
    history.attach_history(spark, root, "vehicle_positions", table_path(folder, "vehicle_position_log"))
    seed_alerts(read_table(spark, folder, "alert_log"), f"{root.rstrip('/')}/alerts")


def ingest_cycle(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest every landed snapshot into a store seeded from the stored tables;
    reports rows decoded and snapshots quarantined per table."""
    root = root or scratch_dir(spark, "realtime-store")
    seed_store(spark, folder, root)
    return ingest_payloads(read_payloads(spark, folder), root)


def realtime_cycle(endpoints: DataFrame, landing: str, root: str, api_key_env: str | None = None) -> DataFrame:
    """One polling cycle: fetch the endpoints, land the bodies, ingest what this cycle landed.

    Each cycle lands in its own new folder below ``landing``, so cycles on one store never
    ingest a body twice.  If an endpoint fails after its retries, the cycle raises before
    it stores anything; the bodies that landed stay where they are.  Returns per table
    (table, n_landed, n_quarantined, n_rows, n_stored).
    """
    spark = endpoints.sparkSession
    cycle = history.new_batch_id()
    landed_here = f"{landing.rstrip('/')}/{cycle}"
    log = fetch_and_land(endpoints, landed_here, api_key_env)
    failed = log.where(F.col("error").isNotNull()).select("source", "feed", "error").first()
    if failed:
        raise RuntimeError(f"fetching {failed['feed']} of {failed['source']} failed: {failed['error']}")
    n_landed = {r["feed"]: r["count"] for r in log.groupBy("feed").count().collect()}
    ingested = ingest_payloads(landed_payloads(spark, landed_here), root, cycle).collect()
    stored = history.ensure_tables(spark, root)
    report = [
        (r["table"], n_landed.get(r["table"], 0), r["n_quarantined"], r["n_rows"], stored[r["table"]].count())
        for r in ingested
    ]
    return spark.createDataFrame(
        report, "table string, n_landed bigint, n_quarantined bigint, n_rows bigint, n_stored bigint"
    )


def backfill_history(payloads: DataFrame, root: str, days: Sequence[date]) -> DataFrame:
    """Rebuild days (UTC) of the stored history from the landed snapshots, to repair polls that were lost or stored twice.

    Each day then holds exactly the rows of its distinct snapshots; undecodable ones give none.  All days and both tables
    change together, or not at all if the job fails.  A day without a landed snapshot of a table's feed
    keeps that table's rows.  Returns (table, feed_date, n_before, n_after) for all days that have rows.
    """
    spark = payloads.sparkSession
    chosen = reduce(
        Column.__or__,
        [(F.col("fetched_at") >= F.lit(_midnight(day))) & (F.col("fetched_at") < F.lit(_midnight(day + timedelta(1)))) for day in days],
        F.lit(False),
    )
    landed = payloads.where(chosen)
    found = landed.select("feed", utc_date("fetched_at").cast("string").alias("day")).distinct().collect()
    before = {table: history.rows_per_day(spark, root, table) for table in history.HISTORY_SCHEMAS}
    history.replace_days(
        spark, root, {table: (flatten_feed(landed, table), [r["day"] for r in found if r["feed"] == table]) for table in before}
    )
    report = []
    for table, old in before.items():
        new = history.rows_per_day(spark, root, table)
        report += [(table, day, old.get(day, 0), new.get(day, 0)) for day in sorted(old.keys() | new.keys())]
    counts = spark.createDataFrame(report, "table string, day string, n_before bigint, n_after bigint")
    return counts.select("table", F.expr("try_cast(day AS date)").alias("feed_date"), "n_before", "n_after")


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def latest_stored_polls(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each source's most recent poll in a history of the trip-update log and every landed snapshot, found in the
    store's manifest without a pass over the history."""
    root = root or scratch_dir(spark, "trip-update-history")
    append_trip_updates(spark, folder, root)
    return history.latest_stored_polls(spark, root, "trip_updates")


def append_trip_updates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the flattened trip updates of every landed snapshot to a history
    whose base is the trip-update log; returns the history as read back."""
    root = root or scratch_dir(spark, "trip-update-history")
    history.attach_history(spark, root, "trip_updates", table_path(folder, "trip_update_log"))
    history.append_trip_updates(flatten_feed(read_payloads(spark, folder), "trip_updates"), root)
    return history.read_history(spark, root, "trip_updates")


def append_vehicle_positions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the flattened positions of every landed snapshot to a history whose
    base is the position log; returns the history as read back."""
    root = root or scratch_dir(spark, "position-history")
    history.attach_history(spark, root, "vehicle_positions", table_path(folder, "vehicle_position_log"))
    history.append_vehicle_positions(flatten_feed(read_payloads(spark, folder), "vehicle_positions"), root)
    return history.read_history(spark, root, "vehicle_positions")


def upsert_alerts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the alert rows of every landed snapshot into a current-alerts table
    seeded from the alert log; returns the table after the merge."""
    root = root or scratch_dir(spark, "current-alerts")
    seed_alerts(read_table(spark, folder, "alert_log"), root)
    rows = flatten_feed(read_payloads(spark, folder), "alerts").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        upsert_alerts(rows, root)
    finally:
        rows.unpersist()
    return read_current_alerts(spark, root)


def stored_columns(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Make the three realtime tables of a store queryable by name, creating those
    that are missing, and list their columns and row counts as a reader finds them."""
    root = root or scratch_dir(spark, "realtime-tables")
    history.attach_history(spark, root, "trip_updates", table_path(folder, "trip_update_log"))
    history.ensure_tables(spark, root)
    found = []
    for table in history.ensure_tables(spark, root):  # again: nothing changes
        rows = spark.table(table)
        count = rows.count()
        found += [(table, f.name, i, f.dataType.simpleString(), count) for i, f in enumerate(rows.schema.fields, 1)]
    return spark.createDataFrame(found, "table string, column string, position int, type string, n_rows bigint")
