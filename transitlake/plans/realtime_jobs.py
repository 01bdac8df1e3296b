"""Jobs over landed realtime payloads (``feed_snapshots``).

Each landed file is one poll of one feed.  A file may land twice (identical
rows with the same ``snapshot_id``); every job counts a snapshot once.  Jobs
that emit feed rows drop the extra copies before decoding (found from a narrow
scan, see ``distinct_payloads``); jobs that only report on snapshots decode
every copy and de-duplicate their small status rows.  Neither shuffles payload
bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import realtime as R
from transitlake.sources.decode import decode_feed
from transitlake.sources.tables import distinct_payloads, read_payloads

# Entity kind each realtime feed carries, and the flattener for it.
FEED_KINDS = {"trip_updates": "trip_update", "vehicle_positions": "vehicle", "alerts": "alert"}
FLATTENERS = {
    "trip_updates": R.flatten_trip_updates,
    "vehicle_positions": R.flatten_vehicle_positions,
    "alerts": R.flatten_alerts,
}


def decoded(payloads: DataFrame, feed: str, on_error: str = "record") -> DataFrame:
    """Distinct snapshots of one feed, decoded for that feed's entity kind."""
    rows = distinct_payloads(payloads.where(payloads["feed"] == feed))
    return decode_feed(rows, on_error=on_error, kinds=(FEED_KINDS[feed],))


def flatten_feed(payloads: DataFrame, feed: str) -> DataFrame:
    """The flattened rows of every decodable snapshot of one feed."""
    return FLATTENERS[feed](decoded(payloads, feed))


def decode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed snapshot as a FeedMessage tree; undecodable ones keep
    their reason in ``error`` and an empty entity list."""
    return decode_feed(distinct_payloads(read_payloads(spark, folder)), on_error="record")


def flatten_trip_updates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stop-time update of every trip-update snapshot."""
    return flatten_feed(read_payloads(spark, folder), "trip_updates")


def flatten_vehicle_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity of every vehicle-position snapshot."""
    return flatten_feed(read_payloads(spark, folder), "vehicle_positions")


def flatten_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alert and affected route of every alert snapshot."""
    return flatten_feed(read_payloads(spark, folder), "alerts")


def _decode_all(spark: SparkSession, folder: str) -> DataFrame:
    # Header and entity count only: no entity bodies are materialised.
    return decode_feed(read_payloads(spark, folder), on_error="record", kinds=())


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per decodable snapshot: size, header fields and entity count."""
    summary = R.feed_summary(_decode_all(spark, folder))
    return summary.dropDuplicates(["snapshot_id"])


FEED_SUMMARY_COLUMNS = [
    "snapshot_id",
    "feed",
    "source",
    "fetched_at",
    "n_bytes",
    "gtfs_realtime_version",
    "incrementality",
    "header_timestamp",
    "n_entities",
]


def first_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The first raw entity of each snapshot as JSON, for inspection."""
    messages = decode_feed(distinct_payloads(read_payloads(spark, folder)), on_error="record")
    return R.first_entity(messages)


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose content is not a complete feed message."""
    bad = R.quarantine_bad_payloads(_decode_all(spark, folder))
    return bad.drop("error").dropDuplicates(["snapshot_id"])


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and feed: snapshots, fetch and landing times, empty and bad counts."""
    return R.feed_freshness(R.snapshot_status(_decode_all(spark, folder)))
