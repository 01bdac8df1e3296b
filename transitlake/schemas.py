"""Spark schemas of the payload, message and stored tables.

Realtime tables have fixed schemas; static schedule tables keep whatever text
columns their CSV header names, so only their required key columns are listed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- landed payloads -------------------------------------------------------------

# One landed realtime snapshot: the body of one poll of one feed of one provider.
PAYLOAD_SCHEMA = _struct(
    ("snapshot_id", LongType()),
    ("feed", StringType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("content", BinaryType()),
)

# --- decoded FeedMessage tree ------------------------------------------------------
# Structs mirror the protobuf messages; an absent singular field is NULL, a
# repeated field is an array (empty, never NULL). Enums are int codes.

TRIP_DESCRIPTOR = _struct(
    ("trip_id", StringType()), ("start_date", StringType()), ("route_id", StringType())
)
STOP_TIME_EVENT = _struct(("delay", LongType()), ("time", LongType()))
STOP_TIME_UPDATE = _struct(
    ("stop_sequence", LongType()),
    ("arrival", STOP_TIME_EVENT),
    ("departure", STOP_TIME_EVENT),
    ("stop_id", StringType()),
    ("schedule_relationship", IntegerType()),
)
TRIP_UPDATE = _struct(
    ("trip", TRIP_DESCRIPTOR), ("stop_time_update", ArrayType(STOP_TIME_UPDATE, False))
)
POSITION = _struct(
    ("latitude", FloatType()),
    ("longitude", FloatType()),
    ("bearing", FloatType()),
    ("speed", FloatType()),
)
VEHICLE_DESCRIPTOR = _struct(("id", StringType()), ("label", StringType()))
VEHICLE_POSITION = _struct(
    ("trip", TRIP_DESCRIPTOR),
    ("position", POSITION),
    ("current_stop_sequence", LongType()),
    ("current_status", IntegerType()),
    ("timestamp", LongType()),
    ("vehicle", VEHICLE_DESCRIPTOR),
    ("occupancy_status", IntegerType()),
)
TRANSLATED_STRING = _struct(
    ("translation", ArrayType(_struct(("text", StringType()), ("language", StringType())), False))
)
ENTITY_SELECTOR = _struct(
    ("route_id", StringType()), ("trip", TRIP_DESCRIPTOR), ("stop_id", StringType())
)
ALERT = _struct(
    ("active_period", ArrayType(_struct(("start", LongType()), ("end", LongType())), False)),
    ("informed_entity", ArrayType(ENTITY_SELECTOR, False)),
    ("cause", IntegerType()),
    ("effect", IntegerType()),
    ("header_text", TRANSLATED_STRING),
    ("description_text", TRANSLATED_STRING),
)
FEED_ENTITY = _struct(
    ("id", StringType()),
    ("is_deleted", BooleanType()),
    ("trip_update", TRIP_UPDATE),
    ("vehicle", VEHICLE_POSITION),
    ("alert", ALERT),
)
FEED_HEADER = _struct(
    ("gtfs_realtime_version", StringType()),
    ("incrementality", IntegerType()),
    ("timestamp", LongType()),
)

# Columns decode_feed adds in place of ``content``.
DECODED_FIELDS = [
    StructField("n_bytes", LongType(), True),
    StructField("header", FEED_HEADER, True),
    StructField("entity", ArrayType(FEED_ENTITY, False), True),
    StructField("error", StringType(), True),
]

# --- stored realtime tables ------------------------------------------------------

TRIP_UPDATES_SCHEMA = _struct(
    ("entity_id", StringType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("start_date", StringType()),
    ("stop_sequence", LongType()),
    ("stop_id", StringType()),
    ("arrival_time", LongType()),
    ("arrival_delay", LongType()),
    ("departure_time", LongType()),
    ("schedule_relationship", StringType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
)

VEHICLE_POSITIONS_SCHEMA = _struct(
    ("entity_id", StringType()),
    ("trip_id", StringType()),
    ("route_id", StringType()),
    ("vehicle_id", StringType()),
    ("vehicle_label", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("bearing", DoubleType()),
    ("speed", DoubleType()),
    ("current_stop_sequence", LongType()),
    ("current_status", StringType()),
    ("timestamp", LongType()),
    ("occupancy_status", StringType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
)

# Flattened alert rows, with the feed positions that order writes within a snapshot.
ALERT_ROWS_SCHEMA = _struct(
    ("entity_id", StringType()),
    ("cause", StringType()),
    ("effect", StringType()),
    ("header_text", StringType()),
    ("description_text", StringType()),
    ("route_id", StringType()),
    ("source", StringType()),
    ("fetched_at", TimestampType()),
    ("entity_pos", IntegerType()),
    ("route_pos", IntegerType()),
)

ALERT_COLUMNS = [
    "entity_id",
    "cause",
    "effect",
    "header_text",
    "description_text",
    "route_id",
    "source",
    "fetched_at",
]
CURRENT_ALERTS_SCHEMA = StructType([ALERT_ROWS_SCHEMA[c] for c in ALERT_COLUMNS])

TRIP_UPDATE_COLUMNS = TRIP_UPDATES_SCHEMA.fieldNames()
VEHICLE_POSITION_COLUMNS = VEHICLE_POSITIONS_SCHEMA.fieldNames()

# Static schedule members and the key columns the subset cascade needs.
SCHEDULE_MEMBERS = {
    "routes": ("routes.txt", ["route_id", "agency_id"]),
    "trips": ("trips.txt", ["trip_id", "route_id"]),
    "stop_times": ("stop_times.txt", ["trip_id", "stop_id"]),
    "stops": ("stops.txt", ["stop_id"]),
}
