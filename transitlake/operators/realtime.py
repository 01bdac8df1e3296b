"""Flatten decoded GTFS-Realtime messages into the stored realtime tables,
and summarise snapshots for feed-health monitoring.

Every function takes the output of ``decode_feed`` (one row per payload, with
``source``, ``fetched_at`` and the nested ``entity`` array) and returns a plain
DataFrame built from native expressions: ``explode`` / ``posexplode`` for the
repeated fields, ``coalesce`` for protobuf defaults, map lookups for enum names.
Undecodable payloads carry an empty entity list, so they give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import (
    affected_routes,
    enum_name,
    first_translation,
    occupancy_name,
    vehicle_id_or_entity,
    widen_float,
    with_default,
)


def _d(c, default, defaults: bool):
    return with_default(c, default) if defaults else F.col(c) if isinstance(c, str) else c


def flatten_trip_updates(messages: DataFrame, defaults: bool = True) -> DataFrame:
    """One row per stop-time update of every entity; an entity without a trip update
    or without stop updates gives no row.  Absent strings read as '', absent numbers
    as 0 (so an absent arrival looks on time) unless ``defaults`` is False."""
    e = messages.select("source", "fetched_at", F.explode("entity").alias("e"))
    u = e.select(
        "source",
        "fetched_at",
        F.col("e.id").alias("entity_id"),
        F.col("e.trip_update.trip").alias("trip"),
        F.explode("e.trip_update.stop_time_update").alias("u"),
    )
    return u.select(
        _d("entity_id", "", defaults).alias("entity_id"),
        _d(F.col("trip.trip_id"), "", defaults).alias("trip_id"),
        _d(F.col("trip.route_id"), "", defaults).alias("route_id"),
        _d(F.col("trip.start_date"), "", defaults).alias("start_date"),
        _d(F.col("u.stop_sequence"), 0, defaults).alias("stop_sequence"),
        _d(F.col("u.stop_id"), "", defaults).alias("stop_id"),
        _d(F.col("u.arrival.time"), 0, defaults).alias("arrival_time"),
        _d(F.col("u.arrival.delay"), 0, defaults).alias("arrival_delay"),
        _d(F.col("u.departure.time"), 0, defaults).alias("departure_time"),
        enum_name(F.col("u.schedule_relationship"), "ScheduleRelationship", defaults).alias(
            "schedule_relationship"
        ),
        "source",
        "fetched_at",
    )


def flatten_vehicle_positions(messages: DataFrame, defaults: bool = True) -> DataFrame:
    """One row per entity, whatever it holds; an entity without a vehicle gives a
    row of defaults.  The vehicle id falls back to the entity id when absent or ''.
    Coordinates are float32 widened exactly to double."""
    e = messages.select("source", "fetched_at", F.explode("entity").alias("e"))
    v = F.col("e.vehicle")
    p = v.getField("position")
    return e.select(
        _d(F.col("e.id"), "", defaults).alias("entity_id"),
        _d(v.getField("trip").getField("trip_id"), "", defaults).alias("trip_id"),
        _d(v.getField("trip").getField("route_id"), "", defaults).alias("route_id"),
        vehicle_id_or_entity(
            v.getField("vehicle").getField("id"), with_default(F.col("e.id"), "")
        ).alias("vehicle_id"),
        _d(v.getField("vehicle").getField("label"), "", defaults).alias("vehicle_label"),
        _d(widen_float(p.getField("latitude")), 0.0, defaults).alias("lat"),
        _d(widen_float(p.getField("longitude")), 0.0, defaults).alias("lon"),
        _d(widen_float(p.getField("bearing")), 0.0, defaults).alias("bearing"),
        _d(widen_float(p.getField("speed")), 0.0, defaults).alias("speed"),
        _d(v.getField("current_stop_sequence"), 0, defaults).alias("current_stop_sequence"),
        enum_name(v.getField("current_status"), "VehicleStopStatus", defaults).alias(
            "current_status"
        ),
        _d(v.getField("timestamp"), 0, defaults).alias("timestamp"),
        occupancy_name(v.getField("occupancy_status")).alias("occupancy_status"),
        "source",
        "fetched_at",
    )


def flatten_alerts(messages: DataFrame, defaults: bool = True) -> DataFrame:
    """One row per alert entity and affected route, in feed order.

    The route list is the non-empty ``informed_entity.route_id`` values, repeats
    kept; an empty list (or an entity of another kind) gives one row with a NULL
    route.  Texts are the first translation.  ``entity_pos`` and ``route_pos``
    (positions from 0) order writes within one snapshot for the current-alerts merge.
    """
    e = messages.select("source", "fetched_at", F.posexplode("entity").alias("entity_pos", "e"))
    a = F.col("e.alert")
    # Texts are computed once per entity, before the routes fan the rows out.
    per_entity = e.select(
        _d(F.col("e.id"), "", defaults).alias("entity_id"),
        enum_name(a.getField("cause"), "Cause", defaults).alias("cause"),
        enum_name(a.getField("effect"), "Effect", defaults).alias("effect"),
        first_translation(a.getField("header_text")).alias("header_text"),
        first_translation(a.getField("description_text")).alias("description_text"),
        affected_routes(a.getField("informed_entity")).alias("routes"),
        "source",
        "fetched_at",
        "entity_pos",
    )
    return per_entity.select(
        "entity_id",
        "cause",
        "effect",
        "header_text",
        "description_text",
        F.posexplode_outer("routes").alias("route_pos", "route_id"),
        "source",
        "fetched_at",
        "entity_pos",
    ).select(
        "entity_id",
        "cause",
        "effect",
        "header_text",
        "description_text",
        "route_id",
        "source",
        "fetched_at",
        "entity_pos",
        "route_pos",
    )


def feed_summary(messages: DataFrame) -> DataFrame:
    """Per decodable snapshot: payload size, header fields and entity count.

    Expects one row per snapshot (see ``distinct_snapshots``)."""
    return messages.where(F.col("error").isNull()).select(
        "snapshot_id",
        "feed",
        "source",
        "fetched_at",
        "n_bytes",
        F.col("header.gtfs_realtime_version").alias("gtfs_realtime_version"),
        F.col("header.incrementality").alias("incrementality"),
        F.col("header.timestamp").alias("header_timestamp"),
        F.size("entity").alias("n_entities"),
    )


def first_entity(messages: DataFrame) -> DataFrame:
    """The first raw entity of each snapshot as JSON; NULL when the feed is empty."""
    return messages.select(
        "snapshot_id",
        "feed",
        "source",
        "fetched_at",
        "error",
        F.to_json(F.get("entity", 0)).alias("first_entity"),
    )


def quarantine_bad_payloads(messages: DataFrame) -> DataFrame:
    """Snapshots whose content is not a complete feed message, with the reason."""
    return messages.where(F.col("error").isNotNull()).select(
        "snapshot_id", "feed", "source", "fetched_at", "n_bytes", "error"
    )


def snapshot_status(messages: DataFrame) -> DataFrame:
    """A small per-payload status row: decodable or not, and how many entities.

    Copies of one snapshot are identical, so de-duplicating these narrow rows is
    as good as de-duplicating the payloads and avoids shuffling payload bytes."""
    return messages.select(
        "snapshot_id",
        "feed",
        "source",
        "fetched_at",
        "landed_at",
        "n_bytes",
        F.col("error").isNotNull().alias("undecodable"),
        F.when(F.col("error").isNull(), F.size("entity")).alias("n_entities"),
    ).dropDuplicates(["snapshot_id"])


def feed_freshness(status: DataFrame) -> DataFrame:
    """Per source and feed: snapshots landed, first and last fetch, last landing,
    and how many were empty or undecodable.  Takes ``snapshot_status`` rows."""
    return status.groupBy("source", "feed").agg(
        F.count("*").alias("n_snapshots"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_if(~F.col("undecodable") & (F.col("n_entities") == 0)).alias("n_empty"),
        F.count_if(F.col("undecodable")).alias("n_undecodable"),
    )
