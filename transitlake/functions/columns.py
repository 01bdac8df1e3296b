"""Column functions shared by the flatteners, readers and profiles.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.sources.feed_proto import ENUMS

# pandas' default missing-value tokens: a CSV value equal to one of these reads as NULL.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Name a feed uses when an enum field is absent (the protobuf default of each enum).
ENUM_DEFAULTS = {
    "Incrementality": "FULL_DATASET",
    "ScheduleRelationship": "SCHEDULED",
    "VehicleStopStatus": "IN_TRANSIT_TO",
    "Cause": "UNKNOWN_CAUSE",
    "Effect": "UNKNOWN_EFFECT",
}

# Epoch seconds that fit a Spark timestamp (years 0001 to 9999).
_MIN_EPOCH_S = -62135596800
_MAX_EPOCH_S = 253402300799


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_default(c, default) -> Column:
    """An absent protobuf field reads as its type's default: '', 0 or 0.0."""
    return F.coalesce(_as_column(c), F.lit(default))


def _enum_map(enum: str) -> Column:
    pairs = chain.from_iterable((F.lit(code), F.lit(name)) for name, code in ENUMS[enum])
    return F.create_map(*pairs)


def enum_name(c, enum: str, default: bool = True) -> Column:
    """Enum code to name.  An absent or unknown code gives the enum's default name,
    or NULL when ``default`` is False (or the enum has no default)."""
    name = F.try_element_at(_enum_map(enum), _as_column(c))
    fallback = ENUM_DEFAULTS.get(enum) if default else None
    return name if fallback is None else F.coalesce(name, F.lit(fallback))


def occupancy_name(c) -> Column:
    """Occupancy enum name; NULL when absent, 'EMPTY' for an explicit 0."""
    return enum_name(c, "OccupancyStatus", default=False)


def vehicle_id_or_entity(vehicle_id, entity_id) -> Column:
    """The vehicle id, or the entity id when the vehicle id is absent or ''."""
    return F.coalesce(F.nullif(_as_column(vehicle_id), F.lit("")), _as_column(entity_id))


def first_translation(translated) -> Column:
    """Text of the first translation (any language); NULL if there is none.

    A translation without text reads as '' (the protobuf default)."""
    tr = _as_column(translated).getField("translation")
    return F.when(F.size(tr) > 0, F.coalesce(F.get(tr, 0).getField("text"), F.lit("")))


def affected_routes(informed_entity) -> Column:
    """Non-empty ``route_id`` values of an alert's selectors, in order, repeats kept."""
    routes = F.transform(_as_column(informed_entity), lambda s: s.getField("route_id"))
    return F.filter(routes, lambda r: r.isNotNull() & (r != F.lit("")))


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds (possibly fractional) to a UTC timestamp, floored to the second;
    NULL outside the timestamp range instead of an overflow error."""
    seconds = F.floor(_as_column(c))
    return F.when(
        seconds.between(_MIN_EPOCH_S, _MAX_EPOCH_S), F.timestamp_seconds(seconds)
    )


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant (TIMESTAMP_NTZ), whatever the
    session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), _as_column(ts).cast("timestamp_ntz"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))


def utc_timestamp(value) -> Column:
    """An instant from a UTC wall-clock value: text such as '2026-02-26 00:00:00'
    or a naive datetime is read as UTC, whatever the session time zone."""
    wall = (value if isinstance(value, Column) else F.lit(value)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def epoch_seconds(ts) -> Column:
    """A timestamp as whole epoch seconds, floored."""
    return F.floor(F.unix_micros(_as_column(ts)) / F.lit(1_000_000)).cast("long")


def iso_utc(ts) -> Column:
    """A timestamp as ISO-8601 UTC text ending '+00:00', with six fraction digits,
    or none when the microseconds are 0 (Python's ``datetime.isoformat``)."""
    c = _as_column(ts)
    whole = F.date_format(utc_wall_clock(c), "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.when(c.isNotNull(), F.concat(whole, fraction, F.lit("+00:00")))


def widen_float(c) -> Column:
    """float32 to double without rounding: -33.8688f becomes -33.86880111694336."""
    return _as_column(c).cast("double")


def null_if_na(c) -> Column:
    """NULL for values equal to a pandas NA token, else the text unchanged."""
    col = _as_column(c)
    return F.when(~col.isin(NA_TOKENS), col)


def stamp_fetched_at(df, at=None):
    """Give every row of a batch one fetch instant: ``at`` or the current time."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("fetched_at", value)
