"""The GTFS-Realtime message types this library reads, declared in Python.

No compiled ``gtfs-realtime.proto`` bindings are needed: the message classes are
built at import time from the declarations below with ``descriptor_pb2``, so
executors only need the protobuf runtime.  Only the fields the library reads are
declared; every other field a feed carries is skipped by the parser as unknown.

The file is proto2, so enums are closed: a code outside an enum is kept by the
parser as an unknown field and the enum field reads as absent.
"""

from __future__ import annotations

from functools import lru_cache

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

PACKAGE = "transit_realtime"

# GTFS-Realtime enums: (enum name, [(value name, code), ...]) in code order.
ENUMS = {
    "Incrementality": [("FULL_DATASET", 0), ("DIFFERENTIAL", 1)],
    "ScheduleRelationship": [
        ("SCHEDULED", 0),
        ("SKIPPED", 1),
        ("NO_DATA", 2),
        ("UNSCHEDULED", 3),
    ],
    "VehicleStopStatus": [("INCOMING_AT", 0), ("STOPPED_AT", 1), ("IN_TRANSIT_TO", 2)],
    "OccupancyStatus": [
        ("EMPTY", 0),
        ("MANY_SEATS_AVAILABLE", 1),
        ("FEW_SEATS_AVAILABLE", 2),
        ("STANDING_ROOM_ONLY", 3),
        ("CRUSHED_STANDING_ROOM_ONLY", 4),
        ("FULL", 5),
        ("NOT_ACCEPTING_PASSENGERS", 6),
        ("NO_DATA_AVAILABLE", 7),
        ("NOT_BOARDABLE", 8),
    ],
    "Cause": [
        ("UNKNOWN_CAUSE", 1),
        ("OTHER_CAUSE", 2),
        ("TECHNICAL_PROBLEM", 3),
        ("STRIKE", 4),
        ("DEMONSTRATION", 5),
        ("ACCIDENT", 6),
        ("HOLIDAY", 7),
        ("WEATHER", 8),
        ("MAINTENANCE", 9),
        ("CONSTRUCTION", 10),
        ("POLICE_ACTIVITY", 11),
        ("MEDICAL_EMERGENCY", 12),
    ],
    "Effect": [
        ("NO_SERVICE", 1),
        ("REDUCED_SERVICE", 2),
        ("SIGNIFICANT_DELAYS", 3),
        ("DETOUR", 4),
        ("ADDITIONAL_SERVICE", 5),
        ("MODIFIED_SERVICE", 6),
        ("OTHER_EFFECT", 7),
        ("UNKNOWN_EFFECT", 8),
        ("STOP_MOVED", 9),
        ("NO_EFFECT", 10),
        ("ACCESSIBILITY_ISSUE", 11),
    ],
}

# GTFS-Realtime messages: (message name, [(field number, field name, type, repeated), ...]).
# A type is a scalar name or the name of a message or enum declared here.
MESSAGES = {
    "FeedMessage": [(1, "header", "FeedHeader", False), (2, "entity", "FeedEntity", True)],
    "FeedHeader": [
        (1, "gtfs_realtime_version", "string", False),
        (2, "incrementality", "Incrementality", False),
        (3, "timestamp", "uint64", False),
    ],
    "FeedEntity": [
        (1, "id", "string", False),
        (2, "is_deleted", "bool", False),
        (3, "trip_update", "TripUpdate", False),
        (4, "vehicle", "VehiclePosition", False),
        (5, "alert", "Alert", False),
    ],
    "TripUpdate": [
        (1, "trip", "TripDescriptor", False),
        (2, "stop_time_update", "StopTimeUpdate", True),
    ],
    "TripDescriptor": [
        (1, "trip_id", "string", False),
        (3, "start_date", "string", False),
        (5, "route_id", "string", False),
    ],
    "StopTimeUpdate": [
        (1, "stop_sequence", "uint32", False),
        (2, "arrival", "StopTimeEvent", False),
        (3, "departure", "StopTimeEvent", False),
        (4, "stop_id", "string", False),
        (5, "schedule_relationship", "ScheduleRelationship", False),
    ],
    "StopTimeEvent": [(1, "delay", "int32", False), (2, "time", "int64", False)],
    "VehiclePosition": [
        (1, "trip", "TripDescriptor", False),
        (2, "position", "Position", False),
        (3, "current_stop_sequence", "uint32", False),
        (4, "current_status", "VehicleStopStatus", False),
        (5, "timestamp", "uint64", False),
        (8, "vehicle", "VehicleDescriptor", False),
        (9, "occupancy_status", "OccupancyStatus", False),
    ],
    "Position": [
        (1, "latitude", "float", False),
        (2, "longitude", "float", False),
        (3, "bearing", "float", False),
        (5, "speed", "float", False),
    ],
    "VehicleDescriptor": [(1, "id", "string", False), (2, "label", "string", False)],
    "Alert": [
        (1, "active_period", "TimeRange", True),
        (5, "informed_entity", "EntitySelector", True),
        (6, "cause", "Cause", False),
        (7, "effect", "Effect", False),
        (10, "header_text", "TranslatedString", False),
        (11, "description_text", "TranslatedString", False),
    ],
    "TimeRange": [(1, "start", "uint64", False), (2, "end", "uint64", False)],
    "EntitySelector": [
        (2, "route_id", "string", False),
        (4, "trip", "TripDescriptor", False),
        (5, "stop_id", "string", False),
    ],
    "TranslatedString": [(1, "translation", "Translation", True)],
    "Translation": [(1, "text", "string", False), (2, "language", "string", False)],
}

# Enum fields whose declared default is not the enum's first value.
FIELD_DEFAULTS = {
    ("VehiclePosition", "current_status"): "IN_TRANSIT_TO",
    ("Alert", "effect"): "UNKNOWN_EFFECT",
}

_F = descriptor_pb2.FieldDescriptorProto
_SCALARS = {
    "string": _F.TYPE_STRING,
    "bool": _F.TYPE_BOOL,
    "uint32": _F.TYPE_UINT32,
    "uint64": _F.TYPE_UINT64,
    "int32": _F.TYPE_INT32,
    "int64": _F.TYPE_INT64,
    "float": _F.TYPE_FLOAT,
}
# Protobuf wire types: 0 varint, 1 fixed 64-bit, 2 length-delimited, 5 fixed 32-bit.
_WIRE_TYPES = {
    "string": 2,
    "bool": 0,
    "uint32": 0,
    "uint64": 0,
    "int32": 0,
    "int64": 0,
    "float": 5,
}


def _file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fd = descriptor_pb2.FileDescriptorProto(
        name="transitlake_realtime.proto", package=PACKAGE, syntax="proto2"
    )
    for name, values in ENUMS.items():
        enum = fd.enum_type.add(name=name)
        for value_name, code in values:
            enum.value.add(name=f"{name}_{value_name}", number=code)
    for name, fields in MESSAGES.items():
        msg = fd.message_type.add(name=name)
        for number, field_name, type_name, repeated in fields:
            field = msg.field.add(
                name=field_name,
                number=number,
                label=_F.LABEL_REPEATED if repeated else _F.LABEL_OPTIONAL,
            )
            if type_name in _SCALARS:
                field.type = _SCALARS[type_name]
            elif type_name in ENUMS:
                field.type = _F.TYPE_ENUM
                field.type_name = f".{PACKAGE}.{type_name}"
                default = FIELD_DEFAULTS.get((name, field_name))
                if default:
                    field.default_value = f"{type_name}_{default}"
            else:
                field.type = _F.TYPE_MESSAGE
                field.type_name = f".{PACKAGE}.{type_name}"
    return fd


@lru_cache(maxsize=1)
def feed_message_class():
    """The ``FeedMessage`` class, built once per Python worker."""
    pool = descriptor_pool.DescriptorPool()
    pool.Add(_file_descriptor())
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.FeedMessage"))


def expected_wire_types() -> dict[str, dict[int, tuple[int, ...]]]:
    """Per message, the wire types each declared field number may arrive with.

    A repeated scalar may also arrive packed (length-delimited).
    """
    out: dict[str, dict[int, tuple[int, ...]]] = {}
    for name, fields in MESSAGES.items():
        per_field: dict[int, tuple[int, ...]] = {}
        for number, _, type_name, repeated in fields:
            if type_name in _WIRE_TYPES:
                wire = _WIRE_TYPES[type_name]
            elif type_name in ENUMS:
                wire = 0
            else:
                wire = 2
            per_field[number] = (wire, 2) if repeated and wire != 2 else (wire,)
        out[name] = per_field
    return out
