"""decode_feed: parse GTFS-Realtime payload bytes into nested Spark rows.

This is the only place where realtime data passes through Python.  Payload
batches travel to the Python worker as Arrow, each ``content`` value is parsed
by the protobuf runtime, and the message tree comes back as Arrow structs.
Everything after it (flattening, defaults, enum names) is native Spark.

Each payload row gives exactly one output row: the input columns except
``content``, plus ``n_bytes``, ``header``, ``entity`` and ``error``.  A payload
is undecodable when a length or varint runs past its end, or when a declared
field arrives with the wrong wire type.  Missing required fields and unknown
fields are not errors.  A zero-length body is a valid, empty message.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from transitlake.schemas import DECODED_FIELDS
from transitlake.sources.feed_proto import expected_wire_types, feed_message_class

_U64_MAX_SIGNED = (1 << 63) - 1
KINDS = ("trip_update", "vehicle", "alert")


def _u64(value: int) -> int | None:
    return value if value <= _U64_MAX_SIGNED else None


def _text(value):
    """proto2 does not check string fields for UTF-8, and the runtime returns the
    raw bytes of an invalid one; those bytes are read as UTF-8 with U+FFFD for
    each invalid sequence, since Spark strings must be text."""
    if isinstance(value, bytes):
        return value.decode("utf-8", errors="replace")
    if isinstance(value, dict):
        return {k: _text(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_text(v) for v in value]
    return value


def _array(values: list, arrow_type: pa.DataType) -> pa.Array:
    """An Arrow array, repairing invalid UTF-8 strings only when there are any."""
    try:
        return pa.array(values, type=arrow_type)
    except (pa.ArrowInvalid, pa.ArrowTypeError):
        return pa.array(_text(values), type=arrow_type)


def _trip(t) -> dict:
    return {
        "trip_id": t.trip_id if t.HasField("trip_id") else None,
        "start_date": t.start_date if t.HasField("start_date") else None,
        "route_id": t.route_id if t.HasField("route_id") else None,
    }


def _event(ev) -> dict:
    return {
        "delay": ev.delay if ev.HasField("delay") else None,
        "time": ev.time if ev.HasField("time") else None,
    }


def _trip_update(tu) -> dict:
    updates = []
    for stu in tu.stop_time_update:
        updates.append(
            {
                "stop_sequence": stu.stop_sequence if stu.HasField("stop_sequence") else None,
                "arrival": _event(stu.arrival) if stu.HasField("arrival") else None,
                "departure": _event(stu.departure) if stu.HasField("departure") else None,
                "stop_id": stu.stop_id if stu.HasField("stop_id") else None,
                "schedule_relationship": stu.schedule_relationship
                if stu.HasField("schedule_relationship")
                else None,
            }
        )
    return {
        "trip": _trip(tu.trip) if tu.HasField("trip") else None,
        "stop_time_update": updates,
    }


def _vehicle(v) -> dict:
    if v.HasField("position"):
        p = v.position
        position = {
            "latitude": p.latitude if p.HasField("latitude") else None,
            "longitude": p.longitude if p.HasField("longitude") else None,
            "bearing": p.bearing if p.HasField("bearing") else None,
            "speed": p.speed if p.HasField("speed") else None,
        }
    else:
        position = None
    if v.HasField("vehicle"):
        d = v.vehicle
        descriptor = {
            "id": d.id if d.HasField("id") else None,
            "label": d.label if d.HasField("label") else None,
        }
    else:
        descriptor = None
    return {
        "trip": _trip(v.trip) if v.HasField("trip") else None,
        "position": position,
        "current_stop_sequence": v.current_stop_sequence
        if v.HasField("current_stop_sequence")
        else None,
        "current_status": v.current_status if v.HasField("current_status") else None,
        "timestamp": _u64(v.timestamp) if v.HasField("timestamp") else None,
        "vehicle": descriptor,
        "occupancy_status": v.occupancy_status if v.HasField("occupancy_status") else None,
    }


def _translated(ts) -> dict:
    return {
        "translation": [
            {
                "text": t.text if t.HasField("text") else None,
                "language": t.language if t.HasField("language") else None,
            }
            for t in ts.translation
        ]
    }


def _alert(a) -> dict:
    return {
        "active_period": [
            {
                "start": _u64(r.start) if r.HasField("start") else None,
                "end": _u64(r.end) if r.HasField("end") else None,
            }
            for r in a.active_period
        ],
        "informed_entity": [
            {
                "route_id": s.route_id if s.HasField("route_id") else None,
                "trip": _trip(s.trip) if s.HasField("trip") else None,
                "stop_id": s.stop_id if s.HasField("stop_id") else None,
            }
            for s in a.informed_entity
        ],
        "cause": a.cause if a.HasField("cause") else None,
        "effect": a.effect if a.HasField("effect") else None,
        "header_text": _translated(a.header_text) if a.HasField("header_text") else None,
        "description_text": _translated(a.description_text)
        if a.HasField("description_text")
        else None,
    }


_EXTRACT = {"trip_update": _trip_update, "vehicle": _vehicle, "alert": _alert}


def _wrong_wire_type(message, expected: dict) -> str | None:
    """First declared field found with an unexpected wire type, searching the tree."""
    from google.protobuf import unknown_fields

    allowed = expected[message.DESCRIPTOR.name]
    for field in unknown_fields.UnknownFieldSet(message):
        wires = allowed.get(field.field_number)
        if wires is not None and field.wire_type not in wires:
            return (
                f"{message.DESCRIPTOR.name} field {field.field_number} "
                f"has wire type {field.wire_type}"
            )
    for descriptor, value in message.ListFields():
        if descriptor.message_type is None:
            continue
        children = value if descriptor.is_repeated else (value,)
        for child in children:
            found = _wrong_wire_type(child, expected)
            if found:
                return found
    return None


def _parse(content: bytes | None, expected: dict):
    """Parse and validate one payload: ``(message, None)`` or ``(None, reason)``."""
    if content is None:
        return None, "missing content"
    message = feed_message_class()()
    try:
        message.ParseFromString(content)
    except Exception as exc:  # the runtime raises DecodeError for corrupt wire data
        return None, f"undecodable: {exc}"
    # Unknown fields are the only way a wrong wire type survives parsing.  When the
    # message re-serialises to the payload's size without them there are none,
    # so the tree walk runs only for payloads that carry unknown fields.  Dropping
    # them leaves every declared field as parsed.
    message.DiscardUnknownFields()
    if message.ByteSize() != len(content):
        raw = feed_message_class()()
        raw.ParseFromString(content)
        problem = _wrong_wire_type(raw, expected)
        if problem:
            return None, f"undecodable: {problem}"
    return message, None


def _header(message) -> dict | None:
    if not message.HasField("header"):
        return None
    h = message.header
    return {
        "gtfs_realtime_version": h.gtfs_realtime_version if h.HasField("gtfs_realtime_version") else None,
        "incrementality": h.incrementality if h.HasField("incrementality") else None,
        "timestamp": _u64(h.timestamp) if h.HasField("timestamp") else None,
    }


def parse_feed_message(content: bytes | None, kinds=KINDS, expected=None):
    """Parse one payload into ``(header, entities, error)`` plain-Python values
    (the same tree ``decode_feed`` returns, for inspection and tests)."""
    message, error = _parse(content, expected or expected_wire_types())
    if error is not None:
        return None, [], error
    entities = []
    for e in message.entity:
        row = {
            "id": e.id if e.HasField("id") else None,
            "is_deleted": e.is_deleted if e.HasField("is_deleted") else None,
            "trip_update": None,
            "vehicle": None,
            "alert": None,
        }
        for kind in kinds:
            if e.HasField(kind):
                row[kind] = _EXTRACT[kind](getattr(e, kind))
        entities.append(row)
    return _text(_header(message)), _text(entities), None


class _EntityColumns:
    """Column buffers for one Arrow batch of entity lists.

    Trip updates and vehicles, by far the most numerous rows, go straight into
    flat column lists with offsets; alerts are collected as small dicts.  The
    Arrow arrays are then assembled without per-row type inference.
    """

    def __init__(self, kinds):
        self.kinds = kinds
        self.offsets = [0]
        self.ids, self.deleted = [], []
        self.alerts = []
        self.v_null, self.v_trip_null, self.v_trip = [], [], ([], [], [])
        self.v_pos_null, self.v_pos = [], ([], [], [], [])
        self.v_seq, self.v_status, self.v_ts, self.v_occ = [], [], [], []
        self.v_desc_null, self.v_desc = [], ([], [])
        self.tu_null, self.trip_null = [], []
        self.trip_id, self.start_date, self.route_id = [], [], []
        self.stu_offsets = [0]
        self.seq, self.stop_id, self.rel = [], [], []
        self.arr_null, self.arr_delay, self.arr_time = [], [], []
        self.dep_null, self.dep_delay, self.dep_time = [], [], []

    def add(self, message) -> None:
        count = 0
        if message is not None:
            want_tu = "trip_update" in self.kinds
            want_vehicle = "vehicle" in self.kinds
            want_alert = "alert" in self.kinds
            for e in message.entity:
                count += 1
                self.ids.append(e.id if e.HasField("id") else None)
                self.deleted.append(e.is_deleted if e.HasField("is_deleted") else None)
                if want_tu and e.HasField("trip_update"):
                    self._trip_update(e.trip_update)
                else:
                    self._no_trip_update()
                if want_vehicle and e.HasField("vehicle"):
                    self._vehicle(e.vehicle)
                else:
                    self._no_vehicle()
                self.alerts.append(_alert(e.alert) if want_alert and e.HasField("alert") else None)
        self.offsets.append(self.offsets[-1] + count)

    def _no_vehicle(self) -> None:
        self.v_null.append(True)
        self.v_trip_null.append(True)
        for col in self.v_trip:
            col.append(None)
        self.v_pos_null.append(True)
        for col in self.v_pos:
            col.append(None)
        for col in (self.v_seq, self.v_status, self.v_ts, self.v_occ):
            col.append(None)
        self.v_desc_null.append(True)
        for col in self.v_desc:
            col.append(None)

    def _vehicle(self, v) -> None:
        self.v_null.append(False)
        if v.HasField("trip"):
            t = v.trip
            self.v_trip_null.append(False)
            self.v_trip[0].append(t.trip_id if t.HasField("trip_id") else None)
            self.v_trip[1].append(t.start_date if t.HasField("start_date") else None)
            self.v_trip[2].append(t.route_id if t.HasField("route_id") else None)
        else:
            self.v_trip_null.append(True)
            for col in self.v_trip:
                col.append(None)
        if v.HasField("position"):
            p = v.position
            self.v_pos_null.append(False)
            self.v_pos[0].append(p.latitude if p.HasField("latitude") else None)
            self.v_pos[1].append(p.longitude if p.HasField("longitude") else None)
            self.v_pos[2].append(p.bearing if p.HasField("bearing") else None)
            self.v_pos[3].append(p.speed if p.HasField("speed") else None)
        else:
            self.v_pos_null.append(True)
            for col in self.v_pos:
                col.append(None)
        self.v_seq.append(v.current_stop_sequence if v.HasField("current_stop_sequence") else None)
        self.v_status.append(v.current_status if v.HasField("current_status") else None)
        self.v_ts.append(_u64(v.timestamp) if v.HasField("timestamp") else None)
        self.v_occ.append(v.occupancy_status if v.HasField("occupancy_status") else None)
        if v.HasField("vehicle"):
            d = v.vehicle
            self.v_desc_null.append(False)
            self.v_desc[0].append(d.id if d.HasField("id") else None)
            self.v_desc[1].append(d.label if d.HasField("label") else None)
        else:
            self.v_desc_null.append(True)
            for col in self.v_desc:
                col.append(None)

    def _no_trip_update(self) -> None:
        self.tu_null.append(True)
        self.trip_null.append(True)
        self.trip_id.append(None)
        self.start_date.append(None)
        self.route_id.append(None)
        self.stu_offsets.append(self.stu_offsets[-1])

    def _trip_update(self, tu) -> None:
        self.tu_null.append(False)
        if tu.HasField("trip"):
            t = tu.trip
            self.trip_null.append(False)
            self.trip_id.append(t.trip_id if t.HasField("trip_id") else None)
            self.start_date.append(t.start_date if t.HasField("start_date") else None)
            self.route_id.append(t.route_id if t.HasField("route_id") else None)
        else:
            self.trip_null.append(True)
            self.trip_id.append(None)
            self.start_date.append(None)
            self.route_id.append(None)
        n = 0
        seq, stop_id, rel = self.seq.append, self.stop_id.append, self.rel.append
        for u in tu.stop_time_update:
            n += 1
            seq(u.stop_sequence if u.HasField("stop_sequence") else None)
            stop_id(u.stop_id if u.HasField("stop_id") else None)
            rel(u.schedule_relationship if u.HasField("schedule_relationship") else None)
            if u.HasField("arrival"):
                ev = u.arrival
                self.arr_null.append(False)
                self.arr_delay.append(ev.delay if ev.HasField("delay") else None)
                self.arr_time.append(ev.time if ev.HasField("time") else None)
            else:
                self.arr_null.append(True)
                self.arr_delay.append(None)
                self.arr_time.append(None)
            if u.HasField("departure"):
                ev = u.departure
                self.dep_null.append(False)
                self.dep_delay.append(ev.delay if ev.HasField("delay") else None)
                self.dep_time.append(ev.time if ev.HasField("time") else None)
            else:
                self.dep_null.append(True)
                self.dep_delay.append(None)
                self.dep_time.append(None)
        self.stu_offsets.append(self.stu_offsets[-1] + n)

    def to_arrow(self, entity_list_type: pa.DataType) -> pa.Array:
        entity_type = entity_list_type.value_type
        tu_type = entity_type.field("trip_update").type
        trip_type = tu_type.field("trip").type
        stu_list_type = tu_type.field("stop_time_update").type
        stu_type = stu_list_type.value_type
        event_type = stu_type.field("arrival").type

        def struct(children, struct_type, null_mask=None):
            fields = [struct_type.field(i) for i in range(struct_type.num_fields)]
            mask = None if null_mask is None else pa.array(null_mask, pa.bool_())
            return pa.StructArray.from_arrays(children, fields=fields, mask=mask)

        def event(nulls, delays, times):
            return struct([pa.array(delays, pa.int64()), pa.array(times, pa.int64())], event_type, nulls)

        stu = struct(
            [
                pa.array(self.seq, pa.int64()),
                event(self.arr_null, self.arr_delay, self.arr_time),
                event(self.dep_null, self.dep_delay, self.dep_time),
                _array(self.stop_id, pa.string()),
                pa.array(self.rel, pa.int32()),
            ],
            stu_type,
        )
        stu_list = pa.ListArray.from_arrays(pa.array(self.stu_offsets, pa.int32()), stu, type=stu_list_type)
        trip = struct(
            [_array(self.trip_id, pa.string()), _array(self.start_date, pa.string()), _array(self.route_id, pa.string())],
            trip_type,
            self.trip_null,
        )
        trip_update = struct([trip, stu_list], tu_type, self.tu_null)
        vehicle_type = entity_type.field("vehicle").type
        v_trip = struct([_array(col, pa.string()) for col in self.v_trip], vehicle_type.field("trip").type, self.v_trip_null)
        position = struct(
            [pa.array(col, pa.float32()) for col in self.v_pos], vehicle_type.field("position").type, self.v_pos_null
        )
        descriptor = struct(
            [_array(col, pa.string()) for col in self.v_desc], vehicle_type.field("vehicle").type, self.v_desc_null
        )
        vehicle = struct(
            [
                v_trip,
                position,
                pa.array(self.v_seq, pa.int64()),
                pa.array(self.v_status, pa.int32()),
                pa.array(self.v_ts, pa.int64()),
                descriptor,
                pa.array(self.v_occ, pa.int32()),
            ],
            vehicle_type,
            self.v_null,
        )
        entity = struct(
            [
                _array(self.ids, pa.string()),
                pa.array(self.deleted, pa.bool_()),
                trip_update,
                vehicle,
                _array(self.alerts, entity_type.field("alert").type),
            ],
            entity_type,
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), entity, type=entity_list_type)


# Payload bytes decoded into one output batch.  Decoded rows are several times
# larger than their protobuf bytes, so output batches are cut well below the
# input batch size that Spark sends to the Python worker.
OUTPUT_BATCH_PAYLOAD_BYTES = 8 << 20


def _slices(contents: list, limit: int):
    start, size = 0, 0
    for i, content in enumerate(contents):
        size += len(content) if content is not None else 0
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(contents):
        yield start, len(contents)


def _decoder(
    on_error: str, kinds: tuple, decoded: list[pa.Field], keep: list[str], batch_bytes: int = OUTPUT_BATCH_PAYLOAD_BYTES
):
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = expected_wire_types()
        header_type = decoded[1].type
        entity_type = decoded[2].type
        for batch in batches:
            out_schema = pa.schema([batch.schema.field(name) for name in keep] + decoded)
            all_contents = batch.column("content").to_pylist()
            for start, stop in _slices(all_contents, batch_bytes):
                part = batch.slice(start, stop - start)
                columns = _EntityColumns(kinds)
                headers, errors, sizes = [], [], []
                for content in all_contents[start:stop]:
                    message, error = _parse(content, expected)
                    if error is not None and on_error == "fail":
                        raise ValueError(f"cannot decode realtime payload: {error}")
                    columns.add(message)
                    headers.append(None if message is None else _header(message))
                    errors.append(error)
                    sizes.append(None if content is None else len(content))
                arrays = [part.column(name) for name in keep] + [
                    pa.array(sizes, type=pa.int64()),
                    _array(headers, header_type),
                    columns.to_arrow(entity_type),
                    pa.array(errors, type=pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    return decode_batches


def decoded_schema(payload_schema: StructType) -> StructType:
    """Schema of decode_feed's output for payloads of the given schema."""
    keep = [f for f in payload_schema.fields if f.name != "content"]
    return StructType(keep + [StructField(f.name, f.dataType, True) for f in DECODED_FIELDS])


def decode_feed(
    payloads: DataFrame, on_error: str = "fail", kinds=KINDS, batch_bytes: int = OUTPUT_BATCH_PAYLOAD_BYTES
) -> DataFrame:
    """Parse ``payloads.content`` into the FeedMessage tree, one row per payload.

    on_error: ``"fail"`` stops the job at the first undecodable payload;
    ``"record"`` keeps going, with the reason in ``error`` and an empty entity list.
    kinds: the entity payload kinds to decode (``trip_update``, ``vehicle``,
    ``alert``); others read as NULL.  Flatteners decode only their own kind, which
    keeps the Python step lean.
    batch_bytes: payload bytes decoded into one output Arrow batch.
    """
    if on_error not in ("fail", "record"):
        raise ValueError("on_error must be 'fail' or 'record'")
    unknown = set(kinds) - set(KINDS)
    if unknown:
        raise ValueError(f"unknown entity kinds: {sorted(unknown)}")
    out = decoded_schema(payloads.schema)
    decoded = [pa.field(f.name, to_arrow_type(f.dataType), nullable=True) for f in DECODED_FIELDS]
    keep = [f.name for f in payloads.schema.fields if f.name != "content"]
    return payloads.mapInArrow(_decoder(on_error, tuple(kinds), decoded, keep, batch_bytes), out)
