"""Wire-level tests of the payload decoder, from hand-assembled protobuf bytes.

A round trip through our own encoder could not catch a wrong field number, so
these vectors are written out byte by byte.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from transitlake.operators.realtime import (
    feed_summary,
    flatten_alerts,
    flatten_trip_updates,
    flatten_vehicle_positions,
    quarantine_bad_payloads,
)
from transitlake.schemas import PAYLOAD_SCHEMA
from transitlake.sources.decode import decode_feed, parse_feed_message

# Header: gtfs_realtime_version "2.0".
H = "0a05" + "0a03322e30"
AT = datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)


def payloads(spark, *hex_bodies, feed="trip_updates"):
    rows = [
        (i, feed, "test-source", AT, AT, bytes.fromhex(body.replace(" ", "")))
        for i, body in enumerate(hex_bodies)
    ]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_header_only_feed_has_version_and_no_entities():
    header, entities, error = parse_feed_message(bytes.fromhex(H))
    assert error is None
    assert header["gtfs_realtime_version"] == "2.0"
    assert entities == []


def test_zero_length_body_is_an_empty_message(spark):
    rows = feed_summary(decode_feed(payloads(spark, ""), on_error="record")).collect()
    assert len(rows) == 1
    assert rows[0]["n_entities"] == 0 and rows[0]["gtfs_realtime_version"] is None


def test_trip_update_vector(spark):
    body = H + "1215 0a0165 1a10 0a03 0a0154 1209 0801 1202083c 220153"
    rows = flatten_trip_updates(decode_feed(payloads(spark, body))).collect()
    assert [tuple(r)[:10] for r in rows] == [("e", "T", "", "", 1, "S", 0, 60, 0, "SCHEDULED")]


def test_vehicle_vector(spark):
    body = H + "1207 0a0176 2202 4800"
    rows = flatten_vehicle_positions(decode_feed(payloads(spark, body, feed="vehicle_positions"))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["vehicle_id"], r["current_status"], r["occupancy_status"]) == ("v", "IN_TRANSIT_TO", "EMPTY")


def test_alert_vector(spark):
    body = H + "120c 0a0161 2a07 2a03 120152 3008"
    rows = flatten_alerts(decode_feed(payloads(spark, body, feed="alerts"))).collect()
    assert [tuple(r)[:6] for r in rows] == [("a", "WEATHER", "UNKNOWN_EFFECT", None, None, "R")]


def test_truncated_body_fails_or_is_recorded(spark):
    df = payloads(spark, "0a05 0a03")
    with pytest.raises(Exception):
        decode_feed(df, on_error="fail").collect()
    bad = quarantine_bad_payloads(decode_feed(df, on_error="record")).collect()
    assert len(bad) == 1 and bad[0]["n_bytes"] == 4 and "undecodable" in bad[0]["error"]


def test_known_field_with_wrong_wire_type_is_undecodable():
    # FeedEntity.id (field 1, a string) sent as a varint.
    body = bytes.fromhex(H + "1202 0801")
    _, _, error = parse_feed_message(body)
    assert error is not None and "wire type" in error


def test_unknown_fields_and_unknown_enum_codes_are_not_errors():
    # An undeclared field 9 in the entity, and alert cause 77 (outside the enum).
    body = bytes.fromhex(H + "1209 0a0161 4801 2a02 304d")
    header, entities, error = parse_feed_message(body)
    assert error is None
    assert entities[0]["alert"]["cause"] is None


def test_uint64_beyond_long_reads_as_null():
    # Vehicle timestamp = 2**64 - 1 (ten-byte varint).
    body = bytes.fromhex(H + "1210 0a0176 220b 28ffffffffffffffffff01")
    _, entities, error = parse_feed_message(body)
    assert error is None and entities[0]["vehicle"]["timestamp"] is None


def test_output_batches_are_cut_by_payload_bytes():
    from transitlake.sources.decode import _slices

    contents = [b"x" * 5, b"x" * 5, b"", None, b"x" * 20, b"x"]
    assert list(_slices(contents, 10)) == [(0, 2), (2, 5), (5, 6)]
    assert list(_slices([], 10)) == []


def test_small_output_batches_give_the_same_rows(spark):
    from tests.conftest import data_dir
    from tests.rowcompare import assert_same_bag, spark_rows
    from transitlake.sources.tables import read_payloads

    payloads = read_payloads(spark, str(data_dir() / "sf0.001")).where("feed = 'trip_updates'")
    whole = flatten_trip_updates(decode_feed(payloads, on_error="record"))
    sliced = flatten_trip_updates(decode_feed(payloads, on_error="record", batch_bytes=1000))
    assert_same_bag(spark_rows(sliced), spark_rows(whole), "sliced decode")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoded_tree_matches_the_plain_python_view(spark, folder):
    """Every field of every entity (including ones no flattener reads, such as
    ``is_deleted`` and ``active_period``) comes out of the columnar decoder as the
    plain-Python view of the same message has it."""
    from tests.conftest import data_dir
    from transitlake.sources.tables import read_payloads

    payloads = read_payloads(spark, str(data_dir() / folder)).dropDuplicates(["snapshot_id"])
    decoded = decode_feed(payloads, on_error="record").select("snapshot_id", "header", "entity", "error")
    got = {r["snapshot_id"]: r.asDict(recursive=True) for r in decoded.collect()}
    contents = {r["snapshot_id"]: r["content"] for r in payloads.select("snapshot_id", "content").collect()}
    assert set(got) == set(contents)
    for sid, content in contents.items():
        header, entities, error = parse_feed_message(bytes(content))
        row = got[sid]
        assert (row["error"] is None) == (error is None)
        assert row["header"] == header
        assert len(row["entity"]) == len(entities)
        for a, b in zip(row["entity"], entities):
            assert a == b, f"snapshot {sid}"


def test_first_entity_is_the_first_raw_entity(spark):
    import json

    import numpy as np

    from tests.conftest import data_dir
    from transitlake.plans.realtime_jobs import first_entity
    from transitlake.sources.tables import read_payloads

    folder = str(data_dir() / "sf0.001")
    got = {r["snapshot_id"]: r["first_entity"] for r in first_entity(spark, folder).collect()}
    contents = {
        r["snapshot_id"]: bytes(r["content"])
        for r in read_payloads(spark, folder).select("snapshot_id", "content").collect()
    }
    assert set(got) == set(contents)

    def normal(value):
        # JSON leaves NULL fields out and writes float32 values in their shortest form.
        if isinstance(value, dict):
            return {k: normal(v) for k, v in value.items() if v is not None}
        if isinstance(value, list):
            return [normal(v) for v in value]
        if isinstance(value, float):
            return float(np.float32(value))
        return value

    for sid, content in contents.items():
        _, entities, _ = parse_feed_message(content)
        if not entities:
            assert got[sid] is None
        else:
            assert normal(json.loads(got[sid])) == normal(entities[0])


def test_invalid_utf8_strings_do_not_stop_the_batch(spark):
    # Made-up bytes for the test: entity id b"\xffA" (not UTF-8) with one stop
    # update whose stop id "Stop" is valid text.
    trip = H + "120e 0a02ff41 1a08 1206 2204 53746f70"
    rows = flatten_trip_updates(decode_feed(payloads(spark, trip), on_error="record")).collect()
    assert [(r["entity_id"], r["stop_id"]) for r in rows] == [("�A", "Stop")]


def test_python_gets_payloads_in_batches_bounded_by_bytes(spark):
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    payloads = spark.range(0, 2000, 1, 1).selectExpr("cast(repeat('x', 50000) as binary) as content")
    found = [r.size for r in payloads.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 100_000_000 and max(found) < 10_000_000
