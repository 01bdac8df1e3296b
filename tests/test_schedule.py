"""Static schedule: archive reading, the agency cascade and the published set."""

from __future__ import annotations

import csv
import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from transitlake.operators.schedule import (
    concat_parts,
    filter_routes_by_agency,
    schedule_changes,
    stop_times_of_trips,
    stops_of_stop_times,
    subset_static_gtfs,
    trips_of_routes,
)
from transitlake.sinks.static_store import EmptyScheduleError, read_static_tables, replace_static_tables
from transitlake.sources.archives import list_archive_members, read_csv_text, read_gtfs_member, split_records


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return path


def test_csv_member_edge_cases(spark, scratch):
    # Made-up stops for the test: BOM, CRLF, doubled quotes, leading zeros,
    # a time past midnight, an NA token and a leading space.
    text = (
        "﻿stop_id,stop_name,stop_code,arrival\r\n"
        '007,"a ""b"", c",NA,25:10:00\r\n'
        "0100, Spaced,,7:05:00\r\n"
    ).encode("utf-8")
    path = _zip(f"{scratch}/a.zip", {"stops.txt": text, "routes.txt": b"route_id\nR\n"})
    archives = spark.createDataFrame([("src", path)], "source string, path string")
    members = sorted(r["member"] for r in list_archive_members(archives).collect())
    assert members == ["routes.txt", "stops.txt"]
    df = read_gtfs_member(spark, archives, "stops.txt", f"{scratch}/x")
    assert df.columns == ["stop_id", "stop_name", "stop_code", "arrival"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("007", 'a "b", c', None, "25:10:00"), ("0100", " Spaced", None, "7:05:00")]


def test_archives_with_different_column_order_align_by_name(spark, scratch):
    a = _zip(f"{scratch}/a.zip", {"trips.txt": b"trip_id,route_id\nT1,R1\n"})
    b = _zip(f"{scratch}/b.zip", {"trips.txt": b"route_id,trip_id,extra\nR2,T2,x\n"})
    archives = spark.createDataFrame([("a", a), ("b", b)], "source string, path string")
    df = read_gtfs_member(spark, archives, "trips.txt", f"{scratch}/x")
    assert df.columns[:2] == ["trip_id", "route_id"]
    assert sorted(tuple(r) for r in df.collect()) == [("T1", "R1", None), ("T2", "R2", "x")]


def test_members_are_cut_at_record_ends_only():
    """Texts made up of everything that a quoted or plain value can hold, cut into parts of every small size."""
    draw = random.Random(4)
    values = ["", "7:05:00", '"a,b"', '"two\nlines"', '"say ""no""\r\n"', '""', '""""', 'plain"quote', "é", '"\n\n\n"']
    for case in range(400):
        end = draw.choice(["\n", "\r\n"])
        lines = [",".join(draw.choice(values) for _ in range(3)) for _ in range(draw.randrange(12))]
        text = end.join(['trip,"stop\nname",time', *lines]) + draw.choice(["", end])
        data = draw.choice([b"", b"\xef\xbb\xbf"]) + text.encode()
        parts = {}
        for part, piece in split_records(io.BytesIO(data), part_bytes=draw.randrange(30, 90), chunk_bytes=draw.randrange(1, 40)):
            parts[part] = parts.get(part, b"") + piece
        read = [list(csv.reader(io.StringIO(p.decode(), newline=""))) for p in parts.values()]
        whole = list(csv.reader(io.StringIO(text, newline="")))
        assert {tuple(own[0]) for own in read} == {tuple(whole[0])}
        assert [row for own in read for row in own[1:]] == whole[1:]
        assert sorted(parts) == list(range(len(parts)))
        assert case or list(split_records(io.BytesIO(b""))) == [(0, b"")]


def test_many_tasks_parse_one_member(spark, scratch):
    rows = [(f"T{n:05d}", f'"platform {n}\nupper ""deck"""' if n % 3 else "NA", f"{n % 30}:05:00") for n in range(5000)]
    text = "\n".join(["trip_id,stop_headsign,arrival_time", *map(",".join, rows)])
    path = _zip(f"{scratch}/a.zip", {"stop_times.txt": text})
    archives = spark.createDataFrame([("src", path)], "source string, path string")
    df = read_gtfs_member(spark, archives, "stop_times.txt", f"{scratch}/x", part_bytes=20_000)
    files = df.select(F.input_file_name().alias("file"), "*").groupBy("file").count().collect()
    assert len(files) > 5 and max(r["count"] for r in files) < 1000
    expected = [(trip, None if sign == "NA" else sign[1:-1].replace('""', '"'), time) for trip, sign, time in rows]
    assert sorted(map(tuple, df.collect())) == expected


def _tables(spark):
    routes = spark.createDataFrame(
        [("R1", "NLM"), ("R2", "nlm"), ("R3", "NLM "), ("R4", None), ("R1", "NLM")],
        "route_id string, agency_id string",
    )
    trips = spark.createDataFrame(
        [("T1", "R1"), ("T1", "R1"), ("T2", "R2"), ("T3", None), ("T4", "R1")], "trip_id string, route_id string"
    )
    stop_times = spark.createDataFrame(
        [("T1", "S1", "25:10:00"), ("T1", "S1", "25:10:00"), ("T4", "S2", "7:05:00"), ("T2", "S3", "")],
        "trip_id string, stop_id string, arrival_time string",
    )
    stops = spark.createDataFrame(
        [("S1", None), ("S1", None), ("S2", "PS1"), ("S3", None), ("PS1", None)],
        "stop_id string, parent_station string",
    )
    return {"routes": routes, "trips": trips, "stop_times": stop_times, "stops": stops}


def test_cascade_keeps_repeats_and_never_fans_out(spark):
    t = _tables(spark)
    routes = filter_routes_by_agency(t["routes"], ["NLM"])
    assert sorted(r["route_id"] for r in routes.collect()) == ["R1", "R1"]
    trips = trips_of_routes(t["trips"], routes)
    assert sorted(r["trip_id"] for r in trips.collect()) == ["T1", "T1", "T4"]
    st = stop_times_of_trips(t["stop_times"], trips)
    assert st.count() == 3
    stops = stops_of_stop_times(t["stops"], st)
    assert sorted(r["stop_id"] for r in stops.collect()) == ["S1", "S1", "S2"]


def test_null_keys_match_only_null(spark):
    routes = spark.createDataFrame([(None, "X")], "route_id string, agency_id string")
    trips = spark.createDataFrame([("T3", None), ("T1", "R1")], "trip_id string, route_id string")
    assert [r["trip_id"] for r in trips_of_routes(trips, routes).collect()] == ["T3"]


def test_unknown_agency_gives_empty_tables_with_columns(spark):
    out = subset_static_gtfs(_tables(spark), ["NOPE"])
    for name, df in out.items():
        assert df.count() == 0
        assert df.columns == _tables(spark)[name].columns


def test_replace_publishes_all_or_nothing(spark, scratch):
    store = f"{scratch}/static"
    t = _tables(spark)
    replace_static_tables(t, store)
    first = {n: df.count() for n, df in read_static_tables(spark, store).items()}
    # A refresh whose third table fails to write: readers keep the previous set.
    broken = dict(subset_static_gtfs(t, ["NLM"]))
    broken["stop_times"] = broken["stop_times"].withColumn("boom", F.raise_error(F.lit("write failed")))
    with pytest.raises(Exception):
        replace_static_tables(broken, store)
    assert {n: df.count() for n, df in read_static_tables(spark, store).items()} == first
    # A refresh with fewer rows and a new column replaces rows and schema.
    smaller = {n: df.withColumn("new_col", F.lit("x")) for n, df in subset_static_gtfs(t, ["NLM"]).items()}
    replace_static_tables(smaller, store)
    now = read_static_tables(spark, store)
    assert now["routes"].count() == 2 and "new_col" in now["routes"].columns
    with pytest.raises(EmptyScheduleError):
        replace_static_tables(subset_static_gtfs(t, ["NOPE"]), store)


def test_concat_parts_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "a string, b string")
    b = spark.createDataFrame([("y", "2", "z")], "b string, a string, c string")
    out = concat_parts([a, b])
    assert out.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "x", None), ("2", "y", "z")]


def test_refresh_from_archives_publishes_the_subset(spark, scratch):
    from transitlake.plans.schedule_queries import refresh_static_from_archives

    # A made-up two-agency schedule for the test.
    members = {
        "routes.txt": b"route_id,agency_id\nR1,NLM\nR2,OTHER\n",
        "trips.txt": b"trip_id,route_id\nT1,R1\nT2,R2\n",
        "stop_times.txt": b"trip_id,stop_id,stop_sequence\nT1,S1,1\nT1,S2,2\nT2,S3,1\n",
        "stops.txt": b"stop_id,stop_name\nS1,One\nS2,Two\nS3,Three\n",
    }
    path = _zip(f"{scratch}/gtfs.zip", members)
    archives = spark.createDataFrame([("p", path)], "source string, path string")
    counts = {
        r["table"]: (r["n_rows"], r["n_cols"])
        for r in refresh_static_from_archives(spark, archives, f"{scratch}/store", ["NLM"], f"{scratch}/work").collect()
    }
    assert counts == {"routes": (1, 2), "trips": (1, 2), "stop_times": (2, 3), "stops": (2, 2)}


def test_archives_read_as_binary_files(spark, scratch):
    os.makedirs(f"{scratch}/zips", exist_ok=True)
    _zip(f"{scratch}/zips/a.zip", {"trips.txt": b"trip_id,route_id\nT1,R1\n", "stops.txt": b"stop_id\nS\n"})
    files = spark.read.format("binaryFile").load(f"{scratch}/zips").withColumn("source", F.lit("p"))
    assert sorted(r["member"] for r in list_archive_members(files).collect()) == ["stops.txt", "trips.txt"]
    trips = read_gtfs_member(spark, files, "trips.txt", f"{scratch}/x")
    assert [tuple(r) for r in trips.collect()] == [("T1", "R1")]


def test_quoted_line_breaks_stay_in_their_value(spark, scratch):
    path = f"{scratch}/stop_times.txt"
    with open(path, "w") as file:
        file.write('trip_id,stop_id\nT1,"two\nlines"\nT2,S2\n')
    assert [tuple(r) for r in read_csv_text(spark, path).collect()] == [("T1", "two\nlines"), ("T2", "S2")]


def test_a_schedule_without_stop_times_is_refused(spark, scratch):
    some, none = spark.createDataFrame([("R1",)], "route_id string"), spark.createDataFrame([], "trip_id string")
    tables = {"routes": some, "trips": none, "stop_times": none, "stops": none}
    with pytest.raises(EmptyScheduleError):
        replace_static_tables(tables, f"{scratch}/schedule")
    assert replace_static_tables(tables, f"{scratch}/schedule", allow_empty=True) == 1


def test_schedule_changes(spark):
    def version(trips, calls):
        return {
            "trips": spark.createDataFrame(trips, "trip_id string, headsign string"),
            "stop_times": spark.createDataFrame(calls, "trip_id string, stop_id string"),
        }

    stored = version(
        [("same", None), ("same", None), ("sign", "A"), ("calls", "x"), ("gone", "x"), ("still", "x")],
        [("same", None), ("sign", "S1"), ("calls", "S1"), ("calls", "S2"), ("gone", "S1"), ("gone", "S1"), ("unlisted", "S9")],
    )
    new = version(
        [("same", None), ("sign", "B"), ("calls", "x"), ("new", "x"), ("still", "x")],
        [("same", None), ("same", None), ("sign", "S1"), ("calls", "S2"), ("calls", "S3"), ("calls", None), ("new", "S1")],
    )
    assert sorted(map(tuple, schedule_changes(stored, new).collect())) == [
        ("calls", "changed", 2, 1),
        ("gone", "removed", 0, 1),
        ("new", "added", 1, 0),
        ("sign", "changed", 0, 0),
    ]
    assert schedule_changes(new, new).count() == 0
