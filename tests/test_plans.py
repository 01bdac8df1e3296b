"""Physical plans: filters reach the scan, one Python stage per decode, partial
aggregates before shuffles, and date partitions pruned on the stored history."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import data_dir
from transitlake.operators.lookups import trip_updates_for_route
from transitlake.plans import alert_queries as A
from transitlake.plans import history_queries as H
from transitlake.plans import realtime_jobs as RJ
from transitlake.sinks.history import append_trip_updates, read_history
from transitlake.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def folder() -> str:
    return str(data_dir() / "sf0.01")


def test_route_lookup_pushes_its_filter_into_the_scan(spark):
    text = plan(H.trip_updates_for_route(spark, folder()))
    assert "PushedFilters: [IsNotNull(route_id), EqualTo(route_id,00003)]" in text


def test_flattening_has_a_single_python_stage(spark):
    text = plan(RJ.flatten_trip_updates(spark, folder()))
    assert text.count("MapInArrow (") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_poll_uses_a_partial_aggregate_and_no_window(spark):
    text = plan(H.latest_route_arrivals(spark, folder()))
    assert "partial_max(fetched_at" in text
    assert "Window" not in text
    assert "ReadSchema: struct<source:string,fetched_at:timestamp>" in text


def test_current_alerts_fold_rows_before_the_shuffle(spark):
    text = plan(A.current_alerts(spark, folder()))
    assert "partial_max(" in text
    assert "Window" not in text


def test_time_bounded_lookup_prunes_date_partitions(spark, scratch):
    log = read_table(spark, folder(), "trip_update_log")
    append_trip_updates(log, scratch, "b1")
    stored = read_history(spark, scratch, "trip_updates", keep_partitions=True)
    df = trip_updates_for_route(stored, "00003", since="2026-02-26 00:00:00", until="2026-02-27 00:00:00")
    text = plan(df)
    assert "PartitionFilters: [" in text and "feed_date" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    expected = (
        log.where("route_id = '00003'")
        .where("fetched_at >= timestamp'2026-02-26 00:00:00' AND fetched_at < timestamp'2026-02-27 00:00:00'")
        .count()
    )
    assert df.count() == expected


def _sections(text: str) -> dict[str, str]:
    """Node sections of a formatted plan, keyed by their heading, e.g. '(15) Exchange'."""
    out, head = {}, None
    for line in text.splitlines():
        if line.startswith("(") and ") " in line:
            head = line.strip()
            out[head] = ""
        elif head:
            out[head] += line + "\n"
    return out


def test_payload_bytes_never_cross_a_shuffle(spark):
    text = plan(RJ.flatten_trip_updates(spark, folder()))
    shuffles = {h: body for h, body in _sections(text).items() if h.endswith(" Exchange")}
    assert shuffles, "expected the narrow de-duplication shuffle"
    for head, body in shuffles.items():
        assert "content" not in body, f"{head} moves payload bytes"
    assert "Join type: LeftAnti" in text
