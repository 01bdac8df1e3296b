"""Jobs give UTC results whatever the session time zone."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import data_dir, duck_views
from tests.rowcompare import assert_same_bag, duck_rows, spark_rows
from transitlake.functions.columns import iso_utc, utc_date
from transitlake.plans import history_queries as H


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job, sql",
    [
        (H.iso_fetched_at, H.ISO_FETCHED_AT_SQL),
        (H.positions_for_route, H.POSITIONS_FOR_ROUTE_SQL),
        (H.trip_updates_for_trip, H.TRIP_UPDATES_FOR_TRIP_SQL),
        (H.route_delay_summary, H.ROUTE_DELAY_SUMMARY_SQL),
    ],
    ids=["iso", "since", "window", "day"],
)
def test_results_do_not_depend_on_the_session_zone(far_zone, job, sql):
    path = str(data_dir() / "sf0.01")
    assert_same_bag(spark_rows(job(far_zone, path)), duck_rows(duck_views(path), sql), job.__name__)


def test_utc_helpers(far_zone):
    df = far_zone.createDataFrame([(datetime(2026, 2, 23, 23, 30),)], "t timestamp_ntz").selectExpr(
        "convert_timezone('UTC', current_timezone(), t)::timestamp AS t"
    )
    row = df.select(iso_utc("t").alias("s"), utc_date("t").alias("d")).first()
    assert row["s"] == "2026-02-23T23:30:00+00:00"
    assert str(row["d"]) == "2026-02-23"
