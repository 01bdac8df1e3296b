"""Keyed lookups over the realtime history and the static schedule.

A key may be one value, a list of values, or a DataFrame whose first column holds
the keys (a ``left_semi`` join, so repeated keys never multiply rows).  Time
bounds are ``since <= fetched_at < until``; both are optional.  Filters on a key
or time reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import utc_date, utc_timestamp


def _match(df: DataFrame, column: str, key) -> DataFrame:
    if isinstance(key, DataFrame):
        keys = key.select(F.col(key.columns[0]).alias("_key"))
        return df.join(keys, df[column] == keys["_key"], "left_semi")
    if isinstance(key, (list, tuple, set, frozenset)):
        return df.where(F.col(column).isin(list(key)))
    return df.where(F.col(column) == F.lit(key))


def within(df: DataFrame, since=None, until=None, column: str = "fetched_at") -> DataFrame:
    """Rows with ``since <= column < until``; a missing bound is open.  Bounds are
    UTC wall-clock values (text like '2026-02-26 00:00:00' or naive datetimes) or
    aware datetimes.

    On the stored history (read with its ``feed_date`` partition column) the same
    bounds are also put on ``feed_date``, so files of days outside the range are
    never read.
    """
    dated = column == "fetched_at" and "feed_date" in df.columns
    if since is not None:
        lower = _instant(since)
        df = df.where(F.col(column) >= lower)
        if dated:
            df = df.where(F.col("feed_date") >= utc_date(lower))
    if until is not None:
        upper = _instant(until)
        df = df.where(F.col(column) < upper)
        if dated:
            df = df.where(F.col("feed_date") <= utc_date(upper))
    return df


def _instant(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return F.lit(value)
    return utc_timestamp(value)


def trip_updates_for_trip(df: DataFrame, trip, since=None, until=None) -> DataFrame:
    """Everything the trip-update history holds for a trip, within a time range."""
    return _match(within(df, since, until), "trip_id", trip)


def trip_updates_for_route(df: DataFrame, route, since=None, until=None) -> DataFrame:
    """Everything the trip-update history holds for a route, within a time range."""
    return _match(within(df, since, until), "route_id", route)


def positions_for_vehicle(df: DataFrame, vehicle, since=None, until=None) -> DataFrame:
    """Everything the position history holds for a vehicle, within a time range."""
    return _match(within(df, since, until), "vehicle_id", vehicle)


def positions_for_route(df: DataFrame, route, since=None, until=None) -> DataFrame:
    """Everything the position history holds for a route, within a time range."""
    return _match(within(df, since, until), "route_id", route)


def alerts_for_route(current_alerts: DataFrame, route) -> DataFrame:
    """Current alerts whose route is the given one; route-less alerts never match."""
    return _match(current_alerts, "route_id", route)


def trips_for_route(trips: DataFrame, route) -> DataFrame:
    """Static trips of a route."""
    return _match(trips, "route_id", route)


def stop_times_for_trip(stop_times: DataFrame, trip) -> DataFrame:
    """Static stop times of a trip.  ``stop_sequence`` stays text; order by
    ``stop_sequence_number`` when an order along the trip is needed."""
    return _match(stop_times, "trip_id", trip)


def stop_sequence_number(c="stop_sequence"):
    """A text ``stop_sequence`` as a number for ordering (NULL when not numeric)."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("long")


def stop_times_for_stop(stop_times: DataFrame, stop) -> DataFrame:
    """Static stop times at a stop."""
    return _match(stop_times, "stop_id", stop)


def latest_cycle(df: DataFrame, by: Sequence[str] = ("source",), time_col: str = "fetched_at") -> DataFrame:
    """All rows at the greatest ``fetched_at`` of their group (overall when ``by`` is
    empty), repeated rows kept.

    The greatest time per group is a partial (map-side) aggregate over two
    columns; the rows are then kept by a semi join on (group, time).  Spark
    broadcasts the per-group maxima when they are small and otherwise plans a
    sort-merge join that AQE splits if one group is hot, so no single task ever
    holds a whole group.  A poll that stored no rows is invisible here.
    """
    by = list(by)
    # Fresh names on the aggregated side keep the self-join unambiguous.
    latest = df.groupBy(*by).agg(F.max(time_col).alias("_latest"))
    latest = latest.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], "_latest")
    cond = [df[c].eqNullSafe(latest[f"_by{i}"]) for i, c in enumerate(by)]
    cond.append(df[time_col] == latest["_latest"])
    return df.join(latest, cond, "left_semi")


def latest_polls(df: DataFrame) -> DataFrame:
    """Each source's most recent poll, reading only the days that can hold one.

    A first pass over two narrow columns finds the oldest of the sources' latest polls
    (one value, fetched right away); nothing before it is read again.  A source that
    stopped polling long ago widens that range but keeps its last rows.
    """
    latest = df.groupBy("source").agg(F.max("fetched_at").alias("latest"))
    oldest = latest.agg(F.unix_micros(F.min("latest"))).first()[0]
    if oldest is not None:
        df = within(df, since=datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=oldest))
    return latest_cycle(df, by=["source"])


def smallest(df: DataFrame, column: str, name: str = "key") -> DataFrame:
    """A one-row DataFrame holding the smallest value of a column (binary order for
    strings), for use as a lookup key without collecting it to the driver."""
    return df.agg(F.min(column).alias(name)).where(F.col(name).isNotNull())
