"""Cut a static GTFS schedule down to chosen agencies.

The cascade is agency -> routes -> trips -> stop times -> stops, each step a
semi join on the previous step's keys, so the kept side keeps its columns and
repeated lines while repeated keys on the other side add nothing.  Matching is
null-safe (NULL matches only NULL), as a pandas ``isin`` treats missing values.
Spark picks the join strategy from the key side's size: the kept route ids are
a handful and are broadcast; kept trip and stop ids can be large and then take
a sort-merge join, which AQE splits if some key is hot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEDULE_TABLES = ("routes", "trips", "stop_times", "stops")


def filter_routes_by_agency(routes: DataFrame, agency_ids: Iterable[str]) -> DataFrame:
    """Routes whose ``agency_id`` equals a listed id exactly (case and white space
    count); a NULL agency never matches."""
    return routes.where(F.col("agency_id").isin(list(agency_ids)))


def _semi(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    keys = right.select(F.col(column).alias("_key"))
    return left.join(keys, left[column].eqNullSafe(keys["_key"]), "left_semi")


def trips_of_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips that run on one of the given routes."""
    return _semi(trips, routes, "route_id")


def stop_times_of_trips(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop times of the given trips; times and sequences stay text."""
    return _semi(stop_times, trips, "trip_id")


def stops_of_stop_times(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Stops that the given stop times call at; parent stations are not followed.
    The stop ids are de-duplicated first so the join's key side stays small."""
    return _semi(stops, stop_times.select("stop_id").distinct(), "stop_id")


def subset_static_gtfs(tables: dict[str, DataFrame], agency_ids: Iterable[str]) -> dict[str, DataFrame]:
    """The four schedule tables cut to the given agencies, all source columns kept.
    For an agency without routes all four are empty but keep their columns."""
    routes = filter_routes_by_agency(tables["routes"], agency_ids)
    trips = trips_of_routes(tables["trips"], routes)
    stop_times = stop_times_of_trips(tables["stop_times"], trips)
    stops = stops_of_stop_times(tables["stops"], stop_times)
    return {"routes": routes, "trips": trips, "stop_times": stop_times, "stops": stops}


def concat_parts(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column missing from a part is NULL in
    its rows.  Columns are named and ordered as in the first part."""
    frames = list(frames)
    if not frames:
        raise ValueError("concat_parts needs at least one DataFrame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def schedule_seconds(c) -> F.Column:
    """A GTFS ``H:MM:SS`` / ``HH:MM:SS`` time (may pass 24:00:00) as seconds after
    the start of the service day; NULL when empty or malformed."""
    col = F.col(c) if isinstance(c, str) else c
    parts = F.split(col, ":")
    ok = col.rlike(r"^\d{1,2}:\d{2}:\d{2}$")
    return F.when(
        ok,
        parts[0].try_cast("long") * 3600 + parts[1].try_cast("long") * 60 + parts[2].try_cast("long"),
    )


def _line_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct lines of both versions, with ``_stored`` and ``_new``: which of them has the line."""
    both = stored.select("*", F.lit(True).alias("_stored"), F.lit(False).alias("_new")).unionByName(
        new.select("*", F.lit(False).alias("_stored"), F.lit(True).alias("_new")), allowMissingColumns=True
    )
    columns = [c for c in both.columns if c not in ("_stored", "_new")]
    return both.groupBy(*columns).agg(F.bool_or("_stored").alias("_stored"), F.bool_or("_new").alias("_new"))


def schedule_changes(stored: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Which trips a new schedule adds, removes or changes, compared line by line.

    Both schedules have ``trips`` and ``stop_times``.  Returns ``trip_id``, ``change`` (``added``, ``removed`` or ``changed``), and
    ``n_added`` and ``n_removed``: how many distinct stop times of the trip only the new or only the stored schedule has.
    Lines are equal if all their columns are, NULL equalling NULL; repeated lines and their order change nothing.  Stop
    times of trips that a schedule does not list are left out.
    """

    def called(tables: dict[str, DataFrame]) -> DataFrame:
        return tables["stop_times"].join(tables["trips"].select("trip_id"), "trip_id", "left_semi")

    trips = _line_versions(stored["trips"], new["trips"]).groupBy("trip_id").agg(
        F.bool_or("_stored").alias("was"), F.bool_or("_new").alias("is"), F.bool_or(F.col("_stored") != F.col("_new")).alias("differs")
    )
    calls = _line_versions(called(stored), called(new)).groupBy("trip_id").agg(
        F.count_if(~F.col("_stored")).alias("n_added"), F.count_if(~F.col("_new")).alias("n_removed")
    )
    both = trips.join(calls, "trip_id", "left").na.fill(0, ["n_added", "n_removed"])
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").otherwise("changed")
    differing = F.col("differs") | (F.col("n_added") + F.col("n_removed") > 0)
    return both.where(differing).select("trip_id", change.alias("change"), "n_added", "n_removed")
