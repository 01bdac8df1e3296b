"""Current-alert state: last write wins per (source, entity_id, route_id).

A keyed alert row is superseded by a row with the same key and a later
``fetched_at``; within one snapshot the later entity, then the later route
position wins.  All other columns come from the winner, NULL values included.
Alert rows without a route (``route_id`` NULL) match nothing and are all kept
(``null_keys="distinct"``), unless ``null_keys="equal"`` folds them by
(source, entity_id) like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.schemas import ALERT_COLUMNS

ALERT_KEY = ("source", "entity_id", "route_id")
_PAYLOAD = ("cause", "effect", "header_text", "description_text")
_ORDER = ("fetched_at", "entity_pos", "route_pos")


def _check_null_keys(null_keys: str) -> None:
    if null_keys not in ("distinct", "equal"):
        raise ValueError("null_keys must be 'distinct' or 'equal'")


def last_write_per_key(rows: DataFrame) -> DataFrame:
    """The winning row per (source, entity_id, route_id); NULL routes form one group.

    ``max`` over a struct led by the ordering columns picks the winner and breaks
    remaining ties on the payload, so the result is deterministic.  It is a
    partial aggregate: each task folds its rows per key before the shuffle, so a
    key seen in every snapshot (a long-lived alert) costs one row per task, not
    one row per poll.
    """
    winner = F.max(F.struct(*[F.col(c) for c in _ORDER + _PAYLOAD])).alias("_w")
    return rows.groupBy(*ALERT_KEY).agg(winner).select(
        "entity_id",
        *[F.col(f"_w.{c}").alias(c) for c in _PAYLOAD],
        "route_id",
        "source",
        *[F.col(f"_w.{c}").alias(c) for c in _ORDER],
    )


def current_alert_rows(rows: DataFrame, null_keys: str = "distinct") -> DataFrame:
    """Latest alert rows with their ordering positions (the stored form)."""
    _check_null_keys(null_keys)
    cols = ALERT_COLUMNS + ["entity_pos", "route_pos"]
    if null_keys == "equal":
        return last_write_per_key(rows).select(cols)
    keyed = last_write_per_key(rows.where(F.col("route_id").isNotNull())).select(cols)
    routeless = rows.where(F.col("route_id").isNull()).select(cols)
    return keyed.unionByName(routeless)


def current_alerts(rows: DataFrame, null_keys: str = "distinct") -> DataFrame:
    """The current-alerts table from alert rows (history or a batch): the last
    row seen per key; alerts that left the feed keep their last row."""
    return current_alert_rows(rows, null_keys).select(ALERT_COLUMNS)


def merge_alerts(stored: DataFrame, batch: DataFrame, null_keys: str = "distinct") -> DataFrame:
    """Merge a batch of alert rows into a stored current-alerts table.

    Stored rows whose key the batch does not touch pass through a semi/anti join
    against the batch's keys (no shuffle of the stored table when the batch is
    small); only the touched keys are re-decided, with the same ordering as
    ``current_alerts``, so a stored row newer than the batch stays.  Nothing is
    deleted.  Merging snapshots one at a time or all at once gives the same table.
    """
    _check_null_keys(null_keys)
    cols = ALERT_COLUMNS + ["entity_pos", "route_pos"]
    stored = stored.select(cols)
    batch = batch.select(cols)
    if null_keys == "distinct":
        batch_keyed = batch.where(F.col("route_id").isNotNull())
        routeless = batch.where(F.col("route_id").isNull())
    else:
        batch_keyed = batch
        routeless = None
    keys = batch_keyed.select(*[F.col(c).alias(f"_k_{c}") for c in ALERT_KEY]).distinct()
    if null_keys == "distinct":
        # A NULL route never matches, even a NULL route in the batch.
        cond = [stored[c] == keys[f"_k_{c}"] for c in ALERT_KEY]
    else:
        cond = [stored[c].eqNullSafe(keys[f"_k_{c}"]) for c in ALERT_KEY]
    untouched = stored.join(keys, cond, "left_anti")
    touched = stored.join(keys, cond, "left_semi")
    decided = last_write_per_key(touched.unionByName(batch_keyed)).select(cols)
    merged = untouched.unionByName(decided)
    if routeless is not None:
        merged = merged.unionByName(routeless)
    return merged


def expired_alerts(current: DataFrame, alert_rows: DataFrame) -> DataFrame:
    """Current rows older than their source's latest alert snapshot: alerts that
    are no longer in the feed but are still held in the table."""
    latest = alert_rows.groupBy(F.col("source").alias("_source")).agg(
        F.max("fetched_at").alias("_latest")
    )
    joined = current.join(latest, current["source"] == latest["_source"])
    return joined.where(F.col("fetched_at") < F.col("_latest")).select(current.columns)


def alerts_for_routes(current: DataFrame, routes: DataFrame) -> DataFrame:
    """Current alerts affecting any of the given routes (exact match on
    ``route_id``; route-less alerts never match; repeated routes add nothing)."""
    keys = routes.select(F.col("route_id").alias("_route"))
    return current.join(keys, current["route_id"] == keys["_route"], "left_semi")
