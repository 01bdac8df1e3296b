"""The stored current-alerts table, merged batch by batch.

Rows are dealt into buckets by source and entity. A merge reads and rewrites only the buckets that its batch
touches (last write per key wins; see ``operators.alerts``); the next version takes all other buckets over as they are. The
previous version stays readable, and writers that merge at the same time all take effect (see ``sinks.versions``).

Alerts without a route match nothing, so they only pile up. They are kept apart in pieces: a merge adds its own, together with
the pieces before it that are less than twice as large. So there are few pieces, and a row is rewritten only as often as
its piece grows by half.

The stored form keeps ``entity_pos`` and ``route_pos`` so that later merges order rows of one snapshot exactly; readers
get the eight public columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.alerts import last_write_per_key, merge_alerts
from transitlake.schemas import ALERT_COLUMNS, ALERT_ROWS_SCHEMA
from transitlake.sinks.versions import Version, change, folder_path, new_folder, newest_version

# Buckets of a new store. A merge writes one folder per bucket that it touches; choose more for a store whose buckets take long to rewrite.
BUCKETS = 16


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("source", "entity_id"), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], ALERT_ROWS_SCHEMA)
    return spark.read.schema(ALERT_ROWS_SCHEMA).parquet(*[folder_path(root, f) for f in folders])


def read_alert_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored alert rows, with their positions."""
    version = newest_version(spark, root)
    if version is None:
        return _read(spark, root, [])
    return _read(spark, root, [*version.parts["keyed"].values(), *[folder for folder, _ in version.parts["no_route"]]])


def read_current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The published current-alerts table (empty when none was published)."""
    return read_alert_rows(spark, root).select(ALERT_COLUMNS)


def _merge_keyed(batch: DataFrame, root: str, keyed: dict[str, str], buckets: int, null_keys: str) -> dict[str, str]:
    """Merge rows into their buckets; returns the folder of every bucket."""
    spark = batch.sparkSession
    touched = [str(r[0]) for r in batch.select(_bucket(buckets)).distinct().collect()]
    if not touched:
        return keyed
    before = [keyed[b] for b in touched if b in keyed]
    merged = merge_alerts(_read(spark, root, before), batch, null_keys) if before else last_write_per_key(batch)
    folder = new_folder()
    dealt = merged.select(*ALERT_ROWS_SCHEMA.fieldNames(), _bucket(buckets).alias("bucket"))
    dealt.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder_path(root, folder))
    return keyed | {b: f"{folder}/bucket={b}" for b in touched}


def _add_routeless(batch: DataFrame, root: str, pieces: list[list]) -> list[list]:
    """Add rows that match nothing; returns the pieces, each a folder and its number of rows."""
    count = batch.count()
    if not count:
        return pieces
    pieces, joined = list(pieces), []
    while pieces and pieces[-1][1] < 2 * count:
        folder, rows = pieces.pop()
        joined.append(folder)
        count += rows
    folder = new_folder()
    rows = batch.select(ALERT_ROWS_SCHEMA.fieldNames()).unionByName(_read(batch.sparkSession, root, joined))
    rows.hint("rebalance").write.parquet(folder_path(root, folder))
    return [*pieces, [folder, count]]


def _merge(base: Version | None, batch: DataFrame, root: str, null_keys: str, buckets: int) -> dict:
    """The parts of the version that follows ``base`` when ``batch`` is merged into it."""
    parts = base.parts if base else {"buckets": buckets, "keyed": {}, "no_route": []}
    pieces = parts["no_route"]
    if null_keys == "distinct":
        pieces = _add_routeless(batch.where(F.col("route_id").isNull()), root, pieces)
        batch = batch.where(F.col("route_id").isNotNull())
    elif pieces:
        raise ValueError("this store keeps every alert without a route; start a new one to fold them")
    keyed = _merge_keyed(batch, root, parts["keyed"], parts["buckets"], null_keys)
    return {"buckets": parts["buckets"], "keyed": keyed, "no_route": pieces}


def seed_alerts(alert_rows: DataFrame, root: str, null_keys: str = "distinct", buckets: int = BUCKETS) -> int:
    """Start an empty store with the current state of ``alert_rows``; a store that
    already has a version is left as it is.  Returns the published version."""
    return change(alert_rows.sparkSession, root, lambda base: None if base else _merge(None, alert_rows, root, null_keys, buckets)).number


def upsert_alerts(batch: DataFrame, root: str, null_keys: str = "distinct", writer: str = "", buckets: int = BUCKETS) -> int:
    """Merge a batch of flattened alert rows into the store's newest version and
    publish the result as the next one; returns the published version.

    The batch is read several times, and again if another writer publishes first, so persist one that is costly to compute.
    ``writer`` (``<stream id>/<batch>``) names the batch of a stream, so that a
    replay of a batch that was merged before changes nothing.  A store either keeps every
    alert without a route (``null_keys="distinct"``) or folds them by entity (``"equal"``); one that
    keeps them can't change over.  ``buckets`` counts for a new store only.
    """
    return change(batch.sparkSession, root, lambda base: _merge(base, batch, root, null_keys, buckets), writer).number
