"""Realtime history that grows by appends: trip updates and vehicle positions.

Every write puts its rows into new files below ``<root>/<table>/write=<id>/feed_date=<day>/batch=<batch>`` and then
publishes a manifest (see ``sinks.versions``) that adds them to the history.  The manifest names, per table and day (the UTC
date of ``fetched_at``), the batches in use, with their rows and each source's latest poll.  So

* readers open exactly the folders in use, and a failed write is never seen;
* several writers can append at once, and a batch written again (a stream replay) takes its own place;
* merging the batches of a day (``compact_history``) or rebuilding days (``replace_days``) is one swap;
* the latest polls are found without a pass over the history (``latest_stored_polls``).

The manifest has an entry per batch in use, so merge the batches regularly, such as every day.  Nothing is deleted:
replaced files stay where they are, and no reader opens them.

An existing table can be attached as the history's base instead of being copied (``attach_history``).  Readers see the fixed
table schema without the partition columns; a lookup that bounds ``fetched_at`` should also bound ``feed_date`` to prune
whole days.  Each write task sorts its rows (no shuffle) so files are ordered by source and route or vehicle, which lets key
lookups skip row groups by their statistics; Bloom filters on trip and vehicle ids let them skip row groups that lack the key.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from transitlake.functions.columns import stamp_fetched_at, utc_date
from transitlake.schemas import TRIP_UPDATES_SCHEMA, VEHICLE_POSITIONS_SCHEMA
from transitlake.sinks.versions import change, newest_version

HISTORY_SCHEMAS = {
    "trip_updates": TRIP_UPDATES_SCHEMA,
    "vehicle_positions": VEHICLE_POSITIONS_SCHEMA,
}
PARTITION_COLUMNS = ["feed_date", "batch"]
# Order of rows inside each written file: lookups by route, trip or vehicle then
# skip most Parquet row groups using their min/max statistics.
WRITE_ORDER = {
    "trip_updates": ["source", "route_id", "trip_id", "fetched_at"],
    "vehicle_positions": ["source", "vehicle_id", "fetched_at"],
}
# Columns that single keys are looked up by. Within a route or a source they are spread over files whose
# min/max ranges overlap, so each file also says which values it lacks.
LOOKUP_KEYS = {"trip_updates": ["trip_id"], "vehicle_positions": ["vehicle_id", "trip_id"]}
BASE_BATCH = "base"
# The day that Spark's folders give to rows without a fetch time.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_BATCH_ID = re.compile(r"[A-Za-z0-9._-]+")


def _bloom_filters(table: str) -> dict[str, str]:
    """Write options for Bloom filters on the lookup keys, each as large as its file needs. Parquet writes one only
    where a dictionary does not list a column's values already."""
    keys = {f"parquet.bloom.filter.enabled#{key}": "true" for key in LOOKUP_KEYS[table]}
    return {"parquet.bloom.filter.adaptive.enabled": "true", **keys}


def new_batch_id() -> str:
    """A unique, time-ordered id for one batch write."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-w" + uuid.uuid4().hex[:8]


def table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _contents(parts: dict[str, Any] | None, table: str) -> dict[str, Any]:
    """What a manifest says of one table: ``days`` maps day and batch to ``{write, rows, polls}``, ``bases`` maps an attached path
    to its days and the days taken out of it, ``merged`` maps a stream to its last batch that was merged."""
    found = (parts or {}).get(table, {})
    return {"days": {}, "bases": {}, "merged": {}, **copy.deepcopy(found)}


def _stored(spark: SparkSession, root: str, table: str) -> dict[str, Any]:
    newest = newest_version(spark, root)
    return _contents(newest.parts if newest else None, table)


def _summaries(rows: DataFrame, *by: str) -> list:
    """Rows and latest poll per source of each day (and batch): one small row per folder."""
    day = F.coalesce(F.col("feed_date").cast("string"), F.lit(NO_DAY)).alias("day")
    per_source = rows.groupBy(day, *by, "source").agg(F.count("*").alias("n"), F.unix_micros(F.max("fetched_at")).alias("last"))
    polls = F.collect_list(F.struct("source", "last")).alias("polls")
    return per_source.groupBy("day", *by).agg(F.sum("n").alias("rows"), polls).collect()


def _summary(row) -> dict[str, Any]:
    return {"rows": row["rows"], "polls": {p["source"]: p["last"] for p in row["polls"] if None not in (p["source"], p["last"])}}


def _write(rows: DataFrame, root: str, table: str) -> dict[str, dict[str, Any]]:
    """Write rows with their partition columns into a new folder that no reader knows yet; returns its days and batches."""
    write = uuid.uuid4().hex
    folder = f"{table_root(root, table)}/write={write}"
    rows.sortWithinPartitions("feed_date", "batch", *WRITE_ORDER[table]).write.options(**_bloom_filters(table)).partitionBy(
        *PARTITION_COLUMNS
    ).parquet(folder)
    days: dict[str, dict[str, Any]] = {}
    written = rows.sparkSession.read.schema(_with_partitions(table)).parquet(folder)
    for row in _summaries(written, "batch"):
        days.setdefault(row["day"], {})[row["batch"]] = {"write": write, **_summary(row)}
    return days


def _with_partitions(table: str) -> StructType:
    partitions = [StructField("feed_date", DateType(), True), StructField("batch", StringType(), True)]
    return StructType(list(HISTORY_SCHEMAS[table].fields) + partitions)


def _stream_of(batch: str) -> tuple[str, int] | None:
    """The stream and number of a batch named ``<stream>-<number>``."""
    stream, _, number = batch.rpartition("-")
    return (stream, int(number)) if stream and number.isdigit() else None


def _append(rows: DataFrame, root: str, table: str, names: Iterable[str] = ()) -> int:
    """Write rows that name their batch, publish them, and return their number."""
    columns = [F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMAS[table].fields]
    written = _write(rows.select(*columns, "batch").withColumn("feed_date", utc_date("fetched_at")), root, table)
    names = {*names, *(name for batches in written.values() for name in batches)}
    _check(names)
    _add(rows.sparkSession, root, table, written, names)
    return sum(batch["rows"] for batches in written.values() for batch in batches.values())


def _check(names: Iterable[str]) -> None:
    """Batches name folders, so their ids must need no escaping there."""
    if unfit := [name for name in names if not _BATCH_ID.fullmatch(name)]:
        raise ValueError(f"a batch id has only letters, digits, dots, hyphens and underscores, not {unfit[0]!r}")


def _add(spark: SparkSession, root: str, table: str, written: dict[str, dict[str, Any]], names: set[str]) -> None:
    """Publish written batches in place of earlier ones of the same names."""

    def build(base):
        found = _contents(base.parts if base else None, table)
        known = {name for name in names if (s := _stream_of(name)) and found["merged"].get(s[0], -1) >= s[1]}
        held = {name for batches in found["days"].values() for name in batches}
        new = {name for batches in written.values() for name in batches} - known
        if not new and not (names - known) & held:
            return None
        days = {day: {n: b for n, b in batches.items() if n not in names - known} for day, batches in found["days"].items()}
        for day, batches in written.items():
            days.setdefault(day, {}).update({n: b for n, b in batches.items() if n in new})
        return {**(base.parts if base else {}), table: {**found, "days": {day: b for day, b in days.items() if b}}}

    change(spark, root, build)


def append_history(df: DataFrame, root: str, table: str, batch_id: str | None = None) -> int:
    """Append rows to a history table as one batch; returns the number of rows written.

    Rows keep their snapshot's ``fetched_at`` (stamped with the current time only
    when the column is missing).  No de-duplication: an unchanged update polled
    twice is stored twice.  A batch written again replaces its earlier rows.  A stream replays
    its last batch only; if that one (named ``<stream>-<number>``) was merged with others meanwhile, it is left as it is.
    """
    batch_id = str(batch_id or new_batch_id())
    _check([batch_id])
    if "fetched_at" not in df.columns:
        df = stamp_fetched_at(df)
    return _append(df.withColumn("batch", F.lit(batch_id)), root, table, [batch_id])


def append_batches(df: DataFrame, root: str, table: str) -> int:
    """Append a backlog in one job: rows name their batch in a column ``batch``. Otherwise as ``append_history``."""
    return _append(df, root, table)


def append_trip_updates(df: DataFrame, root: str, batch_id: str | None = None) -> int:
    """Append flattened trip-update rows to the trip-update history."""
    return append_history(df, root, "trip_updates", batch_id)


def append_vehicle_positions(df: DataFrame, root: str, batch_id: str | None = None) -> int:
    """Append flattened vehicle-position rows to the position history."""
    return append_history(df, root, "vehicle_positions", batch_id)


def attach_history(spark: SparkSession, root: str, table: str, path: str) -> None:
    """Make an existing Parquet table of history rows (the table's columns, any
    layout) part of a store's history without copying it.  Readers see its rows
    under batch ``base``, followed by everything appended since.  Attaching a
    table again changes nothing."""
    if path in _stored(spark, root, table)["bases"]:
        return
    days = {row["day"]: _summary(row) for row in _summaries(_read_base(spark, table, path))}

    def build(base):
        found = _contents(base.parts if base else None, table)
        if path in found["bases"]:
            return None
        found["bases"][path] = {"days": days, "without": []}
        return {**(base.parts if base else {}), table: found}

    change(spark, root, build)


def _read_base(spark: SparkSession, table: str, path: str, without: Iterable[str] = ()) -> DataFrame:
    rows = spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMAS[table].fields])
    rows = rows.withColumns({"feed_date": utc_date("fetched_at"), "batch": F.lit(BASE_BATCH)})
    if not without:
        return rows
    return rows.where(~F.coalesce(F.col("feed_date").cast("string"), F.lit(NO_DAY)).isin(list(without)))


def _read_batches(spark: SparkSession, root: str, table: str, days: dict[str, dict[str, Any]]) -> DataFrame:
    """The rows of the given batches, with their partition columns: only their folders are listed."""
    top = table_root(root, table)
    folders = [
        f"{top}/write={batch['write']}/feed_date={day}/batch={name}" for day, batches in days.items() for name, batch in batches.items()
    ]
    schema = _with_partitions(table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", top).parquet(*folders).select(schema.fieldNames())


def read_history(
    spark: SparkSession, root: str, table: str, keep_partitions: bool = False
) -> DataFrame:
    """Read a history table with its fixed schema; empty if nothing was written.
    Attached base tables come first, then the partitioned batches."""
    found = _stored(spark, root, table)
    df = _read_batches(spark, root, table, found["days"])
    for path, base in sorted(found["bases"].items()):
        df = _read_base(spark, table, path, base["without"]).unionByName(df)
    return df if keep_partitions else df.drop(*PARTITION_COLUMNS)


def rows_per_day(spark: SparkSession, root: str, table: str) -> dict[str, int]:
    """How many rows readers find for each day, from the manifest alone."""
    found = _stored(spark, root, table)
    counts = {day: sum(batch["rows"] for batch in batches.values()) for day, batches in found["days"].items()}
    for base in found["bases"].values():
        for day in base["days"].keys() - set(base["without"]):
            counts[day] = counts.get(day, 0) + base["days"][day]["rows"]
    return counts


def latest_stored_polls(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of each source's most recent poll in a history, repeated rows kept.

    The manifest names each source's latest poll and the batches that hold rows of it, so nothing else is opened.  A
    batch that lands late counts by its fetch times.  A poll that stored no rows is invisible here.
    """
    found = _stored(spark, root, table)
    bases = {
        path: [base["days"][day]["polls"] for day in base["days"].keys() - set(base["without"])]
        for path, base in found["bases"].items()
    }
    latest: dict[str, int] = {}
    batches = [batch["polls"] for day in found["days"].values() for batch in day.values()]
    for polls in [*batches, *(polls for days in bases.values() for polls in days)]:
        for source, last in polls.items():
            latest[source] = max(last, latest.get(source, last))

    def hold(polls: dict[str, int]) -> list[int]:
        return [last for source, last in polls.items() if latest[source] == last]

    days = {day: {name: b for name, b in named.items() if hold(b["polls"])} for day, named in found["days"].items()}
    rows = _read_batches(spark, root, table, days)
    for path, polls_of_days in bases.items():
        if held := [last for polls in polls_of_days for last in hold(polls)]:
            base = _read_base(spark, table, path, found["bases"][path]["without"])
            rows = rows.unionByName(base.where(F.col("fetched_at") >= F.timestamp_micros(F.lit(min(held)))))
    polls = spark.createDataFrame(list(latest.items()), "source string, last long")
    polls = polls.select("source", F.timestamp_micros("last").alias("fetched_at"))
    return rows.drop(*PARTITION_COLUMNS).join(polls, ["source", "fetched_at"], "left_semi").select(HISTORY_SCHEMAS[table].fieldNames())


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Write each day's batches as one, for days that have several; readers get the same rows.

    The merged days count only once they are published, so a failed run changes nothing.
    Batches appended meanwhile or later are read beside the merged one; a day whose merged batches were replaced
    meanwhile stays as it is.  Attached base tables are left as they are.  Returns, per table and day, the rows in
    the batches and how many were in use before and after.
    """
    report = []
    for table in HISTORY_SCHEMAS:
        before = _stored(spark, root, table)["days"]
        several = {day: batches for day, batches in before.items() if len(batches) > 1}
        if several:
            # Ranges over the write order split a busy day over many tasks.
            rows = _read_batches(spark, root, table, several).withColumn("batch", F.lit("merged-" + new_batch_id()))
            merged = _write(rows.repartitionByRange("feed_date", *WRITE_ORDER[table]), root, table)
            _swap_merged(spark, root, table, several, merged)
        after = _stored(spark, root, table)["days"]
        report += [
            (table, day, sum(b["rows"] for b in batches.values()), len(before.get(day, batches)), len(batches))
            for day, batches in sorted(after.items())
        ]
    return spark.createDataFrame(
        report, "table string, day string, n_rows bigint, batches_before bigint, batches_after bigint"
    ).select("table", F.expr("try_cast(day AS date)").alias("feed_date"), "n_rows", "batches_before", "batches_after")


def _swap_merged(spark: SparkSession, root: str, table: str, several: dict, merged: dict) -> None:
    def build(base):
        found = _contents(base.parts, table)
        for day, batches in several.items():
            now = found["days"].get(day, {})
            if any(now.get(name) != batch for name, batch in batches.items()):
                continue
            found["days"][day] = {name: batch for name, batch in now.items() if name not in batches} | merged[day]
            for stream, number in filter(None, map(_stream_of, batches)):
                found["merged"][stream] = max(number, found["merged"].get(stream, number))
        return {**base.parts, table: found}

    change(spark, root, build)


def replace_days(spark: SparkSession, root: str, rebuilt: dict[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Put new rows in place of everything the history holds for some days, in all tables together.

    ``rebuilt`` maps a table to its new rows and the days (``yyyy-MM-dd``, UTC) that they replace; a day without new rows becomes
    empty.  Attached base tables are not written to; readers leave out their rows of these days.  If
    another writer changes one of the days meanwhile, nothing is replaced and the job fails.
    """
    before = {table: _stored(spark, root, table) for table in rebuilt}
    batch = "rebuilt-" + new_batch_id()
    written = {}
    for table, (rows, days) in rebuilt.items():
        rows = rows.select(HISTORY_SCHEMAS[table].fieldNames())
        rows = rows.withColumns({"feed_date": utc_date("fetched_at"), "batch": F.lit(batch)})
        chosen = rows.where(F.col("feed_date").cast("string").isin(list(days)))
        written[table] = _write(chosen, root, table)

    def build(base):
        parts = dict(base.parts) if base else {}
        for table, (_, days) in rebuilt.items():
            found = _contents(parts, table)
            for day in days:
                if found["days"].get(day) != before[table]["days"].get(day):
                    raise RuntimeError(f"{table} of {day} changed while the day was rebuilt; run the job again")
                for stream, number in filter(None, map(_stream_of, found["days"].pop(day, {}))):
                    found["merged"][stream] = max(number, found["merged"].get(stream, number))
                if day in written[table]:
                    found["days"][day] = written[table][day]
                for attached in found["bases"].values():
                    attached["without"] = sorted({*attached["without"], *({day} & attached["days"].keys())})
            parts[table] = found
        return parts

    change(spark, root, build)


def ensure_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The realtime tables as DataFrames (empty when new), registered as temp views
    ``trip_updates``, ``vehicle_positions`` and ``alerts`` for ``spark.sql``."""
    from transitlake.sinks.alert_store import read_current_alerts

    tables = {name: read_history(spark, root, name) for name in HISTORY_SCHEMAS}
    tables["alerts"] = read_current_alerts(spark, table_root(root, "alerts"))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
