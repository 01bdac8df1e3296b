"""The stored static schedule: four tables replaced together.

A refresh writes routes, trips, stop_times and stops into a new folder of its own
and publishes them as one version only after all four writes succeeded; if any write
fails, readers keep seeing the complete previous set.  Of refreshes that run at the same
time, the last one to finish stays.  Tables keep every source column as text, so a refresh with a new
column changes the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.schedule import SCHEDULE_TABLES
from transitlake.sinks.versions import change, folder_path, new_folder, newest_version


class EmptyScheduleError(RuntimeError):
    """Raised instead of publishing a schedule subset without stop times."""


def _write(df: DataFrame, path: str) -> int:
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return int(rows.get.get("n", 0) or 0)


def replace_static_tables(
    tables: dict[str, DataFrame], root: str, allow_empty: bool = False
) -> int:
    """Write the four tables as a new version and publish it; returns the version.

    ``stops`` may be given as a function of the written ``stop_times`` table, so
    that the stop-times subset is computed once and read back, not recomputed.
    """
    first = next(t for t in tables.values() if isinstance(t, DataFrame))
    spark = first.sparkSession
    folder = new_folder()
    folders = {name: f"{folder}/{name}" for name in SCHEDULE_TABLES}
    counts = {}
    for name in SCHEDULE_TABLES:
        table = tables[name]
        if callable(table) and not isinstance(table, DataFrame):
            table = table(spark.read.parquet(folder_path(root, folders["stop_times"])))
        counts[name] = _write(table, folder_path(root, folders[name]))
    if not allow_empty and counts["stop_times"] == 0:
        raise EmptyScheduleError("the schedule subset has no stop times; pass allow_empty=True to publish it")
    return change(spark, root, lambda base: folders).number


def read_static_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four tables of the published version."""
    version = newest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no static schedule has been published under {root}")
    return {name: spark.read.parquet(folder_path(root, version.parts[name])) for name in SCHEDULE_TABLES}
