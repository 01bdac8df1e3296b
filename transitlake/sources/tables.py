"""Readers for stored tables and landed payload tables.

Tables live as ``<folder>/<name>.parquet`` (a file or a directory of files).
Readers always pass the table's schema where it is fixed, so an empty or new
table reads without inference and a column-pruned scan reads only what it needs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.columns import null_if_na
from transitlake.schemas import PAYLOAD_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def read_payloads(spark: SparkSession, folder: str, name: str = "feed_snapshots") -> DataFrame:
    """Read a landed payload table with the fixed payload schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(folder, name))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``: a file landed twice is read once.

    Copies are found from a narrow scan of (snapshot_id, file, row index), which
    reads no payload bytes.  For every repeated id all copies but the first are
    dropped by an anti join on (file, row index).  The copies to drop are few,
    so Spark broadcasts them (its size check decides) and the payload bytes are
    never shuffled; only if copies were plentiful would it fall back to a
    sort-merge join.  Payloads that do not come straight from files (a stream
    micro-batch, an in-memory table) are de-duplicated by ``snapshot_id``.
    """
    try:
        located = payloads.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    except AnalysisException:
        return payloads.dropDuplicates(["snapshot_id"])
    copies = located.select("snapshot_id", "_file", "_row")
    repeated = (
        copies.groupBy("snapshot_id")
        .agg(F.min(F.struct("_file", "_row")).alias("_keep"), F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
    )
    extra = (
        copies.join(repeated, "snapshot_id")
        .where(F.struct("_file", "_row") != F.col("_keep"))
        .select(F.col("_file").alias("_xfile"), F.col("_row").alias("_xrow"))
    )
    cond = (located["_file"] == extra["_xfile"]) & (located["_row"] == extra["_xrow"])
    return located.join(extra, cond, "left_anti").drop("_file", "_row")


def with_na_as_null(df: DataFrame) -> DataFrame:
    """Static schedule text with pandas' NA tokens read as NULL, in every column."""
    return df.select([null_if_na(F.col(c)).alias(c) for c in df.columns])


def read_schedule_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored static schedule table (all text) with NA tokens as NULL."""
    return with_na_as_null(read_table(spark, folder, name))
