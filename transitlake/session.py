"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library relies on.
REQUIRED_CONF = {
    # Feed times are UTC; show them so (the library's own dates and texts are UTC in any zone).
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesces small shuffles and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Feed payloads and texts can be large: rows are handed to Python 8 MB at a time, not only 10,000 at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# History writes pass ``partitionOverwriteMode=dynamic`` per write (a replayed
# stream batch rewrites its own batch partition and nothing else), so the
# session's default for other writes is left alone.


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session configured for this library; mainly for tests and local runs.

    On a cluster, create the session as usual and call ``configure(spark)``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("transitlake")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required session settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def may_use_local_folder(master: str) -> bool:
    """Whether driver and executors are one process (``local``, ``local[8]``), not a cluster."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session has none (a local run or a test) is a fresh local
    folder created and registered as the checkpoint directory.  On a cluster that
    would be a folder of one machine, so a missing setting is an error there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not may_use_local_folder(spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="transitlake-ckpt-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one job's stores."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the checkpoint root and read back, for results that several steps use.

    A lost executor then never makes Spark compute it again.
    """
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_path(path: str) -> str | None:
    """The local filesystem path behind a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:") :].replace("//", "/", 1) if path.startswith("file://") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
