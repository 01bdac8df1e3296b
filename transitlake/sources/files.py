"""Open files where Spark does: on the driver through Hadoop, on executors through pyarrow."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``(Hadoop filesystem, Hadoop path)``: the filesystem that Spark itself uses for ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def for_executors(spark: SparkSession, path: str) -> str:
    """``path`` as executors must be given it: one without a scheme names the cluster's default filesystem."""
    fs, target = hadoop_path(spark, path)
    return path if fs.getUri().getScheme() == "file" else target.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def pyarrow_uri(path: str) -> str:
    """``path`` with the scheme that pyarrow knows: Hadoop's ``s3a://`` is ``s3://`` there."""
    return "s3://" + path[len("s3a://") :] if path.startswith("s3a://") else path


def filesystem(path: str):
    """``(pyarrow filesystem, path within it)`` for a local path, a ``file:`` URI or
    any URI pyarrow understands (``hdfs://``, ``s3://``, ...) and ``s3a://``."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = path[len("file:") :]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(pyarrow_uri(path))
    return pafs.LocalFileSystem(), path


def with_scheme(folder: str, base: str, inner: str) -> str:
    """``inner``, a path below ``base``, written the way ``folder`` was, so Spark readers can open it.

    ``base`` is ``folder`` as its pyarrow filesystem names it.
    """
    return folder.rstrip("/") + "/" + inner[len(base.rstrip("/")) :].lstrip("/")
