"""Static GTFS archives: list members and read CSV members as text tables.

An archive table has one row per zip, with ``source`` and ``path`` (any
filesystem pyarrow can open: local, HDFS, S3...).  Listing and extraction run
on executors, one task per archive.  A member can only be inflated from its start, so one task
streams it, a few megabytes at a time, into files of bounded size that are cut at the ends of records
and all begin with the header.  Spark's CSV reader then parses those files in parallel.

Every value stays text exactly as written (leading zeros, spaces, inner quotes,
times past 24:00:00), except that pandas' NA tokens read as NULL.  Archives
whose headers order columns differently are aligned by column name.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.schedule import concat_parts
from transitlake.sources.files import filesystem, for_executors, with_scheme
from transitlake.sources.tables import with_na_as_null

_BOM = b"\xef\xbb\xbf"
_QUOTE, _LINE_END = b'"\n'
# Bytes read at once, and bytes from which on an extracted file ends with its next record.
CHUNK_BYTES = 4 << 20
PART_BYTES = 64 << 20


@contextmanager
def _open_zip(path: str, content: bytes | None = None) -> Iterator[zipfile.ZipFile]:
    if content is not None:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield archive
        return
    fs, inner = filesystem(path)
    with fs.open_input_file(inner) as stored, zipfile.ZipFile(stored) as archive:
        yield archive


class _RecordEnds:
    """Finds the line ends outside quotes in CSV text that comes in chunks.

    A quote opens a value only at its beginning; inside, two quotes in a row stand for one.
    """

    def __init__(self) -> None:
        self.inside, self.before, self.closed_last = False, b"\n", False

    def find(self, chunk: bytes) -> np.ndarray:
        """The places after each record end of the next chunk."""
        data = np.frombuffer(chunk, dtype=np.uint8)
        turns, inside = [], self.inside
        closed = -1 if self.closed_last else None  # where the last value closed
        for at in np.flatnonzero(data == _QUOTE).tolist():
            if inside:
                inside, closed = False, at
            elif closed == at - 1 or (chunk[at - 1 : at] if at else self.before) in (b",", b"\n", b"\r"):
                inside = True
            else:
                continue
            turns.append(at)
        ends = np.flatnonzero(data == _LINE_END)
        ends = ends[(np.searchsorted(turns, ends) + self.inside) % 2 == 0] + 1
        self.inside, self.before, self.closed_last = inside, chunk[-1:], not inside and closed == len(chunk) - 1
        return ends


def split_records(stream: BinaryIO, part_bytes: int = PART_BYTES, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, bytes]]:
    """``(part, bytes)`` of CSV text, in order; every part begins with the header and ends with a record.

    Holds one chunk at a time (and the header), however large the text or one of its values is.
    """
    ends, header = _RecordEnds(), b""
    chunk = stream.read(len(_BOM)).removeprefix(_BOM) + stream.read(chunk_bytes)
    while chunk:
        found = ends.find(chunk)
        cut = int(found[0]) if len(found) else len(chunk)
        header += chunk[:cut]
        if len(found):
            break
        chunk = stream.read(chunk_bytes)
    yield 0, header
    if not chunk:
        return
    part, size, chunk = 0, len(header), chunk[cut:]
    found = found[1:] - cut if chunk else None
    while chunk or (chunk := stream.read(chunk_bytes)):
        if found is None:
            found = ends.find(chunk)
        while size + len(chunk) > part_bytes and len(late := found[found >= part_bytes - size]) and late[0] < len(chunk):
            cut = int(late[0])
            yield part, chunk[:cut]
            part, size, chunk, found = part + 1, len(header), chunk[cut:], found[found > cut] - cut
            yield part, header
        yield part, chunk
        size += len(chunk)
        chunk, found = b"", None


def _archive_columns(archives: DataFrame) -> list:
    """source, path and (when the rows carry the bytes, as ``binaryFile`` rows do)
    content; otherwise content is NULL and the zip is opened by path."""
    content = F.col("content") if "content" in archives.columns else F.lit(None).cast("binary")
    return [F.col("source"), F.col("path"), content.alias("content")]


def _rows(batch: pa.RecordBatch, *names: str):
    return zip(*[batch.column(n).to_pylist() for n in names])


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, members = [], []
        for source, path, content in _rows(batch, "source", "path", "content"):
            with _open_zip(path, content) as archive:
                for name in archive.namelist():
                    sources.append(source)
                    members.append(name)
        yield pa.RecordBatch.from_pydict(
            {"source": pa.array(sources, pa.string()), "member": pa.array(members, pa.string())}
        )


def list_archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive: (source, member) as stored.

    ``archives`` has ``source`` and ``path`` columns, and optionally ``content``
    (the zip bytes, as ``spark.read.format("binaryFile")`` gives them; files over
    2 GB must be opened by path instead)."""
    return archives.select(*_archive_columns(archives)).mapInArrow(_list_members, "source string, member string")


def _safe(part: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in part)


def _write_parts(fs, folder: str, pieces: Iterator[tuple[int, bytes]]) -> int:
    """Write every part to a file of its own; returns the bytes written."""
    n_bytes = 0
    for part, own in groupby(pieces, key=itemgetter(0)):
        with fs.open_output_stream(f"{folder}/part-{part:05d}.csv") as out:
            for _, data in own:
                out.write(data)
                n_bytes += len(data)
    return n_bytes


def _extractor(members: list[str], out_dir: str, part_bytes: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(out_dir)
        for batch in batches:
            rows = {"archive": [], "source": [], "member": [], "path": [], "n_bytes": []}
            for index, source, path, content in _rows(batch, "archive", "source", "path", "content"):
                with _open_zip(path, content) as archive:
                    names = set(archive.namelist())
                    for member in members:
                        if member not in names:
                            continue
                        folder = f"{base.rstrip('/')}/{_safe(source)}-{zlib.crc32(path.encode()):08x}/{member}"
                        fs.create_dir(folder, recursive=True)
                        with archive.open(member) as stream:
                            n_bytes = _write_parts(fs, folder, split_records(stream, part_bytes))
                        rows["archive"].append(index)
                        rows["source"].append(source)
                        rows["member"].append(member)
                        rows["path"].append(with_scheme(out_dir, base, folder))
                        rows["n_bytes"].append(n_bytes)
            yield pa.RecordBatch.from_pydict(
                {
                    "archive": pa.array(rows["archive"], pa.int64()),
                    "source": pa.array(rows["source"], pa.string()),
                    "member": pa.array(rows["member"], pa.string()),
                    "path": pa.array(rows["path"], pa.string()),
                    "n_bytes": pa.array(rows["n_bytes"], pa.int64()),
                }
            )

    return extract


def extract_members(archives: DataFrame, members: list[str], out_dir: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Extract the named CSV members of every archive into ``out_dir`` (one task per
    archive); returns (archive, source, member, path, n_bytes), where ``path`` is a folder of files
    of about ``part_bytes``, each with the header, and ``archive`` follows the order of the archive rows."""
    indexed = archives.select(F.monotonically_increasing_id().alias("archive"), *_archive_columns(archives))
    return indexed.mapInArrow(
        _extractor(list(members), for_executors(archives.sparkSession, out_dir), part_bytes),
        "archive long, source string, member string, path string, n_bytes long",
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A GTFS CSV file, or a folder of files with one header, as text columns named by it; NA tokens as NULL."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)  # quoted values may hold line breaks
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return with_na_as_null(df)


def read_gtfs_member(
    spark: SparkSession,
    archives: DataFrame,
    member: str,
    work_dir: str,
    with_source: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read one CSV member of every archive into a table of text columns.

    Each archive's copy is parsed with its own header, then the copies are
    united by column name, named as in the first archive.  Only the list of
    extracted files (one row per archive) reaches the driver.
    """
    listing = extract_members(archives, [member], work_dir, part_bytes).orderBy("archive").collect()
    parts = []
    for row in listing:
        part = read_csv_text(spark, row["path"])
        if with_source:
            part = part.withColumn("source", F.lit(row["source"]))
        parts.append(part)
    if not parts:
        raise FileNotFoundError(f"no archive holds {member}")
    return concat_parts(parts)
