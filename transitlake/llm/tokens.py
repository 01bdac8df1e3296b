"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel pieces.

Encoding works on pre-tokens, the matches of a split pattern. Where a word or
stop is followed by a blank or line end, every pre-tokenisation has a boundary. A long text is
cut at such places; the pieces are encoded on different executors and their ids joined. A long text without
such a place stays whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.texts import slices

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Every pre-tokenisation has a boundary here, wherever it started.
_RESYNC = re.compile(r"(?<=[\w.,;:!?])(?=[ \n])")
CHUNK = 32_768


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    """A rank file (base64 token and rank per line), read where the job starts and sent along with it."""
    with open(path, "rb") as file:
        return file.read()


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """Cut a text into pieces of about ``size`` characters that encode as they do in the whole text."""
    cuts = [0]
    while cuts[-1] + size < len(text):
        found = _RESYNC.search(text, cuts[-1] + size)
        if not found:
            break
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def _encoded(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Replace ``text`` by its ``tokens``; the other columns pass through."""
    others = [c for c in rows.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for part, data, offsets in slices(batch):
                whole = data.tobytes()
                ids = [encoding.encode_to_numpy(whole[a:b].decode(), disallowed_special=()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), tokens], [*others, "tokens"])

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(encode, f"{types}, tokens array<int>")


def encode(docs: DataFrame, ranks: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row's whole text, without special tokens.

    * Null and empty texts have no tokens. Null and repeated ids are kept, one row per input row.
    * Texts beyond two chunks are encoded piece by piece; one without a place to cut stays whole.
    * Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = _encoded(rows.filter(F.length("text") <= 2 * chunk), ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text")), strict=True):
                pieces = chunks(text.as_py(), chunk)
                columns = [pa.array([row.as_py()] * len(pieces)), pa.array([doc_id.as_py()] * len(pieces), doc_id.type), pa.array(range(len(pieces)), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.string())], ["row", "doc_id", "piece", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    long = rows.filter(F.length("text") > 2 * chunk).withColumn("row", F.monotonically_increasing_id())
    pieces = long.mapInArrow(cut, f"row long, doc_id {kind}, piece int, text string").repartition("row", "piece")
    joined = _encoded(pieces, ranks).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("piece", "tokens"))).alias("parts")
    )
    return short.unionByName(joined.select("doc_id", F.flatten(F.col("parts.tokens")).alias("tokens")))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for, to ``doc_id`` and ``tokens``; null tokens decode to nothing."""

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [encoding.decode_bytes(ids.values.to_numpy() if ids.is_valid else []) for ids in part.column("tokens")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(join_bytes, f"doc_id {kind}, tokens array<int>, decoded binary")
