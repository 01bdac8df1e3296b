"""Remove passages that repeat earlier ones, by winnowing over lines and over runs of words.

Of every window of consecutive lines with at least ``window_words`` words, the line with the smallest hash is
selected; a fingerprint is the run of lines from a selected one on that again has ``window_words`` words. Passages
may also begin and end inside lines, so runs of ``window_words`` words are winnowed in the same way, wherever lines
break. Texts that share a passage select the same places in it. Each later copy of a fingerprint is
matched with its first one in the corpus, the match is extended word by word both ways, and the later copy is
deleted. Neighbouring fingerprints of a passage adjoin, so less than one window is left to extend over at either end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.groups import maybe_among, stored
from transitlake.llm.texts import shingle_hashes, slices, word_hashes, word_places

WINDOW_WORDS = 25

_PLACES = "doc_id long, text_key long, word int, origin int, size int, mark long"
_EDGES = "from_doc long, from_key long, from_word int, side int, near binary"


def line_marks(text: bytes, window_words: int) -> list[tuple[int, int, int]]:
    """``(first word, words, fingerprint)`` of the selected runs of whole lines of one text."""
    lines = text.split(b"\n")
    sums = np.concatenate([[0], np.cumsum([len(x.split()) for x in lines])])
    if sums[-1] < window_words:
        return []
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], dtype=np.uint64)
    ends = np.searchsorted(sums, sums[:-1] + window_words)  # first end with enough words, past the text if none
    full = np.flatnonzero(ends <= len(hashes)).tolist()
    found = []
    for line in sorted({start + int(hashes[start : ends[start]].argmin()) for start in full}):
        if ends[line] <= len(hashes):
            run = hashes[line : ends[line]]
            found.append((int(sums[line]), int(sums[ends[line]] - sums[line]), int(shingle_hashes(run, len(run)).view(np.int64)[0])))
    return found


def _slide(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def word_marks(words: np.ndarray, bounds: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, origins and fingerprints of the selected runs of ``window_words`` words, of all texts of a slice.

    The origin is the place itself, but in a stretch that repeats itself at once ("ha ha ha") it is the place of the
    stretch's first such run: the stretch is one passage and no copy of itself.
    """
    span = 2 * window_words - 1  # words of one window of runs
    if len(words) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = shingle_hashes(words, window_words)
    least = _slide(np.minimum, runs, window_words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least[text[: len(least)] != text[span - 1 :]] = 0  # windows that reach into the next text
    edge = np.zeros(window_words - 1, dtype=np.uint64)
    at = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge]), window_words) == runs)
    at = at[np.lexsort((at, runs[at]))]
    chained = np.zeros(len(at), dtype=bool)
    chained[1:] = (runs[at[1:]] == runs[at[:-1]]) & (at[1:] - at[:-1] < window_words) & (text[at[1:]] == text[at[:-1]])
    origin = at[np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))]
    # Inside a stretch, a run every half window covers all of it.
    part = (at - origin) // max(1, window_words // 2)
    needed = ~chained
    needed[1:] |= part[1:] != part[:-1]
    at, origin = at[needed], origin[needed]
    return at, origin, runs[at].view(np.int64)


def _places(docs: DataFrame, window_words: int) -> DataFrame:
    """The selected runs of every text: first word, origin, number of words and fingerprint."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words, bounds = word_hashes(data, offsets, fold=False)
                at, origin, marks = word_marks(words, bounds, window_words)
                whole, lines = data.tobytes(), []
                for start, end, first in zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(), strict=True):
                    lines += [(first + word, first + word, size, mark) for word, size, mark in line_marks(whole[start:end], window_words)]
                found = np.stack([at, origin, np.full(len(at), window_words), marks], axis=1)
                found = np.concatenate([found, np.array(lines, dtype=np.int64).reshape(-1, 4)])
                found = found[np.argsort(found[:, 0], kind="stable")]
                text = np.searchsorted(bounds, found[:, 0], side="right") - 1
                found[:, :2] -= bounds[text][:, None]
                ids = [rows.column(c).take(pa.array(text)) for c in ("doc_id", "text_key")]
                numbers = [pa.array(found[:, n].astype(np.int32)) for n in range(3)]
                yield pa.RecordBatch.from_arrays([*ids, *numbers, pa.array(found[:, 3])], ["doc_id", "text_key", "word", "origin", "size", "mark"])

    return docs.mapInArrow(scan, _PLACES)


def _matches(places: DataFrame) -> DataFrame:
    """Every later copy of a fingerprint with the place of its first one."""
    repeated = places.groupBy("mark").count().filter("count > 1")
    # Only fingerprints that may be repeated are shuffled with their places.
    places = places.filter(maybe_among(repeated, "mark"))
    place = F.struct("doc_id", "text_key", "word")
    first = places.groupBy("mark").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    later = places.join(first, "mark").filter(F.struct("doc_id", "text_key", F.col("origin").alias("word")) > F.col("first"))
    return later.select("doc_id", "text_key", "word", "size", "first.*").toDF("doc_id", "text_key", "word", "size", "from_doc", "from_key", "from_word")


def _edges(matches: DataFrame) -> DataFrame:
    """The ends of matches that no other match of the text adjoins; ``side`` is -1 on the left and 1 on the right."""
    along = Window.partitionBy("doc_id", "text_key").orderBy("word", "size")
    end = F.col("word") + F.col("size")
    near = matches.withColumn("last", F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))).withColumn("next", F.lead("word").over(along))
    left = F.when((F.col("word") > 0) & (F.col("from_word") > 0) & (F.coalesce("last", F.lit(0)) < F.col("word")), F.struct(F.col("word").alias("at"), "from_word", F.lit(-1).alias("side")))
    right = F.when(F.col("next").isNull() | (F.col("next") > end), F.struct(end.alias("at"), (F.col("from_word") + F.col("size")).alias("from_word"), F.lit(1).alias("side")))
    ends = near.select("doc_id", "text_key", "from_doc", "from_key", F.explode(F.array_compact(F.array(left, right))).alias("e"))
    return ends.select("doc_id", "text_key", "from_doc", "from_key", "e.*")


def _surroundings(keyed: DataFrame, edges: DataFrame, reach: int) -> DataFrame:
    """Hashes of up to ``reach`` words beyond each edge in the text that has the first copy, nearest first."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words, bounds = word_hashes(data, offsets, fold=False)
                found = []
                for row, (first, last) in zip(rows.select(["_id", "_key", "asked"]).to_pylist(), zip(bounds[:-1], bounds[1:], strict=True), strict=True):
                    own = words[first:last]
                    for edge in row["asked"]:
                        at, side = edge["from_word"], edge["side"]
                        near = own[at : at + reach] if side > 0 else own[max(0, at - reach) : at][::-1]
                        found.append((row["_id"], row["_key"], at, side, near.tobytes()))
                columns = zip(*found, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["from_doc", "from_key", "from_word", "side", "near"])

    asked = edges.groupBy(F.col("from_doc").alias("_id"), F.col("from_key").alias("_key")).agg(F.collect_set(F.struct("from_word", "side")).alias("asked"))
    asked = stored(asked, "passage-sources")
    texts = keyed.filter(maybe_among(asked, "_id", "_key")).join(asked, ["_id", "_key"])
    return texts.select("_id", "_key", "text", "asked").mapInArrow(read, _EDGES).dropDuplicates(["from_doc", "from_key", "from_word", "side"])


def _grown(words: np.ndarray, parts: list[dict]) -> list[tuple[int, int]]:
    """Ranges of repeated words: the matches, and at their edges all words equal to those around the first copy."""
    ranges = []
    for part in parts:
        start, end = part["start"], part["end"]
        if part["side"]:
            near = np.frombuffer(part["near"], dtype=np.uint64)
            own = words[end : end + len(near)] if part["side"] > 0 else words[max(0, start - len(near)) : start][::-1]
            different = np.flatnonzero(own != near[: len(own)])
            size = int(different[0]) if len(different) else len(own)
            start, end = (start, end + size) if part["side"] > 0 else (start - size, end)
        if start < end:
            ranges.append((start, end))
    return sorted(ranges)


def repeated_words(docs: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The rows without repeated passages, and the others with the ranges of words that repeat an earlier passage.

    Both have ``doc_id`` and ``text``; ``repeated`` holds sorted ranges of ``start`` and ``end``, which may overlap or be none.
    Earlier means a smaller ``doc_id``, or further up in the same text. Passages of ``2 * window_words - 1`` words
    are always found, shorter ones of at least ``window_words`` words if a fingerprint falls into them. Words are
    compared with their case; white space between them does not count.
    """
    keyed = docs.select("doc_id", "text", F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_key"))
    known = keyed.filter("_id is not null and text is not null")
    places = stored(_places(known.select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), "text"), window_words), "passages")
    matches = stored(_matches(places).distinct(), "passage-matches")
    edges = stored(_edges(matches), "passage-edges")
    around = edges.join(_surroundings(known, edges, window_words - 1), ["from_doc", "from_key", "from_word", "side"])
    nothing = F.lit(None).cast("binary")
    parts = matches.select("doc_id", "text_key", F.col("word").alias("start"), (F.col("word") + F.col("size")).alias("end"), F.lit(0).alias("side"), nothing.alias("near"))
    parts = parts.unionByName(around.select("doc_id", "text_key", F.col("at").alias("start"), F.col("at").alias("end"), "side", "near"))
    found = parts.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_list(F.struct("start", "end", "side", "near")).alias("parts"))
    found = stored(found, "repeated-passages")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words, bounds = word_hashes(data, offsets, fold=False)
                parts = rows.column("parts").to_pylist()
                ranges = [_grown(words[a:b], own or []) for a, b, own in zip(bounds[:-1], bounds[1:], parts, strict=True)]
                repeated = pa.array([[{"start": a, "end": b} for a, b in own] for own in ranges], kind)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text"), repeated], ["doc_id", "text", "repeated"])

    # Only texts that may change are shuffled.
    doubtful = F.col("_id").isNotNull() & maybe_among(found, "_id", "_key")
    changed = keyed.filter(doubtful).join(found, ["_id", "_key"], "left").select("doc_id", "text", "parts")
    kind = docs.schema["doc_id"].dataType.simpleString()
    changed = changed.mapInArrow(grow, f"doc_id {kind}, text string, repeated array<struct<start:int,end:int>>")
    return keyed.filter(~doubtful).select("doc_id", "text"), changed


def cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without these ranges of words, and how many of its lines lost words.

    Of the white space on both sides of a deleted passage one side stays, rather the one with a line break.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_places(data, np.array([0, len(data)]))
    gone = np.zeros(len(starts) + 1, dtype=np.int64)
    for start, end in ranges:
        gone[start] += 1
        gone[end] -= 1
    gone = np.cumsum(gone) > 0
    if gone[:-1].all():
        return b"", text.count(b"\n") + 1
    lines = len(np.unique(np.cumsum(data == 10)[starts[gone[:-1]]]))
    kept, at = [], 0
    changes = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
    for start, end in zip(changes[::2].tolist(), changes[1::2].tolist(), strict=True):
        if start == 0 or end < len(starts) and b"\n" in text[ends[start - 1] : starts[start]]:
            first, last = starts[start], starts[end]
        else:
            first, last = ends[start - 1], ends[end - 1]
        kept.append(text[at:first])
        at = last
    return b"".join([*kept, text[at:]]), lines


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every text without the passages that repeat earlier ones.

    Returns ``doc_id``, ``text`` and ``n_removed`` (lines deleted in whole or in part), one row per input row. The
    first copy of a passage stays, and so do repeated words too few to be a passage.

    * Null texts stay null; rows without ``doc_id`` stay as they are and lend no passages.
    * Repeated rows (same id, same text) count as one text and all get its result.
    * Only ``doc_id`` and ``text`` are read.
    """

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, ranges in zip(batch.column("text"), batch.column("repeated"), strict=True):
                whole, count = text.as_py(), 0
                if len(ranges):
                    left, count = cut(whole.encode(), [(r["start"], r["end"]) for r in ranges.as_py()])
                    whole = left.decode()
                texts.append(whole)
                counts.append(count)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], ["doc_id", "text", "n_removed"])

    same, changed = repeated_words(docs, window_words)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return same.withColumn("n_removed", F.lit(0)).unionByName(changed.mapInArrow(delete, f"doc_id {kind}, text string, n_removed int"))
