"""Vectorised text helpers for Arrow batches: whole texts as byte arrays, never row by row.

A batch is worked through in slices of a few megabytes, so memory stays bounded
however many rows Spark puts into one batch; one very long text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1024

# The six ASCII white-space bytes that separate words: blank and \x09 to \x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Lower-cases A-Z and leaves every other byte, hence all of UTF-8, alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_S32, _S29 = np.uint64(32), np.uint64(29)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and orders of them are random."""
    x = (x ^ (x >> _S32)) * _M1
    x = (x ^ (x >> _S29)) * _M2
    return x ^ (x >> _S32)


def slices(
    batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES, count: int = SLICE_ROWS
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into ``(rows, bytes, offsets)`` slices of up to ``size`` bytes and ``count`` rows; a null text counts as empty.

    Text ``i`` of a slice is ``bytes[offsets[i]:offsets[i + 1]]``, in UTF-8.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + count, len(texts))
        yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_places(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: runs of bytes inside one text that are not marked in ``between``."""
    size = len(data)
    inside = ~between[data]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1] | first[1:size]
    ends_here = inside
    ends_here[:-1] &= ~inside[1:] | first[1:size]
    return np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, fold: bool = True, between: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, in order, and where each text's words begin and end.

    Words are as in ``word_places``, with A-Z lower-cased if ``fold``. The words of text ``i``
    are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    size = len(data)
    padded = np.zeros(size + 8, dtype=np.uint8)
    padded[:size] = LOWER[data] if fold else data
    starts, ends = word_places(data, offsets, between)
    eight = np.ndarray((size + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _M2
    active, at = np.arange(len(starts)), starts
    while len(active):
        chunk = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        mixed = (hashes[active] ^ chunk) * _M1
        hashes[active] = mixed ^ (mixed >> _S32)
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    hashed = words[size - 1 :].copy()
    for step in range(size - 2, -1, -1):
        hashed = mix(hashed * _M2 + words[step : step + count])
    return hashed


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted set of shingles of each text.

    A text of fewer than ``size`` words has its whole word sequence as one shingle,
    and one without words has the empty set.
    """
    runs = shingle_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        elif end > start:
            sets.append(shingle_hashes(words[start:end], end - start))
        else:
            sets.append(words[:0])
    return sets


def ngram_counts(data: np.ndarray, offsets: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Counts of each text's byte n-grams, hashed to ``buckets`` columns (a power of two)."""
    rows = len(offsets) - 1
    counts = np.zeros(rows * buckets, dtype=np.int64)
    total = len(data) - size + 1
    if total > 0:
        codes = np.zeros(total, dtype=np.uint32)
        for step in range(size):
            codes = (codes << np.uint32(8)) | data[step : step + total]
        codes = (codes + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(32 - buckets.bit_length() + 1)
        row = np.repeat(np.arange(rows), np.diff(offsets))
        same = row[:total] == row[size - 1 :]
        counts = np.bincount((row[:total] * buckets + codes)[same], minlength=rows * buckets)
    return counts.reshape(rows, buckets)
