"""Find stretches of words that repeat themselves at once, and keep one copy of what they repeat.

A run is a longest stretch with a period: words that far apart are equal. Its beginning and its place one
period later start with the same words, as many as the run has beyond one period, and differ before and after
them. So every run is a maximal pair: two places whose common words can be extended to neither side. The pairs
come from the tree of common prefixes of a text's suffixes, walked from the longest prefixes up. Each node has the
places below it, in order and with the word on their left. When two nodes join, only places next to each other, closer than half of
what they share and with different words on their left, are a run; nothing has to be extended.

Places that start no long enough repetition are left out before the tree is built, so texts without runs cost one sort.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transitlake.llm.texts import mix, shingle_hashes, slices, word_hashes, word_places

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _stretches(words: np.ndarray, bounds: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Words inside runs of ``shared`` words that occur again in their own stretch, and the stretch of each.

    Begins with whole texts as stretches, and cuts them down until all that is left repeats nearby.
    """
    at, stretch = np.arange(len(words)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(at) >= shared:
        key = shingle_hashes(words[at], shared) + mix(stretch[: len(at) - shared + 1].astype(np.uint64))
        whole = np.flatnonzero(stretch[: len(key)] == stretch[shared - 1 :])
        order = whole[np.argsort(key[whole])]
        same = key[order[1:]] == key[order[:-1]]
        again = np.zeros(len(at) + 1, dtype=np.int64)
        again[order[1:][same]] = 1
        again[order[:-1][same]] = 1
        again[shared:] -= again[:-shared].copy()
        covered = np.cumsum(again[:-1]) > 0
        if covered.all():
            break
        at, stretch = at[covered], stretch[covered]
        # A gap between covered words ends a stretch.
        stretch = np.cumsum(np.concatenate([[0], (np.diff(at) > 1) | (np.diff(stretch) > 0)])) if len(at) else at
    else:
        return at[:0], at[:0]
    return at, stretch


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the next (by doubling the words compared)."""
    count = len(words)
    levels = [np.append(np.unique(words, return_inverse=True)[1].astype(np.int64) + 1, 0)]
    while levels[-1].max() < count:
        ranks, width = levels[-1], 1 << (len(levels) - 1)
        beyond = np.zeros(count, dtype=np.int64)
        beyond[: count - width] = ranks[width:count]
        levels.append(np.append(np.unique(ranks[:count] * (count + 1) + beyond, return_inverse=True)[1] + 1, 0))
    order = np.argsort(levels[-1][:count])
    one, other = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(levels) - 1)):
        step = (levels[level][one] == levels[level][other]).astype(np.int64) << level
        one += step
        other += step
    return order, one - order[:-1]


def _pairs(places: np.ndarray, shared: np.ndarray, left: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the maximal pairs that are runs, among suffixes in order.

    ``shared[i]`` is the number of words that ``places[i]`` and ``places[i + 1]`` share, 0 between separate trees.
    """
    found = []
    nodes = [(n, n, [place]) for n, place in enumerate(places.tolist())]  # by their first and last suffix
    links = np.argsort(-shared, kind="stable")
    links = links[shared[links] > 0]
    for link, depth in zip(links.tolist(), shared[links].tolist(), strict=True):
        (first, _, one), (_, last, other) = nodes[link], nodes[link + 1]
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for place in few:
            at = bisect_left(many, place)
            for near in many[max(0, at - 1) : at + 1]:
                period = abs(place - near)
                if 2 * period <= depth and left[place] != left[near]:
                    found.append((min(place, near), depth + period, period))
        for place in few:
            insort(many, place)
        nodes[first] = nodes[last] = (first, last, many)
    return found


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """``text, start, period, length`` of all runs, in this order, from the word hashes of several texts.

    Runs have at least ``min_words`` words and ``min_repeats`` (3 or more) periods; the period is the smallest one.
    """
    shared = min_words - min_words // min_repeats  # the least that both places of a run's pair have in common
    at, stretch = _stretches(words, bounds, shared)
    if not len(at):
        return np.zeros((0, 4), dtype=np.int64)
    own = mix(words[at] + mix(stretch.astype(np.uint64)))  # words of different stretches never match
    order, common = _suffixes(own)
    _, kinds = np.unique(own, return_inverse=True)
    left = np.concatenate([[-1], kinds[:-1]])
    begins = np.flatnonzero(np.diff(stretch, prepend=-1))
    left[begins] = -1 - begins
    # A tree whose places all have one word on their left holds no maximal pair.
    tree = np.concatenate([[0], np.flatnonzero(common < shared) + 1])
    varied = np.minimum.reduceat(left[order], tree) != np.maximum.reduceat(left[order], tree)
    taken = np.repeat(varied, np.diff(np.append(tree, len(order))))
    common = np.where(common < shared, 0, common)
    pairs = _pairs(order[taken], np.append(common, 0)[taken][:-1], left)
    runs = np.array(pairs, dtype=np.int64).reshape(-1, 3)
    runs = runs[(runs[:, 1] >= min_words) & (runs[:, 1] >= min_repeats * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]  # smallest period
    start = at[runs[:, 0]]
    text = np.searchsorted(bounds, start, side="right") - 1
    runs = np.stack([text, start - bounds[text], runs[:, 2], runs[:, 1]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def _kept_words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The texts from these words alone, with one blank between them."""
    starts, ends = (places[kept] for places in word_places(data, offsets))
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    text = np.searchsorted(offsets, starts, side="right")
    gaps = ends[:-1][text[1:] == text[:-1]]
    inside[gaps] = True
    spaced = data.copy()
    spaced[gaps] = 32
    sizes = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes), pa.py_buffer(spaced[inside]))


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Every document with its runs and with one period of each run left.

    Returns ``doc_id``, ``runs`` (``start``, ``length``, ``period``, all in words, by start and period) and ``text``: all words but those that some run
    has after its first period, with one blank between words. Words are what white space separates; their case counts.

    * Null, empty and blank texts have no runs and become empty.
    * Repeated rows, and rows without ``doc_id``, are each treated alone.
    * Only ``doc_id`` and ``text`` are read. A text is worked on whole, in one task.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words, bounds = word_hashes(data, offsets, fold=False)
                runs = find_runs(words, bounds, min_words, min_repeats)
                text, start, period, length = runs.T
                repeats = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(repeats, bounds[text] + start + period, 1)
                np.add.at(repeats, bounds[text] + start + length, -1)
                kept = np.cumsum(repeats[:-1]) == 0
                each = pa.StructArray.from_arrays([pa.array(a) for a in (start, length, period)], fields=list(_RUN))
                lists = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
                columns = [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(lists), each), _kept_words(data, offsets, kept)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, text string")
