"""Similar texts by the Jaccard similarity of their word n-gram sets, found exactly.

Two texts of similarity at least t share all but D = |A xor B| of their shingles, where
D <= n (1 - t) / t for the smaller set size n. Shingles have one global order: rarity
class first (estimated from counts), then hash. It follows that two such texts

* share one of the first D + 1 *rare* shingles of each, or
* share no rare shingle, and somewhere in the first k (D - r + 1) *frequent* shingles of
  each (r: its number of rare ones) a run of k neighbours.

So a text is indexed under single rare shingles and, only when these are too few,
under combinations of k neighbouring frequent ones. A popular passage thus
brings together only texts that consist of popular passages.

Candidates are compared in bounded blocks, first by small parity bitmaps (two sets differ in at least as
many elements as their bitmaps in bits), then by their texts. What leaves a block is
a spanning forest of what is left, not the pairs. Texts that representatives have linked already are not compared
again, so a large group of copies costs in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import components
from transitlake.llm.groups import in_block_pairs, least_reachable, maybe_among, runs, stored
from transitlake.llm.texts import mix, shingle_hashes, shingle_sets, slices, word_hashes

# Words and shingles are counted in 2^16 hash classes each: one megabyte, whatever the corpus.
CLASSES = 1 << 16
_CLASS_SHIFT = np.uint64(64 - 16)
# A shingle is frequent when at least this many chance copies are expected from its words' counts,
RARE_BELOW = 1e-3
# or when its class is fuller than chance allows, by this many standard deviations: a popular passage.
CROWDED = 6
# Shingles per block of texts, and the same per block of bitmaps, where each text counts for at least 500.
BLOCK_SHINGLES, BITMAP_SHINGLES, BITMAP_LEAST = 50_000, 1_000_000, 500


def class_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often the words (first row) and shingles (second row) of each hash class occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, CLASSES), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch):
                hashes, _ = word_hashes(data, offsets)
                for row, values in enumerate((hashes, shingle_hashes(hashes, words))):
                    totals[row] += np.bincount((values >> _CLASS_SHIFT).astype(np.int64), minlength=CLASSES)
        totals = totals.ravel()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["class", "n"])

    rows = docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(2 * CLASSES)
    counts[table["class"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(2, CLASSES)


def ordered_shingles(words: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Shingle hashes whose numeric order is the global order: six bits of rarity class, then hash.

    The class is the binary logarithm of the chance copies expected from the words' counts;
    all frequent shingles share the last class.
    """
    hashed = shingle_hashes(words, size)
    if not len(hashed):
        return hashed
    share = np.log2(np.maximum(counts[0], 1) / counts[0].sum())[(words >> _CLASS_SHIFT).astype(np.int64)]
    sums = np.concatenate([[0.0], np.cumsum(np.round(share * 1024))])  # whole numbers: the same at any place
    expected = (sums[size:] - sums[:-size]) / 1024 + np.log2(counts[0].sum())
    usual = counts[1].mean()
    crowded = (counts[1] > usual + CROWDED * np.sqrt(usual) + CROWDED)[(hashed >> _CLASS_SHIFT).astype(np.int64)]
    rare = np.clip(expected - np.log2(RARE_BELOW) + 62, 0, 62)
    level = np.where(crowded | (expected >= np.log2(RARE_BELOW)), 63, rare).astype(np.uint64)
    return (level << np.uint64(58)) | (hashed >> np.uint64(6))


def index_keys(shingles: np.ndarray, percent: int, run: int) -> np.ndarray:
    """The keys under which a text is indexed, given its set of ordered shingles."""
    allowed = len(shingles) * (100 - percent) // percent
    if not allowed:
        return shingles[:0]  # no different set can be similar enough
    rare = int(np.searchsorted(shingles, np.uint64(63 << 58)))
    singles = shingles[: min(allowed + 1, rare)]
    if rare > allowed:
        return singles
    frequent = shingles[rare : rare + run * (allowed - rare + 1)]
    return np.unique(np.concatenate([singles, shingle_hashes(frequent, run)]))


def parity_bitmap(shingles: np.ndarray, percent: int) -> bytes:
    """A bit per hash range: whether an odd number of elements falls there. More difference allowed takes more bits."""
    bits = 1 << max(6, (len(shingles) * (100 - percent) ** 2 // 200).bit_length() - 1)
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def plausible(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Symmetric boolean matrix of the pairs that sizes and bitmaps don't rule out."""
    total = sizes[:, None] + sizes[None, :]
    allowed = total * (100 - percent) // (100 + percent)
    possible = np.abs(sizes[:, None] - sizes[None, :]) <= allowed
    np.fill_diagonal(possible, False)
    widths = np.array([len(b) for b in bitmaps])
    for width in sorted(set(widths.tolist())):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(bitmaps[r], np.uint8).reshape(-1, width), axis=0) for r in rows])
        signs = 1 - 2 * np.unpackbits(folded, axis=1).astype(np.float32)
        differ = (8 * width - signs @ signs.T) / 2
        here = np.minimum(widths[rows][:, None], widths[rows][None, :]) == width
        cells = np.ix_(rows, rows)
        possible[cells] &= ~here | (differ <= allowed[cells])
    return possible


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, set size ``n``, two halves of the set's fingerprint, its bitmap and the index keys."""
    counts = class_counts(docs, words)
    run = max(2, min(4, (percent // (100 - percent) + 1) // 2)) if percent < 100 else 2

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hashes, bounds = word_hashes(data, offsets)
                every = ordered_shingles(hashes, counts, words)
                sets = []
                for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if end - start >= words:
                        own = np.sort(every[start : end - words + 1])
                        sets.append(own[np.append(True, own[1:] != own[:-1])])
                    else:
                        sets.append(shingle_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
                keys = [index_keys(s, percent, run) if len(s) > 1 else s[:0] for s in sets]
                with np.errstate(over="ignore"):
                    low = [np.add.reduce(mix(s), dtype=np.uint64) for s in sets]
                    high = [np.add.reduce(mix(~s), dtype=np.uint64) for s in sets]
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(np.array([len(s) for s in sets], dtype=np.int64)),
                        pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                        pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                        pa.array([parity_bitmap(s, percent) if len(k) else b"" for s, k in zip(sets, keys, strict=True)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64))),
                    ],
                    ["doc_id", "n", "low", "high", "bitmap", "keys"],
                )

    schema = "doc_id long, n long, low long, high long, bitmap binary, keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Symmetric boolean matrix of the pairs of sets whose Jaccard similarity is at least ``percent`` %."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = copies[column] > 1
    column = (np.cumsum(copies > 1) - 1)[column[shared]]
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    wide = max(1, (8 << 20) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        part = slice(*np.searchsorted(column, [first, first + wide]))
        held = np.zeros((len(sets), int(column[part][-1]) - first + 1), dtype=np.float32)
        held[owner[part], column[part] - first] = 1
        common += (held @ held.T).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * union) & (union > 0)
    np.fill_diagonal(linked, False)
    return linked


def _plausible_members(members: DataFrame, percent: int) -> DataFrame:
    """Regroup ``members`` (``lead``, ``doc_id``, ``n``, ``bitmap``): only texts with a plausible partner, by what these reach."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["lead", "_i", "_j"]):
            ids, sizes = group["doc_id"].to_numpy(), group["n"].to_numpy()
            possible = plausible(group["bitmap"].to_pylist(), sizes, percent)
            own = np.flatnonzero(possible.any(axis=1))
            if len(own):
                labels = least_reachable(possible)[own]
                least = np.full(len(ids), np.iinfo(np.int64).max)
                np.minimum.at(least, labels, ids[own])
                yield pa.RecordBatch.from_arrays([pa.array(least[labels]), pa.array(ids[own]), pa.array(sizes[own])], ["lead", "doc_id", "n"])

    keys = ["lead", "_i", "_j"]
    weighed = members.withColumn("weight", F.col("n") + BITMAP_LEAST)
    blocks = in_block_pairs(weighed, ["lead"], "doc_id", "weight", BITMAP_SHINGLES).select(*keys, "doc_id", "n", "bitmap")
    kept = blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "lead long, doc_id long, n long")
    return kept.distinct()


def _verified(candidates: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that span, in each pair of blocks, what is reachable by similar pairs.

    ``candidates`` has ``lead``, ``doc_id``, ``n`` and ``settled``: two settled texts of a group need not meet.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["lead", "_i", "_j"]):
            sets: list[np.ndarray] = []
            for batch in group.to_batches():
                for _, data, offsets in slices(batch):
                    sets += shingle_sets(*word_hashes(data, offsets), words)
            ids = group["doc_id"].to_numpy()
            root = least_reachable(similar(sets, percent))
            own = np.flatnonzero(root != np.arange(len(root)))
            if len(own):
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[root[own]])], ["a", "b"])

    keys = ["lead", "_i", "_j"]
    blocks = in_block_pairs(candidates, ["lead"], "doc_id", "n", BLOCK_SHINGLES, "settled").select(*keys, "doc_id")
    paired = docs.select("doc_id", "text").filter(maybe_among(candidates, "doc_id")).join(blocks, "doc_id").select(*keys, "doc_id", "text")
    return paired.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _spanning_links(candidates: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that span, in every group of candidates, what is reachable by similar pairs.

    A group of one block is compared whole. In a larger one, all blocks first meet only one block of representatives,
    drawn by hash: they link the copies of one text, however many there are. The largest part
    that hangs together then is settled, and only texts outside it still meet the whole group.
    """
    sizes = candidates.groupBy("lead").agg(F.ceil(F.sum("n") / F.lit(float(BLOCK_SHINGLES))).alias("blocks"))
    grouped = candidates.join(sizes, "lead")
    others = F.pmod(F.xxhash64(F.lit("representatives"), "doc_id"), F.col("blocks")) != 0
    links = stored(_verified(grouped.withColumn("settled", others), docs, words, percent), "links")
    large = grouped.filter("blocks > 1")
    if large.isEmpty():
        return links
    parts = components(links)
    labelled = large.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "lead", "doc_id", "n", F.coalesce("component", "doc_id").alias("part")
    )
    weights = labelled.groupBy("lead", "part").agg(F.sum("n").alias("weight"))
    largest = weights.groupBy("lead").agg(F.max_by("part", F.struct("weight", "part")).alias("largest"), F.count("*").alias("parts"))
    open_groups = labelled.join(largest.filter("parts > 1"), "lead").select("lead", "doc_id", "n", (F.col("part") == F.col("largest")).alias("settled"))
    return links.unionByName(_verified(stored(open_groups, "candidates"), docs, words, percent))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by n-gram Jaccard similarity of at least ``percent`` % (80 to 100).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, one row per input row.
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.

    * Null, empty or wordless text: an empty set, linked with nothing.
    * Fewer than ``words`` words: the whole sequence is the only shingle.
    * Null ``doc_id``: the row comes back with a null component and links nothing.
    * A ``doc_id`` on several rows: one node, with the links of all its texts.
    * Only ``doc_id`` and ``text`` are read; other columns may have any name.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    signed = stored(signatures(docs, words, percent), "shingles")
    known = signed.filter("doc_id is not null and n > 0")
    same_set = known.groupBy("low", "high", "n").agg(F.min("doc_id").alias("same"))
    first = same_set.select(F.col("same").alias("doc_id"), "low", "high", "n")
    postings = known.join(first, ["doc_id", "low", "high", "n"], "left_semi").select(
        "doc_id", F.explode("keys").alias("key")
    )
    leads = postings.groupBy("key").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).filter("lead < last")
    members = postings.join(leads, "key").select("lead", "doc_id").distinct()
    members = members.join(known.select("doc_id", "n", "bitmap"), "doc_id")
    candidates = stored(_plausible_members(members, percent), "candidates")
    links = _spanning_links(candidates, docs, words, percent)
    copies = known.join(same_set, ["low", "high", "n"]).select(F.col("doc_id").alias("a"), F.col("same").alias("b"))
    found = components(links.unionByName(copies.filter("a <> b")))
    return (
        signed.select("doc_id", "n")
        .join(found, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )
