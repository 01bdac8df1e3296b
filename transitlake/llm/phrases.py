"""Mine phrases whose words occur together far more often than by chance.

Every task cuts its texts into shards. A shard's words are numbered and indexed in the manner of full-text indexes: two
Burrows-Wheeler transforms, of the word sequence and of its reverse. A phrase is a range of rows in either; the words found in
its rows are all its extensions to the left (or right) with their counts, and give the ranges of the longer phrases. So the
phrases of each length follow from those one word shorter, without looking at the texts again. Counts of all shards are summed by Spark.

A phrase is only as frequent as its rarest part. Passes over hashed words, pairs and triples, each counting only what the one
before left possible, therefore tell which of them can belong to a frequent phrase. Shards are indexed without all other pairs.

A phrase that begins or ends with a common word never scores high. So only phrases with a rare word at one end are counted; these include
all parts and extensions of those with rare words at both ends. If the best phrases found don't outdo all that was
left out, the language is counted again, with a limit that follows from their scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.groups import FILTER_BITS, bit_table, stored
from transitlake.llm.texts import LOWER, mix, shingle_hashes, slices, word_hashes, word_places

SHARD_BYTES = 8 << 20
MAX_WORDS = 5
MIN_COUNT = 100
# Phrases of up to so many words are counted by hash first.
SIFTED_WORDS = 3
# Words are first taken for rare if they are among so many of the rarest ones for each phrase asked for, and make up no more than
# this share of the text. Languages with few frequent words have no limit.
RARE_WORDS = 16
RARE_SHARE = 0.4
FEW_WORDS = 4
# A task sums the counts of its shards until it holds so many.
HELD_PHRASES = 1_000_000

# Phrases never cross these: .,;:!? and the line breaks \x0A to \x0D.
ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
BETWEEN_WORDS = ENDS_PIECE.copy()
BETWEEN_WORDS[[32, 9]] = True


class Shard:
    """The words of some texts: hashes that differ between languages, and where each word's piece begins."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.langs = rows.column("lang")
        self.data = np.full(len(data) + 1, 32, dtype=np.uint8)  # a blank follows the last word too
        np.take(LOWER, data, out=self.data[:-1])
        self.words, bounds = word_hashes(data, offsets, between=BETWEEN_WORDS)
        self.starts, self.ends = word_places(data, offsets, BETWEEN_WORDS)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        names = self.langs.dictionary_encode()
        # Mixed once more, or the word "de" in "en" would have the hash of the word "en" in "de".
        salts = mix(np.array([hash_of(name) for name in names.dictionary.to_pylist()], dtype=np.uint64))
        self.lang = names.indices.to_numpy()[self.text]
        self.words = mix(self.words + salts[self.lang]) if len(self.words) else self.words
        piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[data]), self.starts)
        self.piece = np.cumsum(np.append(True, (piece[1:] != piece[:-1]) | (self.text[1:] != self.text[:-1]))[: len(self.words)])

    def frequent(self, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and which of them lie in one piece and are marked in a bit table."""
        hashes = shingle_hashes(self.words, size)
        at = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        return hashes, ((bits[at >> 6] >> (at & 63)) & 1 == 1) & (self.piece[: len(at)] == self.piece[size - 1 :])

    def phrases(self, at: np.ndarray, size: int, counts: np.ndarray) -> pa.RecordBatch:
        """Rows of ``lang``, ``phrase`` and ``n`` for the ``size`` words from each of these on, with one blank between words."""
        words = (at[:, None] + np.arange(size)).ravel()
        lengths = self.ends[words] - self.starts[words] + 1
        lengths[size - 1 :: size] -= 1
        begins = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(begins[-1]) + np.repeat(self.starts[words] - begins[:-1], lengths)
        joined = self.data[source]
        blanks = np.ones(len(words), dtype=bool)
        blanks[size - 1 :: size] = False
        joined[begins[1:][blanks] - 1] = 32
        texts = pa.StringArray.from_buffers(len(at), pa.py_buffer(begins[::size].astype(np.int32)), pa.py_buffer(joined))
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.text[at])), texts, pa.array(counts.astype(np.int64))], ["lang", "phrase", "n"])


def hash_of(name: str) -> int:
    """A 64-bit hash of a short name, the same in every process."""
    data = np.frombuffer(name.encode() or b" ", dtype=np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]), fold=False, between=np.zeros(256, dtype=bool))[0][0])


def _word_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``n`` and ``gram`` (a hash) of all words that occur ``min_count`` times in a language.

    The empty phrase stands for every word of the language, whatever its count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SHARD_BYTES, count=len(batch)):
                shard = Shard(*part)
                found, first, total = np.unique(shard.words, return_index=True, return_counts=True)
                yield shard.phrases(first, 1, total).append_column("gram", pa.array(found.view(np.int64)))
                _, first, total = np.unique(shard.lang, return_index=True, return_counts=True)
                every = shard.phrases(first, 1, total).set_column(1, "phrase", pa.array([""] * len(first), pa.string()))
                yield every.append_column("gram", pa.array([0] * len(first), pa.int64()))

    counts = docs.mapInArrow(count, "lang string, phrase string, n long, gram long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("gram").alias("gram"))
    return stored(counts.filter((F.col("n") >= min_count) | (F.col("phrase") == "")), "word-counts")


def _marked(words: DataFrame) -> np.ndarray:
    """A bit table that has all these words."""
    return bit_table(words.filter("phrase <> ''"), F.pmod("gram", F.lit(FILTER_BITS)))


def _sifted(docs: DataFrame, size: int, min_count: int, shorter: np.ndarray) -> np.ndarray:
    """A bit table that has all runs of ``size`` words with ``min_count`` occurrences, and few others.

    ``shorter`` is the table for one word less.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SHARD_BYTES, count=len(batch)):
                shard = Shard(*part)
                hashes = shingle_hashes(shard.words, size)
                if len(hashes):
                    known = shard.frequent(size - 1, shorter)[1]
                    hashes = hashes[known[1:] & known[:-1] & (shard.piece[: len(hashes)] == shard.piece[size - 1 :])]
                found, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["gram", "n"])

    counts = docs.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return bit_table(counts.filter(F.col("n") >= min_count), F.pmod("gram", F.lit(FILTER_BITS)))


def _order(words: np.ndarray, depth: int) -> np.ndarray:
    """All places of a circular text, ordered by the ``depth`` words from each on; longer phrases are not asked for."""
    ranks, width = words, 1
    while width < depth:
        step = min(width, depth - width)
        ranks = np.unique(ranks * (len(words) + 1) + np.roll(ranks, -step), return_inverse=True)[1]
        width += step
    return np.argsort(ranks, kind="stable")


class Transform:
    """The Burrows-Wheeler transform of a text of word numbers: the word before each place, places in order."""

    def __init__(self, words: np.ndarray, depth: int):
        self.places = _order(words, depth)
        self.before = words[self.places - 1]
        self.row_before = np.empty(len(words), dtype=np.int64)  # where the places one word earlier begin in the order
        self.row_before[np.argsort(self.before, kind="stable")] = np.arange(len(words))

    def extend(self, own: np.ndarray, other: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend phrases by every word found before them.

        A phrase is its first row here, its first row in the transform of the reverse text, and its count; so are the results.
        """
        begins = np.cumsum(counts) - counts
        rows = np.arange(counts.sum()) + np.repeat(own - begins, counts)
        phrase = np.repeat(np.arange(len(own)), counts)
        words = self.before[rows]
        both = phrase * len(self.places) + words
        order = np.argsort(both, kind="stable")
        new = np.flatnonzero(np.append(True, np.diff(both[order]) != 0)[: len(order)])
        sizes = np.diff(np.append(new, len(order)))
        parent = phrase[order[new]]
        # In the other transform, the longer phrases share the range of the shorter one in the order of the new word.
        found = words[order[new]] > 0
        return self.row_before[rows[order[new]]][found], (other[parent] + new - begins[parent])[found], sizes[found]


def repeated_phrases(
    words: np.ndarray, max_words: int, wanted: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, one place of each, counts)`` of phrases of 2 to ``max_words`` words; 0 stands between pieces and at the end.

    ``wanted`` tells from a size and places which phrases to keep and to extend.
    """
    forward, backward = Transform(words, max_words), Transform(words[::-1].copy(), max_words)
    counts = np.bincount(words)
    first = (np.cumsum(counts) - counts)[1:]
    ahead, back, counts = first, first, counts[1:]
    for size in range(2, max_words + 1):
        # Phrases grow to the right and to the left in turn.
        if size % 2 == 0:
            back, ahead, counts = backward.extend(back, ahead, counts)
        else:
            ahead, back, counts = forward.extend(ahead, back, counts)
        kept = wanted(size, forward.places[ahead])
        ahead, back, counts = ahead[kept], back[kept], counts[kept]
        yield size, forward.places[ahead], counts


def _summed(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The counts of several shards, one row for each phrase."""
    if not counts:
        return []
    table = pa.Table.from_batches(counts).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
    return table.rename_columns(["lang", "phrase", "n"]).combine_chunks().to_batches()


def _near(chosen: np.ndarray, reach: int) -> np.ndarray:
    """Which places lie at most ``reach`` from a chosen one."""
    before = np.concatenate([[0], np.cumsum(chosen)])
    at = np.arange(len(chosen))
    return before[np.minimum(at + reach + 1, len(chosen))] > before[np.maximum(at - reach, 0)]


def phrase_counts(docs: DataFrame, tables: list[np.ndarray | None], rare: np.ndarray, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of phrases of 2 to ``max_words`` words that occur ``min_count`` times in a language.

    Only those that begin or end with a word marked in the bit table ``rare`` are counted. ``tables`` mark, by number of words, what
    can be frequent. A-Z are lower-cased, words have one blank between them.
    """
    longest = len(tables) - 1

    def count_shard(shard: Shard) -> Iterator[pa.RecordBatch]:
        asked = shard.frequent(1, rare)[1]
        # What is left: words beside another with which they may form a frequent pair, in reach of a rare word.
        near = _near(asked, max_words - 1)
        linked = np.append(shard.frequent(2, tables[2])[1] & near[1:] & near[:-1], False)[: len(shard.words)]
        kept = np.flatnonzero(linked | np.append(False, linked[:-1])[: len(linked)])
        if not len(kept):
            return
        numbers = np.unique(shard.words[kept], return_inverse=True)[1] + 1
        gaps = np.flatnonzero(~linked[kept]) + 1
        text, source = np.insert(numbers, gaps, 0), np.insert(kept, gaps, -1)
        possible = shard.frequent(longest, tables[longest])[1]

        def wanted(size: int, places: np.ndarray) -> np.ndarray:
            places = source[places]
            return np.logical_and.reduce([possible[places + n] for n in range(size - longest + 1)] or [places >= 0])

        for size, places, total in repeated_phrases(text, max_words, wanted):
            places = source[places]
            chosen = asked[places] | asked[places + size - 1]
            yield shard.phrases(places[chosen], size, total[chosen])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, size=SHARD_BYTES, count=len(batch)):
                held += count_shard(Shard(*part))
                if sum(map(len, held)) > HELD_PHRASES:
                    held = _summed(held)
                    if sum(map(len, held)) > HELD_PHRASES // 2:
                        yield from held
                        held = []
        yield from _summed(held)

    counts = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _first_limits(words: DataFrame, top: int) -> DataFrame:
    """``lang``, ``all_words`` and ``limit``: words with no more occurrences are taken for rare."""
    total = words.filter("phrase = ''").select("lang", F.col("n").alias("all_words"))
    kinds = words.filter("phrase <> ''").groupBy("lang", "n").agg(F.count("*").alias("kinds"))
    upward = Window.partitionBy("lang").orderBy("n")
    kinds = kinds.select("lang", "n", F.sum("kinds").over(upward).alias("kinds"), F.sum(F.col("n") * F.col("kinds")).over(upward).alias("share"))
    rare = (F.col("kinds") <= RARE_WORDS * top) & (F.col("share") <= RARE_SHARE * F.col("all_words"))
    limits = total.join(kinds, "lang", "left").groupBy("lang", "all_words").agg(F.max(F.when(rare, F.col("n"))).alias("limit"), F.max("kinds").alias("kinds"))
    limit = F.when(F.col("kinds") > FEW_WORDS * top, F.coalesce("limit", F.lit(0))).otherwise(F.col("all_words"))
    return limits.select("lang", "all_words", limit.alias("limit"))


def _next_limits(found: DataFrame, limits: DataFrame, top: int) -> DataFrame:
    """New limits for the languages in which phrases left out may belong to the ``top`` ones.

    A phrase is never more frequent than its parts, so it scores no more than ``1000 * all_words / n`` for the count ``n`` of the word at
    either end.
    """
    last = found.filter(F.col("rank") == top).select("lang", "score")
    unsure = F.col("score").isNull() | F.expr("score <= (1000 * all_words) div (limit + 1)")
    again = limits.join(last, "lang", "left").filter((F.col("limit") < F.col("all_words")) & unsure)
    limit = F.when(F.col("score") > 0, F.expr("least(all_words, (1000 * all_words) div score)")).otherwise(F.col("all_words"))
    return again.select("lang", "all_words", limit.alias("limit"))


def collocations(
    docs: DataFrame, top: int, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, contained_percent: int = 100
) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    words ``n`` of the language and ``score``: how many times more frequent the phrase is, in thousandths, than if its parts
    were independent. A phrase is cut where that is least. Phrases inside a longer one that has at least ``contained_percent`` of their count are left out.

    * Ties in score go to the more frequent phrase, then to the first one by bytes; ties between cuts to the first cut.
    * Rows without ``lang`` are of the language ``und``. Null and empty texts add nothing; repeated rows all count. Only ``lang`` and ``text`` are read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = _word_counts(docs, min_count)
    tables = [None, _marked(words)]
    for size in range(2, max(2, min(max_words, SIFTED_WORDS)) + 1):
        tables.append(_sifted(docs, size, min_count, tables[-1]))

    def best(docs: DataFrame, limits: DataFrame) -> DataFrame:
        rare = words.join(limits, "lang").filter("phrase <> '' and n <= limit").select("lang", "phrase", "n", "gram")
        known = stored(phrase_counts(docs, tables, _marked(rare), max_words, min_count), "phrase-counts")
        return stored(_ranked(known, rare.drop("gram"), limits.drop("limit"), top, contained_percent), "collocations")

    limits = stored(_first_limits(words, top), "limits")
    found = best(docs, limits)
    again = stored(_next_limits(found, limits, top), "limits")
    if again.isEmpty():
        return found
    # These languages have many frequent words each, so they are few.
    chosen = F.broadcast(again.select("lang"))
    return found.join(chosen, "lang", "left_anti").unionByName(best(docs.join(chosen, "lang", "left_semi"), again))


def _ranked(known: DataFrame, words: DataFrame, total: DataFrame, top: int, contained_percent: int) -> DataFrame:
    """The ``top`` phrases of ``known`` that begin and end with one of ``words``; ``total`` has ``all_words`` of each language."""
    counts = known.unionByName(words)
    known = known.withColumn("words", F.split("phrase", " "))
    longer = known.filter(F.size("words") > 2)

    def part(first: int | F.Column, size: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    # A phrase two words longer never has more occurrences than one between the two, so one word more is enough.
    shorter = F.size("words") - 1
    parts = longer.select("lang", "n", F.explode(F.array(part(1, shorter), part(2, shorter))).alias("phrase"))
    around = parts.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    phrases = known.join(around, ["lang", "phrase"], "left")
    phrases = phrases.filter(F.coalesce(100 * F.col("longest") < contained_percent * F.col("n"), F.lit(True)))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), shorter)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", part(1, F.col("k")).alias("head"), part(F.col("k") + 1, F.size("words")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    # Decimals: the products may pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(16)) * cast(all_words as decimal(16))) div (cast(l as decimal(16)) * cast(r as decimal(16)))")
    scored = cuts.join(total, "lang").withColumn("score", score)
    least = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", F.col("all_words").alias("n"))).alias("cut"), F.count("*").alias("cuts")
    )
    # A common word at either end has no count here, so its phrase lacks a cut.
    least = least.filter(F.col("cuts") == F.size(F.split("phrase", " ")) - 1)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = least.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
