"""Personal data: fixed patterns, and identifiers found by the words that introduce them.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. They also seed a
bootstrap: the words in front of known identifiers ("tel", "account no") become lexical
patterns. A pattern is trusted as far as what follows it is known to be an identifier, and an
unknown string as far as trusted patterns introduce it. Spark repeats both steps over the
graph of patterns and strings; strings that end up trusted are marked wherever they stand.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.groups import FILTER_BITS, bit_table, stored
from transitlake.llm.texts import slices

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"  # the kind of spans that only their context gives away

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A string that may be an identifier: without blanks, and with digits or an at sign.
_CANDIDATE = re.compile(r"[^\s\"'()<>,;:=|]*[0-9@][^\s\"'()<>,;:=|]*")
_WORD = re.compile(r"[^\s\"'()<>,;:=|]+")
MIN_LENGTH, MIN_DIGITS = 6, 3

SPANS = "array<struct<start:int,kind:string,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all fixed-pattern matches, by start and then kind; code points, end exclusive."""
    spans = [(start, "email", end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((m.start(), "card", m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), "phone", m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _occurrences(text: str, known: list[tuple[int, str, int]]) -> list[dict]:
    """Known and possible identifiers with the words in front, and how often the text uses these words."""
    places = [(start, end, kind) for start, kind, end in known]
    taken = sorted((start, end) for start, end, _ in places)
    next_taken = 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".!?"))
        while next_taken < len(taken) and taken[next_taken][1] <= start:
            next_taken += 1
        free = next_taken == len(taken) or taken[next_taken][0] >= end
        if free and end - start >= MIN_LENGTH and len(_digits(text[start:end])) >= MIN_DIGITS:
            places.append((start, end, ""))
    if not places:
        return []
    words = [(m.start(), m[0].lower()) for m in _WORD.finditer(text)]
    starts = np.array([w[0] for w in words])
    single = Counter(w for _, w in words)
    double = Counter((a[1], b[1]) for a, b in zip(words, words[1:], strict=False))
    found = []
    for start, end, kind in places:
        before = int(np.searchsorted(starts, start))
        cues = []
        if before >= 1:
            cues.append((words[before - 1][1], single[words[before - 1][1]]))
        if before >= 2:
            pair = (words[before - 2][1], words[before - 1][1])
            cues.append((" ".join(pair), double[pair]))
        found.append({"start": start, "end": end, "kind": kind, "value": text[start:end].lower(), "cues": [{"cue": c, "uses": u} for c, u in cues]})
    per_cue = Counter(c["cue"] for f in found for c in f["cues"])
    for f in found:
        for c in f["cues"]:
            c["uses"] = c["uses"] / per_cue[c["cue"]]  # sums to the text's uses of the cue
    return found


_FOUND_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("kind", pa.string()),
            ("value", pa.string()),
            ("cues", pa.list_(pa.struct([("cue", pa.string()), ("uses", pa.float64())]))),
        ]
    )
)
_FOUND_SCHEMA = "array<struct<start:int,end:int,kind:string,value:string,cues:array<struct<cue:string,uses:double>>>>"


def _scan(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                marked = np.concatenate([[0], np.cumsum((data == 64) | (data >= 48) & (data <= 57))])
                found = [[] for _ in range(rows.num_rows)]
                for row in np.flatnonzero(marked[offsets[1:]] > marked[offsets[:-1]]).tolist():
                    text = data[offsets[row] : offsets[row + 1]].tobytes().decode()
                    found[row] = _occurrences(text, known_spans(text))
                columns = [rows.column("doc_id").cast(pa.int64()), rows.column("text_key"), pa.array(found, _FOUND_TYPE)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "found"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(scan, f"doc_id long, text_key long, found {_FOUND_SCHEMA}")


def _uses(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How often all texts together use each of ``cues``, whatever follows: ``cue`` and ``uses``."""
    # Tasks look cues up in a bit array of fixed size; the join drops the few others that pass.
    bits = bit_table(cues, F.crc32(F.col("cue").cast("binary")) % FILTER_BITS).view(np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch):
                total = Counter()
                for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    words = [w.lower() for w in _WORD.findall(data[start:end].tobytes().decode())]
                    total.update(words)
                    total.update(map(" ".join, zip(words, words[1:], strict=False)))
                names = list(total)
                bit = np.fromiter((zlib.crc32(name.encode()) for name in names), np.int64, len(names)) % FILTER_BITS
                chosen = np.flatnonzero((bits[bit >> 3] >> (bit & 7)) & 1).tolist()
                columns = [pa.array([names[n] for n in chosen], pa.string()), pa.array([total[names[n]] for n in chosen], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["cue", "uses"])

    counts = docs.select("text").mapInArrow(count, "cue string, uses long").groupBy("cue").agg(F.sum("uses").alias("uses"))
    return counts.join(cues, "cue", "left_semi")


def trusted_values(docs: DataFrame, occurrences: DataFrame, min_values: int = 3, min_trust: float = 0.8) -> DataFrame:
    """Unknown strings that trusted patterns introduce: ``value``.

    ``occurrences`` holds ``value``, ``kind`` ('' for unknown ones) and ``cues``. In each round a pattern's trust is
    the share of its uses in all of ``docs`` that introduce a known value, if at least ``min_values`` different ones follow it; a
    string's trust is the chance that not all its patterns mislead. Strings of at least ``min_trust`` become known.
    Rounds end when one finds no new string.
    """
    edges = occurrences.select("value", "kind", F.explode("cues").alias("c")).select("value", "kind", "c.cue", "c.uses")
    edges = edges.groupBy("cue", "value").agg(F.max("kind").alias("kind"), F.count("*").alias("times"), F.sum("uses").alias("uses"))
    edges = stored(edges, "patterns")
    # A pattern has at least the uses counted beside its values, so the others can never be trusted.
    hopeful = edges.groupBy("cue").agg(F.count("*").alias("values"), (F.sum("times") / F.sum("uses")).alias("most"))
    hopeful = stored(hopeful.filter((F.col("values") >= min_values) & (F.col("most") >= 0.499)).select("cue"), "likely-patterns")
    uses = stored(_uses(docs, hopeful), "pattern-uses")
    edges = stored(edges.drop("uses").join(uses, "cue"), "likely-pattern-values")
    found, size = None, 0
    while True:
        marked = edges.withColumn("known", F.col("kind") != "")
        if found is not None:
            marked = edges.join(found.withColumn("again", F.lit(True)), "value", "left").withColumn(
                "known", (F.col("kind") != "") | F.coalesce("again", F.lit(False))
            )
        patterns = (
            marked.groupBy("cue")
            .agg(
                (F.sum(F.when(F.col("known"), F.col("times")).otherwise(0)) / F.first("uses")).alias("trust"),
                F.sum(F.col("known").cast("int")).alias("values"),
            )
            .filter((F.col("values") >= min_values) & (F.col("trust") >= 0.5))
        )
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-6), 1 - F.col("trust")))))
        scored = edges.filter("kind = ''").join(patterns, "cue").groupBy("value").agg((1 - doubt).alias("trust"))
        found = stored(scored.filter(F.col("trust") >= min_trust).select("value"), "identifiers")
        # Trust only grows with what is known, so each round finds all that the one before found.
        before, size = size, found.count()
        if size == before:
            return found


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in every whole text.

    Returns ``doc_id``, ``text_key`` (hash of the text) and ``spans`` of ``(start, kind, end)`` by start, one row
    per input row. Offsets count code points; the end is exclusive. Kinds are those of ``KINDS``, and ``context``
    for identifiers found by the bootstrap, which never overlap the others.

    * Null and empty texts have no spans. Null and repeated ids are kept as they are.
    * Spans of different kinds may overlap, as a phone number inside a card number.
    * Only ``doc_id`` and ``text`` are read.
    """
    scanned = stored(_scan(docs), "identifiers-found")
    places = scanned.select("doc_id", "text_key", F.explode("found").alias("f")).select("doc_id", "text_key", "f.*")
    unseen = trusted_values(docs, places.select("value", "kind", "cues"))
    more = (
        places.filter("kind = ''")
        .join(unseen, "value", "left_semi")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("start", F.lit(FOUND).alias("kind"), "end")).alias("more"))
    )
    known = F.transform(F.filter("found", lambda f: f.kind != ""), lambda f: F.struct(f.start.alias("start"), f.kind.alias("kind"), f.end.alias("end")))
    joined = scanned.select("doc_id", "text_key", known.alias("known")).join(
        more, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_key")), "left"
    )
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.concat("known", "more"))
    return joined.select("doc_id", "text_key", in_order(spans).cast(SPANS).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind as listed in ``KINDS``."""
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate((*KINDS, FOUND)) for x in (kind, i)])
    ranked = F.transform(spans, lambda s: F.struct(s.start.alias("start"), rank[s.kind].alias("rank"), s.kind.alias("kind"), s.end.alias("end")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans merge under the first one's kind."""

    def add(done, s):
        begins = F.greatest(s.start, done.at)
        piece = F.when(s.start >= done.at, F.concat(F.substring(text, done.at + 1, begins - done.at), F.lit("<"), F.upper(s.kind), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done.at, s.end).alias("at"), F.concat(done.out, piece).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, add, lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))
