"""Accept or reject web addresses by rules and, where no rule fits, by how they are spelled.

Two variable-order Markov models of bytes, one of the addresses that rules accept and one of those they reject, predict each
byte from up to five before it. Rare contexts lean on shorter ones (Witten-Bell smoothing). An address is judged by the mean difference of its
logarithmic likelihoods; the cut is calibrated on addresses that the models have not seen.

The models are tables of byte runs that grow with the corpus. They are built and looked up by joins, except for the most frequent
runs, at most 65,536, which every task gets: so no key of a join is hot and most of an address is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.groups import stored
from transitlake.llm.texts import slices

CONTEXT = 5
FREQUENT_RUNS = 65_536
HELD_OUT = 5  # one in so many judged addresses calibrates the cut

ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host, with A-Z lower-cased, and the path. Both are empty without a ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    ``rules`` are pairs of a verdict and a rule such as ``example.com/en/``, which fits this host and its subdomains if the path
    begins with ``/en/``. Of rules of one length the first counts.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1]))[::-1]:
        site, slash, folder = text.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + folder))
        rule, verdict = F.coalesce(rule, F.when(fits, text)), F.coalesce(verdict, F.when(fits, decision))
    return rule, verdict


def _byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every address, and its end, with the ``CONTEXT`` bytes before it as one number; and each one's address.

    Zero bytes stand before an address and for its end.
    """
    count = len(offsets) - 1
    owner = np.repeat(np.arange(count), np.diff(offsets))
    padded = np.zeros(len(data) + CONTEXT * (count + 1), dtype=np.int64)
    padded[np.arange(len(data)) + CONTEXT * (owner + 1)] = data
    ends = offsets[1:] + CONTEXT * np.arange(1, count + 1)
    at = np.sort(np.concatenate([np.arange(len(data)) + CONTEXT * (owner + 1), ends]))
    runs = np.zeros(len(at), dtype=np.int64)
    for step in range(CONTEXT, -1, -1):
        runs = (runs << 8) | padded[at - step]
    return runs, np.repeat(np.arange(count), np.diff(offsets) + 1)


def _run_counts(addresses: DataFrame) -> DataFrame:
    """``run`` with how often accepted (``allow``), rejected (``block``) and all addresses have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "url", count=len(batch)):
                runs, owner = _byte_runs(data, offsets)
                taught = [rows.column(c).to_numpy(zero_copy_only=False)[owner] for c in (ALLOW, BLOCK)]
                found, at, seen = np.unique(runs, return_inverse=True, return_counts=True)
                columns = [np.bincount(at[which], minlength=len(found)) for which in taught]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *columns, seen)], ["run", ALLOW, BLOCK, "seen"])

    counts = addresses.select("url", ALLOW, BLOCK).mapInArrow(count, f"run long, {ALLOW} long, {BLOCK} long, seen long")
    return counts.groupBy("run").agg(*[F.sum(c).alias(c) for c in (ALLOW, BLOCK, "seen")])


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """``run``, ``seen`` and ``ratio``: the logarithm of how much likelier accepted addresses have the last byte after the others."""
    shorter = None
    for size in range(1, CONTEXT + 2):
        run = F.col("run").bitwiseAND((1 << (8 * size)) - 1).alias("run")
        level = counts.groupBy(run).agg(*[F.sum(c).alias(c) for c in (ALLOW, BLOCK, "seen")])
        context = Window.partitionBy(F.shiftright("run", 8))  # at most 256 rows
        level = level.select(
            "*",
            *[F.sum(c).over(context).alias(f"{c}_all") for c in (ALLOW, BLOCK)],
            *[F.count_if(F.col(c) > 0).over(context).alias(f"{c}_kinds") for c in (ALLOW, BLOCK)],
        )
        if shorter is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"{c}_short") for c in (ALLOW, BLOCK)])
        else:
            level = level.withColumn("end", F.col("run").bitwiseAND((1 << (8 * (size - 1))) - 1)).join(shorter, "end")

        def smoothed(c: str) -> Column:
            weight = F.greatest(f"{c}_kinds", F.lit(1))  # a context never seen leaves all to the shorter one
            return ((F.col(c) + weight * F.col(f"{c}_short")) / (F.col(f"{c}_all") + weight)).alias(f"{c}_short")

        level = level.select("run", "seen", smoothed(ALLOW), smoothed(BLOCK))
        shorter = level.select(F.col("run").alias("end"), f"{ALLOW}_short", f"{BLOCK}_short")
    return level.select("run", "seen", (F.log(f"{ALLOW}_short") - F.log(f"{BLOCK}_short")).alias("ratio"))


def _scores(addresses: DataFrame, ratios: DataFrame) -> DataFrame:
    """``row`` and ``score``, the mean ratio over the bytes of each address and its end."""
    total = ratios.agg(F.sum("seen")).first()[0] or 0
    frequent = ratios.filter(F.col("seen") * FREQUENT_RUNS >= total).select("run", "ratio").orderBy("run").toArrow()
    known, values = np.append(-1, frequent["run"].to_numpy()), np.append(0.0, frequent["ratio"].to_numpy())  # never empty

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "url", count=len(batch)):
                runs, owner = _byte_runs(data, offsets)
                ids, sizes = rows.column("row").to_numpy(), np.diff(offsets) + 1
                at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                rare = known[at] != runs
                sums = np.bincount(owner, np.where(rare, 0.0, values[at]), minlength=len(sizes))
                columns = [np.append(ids, ids[owner[rare]]), np.append(sizes, sizes[owner[rare]]), np.append(sums, np.zeros(rare.sum()))]
                run = pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(runs[rare])])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), run], ["row", "size", "ratio", "run"])

    parts = addresses.select("row", "url").mapInArrow(scan, "row long, size long, ratio double, run long")
    rare = parts.filter("run is not null").drop("ratio").join(ratios.select("run", "ratio"), "run")
    parts = parts.filter("run is null").unionByName(rare)
    return parts.groupBy("row").agg((F.sum("ratio") / F.first("size")).alias("score"))


def calibrated_cut(scored: DataFrame) -> float:
    """The score from which addresses are accepted: where the shares of accepted and of rejected ones told right add up to most,
    halfway between the scores on either side.

    Reads ``score`` and ``verdict``; scores count in hundredths between -20 and 20. Without both kinds the cut is 0.
    """
    step = F.round(100 * F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("score")))).cast("int").alias("step")
    table = scored.groupBy(step).pivot("verdict", [ALLOW, BLOCK]).count().na.fill(0).orderBy("step").toArrow()
    good, bad = (table[c].to_numpy().astype(float) for c in (ALLOW, BLOCK))
    if not good.sum() or not bad.sum():
        return 0.0
    right = (good.sum() - np.cumsum(good) + good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()
    steps, at = table["step"].to_numpy(), int(right.argmax())
    return float(steps[max(at - 1, 0)] + steps[at]) / 200


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Every page's verdict, by the longest rule that fits its address or else by the language models.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score`` (of the models; higher is likelier accepted).

    * Null addresses count as empty ones.
    * Without accepted or without rejected addresses to learn from, the verdict is the only one known, or ``allow``.
    * Every row is judged by its address alone, so repeated rows agree; ``page_id`` may be null or repeated.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    addresses = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    addresses = addresses.select("*", rule.alias("rule"), verdict.alias("ruled"), F.monotonically_increasing_id().alias("row"))
    taught = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) > 0
    kinds = [F.coalesce((F.col("ruled") == v) & taught, F.lit(False)).alias(v) for v in (ALLOW, BLOCK)]
    addresses = stored(addresses.select("*", taught.alias("taught"), *kinds), "addresses")
    ratios = stored(likelihood_ratios(stored(_run_counts(addresses), "byte-runs")), "byte-models")
    known = [r[0] for r in addresses.select("ruled").filter("ruled is not null").distinct().collect()]
    scored = stored(_scores(addresses, ratios), "address-scores").join(addresses, "row")
    if len(known) == 2:
        cut = calibrated_cut(scored.filter("not taught and ruled is not null").withColumnRenamed("ruled", "verdict"))
        guess = F.when(F.col("score") >= cut, ALLOW).otherwise(BLOCK)
    else:
        guess = F.lit(known[0] if known else ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"), "score")
