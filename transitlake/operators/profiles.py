"""Distribution profiles of epoch-second columns, and quick looks at tables.

``describe``-style profiles (count, mean, min, quartiles, max) expose missing
times (0 reads as 1970-01-01) and implausible ones.  Quartiles interpolate
linearly at position ``q * (n - 1)`` of the ascending values.

Exact quartiles are computed without gathering a column, or a group, into one
task: values are first counted per distinct value (a partial aggregate, so a
value repeated a billion times is one row per task) and these counts written once.  All else reads only them: the distinct values are
cut into ranges by a sketch, running counts are taken within each range
in parallel, and only the few rows that hold the wanted ranks are kept.  Counts that were stored before
(``sinks.history.read_value_counts``) give the same profile without the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.columns import epoch_to_timestamp
from transitlake.session import write_once

QUARTILES = (0.25, 0.5, 0.75)
_NAMES = {0.25: "p25", 0.5: "p50", 0.75: "p75"}


def _qname(q: float) -> str:
    return _NAMES.get(q, f"p{round(q * 100)}")


def count_values(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``by``, ``value`` and ``n``: how often each group has each value (NULL values are left out).

    ``weight`` names the count of rows that were counted before.
    """
    counted = F.count("*") if weight is None else F.sum(weight)
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(counted.alias("n"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    qs: Sequence[float] = QUARTILES,
    range_values: int = 250_000,
    weight: str | None = None,
) -> DataFrame:
    """Per group: n, exact ``_sum``, min, max and the interpolated quantiles
    (doubles) of an integer column; NULL values are ignored.

    Rows count once, or ``weight`` times.  The distinct values are counted and written in one eager job, and a
    sketch of them gives the cuts of ranges of about ``range_values`` (but at most 256 ranges); no task ever holds more than one.
    Without ``by`` there is always one row, with ``n`` 0 for an empty column.
    """
    by = list(by)
    group = by or ["_g"]
    counts = write_once(count_values(df, value, by, weight), "value-counts")
    counts = counts.select(*by, F.col(value).alias("_v"), F.col("n").alias("_c"))
    if not by:
        # One constant group keeps every step an equi-join or a keyed aggregate.
        counts = counts.withColumn("_g", F.lit(0))

    ranges = min(256, -(-counts.count() // range_values))
    cuts = []
    if ranges > 1:
        fractions = [i / ranges for i in range(1, ranges)]
        cuts = sorted(set(counts.agg(F.percentile_approx("_v", fractions, 10 * ranges)).first()[0]))
    ranged = counts.withColumn(
        "_r",
        F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("_v"))) if cuts else F.lit(0),
    )

    # Per (group, range): count, exact sum, extremes; then each range's offset.
    # These tables have at most a row per range and group.
    totals = ranged.groupBy(*group, "_r").agg(
        F.sum("_c").alias("_t"),
        F.sum(F.col("_v").cast("decimal(20,0)") * F.col("_c")).alias("_s"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    ordered = Window.partitionBy(*group).orderBy("_r")
    totals = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("n", F.sum("_t").over(Window.partitionBy(*group)))
    stats = totals.groupBy(*group).agg(
        F.max("n").alias("n"),
        F.sum("_s").alias("_sum"),
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
    )

    # Ranks (from 0) each quantile needs: floor and ceiling of q*(n-1).
    rank_names = []
    for q in qs:
        pos = (F.col("n") - 1) * F.lit(q)
        name = _qname(q)
        totals = totals.withColumn(f"_lo_{name}", F.floor(pos)).withColumn(f"_hi_{name}", F.ceil(pos))
        rank_names += [f"_lo_{name}", f"_hi_{name}"]

    def holds(rank: str, start: str, end: str):
        return (F.col(start) <= F.col(rank)) & (F.col(rank) < F.col(end))

    # Only ranges that hold a wanted rank (at most two per quantile and group)
    # need running counts; the rest of the distinct values are never sorted.
    totals = totals.withColumn("_range_end", F.col("_off") + F.col("_t"))
    wanted = totals.where(
        F.greatest(*[holds(r, "_off", "_range_end").cast("int") for r in rank_names]) == 1
    ).select(*group, "_r", "_off", *rank_names)
    hit = ranged.join(wanted, group + ["_r"])
    in_range = Window.partitionBy(*group, "_r").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hit = hit.withColumn("_end", F.col("_off") + F.sum("_c").over(in_range))
    hit = hit.withColumn("_start", F.col("_end") - F.col("_c"))
    picks = []
    for q in qs:
        name = _qname(q)
        picks += [
            F.max(F.when(holds(f"_lo_{name}", "_start", "_end"), F.col("_v"))).alias(f"_vlo_{name}"),
            F.max(F.when(holds(f"_hi_{name}", "_start", "_end"), F.col("_v"))).alias(f"_vhi_{name}"),
        ]
    chosen = hit.groupBy(*group).agg(*picks)
    result = stats.join(chosen, group, "left")
    if not by:
        one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
        result = one.join(result, "_g", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    out = [*by, "n", "_sum", "min", "max"]
    for q in qs:
        name = _qname(q)
        pos = (F.col("n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_vlo_{name}").cast("double"), F.col(f"_vhi_{name}").cast("double")
        result = result.withColumn(name, lo + frac * (hi - lo))
        out.append(name)
    return result.select(*out)


def approx_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    qs: Sequence[float] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """As ``exact_quantiles`` but quartiles from a mergeable sketch whose rank
    error is at most n/accuracy; n, sum, min and max stay exact."""
    by = list(by)
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sum(v.cast("decimal(20,0)")).alias("_sum"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, list(qs), accuracy).alias("_q"),
    )
    return agg.select(
        *by,
        "n",
        "_sum",
        "min",
        "max",
        *[F.col("_q")[i].cast("double").alias(_qname(q)) for i, q in enumerate(qs)],
    )


def _floor_mean(stats: DataFrame):
    # Whole numbers throughout: a rounded quotient could reach the next second.
    whole = F.col("_sum").cast("decimal(38,0)")
    count = F.nullif(F.col("n"), F.lit(0)).cast("decimal(20,0)")
    return ((whole - F.pmod(whole, count)) / count).cast("long")


def time_profile(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    skip_zero: bool = False,
    method: str = "exact",
    weight: str | None = None,
) -> DataFrame:
    """Count, mean, min, quartiles and max of an epoch-seconds column as UTC
    timestamps; mean and quartiles are floored to whole seconds.  A zero (an
    absent time) counts as 1970-01-01 unless ``skip_zero``.  ``weight`` names the number of rows that
    each row stands for (``exact`` only)."""
    if skip_zero:
        df = df.where(F.col(value) != 0)
    if method == "exact":
        stats = exact_quantiles(df, value, by, weight=weight)
    elif method == "approx":
        stats = approx_quantiles(df, value, by)
    else:
        raise ValueError("method must be 'exact' or 'approx'")
    return stats.select(
        *by,
        F.col("n").cast("long").alias("n"),
        epoch_to_timestamp(_floor_mean(stats)).alias("mean"),
        epoch_to_timestamp(F.col("min")).alias("min"),
        *[epoch_to_timestamp(F.col(_qname(q))).alias(_qname(q)) for q in QUARTILES],
        epoch_to_timestamp(F.col("max")).alias("max"),
    )


def arrival_time_profile(trip_updates: DataFrame, by=(), skip_zero=False, method="exact") -> DataFrame:
    """Distribution of predicted arrival times in trip-update rows."""
    return time_profile(trip_updates, "arrival_time", by, skip_zero, method)


def vehicle_freshness_profile(positions: DataFrame, by=(), skip_zero=False, method="exact") -> DataFrame:
    """Distribution of vehicle-reported timestamps in position rows."""
    return time_profile(positions, "timestamp", by, skip_zero, method)


def position_lag_profile(positions: DataFrame, by=("source",)) -> DataFrame:
    """How far vehicle reports lag the poll that fetched them, in seconds
    (negative when a vehicle reports ahead); reports without a time are left out."""
    from transitlake.functions.columns import epoch_seconds

    lags = positions.where(F.col("timestamp") != 0).select(
        *by, (epoch_seconds("fetched_at") - F.col("timestamp")).alias("lag")
    )
    stats = exact_quantiles(lags, "lag", by)
    return stats.select(
        *by,
        F.col("n").cast("long").alias("n"),
        (F.col("_sum").cast("double") / F.col("n")).alias("mean"),
        F.col("min").cast("long").alias("min"),
        *[F.col(_qname(q)).alias(_qname(q)) for q in QUARTILES],
        F.col("max").cast("long").alias("max"),
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order: ``order_by`` first, then every other
    column in table order, so the result does not depend on partitioning.  Spark
    plans this as a per-task top-n followed by one small merge."""
    lead = list(order_by or [])
    rest = [c for c in df.columns if c not in lead]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in lead + rest]).limit(n)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeated rows included) and columns of each table."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_cols")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
