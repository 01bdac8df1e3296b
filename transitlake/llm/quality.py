"""Text quality by pairwise ranking (Bradley-Terry).

The model knows only preferences: of two texts, which is the better one. The chance that ``a`` is
preferred to ``b`` is the logistic function of the difference of their scores, and scores are
linear in text features; so it is fitted by logistic loss on feature differences. Scores have
no natural zero. A text is accepted when its score lies above a quantile of the scores
of all labelled texts, namely the share of bad ones among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.groups import maybe_among, stored
from transitlake.llm.texts import IS_SPACE, ngram_counts, slices, word_hashes

# Byte classes whose shares tell prose from shouting, markup and noise.
_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "blank": [32],
    "line end": [10],
    "stop": b".,;:'\"-",
    "mark": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~()",
    "beyond ASCII": range(128, 256),
}
BIGRAM_BUCKETS = 256
FEATURES = len(_CLASSES) + 4 + BIGRAM_BUCKETS
# Preference pairs that `fit_preferences` forms of rows in memory.
PAIRS = 12_000
# Levels of score at which texts are compared, rows described at once, and tasks that add up the sums of the others.
LEVELS = 128
STEP_ROWS = 2048
SUMMING_TASKS = 8


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of byte classes, word statistics and hashed byte bigrams; zeros for an empty text."""
    lengths = np.diff(offsets)
    size = np.maximum(lengths, 1)[:, None]
    shares = []
    for members in _CLASSES.values():
        chosen = np.zeros(256, dtype=bool)
        chosen[list(members)] = True
        sums = np.concatenate([[0], np.cumsum(chosen[data])])
        shares.append(sums[offsets[1:]] - sums[offsets[:-1]])
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], dtype=np.float64)
    repeats = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
    again = np.array([repeats[b - 1] - repeats[a] if b > a else 0 for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    space = np.concatenate([[0], np.cumsum(IS_SPACE[data])])
    letters = lengths - (space[offsets[1:]] - space[offsets[:-1]])
    whole = np.maximum(count, 1)
    # Distinct words grow about as the square root of all words in ordinary prose.
    statistics = np.stack([distinct / np.sqrt(whole), again / whole, letters / whole / 10, np.log1p(count) / 10], axis=1)
    pairs = ngram_counts(data, offsets, 2, BIGRAM_BUCKETS)
    return np.hstack([np.sqrt(np.stack(shares, axis=1) / size), statistics, np.sqrt(pairs / size)]).astype(np.float32)


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: ``score = logistic(scale * (weights . features - threshold))``."""

    weights: np.ndarray
    threshold: float
    scale: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * (rows @ self.weights - self.threshold), -30, 30)))


def fit_preferences(better: np.ndarray, worse: np.ndarray, pairs: int = PAIRS, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the logistic loss of ``better`` over ``worse`` on random pairs of their rows."""
    draw = np.random.default_rng(0)
    gaps = better[draw.integers(len(better), size=pairs)] - worse[draw.integers(len(worse), size=pairs)]
    spread = gaps.std(axis=0) + 1e-3
    gaps /= spread
    weights, speed, size = np.zeros(gaps.shape[1]), np.zeros(gaps.shape[1]), np.zeros(gaps.shape[1])
    for step in range(1, steps + 1):  # Adam, on all pairs at once
        slope = -(gaps.T @ (1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30))))) / pairs + decay * weights
        speed = 0.9 * speed + 0.1 * slope
        size = 0.999 * size + 0.001 * slope**2
        weights -= 0.05 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return weights / spread


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` and the features of every labelled text, stored for the passes that learn from them."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    known = known.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                values = [row.tobytes() for row in features(data, offsets)]
                yield pa.RecordBatch.from_arrays([rows.column("good"), pa.array(values, pa.binary())], ["good", "row"])

    # Only texts that may have a label are shuffled. Labels can be as many as texts, so they are never sent to every task.
    texts = docs.select("doc_id", "text").filter(maybe_among(known, "doc_id"))
    texts = texts.join(known.hint("merge"), "doc_id").select("good", "text")
    return stored(texts.mapInArrow(describe, "good boolean, row binary"), "quality-examples")


def _summed(examples: DataFrame, describe: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``describe(rows, good)`` over all examples, or None if there are none.

    Each task adds up its own rows, and a few tasks add up those sums, so the driver gets a few arrays however many examples there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in (batch.slice(first, STEP_ROWS) for first in range(0, len(batch), STEP_ROWS)):
                rows = np.frombuffer(b"".join(part.column("row").to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
                values = describe(rows.astype(np.float64), part.column("good").to_numpy(zero_copy_only=False).astype(bool))
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in batch.column("sums"):
                values = np.frombuffer(sums.as_buffer())
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = examples.mapInArrow(add, "sums binary").repartition(SUMMING_TASKS).mapInArrow(merge, "sums binary").toArrow()
    found = [np.frombuffer(values) for values in sums["sums"].to_pylist()]
    if not found:
        return None
    return np.sum(found, axis=0).reshape(describe(np.zeros((0, FEATURES)), np.zeros(0, dtype=bool)).shape)


def _moments(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """For good and for bad rows: their number, sums and sums of products."""
    rows = np.hstack([np.ones((len(rows), 1)), rows])
    return np.stack([rows[kind].T @ rows[kind] for kind in (good, ~good)])


def _by_level(rows: np.ndarray, good: np.ndarray, weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """For good and for bad rows: the number and the sums of those at each level of score.

    A row between two levels is shared out to both, and those beyond the last level belong to it.
    """
    place = np.clip((rows @ weights - levels[0]) / (levels[1] - levels[0]), 0, len(levels) - 1)
    lower = np.minimum(place.astype(np.int64), len(levels) - 2)
    shares = np.zeros((len(rows), len(levels)))
    shares[np.arange(len(rows)), lower] = 1 - (place - lower)
    shares[np.arange(len(rows)), lower + 1] = place - lower
    rows = np.hstack([np.ones((len(rows), 1)), rows])
    return np.stack([shares[kind].T @ rows[kind] for kind in (good, ~good)])


def _cut_after(examples: DataFrame, weights: np.ndarray, count: int, low: float, high: float) -> float:
    """A score with ``count`` examples below it, in the middle between its neighbours; all scores lie from ``low`` to ``high``."""
    while True:
        edges = np.linspace(low, high, 4097)
        below = _summed(examples, lambda rows, good, edges=edges: np.searchsorted(np.sort(rows @ weights), edges).astype(np.float64))
        exact = edges[below == count]
        if len(exact):
            return float(exact[0] + exact[-1]) / 2
        last = int(np.searchsorted(below, count))
        if edges[last] - edges[last - 1] <= 1e-12 * max(1.0, abs(high)):  # equal scores: none can be told from the others
            return float(edges[last - 1])
        low, high = edges[last - 1], edges[last]


def fit_ranking(docs: DataFrame, labels: DataFrame, steps: int = 8, decay: float = 1e-4) -> Ranking:
    """Learn from every labelled text: each good one is preferred to each bad one.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored; a document with both is bad). Without
    examples of both kinds, every text scores 0.5 and is accepted.

    The logistic loss of all these pairs is lowered step by step without forming them: how often a text is preferred depends
    only on its score and on how many texts of the other kind have which score. Every step is one pass over the examples. It solves a
    least-squares problem that bounds the loss from above, so no step raises it.
    """
    examples = _examples(docs, labels)
    moments = _summed(examples, _moments)
    if moments is None or not moments[:, 0, 0].all():
        return Ranking(np.zeros(FEATURES), 0.0, 1.0)
    counts, means = moments[:, 0, 0], moments[:, 0, 1:] / moments[:, 0, :1]
    gap = means[0] - means[1]
    # The mean product of the feature differences of all pairs.
    products = (moments[:, 1:, 1:] / counts[:, None, None]).sum(axis=0) - np.outer(means[0], means[1]) - np.outer(means[1], means[0])
    small = decay * (np.diag(products) + 1e-6)
    bound = products / 4 + np.diag(small)
    weights = np.linalg.solve(bound, gap / 2)  # the first step: all scores are still equal

    def spread() -> tuple[float, float]:
        return float(means.mean(axis=0) @ weights), float(np.sqrt(max(weights @ products @ weights, 1e-12)))

    for _ in range(steps - 1):
        middle, width = spread()
        levels = np.linspace(middle - 8 * width, middle + 8 * width, LEVELS)
        sums = _summed(examples, lambda rows, good, weights=weights, levels=levels: _by_level(rows, good, weights, levels))
        good, bad = sums / counts[:, None, None]
        # How likely a bad text of one level (column) is preferred to a good one of another (row).
        wrong = 1 / (1 + np.exp(np.clip(levels[:, None] - levels[None, :], -30, 30)))
        pull = (wrong @ bad[:, 0]) @ good[:, 1:] - (good[:, 0] @ wrong) @ bad[:, 1:]
        weights = weights + np.linalg.solve(bound, pull - small * weights)
    middle, width = spread()
    reach = 1.01 * width * (np.sqrt(counts.max()) + 1)  # no value lies further from the mean than this
    return Ranking(weights, _cut_after(examples, weights, int(counts[1]), middle - reach, middle + reach), 1.0)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text.

    Null and empty texts have all-zero features and a score like any other. Only ``doc_id`` and ``text`` are read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                scores = ranking.score(features(data, offsets)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, ranking: Ranking, least: float = 0.5) -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns; nothing is shuffled."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                yield rows.filter(pa.array(ranking.score(features(data, offsets)) >= least))

    return docs.mapInArrow(choose, docs.schema)
