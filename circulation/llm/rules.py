"""Quality rules on whole texts, with an isolation forest over their statistics.

Two fixed rules fail a document outright: too few words, or too many of them in
repeated three-word windows. For the rest, an isolation forest judges the
statistics together. Random splits set unusual documents apart after few steps,
so a short mean path marks an anomaly, and the last splits tell which statistic
is odd. From which anomaly on a document is rejected is calibrated on labelled
rows for each statistic, since some oddities are harmless.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from circulation.llm.labels import labelled, possibly_labelled

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SCORE_STEPS = 4096
SYMBOLS = re.compile(r"[#*$%&|<>]")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The characters that separate words.
_SPACE = " \t\n\x0b\x0c\r"
_WORD = re.compile(rf"[^{_SPACE}]+")


def _words(text: str) -> list[str]:
    # str.split() is faster but also splits at other white space.
    return text.split() if text.isascii() and not re.search("[\x1c-\x1f]", text) \
        else _WORD.findall(text)


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    kinds = len(numbers)
    pairs = ids[:-1] * kinds + ids[1:]
    if kinds >= 1 << 20:
        # Renumbered, so that the product below stays within 63 bits.
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * kinds + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for offset in range(3):
        inside[offset:offset + len(windows)] |= again
    return int(inside.sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text; a null one has no words."""
    text = text or ""
    words = _words(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), repeated_words(words))


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, the statistics and ``base_failed`` of every document."""
    return documents.select(F.col("doc_id").cast("long"), _statistics("text").alias("_s")).select(
        "doc_id", "_s.*").withColumn("base_failed", base_failed())


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _base_failed(stats: np.ndarray) -> np.ndarray:
    return (stats[:, 0] < LEAST_WORDS) | (100 * stats[:, 4] > MOST_REPEATED_PERCENT * stats[:, 0])


def ratios(stats: np.ndarray) -> np.ndarray:
    """What the forest looks at: each statistic per word, so length is no anomaly."""
    stats = np.asarray(stats, float).reshape(-1, len(STATISTICS))
    return stats[:, 1:] / np.maximum(stats[:, :1], 1)


def expected_path(n) -> np.ndarray:
    """Mean depth of a random binary search tree over ``n`` rows."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + 0.5772156649
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.maximum(n - 1, 0))


class IsolationForest:
    """Random trees; each splits a random feature at a random value."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.sample, 2)))))
        nodes = (1 << self.depth + 1) - 1
        self.feature = np.full((trees, nodes), -1)
        self.value = np.zeros((trees, nodes))
        self.path = np.zeros((trees, nodes))
        for tree in range(trees if len(rows) else 0):
            self._grow(tree, 0, 0, rows[random.choice(len(rows), self.sample, False)], random)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random) -> None:
        varied = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(varied):
            self.path[tree, node] = depth + expected_path(len(rows))
            return
        feature = random.choice(varied)
        value = random.uniform(rows[:, feature].min(), rows[:, feature].max())
        self.feature[tree, node], self.value[tree, node] = feature, value
        left = rows[:, feature] <= value
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], random)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], random)

    def score(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anomaly of each row from 0 to 1, near 1 if it is isolated at once, and
        the feature whose splits isolated it most."""
        total = np.zeros(len(rows))
        causes = np.zeros((len(rows), rows.shape[1]))
        at_row = np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node, last = np.zeros((2, len(rows)), np.int64)
            for _ in range(self.depth):
                split = feature[node]
                right = rows[at_row, split] > value[node]
                last = np.where(split < 0, last, split)
                node = np.where(split < 0, node, 2 * node + 1 + right)
            total += path[node]
            causes[at_row, last] += 1 / np.maximum(path[node], 1) ** 2
        usual = max(float(expected_path(self.sample)), 1e-9)
        return 2.0 ** (-total / len(self.path) / usual), causes.argmax(1)


def calibrate(good: np.ndarray, bad: np.ndarray, least_bad_share: float) -> float:
    """The lowest score from which on enough of the labelled rows are bad.

    Both arrays count rows by score, in equal steps from 0 to 1. Infinite, so
    that nothing is rejected, if there is no such score.
    """
    bad_above, above = (np.cumsum(n[::-1])[::-1] for n in (bad, good + bad))
    # A few rows are no evidence.
    fits = np.flatnonzero((good + bad > 0) & (bad_above >= least_bad_share * above) & (above >= 5))
    return float(fits[0] / len(good)) if len(fits) else float("inf")


class RuleModel:
    """The forest and, for each statistic, the anomaly from which on it rejects."""

    def __init__(self, forest: IsolationForest, thresholds: np.ndarray):
        self.forest, self.thresholds = forest, thresholds

    def _anomaly(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score, cause = self.forest.score(ratios(stats))
        return score, score >= self.thresholds[cause]

    def judge(self, stats: DataFrame) -> DataFrame:
        """Adds ``kept`` and ``anomaly`` to rows of ``with_statistics``."""
        model = self

        @F.pandas_udf("anomaly double, rejected boolean")
        def anomaly(*columns: pd.Series) -> pd.DataFrame:
            score, rejected = model._anomaly(np.stack([c.to_numpy() for c in columns], 1))
            return pd.DataFrame({"anomaly": score, "rejected": rejected})

        judged = stats.withColumn("_forest", anomaly(*STATISTICS))
        return judged.select(*stats.columns,
                             (~F.col("base_failed") & ~F.col("_forest.rejected")).alias("kept"),
                             "_forest.anomaly")

    def keeps(self, text: Column) -> Column:
        """Whether a text passes both the fixed rules and the forest."""
        model = self

        @F.pandas_udf("boolean")
        def kept(texts: pd.Series) -> pd.Series:
            stats = np.array([statistics(t) for t in texts], np.int64).reshape(-1, 5)
            return pd.Series(~_base_failed(stats) & ~model._anomaly(stats)[1])

        return kept(text)


def fit_rules(documents: DataFrame, labels: DataFrame, label: str = "quality",
              sample_rows: int = 8_000, least_bad_share: float = 0.97) -> RuleModel:
    """Grow the forest and calibrate its thresholds.

    The forest grows on at most ``sample_rows`` labelled documents, spread
    evenly by a hash of their id, and does not see the labels. The thresholds
    come from all labelled documents, whatever their number: documents are
    rejected from the lowest anomaly on at which at least ``least_bad_share``
    of the labelled rows above it, odd in the same statistic, are bad. Without
    labelled rows only the fixed rules reject.
    """
    chosen = labels.where(f"doc_id is not null and {label} in (0, 1)").orderBy(
        F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(sample_rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")
            .select("doc_id", _statistics("text").alias("s")).select("doc_id", "s.*")
            .withColumn("failed", base_failed()).limit(2 * sample_rows).collect())
    values = ratios(np.array([r[1:6] for r in sorted(rows) if not r.failed], float))
    forest = IsolationForest(values)

    @F.pandas_udf("cause int, step int")
    def place(texts: pd.Series) -> pd.DataFrame:
        stats = np.array([statistics(t) for t in texts], np.int64).reshape(-1, len(STATISTICS))
        score, cause = forest.score(ratios(stats))
        return pd.DataFrame({"cause": np.where(_base_failed(stats), -1, cause),
                             "step": np.minimum(score * SCORE_STEPS, SCORE_STEPS - 1).astype(int)})

    # Placed before the join, so that no text is shuffled.
    placed = possibly_labelled(documents, labels).select("doc_id", place("text").alias("place"))
    counts = np.zeros((2, values.shape[1], SCORE_STEPS), np.int64)
    for r in labelled(placed, labels, label, "place").groupBy("place", "label").count().collect():
        if r.place.cause >= 0:
            counts[int(r.label), r.place.cause, r.place.step] += r["count"]
    return RuleModel(forest, np.array([
        calibrate(good, bad, least_bad_share) for bad, good in zip(*counts)]))
