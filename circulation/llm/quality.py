"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear-chain field scores the two labels from the
features of the line and of its neighbours, and from how labels follow one
another. The forward-backward algorithm gives each line's probability of being
good; their mean, weighted by line length, is the document's evidence, which a
logistic regression on other labelled rows turns into a probability.

Only documents are labelled, so each line is trained with its document's label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.llm.labels import Logistic
from circulation.llm.lines import FEATURES, line_features, text_lines


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines around it, and a constant."""
    if not len(features):
        return np.zeros((0, 3 * features.shape[1] + 3), features.dtype)
    none = np.zeros((1, features.shape[1]), features.dtype)
    before, after = np.r_[none, features[:-1]], np.r_[features[1:], none]
    edges = np.zeros((len(features), 2), features.dtype)
    edges[0, 0] = edges[-1, 1] = 1
    return np.c_[features, before, after, edges, np.ones(len(features), features.dtype)]


class Chains:
    """Line chains of several documents, stepped through together."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        lengths = lengths[self.order]
        self.ends = self.starts + lengths - 1
        # How many chains, longest first, still have a line at each step.
        self.active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of each line, and the expected number of each label change.

        ``scores`` is the log-odds of good per line, ``moves`` the 2 x 2 log
        weights of a label following another.
        """
        own = np.stack([np.exp(-np.logaddexp(0, scores)), np.exp(-np.logaddexp(0, -scores))], 1)
        follow = np.exp(moves)
        forward, backward = own.copy(), np.ones_like(own)
        for step, active in enumerate(self.active):
            at = self.starts[:active] + step
            if step:
                forward[at] *= forward[at - 1] @ follow
            forward[at] /= forward[at].sum(1, keepdims=True)
        for step in range(len(self.active) - 1, 0, -1):
            at = self.starts[:self.active[step]] + step
            back = (own[at] * backward[at]) @ follow.T
            backward[at - 1] = back / back.sum(1, keepdims=True)
        both = forward * backward
        both /= both.sum(1, keepdims=True)
        inner = np.ones(len(scores), bool)
        inner[self.starts] = False
        at = np.flatnonzero(inner)
        pairs = forward[at - 1][:, :, None] * follow * (own[at] * backward[at])[:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        return both[:, 1], pairs.sum(0)


class LineField:
    """Weights of a two-label linear-chain conditional random field."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray,
                 center: np.ndarray, scale: np.ndarray):
        self.weights, self.moves, self.center, self.scale = weights, moves, center, scale

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, steps: int = 150,
            penalty: float = 1e-3) -> "LineField":
        """Maximise the likelihood of the line labels (Adam, full batches)."""
        lines = np.concatenate([np.zeros((0, len(FEATURES))), *documents])
        center = lines.mean(0) if len(lines) else np.zeros(len(FEATURES))
        scale = (lines.std(0) if len(lines) else np.zeros(len(FEATURES))) + 1e-6
        x = np.concatenate([np.zeros((0, 3 * len(FEATURES) + 3)), *(
            with_neighbours((d - center) / scale) for d in documents)])
        lengths = np.array([len(d) for d in documents], np.int64)
        y = np.repeat(np.asarray(labels, float), lengths)
        chains = Chains(lengths[lengths > 0])
        # Every document counts alike, however many lines it has.
        weight = np.repeat(1 / np.maximum(lengths, 1), lengths)[:, None]
        inner = np.ones(len(y), bool)
        inner[chains.starts] = False
        follow = y[inner]
        seen = np.array([[np.sum(follow == 0), 0], [0, np.sum(follow == 1)]], float)
        parameters = np.zeros(x.shape[1] + 4)
        mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, steps + 1 if len(y) else 1):
            weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
            good, expected = chains.marginals(x @ weights, moves)
            slope = np.r_[x.T @ ((good - y)[:, None] * weight)[:, 0] / len(documents),
                          ((expected - seen) / len(y)).ravel()] + penalty * parameters
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            parameters = parameters - 0.1 * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2), center, scale)

    def evidence(self, texts) -> np.ndarray:
        """Per text: length-weighted mean P(good) of its lines, its lowest
        neighbourhood and whether it has a line at all."""
        lines = [text_lines(t) for t in texts]
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        out = np.tile([0.5, 0.5, 0.0], (len(lines), 1))
        if not lengths.any():
            return out
        scores = np.concatenate([
            with_neighbours((line_features(x) - self.center) / self.scale) @ self.weights
            for x in lines if x])
        good, _ = Chains(lengths[lengths > 0]).marginals(scores, self.moves)
        size = np.array([len(line) for x in lines for line in x], float)
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        mean = np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)
        out[lengths > 0] = np.c_[mean, mean > 0.5, np.ones(len(mean))]
        return out


class QualityModel:
    """A fitted line field and the regression on its evidence."""

    def __init__(self, field: LineField, regression: Logistic):
        self.field, self.regression = field, regression

    def score(self, text: Column) -> Column:
        """Probability that a text is good; null texts count as empty."""
        field, regression = self.field, self.regression

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            parts = [regression.predict(field.evidence(texts.iloc[i:i + 500]))
                     for i in range(0, len(texts), 500)]
            return pd.Series(np.concatenate([np.zeros(0), *parts]))

        return probability(text)


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  training_rows: int = 6_000) -> QualityModel:
    """Learn from ``documents(doc_id, text)`` and ``labels(doc_id, <label>)``.

    At most ``training_rows`` labelled rows, spread evenly by a hash of their
    id, are used: two thirds for the field and the rest for the regression.
    Empty texts score by the regression alone. Rows with a null id or label
    teach nothing, and repeated rows may be used more than once.
    """
    chosen = labels.where(f"doc_id is not null and {label} in (0, 1)").orderBy(
        F.xxhash64("doc_id", F.lit(2)), "doc_id").limit(training_rows)
    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(chosen.select("doc_id", F.col(label).alias("label"))), "doc_id")
            .limit(2 * training_rows).collect())
    rows.sort(key=lambda r: (r.doc_id * 2654435761 % (1 << 32), r.text or ""))
    cut = 2 * len(rows) // 3
    field = LineField.fit([line_features(text_lines(r.text)) for r in rows[:cut]],
                          np.array([r.label for r in rows[:cut]]))
    rest = rows[cut:]
    return QualityModel(field, Logistic.fit(field.evidence([r.text for r in rest]),
                                            np.array([r.label for r in rest], float), penalty=0.1))
