"""A quality classifier: gradient-boosted trees over statistics of a text.

The statistics are shares and means that don't depend on a text's length or
language: repetition of words and lines, marks, capitals, digits, word lengths.
Trees grow on histograms of binned statistics and are kept as arrays of
features, thresholds and child numbers. A batch is scored by walking all its
rows down each tree at once with array indexing.

Fitting uses a bounded number of labelled documents; their statistics, a few
numbers each, are computed on the executors. Scoring is spread over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.encoders import byte_slices

STATISTICS = (
    "log_words", "word_length", "distinct_words", "follows_itself", "repeated_lines", "capitals", "digits",
    "symbols", "sentence_marks", "words_with_symbol", "visible_ascii_marks",
)
SYMBOLS = "#*$%&|<>"
N_TREES, DEPTH, N_BINS, LEARNING_RATE, L2, MIN_ROWS = 60, 3, 32, 0.2, 1.0, 10
MIN_GOOD = 0.5

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CLASSES = {
    "capitals": np.isin(np.arange(256), np.arange(65, 91)), "digits": np.isin(np.arange(256), np.arange(48, 58)),
    "symbols": np.isin(np.arange(256), list(SYMBOLS.encode())), "sentence_marks": np.isin(np.arange(256), list(b".,;:?!")),
    "visible_ascii_marks": np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()]),
}


def statistics_of(text: str) -> list[float]:
    """``STATISTICS`` of a text; zeros for the empty text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, visible = len(words), max(1, int((~_BLANK[data]).sum()))
    lines = [line for line in text.split("\n") if line.strip()]
    share = {name: float(members[data].sum()) / visible for name, members in _CLASSES.items()}
    return [
        np.log1p(n), visible / n, len(set(words)) / n ** 0.8, sum(map(str.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        share["capitals"], share["digits"], share["symbols"], share["sentence_marks"],
        sum(not w[-1].isalnum() and w[-1] not in ".,;:" for w in words) / n, share["visible_ascii_marks"],
    ]


@dataclass
class Trees:
    """Flattened trees: node 0 is the root, node i has the children 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; rows above go right
    leaves: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost ``N_TREES`` trees for the logistic loss, classes weighing the same.

    Without rows of both labels, every score is the share of label 1, or 0.5.
    """
    inner, n_features = 2 ** DEPTH - 1, len(STATISTICS)
    features, thresholds = np.zeros((N_TREES, inner), np.int64), np.full((N_TREES, inner), np.inf)
    leaves = np.zeros((N_TREES, inner + 1))
    if len(set(labels.tolist())) < 2:
        return Trees({0: -5.0, 1: 5.0}.get(labels[0], 0.0) if len(labels) else 0.0, features, thresholds, leaves)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, N_BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], 1)
    cells = binned + np.arange(n_features) * N_BINS
    weight = np.where(labels == 1, 0.5 / (labels == 1).mean(), 0.5 / (labels == 0).mean())
    total = np.zeros(len(rows))
    for tree in range(N_TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = weight * (labels - p), weight * p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            here = node == k
            g, h, n = (np.bincount(cells[here].ravel(), np.repeat(x[here], n_features), n_features * N_BINS).reshape(n_features, N_BINS).cumsum(1) for x in (gradient, curvature, np.ones(len(rows))))
            gain = g ** 2 / (h + L2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + L2) - g[:, -1:] ** 2 / (h[:, -1:] + L2)
            gain[(n < MIN_ROWS) | (n[:, -1:] - n < MIN_ROWS)] = 0
            feature, cut = np.unravel_index(gain.argmax(), gain.shape)
            if gain[feature, cut] > 1e-6:
                features[tree, k], thresholds[tree, k] = feature, edges[feature][cut]
            node = np.where(here, 2 * k + 1 + (rows[:, features[tree, k]] > thresholds[tree, k]), node)
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curvature, inner + 1)
        leaves[tree] = LEARNING_RATE * g / (h + L2)
        total += leaves[tree][leaf]
    return Trees(0.0, features, thresholds, leaves)


def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics_of(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_rows: int) -> Trees:
    """Fit on the documents named by ``labels`` (``doc_id``, ``label`` 0 or 1), at most ``max_rows`` of them."""
    labels = labels.where("label in (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "label")), "doc_id")
    rows = chosen.select("label", F.arrow_udf(text_statistics, "array<double>")("text").alias("x")).collect()
    return fit_trees(np.array([r["x"] for r in rows], float).reshape(-1, len(STATISTICS)), np.array([r["label"] for r in rows], int))


def with_quality_score(documents: DataFrame, model: Trees) -> DataFrame:
    """``documents`` plus ``quality_score``, from 0 to 1; null scores as the empty text. It depends on the text alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.scores(np.array([statistics_of(t.as_py() or "") for t in part], float)) for _, part in byte_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return documents.withColumn("quality_score", score("text"))
