"""Text quality as a generalised additive model with pairwise interactions.

Every feature is cut into bins.  Boosting visits the features in turn, again and again; each visit
fits a shallow tree on that one feature to the current gradient and adds a small step of it to the
feature's lookup table.  Pairs of features that explain most of what is left get tables of their own
in the same way.  A score is a sum of looked-up values, so the model can be read bin by bin.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.statistics import FEATURES, held_out, labelled_sample, text_counts, with_features
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

#: The most labelled documents the driver fits a model on (13 numbers each).
TRAINING_ROWS = 50_000
BINS = 64
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
LEAVES = 3
RATE = 0.1
#: Least score of a document that is predicted to be good.
THRESHOLD = 0.3


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        total = np.full(len(x), self.intercept)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        coarse = {k: np.searchsorted(self.pair_edges[k], x[:, k], "right") for pair in self.pairs for k in pair}
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts between about equally filled bins."""
    distinct = np.unique(values)
    middle = (distinct[1:] + distinct[:-1]) / 2
    if len(middle) < bins:
        return middle
    cuts = np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])
    return np.unique(middle[np.minimum(np.searchsorted(middle, cuts), len(middle) - 1)])


def _gain(g, h):
    return g * g / (h + 1.0)


def _tree(grad: np.ndarray, hess: np.ndarray, leaves: int) -> np.ndarray:
    """A tree over ordered bins with up to ``leaves`` leaves, as its value in each bin."""
    g, h = np.r_[0, np.cumsum(grad)], np.r_[0, np.cumsum(hess)]
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for part in parts:
            a, b = part
            at = np.arange(a + 1, b)
            if len(at):
                gain = _gain(g[at] - g[a], h[at] - h[a]) + _gain(g[b] - g[at], h[b] - h[at]) - _gain(g[b] - g[a], h[b] - h[a])
                k = int(np.argmax(gain))
                best = max(best, (float(gain[k]), part, int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    values = np.zeros(len(grad))
    for a, b in parts:
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return values


def _quarters(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts, one per axis, of a table of gradients: its gain and four leaf values."""
    g, h = np.pad(grad, ((1, 0), (1, 0))).cumsum(0).cumsum(1), np.pad(hess, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
    parts = []
    for rows in (0, 1):
        for cols in (0, 1):
            r = (lambda t: t[-1:] - t) if rows else (lambda t: t)
            c = (lambda t: t[:, -1:] - t) if cols else (lambda t: t)
            parts.append((c(r(g))[1:-1, 1:-1], c(r(h))[1:-1, 1:-1]))
    total = sum(_gain(a, b) for a, b in parts)
    if not total.size:
        return 0.0, np.zeros_like(grad)
    i, j = np.unravel_index(int(np.argmax(total)), total.shape)
    leaf = [a[i, j] / (b[i, j] + 1.0) for a, b in parts]
    values = np.empty_like(grad)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf
    return float(total[i, j] - _gain(g[-1, -1], h[-1, -1])), values


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Fit on feature rows ``x`` and labels ``y`` (0 or 1).  Without rows, every score is one half."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), [_edges(c, BINS) for c in x.T], [])
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    logit = np.full(len(y), model.intercept)

    def slopes():
        p = 1 / (1 + np.exp(-logit))
        return y - p, p * (1 - p)

    for _ in range(rounds if len(y) else 0):
        for k, table in enumerate(model.tables):
            grad, hess = (np.bincount(bins[k], v, len(table)) for v in slopes())
            step = RATE * _tree(grad, hess, LEAVES)
            table += step
            logit += step[bins[k]]

    model.pair_edges = [_edges(c, PAIR_BINS) for c in x.T]
    size = [len(e) + 1 for e in model.pair_edges]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(model.pair_edges, x.T, strict=True)]
    flat = lambda i, j: coarse[i] * size[j] + coarse[j]
    grid = lambda i, j: [np.bincount(flat(i, j), v, size[i] * size[j]).reshape(size[i], size[j]) for v in slopes()]
    if len(y):
        found = [(_quarters(*grid(i, j))[0], (i, j)) for i in range(len(size)) for j in range(i)]
        model.pairs = [pair for gain, pair in sorted(found, reverse=True)[:pairs] if gain > 0]
    model.pair_tables = [np.zeros((size[i], size[j])) for i, j in model.pairs]
    for _ in range(rounds // 2):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * _quarters(*grid(i, j))[1]
            table += step
            logit += step.ravel()[flat(i, j)]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """Per document ``doc_id, held_out, score, predicted``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (1 good, 0 bad;
    others are ignored).  Only counts over the whole text enter a score, never an id, source or
    language.  NULL and empty texts are scored as texts without words.  Documents whose id has a
    CRC-32 that divides by 5 are held out.  The model is fitted on at most ``training_rows``
    labelled documents; without any, each score is one half."""
    features = cut_lineage(with_features(text_counts(docs)).select("doc_id", *FEATURES), "text-features")
    sample = labelled_sample(features, labels, "quality", training_rows)
    model = fit_additive_model(sample[list(FEATURES)].to_numpy(float), sample["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.column_stack(columns)))

    scored = features.select("doc_id", held_out(5).alias("held_out"), score(*FEATURES).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
