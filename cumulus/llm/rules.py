"""Quality rules learned as a decision list.

Sequential covering: grow a conjunction of thresholds that picks out bad documents among those no
earlier rule covers, prune it on documents set aside, keep it if it is precise enough, and go on.
The list is emitted as one ordered Spark conditional expression that people can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cumulus.llm.statistics import FEATURES, labelled_sample, text_counts, with_features
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table

#: The most labelled documents the driver learns rules from (13 numbers each).
TRAINING_ROWS = 50_000
MAX_RULES = 20
MAX_CONDITIONS = 4
#: Least share of bad documents among those a rule covers, on the documents set aside.
PRECISION = 0.98
CHANCE = 0.15
CUTS = 64


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    value: float

    def holds(self, table) -> np.ndarray:
        values = table[self.feature].to_numpy(float)
        return values > self.value if self.above else values <= self.value

    def column(self) -> Column:
        return F.col(self.feature) > self.value if self.above else F.col(self.feature) <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:g}"


def _covered(rule: list[Condition], table) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(table), bool)


def _grow(table, bad: np.ndarray) -> list[Condition]:
    """Add the threshold with the largest information gain until only bad documents are covered."""
    rule, live = [], np.ones(len(table), bool)
    while len(rule) < MAX_CONDITIONS and (live & ~bad).any():
        before = np.log2((live & bad).sum() / live.sum())
        best = (0.0, None)
        for name in FEATURES:
            values = table[name].to_numpy(float)[live]
            marks = bad[live]
            order = np.argsort(values, kind="stable")
            values, hits = values[order], np.r_[0, np.cumsum(marks[order])]
            ends = np.flatnonzero(values[1:] > values[:-1]) + 1
            if len(ends) > CUTS:
                ends = np.unique(ends[np.linspace(0, len(ends) - 1, CUTS).astype(int)])
            for above in (False, True):
                size = len(values) - ends if above else ends
                found = hits[-1] - hits[ends] if above else hits[ends]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(found > 0, found * (np.log2(found / size) - before), 0.0)
                if len(gain) and gain.max() > best[0]:
                    k = int(np.argmax(gain))
                    best = (float(gain[k]), Condition(name, above, float((values[ends[k] - 1] + values[ends[k]]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        live &= best[1].holds(table)
    return rule


def _worth(rule: list[Condition], table, bad: np.ndarray) -> float:
    live = _covered(rule, table)
    return float(((live & bad).sum() - (live & ~bad).sum()) / max(live.sum(), 1))


def _precise(rule: list[Condition], table, bad: np.ndarray, precision: float) -> bool:
    """Does a rule catch bad documents, and hardly others, among those set aside?

    A few documents can't show a share near 1: the rule also passes with so few wrong ones that a precise
    rule would have as many, or more, with the probability ``CHANCE``."""
    live = _covered(rule, table)
    size, wrong = int(live.sum()), int((live & ~bad).sum())
    choices = lambda k: lgamma(size + 1) - lgamma(k + 1) - lgamma(size - k + 1)
    fewer = sum(exp(choices(k) + k * log(1 - precision) + (size - k) * log(precision)) for k in range(wrong))
    return size > wrong and (wrong <= (1 - precision) * size or fewer <= 1 - CHANCE)


def learn_rules(table, bad: np.ndarray, precision: float = PRECISION) -> list[list[Condition]]:
    """Ordered rules, each a conjunction that marks a document as bad.

    ``table`` is a pandas table of the features.  Every third row prunes and judges the rules that
    the others grow.  A rule that isn't precise enough is passed over, and the bad documents it was grown
    for start no other one.  Without bad documents there is no rule."""
    aside = np.arange(len(table)) % 3 == 2
    rules, open_, passed = [], np.ones(len(table), bool), np.zeros(len(table), bool)
    while len(rules) < MAX_RULES and (open_ & ~aside & bad & ~passed).any():
        grow, judge = open_ & ~aside & ~passed, open_ & aside
        rule = _grow(table[grow], bad[grow])
        if not rule:
            break
        grown = _covered(rule, table)
        while len(rule) > 1 and _worth(rule[:-1], table[judge], bad[judge]) > _worth(rule, table[judge], bad[judge]):
            rule = rule[:-1]
        if _precise(rule, table[judge], bad[judge], precision):
            rules.append(rule)
            open_ &= ~_covered(rule, table)
        else:
            passed |= grown & grow & bad
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that holds (from 1), or NULL."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        out = F.when(holds, F.lit(number)).otherwise(out)
    return out


def apply_quality_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document its base counts, ``base_failed``, ``kept`` and the ``rule`` that rejects it.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (1 good, 0 bad).
    Two fixed rules come first: fewer than 20 words, or over 30 % of the words in repeated
    eight-word windows.  A NULL or empty text has no words and fails the first.  The learned list
    judges the others.  Documents whose id has a CRC-32 that divides by 5 are never learned from."""
    features = cut_lineage(with_features(text_counts(docs)), "text-features")
    sample = labelled_sample(features, labels, "quality", training_rows)
    rules = learn_rules(sample[list(FEATURES)], sample["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = features.select(*base, failed.alias("base_failed"), verdict(rules).alias("rule"))
    return judged.select(*base, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Rule verdicts on the whole ``documents`` table, learned from ``labels``."""
    return apply_quality_rules(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
