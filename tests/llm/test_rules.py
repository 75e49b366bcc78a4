"""Decision lists learned from few labels."""

import numpy as np
import pandas as pd
import pytest

from cumulus.llm import rules
from cumulus.llm.statistics import FEATURES


def labelled(count, seed=2):
    """Made-up statistics in which many symbols, or short lines of long words, mark bad documents, and a
    high share of digits only hints at them."""
    draw = np.random.default_rng(seed)
    table = pd.DataFrame({name: draw.random(count) for name in FEATURES})
    bad = (table.symbol_share > 0.85) | ((table.line_words < 0.3) & (table.word_length > 0.6))
    bad |= (table.digit_share > 0.9) & (draw.random(count) < 0.6)
    return table, bad.to_numpy()


@pytest.mark.parametrize("count", [300, 20_000])
def test_finds_planted_rules_and_passes_over_a_mere_hint(count):
    learned = rules.learn_rules(*labelled(count))
    assert any({c.feature for c in rule} == {"symbol_share"} for rule in learned)
    table, bad = labelled(20_000, seed=3)
    caught = np.logical_or.reduce([rules._covered(rule, table) for rule in learned])
    assert bad[caught].mean() > 0.9 and caught[bad].mean() > 0.5


def test_no_rule_without_bad_documents():
    table, bad = labelled(100)
    assert rules.learn_rules(table, np.zeros(100, bool)) == []
    assert rules.learn_rules(table[:0], bad[:0]) == []
