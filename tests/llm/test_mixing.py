"""Poisson replication: exact quantiles, and columns named like those used inside."""

import math

import numpy as np

from cumulus.llm import mixing


def test_counts_are_poisson_quantiles():
    draw = np.random.default_rng(3)
    chances, means = draw.random(500), draw.choice([0.0, 0.1, 1.0, 3.5, 40.0], 500)
    for u, mean, count in zip(chances, means, mixing.poisson_quantile(chances, means)):
        below = sum(math.exp(-mean) * mean**k / math.factorial(k) for k in range(count))
        assert below <= u + 1e-12 and below + math.exp(-mean) * mean**count / math.factorial(int(count)) >= u - 1e-12


def test_columns_of_any_name_stay(spark):
    names = ["_order", "_mean", "_copies", "_copy", "_source", "_characters", "_weight", "doc"]
    rows = [(i, "x" * (i % 7), f"s{i % 2}", *(f"{name} {i}" for name in names)) for i in range(300)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    got = mixing.mix_sources(docs)
    assert got.columns == docs.columns
    kept = {tuple(r) for r in got.collect()}
    assert kept <= set(rows) and len(kept) > 100
