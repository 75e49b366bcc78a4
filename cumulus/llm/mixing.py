"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType

from cumulus.sources.tables import read_table

#: Largest mean drawn from one uniform number; the sum of Poisson draws is a Poisson draw again.
LARGEST_MEAN = 256.0


def _uniform(seed: pd.Series, draw: int) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes, another one for each ``draw``."""
    h = seed.to_numpy(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (draw + 1) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2**-54


def poisson_quantile(u: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The smallest count whose cumulative Poisson probability reaches ``u``."""
    count = np.zeros(len(u), np.int64)
    term = np.exp(-mean)
    total, open_ = term.copy(), np.flatnonzero(u > term)
    while len(open_):
        count[open_] += 1
        term[open_] *= mean[open_] / count[open_]
        total[open_] += term[open_]
        open_ = open_[(u[open_] > total[open_]) & ((term[open_] > 0) & ((count[open_] < mean[open_]) | (term[open_] > 1e-18)))]
    return count


@F.pandas_udf(IntegerType())
def _copies(seed: pd.Series, mean: pd.Series) -> pd.Series:
    rate = mean.to_numpy(float)
    draws = np.maximum(np.ceil(rate / LARGEST_MEAN), 1).astype(int)
    out = np.zeros(len(rate), np.int64)
    for k in range(draws.max(initial=0)):
        at = np.flatnonzero(draws > k)
        out[at] += poisson_quantile(_uniform(seed.iloc[at], k), rate[at] / draws[at])
    return pd.Series(out.astype(np.int32))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that each source takes its target share, in random order.

    ``weights`` maps each source (``None``: documents without one) to its target weight; sources
    left out get none.  By default all sources weigh the same.  Shares count characters.  The
    result holds about ``size`` times as many characters as ``docs``: a source with target share w
    and character share s is repeated ``size * w / s`` times on average, and each document's count
    is the quantile of that Poisson distribution at a number hashed from its id and ``seed``.  So a
    rerun draws the same counts.  An empty or NULL text counts as one character.

    Returns the columns of ``docs`` (``doc_id``, ``text``, ``source`` and any others)."""
    length = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    totals = docs.groupBy("source").agg(F.sum(length).cast("double").alias("_characters"))
    if weights is None:
        rates = totals.withColumn("_weight", F.lit(1.0))
    else:
        rows = [(s, float(w)) for s, w in weights.items()]
        if any(w < 0 or not math.isfinite(w) for _, w in rows):
            raise ValueError("weights must be finite and not negative")
        wanted = docs.sparkSession.createDataFrame(rows, "_source string, _weight double")
        known = totals.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left")
        rates = known.select("source", "_characters", F.coalesce("_weight", F.lit(0.0)).alias("_weight"))
    weight, characters = rates.agg(F.sum("_weight"), F.sum("_characters")).first()
    mean = F.col("_weight") / F.lit(float(weight or 1)) * F.lit(float(characters or 0) * size) / F.col("_characters")
    rates = rates.select(F.col("source").alias("_source"), mean.alias("_mean"))
    # packed, so that columns of any name keep clear of those used here
    packed = docs.select(F.struct("*").alias("doc"))
    counted = packed.join(rates, F.col("doc.source").eqNullSafe(F.col("_source")))
    counted = counted.withColumn("_copies", _copies(F.xxhash64(F.lit(seed), "doc.doc_id"), "_mean")).where("_copies > 0")
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    shuffled = copies.withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "_copy"))
    return shuffled.repartition("_order").sortWithinPartitions("_order").select("doc.*")


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table with every source at the same share of characters."""
    return mix_sources(read_table(spark, source, "documents"))
