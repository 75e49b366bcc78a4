"""Top-k selections.

A global top-k is an ``orderBy().limit()``, planned as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those are merged.  A top-k per group is a ``row_number`` window
with a filter, planned with ``WindowGroupLimit`` on both sides of the shuffle, so at most k rows
per group and task cross the network even when one group is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .exports import with_row_index


def trend_order(trend: str = "trend", ties: Sequence[str] = ("country", "state", "lat", "lon")) -> list[Column]:
    """Steepest first; equal trends by the tie columns ascending, so ranks are total."""
    return [F.col(trend).desc(), *[F.col(c).asc() for c in ties]]


def top_by_trend(df: DataFrame, k: int = 100, trend: str = "trend") -> DataFrame:
    """The k rows with the largest non-NULL trend, with ``rank`` 1..k."""
    ranked = df.where(F.col(trend).isNotNull()).orderBy(*trend_order(trend)).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*trend_order(trend))).cast("int"))


def rank_all(df: DataFrame, trend: str = "trend") -> DataFrame:
    """Rank every row with a non-NULL trend 1, 2, ... without shared ranks.

    The rank is a global row number; it is computed from a range-partitioned sort plus per-
    partition offsets, so no single task has to hold every row."""
    return with_row_index(df.where(F.col(trend).isNotNull()), trend_order(trend), "rank")


def top_by_trend_per_group(df: DataFrame, group: str, k: int, trend: str = "trend") -> DataFrame:
    """Per group the k rows with the largest non-NULL trend, with ``rank`` 1..k."""
    w = Window.partitionBy(group).orderBy(*trend_order(trend))
    ranked = df.where(F.col(trend).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
