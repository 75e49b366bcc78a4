"""Ordered per-series steps on long data: fill, repair, difference, number.

Every step windows over ``partitionBy(*keys).orderBy(order)``.  Steps with the same keys and
order share one exchange and one sort in the physical plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def _running(keys: Sequence[str], order: str):
    return _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str | None = None) -> DataFrame:
    """A NULL cell takes the latest non-NULL value before it, so runs of missing cells fill."""
    return df.withColumn(out or col, F.last(F.col(col), ignorenulls=True).over(_running(keys, order)))


def enforce_monotonic(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str | None = None) -> DataFrame:
    """Raise every value to the running maximum, so a cumulative series never falls."""
    return df.withColumn(out or col, F.max(F.col(col)).over(_running(keys, order)))


def cumulative_to_daily(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str] | dict) -> DataFrame:
    """First difference of running totals; a series' first row keeps its full value.

    ``cols`` is a list of columns differenced in place or a mapping from output to input.
    """
    mapping = dict(cols) if isinstance(cols, dict) else {c: c for c in cols}
    w = _window(keys, order)
    return df.withColumns(
        {out: F.col(src) - F.lag(F.col(src), 1, 0).over(w) for out, src in mapping.items()}
    )


def series_position(df: DataFrame, keys: Sequence[str], order: str, out: str = "position") -> DataFrame:
    """Number observations 1..n in order; calendar gaps are not counted."""
    return df.withColumn(out, F.row_number().over(_window(keys, order)))


def doubling_days(df: DataFrame, keys: Sequence[str], order: str, total: str, out: str = "doubling_days") -> DataFrame:
    """Days since the running total was last at most half of what it is now, NULL where it never was
    above 0 and that low.

    A search for an earlier row by value, without joining a series to itself: each row enters one
    sorted sequence twice, at its total and, as an earlier day, at twice its total.  The latest earlier day
    sorted no later than a row's own total is the one sought, because a running total never falls."""
    total_col = F.col(total)
    event = lambda value, own: F.struct(value.alias("value"), F.lit(own).alias("own"))
    events = F.array(event(total_col, 1), event(F.when(total_col > 0, total_col * 2), 0))
    merged = df.withColumn("_event", F.explode(events)).where(F.col("_event.value").isNotNull())
    so_far = Window.partitionBy(*keys).orderBy("_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halved = F.max(F.when(F.col("_event.own") == 0, F.col(order))).over(so_far)
    found = merged.withColumn(out, F.date_diff(order, halved))
    return found.where(F.col("_event.own") == 1).drop("_event")
