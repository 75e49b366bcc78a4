"""Header removal, latest-delivery selection and reject labelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def header_line(columns: Sequence[str]) -> Column:
    """True on a repeated CSV header: every listed column holds its own name."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).eqNullSafe(F.lit(name))
    return cond


def drop_header_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove every header line, wherever it appears in the feed, not only the first."""
    return df.where(~header_line(columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by ``order`` (struct order, NULL lowest), with ``carry`` columns.

    Exact copies collapse, and because ``max`` is associative and commutative the result does
    not depend on row order or partitioning; map-side partial aggregation removes copies before
    the shuffle, so a key delivered very many times never lands whole in one task.
    """
    fields = [F.col(c) for c in (*order, *carry)]
    best = F.max(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *carry)])


def last_per_key(df: DataFrame, group: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group and key: the greatest by ``order`` (NULL lowest), like ``latest_per_key``.

    For rows that lie together by ``group`` already and are read in its order afterwards.  They are sorted
    once, and a row stays where the next one has another key; grouping them by key takes about twice as long."""
    rows = Window.partitionBy(group).orderBy(*keys, *order)
    same_key = F.lead(F.lit(True)).over(rows).isNotNull()
    for name in keys:
        same_key = same_key & F.lead(name).over(rows).eqNullSafe(F.col(name))
    return df.withColumn("_same_key", same_key).where(~F.col("_same_key")).drop("_same_key")


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, NULL when all pass."""
    expr = None
    for name, failed in reversed(rules):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr
