"""Least-squares fits as exact aggregate moments.

A trend is the slope of the ordinary least-squares line of a series' values against their
positions.  Computing it from integer moments (n, sum x, sum y, sum x^2, sum y^2, sum xy) in
DECIMAL(38,0) makes the sums exact, so they can be partially aggregated on the map side, merged
across partitions in any order, and equal series get bit-identical slopes.  Translating x
leaves the slope unchanged, so any abscissa that steps by one per consecutive day (such as
``unix_date(day)``) gives the same slope as positions 1..n on a gap-free series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"

MOMENT_COLUMNS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _exact_sum(y: Column, x: Column | None = None) -> Column:
    """Exact sum of y, or of x * y, for BIGINT y.  The upper and lower 32 bits are added up apart as BIGINT,
    which is much faster than a decimal for each row."""
    upper, lower = F.shiftright(y, 32), y.bitwiseAND(F.lit(0xFFFFFFFF))
    upper, lower = (F.sum(part if x is None else x * part).cast(EXACT) for part in (upper, lower))
    return (upper * F.lit(1 << 32) + lower).cast(EXACT)


def moment_aggs(x: Column, y: Column) -> list[Column]:
    """Aggregate expressions for the exact moments of x, an ordinal of days, and BIGINT y."""
    x, y = x.cast("bigint"), y.cast("bigint")
    yd = y.cast(EXACT)
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(x).cast(EXACT).alias("sx"),
        _exact_sum(y).alias("sy"),
        F.sum(x * x).cast(EXACT).alias("sxx"),
        F.sum(yd * yd).alias("syy"),
        _exact_sum(y, x).alias("sxy"),
    ]


def merge_moment_aggs(prefix: str = "") -> list[Column]:
    """Re-aggregate moments computed over disjoint parts of a series (they are additive)."""
    return [
        F.sum(F.col(prefix + "n")).cast("bigint").alias("n"),
        *[F.sum(F.col(prefix + c)).alias(c) for c in MOMENT_COLUMNS[1:]],
    ]


def _n(n: Column) -> Column:
    return n.cast(EXACT)


def centred_times_n(n: Column, s1: Column, s2: Column, s12: Column) -> Column:
    """n * (sum of centred products) = n*s12 - s1*s2, exactly."""
    return _n(n) * s12 - s1 * s2


def slope(n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> Column:
    """(n sxy - sx sy) / (n sxx - sx^2) as DOUBLE; NULL when fewer than two distinct x."""
    num = centred_times_n(n, sx, sy, sxy).cast("double")
    den = centred_times_n(n, sx, sx, sxx).cast("double")
    return F.when((n >= 2) & (den != 0), num / den)


def slope_from_moments(prefix: str = "") -> Column:
    names = [F.col(prefix + name) for name in ("n", "sx", "sy", "sxx", "sxy")]
    return slope(*names)


def shifted(prefix: str, shift: Column) -> dict[str, Column]:
    """Moments of x - shift from moments of x (exact integer identities)."""
    n = F.col(prefix + "n").cast(EXACT)
    sx = F.col(prefix + "sx")
    c = shift.cast(EXACT)
    return {
        "n": F.col(prefix + "n"),
        "sx": sx - n * c,
        "sy": F.col(prefix + "sy"),
        "sxx": F.col(prefix + "sxx") - F.lit(2).cast(EXACT) * c * sx + n * c * c,
        "syy": F.col(prefix + "syy"),
        "sxy": F.col(prefix + "sxy") - c * F.col(prefix + "sy"),
    }
