"""Least-squares trends of daily series.

A series' trend is the slope of the least-squares line, with intercept, of its daily values
against positions 1..n in date order.  The panel holds one row per series and calendar day with
no gaps, so ``unix_date(day)`` is a position up to a constant shift and the slope can be
aggregated from exact moments in one map-side-combined ``groupBy`` - no sort, no window, and
the moments of weeks or months add up to those of the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_ordinal, month_label
from ..functions.regression import EXACT, merge_moment_aggs, moment_aggs, shifted, slope_from_moments


def trend_moments(df: DataFrame, keys: Sequence[str], day: str = "day", value: str = "new_cases") -> DataFrame:
    """Exact moments (n, sx, sy, sxx, syy, sxy) of value against the day ordinal, per key,
    plus the first day of each group (needed to restate positions as 1..n)."""
    return df.groupBy(*keys).agg(
        *moment_aggs(day_ordinal(F.col(day)), F.col(value)), F.min(day).alias("first_day")
    )


def series_trend(df: DataFrame, keys: Sequence[str], day: str = "day", value: str = "new_cases") -> DataFrame:
    """Per key: ``n`` (days) and ``trend`` (NULL below two days)."""
    moments = trend_moments(df, keys, day, value)
    return moments.select(*keys, F.col("n").cast("int").alias("days"), slope_from_moments().alias("trend"))


def trend_from_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine moments computed per part of a series (weeks, months) into the series' trend."""
    merged = parts.groupBy(*keys).agg(*merge_moment_aggs())
    return merged.select(*keys, F.col("n").cast("int").alias("days"), slope_from_moments().alias("trend"))


def monthly_trend(df: DataFrame, keys: Sequence[str], day: str = "day", value: str = "new_cases") -> DataFrame:
    """Per key and calendar month (``month_year`` yyyy-MM): days present and the trend within the
    month, positions restarting at 1 each month."""
    with_month = df.withColumn("month_year", F.trunc(F.col(day), "month"))
    moments = with_month.groupBy("month_year", *keys).agg(*moment_aggs(day_ordinal(F.col(day)), F.col(value)))
    return moments.select(
        month_label(F.col("month_year")).alias("month_year"), *keys, F.col("n").cast("int").alias("days"), slope_from_moments().alias("trend")
    )


def _d(col: Column) -> Column:
    return col.cast("double")


def trend_diagnostics(df: DataFrame, keys: Sequence[str], day: str = "day", value: str = "new_cases") -> DataFrame:
    """Full least-squares fit per key with x = position 1..n: n, slope, intercept, r2,
    slope_variance, intercept_variance and a printable label ``'0.60 n + 2.20'``.

    r2 is 1.0 for a constant series with n >= 2; the variances need n > 2.
    """
    m = trend_moments(df, keys, day, value)
    pos = shifted("", day_ordinal(F.col("first_day")) - F.lit(1))
    n = F.col("n")
    n_exact = n.cast(EXACT)
    nsxx = n_exact * pos["sxx"] - pos["sx"] * pos["sx"]
    nsyy = n_exact * pos["syy"] - pos["sy"] * pos["sy"]
    nsxy = n_exact * pos["sxy"] - pos["sx"] * pos["sy"]
    fitted = m.select(
        *keys,
        n.cast("int").alias("n"),
        _d(nsxx).alias("nsxx"),
        _d(nsyy).alias("nsyy"),
        _d(nsxy).alias("nsxy"),
        (_d(pos["sx"]) / _d(n)).alias("mean_x"),
        (_d(pos["sy"]) / _d(n)).alias("mean_y"),
    )
    has_fit = (F.col("n") >= 2) & (F.col("nsxx") != 0)
    slope = F.when(has_fit, F.col("nsxy") / F.col("nsxx"))
    sxx = F.col("nsxx") / F.col("n")
    rss = (F.col("nsyy") - F.col("nsxy") * F.col("nsxy") / F.col("nsxx")) / F.col("n")
    s2 = rss / (F.col("n") - F.lit(2))
    with_more = F.col("n") > 2
    out = fitted.select(
        *keys,
        "n",
        slope.alias("slope"),
        F.when(has_fit, F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(has_fit & (F.col("nsyy") == 0), F.lit(1.0))
        .when(has_fit, F.col("nsxy") * F.col("nsxy") / (F.col("nsxx") * F.col("nsyy")))
        .alias("r2"),
        F.when(has_fit & with_more, s2 / sxx).alias("slope_variance"),
        F.when(has_fit & with_more, s2 / F.col("n") + F.col("mean_x") * F.col("mean_x") * s2 / sxx).alias(
            "intercept_variance"
        ),
    )
    label = F.format_string(
        "%.2f n + %.2f", F.round("slope", 2) + F.lit(0.0), F.round("intercept", 2) + F.lit(0.0)
    )
    return out.withColumn("label", F.when(F.col("slope").isNotNull(), label))
