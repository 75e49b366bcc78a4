"""Trend rankings and weekly statistics over the prepared daily panel.

Every job here starts from the panel of ``prepare_global_panel`` (state, country, lat, lon,
continent, day, new_cases).  The ``*_of`` functions take the panel as a DataFrame so that a
pipeline that already holds it (such as the daily refresh) reuses it; the ``(spark, source)``
jobs prepare it from the raw tables first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ranking, series, stats, trend
from ..session import cut_lineage
from ..sources.results import write_result
from .global_panel import SERIES, daily_panel

LOCATION = (*SERIES, "continent")
TOP_K = 100
MONTHLY_TOP_K = 50


# ---------------------------------------------------------------- whole-period trends


def series_trends_of(panel: DataFrame) -> DataFrame:
    """Per series: continent, days and trend (NULL below two days)."""
    return trend.series_trend(panel, LOCATION)


def trend_ranking_all_of(panel: DataFrame) -> DataFrame:
    ranked = ranking.rank_all(series_trends_of(panel))
    return ranked.select(F.col("rank").cast("bigint"), *SERIES, "continent", "trend", "days")


def trend_ranking_all(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Every series ranked by the least-squares trend of its daily new cases, steepest first."""
    return trend_ranking_all_of(daily_panel(spark, source, panel))


def top_trending_of(panel: DataFrame, k: int = TOP_K) -> DataFrame:
    top = ranking.top_by_trend(series_trends_of(panel), k)
    return top.select("rank", F.col("trend").alias("trendline_coefficient"), *SERIES, "continent")


def top_trending_locations(spark: SparkSession, source: str, output: str | None = None, panel: str | None = None) -> DataFrame:
    """The 100 series whose daily new cases rise most steeply; with ``output`` also written as the
    ranking table sorted by rank."""
    top = top_trending_of(daily_panel(spark, source, panel))
    if output is None:
        return top
    write_result(top, output, ["rank"])
    return spark.read.parquet(output)


def top_series_history_of(panel: DataFrame, k: int = TOP_K) -> DataFrame:
    """Daily rows of the k steepest series with their rank.  The ranking has at most k rows, a
    proven bound, so it is broadcast and the panel is filtered without a shuffle."""
    panel = cut_lineage(panel, "panel")
    top = top_trending_of(panel, k).select("rank", *SERIES)
    history = panel.join(F.broadcast(top), list(SERIES))
    return history.select("rank", *SERIES, "continent", "day", "new_cases")


def top_series_history(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """The full daily history of the 100 steepest-trend series."""
    return top_series_history_of(daily_panel(spark, source, panel))


def trend_diagnostics_of(panel: DataFrame) -> DataFrame:
    return trend.trend_diagnostics(panel, SERIES)


def trend_diagnostics(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Full least-squares fit of each series: slope, intercept, R^2, estimate variances, label."""
    return trend_diagnostics_of(daily_panel(spark, source, panel))


def series_summary(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Latest, largest and total daily new cases per series."""
    return stats.series_summary(daily_panel(spark, source, panel), SERIES)


def series_doubling_time_of(panel: DataFrame) -> DataFrame:
    so_far = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = panel.select(*SERIES, "day", F.sum("new_cases").over(so_far).cast("bigint").alias("cumulative"))
    return series.doubling_days(running, SERIES, "day", "cumulative")


def series_doubling_time(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Per series and day the cumulative count and the days it took to double, for a growth view."""
    return series_doubling_time_of(daily_panel(spark, source, panel))


def continent_daily_totals(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """New cases per continent and day over all series.  The panel has a row for every series and
    day, so quiet days stay, with 0."""
    panel = daily_panel(spark, source, panel)
    return panel.groupBy("continent", "day").agg(F.sum("new_cases").alias("new_cases"))


# ---------------------------------------------------------------- weekly statistics


def weekly_location_totals_of(panel: DataFrame, with_moments: bool = False) -> DataFrame:
    return stats.weekly_totals(panel, LOCATION, with_moments=with_moments)


def weekly_location_totals(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Weekly new-case totals of every series per ISO week."""
    weekly = weekly_location_totals_of(daily_panel(spark, source, panel))
    return weekly.select(*LOCATION, "week_year", "datestart_week", "days", "weekly_total")


def continent_weekly_stats_of(panel: DataFrame, k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """(statistics, ranking) for the k steepest series.

    One pass over the daily rows: the weekly aggregate also carries each week's trend moments;
    the series' trends are assembled from those weekly rows, ranked, and the (at most k) ranked
    series filter the same weekly rows before the continent statistics.
    """
    # The weekly rows feed both the ranking and the statistics; written once, so the daily rows
    # are aggregated in a single pass instead of once per branch.
    weekly = cut_lineage(weekly_location_totals_of(panel, with_moments=True), "weekly-moments")
    trends = trend.trend_from_parts(weekly, LOCATION)
    top = ranking.top_by_trend(trends, k)
    chosen = weekly.join(F.broadcast(top.select(*SERIES)), list(SERIES), "left_semi")
    statistics = stats.group_stats(chosen, ["continent", "week_year"], "weekly_total")
    ranking_table = top.select("rank", F.col("trend").alias("trendline_coefficient"), *SERIES, "continent")
    return statistics, ranking_table


STATS_COLUMNS = (
    "continent", "week_year", "datestart_week", "mean_confirmed_cases", "dev_std_confirmed_cases",
    "min_confirmed_cases", "max_confirmed_cases",
)


def continent_weekly_stats(spark: SparkSession, source: str, output: str | None = None, panel: str | None = None) -> DataFrame:
    """Per continent and ISO week: mean, population deviation, min and max of the weekly totals of
    the 100 steepest series.  With ``output`` the statistics are written sorted by continent and
    week to ``output/statistics`` and the ranking beside them to ``output/ranking``."""
    statistics, ranking_table = continent_weekly_stats_of(daily_panel(spark, source, panel))
    statistics = statistics.select(*STATS_COLUMNS)
    if output is None:
        return statistics
    write_result(statistics, f"{output}/statistics", ["continent", "week_year"])
    write_result(ranking_table, f"{output}/ranking", ["rank"])
    return spark.read.parquet(f"{output}/statistics")


def continent_weekly_stats_all(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Continent weekly statistics over every series, with the number of series per group."""
    weekly = weekly_location_totals_of(daily_panel(spark, source, panel))
    out = stats.group_stats(weekly, ["continent", "week_year"], "weekly_total", count_as="locations")
    return out.select(
        "continent", "week_year", "datestart_week", "locations", *STATS_COLUMNS[3:]
    )


def approx_weekly_total_quantiles(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of weekly series totals per continent and week."""
    weekly = weekly_location_totals_of(daily_panel(spark, source, panel))
    return stats.approx_quantiles(weekly, ["continent", "week_year"], "weekly_total")


# ---------------------------------------------------------------- monthly trends


def monthly_trends_of(panel: DataFrame) -> DataFrame:
    return trend.monthly_trend(panel, SERIES)


def monthly_trends(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """The trend of every series in every calendar month it has days in."""
    return monthly_trends_of(daily_panel(spark, source, panel))


def monthly_top_trends_of(panel: DataFrame, k: int = MONTHLY_TOP_K) -> DataFrame:
    top = ranking.top_by_trend_per_group(monthly_trends_of(panel), "month_year", k)
    return top.select("month_year", "rank", *SERIES, "trend")


def monthly_top_trends(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Per calendar month the 50 series whose daily new cases rise most steeply in that month."""
    return monthly_top_trends_of(daily_panel(spark, source, panel))
