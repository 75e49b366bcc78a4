"""Forecast of daily new cases two weeks ahead, with a test of it on the last two weeks known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .global_panel import SERIES, daily_panel

HORIZON = 14
#: A week has at most this many times the cases of the week before, and at least a tenth of them.
MOST_GROWTH = 2.0
LEAST_GROWTH = 0.1


def _week(last_age: int) -> Column:
    """New cases of the seven days up to the one that is ``last_age`` days old."""
    return F.sum(F.when(F.col("age").between(last_age, last_age + 6), F.col("new_cases")).otherwise(0))


def _expected(latest: str, before: str, ahead: Column) -> Column:
    """The last week's daily mean, with its growth over the week before going on.  The mean stands for
    the middle of its week, three days before the last known one."""
    growth = F.greatest(F.least((F.col(latest) + 1) / (F.col(before) + 1), F.lit(MOST_GROWTH)), F.lit(LEAST_GROWTH))
    return F.col(latest) / 7 * F.pow(growth, (ahead + 3) / 7)


def case_forecast_of(panel: DataFrame) -> DataFrame:
    """``case_forecast`` for a panel.  Only its last four weeks are read, and one aggregate per series
    holds all that both parts need."""
    panel = cut_lineage(panel, "panel")
    last = panel.select(F.max("day")).scalar()
    recent = panel.withColumn("last_day", last).withColumn("age", F.date_diff("last_day", "day")).where(F.col("age") < 2 * HORIZON)
    known = F.when(F.col("age") < HORIZON, F.struct("age", "new_cases"))
    series = recent.groupBy(*SERIES, "last_day").agg(
        *(_week(7 * k).alias(f"week_{k}") for k in range(4)), F.map_from_entries(F.collect_list(known)).alias("known")
    )
    days = series.select("*", F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(HORIZON))).alias("ahead"))
    test = F.col("ahead") <= 0
    return days.select(
        *SERIES, F.date_add("last_day", F.col("ahead")).alias("day"), F.when(test, "test").otherwise("future").alias("part"),
        F.when(test, _expected("week_2", "week_3", F.col("ahead") + HORIZON)).otherwise(_expected("week_0", "week_1", F.col("ahead"))).alias("forecast"),
        F.try_element_at("known", -F.col("ahead")).alias("actual"),
    )


def case_forecast(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Expected new cases of every series for the next two weeks (part ``future``) and for the last two
    known (part ``test``), these from earlier days alone and beside the actual counts."""
    return case_forecast_of(daily_panel(spark, source, panel))
