import os

import pytest
from pyspark.sql import functions as F

from cumulus.plans import global_panel, trends
from cumulus.functions.regression import moment_aggs
from cumulus.operators import trend

SQL_DIR = os.path.dirname(trends.__file__)


def sql(name):
    with open(os.path.join(SQL_DIR, name)) as f:
        return f.read()


@pytest.fixture(scope="module")
def panels(spark, sf001, odd):
    out = {}
    for name, source in (("sf001", sf001), ("odd", odd)):
        out[name] = (source, global_panel.prepare_global_panel(spark, source).cache())
    return out


JOBS = {
    "trend_ranking_all": trends.trend_ranking_all_of,
    "top_trending_locations": trends.top_trending_of,
    "top_series_history": trends.top_series_history_of,
    "weekly_location_totals": lambda p: trends.weekly_location_totals_of(p).select(
        "state", "country", "lat", "lon", "continent", "week_year", "datestart_week", "days", "weekly_total"),
    "continent_weekly_stats": lambda p: trends.continent_weekly_stats_of(p)[0].select(*trends.STATS_COLUMNS),
    "continent_weekly_stats_all": None,
    "series_summary": lambda p: trends.stats.series_summary(p, global_panel.SERIES),
    "trend_diagnostics": trends.trend_diagnostics_of,
    "monthly_trends": trends.monthly_trends_of,
    "monthly_top_trends": trends.monthly_top_trends_of,
}


def test_diagnostics_by_hand(spark):
    rows = [("s", f"2020-01-0{i + 1}", v) for i, v in enumerate([2, 4, 5, 4, 5])]
    rows += [("c", f"2020-01-0{i + 1}", 5) for i in range(3)] + [("one", "2020-01-01", 5)]
    df = spark.createDataFrame(rows, "series string, day string, new_cases long").selectExpr(
        "series", "to_date(day) as day", "new_cases")
    got = {r.series: r for r in trend.trend_diagnostics(df, ["series"]).collect()}
    s = got["s"]
    assert s.n == 5 and abs(s.slope - 0.6) < 1e-12 and abs(s.intercept - 2.2) < 1e-12
    assert abs(s.r2 - 0.6) < 1e-12 and abs(s.slope_variance - 0.08) < 1e-12 and abs(s.intercept_variance - 0.88) < 1e-12
    assert s.label == "0.60 n + 2.20"
    assert got["c"].slope == 0.0 and got["c"].r2 == 1.0
    assert got["one"].slope is None and got["one"].label is None


def test_quantiles_are_members_within_rank_tolerance(spark, panels):
    import math

    source, panel = panels["odd"]
    weekly = trends.weekly_location_totals_of(panel)
    got = trends.stats.approx_quantiles(weekly, ["continent", "week_year"], "weekly_total").collect()
    groups = {}
    for r in weekly.select("continent", "week_year", "weekly_total").collect():
        groups.setdefault((r.continent, r.week_year), []).append(r.weekly_total)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.continent, r.week_year)])
        assert r.locations == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            exact = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            tolerance = max(1, 0.01 * len(values))
            assert any(abs(p - exact) <= tolerance for p in positions)


def test_continent_totals_add_up_to_the_panel(spark, odd):
    panel = global_panel.prepare_global_panel(spark, odd).cache()
    totals = trends.continent_daily_totals(spark, odd).cache()
    by_day = lambda df: {r.day: r.n for r in df.groupBy("day").agg(F.sum("new_cases").alias("n")).collect()}
    assert by_day(totals) == by_day(panel)
    assert totals.count() == panel.select("continent").distinct().count() * panel.select("day").distinct().count()


def test_moments_are_exact_without_a_decimal_for_each_row(spark):
    big = 2**62 + 12345
    rows = [(20000, big), (20001, -big), (20002, big), (20003, -7), (20004, None), (20005, big)]
    df = spark.createDataFrame(rows, "x long, y long")
    moments = df.agg(*(m for k, m in enumerate(moment_aggs(F.col("x"), F.col("y"))) if k != 4))
    known = [(x, y) for x, y in rows if y is not None]
    assert [int(v) for v in moments.first()] == [
        len(rows), sum(x for x, _ in rows), sum(y for _, y in known), sum(x * x for x, _ in rows), sum(x * y for x, y in known)
    ]
    assert "sum(cast" not in moments._jdf.queryExecution().optimizedPlan().toString()
