"""How often plans move a feed, and what a stream remembers.  All deliveries here are made up for the tests."""

import datetime

from cumulus.operators.reshape import pivot_daily
from cumulus.plans import global_panel
from cumulus.sources.feeds import GLOBAL_SCHEMA

SOON, LATER = datetime.datetime(2020, 2, 1), datetime.datetime(2020, 2, 5)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def deliveries(spark, *rows):
    return spark.createDataFrame(rows, GLOBAL_SCHEMA)


def test_repair_moves_the_feed_once(spark):
    raw = deliveries(spark, ("", "Alpha", "42.0", "12.0", "1/30/20", "1", SOON), ("", "Alpha", "42.00", "12.0", "1/31/20", "3", LATER))
    series, days = global_panel.series_and_days(raw)
    assert plan_of(global_panel.repaired_series(raw, series, days)).count("Exchange hashpartitioning") == 1


def test_deliveries_move_without_names_and_coordinates(spark):
    raw = deliveries(spark, ("North", "Alpha", "42.0", "12.0", "1/30/20", "1", SOON))
    series, days = global_panel.series_and_days(raw)
    plan = global_panel.repaired_series(raw, series, days)._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert "received_at#" in moved and not any(f" {name}#" in moved for name in ("state", "country", "lat", "lon", "lat_key", "lon_key"))


def test_locations_are_cleaned_once_and_not_for_each_delivery(spark):
    raw = deliveries(spark, ("North", "Alpha", "42.0", "12.0", "1/30/20", "1", SOON))
    plan = global_panel.repaired_series(raw, *global_panel.series_and_days(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan.lower()


def test_locations_written_differently_keep_their_own_latest_delivery(spark):
    # Cleaning makes one series of all of these; the revision from 9 to 2 holds for the first spelling only.
    raw = deliveries(
        spark, (None, "Alpha", "42.0", "12.0", "1/30/20", "9", SOON), (None, "Alpha", "42.0", "12.0", "1/30/20", "2", LATER),
        ("", "Alpha", "42.0", "12.0", "1/30/20", "4", SOON), ("#", "Alpha", "42.00", "12.0", "01/30/20", "3", LATER),
    )
    assert [r.new_cases for r in global_panel.repaired_series(raw).collect()] == [4]


def test_pivot_collects_instead_of_testing_every_day(spark):
    long = spark.createDataFrame([("a", "d1", "x"), ("a", "d3", None), ("b", "d2", "y")], "loc string, day string, value string")
    wide = pivot_daily(long, ["loc"], "day", "value", ["d1", "d2", "d3"])
    assert "first(" not in plan_of(wide)
    assert {tuple(r) for r in wide.collect()} == {("a", "x", None, None), ("b", None, "y", None)}
