"""Physical-plan checks: the operators that make the jobs scale are really planned."""

import re

from cumulus.plans import global_panel, trends

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df) -> str:
    """The physical plan as planned, with every exchange that the planner inserted (with adaptive
    execution on, the part after ``Initial Plan``; the final part shows query stages only)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    parts = text.split("== Initial Plan ==")
    return "\n".join(parts[1:]) if len(parts) > 1 else text


def test_panel_shuffles_feed_rows_once_by_series(spark, sf0001):
    plan = executed_plan(global_panel.prepare_global_panel(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    # The plan text may print one exchange in several sections; count distinct exchanges.
    exchanges = set(re.findall(r"Exchange (\w+)\(([^)]*)\)[^,]*, (\w+)", plan))
    by_series = [e for e in exchanges if "lat_key" in e[1] and e[2] == "REPARTITION_BY_COL"]
    assert len(by_series) == 1
    # The merge and repair windows reuse that partitioning: no further exchange on the series key.
    assert not [e for e in exchanges if "lat_key" in e[1] and e[2] == "ENSURE_REQUIREMENTS" and "state" in e[1]
                and "day" in e[1]]


def test_top_k_plans(spark, sf0001):
    panel = global_panel.prepare_global_panel(spark, sf0001)
    assert "TakeOrderedAndProject" in executed_plan(trends.top_trending_of(panel))
    monthly = executed_plan(trends.monthly_top_trends_of(panel))
    assert "WindowGroupLimit" in monthly


def test_trend_is_a_partial_aggregate(spark, sf0001):
    panel = global_panel.prepare_global_panel(spark, sf0001)
    plan = executed_plan(trends.series_trends_of(panel))
    assert re.search(r"HashAggregate\(keys=\[state#\d+, country#\d+, [^]]*\], functions=\[partial_count", plan)
    assert not any(node in plan for node in PYTHON_NODES)
