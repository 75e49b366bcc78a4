"""Properties of the per-series window steps, on generated series."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cumulus.operators.series import cumulative_to_daily, enforce_monotonic, forward_fill, series_position

series_values = st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=1000)), min_size=1, max_size=25)


def frame(spark, groups):
    rows = [(g, i, v) for g, values in enumerate(groups) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key int, pos int, value long").repartition(3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(series_values, min_size=1, max_size=4))
def test_repair_is_monotone_idempotent_and_differences_undo(spark, groups):
    df = frame(spark, groups)
    filled = forward_fill(df, ["key"], "pos", "value", "filled")
    raised = enforce_monotonic(filled, ["key"], "pos", "filled", "raised")
    twice = enforce_monotonic(raised, ["key"], "pos", "raised", "again")
    daily = cumulative_to_daily(twice, ["key"], "pos", {"daily": "raised"})
    running = daily.withColumn(
        "total", F.sum("daily").over(Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    )
    numbered = series_position(running, ["key"], "pos")
    for key, values in groups_by_key(numbered).items():
        raised_values = [r["raised"] for r in values]
        known = [v for v in raised_values if v is not None]
        assert known == sorted(known)
        assert [r["again"] for r in values] == raised_values
        assert [r["total"] for r in values if r["raised"] is not None] == known or raised_values[0] is None
        assert [r["position"] for r in values] == list(range(1, len(values) + 1))


def groups_by_key(df):
    out = {}
    for r in df.orderBy("key", "pos").collect():
        out.setdefault(r.key, []).append(r.asDict())
    return out
