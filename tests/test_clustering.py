import random

import pytest
from pyspark.sql import functions as F
from cumulus.plans import clustering, global_panel, trends

TRENDS = [1.0, 2.0, 11.0, 12.0, 21.0, 22.0, 31.0, 32.0]


def brute_lloyd(points, init, max_iter=20):
    """Plain Python Lloyd: nearest by absolute difference (ties to lower index), empty -> 0.0."""
    cents = list(init)
    passes = 0
    labels = None
    for _ in range(max_iter):
        labels = [min(range(len(cents)), key=lambda j: (abs(x - cents[j]), j)) for x in points]
        new = []
        for j in range(len(cents)):
            members = sorted(x for x, l in zip(points, labels) if l == j)
            new.append(sum(members) / len(members) if members else 0.0)
        passes += 1
        moved = new != cents
        cents = new
        if not moved:
            break
    return labels, cents, passes


@pytest.fixture(scope="module")
def top(spark, sf001):
    panel = global_panel.prepare_global_panel(spark, sf001)
    return trends.monthly_top_trends_of(panel).cache()


def test_draws_are_rows_of_their_month_and_reproducible(spark, top):
    draws = clustering.initial_centroid_draws_of(top)
    months = top.select("month_year").distinct().count()
    assert draws.count() == 4 * months
    assert draws.join(top, ["month_year", "state", "country", "lat", "lon", "trend"], "left_anti").count() == 0
    again = clustering.initial_centroid_draws_of(top.repartition(3).orderBy(F.rand(3)))
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, again.collect()))


def test_fixed_init_matches_brute_force(spark, top):
    got = clustering.monthly_clusters_fixed_init_of(top).collect()
    by_month = {}
    for r in top.collect():
        by_month.setdefault(r.month_year, []).append(r)
    for month, rows in by_month.items():
        ranked = sorted(rows, key=lambda r: r.rank)
        pts = sorted(r.trend for r in rows)
        init = [ranked[min(j, len(ranked) - 1)].trend for j in range(4)]
        labels, _, passes = brute_lloyd(pts, init)
        expected = sorted(zip(pts, labels))
        mine = sorted((r.trend, r.cluster_id) for r in got if r.month_year == month)
        assert mine == expected
        assert {r.passes for r in got if r.month_year == month} == {passes}


@pytest.mark.parametrize("method", ["naive", "mllib", "ml"])
def test_methods_keep_rows_and_nearest_centre(spark, top, method):
    clustered = clustering.clusters_of(top, method)
    assert clustered.count() == top.count()
    centres = clustered.groupBy("month_year", "cluster_id").agg(F.avg("trend").alias("c")).collect()
    by_month = {}
    for r in centres:
        by_month.setdefault(r.month_year, {})[r.cluster_id] = r.c
    for month, cs in by_month.items():
        assert sorted(cs) == list(range(len(cs)))
        assert [cs[i] for i in sorted(cs)] == sorted(cs.values())
    for r in clustered.collect():
        cs = by_month[r.month_year]
        best = min(abs(r.trend - c) for c in cs.values())
        assert abs(r.trend - cs[r.cluster_id]) <= best + 1e-9


def test_unknown_method_fails(spark, sf001):
    with pytest.raises(ValueError):
        clustering.monthly_trend_clusters(spark, sf001, "kmedoids")


def test_fitted_clusters_do_not_depend_on_partitioning(spark, sf0001):
    top = clustering.monthly_top(spark, sf0001).cache()
    for method in ("mllib", "ml"):
        first, again = clustering.clusters_of(top, method), clustering.clusters_of(top.repartition(7), method)
        assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
