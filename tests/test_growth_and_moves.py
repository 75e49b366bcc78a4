"""Doubling times, cluster comparison and cluster moves: worked cases and laws."""

import datetime

import pytest
from pyspark.sql import functions as F

from cumulus.plans import clustering, trends
from cumulus.sources.panels import PANEL_SCHEMA

START = datetime.date(2020, 1, 1)


def series(spark, counts, factor=1):
    rows = [(s, "A", 1.0, 2.0, None, START + datetime.timedelta(d), n * factor) for s, days in counts.items() for d, n in enumerate(days)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def doubling(panel):
    rows = trends.series_doubling_time_of(panel).orderBy("state", "day").collect()
    out = {}
    for r in rows:
        out.setdefault(r.state, []).append((r.cumulative, r.doubling_days))
    return out


def test_doubling_time_by_hand(spark):
    out = doubling(series(spark, {"x": [0, 3, 0, 2, 1, 0, 6], "jump": [0, 0, 9, 0], "none": [0, 0]}))
    assert out == {
        "x": [(0, None), (3, None), (3, None), (5, None), (6, 2), (6, 3), (12, 1)],
        "jump": [(0, None), (0, None), (9, None), (9, None)],
        "none": [(0, None), (0, None)],
    }


def test_doubling_time_against_all_pairs(spark):
    counts = {f"s{k}": [(k * 7919 + d * d * 31) % (5 + k) if (d + k) % 3 else 0 for d in range(60)] for k in range(20)}
    out = doubling(series(spark, counts))
    for name, days in counts.items():
        totals = [sum(days[: d + 1]) for d in range(len(days))]
        for d, total in enumerate(totals):
            earlier = [e for e in range(d) if 0 < totals[e] and 2 * totals[e] <= total]
            assert out[name][d] == (total, d - max(earlier) if earlier else None)
    scaled = doubling(series(spark, counts, 7))
    assert {k: [d for _, d in v] for k, v in scaled.items()} == {k: [d for _, d in v] for k, v in out.items()}


def test_doubling_time_does_not_join(spark):
    plan = trends.series_doubling_time_of(series(spark, {"x": [1, 2]}))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") <= 1


@pytest.fixture(scope="module")
def clustered(spark):
    # Invented clusters of three months; cluster numbers say nothing about steepness.
    rows = [
        (0, "2020-01", 9.0, "a"), (1, "2020-01", 1.0, "b"), (1, "2020-01", 2.0, "c"),
        (0, "2020-02", 1.0, "a"), (2, "2020-02", 5.0, "b"), (2, "2020-02", 5.0, "d"),
        (3, "2020-04", 5.0, "b"),
    ]
    return spark.createDataFrame(rows, "cluster_id int, month_year string, trend double, state string").select(
        "*", F.lit("X").alias("country"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"))


def test_cluster_moves_by_hand(clustered):
    assert set(map(tuple, clustering.monthly_cluster_moves_of(clustered).collect())) == {
        ("2020-01", "2020-02", 1, 2, 1), ("2020-01", "2020-02", 2, 1, 1), ("2020-01", "2020-02", 2, None, 1),
        ("2020-01", "2020-02", None, 1, 1),
        ("2020-02", "2020-04", 2, None, 1), ("2020-02", "2020-04", 1, 1, 1), ("2020-02", "2020-04", 1, None, 1),
    }


def test_cluster_centres_by_hand(clustered):
    centres = {(r.month_year, r.cluster_id): (r.centre, r.members) for r in clustering.cluster_centres_of(clustered).collect()}
    assert centres == {("2020-01", 0): (9.0, 1), ("2020-01", 1): (1.5, 2), ("2020-02", 0): (1.0, 1), ("2020-02", 2): (5.0, 2), ("2020-04", 3): (5.0, 1)}


def test_comparison_laws(spark, tmp_path):
    top = [(m, k + 1, str(k), "X", 1.0, 2.0, float(t)) for m, ts in {
        "2020-01": [90, 80, 79, 78, 40, 40, 40, 5, 4, 3, 1], "2020-02": [7, 7, 7], "2020-03": [9, 2]}.items() for k, t in enumerate(ts)]
    ranking = str(tmp_path / "ranking")
    spark.createDataFrame(top, "month_year string, rank int, state string, country string, lat double, lon double, trend double").write.parquet(ranking)
    out = str(tmp_path / "out")
    rows = clustering.clustering_comparison(spark, "unused", output=out, ranking=ranking).collect()
    assert len(rows) == 9 and {r.variant for r in rows} == set(clustering.METHODS)
    for r in rows:
        values = sorted(t[-1] for t in top if t[0] == r.month_year)
        assert r.points == sum(r.members) == len(values) and 1 <= len(r.centres) == len(r.members) <= 4
        cost, first, last = 0.0, 0, None
        for centre, size in zip(r.centres, r.members):
            run = values[first : first + size]
            assert centre == pytest.approx(sum(run) / size) and run[0] != last
            cost, first, last = cost + sum((v - centre) ** 2 for v in run), first + size, run[-1]
        assert r.cost == pytest.approx(cost, abs=1e-9)
    centres = spark.read.parquet(f"{out}/centres").groupBy("variant", "month_year").agg(F.sum("members").alias("n"))
    assert {(r.variant, r.month_year): r.n for r in centres.collect()} == {
        (v, m): n for v in ("mllib", "ml") for m, n in (("2020-01", 11), ("2020-02", 3), ("2020-03", 2))}
