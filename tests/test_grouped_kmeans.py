"""k-means of all groups at once: laws of the result, and how it compares with separate fits."""

import numpy as np
import pytest

from cumulus.operators.grouped_kmeans import fit_all_groups


@pytest.fixture(scope="module")
def values():
    draw = np.random.default_rng(4)
    clear = np.concatenate([draw.normal(centre, 0.5, 60) for centre in (-50, 0, 30, 200)])
    return {
        "clear": clear.round(3), "heavy tail": (draw.pareto(1.2, 400) * 10).round(3), "same": np.full(50, 2.5),
        "three": np.repeat([1.0, 5.0, 9.0], [40, 1, 3]), "one": np.array([-7.0]), "grid": np.arange(100) / 10.0,
    }


def fitted(spark, values, parts):
    rows = [(g, float(v), i) for g, vs in values.items() for i, v in enumerate(vs)]
    found, centres = fit_all_groups(spark.createDataFrame(rows, "month string, trend double, n int").repartition(parts), "month", "trend")
    out = {g: [] for g in values}
    for r in found.collect():
        out[r.month].append((r.trend, r.cluster_id, r.centre))
    return {g: sorted(rows) for g, rows in out.items()}, {(r.month, r.cluster_id): (r.centre, r.members) for r in centres.collect()}


def test_laws(spark, values):
    found, centres = fitted(spark, values, 5)
    for group, rows in found.items():
        assert [v for v, _, _ in rows] == sorted(values[group].tolist())
        own = {k: c for (g, k), (c, _) in centres.items() if g == group}
        assert sorted(own) == list(range(min(4, len(set(values[group]))))) and sorted(own.values()) == [own[k] for k in sorted(own)]
        for value, cluster, centre in rows:
            assert own[cluster] == centre and abs(value - centre) == min(abs(value - c) for c in own.values())
        for cluster, centre in own.items():
            members = [v for v, k, _ in rows if k == cluster]
            assert len(members) == centres[group, cluster][1]
            if group != "heavy tail":  # converged within the passes
                assert centre == pytest.approx(np.mean(members), abs=1e-3)
    assert [c for (g, _), (c, _) in sorted(centres.items()) if g == "clear"] == pytest.approx([-50, 0, 30, 200], abs=0.5)


def test_same_result_for_any_partitioning(spark, values):
    assert fitted(spark, values, 1) == fitted(spark, values, 7)


def test_no_rows(spark):
    found, centres = fit_all_groups(spark.createDataFrame([], "month string, trend double"), "month", "trend")
    assert found.collect() == centres.collect() == []
