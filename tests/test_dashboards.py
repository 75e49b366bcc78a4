import pytest
from pyspark.sql import functions as F

from cumulus.operators import exports, geo
from cumulus.plans import clustering, dashboards, geography, global_panel, trends


@pytest.fixture(scope="module")
def top(spark, sf001):
    return clustering.monthly_top_of(global_panel.prepare_global_panel(spark, sf001))


def test_lloyd_pass_matches_one_brute_force_pass(spark, top):
    got = {(r.month_year, r.cluster_id): r for r in clustering.lloyd_pass_of(top).collect()}
    months = {}
    for r in top.collect():
        months.setdefault(r.month_year, []).append(r)
    assert len(got) == 4 * len(months)
    for month, rows in months.items():
        ranked = sorted(rows, key=lambda r: r.rank)
        init = [ranked[min(j, len(ranked) - 1)].trend for j in range(4)]
        labels = [min(range(4), key=lambda j: (abs(r.trend - init[j]), j)) for r in rows]
        for j in range(4):
            members = sorted(r.trend for r, lab in zip(rows, labels) if lab == j)
            new = sum(members) / len(members) if members else 0.0
            row = got[(month, j)]
            assert row.old_centroid == init[j] and row.members == len(members)
            assert row.new_centroid == pytest.approx(new, rel=1e-12, abs=1e-15)
            assert row.moved == (row.new_centroid != row.old_centroid)


def test_map_keys_use_state_or_nearest_country(spark, sf001, top):
    keyed = {(r.month_year, r.state, r.country, r.lat, r.lon): r for r in dashboards.cluster_map_keys(spark, sf001).collect()}
    nearest = {(r.lat, r.lon): r.country_code for r in geo.nearest_place(
        top.select("lat", "lon").distinct(), geography.compact_gazetteer(spark, sf001)).collect()}
    assert len(keyed) == top.count()
    for (month, state, country, lat, lon), r in keyed.items():
        if state.strip():
            assert r.key == r.name == state.strip()
        else:
            assert r.key == nearest[(lat, lon)] and r.name == country


def test_continent_table_rows_follow_the_statistics(spark, sf001):
    rows = dashboards.continent_table_export(spark, sf001).orderBy("row_index").collect()
    stats = trends.continent_weekly_stats(spark, sf001).collect()
    assert [r.row_index for r in rows] == list(range(1, len(stats) + 1))
    keys = [(r.continent is not None, r.continent or "", r.week_year) for r in rows]
    assert keys == sorted(keys)
    by_key = {(s.continent, s.week_year): s for s in stats}
    for r in rows:
        s = by_key[(r.continent, r.week_year)]
        assert r.datestart_week == str(s.datestart_week) and r.mean_confirmed_cases == s.mean_confirmed_cases
    descriptors, _ = dashboards.continent_table(spark, sf001)
    assert [d["type"] for d in descriptors] == ["string"] * 3 + ["number"] * 4


def test_cluster_map_series_is_one_month(spark, sf001):
    got = dashboards.cluster_map_series(spark, sf001, "2020-04").collect()
    assert got and {r.month_year for r in got} == {"2020-04"}
    assert {r.time_ms for r in got} == {1585699200000}
    assert dashboards.cluster_map_series(spark, sf001, "1999-01").count() == 0
