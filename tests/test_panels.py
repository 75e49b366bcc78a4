"""Stored panels: what was written comes back, and jobs give the same results from it."""

import datetime
import os
import tempfile

import pytest

from cumulus.plans import clustering, dashboards, global_panel, trends
from cumulus.sources import panels, text_feeds
from tests.oracle import assert_same_rows

DAYS = [datetime.date(2020, 2, 28), datetime.date(2020, 2, 29), datetime.date(2020, 3, 1)]


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="panel-", dir="/tmp"), "panel")


@pytest.fixture(scope="module")
def small(spark):
    # Invented names with everything that text formats trip over.
    places = [
        ("", "Alpha", 1.5, -2.0, "Asia"), (" North ", "Alpha", 1e-5, 2.0, None), ("two\nlines", "B, C", 0.0, 0.0, "Africa"),
        ('say "so"', "B\\C", -90.0, 180.0, ""), ("Province/State", "Country/Region", 3.25, 4.0, "America"),
    ]
    rows = [(*place, day, 10 * i + j) for i, place in enumerate(places) for j, day in enumerate(DAYS)]
    return spark.createDataFrame(rows, panels.PANEL_SCHEMA).repartition(3)


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_wide_text_round_trip(spark, small):
    path = folder()
    panels.write_wide_panel(small, path)
    loaded = panels.read_wide_panel(spark, path)
    assert loaded.dtypes == small.dtypes
    assert same(loaded, small)


def test_joined_files_with_repeated_headers(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="wide-", dir="/tmp"), "joined.csv")
    header = "Province/State,Country/Region,Lat,Long,Continent,2/29/20,3/1/20"
    with open(path, "w") as f:
        f.write(f"{header}\n,Alpha,1.0,2.0,Asia,5,7\n{header}\nX,Alpha,1.0,3.0,\\N,0,1\n")
    loaded = sorted((r.state, r.continent, str(r.day), r.new_cases) for r in panels.read_panel(spark, path).collect())
    assert loaded == [
        ("", "Asia", "2020-02-29", 5), ("", "Asia", "2020-03-01", 7), ("X", None, "2020-02-29", 0), ("X", None, "2020-03-01", 1),
    ]
    deliveries = text_feeds.read_wide_panel_csv(spark, path, id_columns=5).where("country = 'Alpha' and day = '3/1/20'")
    assert sorted((r.continent or "", r.confirmed) for r in deliveries.collect()) == [("Asia", "7"), ("\\N", "1")]


def test_only_touched_buckets_are_rewritten(spark, small):
    path = folder()
    panels.write_panel_table(small, path)
    assert same(panels.read_panel_table(spark, path), small)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    changed = small.where("state = ''").selectExpr("state", "country", "lat", "lon", "continent", "day", "new_cases + 1 as new_cases")
    panels.replace_series(changed, path)
    assert same(panels.read_panel_table(spark, path), small.where("state <> ''").unionByName(changed))
    assert len(before & files()) == len(before) - 1
    with pytest.raises(FileExistsError):
        panels.write_panel_table(small, path)


def test_jobs_start_from_stored_tables(spark, sf0001):
    prepared = global_panel.prepare_global_panel(spark, sf0001).cache()
    table, text, ranking, clusters = folder(), folder() + ".csv", folder(), folder()
    panels.write_panel_table(prepared, table)
    panels.write_wide_panel(prepared, text)
    trends.monthly_top_trends(spark, sf0001, panel=table).write.parquet(ranking)
    for path in (table, text):
        assert same(trends.top_trending_locations(spark, sf0001, panel=path), trends.top_trending_of(prepared))
        statistics = trends.continent_weekly_stats_of(prepared)[0].select(*trends.STATS_COLUMNS)
        assert_same_rows(trends.continent_weekly_stats(spark, sf0001, panel=path), statistics.toPandas())
        assert same(trends.monthly_trends(spark, sf0001, panel=path), trends.monthly_trends_of(prepared))
    clustered = clustering.monthly_trend_clusters(spark, sf0001, "naive", clusters, ranking=ranking)
    assert same(clustered.select("month_year", "cluster_id", "trend"),
                clustering.monthly_trend_clusters_naive(spark, sf0001, panel=table).select("month_year", "cluster_id", "trend"))
    stored = dashboards.cluster_map_series(spark, sf0001, clusters=clusters)
    assert same(stored, dashboards.cluster_map_series(spark, sf0001, panel=table))
    assert "PartitionFilters: [isnotnull(month_year" in stored._jdf.queryExecution().toString()


def test_series_trends_need_no_shuffle_from_buckets(spark, small):
    path = folder()
    panels.write_panel_table(small, path)
    plan = trends.series_trends_of(panels.read_panel_table(spark, path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "HashAggregate" in plan
