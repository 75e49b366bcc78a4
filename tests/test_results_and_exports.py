import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus.operators import exports
from cumulus.operators.reshape import pivot_daily, unpivot_daily
from cumulus.plans import clustering, dashboards, geography, results, trends
from cumulus.sources import results as sinks


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("v")).repartition(7)
    numbered = exports.with_row_index(df, ["k"]).orderBy("row_index").collect()
    assert [r.row_index for r in numbered] == list(range(1, 1001))
    assert [r.k for r in numbered] == sorted(r.k for r in numbered)


def test_table_export_descriptors_and_cells(spark):
    df = spark.createDataFrame(
        [("b", datetime.date(2020, 3, 2), 1.5), ("a", datetime.date(2020, 3, 9), 2.0)],
        "name string, start date, mean double",
    )
    descriptors, rows = exports.table_export(df, ["name", "start", "mean"], ["name"])
    assert descriptors == [
        {"text": "name", "type": "string"}, {"text": "start", "type": "string"}, {"text": "mean", "type": "number"}
    ]
    got = [tuple(r) for r in rows.orderBy("row_index").collect()]
    assert got == [(1, "a", "2020-03-09", 2.0), (2, "b", "2020-03-02", 1.5)]
    cells = exports.table_payload_rows(rows, ["name", "start", "mean"]).orderBy("row_index").collect()
    assert cells[0].cells == '["a","2020-03-09",2.0]'


def test_metric_series_points_in_time_order(spark):
    df = spark.createDataFrame(
        [("A", datetime.date(2020, 3, 9), 2.0, 20.0), ("A", datetime.date(2020, 2, 28), 7.0, 80.0)],
        "area string, datestart_week date, mean_healed double, mean_swabs double",
    )
    got = {r.target: r.datapoints for r in exports.metric_series(df, ["area"], "datestart_week", ["mean_healed", "mean_swabs"]).collect()}
    assert [(p.value, p.time_ms) for p in got["mean_healed"]] == [(7.0, 1582848000000), (2.0, 1583712000000)]


def test_upsert_replaces_keys_and_is_idempotent(spark):
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    existing = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    sinks.write_snapshot(existing, table)
    batch = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v long")
    once = sorted(map(tuple, sinks.load_keyed(spark, table, batch, ["k"]).collect()))
    twice = sorted(map(tuple, sinks.load_keyed(spark, table, batch, ["k"]).collect()))
    assert once == twice == [("a", 1), ("b", 20), ("c", 3)]


def test_reload_round_trip_keeps_awkward_names(spark):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    # Made-up continent names with a comma, quotes and an empty value.
    df = spark.createDataFrame(
        [("Name, Upper", "2020-W05", datetime.date(2020, 1, 30), 1.0, 0.5, 0.0, 2.0),
         ('Say "hi"', "2020-W06", datetime.date(2020, 2, 3), 2.0, 0.0, 2.0, 2.0),
         (None, "2020-W06", datetime.date(2020, 2, 3), 0.0, 0.0, 0.0, 0.0)],
        results.STATS_SCHEMA,
    )
    results.export_result(df, folder, "statistics", trends.STATS_COLUMNS, ["continent", "week_year"])
    back = results.load_result(spark, folder, "statistics", results.STATS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_reload_fails_on_malformed_line(spark):
    folder = tempfile.mkdtemp(prefix="bad-export-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("continent,week_year,datestart_week,mean,dev,min,max\nEuropa,2020-W05,not-a-date,1,2,3,4\n")
    with pytest.raises(Exception):
        results.load_result(spark, folder, "statistics", results.STATS_SCHEMA).collect()


def test_pivot_then_unpivot_is_identity(spark):
    long = spark.createDataFrame(
        [("x", "1/1/20", "1"), ("x", "1/2/20", None), ("y", "1/1/20", "5")], "loc string, day string, value string"
    )
    wide = pivot_daily(long, ["loc"], "day", "value", ["1/1/20", "1/2/20"])
    back = unpivot_daily(wide, ["loc"])
    assert back.count() == 2 * 2
    assert sorted(map(tuple, back.where("value is not null").collect())) == sorted(map(tuple, long.where("value is not null").collect()))


def test_month_partitions_rewrite_one_month(spark, sf001):
    target = tempfile.mkdtemp(prefix="months-", dir="/tmp") + "/t"
    got = clustering.write_month_partitions(spark, sf001, target)
    expected = clustering.monthly_clusters_fixed_init(spark, sf001).select(*clustering.OUT_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert any(name == "month_year=2020-04" for name in os.listdir(target))
    one = spark.read.parquet(target).where("month_year = '2020-04'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_year" in plan and "2020-04" in plan


def test_compact_gazetteer_is_reused(spark, sf001):
    path = tempfile.mkdtemp(prefix="gazetteer-", dir="/tmp") + "/compact"
    first = geography.compact_gazetteer(spark, sf001, path)
    again = geography.compact_gazetteer(spark, sf001, path)
    assert again.inputFiles() and all(f.startswith("file:" + path) or path in f for f in again.inputFiles())
    assert first.count() == again.count() == first.select("place_id").distinct().count()


def test_weekly_metric_series_range(spark, sf001):
    got = dashboards.weekly_metric_series(spark, sf001).collect()
    for r in got:
        assert all(1582156800000 <= p.time_ms <= 1590969600000 for p in r.datapoints)
        assert [p.time_ms for p in r.datapoints] == sorted(p.time_ms for p in r.datapoints)


def test_text_export_then_load_is_the_identity(spark, tmp_path):
    names = ["", None, " lead", "trail ", "a, b", 'say "x"', "two\nlines", r"back\slash"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "n int, name string")
    for header in (True, False):
        path = str(tmp_path / f"header-{header}")
        sinks.export_csv(rows, path, ["n", "name"], ["n"], header=header)
        assert [r.name for r in sinks.load_csv(spark, path, rows.schema, header=header).orderBy("n").collect()] == names


def test_sync_deletes_what_is_no_longer_produced(spark):
    table = tempfile.mkdtemp(prefix="sync-", dir="/tmp")
    rows = lambda *r: spark.createDataFrame(r, "place string, week int, v int")
    load = lambda r, **scope: set(map(tuple, sinks.sync_keyed(spark, table, r, ["place", "week"], **scope).collect()))
    stored = lambda: set(map(tuple, sinks.read_snapshot(spark, table).collect()))
    assert load(rows(("a", 1, 1), (None, 1, 2), ("b", 2, 3))) == {("a", 1, "insert"), (None, 1, "insert"), ("b", 2, "insert")}
    second = rows((None, 1, 9), ("b", 2, 3), ("c", None, 4))
    assert load(second) == {("a", 1, "delete"), (None, 1, "replace"), ("b", 2, "replace"), ("c", None, "insert")}
    assert stored() == set(map(tuple, second.collect()))
    assert {a for *_, a in load(second)} == {"replace"} and stored() == set(map(tuple, second.collect()))
    assert load(rows(("d", 2, 5)), scope=F.col("week") == 2) == {("b", 2, "delete"), ("d", 2, "insert")}
    assert stored() == {(None, 1, 9), ("c", None, 4), ("d", 2, 5)}
