import datetime
import os

import pytest
from pyspark.sql import functions as F

from cumulus.operators.cleaning import last_per_key, latest_per_key
from cumulus.plans import global_panel
from tests.oracle import assert_same_rows, duckdb_frame

SQL_DIR = os.path.dirname(global_panel.__file__)


def sql(name):
    with open(os.path.join(SQL_DIR, name)) as f:
        return f.read()


def panel_oracle(source, body):
    return duckdb_frame(source, sql("global_panel_cte.sql") + "\n" + body)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_panel_matches_dense_grid_sql(spark, which, request):
    source = request.getfixturevalue(which)
    got = global_panel.prepare_global_panel(spark, source)
    assert_same_rows(got, panel_oracle(source, sql("prepare_global_panel.body.sql")))


def test_repaired_cells_match_sql(spark, odd):
    got = global_panel.repaired_cells(spark, odd)
    assert_same_rows(got, panel_oracle(odd, sql("repaired_cells.body.sql")))


def test_rejects_and_kept_rows_partition_the_feed(spark, odd):
    raw = global_panel.case_reports(spark, odd)
    rejects = global_panel.global_feed_rejects(spark, odd)
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"header", "bad_day", "bad_country", "bad_coordinates", "bad_first_value"}
    panel_series = global_panel.prepare_global_panel(spark, odd).select("state", "country", "lat", "lon").distinct()
    checked = global_panel.valid_rows(raw)
    kept = checked.join(
        panel_series.withColumnsRenamed({"state": "c_state", "country": "c_country", "lat": "c_lat", "lon": "c_lon"}),
        ["c_state", "c_country", "c_lat", "c_lon"],
        "left_semi",
    )
    assert kept.count() + rejects.count() == raw.count()


def test_series_without_a_first_value_are_rejected_however_they_are_written(spark):
    # Invented deliveries: one series written in two ways has no whole number on the first day, another one has.
    rows = [("", "Eta", "10.0", "1/1/20", ""), (None, "Eta", "10", "1/2/20", "2"), ("", "Eta", "10", "x", "2"), ("", "Iota", "10.0", "1/1/20", "1")]
    raw = spark.createDataFrame([(s, c, lat, "7.0", d, v, None) for s, c, lat, d, v in rows],
                                "state string, country string, lat string, lon string, day string, confirmed string, received_at timestamp")
    rejects = global_panel.feed_rejects_of(raw, *global_panel.series_and_days(raw))
    assert sorted((r.lat, r.day, r.reason) for r in rejects.collect()) == [
        ("10", "1/2/20", "bad_first_value"), ("10", "x", "bad_day"), ("10.0", "1/1/20", "bad_first_value")]
    assert "lat_key" not in rejects._jdf.queryExecution().optimizedPlan().toString()


def test_small_panel_by_hand(spark):
    # Invented deliveries: a bad cell, a dip, a late revision, a missing day and a blanked state.
    rows = [
        ("", "Alpha", "42.0", "12.0", "1/30/20", "1", "2020-01-31 00:00:00"),
        ("", "Alpha", "42.0", "12.0", "1/31/20", "3", "2020-02-01 00:00:00"),
        ("", "Alpha", "42.0", "12.0", "2/1/20", "6", "2020-02-02 00:00:00"),
        ("", "Alpha", "42.0", "12.0", "2/3/20", "15", "2020-02-04 00:00:00"),
        ("North", "Beta", "48.0", "2.0", "1/30/20", "5", "2020-01-31 00:00:00"),
        ("North", "Beta", "48.0", "2.0", "1/31/20", "9", "2020-02-01 00:00:00"),
        ("North", "Beta", "48.0", "2.0", "2/1/20", "7", "2020-02-02 00:00:00"),
        ("North", "Beta", "48.0", "2.0", "2/2/20", "x", "2020-02-03 00:00:00"),
        ("North", "Beta", "48.0", "2.0", "2/3/20", "12", "2020-02-04 00:00:00"),
        ("North", "Beta", "48.0", "2.0", "2/3/20", "20", "2020-02-05 00:00:00"),
        ("Zone 9", "Delta*", "0.0", "0.0", "1/30/20", "0", "2020-01-31 00:00:00"),
        ("", "Ep5ilon", "10.0", "10.0", "1/30/20", "1", "2020-01-31 00:00:00"),
        ("", "Eta", "10.0", "10.0", "1/30/20", "", "2020-01-31 00:00:00"),
        ("", "Eta", "10.0", "10.0", "1/31/20", "2", "2020-02-01 00:00:00"),
    ]
    raw = spark.createDataFrame(rows, "state string, country string, lat string, lon string, day string, confirmed string, received_at string")
    raw = raw.withColumn("received_at", F.to_timestamp("received_at"))
    places = spark.createDataFrame([(1, "A", 41.9, 12.5, "VA"), (2, "B", 48.9, 2.3, "FR")],
                                   "place_id long, city string, lat double, lon double, country_code string")
    continents = spark.createDataFrame([("FR", "EU")], "country_code string, continent_code string")
    panel = global_panel.prepare_panel(raw, places, continents)
    got = {}
    for r in panel.collect():
        got.setdefault((r.state, r.country, r.continent), []).append((str(r.day), r.new_cases))
    series = {k: [v for _, v in sorted(days)] for k, days in got.items()}
    assert series == {
        ("", "Alpha", "Europa"): [1, 2, 3, 0, 9],
        ("North", "Beta", "Europa"): [5, 4, 0, 0, 11],
        ("", "Delta*", "International waters"): [0, 0, 0, 0, 0],
    }


def test_cells_written_differently_stay_apart_until_they_are_merged(spark):
    # Invented deliveries of one series and day.  Of each way to write the cell the latest counts, then the largest.
    cells = [(None, "5.10", "1/2/20"), ("", "5.10", "1/2/20"), ("N0", "5.10", "1/2/20"), (None, "5.1", "1/2/20"), (None, "5.1", "01/2/20")]
    schema = "state string, country string, lat string, lon string, day string, confirmed string, received_at timestamp_ntz"
    for best in range(len(cells)):
        rows = [(state, "Alpha", lat, "7.0", day, value, datetime.datetime(2020, 1, at))
                for i, (state, lat, day) in enumerate(cells)
                for value, at in (("900", 3), ("50" if i == best else str(i), 4))]
        raw = spark.createDataFrame(rows, schema).withColumn("received_at", F.col("received_at").cast("timestamp"))
        got = global_panel._series_cells(raw, global_panel.day_dictionary(raw)).collect()
        assert [(r.state, r.lat_key, r.value) for r in got] == [("", "5.1", 50)]


def test_usual_deliveries_move_without_their_text_as_written(spark):
    # An invented delivery.
    raw = spark.createDataFrame([(None, "Alpha", "5.1", "7.0", "1/2/20", "3", None)],
                                "state string, country string, lat string, lon string, day string, confirmed string, received_at timestamp")
    plan = global_panel._series_cells(raw, global_panel.day_dictionary(raw))._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert moved.strip(" +-:").startswith("Project") and moved.count(" AS written#") == 1 and " day#" not in moved.rsplit("AS written#", 1)[1]


def test_deliveries_are_not_grouped_after_they_moved(spark):
    # An invented delivery.
    raw = spark.createDataFrame([(None, "Alpha", "5.1", "7.0", "1/2/20", "3", None)],
                                "state string, country string, lat string, lon string, day string, confirmed string, received_at timestamp")
    plan = global_panel._series_cells(raw, global_panel.day_dictionary(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("RepartitionByExpression")]


def test_last_per_key_equals_latest_per_key(spark):
    rows = [(g, k, w, t, v) for g in (None, 1, 2) for k in (None, 5, 6) for w in (None, "a") for t in (None, 3, 4) for v in (None, "10", "9")]
    df = spark.createDataFrame(rows + rows[::2], "g int, k int, w string, t int, v string").where("g is null or k = 5 or t = 3")
    got = last_per_key(df, "g", ["k", "w"], ["t", "v"])
    assert_same_rows(got, latest_per_key(df, ["g", "k", "w"], ["t", "v"]).toPandas())


def test_dictionaries_clean_like_the_column_rules(spark, odd):
    raw = global_panel.case_reports(spark, odd)
    looked_up = global_panel._cleaned(raw)
    per_row = raw.withColumns(global_panel._location_columns()).withColumn("c_day", global_panel.day_from_label(F.col("day")))
    per_row = per_row.select(*looked_up.columns)
    assert looked_up.exceptAll(per_row).count() == 0 and per_row.exceptAll(looked_up).count() == 0


def test_panel_ignores_row_order_and_partitioning(spark, odd):
    raw = global_panel.case_reports(spark, odd)
    places = global_panel.compact_gazetteer(spark, odd)
    continents = global_panel.read_table(spark, odd, "country_continents")
    shuffled = raw.repartition(5).orderBy(F.rand(11))
    a = global_panel.prepare_panel(raw, places, continents)
    b = global_panel.prepare_panel(shuffled, places.repartition(3), continents)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
