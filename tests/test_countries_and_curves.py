"""Incidence by country, contradicted names, forecasts and curve clusters: SQL, worked cases and laws."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cumulus.plans import countries, forecast, global_panel
from cumulus.sources.panels import PANEL_SCHEMA
from cumulus.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_frame

START = datetime.date(2020, 1, 6)


def sql(name):
    with open(os.path.join(os.path.dirname(countries.__file__), name)) as f:
        return f.read()


@pytest.fixture(scope="module")
def panels(spark, sf0001, odd):
    return {s: global_panel.prepare_global_panel(spark, s).cache() for s in (sf0001, odd)}


def test_countries_match_sql(spark, panels):
    for source, panel in panels.items():
        places, codes, continents = (read_table(spark, source, t) for t in ("places", "country_codes", "country_continents"))
        jobs = {
            "country_weekly_incidence": countries.country_weekly_incidence_of(panel, places, codes),
            "geocode_disagreements": countries.geocode_disagreements_of(panel, countries.geo.compact_places(places), codes, continents),
        }
        for name, got in jobs.items():
            assert_same_rows(got, duckdb_frame(source, sql("global_panel_cte.sql") + "\n" + sql(f"{name}.body.sql")))


def test_disagreements_by_hand(spark):
    day = START
    rows = [(s, c, lat, 0.0, k, day + datetime.timedelta(d), 5) for d in range(3) for s, c, lat, k in [
        ("a", "Land  North", 1.0, "Africa"), ("b", "Land  North", 9.0, "Europa"), ("c", "Nowhere", 9.0, "Europa"),
        ("d", "Twin", 9.0, "Europa"), ("ship", "Land  North", 0.0, "International waters")]]
    places = spark.createDataFrame([(1, 1.0, 0.0, "NA"), (2, 9.0, 0.0, "EE")], "place_id bigint, lat double, lon double, country_code string")
    codes = spark.createDataFrame([("NA", "Land, North"), ("EE", "Twin"), ("AA", "Twin")], "code string, name string")
    continents = spark.createDataFrame([("NA", "AF"), ("EE", "EU")], "country_code string, continent_code string")
    got = countries.geocode_disagreements_of(spark.createDataFrame(rows, PANEL_SCHEMA), places, codes, continents).collect()
    assert [tuple(r) for r in got] == [("b", "Land  North", 9.0, 0.0, "NA", "EE", "Africa", "Europa", True, 15)]


def test_forecast_beats_repeating_the_last_week(panels, sf0001):
    panel = panels[sf0001]
    out = forecast.case_forecast_of(panel).cache()
    last = panel.agg(F.max("day")).first()[0]
    span = out.groupBy("part").agg(F.min("day"), F.max("day"), F.count("*")).collect()
    n, step = panel.select(*global_panel.SERIES).distinct().count(), datetime.timedelta(1)
    assert {tuple(r) for r in span} == {("test", last - 13 * step, last, 14 * n), ("future", last + step, last + 14 * step, 14 * n)}
    assert out.where("forecast is null or isnan(forecast) or forecast < 0 or (part = 'test') = (actual is null)").isEmpty()
    key = [F.col(c) for c in global_panel.SERIES]
    before = panel.where((F.col("day") > last - 21 * step) & (F.col("day") <= last - 14 * step)).groupBy(*key).agg(F.avg("new_cases").alias("mean"))
    error = out.where("part = 'test'").join(before, list(global_panel.SERIES)).agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("mean") - F.col("actual")))).first()
    assert error[0] <= 0.8 * error[1]
    # other counts on the test days leave their forecasts as they are
    changed = panel.withColumn("new_cases", F.when(F.col("day") > last - 14 * step, 7 * F.col("new_cases") + 3).otherwise(F.col("new_cases")))
    pick = lambda df: sorted(map(tuple, df.where("part = 'test'").select(*global_panel.SERIES, "day", "forecast").collect()))
    assert pick(forecast.case_forecast_of(changed)) == pick(out)


def check_clusters(rows, clusters):
    assert {r.cluster_id for r in rows} == set(range(clusters))
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    centres = {r.cluster_id: r.centre for r in rows}
    for r in rows:
        assert r.centre == centres[r.cluster_id]
        assert square(r.curve, r.centre) ** 0.5 <= min(square(r.curve, c) for c in centres.values()) ** 0.5 + 1e-9
    for number, centre in centres.items():
        curve = [r.curve for r in rows if r.cluster_id == number]
        mean = [sum(x) / len(curve) for x in zip(*curve)]
        assert square(mean, centre) ** 0.5 <= 1e-4
    hit = [sum(i * x for i, x in enumerate(centres[n])) for n in range(clusters)]
    assert hit == sorted(hit)
