import os

import pytest
from pyspark.sql import functions as F

from cumulus.operators import geo
from cumulus.plans import geography
from tests.oracle import assert_same_rows, duckdb_frame

SQL_DIR = os.path.dirname(geography.__file__)


def oracle(source, name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return duckdb_frame(source, f.read())


@pytest.mark.parametrize(
    "name", ["continent_of_code", "compact_gazetteer", "attach_country_name", "nearest_place", "geocode_locations"]
)
def test_matches_sql(spark, sf001, name):
    got = getattr(geography, name)(spark, sf001)
    assert_same_rows(got, oracle(sf001, name))


def test_nearest_on_odd_tables(spark, odd):
    assert_same_rows(geography.nearest_place(spark, odd), oracle(odd, "nearest_place"))


def test_small_gazetteer_cases(spark):
    # Invented places and points covering overrides, the date line, ties and an unknown code.
    places = spark.createDataFrame(
        [
            (1, "Aville", 41.9, 12.5, "VA"), (2, "Bville", 48.9, 2.3, "FR"), (3, "Cville", 36.5, 127.5, "KR"),
            (4, "Dville", 18.0, -63.0, "SX"), (5, "Eville", -22.5, 17.0, "NA"), (6, "Fville", -17.0, -179.5, "FJ"),
            (7, "Gville", -17.0, 170.0, "VU"), (8, "Hville", 10.0, -80.0, "PA"), (9, "Iville", 10.0, -74.0, "CO"),
            (10, "Jville", -60.0, 60.0, "ZZ"),
        ],
        "place_id long, city string, lat double, lon double, country_code string",
    )
    continents = spark.createDataFrame(
        [("FR", "EU"), ("KR", "AS"), ("NA", "AF"), ("FJ", "OC"), ("VU", "OC"), ("PA", "NA"), ("CO", "SA")],
        "country_code string, continent_code string",
    )
    points = spark.createDataFrame(
        [(42.0, 12.0), (48.0, 2.0), (36.0, 128.0), (18.0, -63.0), (-22.0, 17.0), (-17.0, 179.5),
         (10.0, -77.0), (9.0, -74.0), (-60.0, 60.0), (0.0, 0.0)],
        "lat double, lon double",
    )
    got = {(r.lat, r.lon): r.continent for r in geo.geocode_points(points, places, continents).collect()}
    assert got == {
        (42.0, 12.0): "Europa", (48.0, 2.0): "Europa", (36.0, 128.0): "Asia", (18.0, -63.0): "Asia",
        (-22.0, 17.0): "Africa", (-17.0, 179.5): "Oceania", (10.0, -77.0): "America", (9.0, -74.0): "America",
        (-60.0, 60.0): None, (0.0, 0.0): "International waters",
    }
    tie = geo.nearest_place(points.where("lat = 10.0"), places).collect()[0]
    assert tie.place_id == 8


def test_search_equals_brute_force_on_a_lattice(spark):
    # Invented places on a coarse lattice so that many equal distances occur.
    places = spark.range(0, 400).select(
        F.col("id").alias("place_id"),
        ((F.col("id") * 37 % 61) - 30.0).alias("lat"),
        ((F.col("id") * 101 % 143) - 71.0).alias("lon"),
        F.lit("XX").alias("country_code"),
    )
    points = spark.range(0, 300).select(
        ((F.col("id") * 13 % 181) - 90.0).alias("lat"), ((F.col("id") * 29 % 361) - 180.0).alias("lon")
    )
    brute = (
        points.crossJoin(places.withColumnsRenamed({"lat": "plat", "lon": "plon"}))
        .withColumn("d2", (F.col("lat") - F.col("plat")) ** 2 + (F.col("lon") - F.col("plon")) ** 2)
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("d2", "place_id")).alias("b"))
        .select("lat", "lon", "b.place_id")
    )
    expected = {(r.lat, r.lon): r.place_id for r in brute.collect()}
    got = {(r.lat, r.lon): r.place_id for r in geo.nearest_place(points, places).collect()}
    assert got == expected


def test_empty_gazetteer_is_an_error(spark):
    places = spark.createDataFrame([], "place_id long, lat double, lon double, country_code string")
    points = spark.createDataFrame([(1.0, 1.0)], "lat double, lon double")
    with pytest.raises(ValueError):
        geo.nearest_place(points, places)


def test_crowded_area_equals_brute_force(spark):
    # Invented gazetteer: most places crowd into a half-degree box, a few are spread out.
    crowded = spark.range(0, 3000).select(
        F.col("id").alias("place_id"),
        (45.0 + (F.col("id") * 7 % 50) / 100.0).alias("lat"),
        (7.0 + (F.col("id") * 13 % 50) / 100.0).alias("lon"),
        F.lit("CR").alias("country_code"),
    )
    spread = spark.range(3000, 3040).select(
        F.col("id").alias("place_id"),
        ((F.col("id") * 37 % 170) - 85.0).alias("lat"),
        ((F.col("id") * 101 % 350) - 175.0).alias("lon"),
        F.lit("SP").alias("country_code"),
    )
    places = crowded.unionByName(spread)
    points = spark.range(0, 200).select(
        F.when(F.col("id") < 100, 45.0 + (F.col("id") % 10) / 20.0 + 0.013).otherwise((F.col("id") * 13 % 181) - 90.0).alias("lat"),
        F.when(F.col("id") < 100, 7.0 + (F.col("id") % 7) / 14.0 + 0.007).otherwise((F.col("id") * 29 % 361) - 180.0).alias("lon"),
    ).distinct()
    brute = (
        points.crossJoin(places.withColumnsRenamed({"lat": "plat", "lon": "plon"}))
        .withColumn("d2", (F.col("lat") - F.col("plat")) ** 2 + (F.col("lon") - F.col("plon")) ** 2)
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("d2", "place_id")).alias("b"))
        .select("lat", "lon", "b.place_id")
    )
    expected = {(r.lat, r.lon): r.place_id for r in brute.collect()}
    got = {(r.lat, r.lon): r.place_id for r in geo.nearest_place(points, places).collect()}
    assert got == expected


def test_remote_points_meet_few_places_of_a_dense_coast(spark):
    # Invented coast: 6,000 places within a hundredth of a degree of a slanting line.
    coast = [(i, 40.0 + i / 2000.0, -5.0 + i / 1500.0 + (i * 7919 % 100) / 10_000.0, "CO") for i in range(6000)]
    places = spark.createDataFrame(coast, "place_id long, lat double, lon double, country_code string")
    far = [(-60.0 + i % 20 * 4.0, -170.0 + i // 20 * 17.0) for i in range(400)] + [(41.5, -20.0), (43.0, -5.0), (90.0, 180.0)]
    points = spark.createDataFrame(far, "lat double, lon double")
    expected = {p: min(coast, key=lambda c: ((p[0] - c[1]) ** 2 + (p[1] - c[2]) ** 2, c[0]))[0] for p in far}
    assert {(r.lat, r.lon): r.place_id for r in geo.nearest_place(points, places).collect()} == expected
    sites = places.withColumnsRenamed({"lat": "s_lat", "lon": "s_lon"})
    cells = geo.near_cells(points, sites).groupBy("lat", "lon").count()
    # only a point that faces the coast squarely has many places at nearly the same distance
    mean, most = cells.agg(F.avg("count"), F.max("count")).first()
    assert mean < 8 and most < 150
