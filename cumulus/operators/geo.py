"""Geography: gazetteer compaction, exact nearest-place search, country names and continents.

The nearest place is found by planar Euclidean distance in degrees (no great circle, no wrap at
the date line, no distance limit), ties to the lowest place id.  There is no spatial index in
Spark, so the search goes down a pyramid of square cells: each cell knows the box around its
places and the position of one of them.  A point can't have its nearest place in a cell whose box is
farther away than a known place, so at every level only the few cells that may still hold it go on to
the next, eight times finer one.  Far cells are never joined, however far away or dense the places
are, and the search is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.validation import decimal_in_range, strip_blank
from ..session import cut_lineage

# Continent labels of the application, keyed by two-letter continent code.
# North and South America are one label; 'Antartide' and 'Europa' are the labels as shown.
CONTINENT_LABELS = {
    "AF": "Africa",
    "AN": "Antartide",
    "AS": "Asia",
    "EU": "Europa",
    "NA": "America",
    "OC": "Oceania",
    "SA": "America",
}

# Fixed overrides by country code, applied whatever the continent table says.
CONTINENT_OVERRIDES = {"VA": "Europa", "TL": "Asia", "SX": "Asia"}

# The continent given to a location at exactly (0, 0), without any lookup.
INTERNATIONAL_WATERS = "International waters"


def _label_map(mapping: dict[str, str]):
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def continent_table(country_continents: DataFrame, labels: dict[str, str] | None = None,
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """``country_code, continent`` for every code of the continent table and every override."""
    labels = CONTINENT_LABELS if labels is None else labels
    overrides = CONTINENT_OVERRIDES if overrides is None else overrides
    spark = country_continents.sparkSession
    forced = spark.createDataFrame(list(overrides.items()), "country_code string, forced string")
    mapped = country_continents.select(
        "country_code", _label_map(labels)[F.col("continent_code")].alias("mapped")
    )
    joined = mapped.join(forced, "country_code", "full")
    return joined.select("country_code", F.coalesce("forced", "mapped").alias("continent"))


def continent_of_code(country_codes: DataFrame, country_continents: DataFrame) -> DataFrame:
    """Every code of the code table with its name and continent label (NULL when unknown).

    Both tables are fixed-size code lists, so the join broadcasts them.
    """
    continents = continent_table(country_continents)
    return country_codes.join(
        F.broadcast(continents), country_codes["code"] == continents["country_code"], "left"
    ).select("code", "name", "continent")


def compact_places(places: DataFrame) -> DataFrame:
    """Places usable for geocoding: coordinates and country code present, one row per place id."""
    usable = places.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("country_code").isNotNull()
    )
    return usable.select(
        "place_id", F.col("name").alias("city"), "lat", "lon", "country_code"
    ).dropDuplicates(["place_id"])


def attach_country_name(places: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each place with its country's name as stored; '' when the code is not in the code table."""
    codes = country_codes.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    joined = places.join(F.broadcast(codes), "country_code", "left")
    return joined.select("place_id", "country_code", F.coalesce("country_name", F.lit("")).alias("country_name"))


def valid_points(reports: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Distinct coordinate pairs of a feed whose texts are decimal numbers in range, as doubles.

    The texts are deduplicated first (a map-side-combined aggregate), so each distinct pair is
    parsed once rather than once per delivery."""
    pts = reports.select(lat, lon).distinct().select(
        decimal_in_range(F.col(lat), -90.0, 90.0).alias("lat"),
        decimal_in_range(F.col(lon), -180.0, 180.0).alias("lon"),
    )
    return pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()


# Cell sides in degrees are powers of two, so that bucketing is exact in floating point.  The globe has
# at most 276 cells of the coarsest kind.
TOP_SIDE = 16.0
FINER_SIDES = (2.0, 2.0**-2, 2.0**-5)


def _cell(lat: str, lon: str, side: float) -> Column:
    return F.struct(F.floor(F.col(lat) / side).alias("y"), F.floor(F.col(lon) / side).alias("x"))


def _cells(sites: DataFrame, side: float) -> DataFrame:
    """The cells of one level that hold places: their key, box and one known place."""
    return sites.groupBy(_cell("s_lat", "s_lon", side).alias("cell")).agg(
        F.min("s_lat").alias("south"), F.max("s_lat").alias("north"), F.min("s_lon").alias("west"), F.max("s_lon").alias("east"),
        F.min(F.struct(F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"))).alias("known"),
    )


def _square(lat: Column, lon: Column) -> Column:
    return lat * lat + lon * lon


def _least(box) -> Column:
    """Squared distance from the row's point to the nearest edge of a box; 0 inside."""
    lat, lon, none = F.col("lat"), F.col("lon"), F.lit(0.0)
    return _square(F.greatest(box["south"] - lat, lat - box["north"], none), F.greatest(box["west"] - lon, lon - box["east"], none))


def _most(box) -> Column:
    """Squared distance from the row's point to the known place of a box."""
    return _square(F.col("lat") - box["known"]["lat"], F.col("lon") - box["known"]["lon"])


def near_cells(points: DataFrame, sites: DataFrame) -> DataFrame:
    """``lat, lon, cell``: per point the cells of the finest level that may hold its nearest place."""
    top = _cells(sites, TOP_SIDE)
    top = top.select(F.collect_list(F.struct(*top.columns))).scalar()
    within = F.array_min(F.transform("top", _most))
    pairs = points.withColumn("top", top).withColumn("bound", within)
    pairs = pairs.select("lat", "lon", F.explode(F.filter("top", lambda c: _least(c) <= F.col("bound"))["cell"]).alias("cell"))
    per_point = Window.partitionBy("lat", "lon")
    above = TOP_SIDE
    for side in FINER_SIDES:
        finer = _cells(sites, side)
        # a cell's places share the coarser cell, as sides are multiples of each other
        parent = F.struct(*[F.floor(F.col(f"cell.{axis}") * side / above).alias(axis) for axis in ("y", "x")])
        finer = finer.select(parent.alias("parent"), F.struct(*finer.columns).alias("box"))
        pairs = pairs.withColumnRenamed("cell", "parent").join(finer, "parent")
        pairs = pairs.withColumn("bound", F.min(_most(F.col("box"))).over(per_point)).where(_least(F.col("box")) <= F.col("bound"))
        pairs = pairs.select("lat", "lon", F.col("box.cell").alias("cell"))
        above = side
    return pairs


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each (lat, lon) point the nearest place: ``lat, lon, place_id, country_code, distance``.

    ``places`` needs ``place_id, lat, lon, country_code`` and at least one row.  Places sharing a
    coordinate are first reduced to the lowest id, which also tames very dense spots.
    """
    sites = (
        places.groupBy(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
        .agg(F.min(F.struct("place_id", "country_code")).alias("s"))
        .select("s_lat", "s_lon", "s.place_id", "s.country_code")
    )
    sites = cut_lineage(sites, "sites")
    if sites.isEmpty():
        raise ValueError("nearest_place needs a non-empty gazetteer")
    distinct_points = points.select("lat", "lon").distinct()
    candidates = near_cells(distinct_points, sites).join(sites.withColumn("cell", _cell("s_lat", "s_lon", FINER_SIDES[-1])), "cell")
    d2 = _square(F.col("lat") - F.col("s_lat"), F.col("lon") - F.col("s_lon"))
    best = candidates.groupBy("lat", "lon").agg(F.min(F.struct(d2.alias("d2"), "place_id", "country_code")).alias("b"))
    found = best.select("lat", "lon", "b.place_id", "b.country_code", F.sqrt("b.d2").alias("distance"))
    return cut_lineage(found, "nearest")


def geocode_points(points: DataFrame, places: DataFrame, country_continents: DataFrame) -> DataFrame:
    """Continent of each (lat, lon) point through its nearest place; exactly (0, 0) is at sea."""
    at_sea = (F.col("lat") == 0.0) & (F.col("lon") == 0.0)
    land = points.where(~at_sea)
    nearest = nearest_place(land, places).select("lat", "lon", "country_code")
    continents = continent_table(country_continents)
    labelled = nearest.join(F.broadcast(continents), "country_code", "left").select("lat", "lon", "continent")
    sea = points.where(at_sea).select("lat", "lon", F.lit(INTERNATIONAL_WATERS).alias("continent"))
    return labelled.unionByName(sea)


def map_key(df: DataFrame, nearest: DataFrame, state: str = "state", country: str = "country") -> DataFrame:
    """Add the map ``key`` and ``name``: the trimmed state when there is one, otherwise the country
    code of the nearest place and the country name.  ``nearest`` maps (lat, lon) to country_code."""
    trimmed = strip_blank(F.col(state))
    codes = nearest.select("lat", "lon", F.col("country_code").alias("_code"))
    joined = df.join(codes, ["lat", "lon"], "left")
    has_state = F.coalesce(trimmed, F.lit("")) != F.lit("")
    return joined.withColumn("key", F.when(has_state, trimmed).otherwise(F.col("_code"))).withColumn(
        "name", F.when(has_state, trimmed).otherwise(F.col(country))
    ).drop("_code")
