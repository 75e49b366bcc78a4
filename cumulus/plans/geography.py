"""Gazetteer and geocoding jobs.

The raw gazetteer is reduced once to a compact table of usable places, which later runs reuse.
Locations of the global feed get a continent through the nearest place's country code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import geo
from ..sources.feeds import case_reports
from ..sources.results import path_exists
from ..sources.tables import read_table


def compact_gazetteer(spark: SparkSession, source: str, compact_path: str | None = None) -> DataFrame:
    """Usable places (id, city, lat, lon, country code).  With ``compact_path`` the compact copy is
    read when it exists, and otherwise written there first."""
    if compact_path is not None and path_exists(spark, f"{compact_path}/_SUCCESS"):
        return spark.read.parquet(compact_path)
    compact = geo.compact_places(read_table(spark, source, "places"))
    if compact_path is None:
        return compact
    compact.write.mode("errorifexists").parquet(compact_path)
    return spark.read.parquet(compact_path)


def continent_of_code(spark: SparkSession, source: str) -> DataFrame:
    """Every country code with its name and continent label."""
    return geo.continent_of_code(
        read_table(spark, source, "country_codes"), read_table(spark, source, "country_continents")
    )


def attach_country_name(spark: SparkSession, source: str) -> DataFrame:
    """Every usable place with its country's name ('' for an unknown code)."""
    return geo.attach_country_name(compact_gazetteer(spark, source), read_table(spark, source, "country_codes"))


def feed_points(spark: SparkSession, source: str) -> DataFrame:
    """Distinct valid coordinate pairs of the global feed."""
    return geo.valid_points(case_reports(spark, source))


def nearest_place(spark: SparkSession, source: str) -> DataFrame:
    """The nearest usable place of every valid coordinate pair of the global feed."""
    return geo.nearest_place(feed_points(spark, source), compact_gazetteer(spark, source))


def geocode_locations(spark: SparkSession, source: str) -> DataFrame:
    """The continent of every valid coordinate pair of the global feed."""
    return geo.geocode_points(
        feed_points(spark, source),
        compact_gazetteer(spark, source),
        read_table(spark, source, "country_continents"),
    )
