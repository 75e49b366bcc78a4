"""Countries by where their locations lie: incidence per inhabitant, and names that geocoding contradicts.

A location belongs to the country of its nearest place.  Series are first reduced to a few rows per
coordinate pair or series, so the search and the joins never see the daily rows.  Series at exactly
(0, 0) are at sea and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo, stats
from ..session import cut_lineage
from ..sources.tables import read_table
from .geography import compact_gazetteer
from .global_panel import SERIES, daily_panel

ON_LAND = "lat <> 0 or lon <> 0"


def country_weekly_incidence_of(panel: DataFrame, places: DataFrame, country_codes: DataFrame) -> DataFrame:
    """``country_weekly_incidence`` for a panel and the raw gazetteer."""
    weekly = cut_lineage(stats.weekly_totals(panel.where(ON_LAND), ["lat", "lon"]), "weekly-points")
    nearest = geo.nearest_place(weekly.select("lat", "lon"), geo.compact_places(places)).select("lat", "lon", "country_code")
    cases = weekly.join(nearest, ["lat", "lon"]).groupBy("country_code", "week_year").agg(
        F.min("datestart_week").alias("datestart_week"), F.sum("weekly_total").alias("new_cases")
    )
    each_once = places.groupBy("place_id", "country_code").agg(F.max("population").alias("population"))
    inhabitants = each_once.groupBy("country_code").agg(F.sum("population").alias("population"))
    names = country_codes.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    named = cases.join(inhabitants, "country_code").join(names, "country_code", "left")
    per_head = F.when(F.col("population") > 0, 100_000 * F.col("new_cases") / F.col("population"))
    return named.select(
        "country_code", F.coalesce("country_name", F.lit("")).alias("country_name"), "week_year", "datestart_week",
        "new_cases", "population", per_head.alias("per_100k"),
    )


def country_weekly_incidence(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Weekly new cases per 100,000 inhabitants of every country, so that large and small ones compare.
    The inhabitants are those of all the country's places; without any, the rate is NULL."""
    return country_weekly_incidence_of(
        daily_panel(spark, source, panel), read_table(spark, source, "places"), read_table(spark, source, "country_codes")
    )


def geocode_disagreements_of(panel: DataFrame, places: DataFrame, country_codes: DataFrame, country_continents: DataFrame) -> DataFrame:
    """``geocode_disagreements`` for a panel and the compact gazetteer."""
    series = panel.where(ON_LAND).groupBy(*SERIES, "continent").agg(F.sum("new_cases").alias("new_cases"))
    series = cut_lineage(series, "series-totals")
    # the feed has no commas inside names; several codes may share one name
    named = country_codes.groupBy(F.translate("name", ",", " ").alias("country")).agg(F.sort_array(F.collect_set("code")).alias("codes"))
    named = series.join(named, "country")
    placed = geo.nearest_place(named.select("lat", "lon"), places).select("lat", "lon", F.col("country_code").alias("placed_code"))
    apart = named.join(placed, ["lat", "lon"]).where(~F.array_contains("codes", F.col("placed_code")))
    apart = apart.withColumn("named_code", F.get("codes", F.lit(0)))
    continents = geo.continent_table(country_continents).select(F.col("country_code").alias("named_code"), F.col("continent").alias("named_continent"))
    return apart.withColumnRenamed("continent", "placed_continent").join(continents, "named_code", "left").select(
        *SERIES, "named_code", "placed_code", "named_continent", "placed_continent",
        (~F.col("named_continent").eqNullSafe(F.col("placed_continent"))).alias("continent_differs"), "new_cases",
    )


def geocode_disagreements(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Series whose nearest place lies in another country than the feed names, with the cases that
    may thereby count for the wrong continent.  Names that no country has are not judged."""
    return geocode_disagreements_of(
        daily_panel(spark, source, panel), compact_gazetteer(spark, source),
        read_table(spark, source, "country_codes"), read_table(spark, source, "country_continents"),
    )
