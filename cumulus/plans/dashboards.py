"""Dashboard exports: chart series, numbered tables with typed column descriptors and map
markers, built from the result tables of the weekly, ranking and clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import epoch_millis, month_start
from ..functions.validation import strip_blank
from ..operators import exports, geo
from ..session import cut_lineage
from ..sources.panels import wide_panel
from .clustering import monthly_clusters_fixed_init_of, monthly_top_of, naive_clusters_of
from .geography import compact_gazetteer
from .global_panel import SERIES, daily_panel
from .national import national_weekly_means
from .trends import STATS_COLUMNS, continent_weekly_stats_of, monthly_top_trends_of

# The dashboard's saved time range (both ends included).
RANGE_START = "2020-02-20"
RANGE_END = "2020-06-01"
DEFAULT_MONTH = "2020-04"

WEEKLY_MEANS_COLUMNS = ("area", "week_year", "datestart_week", "mean_healed", "mean_swabs")
CLUSTER_TABLE_COLUMNS = ("month_year", "cluster_id", "country", "state", "trend", "lat", "lon")


def weekly_metric_series(spark: SparkSession, source: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Chart series of the weekly national means in the time range: per area and metric, the
    (value, time_ms) points of its weeks in time order."""
    weekly = national_weekly_means(spark, source)
    shown = weekly.where(F.col("datestart_week").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return exports.metric_series(shown, ["area"], "datestart_week", ["mean_healed", "mean_swabs"])


def weekly_means_table(spark: SparkSession, source: str) -> tuple[list[dict], DataFrame]:
    weekly = national_weekly_means(spark, source)
    return exports.table_export(
        weekly, WEEKLY_MEANS_COLUMNS, ["area", "week_year"], number_columns=["mean_healed", "mean_swabs"]
    )


def weekly_means_table_export(spark: SparkSession, source: str) -> DataFrame:
    """The weekly national means as numbered dashboard rows (descriptors: see weekly_means_table)."""
    return weekly_means_table(spark, source)[1]


def continent_table(spark: SparkSession, source: str, panel: str | None = None) -> tuple[list[dict], DataFrame]:
    statistics, _ = continent_weekly_stats_of(daily_panel(spark, source, panel))
    return exports.table_export(
        statistics.select(*STATS_COLUMNS),
        STATS_COLUMNS,
        [F.col("continent").asc_nulls_first(), F.col("week_year").asc()],
        number_columns=STATS_COLUMNS[3:],
    )


def continent_table_export(spark: SparkSession, source: str) -> DataFrame:
    """The continent weekly statistics as numbered dashboard rows."""
    return continent_table(spark, source)[1]


def cluster_table(spark: SparkSession, source: str, panel: str | None = None) -> tuple[list[dict], DataFrame]:
    clustered = monthly_clusters_fixed_init_of(monthly_top_of(daily_panel(spark, source, panel)))
    order = [
        F.col("month_year").asc(), F.col("cluster_id").asc(), F.col("country").asc(), F.col("state").asc(),
        F.col("trend").desc(), F.col("lat").asc(), F.col("lon").asc(),
    ]
    return exports.table_export(
        clustered, CLUSTER_TABLE_COLUMNS, order, number_columns=["cluster_id", "trend", "lat", "lon"]
    )


def cluster_table_export(spark: SparkSession, source: str) -> DataFrame:
    """Fixed-start monthly clusters as numbered dashboard rows, longitude named lon."""
    return cluster_table(spark, source)[1]


def _map_keys(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Key and name per row; the nearest place is searched only for rows without a state."""
    stateless = rows.where(F.coalesce(strip_blank(F.col("state")), F.lit("")) == F.lit(""))
    points = stateless.select("lat", "lon").distinct()
    nearest = geo.nearest_place(points, places)
    return geo.map_key(rows, nearest)


def cluster_map_keys(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Each monthly top-trend series with the key and name a map shows."""
    top = monthly_top_of(daily_panel(spark, source, panel))
    keyed = _map_keys(top, compact_gazetteer(spark, source))
    return keyed.select("month_year", *SERIES, "key", "name")


def cluster_map_locations(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """Map markers for every clustering result row of every month."""
    top = monthly_top_of(daily_panel(spark, source, panel))
    keyed = _map_keys(top, compact_gazetteer(spark, source))
    return keyed.select(
        "month_year", "state", "country", "key", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "name"
    )


def cluster_map_series(spark: SparkSession, source: str, month: str = DEFAULT_MONTH, panel: str | None = None,
                       clusters: str | None = None) -> DataFrame:
    """For one month, one map series per clustered series: its key and a single point of cluster
    number and month start.  With ``clusters``, a clustering stored by month, only that month's folder is
    read; otherwise only that month is clustered."""
    if clusters is not None:
        clustered = spark.read.parquet(clusters).where(F.col("month_year") == F.lit(month))
    else:
        top = monthly_top_trends_of(daily_panel(spark, source, panel)).where(F.col("month_year") == F.lit(month))
        clustered = cut_lineage(naive_clusters_of(cut_lineage(top, "month-top")), "month-clusters")
    keyed = _map_keys(clustered, compact_gazetteer(spark, source))
    return keyed.select(
        "month_year", *SERIES, F.col("key").alias("target"), "cluster_id",
        epoch_millis(month_start(F.col("month_year"))).alias("time_ms"),
    )


def daily_panel_wide(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """The prepared panel laid out like the feed: location columns, continent, then one daily
    new-case column per day (``M/d/yy``) in date order."""
    return wide_panel(daily_panel(spark, source, panel))
