"""Keyed result tables and their text exports.

Results are exported as comma-separated text with a fixed field order (weekly and ranking files
carry a header line, cluster files do not) and loaded back with declared types, failing on any
malformed line.  Keyed tables are loaded into a new snapshot, by upsert for a batch and by a sync for a whole run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path
from ..sources.results import export_csv, load_csv, load_keyed, sync_keyed, write_snapshot
from .national import WEEKLY_KEY, national_daily, national_reports, reports_from, weekly_means
from .trends import STATS_COLUMNS, continent_weekly_stats_of, monthly_top_trends_of
from .global_panel import SERIES, prepare_global_panel

# Declared schemas of the exported result files, in their field order.
STATS_SCHEMA = (
    "continent string, week_year string, datestart_week date, mean_confirmed_cases double, "
    "dev_std_confirmed_cases double, min_confirmed_cases double, max_confirmed_cases double"
)
WEEKLY_SCHEMA = "area string, week_year string, datestart_week date, mean_healed double, mean_swabs double"
RANKING_SCHEMA = "rank int, trendline_coefficient double, state string, country string, lat double, lon double, continent string"
CLUSTER_SCHEMA = "cluster_id int, month_year string, trend double, state string, country string, lat double, lon double"

# Which exports start with a header line.
HEADER_LINE = {"weekly": True, "statistics": True, "ranking": True, "clusters": False}


def export_result(df: DataFrame, path: str, kind: str, columns, order_by) -> None:
    export_csv(df, path, columns, order_by, header=HEADER_LINE[kind])


def load_result(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    return load_csv(spark, path, schema, header=HEADER_LINE[kind])


def reload_result_exports(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Export the continent weekly statistics as text and load them back with their schema."""
    folder = folder or scratch_path(spark, "statistics-export")
    statistics, _ = continent_weekly_stats_of(prepare_global_panel(spark, source))
    export_result(statistics, folder, "statistics", STATS_COLUMNS, ["continent", "week_year"])
    return load_result(spark, folder, "statistics", STATS_SCHEMA)


# Keyed result tables of a panel, and the key column that says which period a row is about.
RESULT_KEYS = {
    "top_trending_locations": (SERIES, None),
    "continent_weekly_stats": (("continent", "week_year"), "week_year"),
    "monthly_top_trends": (("month_year", *SERIES), "month_year"),
}


def sync_result_tables(panel: DataFrame, folder: str) -> DataFrame:
    """Load the ranking, the weekly statistics and the monthly rankings of a panel into their keyed tables
    under ``folder``.  Stored rows that this run no longer produces go.  Returns what happened to each key."""
    spark = panel.sparkSession
    panel = cut_lineage(panel, "panel")
    statistics, ranking = continent_weekly_stats_of(panel)
    tables = {
        "top_trending_locations": ranking,
        "continent_weekly_stats": statistics.select(*STATS_COLUMNS),
        "monthly_top_trends": monthly_top_trends_of(panel),
    }
    reports = []
    for name, rows in tables.items():
        keys, period = RESULT_KEYS[name]
        actions = sync_keyed(spark, f"{folder}/{name}", rows, keys)
        types = {"period": "string", "continent": "string", "state": "string", "country": "string", "lat": "double", "lon": "double"}
        source = {c: F.col(c) if c in keys else F.lit(None) for c in types} | {"period": F.col(period) if period else F.lit(None)}
        columns = [source[c].cast(t).alias(c) for c, t in types.items()]
        reports.append(actions.select(F.lit(name).alias("result_table"), *columns, "action"))
    return reduce(DataFrame.unionByName, reports)


BATCH_START = "2021-01-01"


def load_result_tables(spark: SparkSession, source: str, table: str | None = None, batch_start: str = BATCH_START) -> DataFrame:
    """Upsert the weekly national means of the reports from ``batch_start`` on into the weekly
    table computed over all reports; the merged table is written as a new snapshot."""
    table = table or scratch_path(spark, "weekly-table")
    raw = national_reports(spark, source)
    write_snapshot(weekly_means(national_daily(raw)), table)
    batch = weekly_means(national_daily(reports_from(raw, batch_start)))
    return load_keyed(spark, table, batch, WEEKLY_KEY)
