"""The whole daily run.

Ingest both feeds, quarantine rejected deliveries, prepare the national series and the global
panel once, write them, and derive every result from the written tables: weekly national
means (result file and keyed table), the top-100 ranking and continent statistics, the monthly
rankings and all three clusterings (month-partitioned), text exports for loading and dashboard
tables.  A rerun leaves no rows of an earlier one in the keyed tables.  Returns one row per table written, with its path and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import exports
from ..sources.feeds import case_reports, national_reports
from ..sources.results import read_snapshot, sync_keyed, write_partitioned, write_result
from ..sources.tables import read_table
from ..session import scratch_path
from . import clustering, dashboards, global_panel, national, results, trends
from .geography import compact_gazetteer


def daily_refresh(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "daily-refresh")
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame, order_by=None, partition_by=None) -> DataFrame:
        path = f"{output}/{name}"
        if partition_by:
            write_partitioned(df, path, partition_by)
        elif order_by:
            write_result(df, path, order_by)
        else:
            df.write.mode("overwrite").parquet(path)
        written.append((name, path))
        return spark.read.parquet(path)

    places = compact_gazetteer(spark, source, f"{output}/gazetteer")
    continents = read_table(spark, source, "country_continents")

    # National feed.
    save("quarantine/national", national.national_feed_rejects(spark, source))
    daily = save("national_daily", national.national_daily(national_reports(spark, source)))
    weekly = save("weekly_means", national.weekly_means(daily), order_by=list(national.WEEKLY_KEY))
    sync_keyed(spark, f"{output}/tables/weekly_means", weekly, national.WEEKLY_KEY)
    written.append(("tables/weekly_means", f"{output}/tables/weekly_means"))
    results.export_result(weekly, f"{output}/exports/weekly_means", "weekly", dashboards.WEEKLY_MEANS_COLUMNS, ["area", "week_year"])

    # Global feed.
    raw = case_reports(spark, source)
    series, days = global_panel.series_and_days(raw)
    save("quarantine/global", global_panel.feed_rejects_of(raw, series, days))
    panel = save("panel", global_panel.panel_from_rows(raw, series, places, continents, days))
    statistics, ranking = trends.continent_weekly_stats_of(panel)
    statistics = save("statistics", statistics.select(*trends.STATS_COLUMNS), order_by=["continent", "week_year"])
    ranking = save("ranking", ranking, order_by=["rank"])
    sync_keyed(spark, f"{output}/tables/statistics", statistics, ["continent", "week_year"])
    sync_keyed(spark, f"{output}/tables/ranking", ranking, global_panel.SERIES)
    written += [("tables/statistics", f"{output}/tables/statistics"), ("tables/ranking", f"{output}/tables/ranking")]
    results.export_result(statistics, f"{output}/exports/statistics", "statistics", trends.STATS_COLUMNS, ["continent", "week_year"])
    results.export_result(ranking, f"{output}/exports/ranking", "ranking",
                          ["rank", "trendline_coefficient", "state", "country", "lat", "lon", "continent"], ["rank"])

    # Monthly rankings and clusterings.
    top = save("monthly_top", trends.monthly_top_trends_of(panel))
    for method in clustering.METHODS:
        clustered = save(f"clusters/{method}", clustering.clusters_of(top, method), partition_by=[clustering.GROUP])
        sync_keyed(spark, f"{output}/tables/clusters_{method}", clustered, [clustering.GROUP, *global_panel.SERIES])
        written.append((f"tables/clusters_{method}", f"{output}/tables/clusters_{method}"))
        results.export_result(clustered, f"{output}/exports/clusters_{method}", "clusters",
                              clustering.OUT_COLUMNS, [clustering.GROUP, "cluster_id", "country", "state"])

    # Dashboard tables.
    descriptors, rows = exports.table_export(
        statistics, trends.STATS_COLUMNS,
        [F.col("continent").asc_nulls_first(), F.col("week_year").asc()], number_columns=trends.STATS_COLUMNS[3:],
    )
    exports.write_table_export(descriptors, rows, trends.STATS_COLUMNS, f"{output}/dashboard/statistics")

    def rows(name: str, path: str) -> int:
        table = read_snapshot(spark, path) if name.startswith("tables/") else spark.read.parquet(path)
        return table.count()

    counts = [(name, path, rows(name, path)) for name, path in written]
    return spark.createDataFrame(counts, "table string, path string, rows long")
