"""Command-line entry point: run one job by name.

    python -m cumulus JOB SOURCE_FOLDER OUTPUT_FOLDER [--method naive|mllib|ml] [--panel PATH]

Every job of the tables below reads the input tables in SOURCE_FOLDER and writes its result to
OUTPUT_FOLDER (replacing it).  Most write plain Parquet.  ``WRITERS`` lay out their own files: results
sorted in one file, statistics with their ranking beside them, one folder per month.  ``TABLES``
write dashboard rows with their column descriptors.  ``monthly_trend_clusters`` needs ``--method``; an
unknown method or job name fails before anything is read or written.  ``daily_refresh`` writes its
whole set of tables under OUTPUT_FOLDER.

``write_wide_panel`` and ``write_panel_table`` store the prepared panel, as wide text (give a path that ends
in .csv) or in buckets.  Jobs on the panel then start from it with ``--panel PATH``, clusterings from a
stored monthly ranking with ``--ranking PATH``, and ``cluster_map_series`` from stored ones with ``--clusters
PATH``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .operators import exports
from .sources import panels
from .plans import (
    clustering, countries, curves, dashboards, forecast, geography, global_panel, merge, national, refresh, results, trends,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    "read_national_feed": national.read_national_feed,
    "national_feed_rejects": national.national_feed_rejects,
    "prepare_national_series": national.prepare_national_series,
    "read_global_feed": global_panel.read_global_feed,
    "revised_cells": global_panel.revised_cells,
    "global_feed_rejects": global_panel.global_feed_rejects,
    "repaired_cells": global_panel.repaired_cells,
    "prepare_global_panel": global_panel.prepare_global_panel,
    "compact_gazetteer": geography.compact_gazetteer,
    "continent_of_code": geography.continent_of_code,
    "attach_country_name": geography.attach_country_name,
    "nearest_place": geography.nearest_place,
    "geocode_locations": geography.geocode_locations,
    "country_weekly_incidence": countries.country_weekly_incidence,
    "geocode_disagreements": countries.geocode_disagreements,
    "case_forecast": forecast.case_forecast,
    "epidemic_curve_clusters": curves.epidemic_curve_clusters,
    "trend_ranking_all": trends.trend_ranking_all,
    "top_series_history": trends.top_series_history,
    "trend_diagnostics": trends.trend_diagnostics,
    "series_summary": trends.series_summary,
    "series_doubling_time": trends.series_doubling_time,
    "weekly_location_totals": trends.weekly_location_totals,
    "continent_weekly_stats_all": trends.continent_weekly_stats_all,
    "approx_weekly_total_quantiles": trends.approx_weekly_total_quantiles,
    "monthly_trends": trends.monthly_trends,
    "monthly_top_trends": trends.monthly_top_trends,
    "initial_centroid_draws": clustering.initial_centroid_draws,
    "lloyd_pass": clustering.lloyd_pass,
    "monthly_clusters_fixed_init": clustering.monthly_clusters_fixed_init,
    "cluster_centres": clustering.cluster_centres,
    "monthly_cluster_moves": clustering.monthly_cluster_moves,
    "weekly_metric_series": dashboards.weekly_metric_series,
    "cluster_map_keys": dashboards.cluster_map_keys,
    "cluster_map_series": dashboards.cluster_map_series,
    "cluster_map_locations": dashboards.cluster_map_locations,
    "daily_panel_wide": dashboards.daily_panel_wide,
    "reload_result_exports": results.reload_result_exports,
    "load_result_tables": results.load_result_tables,
    "merge_late_reports": merge.merge_late_reports,
}

# Jobs that take the output folder and write it themselves.
WRITERS: dict[str, Callable[..., DataFrame]] = {
    "national_weekly_means": national.national_weekly_means,
    "top_trending_locations": trends.top_trending_locations,
    "continent_weekly_stats": trends.continent_weekly_stats,
    "monthly_trend_clusters_all": clustering.monthly_trend_clusters_all,
    "daily_refresh": refresh.daily_refresh,
}

# Dashboard tables: column descriptors and rows, and the order of a row's cells.
TABLES: dict[str, tuple[Callable[..., tuple[list[dict], DataFrame]], tuple[str, ...]]] = {
    "weekly_means_table_export": (dashboards.weekly_means_table, dashboards.WEEKLY_MEANS_COLUMNS),
    "continent_table_export": (dashboards.continent_table, tuple(trends.STATS_COLUMNS)),
    "cluster_table_export": (dashboards.cluster_table, dashboards.CLUSTER_TABLE_COLUMNS),
}


# Stores of the prepared panel.
PANELS = {"write_wide_panel": panels.write_wide_panel, "write_panel_table": panels.write_panel_table}


def run(spark: SparkSession, job: str, source: str, output: str, method: str | None = None, **stored: str) -> DataFrame:
    """Run ``job`` on the tables in ``source``, or on the ``stored`` ones, and write its result to ``output``."""
    if job in PANELS:
        PANELS[job](global_panel.prepare_global_panel(spark, source), output)
        return panels.read_panel(spark, output)
    if job in WRITERS:
        return WRITERS[job](spark, source, output=output, **stored)
    if job in TABLES:
        table, columns = TABLES[job]
        exports.write_table_export(*table(spark, source, **stored), columns, output)
        return spark.read.json(f"{output}/rows")
    if job == "monthly_trend_clusters":
        if method is None:
            raise ValueError("monthly_trend_clusters needs --method")
        return clustering.monthly_trend_clusters(spark, source, method, output, **stored)
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}")
    result = JOBS[job](spark, source, **stored)
    result.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cumulus", description="Run one cumulus job by name.")
    parser.add_argument("job", choices=sorted([*JOBS, *WRITERS, *TABLES, *PANELS, "monthly_trend_clusters"]))
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--method", choices=clustering.METHODS)
    for table in ("panel", "ranking", "clusters"):
        parser.add_argument(f"--{table}", metavar="PATH")
    args = parser.parse_args(argv)
    stored = {t: getattr(args, t) for t in ("panel", "ranking", "clusters") if getattr(args, t)}
    spark = SparkSession.builder.appName(f"cumulus-{args.job}").getOrCreate()
    written = run(spark, args.job, args.source, args.output, args.method, **stored)
    print(f"{args.job}: {written.count()} rows in {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
