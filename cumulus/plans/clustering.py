"""Monthly trend clustering.

Each calendar month's steepest-trend series (``monthly_top_trends``) are split into at most four
clusters of their monthly trend, each month on its own.  Three methods:

* ``naive``  - Lloyd iterations from four seeded random draws of the month's rows;
* ``mllib``  - k-means with scalable k-means++ initialisation (fixed seed);
* ``ml``     - the same fitted model, predicting a cluster for every row of its month.

``monthly_clusters_fixed_init`` starts Lloyd from the trends at ranks 1..4, so its result is fully
determined; ``lloyd_pass`` reports a single pass of it.

Every job prepares its input from the raw feed unless ``panel=PATH`` names a stored panel or
``ranking=PATH`` a stored monthly ranking (the written result of ``monthly_top_trends``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import kmeans
from ..operators.grouped_kmeans import fit_all_groups
from ..sources.results import write_partitioned
from ..session import cut_lineage, scratch_path
from .global_panel import SERIES, daily_panel
from .trends import monthly_top_trends_of, monthly_trends_of

GROUP = "month_year"
OUT_COLUMNS = ("cluster_id", "month_year", "trend", *SERIES)
NAIVE_SEED = 1
MLLIB_SEED = -7520460576894506511
ML_SEED = 1
METHODS = ("naive", "mllib", "ml")


def monthly_top_of(panel: DataFrame) -> DataFrame:
    """The monthly top series, written once: every clustering reads them several times (points,
    starting centroids, assignment), and the table is small (at most 50 rows per month)."""
    return cut_lineage(monthly_top_trends_of(panel), "monthly-top")


def monthly_top(spark: SparkSession, source: str, panel: str | None = None, ranking: str | None = None) -> DataFrame:
    if ranking is not None:
        return spark.read.parquet(ranking)
    return monthly_top_of(daily_panel(spark, source, panel))


def initial_centroid_draws_of(top: DataFrame, seed: int = NAIVE_SEED) -> DataFrame:
    return kmeans.draw_starts(top, GROUP, SERIES, "trend", seed=seed)


def initial_centroid_draws(spark: SparkSession, source: str, seed: int = NAIVE_SEED, **stored) -> DataFrame:
    """Four seeded draws per month from that month's steepest-trend series, repeats allowed."""
    return initial_centroid_draws_of(monthly_top(spark, source, **stored), seed)


def lloyd_pass_of(top: DataFrame) -> DataFrame:
    points = kmeans.start_at_ranks(kmeans.group_points(top, GROUP, "trend"))
    return kmeans.one_pass(points, GROUP)


def lloyd_pass(spark: SparkSession, source: str, **stored) -> DataFrame:
    """One assign-and-update pass per month from the trends at ranks 1..4."""
    return lloyd_pass_of(monthly_top(spark, source, **stored))


def monthly_clusters_fixed_init_of(top: DataFrame) -> DataFrame:
    points = kmeans.start_at_ranks(kmeans.group_points(top, GROUP, "trend"))
    states = kmeans.lloyd_state(points)
    rows = kmeans.assign_rows(top, states, GROUP, "trend")
    return rows.select(F.col("centroid").cast("int").alias("cluster_id"), GROUP, "trend", *SERIES, F.col("passes").cast("int"))


def monthly_clusters_fixed_init(spark: SparkSession, source: str, **stored) -> DataFrame:
    """Lloyd k-means of each month's top series from the trends at ranks 1..4 (determined)."""
    return monthly_clusters_fixed_init_of(monthly_top(spark, source, **stored))


def cluster_centres_of(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy(GROUP, "cluster_id").agg(
        F.avg("trend").alias("centre"), F.count(F.lit(1)).alias("members")
    )


def cluster_centres(spark: SparkSession, source: str, **stored) -> DataFrame:
    """Each month's cluster centres and sizes of the fixed-start clustering."""
    return cluster_centres_of(monthly_clusters_fixed_init(spark, source, **stored))


# Fixes the order of a month's 50 rows, so that reruns and other partitionings give the same clusters.
ROW_ORDER = ("trend", *SERIES)


def naive_clusters_of(top: DataFrame, seed: int = NAIVE_SEED) -> DataFrame:
    points = kmeans.group_points(top, GROUP, "trend")
    starts = kmeans.starts_from_draws(points, initial_centroid_draws_of(top, seed), GROUP, "trend")
    rows = kmeans.assign_rows(top, kmeans.lloyd_state(starts), GROUP, "trend")
    return rows.select(*OUT_COLUMNS)


def fitted_clusters_of(rows: DataFrame, seed: int, order_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    clustered, centres = kmeans.fit_kmeans(rows.select(GROUP, "trend", *SERIES), GROUP, "trend", seed=seed, order_by=order_by)
    return clustered.select(*OUT_COLUMNS), centres


def clusters_of(top: DataFrame, method: str) -> DataFrame:
    if method == "naive":
        return naive_clusters_of(top)
    if method == "mllib":
        return fitted_clusters_of(top, MLLIB_SEED, ROW_ORDER)[0]
    if method == "ml":
        return fitted_clusters_of(top, ML_SEED, ROW_ORDER)[0]
    raise ValueError(f"unknown clustering method {method!r}; expected one of {', '.join(METHODS)}")


def clustering_comparison_of(clustered: Mapping[str, DataFrame]) -> DataFrame:
    """Per month and variant: ``points``, the clusters' mean trends ``centres`` in ascending order, their
    sizes ``members``, and ``cost``, the squared distances of all trends from their cluster's mean.  ``clustered``
    holds the rows of each variant by name."""
    rows = reduce(DataFrame.unionByName, [c.select(F.lit(name).alias("variant"), GROUP, "cluster_id", "trend") for name, c in clustered.items()])
    clusters = rows.groupBy(GROUP, "variant", "cluster_id").agg(
        F.avg("trend").alias("centre"), F.count(F.lit(1)).alias("members"), (F.var_pop("trend") * F.count(F.lit(1))).alias("cost")
    )
    in_order = F.array_sort(F.collect_list(F.struct("centre", "members")))
    found = clusters.groupBy(GROUP, "variant").agg(F.sum("members").alias("points"), in_order.alias("c"), F.sum("cost").alias("cost"))
    return found.select(GROUP, "variant", "points", F.col("c.centre").alias("centres"), F.col("c.members").alias("members"), "cost")


def clustering_comparison(spark: SparkSession, source: str, output: str | None = None, **stored) -> DataFrame:
    """Compare the three methods month by month: centres, cluster sizes and how tightly each fits.

    The fitted centres of ``mllib`` and ``ml`` are written as a table to ``output/centres``, by default in
    the shared checkpoint folder, and the comparison to ``output/comparison``."""
    output = output or scratch_path(spark, "clustering-comparison")
    top = monthly_top(spark, source, **stored)
    clustered, centres = {"naive": naive_clusters_of(top)}, []
    for name, seed in (("mllib", MLLIB_SEED), ("ml", ML_SEED)):
        clustered[name], fitted = fitted_clusters_of(top, seed, ROW_ORDER)
        centres.append(fitted.withColumn("variant", F.lit(name)))
    reduce(DataFrame.unionByName, centres).write.mode("overwrite").parquet(f"{output}/centres")
    clustering_comparison_of(clustered).write.mode("overwrite").parquet(f"{output}/comparison")
    return spark.read.parquet(f"{output}/comparison")


def monthly_cluster_moves_of(clustered: DataFrame) -> DataFrame:
    """Per pair of neighbouring months the number of series by their level in the one and the other."""
    months = clustered.select(GROUP).distinct()
    following = months.withColumn("next_month", F.lead(GROUP).over(Window.orderBy(GROUP)))  # one row a month
    centres = cluster_centres_of(clustered)
    steepest = F.row_number().over(Window.partitionBy(GROUP).orderBy(F.desc("centre"), "cluster_id"))
    levels = centres.select(GROUP, "cluster_id", steepest.cast("int").alias("level"))
    placed = clustered.join(levels, [GROUP, "cluster_id"]).join(following, GROUP)
    # A row counts for the pair that its month opens and for the pair that it closes.
    pair = lambda first, second, start, end: F.struct(
        first.alias(GROUP), second.alias("next_month"), start.cast("int").alias("from_level"), end.cast("int").alias("to_level")
    )
    none, month, level = F.lit(None), F.col(GROUP), F.col("level")
    before = following.select(month.alias("previous"), F.col("next_month").alias(GROUP))
    placed = placed.join(before, GROUP, "left")
    sides = F.array(pair(month, F.col("next_month"), level, none), pair(F.col("previous"), month, none, level))
    ends = placed.select(*SERIES, F.explode(sides).alias("p")).where(F.col(f"p.{GROUP}").isNotNull() & F.col("p.next_month").isNotNull())
    moves = ends.groupBy(f"p.{GROUP}", "p.next_month", *SERIES).agg(
        F.max("p.from_level").alias("from_level"), F.max("p.to_level").alias("to_level")
    )
    return moves.groupBy(GROUP, "next_month", "from_level", "to_level").agg(F.count(F.lit(1)).alias("locations"))


def monthly_cluster_moves(spark: SparkSession, source: str, **stored) -> DataFrame:
    """How many series move between trend clusters, or enter and leave them, from month to month.

    Levels count a month's clusters from 1, the steepest; NULL is a series that isn't clustered."""
    return monthly_cluster_moves_of(cut_lineage(monthly_clusters_fixed_init(spark, source, **stored), "clusters"))


def monthly_trend_clusters(spark: SparkSession, source: str, method: str, output: str | None = None, **stored) -> DataFrame:
    """Cluster each month's 50 steepest-trend series with ``method`` (naive, mllib or ml).

    With ``output`` the result is written partitioned by month, replacing only the months
    written.  An unknown method fails before anything is read or written."""
    if method not in METHODS:
        raise ValueError(f"unknown clustering method {method!r}; expected one of {', '.join(METHODS)}")
    result = clusters_of(monthly_top(spark, source, **stored), method)
    if output is None:
        return result
    write_partitioned(result, output, [GROUP])
    return spark.read.parquet(output)


def monthly_trend_clusters_naive(spark: SparkSession, source: str, **stored) -> DataFrame:
    return monthly_trend_clusters(spark, source, "naive", **stored)


def monthly_trend_clusters_mllib(spark: SparkSession, source: str, **stored) -> DataFrame:
    return monthly_trend_clusters(spark, source, "mllib", **stored)


def monthly_trend_clusters_ml(spark: SparkSession, source: str, **stored) -> DataFrame:
    return monthly_trend_clusters(spark, source, "ml", **stored)


def monthly_trend_clusters_all(spark: SparkSession, source: str, output: str | None = None, panel: str | None = None) -> DataFrame:
    """Cluster the monthly trend of every series (not only the top 50), per month, into at most
    four groups by k-means; with ``output`` written partitioned by month."""
    trends = monthly_trends_of(daily_panel(spark, source, panel)).where(F.col("trend").isNotNull())
    result = fit_all_groups(trends.select(GROUP, "trend", *SERIES), GROUP, "trend", seed=ML_SEED)[0].select(*OUT_COLUMNS)
    if output is None:
        return result
    write_partitioned(result, output, [GROUP])
    return spark.read.parquet(output)


def write_month_partitions(spark: SparkSession, source: str, target: str | None = None, month: str = "2020-04",
                           **stored) -> DataFrame:
    """Write the fixed-start clustering one folder per month, then rewrite one month alone: only
    that month's folder is replaced.  Returns the table read back."""
    target = target or scratch_path(spark, "month-partitions")
    clustered = cut_lineage(monthly_clusters_fixed_init(spark, source, **stored).select(*OUT_COLUMNS), "clusters")
    write_partitioned(clustered, target, [GROUP])
    write_partitioned(clustered.where(F.col(GROUP) == F.lit(month)), target, [GROUP])
    return spark.read.parquet(target).select(*OUT_COLUMNS)
