"""One-dimensional k-means of many groups at once, each group of any size.

Every step - drawing candidates, weighing them, moving the centres - is one aggregation over the rows of
all groups, so the number of Spark jobs depends on the passes, not on the groups, and no group has to fit
into a task.  Only each group's few centres and candidates reach the driver between steps.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .kmeans import K, MAX_ITER

#: Rounds that draw candidates for the starting centres, and candidates expected in each.
ROUNDS = 2
CANDIDATES = 2 * K

Centres = dict[str, list[float]]


def _distance(value: Column, centres: Column) -> Column:
    return F.array_min(F.transform(centres, lambda c: F.abs(value - c)))


def _with_nearest(points: DataFrame, group: str, value: str, centres: Centres) -> DataFrame:
    """Adds ``centres``, the group's own in ascending order, and ``nearest``, the number of the closest;
    of two at the same distance the lower one."""
    table = points.sparkSession.createDataFrame([(g, sorted(set(c))) for g, c in centres.items()], f"{group} string, centres array<double>")
    joined = points.join(F.broadcast(table), group)  # a few numbers for each group
    nearest = F.array_position(F.transform("centres", lambda c: F.abs(F.col(value) - c)), _distance(F.col(value), F.col("centres")))
    return joined.withColumn("nearest", (nearest - 1).cast("int"))


def _moved(points: DataFrame, group: str, value: str, centres: Centres) -> dict[str, list[tuple[float, int]]]:
    """Per group the mean and the number of the rows at each centre that has any.  Sums are exact, so they
    don't depend on the order in which tasks end."""
    placed = _with_nearest(points, group, value, centres)
    total = F.sum((F.col(value) * F.col("n")).cast("decimal(38,12)")).cast("double")
    means = placed.groupBy(group, "nearest").agg((total / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
    out: dict[str, list[tuple[float, int]]] = {}
    for row in sorted(means.collect(), key=lambda r: (r[group], r["nearest"])):
        out.setdefault(row[group], []).append((row["mean"], row["n"]))
    return out


def _start(points: DataFrame, group: str, value: str, k: int, seed: int) -> Centres:
    """Scalable k-means++: far values are likely to become candidates, and of these, weighed by the rows
    nearest to each, k are drawn."""
    uniform = lambda turn: F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), F.col(group), F.col(value)), F.lit(1 << 52)) / float(1 << 52)
    first = points.groupBy(group).agg(F.min_by(value, F.struct(uniform(0), F.col(value))).alias("v"))
    candidates = {r[group]: [r["v"]] for r in first.collect()}
    for turn in range(1, ROUNDS + 1):
        placed = _with_nearest(points, group, value, candidates)
        share = _distance(F.col(value), F.col("centres")) ** 2 * F.col("n")
        cost = placed.groupBy(group).agg(F.sum(share).alias("cost"))
        drawn = placed.join(F.broadcast(cost), group).where(uniform(turn) * F.col("cost") < share * CANDIDATES)
        for row in drawn.select(group, value).collect():
            candidates[row[group]].append(row[value])
    weighed = _moved(points, group, value, candidates)
    return {g: _drawn_centres(weighed[g], k, Random(f"{seed} {g}")) for g in weighed}


def _drawn_centres(weighed: list[tuple[float, int]], k: int, draw: Random) -> list[float]:
    """k-means++ on the means around the candidates of one group."""
    chosen = [draw.choices([v for v, _ in weighed], [n for _, n in weighed])[0]]
    while len(chosen) < k:
        far = [n * min(abs(v - c) for c in chosen) ** 2 for v, n in weighed]
        if not any(far):
            break
        chosen.append(draw.choices([v for v, _ in weighed], far)[0])
    return chosen


def fit_all_groups(df: DataFrame, group: str, value: str, k: int = K, max_iter: int = MAX_ITER, tol: float = 1e-4,
                   seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(rows with ``cluster_id`` and ``centre``, centres ``group, cluster_id, centre, members``).

    Clusters that hold rows are numbered by ascending centre.  Equal values of a group share a cluster, and
    a group with fewer than k distinct values has fewer clusters.  The same rows and seed give the same
    result, however they are partitioned.
    """
    df = cut_lineage(df, "kmeans-input")
    points = df.groupBy(group, F.col(value).cast("double").alias(value)).agg(F.count(F.lit(1)).alias("n"))
    points = cut_lineage(points, "kmeans-points")
    centres = _start(points, group, value, k, seed)
    final, moving = dict(centres), dict(centres)
    for _ in range(max_iter):
        if not moving:
            break
        active = points.where(F.col(group).isin(list(moving)))
        for g, means in _moved(active, group, value, moving).items():
            final[g] = [mean for mean, _ in means]
            before = sorted(set(moving[g]))
            if len(before) == len(means) and all(abs(a - b) <= tol for a, b in zip(before, final[g])):
                del moving[g]
            else:
                moving[g] = final[g]
    if not final:
        numbered = df.sparkSession.createDataFrame([], f"{group} string, nearest int, cluster_id int, centre double, members bigint")
        return df.join(numbered.drop("members", "nearest"), group), numbered.drop("nearest")
    rows = _with_nearest(df.withColumn(value, F.col(value).cast("double")), group, value, final)
    held = rows.groupBy(group, "nearest").agg(F.first(F.get("centres", F.col("nearest"))).alias("centre"), F.count(F.lit(1)).alias("members"))
    number = F.row_number().over(Window.partitionBy(group).orderBy("nearest")) - 1
    numbered = cut_lineage(held.withColumn("cluster_id", number.cast("int")), "kmeans-centres")
    labels = F.broadcast(numbered.select(group, "nearest", "cluster_id", "centre"))
    return rows.join(labels, [group, "nearest"]).drop("nearest", "centres"), numbered.select(group, "cluster_id", "centre", "members")
