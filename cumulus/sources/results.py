"""Result tables: single-file results, month-partitioned results, keyed upserts as snapshots,
and comma-separated exports with their loaders.

Keyed tables are never overwritten in place.  Each load writes a new snapshot folder
``<table>/v=<n>`` next to the old ones and readers take the highest complete version, so a
job never overwrites the files its own plan is reading and a failed load leaves the previous
snapshot intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import cut_lineage


def write_result(df: DataFrame, path: str, order_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace ``path`` with one file holding the rows sorted by ``order_by``.

    The sort runs distributed (range partitioning); only the final write is a single task, which
    suits the small aggregated result tables this is used for.
    """
    (
        df.orderBy(*order_by)
        .coalesce(1)
        .write.mode("overwrite")
        .format(fmt)
        .option("header", "true")
        .save(path)
    )


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], files_per_folder: int | None = None) -> None:
    """Write one folder per value of ``by``; a rewrite replaces only the folders it writes.

    With ``files_per_folder`` the rows are first spread over that many files per folder (hashing
    all columns), so a large folder is written by several tasks rather than one; without it each
    task writes its own rows, with no shuffle."""
    if files_per_folder:
        salt = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(files_per_folder))
        df = df.repartition(*[F.col(c) for c in by], salt)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def upsert_results(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``incoming`` into a keyed table: its rows replace stored rows with the same key."""
    kept = existing.join(incoming.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Complete snapshot versions of a keyed table (folders ``v=<n>`` holding ``_SUCCESS``)."""
    p, fs = _hadoop_path(spark, table)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def read_snapshot(spark: SparkSession, table: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The latest complete snapshot of a keyed table, or None when it has none yet."""
    versions = _versions(spark, table)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table}/v={versions[-1]}")


def write_snapshot(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its path."""
    versions = _versions(df.sparkSession, table)
    path = f"{table}/v={(versions[-1] + 1) if versions else 0}"
    df.write.mode("errorifexists").parquet(path)
    return path


def load_keyed(spark: SparkSession, table: str, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into the keyed table at ``table`` as a new snapshot; return the table."""
    current = read_snapshot(spark, table)
    merged = incoming if current is None else upsert_results(current, incoming, keys)
    path = write_snapshot(merged, table)
    return spark.read.parquet(path)


def sync_keyed(spark: SparkSession, table: str, incoming: DataFrame, keys: Sequence[str], scope: Column | None = None) -> DataFrame:
    """Make the keyed table at ``table`` hold exactly ``incoming``, as a new snapshot.

    Returns each key with its ``action``: ``insert``, ``replace``, or ``delete`` for a stored row that is no
    longer produced.  Keys match exactly, NULL equal to NULL.  With ``scope``, a condition on stored rows, the
    others stay as they are and aren't reported."""
    incoming = cut_lineage(incoming, "incoming")
    current = read_snapshot(spark, table)
    stored = incoming.limit(0) if current is None else current
    inside = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    mark = lambda rows, side: rows.select(*keys, F.lit(side).alias("side")).distinct()
    both = mark(stored.where(inside), "stored").unionByName(mark(incoming, "new"))
    sides = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("side"))
    action = F.when(F.col("n") == 2, "replace").when(F.col("side") == "new", "insert").otherwise("delete")
    actions = cut_lineage(sides.select(*keys, action.alias("action")), "actions")
    write_snapshot(incoming.unionByName(stored.where(~inside)), table)
    return actions


# Stands for NULL in exported text; an empty name is written as two quotes.
NULL_TEXT = r"\N"


def export_csv(df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str], header: bool = True) -> None:
    """Export a result as comma-separated text in a fixed field order, one file, with a header line
    for weekly and ranking results.  Quoting keeps names with commas or quotes intact."""
    (
        df.select(*columns)
        .orderBy(*order_by)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", str(header).lower())
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool) -> DataFrame:
    """Load an exported result with its declared field order and types.

    Malformed lines fail the load (``FAILFAST``) instead of being dropped or set to NULL.
    """
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
