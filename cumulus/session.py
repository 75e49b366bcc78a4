"""Session helpers: where jobs may write intermediate tables.

Jobs that cut lineage or keep tables between runs write under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without one (as in unit tests) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint`` as well."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="cumulus-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/cumulus/{name}-{uuid.uuid4().hex}"


def cut_lineage(df, name: str = "stage"):
    """Materialise a DataFrame as Parquet in the shared checkpoint folder and return a plan that
    reads it back.  Iterative jobs call this once per round so that plans stay small; unlike
    ``DataFrame.checkpoint`` the rows are computed once, and the files survive executor loss."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
