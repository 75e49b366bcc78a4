"""The prepared panel as a stored table, so that analyses start from it instead of the raw feed.

Two layouts:

* **wide text**: comma-separated, one line per location series and one field per day, for exchange with
  other tools.  The days are named in the header line alone;
* **bucketed Parquet**: daily rows, hashed by location name into a fixed number of buckets, one folder
  each.  Grouping by series then needs no shuffle, and a change to some series rewrites only the folders
  that hold them.
"""

from __future__ import annotations

import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reshape import pivot_daily
from ..session import cut_lineage
from .results import NULL_TEXT, path_exists

PANEL_SCHEMA = "state string, country string, lat double, lon double, continent string, day date, new_cases bigint"
PANEL_COLUMNS = ("state", "country", "lat", "lon", "continent", "day", "new_cases")
PLACE_FIELDS = ("Province/State", "Country/Region", "Lat", "Long", "Continent")
#: All rows of a location share its names, which are text and so hash alike in every plan.
BUCKET_KEY = ("state", "country")
BUCKETS = 64


# ---------------------------------------------------------------- wide text


def day_labels(panel: DataFrame) -> list[str]:
    """The days of a panel as ``M/d/yy`` labels in date order."""
    days = [r[0] for r in panel.select("day").distinct().orderBy("day").collect()]
    return [f"{d.month}/{d.day}/{d.year % 100:02d}" for d in days]


def wide_panel(panel: DataFrame) -> DataFrame:
    """One row per series: location columns, continent, then its new cases per day in date order."""
    panel = cut_lineage(panel, "panel")
    labelled = panel.withColumn("label", F.date_format("day", "M/d/yy"))
    return pivot_daily(labelled, PANEL_COLUMNS[:5], "label", "new_cases", day_labels(panel))


def write_wide_panel(panel: DataFrame, path: str) -> None:
    """Write the panel as wide text.  Every file starts with the header line.  NULL is written as
    ``\\N`` and an empty name as two quotes, so both come back as they were."""
    wide = wide_panel(panel)
    (
        wide.toDF(*PLACE_FIELDS, *wide.columns[5:])
        .write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_wide_panel(spark: SparkSession, path: str) -> DataFrame:
    """Load wide text as daily rows with the panel's types.

    The header names the days, from the sixth field on.  Every line equal to it is skipped, wherever
    it stands, so joined files load as well.  A name that is left out is empty, a continent NULL.  A line with another number of fields fails the load."""
    reader = (
        spark.read.option("header", "false")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("multiLine", "true")
    )
    header = list(reader.csv(path).first())
    days = [datetime.datetime.strptime(label, "%m/%d/%y").date() for label in header[len(PLACE_FIELDS) :]]
    names = [f"c{i}" for i in range(len(header))]
    lines = reader.schema(", ".join(f"{name} string" for name in names)).csv(path)
    lines = lines.where(~F.array(*names).eqNullSafe(F.array(*[F.lit(name) for name in header])))
    cells = F.arrays_zip(F.array(*[F.lit(d) for d in days]).alias("day"), F.array(*names[len(PLACE_FIELDS) :]).alias("new_cases"))
    return lines.select(*names[: len(PLACE_FIELDS)], F.explode(cells).alias("cell")).select(
        F.coalesce("c0", F.lit("")).alias("state"), F.coalesce("c1", F.lit("")).alias("country"), F.col("c2").cast("double").alias("lat"),
        F.col("c3").cast("double").alias("lon"), F.col("c4").alias("continent"),
        F.col("cell.day").alias("day"), F.col("cell.new_cases").cast("bigint").alias("new_cases"),
    )


# ---------------------------------------------------------------- bucketed table


def _bucket():
    """The bucket that Spark itself puts a row into, which therefore fills one folder."""
    return F.pmod(F.hash(*BUCKET_KEY), F.lit(BUCKETS))


def _registered(spark: SparkSession, path: str) -> str:
    """The name under which this session knows the bucketed table at ``path``."""
    name = f"panel_{uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({PANEL_SCHEMA}, bucket int) USING parquet "
        f"OPTIONS (path '{path}', partitionOverwriteMode 'dynamic') PARTITIONED BY (bucket) "
        f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {BUCKETS} BUCKETS"
    )
    if path_exists(spark, path):
        spark.catalog.recoverPartitions(name)
    return name


def write_panel_table(panel: DataFrame, path: str) -> None:
    """Store the panel in buckets at ``path``, a new or empty folder."""
    if path_exists(panel.sparkSession, path):
        raise FileExistsError(path)
    replace_buckets(panel, path)


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets that ``rows`` fall into; the others keep their files."""
    spark = rows.sparkSession
    placed = rows.select(*PANEL_COLUMNS, _bucket().alias("bucket")).repartition(BUCKETS, *BUCKET_KEY)
    placed.write.insertInto(_registered(spark, path), overwrite=True)


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.table(_registered(spark, path)).select(*PANEL_COLUMNS)


def replace_series(changed: DataFrame, path: str) -> None:
    """Put the full daily rows of some series in place of their stored ones, or add new series."""
    spark = changed.sparkSession
    changed = cut_lineage(changed, "changed-series")
    series = changed.select(*PANEL_COLUMNS[:4]).distinct()
    touched = [r[0] for r in series.select(_bucket()).distinct().collect()]  # at most BUCKETS numbers
    stored = spark.table(_registered(spark, path)).where(F.col("bucket").isin(touched)).select(*PANEL_COLUMNS)
    kept = stored.join(series, list(PANEL_COLUMNS[:4]), "left_anti")
    # written aside first, as a table can't be replaced while it is read
    replace_buckets(cut_lineage(kept.unionByName(changed), "touched-buckets"), path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """A stored panel in either layout: wide text where the path ends in ``.csv``."""
    return read_wide_panel(spark, path) if path.endswith(".csv") else read_panel_table(spark, path)
