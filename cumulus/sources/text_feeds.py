"""Readers for the feeds as delivered in text form.

The jobs take Parquet tables, but feeds, gazetteers and code lists usually arrive as text:

* the national feed as CSV with a header, read by column name (extra columns are ignored and the
  names may be mapped, e.g. from the publisher's own labels);
* the global feed as a *wide* CSV - province, country, latitude, longitude, then one column per
  ``M/d/yy`` day label - turned into the long delivery rows the jobs expect;
* the gazetteer as a headerless tab-separated export (id, name, ..., lat, lon, ..., country code);
* the country list as headerless ``code,name`` CSV, where ``NA`` is a code, not a missing value.

Everything is read as text with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.reshape import unpivot_daily

NATIONAL_TEXT_COLUMNS = ("report_time", "area", "hospitalized", "deaths", "recovered", "swabs", "note")


def _text_reader(spark: SparkSession, header: bool, sep: str = ","):
    return (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .option("emptyValue", "")
    )


def read_national_csv(spark: SparkSession, path: str, names: Mapping[str, str] | None = None, area: str | None = None) -> DataFrame:
    """National reports from CSV with a header line, as the seven text columns of the national feed.

    ``names`` maps feed column names to ours (e.g. ``{"data": "report_time"}``); columns the file
    lacks are NULL, extra columns are ignored.  ``area`` fills the area of a single-area file."""
    names = dict(names or {})
    raw = _text_reader(spark, header=True).csv(path)
    raw = raw.select([F.col(f"`{c}`").cast("string").alias(names.get(c, c)) for c in raw.columns])
    present = set(raw.columns)
    cols = []
    for c in NATIONAL_TEXT_COLUMNS:
        if c in present:
            cols.append(F.col(c))
        elif c == "area" and area is not None:
            cols.append(F.lit(area).alias("area"))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return raw.select(*cols)


def read_wide_panel_csv(spark: SparkSession, path: str, id_columns: int = 4,
                        received_at: str | None = None) -> DataFrame:
    """The global feed from a wide CSV (four location columns, then one column per day label) as
    long delivery rows ``state, country, lat, lon, day, confirmed, received_at``.

    With ``id_columns=5`` the fifth column is the location's continent and stays on every row.  The day columns are read from the header, as text; each cell becomes one delivery, stamped
    with ``received_at`` (``yyyy-MM-dd HH:mm:ss``) when given."""
    header = _text_reader(spark, header=True).csv(path).columns
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
    raw = _text_reader(spark, header=True).schema(schema).csv(path)
    ids = ["state", "country", "lat", "lon", "continent"][:id_columns]
    renamed = raw.toDF(*ids, *header[id_columns:])
    long = unpivot_daily(renamed, ids, "day", "confirmed")
    stamp = F.to_timestamp(F.lit(received_at)) if received_at else F.lit(None).cast("timestamp")
    return long.withColumn("received_at", stamp)


# Fields of the gazetteer's tab-separated export (zero-based positions) that the jobs use.
GAZETTEER_FIELDS = {"place_id": 0, "name": 1, "lat": 4, "lon": 5, "country_code": 8}


def read_gazetteer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Places from the headerless tab-separated gazetteer export: place_id, name, lat, lon,
    country_code (rows keep NULLs; compaction drops unusable places)."""
    raw = _text_reader(spark, header=False, sep="\t").option("quote", "\u0000").csv(path)
    cols = raw.columns
    return raw.select(
        F.col(cols[GAZETTEER_FIELDS["place_id"]]).try_cast("bigint").alias("place_id"),
        F.col(cols[GAZETTEER_FIELDS["name"]]).alias("name"),
        F.col(cols[GAZETTEER_FIELDS["lat"]]).try_cast("double").alias("lat"),
        F.col(cols[GAZETTEER_FIELDS["lon"]]).try_cast("double").alias("lon"),
        F.col(cols[GAZETTEER_FIELDS["country_code"]]).alias("country_code"),
    )


def read_country_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """``code, name`` from a headerless CSV; quoted names keep their commas and ``NA`` stays a code."""
    return _text_reader(spark, header=False).schema("code string, name string").csv(path)
