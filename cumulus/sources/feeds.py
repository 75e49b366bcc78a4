"""Raw feed readers.

Both feeds are read with a declared all-text schema: nothing is trimmed, cast or inferred at
the edge, so validation sees exactly what was delivered.  Parquet column pruning keeps each
job to the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

NATIONAL_FEED = "national_reports"
GLOBAL_FEED = "case_reports"

# The national feed: one row per area and report, every field as delivered.
NATIONAL_SCHEMA = (
    "report_time string, area string, hospitalized string, deaths string, "
    "recovered string, swabs string, note string"
)
NATIONAL_COLUMNS = ("report_time", "area", "hospitalized", "deaths", "recovered", "swabs", "note")

# The global feed, long form: one row per delivered location-day cell.
GLOBAL_SCHEMA = (
    "state string, country string, lat string, lon string, day string, "
    "confirmed string, received_at timestamp"
)
GLOBAL_TEXT_COLUMNS = ("state", "country", "lat", "lon", "day", "confirmed")
GLOBAL_COLUMNS = (*GLOBAL_TEXT_COLUMNS, "received_at")

# A location as written in the feed; a cell adds the day label.
LOCATION_TEXT = ("state", "country", "lat", "lon")
CELL_TEXT = (*LOCATION_TEXT, "day")


def national_reports(spark: SparkSession, source: str) -> DataFrame:
    """The national feed as text, all seven columns."""
    return read_table(spark, source, NATIONAL_FEED, NATIONAL_SCHEMA)


def case_reports(spark: SparkSession, source: str) -> DataFrame:
    """The global feed as text, with its delivery time."""
    return read_table(spark, source, GLOBAL_FEED, GLOBAL_SCHEMA)
