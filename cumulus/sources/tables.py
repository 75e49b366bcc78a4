"""Locating the input tables.

Every job takes a ``source`` folder holding one Parquet table per input, named after the
table (``case_reports.parquet``, ``national_reports.parquet``, ``places.parquet``,
``country_codes.parquet``, ``country_continents.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one input table; with ``schema`` the declared types are used instead of the file's."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source, name))
