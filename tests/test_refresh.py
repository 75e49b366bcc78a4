"""The whole daily run, twice, on a source that changes in between."""

import os

import pytest
from pyspark.sql import functions as F

from cumulus.plans.refresh import daily_refresh
from cumulus.sources.results import read_snapshot

TABLES = ("case_reports", "national_reports", "places", "country_codes", "country_continents")


@pytest.fixture
def sources(spark, sf0001, tmp_path):
    """A few weeks of the feeds, and the same with the reports of some countries gone."""
    out = []
    for name in ("first", "second"):
        for table in TABLES:
            rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
            if table == "case_reports":
                rows = rows.where("day rlike '^[34]/.*20$'")
                if name == "second":
                    rows = rows.where(F.substring("country", 1, 1) > "M")
            rows.write.parquet(str(tmp_path / name / f"{table}.parquet"))
        out.append(str(tmp_path / name))
    return out


def test_rerun_leaves_no_rows_of_the_first_run(spark, sources, tmp_path):
    output = str(tmp_path / "results")
    for source in sources:
        report = {r.table: r.rows for r in daily_refresh(spark, source, output).collect()}
        for table, written in (("statistics", "statistics"), ("ranking", "ranking"), ("weekly_means", "weekly_means"), ("clusters_ml", "clusters/ml")):
            stored = read_snapshot(spark, f"{output}/tables/{table}")
            current = spark.read.parquet(f"{output}/{written}").select(stored.columns)
            assert report[f"tables/{table}"] == current.count() > 0
            assert stored.exceptAll(current).isEmpty()
