import glob
import json
import tempfile

import pytest

from cumulus import cli


def test_statistics_come_with_their_ranking(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/stats"
    written = cli.run(spark, "continent_weekly_stats", sf0001, out)
    ranks = [r["rank"] for r in spark.read.parquet(f"{out}/ranking").collect()]
    assert written.count() > 0 and ranks == list(range(1, len(ranks) + 1))


def test_dashboard_tables_come_with_their_columns(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/table"
    rows = cli.run(spark, "weekly_means_table_export", sf0001, out).collect()
    columns = json.loads(spark.read.text(f"{out}/columns").first()[0])["columns"]
    assert rows and all(len(json.loads(r.cells)) == len(columns) for r in rows)


def test_unknown_names_fail_before_writing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/none"
    with pytest.raises(ValueError):
        cli.run(spark, "no_such_job", sf0001, out)
    with pytest.raises(ValueError):
        cli.run(spark, "monthly_trend_clusters", sf0001, out, method="kmedoids")
    import os

    assert not os.path.exists(out)
