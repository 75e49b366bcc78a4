import os

import pytest
from pyspark.sql import functions as F


def test_line_breaks_fail_the_rules_and_fractions_of_a_second_count(spark):
    from cumulus.functions import calendar, validation

    rows = spark.createDataFrame([("12\n", "2020-03-01T18:00:00.900+01:00"), ("-12", "2020-03-01T18:00:00\n")], "n string, t string")
    got = rows.select(validation.whole_number(F.col("n")), calendar.report_wall_time(F.col("t")).cast("string")).collect()
    assert [tuple(r) for r in got] == [(None, "2020-03-01 18:00:00.9"), (-12, None)]
