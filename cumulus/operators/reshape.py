"""Wide <-> long reshaping of daily panels.

Feeds may arrive wide: location columns followed by one column per day label.  Unpivoting is a
single ``unpivot`` (one output row per input row and day, NULL cells kept); pivoting takes the
ordered day list as a parameter so that Spark needs no extra pass to discover it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_daily(df: DataFrame, id_cols: Sequence[str], day: str = "day", value: str = "value") -> DataFrame:
    """One row per wide row and day column, every day column included and NULL cells kept."""
    day_cols = [c for c in df.columns if c not in id_cols]
    return df.unpivot(list(id_cols), day_cols, day, value)


def pivot_daily(df: DataFrame, id_cols: Sequence[str], day: str, value: str, days: Sequence[str]) -> DataFrame:
    """One row per id, one column per entry of ``days`` (in that order) holding the value."""
    # Spark's own pivot tests every row against every day; here each row is only collected to its id
    cells = df.groupBy(*id_cols).agg(
        F.collect_list(F.when(F.col(value).isNotNull(), F.col(day))).alias("_days"), F.collect_list(value).alias("_values")
    )
    at = lambda label: F.get("_values", (F.array_position("_days", label) - 1).cast("int"))
    return cells.select(*id_cols, *[at(label).alias(label) for label in days])
