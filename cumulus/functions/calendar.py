"""Calendar labels and time parsing.

Feeds carry time as text: the global feed labels days ``M/d/yy`` (two-digit years meaning
20yy), the national feed writes ISO date-times with optional fraction and zone.  Results are
bucketed into ISO weeks (Monday start, week-based year, ``YYYY-Www``) and calendar months
(``yyyy-MM``); dashboards want midnight UTC in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day label of the global feed: month/day/two-digit year.
DAY_LABEL_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"

# ISO-8601 local date-time, optionally with a fraction and a zone (Z, +hh:mm or -hh:mm).
REPORT_TIME_SHAPE = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MILLIS_PER_DAY = 86_400_000


def day_from_label(label: Column) -> Column:
    """``M/d/yy`` text to DATE (year 20yy); NULL when the text is not such a label or no real date."""
    return F.when(label.rlike(DAY_LABEL_SHAPE), F.try_to_date(label, "M/d/yy"))


def report_wall_time(text: Column) -> Column:
    """The wall-clock time written in an ISO report time, as TIMESTAMP_NTZ.

    The zone suffix is ignored on purpose: a report is filed under the local day it names.
    NULL when the text lacks the shape or names an impossible date or time.
    """
    return F.when(text.rlike(REPORT_TIME_SHAPE), F.regexp_replace(text, ZONE_SUFFIX, "").try_cast("timestamp_ntz"))


def iso_week_label(day: Column) -> Column:
    """ISO week label such as ``2020-W09``; the year is the week-based year (2021-01-03 is 2020-W53)."""
    return F.format_string(
        "%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day)
    )


def month_label(day: Column) -> Column:
    """Calendar month label ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_start(label: Column) -> Column:
    """First day of a ``yyyy-MM`` month label."""
    return F.to_date(F.concat(label, F.lit("-01")), "yyyy-MM-dd")


def epoch_millis(day: Column) -> Column:
    """Midnight UTC of a date in milliseconds since 1970-01-01, independent of the session zone."""
    return F.unix_date(day).cast("bigint") * F.lit(MILLIS_PER_DAY)


def day_ordinal(day: Column) -> Column:
    """Days since 1970-01-01; consecutive days differ by one, so it serves as a regression abscissa."""
    return F.unix_date(day).cast("bigint")
