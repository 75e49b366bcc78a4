"""Global feed: latest deliveries, validation, repair, geocoding and the daily panel.

The global feed delivers one row per location and day label with the location's cumulative
count, in delivery order, with late rows, copies, revisions and bad cells.  Preparation:

1. drop header lines and keep the latest delivery of every (state, country, lat, lon, day) cell;
2. clean names (NULL state to '', commas to spaces, a state outside the name alphabet blanked;
   such a country drops the row), and drop rows with bad coordinates or day labels;
3. a series is (state, country, lat, lon) after cleaning; locations that clean alike merge and
   the larger valid value wins each day;
4. every series spans the table's first to last day; a series whose first-day value is missing
   or not a whole number is dropped; a later missing or bad value takes the previous repaired
   value, and values become their running maximum (cumulative counts never fall);
5. ``new_cases`` is the day's repaired value minus the previous day's;
6. ``continent`` comes from the nearest gazetteer place of the series' coordinates.

Physical plan: every location as written is cleaned once, and has a number.  Deliveries move once, hashed by
the number of their series and without any name or coordinate.  The latest delivery of each cell, the merge
of locations that clean alike, the repair windows and the join that brings names, coordinates and continent
back all find their rows in that partition, sorted by series and day.  Nothing is grouped there.  Day labels are parsed once each.  Missing days are generated from the present ones (no dense grid join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_from_label
from ..functions.validation import clean_state, decimal_in_range, unquote_name, valid_name, whole_number
from ..operators import geo
from ..operators.cleaning import first_failing_rule, header_line, last_per_key, latest_per_key
from ..sources.feeds import CELL_TEXT, GLOBAL_COLUMNS, GLOBAL_TEXT_COLUMNS, LOCATION_TEXT, case_reports
from ..sources.panels import read_panel
from ..sources.tables import read_table
from ..session import cut_lineage
from .geography import compact_gazetteer

SERIES = ("state", "country", "lat", "lon")


# ---------------------------------------------------------------- cells


def global_cells(raw: DataFrame) -> DataFrame:
    """One row per location-day cell as written: the latest delivery (NULL time earliest), then
    the greatest text (NULL lowest).  Header lines are dropped; values are returned unchanged."""
    rows = raw.where(~header_line(GLOBAL_TEXT_COLUMNS))
    cells = latest_per_key(rows, CELL_TEXT, ("received_at", "confirmed"))
    return cells.select(*GLOBAL_COLUMNS)


def read_global_feed(spark: SparkSession, source: str) -> DataFrame:
    """The latest delivery of every cell of the global feed, as text."""
    return global_cells(case_reports(spark, source))


def revised_cells(spark: SparkSession, source: str) -> DataFrame:
    """Cells delivered with more than one distinct value, with their first and final delivery."""
    rows = case_reports(spark, source).where(~header_line(GLOBAL_TEXT_COLUMNS))
    order = F.struct("received_at", "confirmed")
    stats = rows.groupBy(*CELL_TEXT).agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.count_distinct("confirmed") + F.max(F.col("confirmed").isNull().cast("int"))).alias("distinct_values"),
        F.min(order).alias("first"),
        F.max(order).alias("final"),
    )
    return stats.where(F.col("distinct_values") > 1).select(
        *CELL_TEXT,
        "deliveries",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.col("first.confirmed").alias("first_value"),
        F.col("first.received_at").alias("first_received"),
        F.col("final.confirmed").alias("final_value"),
        F.col("final.received_at").alias("final_received"),
    )


# ---------------------------------------------------------------- validation


def _location_columns() -> dict[str, Column]:
    return {
        "c_state": clean_state(F.col("state")),
        "c_country": unquote_name(F.col("country")),
        "c_lat": decimal_in_range(F.col("lat"), -90.0, 90.0),
        "c_lon": decimal_in_range(F.col("lon"), -180.0, 180.0),
    }


def day_dictionary(raw: DataFrame) -> DataFrame:
    """Every day label of a feed with its date, written once.  A feed repeats each label on very many rows.
    ``unusual_day`` repeats the label where a date is usually written otherwise."""
    days = raw.select("day").distinct().withColumn("c_day", day_from_label(F.col("day")))
    unusual = F.when(F.col("day") != F.date_format("c_day", "M/d/yy"), F.col("day"))
    return cut_lineage(days.withColumn("unusual_day", unusual), "clean-days")


def _with_day(raw: DataFrame, days: DataFrame, *more: str) -> DataFrame:
    day = days.select(F.col("day").alias("_day"), "c_day", *more)
    return raw.join(day, F.col("day").eqNullSafe(F.col("_day")), "left").drop("_day")


def _location_number() -> Column:
    """A 64-bit number for a location as written.  That two of a million locations share one has a probability
    of 3 in 100 million."""
    return F.xxhash64(*[part for name in LOCATION_TEXT for part in (F.col(name), F.col(name).isNull())])


def series_list(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Every valid location of a feed as written, with its cleaned series, written once.

    ``location`` is its number, and ``flat_key`` that of its series: the smallest one among the locations that
    clean alike.  The first and last days give the table's day span, the coordinates the points to geocode."""
    locations = _with_day(raw, days).groupBy(*LOCATION_TEXT).agg(F.min("c_day").alias("first_day"), F.max("c_day").alias("last_day"))
    # written first, or Spark would test the names and coordinates of every delivery before grouping them
    cleaned = cut_lineage(locations, "locations").withColumns(_location_columns())
    valid = cleaned.where(valid_name(F.col("c_country")) & F.col("c_lat").isNotNull() & F.col("c_lon").isNotNull())
    out = _keyed(valid).select(
        _location_number().alias("location"), F.col("c_state").alias("state"), F.col("c_country").alias("country"), "lat_key", "lon_key",
        F.col("lat_key").cast("double").alias("lat"), F.col("lon_key").cast("double").alias("lon"), "first_day", "last_day",
    )
    return cut_lineage(out.withColumn("flat_key", F.min("location").over(Window.partitionBy(*KEY))), "panel-series")


def delivered_locations(raw: DataFrame, days: DataFrame) -> DataFrame:
    """The numbers of the locations that have a delivery with a valid day."""
    return _with_day(raw, days).where(F.col("c_day").isNotNull()).select(_location_number().alias("location")).distinct()


def series_and_days(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(series list, day dictionary) of a feed."""
    days = day_dictionary(raw)
    return series_list(raw, days), days


def _cleaned(raw: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Raw rows with c_state, c_country, c_lat, c_lon and c_day (its dictionary is built from ``raw`` when
    not given).  Locations are cleaned row by row: looking them up would move the whole feed."""
    return _with_day(raw.withColumns(_location_columns()), day_dictionary(raw) if days is None else days)


def with_global_checks(raw: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Add cleaned columns (c_state, c_country, c_lat, c_lon, c_day) and ``reason``, the first
    row-level rule a delivery fails (NULL when it passes)."""
    df = _cleaned(raw, days)
    reason = first_failing_rule(
        [
            ("header", header_line(GLOBAL_TEXT_COLUMNS)),
            ("bad_day", F.col("c_day").isNull()),
            ("bad_country", ~valid_name(F.col("c_country"))),
            ("bad_coordinates", F.col("c_lat").isNull() | F.col("c_lon").isNull()),
        ]
    )
    return df.withColumn("reason", reason)


def valid_rows(raw: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Deliveries passing the row-level rules, with their cleaned series key and date."""
    return with_global_checks(raw, days).where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------------- repair

# Series are told apart by text forms of their coordinates: the canonical string of the double (with
# -0.0 folded into 0.0) compares exactly like the double, and unlike a double key it needs no
# normalisation.  Daily rows carry ``flat_key``, one number in place of these four columns.
KEY = ("state", "country", "lat_key", "lon_key")


def _coordinate_key(value: Column) -> Column:
    return (value + F.lit(0.0)).cast("string")


def _keyed(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"lat_key": _coordinate_key(F.col("c_lat")), "lon_key": _coordinate_key(F.col("c_lon"))}
    )


def _series_cells(rows: DataFrame, days: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """One row per cleaned series and day, hash-partitioned by series (``flat_key``).

    ``rows`` are deliveries with the feed's columns.  They move once, by series; the latest delivery per cell
    as written is kept there.  ``value`` is the largest whole-number value among cells that clean alike
    (NULL when none is whole); ``raw_value`` its text.  The columns of ``series`` come along."""
    series = series_list(rows, days) if series is None else series
    own_key = F.col("location") == F.col("flat_key")
    # written first, so that Spark knows how few they are and need not move the feed to look them up
    others = cut_lineage(series.where(~own_key).select("location", F.col("flat_key").alias("shared_key")), "locations-cleaned-alike")
    dated = _with_day(rows.select(*GLOBAL_COLUMNS), days, "unusual_day").where(F.col("c_day").isNotNull())
    keyed = dated.withColumn("location", _location_number()).join(others, "location", "left")
    # the way a cell is written goes along only where its series or date is also written otherwise
    unusual = F.col("shared_key").isNotNull() | F.col("unusual_day").isNotNull()
    moved = keyed.select(
        F.coalesce("shared_key", "location").alias("flat_key"), F.col("c_day").alias("day"),
        F.when(unusual, F.struct("location", "unusual_day")).alias("written"), "received_at", F.col("confirmed").alias("raw_value"),
    ).repartition("flat_key")
    cells = last_per_key(moved, "flat_key", ["day", "written"], ["received_at", "raw_value"])
    valued = cells.select("flat_key", "day", whole_number(F.col("raw_value")).alias("value"), "raw_value")
    merged = last_per_key(valued, "flat_key", ["day"], ["value", "raw_value"])
    # deliveries of locations that are not valid find no series here
    return merged.join(series.where(own_key).drop("location", "first_day", "last_day"), "flat_key")


def repaired_series(rows: DataFrame, series: DataFrame | None = None, days: DataFrame | None = None,
                    only: DataFrame | None = None) -> DataFrame:
    """Present cells of every series with repair columns, before missing days are generated.

    Columns: those of the series, day, value, raw_value, repaired (running maximum of whole values, which
    equals forward filling then raising), new_cases, fill_until (last day this cell's value
    carries over to), first_day, keep (False for a series whose first-day value is missing or bad).
    With ``only``, the ``flat_key`` of some series, the others are left out.
    """
    if series is None:
        series, days = series_and_days(rows)
    elif days is None:
        days = day_dictionary(rows)
    span = series.select(F.struct(F.min("first_day").alias("first"), F.max("last_day").alias("last"))).scalar()
    cells = _series_cells(rows, days, series)
    if only is not None:
        cells = cells.join(only, "flat_key", "left_semi")
    w = Window.partitionBy("flat_key").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repaired = F.max("value").over(running)
    first_day = F.first("day").over(running)
    return cells.withColumns(
        {
            "repaired": repaired,
            "new_cases": repaired - F.coalesce(F.lag(repaired).over(w), F.lit(0)),
            "fill_until": F.coalesce(F.date_sub(F.lead("day").over(w), 1), span["last"]),
            "first_day": first_day,
            "keep": (first_day == span["first"]) & F.first("value").over(running).isNotNull(),
        }
    )


def series_continents(series: DataFrame, places: DataFrame, country_continents: DataFrame) -> DataFrame:
    """The series list with continents, looked up once per distinct coordinate pair, and written once."""
    points = series.select("lat", "lon").distinct()
    located = geo.geocode_points(points, places, country_continents).select("lat", "lon", "continent")
    return cut_lineage(series.join(located, ["lat", "lon"], "left"), "located-series")


def panel_from_rows(rows: DataFrame, series: DataFrame, places: DataFrame, country_continents: DataFrame,
                    days: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """The daily panel of the series in ``rows`` (deliveries with the feed's columns), or of those in ``only``;
    ``series`` is the series list of the whole table and fixes the day span."""
    located = series_continents(series, places, country_continents)
    daily = repaired_series(rows, located, days, only).where("keep").select(
        "state",
        "country",
        "lat",
        "lon",
        "continent",
        F.posexplode(F.sequence(F.col("day"), F.col("fill_until"))).alias("pos", "d"),
        "new_cases",
    )
    return daily.select(
        *SERIES,
        "continent",
        F.col("d").alias("day"),
        F.when(F.col("pos") == 0, F.col("new_cases")).otherwise(F.lit(0).cast("bigint")).alias("new_cases"),
    )


def prepare_panel(raw: DataFrame, places: DataFrame, country_continents: DataFrame) -> DataFrame:
    """The daily panel: state, country, lat, lon, continent, day, new_cases."""
    series, days = series_and_days(raw)
    return panel_from_rows(raw, series, places, country_continents, days)


def prepare_global_panel(spark: SparkSession, source: str) -> DataFrame:
    """Validated, deduplicated, repaired, geocoded daily new cases per location series and day."""
    return prepare_panel(
        case_reports(spark, source),
        compact_gazetteer(spark, source),
        read_table(spark, source, "country_continents"),
    )


def daily_panel(spark: SparkSession, source: str, panel: str | None = None) -> DataFrame:
    """The stored panel at the path ``panel`` or, without one, the panel prepared from the raw feed."""
    return prepare_global_panel(spark, source) if panel is None else read_panel(spark, panel)


# ---------------------------------------------------------------- audits


def global_feed_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Every delivery that preparation discards as invalid, unchanged, with the first rule it
    fails; rows of a series dropped for its first-day value carry 'bad_first_value'."""
    raw = case_reports(spark, source)
    return feed_rejects_of(raw, *series_and_days(raw))


def feed_rejects_of(raw: DataFrame, series: DataFrame, days: DataFrame) -> DataFrame:
    """``global_feed_rejects`` for a feed whose series list and day dictionary are already built."""
    checked = with_global_checks(raw, days).withColumn("location", _location_number())
    dropped = repaired_series(raw, series, days).where(~F.col("keep") & (F.col("day") == F.col("first_day"))).select("flat_key")
    # by location as written, or every delivery's names and coordinates would be cleaned to find its series;
    # written first, so that Spark knows how few they are and need not move the feed for the join
    dropped = cut_lineage(series.join(dropped, "flat_key").select("location", F.lit(True).alias("dropped")), "dropped-locations")
    flagged = checked.join(dropped, "location", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("dropped"), F.lit("bad_first_value")))
    out = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select(*GLOBAL_COLUMNS, "reason")


def repaired_cells(spark: SparkSession, source: str) -> DataFrame:
    """Cells of kept series whose repaired cumulative value differs from the delivered one, or
    whose cell is missing or not a whole number, with the value used instead."""
    present = repaired_series(case_reports(spark, source)).where("keep")
    days = present.select(
        "state",
        "country",
        F.col("lat_key").cast("double").alias("lat"),
        F.col("lon_key").cast("double").alias("lon"),
        "value",
        "raw_value",
        "repaired",
        F.posexplode(F.sequence(F.col("day"), F.col("fill_until"))).alias("pos", "d"),
    )
    own = F.col("pos") == 0
    reason = (
        F.when(~own | F.col("value").isNull(), F.lit("filled"))
        .when(F.col("value") < F.col("repaired"), F.lit("raised"))
    )
    audited = days.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return audited.select(
        *SERIES,
        F.col("d").alias("day"),
        F.when(own, F.col("raw_value")).alias("raw_value"),
        "repaired",
        "reason",
    )
