"""Dashboard-ready shapes: numbered table rows with typed column descriptors, chart series of
(value, time) points, and map keys.

Row numbers over a global order are assigned without funnelling rows through one task: the
rows are range-partitioned and sorted, tagged with ``monotonically_increasing_id`` (partition
index in the high bits, position in the low bits), written once, and each partition's offset
is the running total of the partition sizes before it - a table with one row per partition.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.calendar import epoch_millis
from ..session import cut_lineage

_POSITION_BITS = 33


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be total for a stable numbering)."""
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    staged = cut_lineage(tagged, "row-index")
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = staged.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = staged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_offset") + pos + F.lit(1)).drop("_rid", "_part", "_offset")


def column_descriptors(df: DataFrame, columns: Sequence[str], number_columns: Sequence[str] | None = None) -> list[dict]:
    """Typed column descriptors ``{"text": name, "type": "string" | "number"}`` in cell order.

    Without ``number_columns`` numeric Spark types are numbers and everything else strings."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if number_columns is None:
        number_columns = [c for c in columns if isinstance(types[c], NumericType)]
    return [{"text": c, "type": "number" if c in number_columns else "string"} for c in columns]


def table_export(df: DataFrame, columns: Sequence[str], order: Sequence[Column | str],
                 number_columns: Sequence[str] | None = None) -> tuple[list[dict], DataFrame]:
    """A dashboard table: descriptors plus rows numbered 1.. in ``order`` with cells in
    descriptor order; DATE cells become ``yyyy-MM-dd`` text."""
    descriptors = column_descriptors(df, columns, number_columns)
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    cells = [F.date_format(c, "yyyy-MM-dd").alias(c) if types[c] == "date" else F.col(c) for c in columns]
    numbered = with_row_index(df.select(*cells), order)
    return descriptors, numbered.select(F.col("row_index").cast("int"), *columns)


def table_payload_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each numbered row as one JSON array of its cells, mixed types kept (``variant``)."""
    return rows.select("row_index", F.to_json(F.array(*[F.col(c).cast("variant") for c in columns])).alias("cells"))


def write_table_export(descriptors: list[dict], rows: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write a dashboard table: descriptors as ``columns.json`` and rows as JSON lines."""
    spark = rows.sparkSession
    spec = json.dumps({"columns": descriptors, "type": "table"})
    spark.createDataFrame([(spec,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/columns")
    table_payload_rows(rows, columns).write.mode("overwrite").json(f"{path}/rows")


def metric_series(df: DataFrame, keys: Sequence[str], day: str, metrics: Sequence[str]) -> DataFrame:
    """One row per key and metric (``target``) with ``datapoints``: (value, time_ms) pairs sorted
    by time.  A series holds one point per period, so its array is bounded by the period count."""
    long = df.select(
        *keys,
        epoch_millis(F.col(day)).alias("time_ms"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("target"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select(*keys, "time_ms", "m.target", "m.value")
    grouped = long.groupBy(*keys, "target").agg(F.sort_array(F.collect_list(F.struct("time_ms", "value"))).alias("pts"))
    return grouped.select(
        *keys,
        "target",
        F.transform("pts", lambda p: F.struct(p["value"].alias("value"), p["time_ms"].alias("time_ms"))).alias("datapoints"),
    )
