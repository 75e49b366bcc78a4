"""Compare a Spark result with the same question answered by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(source: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def normalise(df: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> list[tuple]:
    rows = []
    flags = [c in date_columns for c in columns]
    for rec in df[columns].itertuples(index=False, name=None):
        values = []
        for v, is_date in zip(rec, flags):
            v = _norm_value(v)
            if is_date and isinstance(v, datetime.datetime):
                v = v.date()
            values.append(v)
        rows.append(tuple(values))
    return rows


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    columns = list(spark_df.columns)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = normalise(spark_df.toPandas(), columns, dates)
    exp = normalise(expected, columns, dates)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel=rel) for a, b in zip(g, e)), f"{g} != {e}"
