"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str, sql: str):
    """``(columns, rows)`` of a DuckDB query with every Parquet table of ``root`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def ordered(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, root: str, sql: str) -> None:
    cols = sdf.columns
    got = ordered(tuple(r) for r in sdf.collect())
    ecols, erows = duck(root, sql)
    assert ecols == cols, (ecols, cols)
    expected = ordered(erows)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
