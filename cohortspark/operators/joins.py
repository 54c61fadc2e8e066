"""Guarded joins: combine per-person tables without ambiguous columns.

``join`` keys compare with plain equality (nulls never match), the key appears once,
left columns precede right ones, and non-key columns present on both sides get a
suffix on both sides, with a warning. Semi and anti joins return the left columns
only. ``join_between`` adds an inclusive range test to the equality key.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import Cdm

HOWS = {"inner": "inner", "left": "left", "right": "right", "full": "full",
        "semi": "left_semi", "anti": "left_anti"}
# Rows that one task sorts or groups when `spread` deals a table out.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, key: str, rows: int, joined: bool = False) -> DataFrame:
    """``df`` dealt out by ``key`` into parts whose number grows with ``rows``, so that a task which joins or groups by
    ``key`` needs the same memory however large the table is. Meant for keys with few rows each, as event ids are; a
    table that fits one part is left to Spark. Say ``joined`` for both sides of a join."""
    if rows <= ROWS_PER_TASK:
        return df
    # For a join with fewer parts than the session asks for, Spark would deal the rows out once more. Tables of different sizes
    # get different numbers of parts, as a union of equally dealt tables would work on a part of each in the same task.
    spark = df.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions")) if joined else spark.sparkContext.defaultParallelism
    return df.repartition(least + rows // ROWS_PER_TASK, key)


class ColumnCollisionWarning(UserWarning):
    """Both sides of a join carry a non-key column of the same name."""


def _keys(x: DataFrame, y: DataFrame, by) -> tuple[list[str], DataFrame]:
    """Left key names, and the right side with its keys renamed to them."""
    if by is None:
        keys = [c for c in x.columns if c in y.columns]
        if not keys:
            raise ValueError("no shared columns to join on; pass by=")
        return keys, y
    if isinstance(by, str):
        by = [by]
    if isinstance(by, Mapping):
        for left, right in by.items():
            if left not in x.columns or right not in y.columns:
                raise ValueError(f"join key {left!r} = {right!r} is missing on one side")
        y = y.withColumnsRenamed({r: l for l, r in by.items() if l != r})
        return list(by), y
    keys = list(by)
    for k in keys:
        if k not in x.columns or k not in y.columns:
            raise ValueError(f"join key {k!r} is missing on one side")
    return keys, y


def join(x: DataFrame | str, y: DataFrame | str, how: str = "inner", by=None,
         suffix: Sequence[str] = ("_x", "_y"), cdm: Cdm | None = None, hot_right: bool = False) -> DataFrame:
    """Join ``x`` to ``y`` on ``by`` (shared names when None, a list, or a mapping of
    left name to right name). ``how`` is inner, left, right, full, semi or anti.

    A table of the dataset ``cdm`` can be given by its name. ``hot_right`` is for left joins where a few keys hold
    very many rows of ``y``, which Spark can't split in an outer join: matches then come from an inner join, and the other
    rows of ``x`` are added to them. It reads both sides twice."""
    if isinstance(x, str) or isinstance(y, str):
        if cdm is None:
            raise ValueError("tables given by name need cdm=")
        x, y = (cdm.existing_table(t) if isinstance(t, str) else t for t in (x, y))
    if how not in HOWS:
        raise ValueError(f"unknown join type {how!r}; expected one of {sorted(HOWS)}")
    keys, y = _keys(x, y, by)
    if how in ("semi", "anti"):
        return x.join(y.select(*keys), keys, HOWS[how]).select(*x.columns)
    shared = [c for c in x.columns if c in y.columns and c not in keys]
    if shared:
        warnings.warn(f"columns {shared} are on both sides of the join; renamed with "
                      f"suffixes {tuple(suffix)}", ColumnCollisionWarning, stacklevel=2)
        x = x.withColumnsRenamed({c: c + suffix[0] for c in shared})
        y = y.withColumnsRenamed({c: c + suffix[1] for c in shared})
    if how == "left" and hot_right:
        matched = x.join(y, keys, "inner")
        missing = x.join(y.select(*keys).distinct(), keys, "left_anti").select(*x.columns)
        return matched.unionByName(missing, allowMissingColumns=True)
    return x.join(y, keys, HOWS[how])


def join_all(frames: Sequence[DataFrame], how: str = "left", by=None) -> DataFrame:
    """Fold :func:`join` over several tables, each time on the shared columns by default."""
    out = frames[0]
    for f in frames[1:]:
        out = join(out, f, how, by)
    return out


def join_between(x: DataFrame, y: DataFrame, by: str | Sequence[str], value: str,
                 lower: str | None, upper: str | None, how: str = "inner") -> DataFrame:
    """Equality on ``by`` plus ``x.lower <= y.value <= x.upper`` (inclusive); a bound given as None is open.

    ``how="left"`` keeps every ``x`` row, with nulls for ``y`` when none matches. The
    matched part is an inner join (either side may be split when a key is hot), stored once; the
    unmatched ``x`` rows are added back with an anti join.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if how not in ("inner", "left"):
        raise ValueError("join_between supports how='inner' or 'left'")
    yr = y.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [F.col(k) == F.col(f"__r_{k}") for k in keys]
    if lower is not None:
        cond.append(F.col(value) >= F.col(lower))
    if upper is not None:
        cond.append(F.col(value) <= F.col(upper))
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    y_cols = [c for c in y.columns if c not in keys]
    matched = x.join(yr, on, "inner").select(*x.columns, *y_cols)
    if how == "inner":
        return matched
    matched = materialize(matched)
    xk = x.withColumn("__row", F.struct(*x.columns))
    hit = matched.select(F.struct(*x.columns).alias("__row")).distinct()
    missing = xk.join(hit, "__row", "left_anti").drop("__row")
    nulls = [F.lit(None).cast(y.schema[c].dataType).alias(c) for c in y_cols]
    return matched.unionByName(missing.select(*x.columns, *nulls))
