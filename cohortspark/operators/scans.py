"""Running (prefix) computations over each key's rows, split into ordered chunks.

A window partitioned by person alone sends every row of a person to one task, and a
few people hold thousands of rows (one may hold a large share of a table). These
helpers split each key's ordered rows into chunks: the running value inside a chunk is
a window over ``(key, chunk)``, the value carried in from earlier chunks comes from a
per-chunk summary (one row per key and chunk, small) scanned per key, and the two are
combined. The result equals a single window over the key's whole history.

:func:`range_chunks` makes the chunks: the rows are range partitioned on the key and the
ordering columns, so a hot key's rows spread over many balanced partitions, and the
partition number is monotone in the order within each key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize


def range_chunks(df: DataFrame, key: Sequence[str], order: Sequence[str],
                 out: str = "__chunk") -> DataFrame:
    """``df`` with ``out`` = its range partition over ``(key, order)``, stored once.

    The number of ranges is the session's ``spark.sql.shuffle.partitions`` (given
    explicitly, so adaptive execution does not merge them). Range partitioning keeps
    equal sort keys together and assigns contiguous ranges, so
    ``out`` is monotone in ``order`` within each key, while a key with very many rows
    spans several partitions. The assignment is stored so every later read of it agrees
    even when a task is retried (range bounds come from a sample).
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(parts, *key, *order)
                       .withColumn(out, F.spark_partition_id()))


def _chunk_windows(key: Sequence[str], chunk: str, order: Sequence[Column]):
    within = (Window.partitionBy(*key, chunk).orderBy(*order))
    across = (Window.partitionBy(*key).orderBy(chunk)
              .rowsBetween(Window.unboundedPreceding, -1))
    return within, across


def running_max_before(df: DataFrame, key: Sequence[str], chunk: str,
                       order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: max of ``value`` over the key's rows strictly before each row.

    Rows are ordered by ``chunk`` and then ``order``; ``chunk`` must be monotone in
    ``order`` (e.g. from :func:`range_chunks`).
    """
    within, across = _chunk_windows(key, chunk, order)
    inner = F.max(value).over(within.rowsBetween(Window.unboundedPreceding, -1))
    summary = (df.groupBy(*key, chunk).agg(F.max(value).alias("__cmax"))
               .withColumn("__carry", F.max("__cmax").over(across))
               .drop("__cmax"))
    return (df.withColumn("__inner", inner)
            .join(summary, [*key, chunk], "left")
            .withColumn(out, F.greatest("__inner", "__carry"))
            .drop("__inner", "__carry"))


def running_sum(df: DataFrame, key: Sequence[str], chunk: str, order: Sequence[Column],
                value: str, out: str) -> DataFrame:
    """Add ``out``: sum of ``value`` over the key's rows up to and including each row."""
    within, across = _chunk_windows(key, chunk, order)
    inner = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))
    summary = (df.groupBy(*key, chunk).agg(F.sum(value).alias("__csum"))
               .withColumn("__carry", F.sum("__csum").over(across))
               .drop("__csum"))
    return (df.withColumn("__inner", inner)
            .join(summary, [*key, chunk], "left")
            .withColumn(out, F.col("__inner") + F.coalesce(F.col("__carry"), F.lit(0)))
            .drop("__inner", "__carry"))


def next_non_null(df: DataFrame, key: Sequence[str], chunk: str, order: Sequence[str],
                  values: Mapping[str, str]) -> DataFrame:
    """Add a column per entry of ``values`` (source column -> output name): the row's value if set,
    else the nearest non-null one after it."""
    order_cols = [F.col(c) for c in order]
    # Rows are walked from the last to the first: Spark extends a frame that begins at the first row it sees, but
    # computes one that reaches to the last row anew for every row.
    within = Window.partitionBy(*key, chunk).orderBy(*[c.desc() for c in order_cols]).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*key).orderBy(F.desc(chunk)).rowsBetween(Window.unboundedPreceding, -1)
    firsts, carries = [], {}
    for i, value in enumerate(values):
        rank = F.when(F.col(value).isNotNull(), F.struct(*order_cols))
        firsts.append(F.min_by(value, rank).alias(f"__first{i}"))
        carries[f"__carry{i}"] = F.last(f"__first{i}", ignorenulls=True).over(after)
    summary = df.groupBy(*key, chunk).agg(*firsts).select(*key, chunk, *[c.alias(name) for name, c in carries.items()])
    inner = {f"__inner{i}": F.last(value, ignorenulls=True).over(within) for i, value in enumerate(values)}
    filled = [F.coalesce(f"__inner{i}", f"__carry{i}").alias(out) for i, out in enumerate(values.values())]
    return df.withColumns(inner).join(summary, [*key, chunk], "left").select(*df.columns, *filled)


def last_non_null(df: DataFrame, key: Sequence[str], chunk: str, order: Sequence[str],
                  value: str, out: str) -> DataFrame:
    """Add ``out``: the row's ``value`` if set, else the last non-null one before it."""
    order_cols = [F.col(c) for c in order]
    within, across = _chunk_windows(key, chunk, order_cols)
    inner = F.last(value, ignorenulls=True).over(
        within.rowsBetween(Window.unboundedPreceding, 0))
    rank = F.when(F.col(value).isNotNull(), F.struct(*order_cols))
    summary = (df.groupBy(*key, chunk).agg(F.max_by(value, rank).alias("__clast"))
               .withColumn("__carry", F.last("__clast", ignorenulls=True).over(across))
               .drop("__clast"))
    return (df.withColumn("__inner", inner)
            .join(summary, [*key, chunk], "left")
            .withColumn(out, F.coalesce("__inner", "__carry"))
            .drop("__inner", "__carry"))
