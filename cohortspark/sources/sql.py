"""User SQL over dataset tables, and small local lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Cdm


def run_sql(cdm: Cdm, text: str, args: Mapping | None = None,
            tables: Sequence[str] = ()) -> DataFrame:
    """Run Spark SQL whose text names dataset tables as ``{name}`` and parameters as
    ``:name``. Parameters are bound, never pasted into the text; the result is a lazy
    DataFrame that composes with further operators."""
    names = set(tables)
    for name in list(names):
        if "{" + name + "}" not in text:
            raise ValueError(f"table {name!r} is not referenced as {{{name}}} in the query")
    frames = {n: cdm.table(n) for n in names}
    return cdm.spark.sql(text, args=dict(args or {}), **frames)


# Longest local lookup hinted for broadcast; a longer one is joined by shuffle.
MAX_LOOKUP_ROWS = 2_000_000


def lookup_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A typed local table. Its size is the number of ``rows`` the caller holds, so it is
    hinted for broadcast when that is at most :data:`MAX_LOOKUP_ROWS`."""
    rows = list(rows)
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= MAX_LOOKUP_ROWS else df
