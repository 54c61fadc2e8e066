"""Loading delivered event files: declared schema, one row per id, invalid rows set aside.

A delivery may repeat rows (the same event id delivered twice as identical copies) and
may hold invalid rows. Loading keeps one copy per id, splits off rows that break a
rule into a quarantine table with the first rule they break, and writes both tables
atomically (see :mod:`.store`). Returned and quarantined rows together equal the
distinct input rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import replace_table, upsert_table
from .tables import SCHEMAS, domain

PLACEHOLDER_DATE = dt.date(1900, 1, 1)


def read_delivery(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read delivered Parquet files of ``table`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def invalid_reason(domain_name: str):
    """The first rule a row breaks, or null: a placeholder start date, then an end date
    before the start date (for domains that have an end date)."""
    d = domain(domain_name)
    start = F.col(d.start_col)
    reason = F.when(start == F.lit(PLACEHOLDER_DATE), F.lit("placeholder_start"))
    if d.end_col:
        reason = reason.when(F.col(d.end_col) < start, F.lit("end_before_start"))
    return reason


def validate_events(df: DataFrame, domain_name: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: distinct rows by id, split by :func:`invalid_reason`.
    The quarantine table has the input columns plus ``reason``."""
    d = domain(domain_name)
    distinct = df.dropDuplicates([d.id_col]).withColumn("reason", invalid_reason(domain_name))
    clean = distinct.where(F.col("reason").isNull()).drop("reason")
    quarantine = distinct.where(F.col("reason").isNotNull())
    return clean, quarantine


def load_validated(spark: SparkSession, source: str, domain_name: str, out_root: str) -> DataFrame:
    """Read a delivery, write ``<out_root>/<table>`` (clean) and
    ``<out_root>/<table>_quarantine``, and return the stored clean rows."""
    d = domain(domain_name)
    raw = read_delivery(spark, source, d.table)
    clean, quarantine = validate_events(raw, domain_name)
    replace_table(quarantine, f"{out_root}/{d.table}_quarantine")
    return replace_table(clean, f"{out_root}/{d.table}", SCHEMAS[d.table])


def merge_delivery(delivery: DataFrame, table_path: str, domain_name: str) -> DataFrame:
    """Merge a later delivery into a clean table by event id (update or insert);
    replaying the same delivery leaves the table unchanged."""
    d = domain(domain_name)
    return upsert_table(delivery, table_path, [d.id_col])
