"""Durable tables and file exchange on built rows: versioned writes, idempotent merges,
partition replacement, stored results and CSV round trips.

The rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from cohortspark.sources.files import export_csv, import_csv
from cohortspark.sources.store import (has_table, is_stored, materialize, read_table,
                                       replace_partitions, replace_table, upsert_table)

SCHEMA = "id bigint, part bigint, value string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="cohortspark-store-")


def test_replace_and_upsert_are_versioned_and_idempotent(spark, folder):
    path = os.path.join(folder, "t")
    assert not has_table(spark, path)
    base = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], SCHEMA)
    assert rows_of(replace_table(base, path, SCHEMA)) == [(1, 1, "a"), (2, 1, "b"), (3, 2, "c")]
    # A delivery updates id 2 (sent twice, identical) and inserts id 4.
    delivery = spark.createDataFrame([(2, 1, "B"), (2, 1, "B"), (4, 2, "d")], SCHEMA)
    first = rows_of(upsert_table(delivery, path, ["id"], SCHEMA))
    assert first == [(1, 1, "a"), (2, 1, "B"), (3, 2, "c"), (4, 2, "d")]
    assert rows_of(upsert_table(delivery, path, ["id"], SCHEMA)) == first
    assert rows_of(read_table(spark, path, SCHEMA)) == first


def test_replace_partitions_keeps_the_others(spark, folder):
    path = os.path.join(folder, "cohorts")
    start = spark.createDataFrame([(1, 17, "old"), (2, 17, "old"), (3, 18, "keep")], SCHEMA)
    replace_partitions(start, path, "part", SCHEMA)
    fresh = spark.createDataFrame([(9, 17, "new")], SCHEMA)
    once = rows_of(replace_partitions(fresh, path, "part", SCHEMA).select("id", "part", "value"))
    assert once == [(3, 18, "keep"), (9, 17, "new")]
    again = rows_of(replace_partitions(fresh, path, "part", SCHEMA).select("id", "part", "value"))
    assert again == once


def test_materialize_stores_once(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    stored = materialize(df)
    assert is_stored(stored) and not is_stored(df)
    assert materialize(stored) is stored
    assert rows_of(stored) == rows_of(df)


def test_csv_round_trip_keeps_nulls_quotes_text_and_long_ids(spark, folder):
    schema = "id bigint, day date, text string"
    rows = [
        (9_007_199_254_740_993, dt.date(2020, 2, 29), ""),        # beyond 53 bits; empty text
        (2, None, None),
        (3, dt.date(2021, 1, 1), 'a "quoted", comma'),
        (4, dt.date(2021, 1, 2), "line one\nline two"),
        (5, dt.date(2021, 1, 3), "  blanks kept  "),
        (6, dt.date(2021, 1, 4), "Ça va – 東京"),
    ]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(folder, "export")
    export_csv(df, out)
    assert rows_of(import_csv(spark, out, schema, pattern="*.csv")) == sorted(rows)
    with pytest.raises(Exception):
        export_csv(df, out)  # an existing folder is never overwritten by default
