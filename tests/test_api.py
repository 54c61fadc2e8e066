"""Behaviour at the API surface: warnings, argument errors, and equal results for a cohort
given as local rows or as a query over the tables."""

import warnings

import pytest
from pyspark.sql import functions as F

from cohortspark import Cdm
from cohortspark.operators.concept_sets import concept_set
from cohortspark.operators.joins import ColumnCollisionWarning, join
from cohortspark.operators.periods import observation_period
from cohortspark.operators.surveys import survey
from cohortspark.plans.io_queries import restrict_to_cohort

T2D = [7100005, 7100006, 7100007]


def test_concept_set_without_cohort_warns_and_covers_everyone(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    with pytest.warns(UserWarning, match="no cohort"):
        counts = concept_set(cdm, T2D, domains=["condition"], output="count")
    with pytest.warns(UserWarning, match="ignoring the date columns"):
        concept_set(cdm, T2D, start_date="d", domains=["condition"], output="count")
    people = cdm.table("person").count()
    assert counts.count() == people
    assert counts.select("concept_set").distinct().count() > 1


def test_local_and_query_cohorts_give_the_same_events(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    lazy = (cdm.table("ds_survey").groupBy("person_id")
            .agg(F.to_date(F.min("survey_datetime")).alias("start"))
            .withColumn("end", F.date_add("start", 365)))
    local = spark.createDataFrame([tuple(r) for r in lazy.collect()], "person_id bigint, start date, end date")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        for output in ("all", "count", "indicator"):
            a = concept_set(cdm, T2D, lazy, "start", "end", ["condition"], output=output)
            b = concept_set(cdm, T2D, local, "start", "end", ["condition"], output=output)
            assert a.columns == b.columns
            assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    cols = concept_set(cdm, T2D, local, "start", "end", ["condition"], output="all").columns
    assert cols == ["person_id", "concept_date", "concept_id", "concept_name", "concept_domain",
                    "start", "end"]


def test_cohort_without_person_id_is_an_error(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    bad = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError, match="person_id"):
        survey(cdm, [7500001], cohort=bad)
    with pytest.raises(ValueError, match="person_id"):
        concept_set(cdm, T2D, bad, domains=["condition"])


def test_observation_period_for_one_person(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    one = cdm.table("person").select("person_id").orderBy("person_id").limit(1)
    rows = observation_period(cdm, cohort=one.unionByName(one)).collect()
    assert len(rows) == 1 and rows[0]["person_id"] == one.first()["person_id"]


def test_join_warns_on_shared_columns_and_keeps_keys_once(spark):
    x = spark.createDataFrame([(1, "a", 10)], "person_id bigint, site string, n bigint")
    y = spark.createDataFrame([(1, "b", 20), (2, "c", 30)], "person_id bigint, site string, m bigint")
    with pytest.warns(ColumnCollisionWarning):
        out = join(x, y, "left", by="person_id")
    assert out.columns == ["person_id", "site_x", "n", "site_y", "m"]
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        semi = join(y, x, "semi", by="person_id")
    assert semi.columns == y.columns and semi.count() == 1


def test_cohort_as_list_equals_cohort_as_table(spark, sf0001):
    m = Cdm(spark, sf0001).table("measurement").select("measurement_id", "person_id")
    ids = [r[0] for r in m.select("person_id").distinct().orderBy("person_id").limit(25).collect()]
    table = spark.createDataFrame([(i,) for i in ids + ids], "person_id bigint")
    a = sorted(map(tuple, restrict_to_cohort(m, ids).collect()))
    b = sorted(map(tuple, restrict_to_cohort(m, table).collect()))
    assert a == b and len(a) > 0


def test_command_line_runs_a_query_into_a_new_folder(spark, sf0001, scratch):
    import os

    from cohortspark.__main__ import main
    from cohortspark.plans import catalog
    out = os.path.join(scratch, "index_dates")
    assert main(["index_date", sf0001, out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, catalog.QUERIES["index_date"][0](spark, sf0001).collect()))
    with pytest.raises(Exception):
        main(["index_date", sf0001, out])  # never overwrites
    with pytest.raises(SystemExit):
        main(["no_such_query", sf0001, out])


def test_storing_windows_does_not_change_results(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    cohort = cdm.table("ds_survey").select("person_id", F.to_date("survey_datetime").alias("d"))
    for output in ("all", "count"):
        stored = concept_set(cdm, T2D, cohort, "d", None, ["condition"], output=output)
        lazy = concept_set(cdm, T2D, cohort, "d", None, ["condition"], output=output, store_windows=False)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, lazy.collect()), key=str)
