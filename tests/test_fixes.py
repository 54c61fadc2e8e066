"""Hand-computed cases: exact number text, eras of equal episodes, unit names, reruns of a cohort,
null answer codes, missing event tables, open ranges and texts that look like a null mark. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.answers import number_as_text
from cohortspark.operators.cohorts import collapse_eras
from cohortspark.plans.cohort_queries import write_cohort_table
from cohortspark.operators.concept_sets import concept_events, concept_set
from cohortspark.operators.joins import join_between
from cohortspark.operators.surveys import answer_rows
from cohortspark.sources.files import export_csv, import_csv
from cohortspark.sources.tables import SCHEMAS, Cdm
from cohortspark.streaming.incremental import table_stream


@pytest.mark.parametrize("number,text", [
    (0.00012345678901234, "0.00012345678901234"), (1e-13, "0.0000000000001"), (1e27, "1" + "0" * 27), (-2.5e-7, "-0.00000025"),
    (12345678.9, "12345678.9"), (3.0, "3"), (0.5, "0.5"), (15e9, "15000000000"), (None, None)])
def test_numbers_keep_all_digits(spark, number, text):
    row = spark.createDataFrame([(number,)], "x double").select(number_as_text(F.col("x"))).first()
    assert row[0] == text


def test_equal_episodes_share_an_era(spark):
    rows = [(1, "2020-01-01", "2020-01-02")] + [(1, "2020-03-01", "2020-04-01")] * 5
    episodes = spark.createDataFrame(rows, "person_id long, s string, e string").selectExpr(
        "person_id", "date(s) AS start_date", "date(e) AS end_date")
    eras = collapse_eras(episodes).orderBy("era_start").collect()
    assert [(str(r.era_start), str(r.era_end), r.n) for r in eras] == [("2020-01-01", "2020-01-02", 1), ("2020-03-01", "2020-04-01", 5)]


def test_a_rerun_that_finds_nobody_removes_the_old_episodes(spark, scratch):
    columns = "cohort_definition_id long, person_id long, s string"
    episodes = spark.createDataFrame([(17, 1, "2020-01-01"), (18, 2, "2020-01-01")], columns).selectExpr(
        "cohort_definition_id", "person_id", "date(s) AS cohort_start_date", "date(s) AS cohort_end_date")
    write_cohort_table(episodes, f"{scratch}/cohort", [17, 18])
    left = write_cohort_table(episodes.limit(0), f"{scratch}/cohort", [17])
    assert [r.cohort_definition_id for r in left.collect()] == [18]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_folders_of_part_files(spark, sf0001, scratch, parts):
    spark.read.parquet(f"{sf0001}/measurement.parquet").repartition(parts).write.parquet(f"{scratch}/measurement.parquet")
    query = (table_stream(spark, scratch, "measurement").writeStream.format("memory").queryName(f"rows{parts}")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"rows{parts}").count() == spark.read.parquet(f"{sf0001}/measurement.parquet").count()


def test_texts_like_the_null_mark_survive_csv(spark, scratch):
    texts = ["\\N", "\\\\N", "N", "\\N\n", "a\\N", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    export_csv(df, f"{scratch}/texts")
    back = {r.i: r.t for r in import_csv(spark, f"{scratch}/texts", "i int, t string").collect()}
    assert back == dict(enumerate(texts))


def test_a_missing_event_table_is_named(spark):
    person = spark.createDataFrame([(1,)], "person_id long")
    cdm = Cdm(spark, frames={"person": person, "condition_occurrence": spark.createDataFrame([], SCHEMAS["condition_occurrence"])})
    for search in (lambda: concept_events(cdm, [100]), lambda: concept_set(cdm, [100], cohort=person)):
        with pytest.raises(ValueError, match="drug_exposure"):
            search()


def test_a_null_code_stays_null_without_numbers(spark):
    fields = [f.split()[0] for f in SCHEMAS["observation"].split(",")]
    row = {"observation_id": 1, "person_id": 1, "observation_source_concept_id": 7, "value_as_number": 3.0}
    observation = spark.createDataFrame([tuple(row.get(f) for f in fields)], SCHEMAS["observation"])
    cdm = Cdm(spark, frames={"observation": observation, "concept": spark.createDataFrame([], SCHEMAS["concept"])})
    assert answer_rows(cdm, [7], clean_answers=False, recode=True, numbers=False).first().answer is None
    assert answer_rows(cdm, [7], clean_answers=False, recode=True).first().answer == "3"


def test_ranges_may_be_open(spark):
    x = spark.createDataFrame([(1, 5), (1, 9), (2, 1)], "k int, low int")
    y = spark.createDataFrame([(1, 4), (1, 7)], "k int, v int")
    rows = join_between(x, y, "k", "v", "low", None, how="left").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 5, 7), (1, 9, None), (2, 1, None)]
