"""Physical-plan properties: everything stays in built-in expressions, no join degrades to
all pairs, filters and projections reach the Parquet scan, and a survey reads
``observation`` the same number of times however many questions it asks."""

import contextlib
import io
import re

import pytest

from cohortspark.operators import joins
from cohortspark.operators.periods import ehr_events
from cohortspark.operators.quality_report import failing_events
from cohortspark.operators.surveys import survey
from cohortspark.plans import catalog
from cohortspark.plans.common import dataset
from cohortspark.sources.tables import DOMAINS, Cdm

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
              "BroadcastNestedLoopJoin")
# Queries whose result is written or read back from storage have nothing to inspect.
PLANNED = sorted(n for n in catalog.QUERIES if not n.endswith(("_job", "_stream")))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_all_pairs_operators(spark, sf0001, name):
    text = plan_text(catalog.QUERIES[name][0](spark, sf0001))
    found = [p for p in SLOW_PATHS if p in text]
    assert not found, (name, found)


def test_concept_filters_reach_the_scan(spark, sf0001):
    text = plan_text(catalog.QUERIES["concept_events"][0](spark, sf0001))
    for col in ("condition_concept_id", "drug_concept_id", "measurement_concept_id",
                "observation_concept_id"):
        assert re.search(rf"PushedFilters: \[[^\]]*In\({col},", text), col


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(catalog.QUERIES["measurement_quantiles"][0](spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["measurement_concept_id:bigint,value_as_number:double"]


def test_survey_scans_do_not_grow_with_questions(spark, sf0001):
    cdm = dataset(spark, sf0001)

    def observation_scans(df):
        return len(re.findall(r"Location: \w+ \[[^\]]*/observation\.parquet\]", plan_text(df)))

    # One kind of question: one scan, however many questions.
    assert observation_scans(survey(cdm, [7500001])) == 1
    assert observation_scans(survey(cdm, [7500001, 7500002, 7500003, 7500004, 7500005, 7500006])) == 1
    assert observation_scans(survey(cdm, [7620031, 7620011, 7620032])) == 1
    # Both kinds: the requested rows are stored once and both kinds read the stored slice.
    assert observation_scans(survey(cdm, [7500001, 7620031])) == 0
    assert observation_scans(survey(cdm, [7500001, 7500002, 7500003, 7620031, 7620011])) == 0


def _broadcast_subtrees(text: str) -> list[str]:
    """The plan lines under each BroadcastExchange of an indented ``explain()`` tree."""
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            block = []
            for nxt in lines[i + 1:]:
                body = nxt.lstrip(" :|+-")
                if not body or len(nxt) - len(body) <= depth:
                    break
                block.append(nxt)
            out.append("\n".join(block))
    return out


@pytest.mark.parametrize("name", ["concept_set_count", "concept_events", "observation_period",
                                  "ehr_events", "measurement_profile", "string_transform",
                                  "survey_wide", "join_range"])
def test_provenance_tables_are_never_broadcast_by_hint(spark, sf0001, name):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = catalog.QUERIES[name][0](spark, sf0001)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        for block in _broadcast_subtrees(out.getvalue()):
            assert "_ext" not in block, (name, block)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_events_are_dealt_out_in_more_parts_the_more_rows_there_are(spark, monkeypatch):
    """Otherwise the memory of one task grows with the table. The rows are made up."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    events = spark.range(1000).selectExpr("id AS drug_exposure_id", "id % 7 AS person_id", "date'2020-01-01' AS drug_exposure_start_date",
                                          "date'2020-01-02' AS drug_exposure_end_date", "id % 5 AS drug_concept_id")
    cdm = Cdm(spark, frames={
        "drug_exposure": events.union(events.limit(10)), "drug_exposure_ext": spark.range(500).selectExpr("id AS drug_exposure_id", "'EHR site 1' AS src_id"),
        "person": spark.range(6).selectExpr("id AS person_id", "1980L AS year_of_birth"), "concept": spark.range(5).selectExpr("id AS concept_id")})
    ehr, failing = ehr_events(cdm, ["drug"]), failing_events(cdm, DOMAINS["drug"])
    for found, least in (ehr, int(spark.conf.get("spark.sql.shuffle.partitions"))), (failing, spark.sparkContext.defaultParallelism):
        assert re.search(rf"hashpartitioning\(.*, {least + 10}\), REPARTITION_BY_NUM", plan_text(found))
    assert ehr.count() == 500
    assert {r.check_name: r["count"] for r in failing.groupBy("check_name").count().collect()} == {"repeated": 10, "unknown_person": 142}
