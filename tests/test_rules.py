"""Hand-computed cases for the rules the operators implement, on small rows built here.

The people, events and answers below are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.answers import clean_answer_code, number_as_text
from cohortspark.operators.cohorts import collapse_eras, generate_cohort
from cohortspark.operators.concept_sets import concept_set
from cohortspark.operators.periods import observation_period
from cohortspark.operators.surveys import survey
from cohortspark.sources.tables import SCHEMAS, Cdm
from cohortspark.streaming.incremental import event_stream, measurement_spans_stream

D = dt.date


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_answer_codes_lose_their_prefix(spark):
    codes = ["PMI_Skip", "a_b_c", "a_b_", "a_", "_a", "cope_a_2", "SDOH_3", "Woman", None,
             "GenderIdentity_NonBinary"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(clean_answer_code(F.col("code"))).collect()]
    assert got == ["Skip", "c", "b_", None, None, "cope_a_2", "SDOH_3", "Woman", None, "NonBinary"]


def test_numbers_as_text(spark):
    df = spark.createDataFrame([(5.0,), (2.5,), (1e7,), (None,), (-3.0,)], "x double")
    got = [r[0] for r in df.select(number_as_text(F.col("x"))).collect()]
    assert got == ["5", "2.5", "10000000", None, "-3"]


@pytest.fixture()
def small_cdm(spark):
    person = frame(spark, "person", [(p, 8532, 1980, None, None, 0, None, None, f"p{p}") for p in (1, 2, 3)])
    cond = frame(spark, "condition_occurrence", [
        (10, 1, 100, D(2020, 1, 1), None, 0, "A", None),
        (11, 1, 100, D(2020, 1, 1), None, 0, "A", None),   # same day, same concept: counts once
        (12, 1, 100, D(2020, 1, 31), None, 0, "A", None),  # on the window end: inside
        (13, 1, 100, D(2020, 2, 1), None, 0, "A", None),   # a day after: outside
        (14, 1, 200, D(2020, 1, 5), None, 0, "B", None),   # another concept, not asked
        (15, 2, 100, D(2020, 1, 1), None, 0, "A", None),   # person 2 has a null window start
        (16, 3, 101, D(2019, 12, 31), None, 0, "A", None),  # a day before the window
        (16, 3, 101, D(2019, 12, 31), None, 0, "A", None),  # delivered twice
    ])
    concept = spark.createDataFrame(
        [(100, "Diagnosis A", "Condition", "V", "C", "S", "A", D(2000, 1, 1), D(2099, 1, 1))],
        SCHEMAS["concept"])
    return Cdm(spark, frames={"person": person, "condition_occurrence": cond, "concept": concept})


def test_concept_set_windows_are_inclusive_and_null_bounds_match_nothing(spark, small_cdm):
    cohort = spark.createDataFrame(
        [(1, D(2020, 1, 1), D(2020, 1, 31)), (1, D(2020, 1, 1), D(2020, 1, 31)),
         (2, None, D(2020, 12, 31)), (3, D(2020, 1, 1), D(2020, 12, 31))],
        "person_id bigint, s date, e date")
    counts = concept_set(small_cdm, [100, 101], cohort, "s", "e", ["condition"], output="count",
                         concept_set_name="n")
    got = sorted(tuple(r) for r in counts.collect())
    # Repeated cohort rows are one window; person 1 has two distinct event days inside.
    assert got == [(1, D(2020, 1, 1), D(2020, 1, 31), 2), (2, None, D(2020, 12, 31), 0),
                   (3, D(2020, 1, 1), D(2020, 12, 31), 0)]
    flags = concept_set(small_cdm, [100, 101], cohort, "s", "e", ["condition"], output="indicator",
                        min_n=2)
    assert sorted((r[0], r[3]) for r in flags.collect()) == [(1, 1), (2, 0), (3, 0)]
    rows = concept_set(small_cdm, [100, 101], cohort, "s", "e", ["condition"], output="all")
    got = sorted(((r["person_id"], r["concept_date"], r["concept_id"], r["concept_name"])
                  for r in rows.collect()), key=str)
    assert got == sorted([(1, D(2020, 1, 1), 100, "Diagnosis A"), (1, D(2020, 1, 31), 100, "Diagnosis A"),
                          (2, None, None, None), (3, None, None, None)], key=str)


def test_concept_set_rejects_bad_arguments(spark, small_cdm):
    cohort = spark.createDataFrame([(1, "2020-01-01")], "person_id bigint, s string")
    with pytest.raises(TypeError):
        concept_set(small_cdm, [100], cohort, "s", None, ["condition"])
    with pytest.raises(ValueError):
        concept_set(small_cdm, [100], cohort, None, None, ["nowhere"])
    with pytest.raises(ValueError):
        concept_set(small_cdm, [100], cohort, None, None, ["condition"], output="sum")


def test_observation_period_spans_first_start_to_last_start_or_end(spark):
    cond = frame(spark, "condition_occurrence", [
        (1, 1, 5, D(2015, 3, 1), D(2016, 1, 1), 0, "x", None),
        (2, 1, 5, D(2012, 1, 1), None, 0, "x", None),   # no EHR provenance: ignored
        (3, 2, 5, D(2018, 1, 1), D(2017, 1, 1), 0, "x", None),  # end before start
    ])
    drug = spark.createDataFrame([(7, 1, 9, D(2014, 6, 1), None, None, None, None, "d")],
                                 SCHEMAS["drug_exposure"])
    ext = {
        "condition_occurrence_ext": spark.createDataFrame(
            [(1, "EHR site 1"), (2, "PPI/PM"), (3, " ehr SITE 2")], "condition_occurrence_id bigint, src_id string"),
        "drug_exposure_ext": spark.createDataFrame([(7, "ehr site 9")], "drug_exposure_id bigint, src_id string"),
    }
    person = frame(spark, "person", [(p, 0, 1970, None, None, 0, None, None, "x") for p in (1, 2, 3)])
    cdm = Cdm(spark, frames={"person": person, "condition_occurrence": cond, "drug_exposure": drug, **ext})
    got = sorted(tuple(r) for r in observation_period(cdm, domains=("condition", "drug")).collect())
    # Person 2's only row has a leading blank in its provenance, so it is not EHR data.
    assert got == [(1, D(2014, 6, 1), D(2016, 1, 1)), (2, None, None), (3, None, None)]


def test_eras_merge_overlapping_and_nearby_episodes(spark):
    episodes = spark.createDataFrame([
        (1, D(2020, 1, 1), D(2020, 1, 10)),
        (1, D(2020, 1, 5), D(2020, 1, 8)),    # inside the first
        (1, D(2020, 1, 15), D(2020, 2, 1)),   # 5 days after: merged with gap 7
        (1, D(2020, 2, 20), D(2020, 2, 20)),  # 19 days after: a new era
        (2, D(2021, 5, 1), D(2021, 5, 1)),
    ], "person_id bigint, start_date date, end_date date")
    got = sorted(tuple(r) for r in collapse_eras(episodes, gap_days=7).collect())
    assert got == [(1, D(2020, 1, 1), D(2020, 2, 1), 3), (1, D(2020, 2, 20), D(2020, 2, 20), 1),
                   (2, D(2021, 5, 1), D(2021, 5, 1), 1)]


def test_unknown_definition_fields_are_errors(spark, small_cdm):
    with pytest.raises(ValueError):
        generate_cohort(small_cdm, {"id": 1, "entry": {"concepts": [{"concept_id": 100}]},
                                    "washout": 30})
    with pytest.raises(ValueError):
        generate_cohort(small_cdm, {"entry": {"concepts": [{"concept_id": 100}]}})


def _obs(oid, person, day, question, answer_id, code, number=None):
    return (oid, person, 0, day, dt.datetime.combine(day, dt.time()), number, None, None, None, None,
            code or "x", question, answer_id, code)


def test_family_history_ladder(spark, sf0001):
    # Type 2 diabetes, self (7620031): specific questions 7520011/7520012, overall 7510002.
    rows = [
        _obs(1, 1, D(2020, 1, 1), 7520011, 7620032, "endocrine_type2diabetes_mother"),
        _obs(2, 1, D(2021, 1, 1), 7520012, 7620031, "endocrine_type2diabetes_self"),  # Yes wins
        _obs(3, 2, D(2020, 1, 1), 7520011, 903096, "PMI_Skip"),
        _obs(4, 2, D(2020, 1, 2), 7520011, 7620041, "endocrine_hypothyroidism_self"),  # real answer: No
        _obs(5, 3, D(2020, 1, 1), 7510002, 903079, "PMI_PreferNotToAnswer"),  # overall only
        _obs(6, 3, D(2020, 1, 1), 7510002, 903096, "PMI_Skip"),
        _obs(7, 4, D(2020, 1, 1), 7510002, 7610004, "endocrine_condition_hypothyroidism"),  # overall: No
        _obs(8, 5, D(2020, 1, 1), 7520011, 903087, "PMI_DontKnow"),
        _obs(8, 5, D(2020, 1, 1), 7520011, 903087, "PMI_DontKnow"),  # delivered twice
    ]
    person = frame(spark, "person", [(p, 0, 1970, None, None, 0, None, None, "x") for p in range(1, 7)])
    cdm = Cdm(spark, sf0001, {"observation": frame(spark, "observation", rows), "person": person})
    got = {r[0]: (r[1], r[2]) for r in survey(cdm, [7620031], question_output=["t2d"]).collect()}
    assert got == {1: ("Yes", D(2021, 1, 1)), 2: ("No", D(2020, 1, 2)),
                   3: ("PreferNotToAnswer", D(2020, 1, 1)), 4: ("No", D(2020, 1, 1)),
                   5: ("DontKnow", D(2020, 1, 1)), 6: (None, None)}


def test_regular_answers_join_same_day_and_take_the_greatest(spark, sf0001):
    rows = [
        _obs(1, 1, D(2020, 1, 1), 7500003, 7600023, "WhatRaceEthnicity_Black"),
        _obs(2, 1, D(2020, 1, 1), 7500003, 7600021, "WhatRaceEthnicity_White"),
        _obs(3, 1, D(2020, 1, 1), 7500006, None, None, 7.0),
        _obs(4, 2, D(2020, 1, 1), 7500004, 7600034, "SDOH_4"),  # relabelled from the vocabulary
        _obs(5, 2, D(2021, 1, 1), 7500003, 7600022, "WhatRaceEthnicity_Asian"),
    ]
    person = frame(spark, "person", [(p, 0, 1970, None, None, 0, None, None, "x") for p in (1, 2)])
    cdm = Cdm(spark, sf0001, {"observation": frame(spark, "observation", rows), "person": person})
    df = survey(cdm, [7500003, 7500006, 7500004])
    assert df.columns == ["person_id", "race_what", "alcohol_drinks_per_week", "sdoh_neighborhood_safe",
                          "race_what_date", "alcohol_drinks_per_week_date", "sdoh_neighborhood_safe_date"]
    got = {r[0]: tuple(r[1:4]) for r in df.collect()}
    assert got == {1: ("Black,White", "7", None), 2: ("Asian", None, "Agree  ")}


def test_measurement_spans_survive_restart_with_late_and_repeated_rows(spark):
    # Provenance is static; measurements arrive in two deliveries, the second holding an
    # older (late) row and a repeat of a first-delivery row.
    ext = spark.createDataFrame([(i, "EHR site 1") for i in range(1, 6)] + [(6, "PPI/PM")],
                                "measurement_id bigint, src_id string")
    cdm = Cdm(spark, frames={"measurement_ext": ext})

    def m(mid, person, day):
        return (mid, person, 1, day, None, None, 1.0, None, None, None, None, "x", None)

    first = [m(1, 1, D(2020, 5, 1)), m(2, 1, D(2020, 6, 1)), m(3, 2, D(2021, 1, 1))]
    second = [m(4, 1, D(2019, 1, 1)), m(2, 1, D(2020, 6, 1)), m(5, 2, D(2022, 1, 1)),
              m(6, 3, D(2020, 1, 1))]
    base = tempfile.mkdtemp(prefix="cohortspark-stream-")
    landing, out, chk = (os.path.join(base, p) for p in ("landing", "out", "checkpoint"))
    frame(spark, "measurement", first).write.parquet(os.path.join(landing, "d1"))
    stream = event_stream(spark, landing + "/*", "measurement")
    measurement_spans_stream(cdm, stream, out, chk)
    frame(spark, "measurement", second).write.parquet(os.path.join(landing, "d2"))
    stream = event_stream(spark, landing + "/*", "measurement")
    got = sorted(tuple(r) for r in measurement_spans_stream(cdm, stream, out, chk).collect())
    assert got == [(1, D(2019, 1, 1), D(2020, 6, 1), 3), (2, D(2021, 1, 1), D(2022, 1, 1), 2)]


def test_exact_quantiles_when_one_group_spans_many_partitions(spark):
    from fractions import Fraction

    from cohortspark.operators.profiles import exact_quantiles
    # Key 1 holds nearly all rows (with repeats); key 2 a few; nulls are ignored.
    rows = [(1, float((i * 7919) % 1000)) for i in range(6000)] + [(2, float(v)) for v in (5, 1, 3)]
    rows += [(1, None), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, v double")
    ranged = df.where("k = 1").repartitionByRange(8, "k", "v")
    assert ranged.select(F.spark_partition_id()).distinct().count() > 1
    probs = [("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("top", 1.0)]
    got = {r["k"]: tuple(r[1:]) for r in exact_quantiles(df, "k", "v", probs).collect()}

    def brute(values, p):
        values = sorted(values)
        frac = Fraction(str(p))
        return next(v for i, v in enumerate(values, 1)
                    if i * frac.denominator >= len(values) * frac.numerator)

    for k in (1, 2):
        values = [v for kk, v in rows if kk == k and v is not None]
        assert got[k] == tuple(brute(values, p) for _, p in probs)
    assert set(got) == {1, 2}


def test_question_resolution_errors_and_names(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    for general in ([7510002], [7610003], ["circulatory_condition"], ["endocrine_condition_type2diabetes"]):
        with pytest.raises(ValueError, match="category-level"):
            survey(cdm, general)
    with pytest.raises(ValueError, match="unknown"):
        survey(cdm, ["no_such_question"])
    with pytest.raises(TypeError):
        survey(cdm, [7500001, "birthplace"])
    with pytest.raises(ValueError):
        survey(cdm, [7500001, 7500002], question_output=["only_one"])
    with pytest.raises(ValueError):
        survey(cdm, [7500001, None])
    by_code = survey(cdm, ["endocrine_type2diabetes_self", "birthplace"])
    assert by_code.columns == ["person_id", "endocrine_type2diabetes_self", "birthplace",
                               "endocrine_type2diabetes_self_date", "birthplace_date"]
    by_id = survey(cdm, [7500002, 7620031, 99999], question_output="id")
    assert by_id.columns == ["person_id", "x7620031", "x7500002", "x99999",
                             "x7620031_date", "x7500002_date", "x99999_date"]
    assert by_id.where("x99999 IS NOT NULL").count() == 0


def test_concept_set_resolution_equals_the_expansion_frame(spark, sf0001):
    from cohortspark.operators.cohorts import expand_concepts, resolve_concept_sets
    cdm = Cdm(spark, sf0001)
    sets = [
        [{"concept_id": 7100901, "descendants": True}, {"concept_id": 7200001},
         {"concept_id": 7100008, "descendants": True, "exclude": True}],
        [{"concept_id": 7100999, "descendants": True}, {"concept_id": 7100904, "exclude": True}],
        [{"concept_id": 123}],  # not in the vocabulary: kept as given
    ]
    resolved = resolve_concept_sets(cdm, sets)
    for items, ids in zip(sets, resolved):
        assert ids == sorted(r[0] for r in expand_concepts(cdm, items).collect())
    assert 7100904 not in resolved[1] and len(resolved[1]) > 10
