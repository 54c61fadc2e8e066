"""Self-reported conditions compared with diagnoses, and the care that people report for them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Cdm
from .population import first_diagnoses
from .surveys import health_answers, resolve_questions

CARE_QUESTIONS = ("treatment", "medication", "age")


def diagnosis_agreement(cdm: Cdm, conditions: Mapping[int, int]) -> DataFrame:
    """How many people have each combination of self-report and diagnosis: ``answer_id, self_report, recorded, n_persons``.

    ``conditions`` maps a family-history answer to the diagnosis group that confirms it. ``self_report`` is null for people who never
    answered; ``recorded`` is 1 with a diagnosis of any date, else 0. Only people with an answer or a diagnosis are counted one by one; the
    others of each condition are what is left of everyone.
    """
    questions = resolve_questions(cdm, list(conditions), question_output=[str(a) for a in conditions])
    people = cdm.table("person").select("person_id").distinct()
    answers = health_answers(cdm, questions)
    reported = answers.select("person_id", F.inline(F.array(*[
        F.struct(F.lit(q.concept_id).cast("bigint").alias("answer_id"), F.col(q.name).alias("self_report"), F.lit(0).alias("recorded"))
        for q in questions]))).where(F.col("self_report").isNotNull())
    of_group = F.broadcast(cdm.spark.createDataFrame([(a, g) for a, g in conditions.items()], "answer_id bigint, group_id bigint"))
    recorded = (first_diagnoses(cdm, sorted(set(conditions.values()))).join(of_group, "group_id")
                .select("person_id", "answer_id", F.lit(None).cast("string").alias("self_report"), F.lit(1).alias("recorded")))
    known = (reported.unionByName(recorded).groupBy("person_id", "answer_id")
             .agg(F.max("self_report").alias("self_report"), F.max("recorded").alias("recorded"))
             .join(people, "person_id", "left_semi")
             .groupBy("answer_id", "self_report", "recorded").agg(F.count(F.lit(1)).alias("n")))
    neither = [F.lit(None).cast("string").alias("self_report"), F.lit(0).alias("recorded")]
    everyone = people.agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.lit(list(conditions)).cast("array<bigint>")).alias("answer_id"), *neither, "n")
    rest = known.select("answer_id", *neither, (-F.col("n")).alias("n"))
    return (known.unionByName(everyone).unionByName(rest).groupBy("answer_id", "self_report", "recorded")
            .agg(F.sum("n").alias("n_persons")).where(F.col("n_persons") > 0))


def reported_care(answers: DataFrame) -> DataFrame:
    """How many people with a condition are in treatment and on medication, by reported age at diagnosis.

    ``answers`` holds ``person_id, answer_id`` (the condition), ``date`` and one column per question of ``CARE_QUESTIONS``, null where there is no
    answer. For each question a person's latest answer counts, of several on one day the greatest by character code. Columns:
    ``answer_id, age_diagnosis`` (null when never answered), ``n_persons, n_on_txt, n_rx_meds``.
    """
    latest = [F.max(F.when(F.col(q).isNotNull(), F.struct("date", q)))[q].alias(q) for q in CARE_QUESTIONS]
    people = answers.groupBy("answer_id", "person_id").agg(*latest)
    return people.groupBy("answer_id", F.col("age").alias("age_diagnosis")).agg(
        F.count(F.lit(1)).alias("n_persons"), F.count_if(F.col("treatment") == "Yes").alias("n_on_txt"),
        F.count_if(F.col("medication") == "Yes").alias("n_rx_meds"))
