"""Survey queries: cleaned answers, wide per-person tables and family history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.surveys import answer_changes, answer_rows, combine_same_day, resolve_questions, survey
from ..sources.store import replace_table, workspace
from .common import dataset, sql_in

# Regular survey questions of the studies, by concept id.
GENDER_IDENTITY = 7500001
BIRTHPLACE = 7500002
RACE = 7500003
NEIGHBORHOOD_SAFE = 7500004
COPE_MOOD = 7500005
DRINKS_PER_WEEK = 7500006
SMOKING_100_CIGS = 7500007
REGULAR_QUESTIONS = tuple(range(7500001, 7500009))
# Family-history answers: type 2 diabetes (self, mother) and hypertension (self).
T2D_SELF = 7620031
T2D_MOTHER = 7620032
HYPERTENSION_SELF = 7620011


def _clean_sql(code: str) -> str:
    return (f"CASE WHEN {code} IS NULL THEN NULL "
            f"WHEN contains(lower({code}), 'cope_') OR contains(lower({code}), 'sdoh_') "
            f"OR NOT contains({code}, '_') THEN {code} "
            f"ELSE nullif(regexp_extract({code}, '^.+_(.+)$', 1), '') END")


def _number_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} = floor({v}) "
            f"THEN CAST(CAST({v} AS BIGINT) AS VARCHAR) ELSE CAST({v} AS VARCHAR) END")


LABELS_SQL = """
SELECT lower(concept_code) AS k, min(concept_name) AS label FROM concept
WHERE vocabulary_id = 'PPI' AND concept_class_id = 'Answer' GROUP BY 1"""


def answers_sql(ids, clean=True, recode=True, numbers=True) -> str:
    """DuckDB text of one row per answer row with its answer text."""
    answer = _clean_sql("r.code") if clean else "r.code"
    if recode:
        answer = (f"COALESCE(CASE WHEN contains(lower(r.code), 'sdoh') OR contains(lower(r.code), 'cope') "
                  f"THEN l.label END, {answer})")
    if numbers:
        answer = f"COALESCE({answer}, {_number_sql('r.v')})"
    return f"""
    SELECT r.observation_id, r.person_id, r.question_id, r.observation_date, r.code, {answer} AS answer
    FROM (SELECT DISTINCT observation_id, person_id, observation_source_concept_id AS question_id,
                 observation_date, value_source_value AS code, value_as_number AS v
          FROM observation WHERE observation_source_concept_id IN ({sql_in(ids)})) r
    LEFT JOIN ({LABELS_SQL}) l ON l.k = lower(r.code)"""


def daily_sql(ids, clean=True, recode=True) -> str:
    return f"""
    SELECT person_id, question_id, observation_date,
           string_agg(answer, ',' ORDER BY answer) AS answer, CAST(COUNT(*) AS BIGINT) AS n
    FROM ({answers_sql(ids, clean, recode)}) GROUP BY person_id, question_id, observation_date"""


def wide_sql(questions, repeat="max") -> str:
    """``questions``: ``(id, name)`` pairs of regular questions."""
    ids = [q for q, _ in questions]
    cols = []
    for q, name in questions:
        if repeat == "max":
            cols.append(f"max(CASE WHEN d.question_id = {q} THEN d.answer END) AS {name}")
        else:
            cols.append(f"arg_max_null(CASE WHEN d.question_id = {q} THEN d.answer END, "
                        f"CASE WHEN d.question_id = {q} THEN d.observation_date END) AS {name}")
    for q, name in questions:
        cols.append(f"max(CASE WHEN d.question_id = {q} THEN d.observation_date END) AS {name}_date")
    return f"""
    SELECT p.person_id, {', '.join(cols)}
    FROM person p LEFT JOIN ({daily_sql(ids)}) d ON d.person_id = p.person_id
    GROUP BY p.person_id"""


def health_sql(answer_id: int, specific, overall, name: str) -> str:
    qs = sql_in([*specific, overall])
    return f"""
    SELECT p.person_id, COALESCE(s.result, o.result) AS {name},
           COALESCE(s.last_date, o.last_date) AS {name}_date
    FROM person p
    LEFT JOIN (SELECT * FROM ({_health_types_sql(answer_id, specific, qs)}) WHERE type = 'specific') s
      ON s.person_id = p.person_id
    LEFT JOIN (SELECT * FROM ({_health_types_sql(answer_id, specific, qs)}) WHERE type = 'overall') o
      ON o.person_id = p.person_id"""


def _health_types_sql(answer_id, specific, qs) -> str:
    return f"""
      SELECT person_id, type,
             CASE WHEN coalesce(bool_or(v = {answer_id}), false) THEN 'Yes'
                  WHEN type = 'specific' AND coalesce(bool_or(v NOT IN (903079, 903096, 903087)), false) THEN 'No'
                  WHEN coalesce(bool_or(v = 903079), false) THEN 'PreferNotToAnswer'
                  WHEN coalesce(bool_or(v = 903096), false) THEN 'Skip'
                  WHEN coalesce(bool_or(v = 903087), false) THEN 'DontKnow'
                  ELSE 'No' END AS result,
             max(observation_date) AS last_date
      FROM (SELECT person_id, observation_date, value_source_concept_id AS v,
                   CASE WHEN observation_source_concept_id IN ({sql_in(specific)}) THEN 'specific'
                        ELSE 'overall' END AS type
            FROM observation WHERE observation_source_concept_id IN ({qs}))
      GROUP BY person_id, type"""


def survey_clean_answers_query(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned answer text of every regular survey answer row (prefixes stripped, numeric
    fallback), one row per observation id."""
    rows = answer_rows(dataset(spark, root), REGULAR_QUESTIONS, clean_answers=True, recode=False)
    return rows.select("observation_id", "person_id", "question_id", "observation_date", "answer")


SURVEY_CLEAN_ANSWERS_SQL = f"""
SELECT observation_id, person_id, question_id, observation_date, answer
FROM ({answers_sql(REGULAR_QUESTIONS, clean=True, recode=False)})
"""


def survey_recode_answers_query(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood and mood answers with opaque codes replaced by their vocabulary label."""
    rows = answer_rows(dataset(spark, root), [NEIGHBORHOOD_SAFE, COPE_MOOD],
                       clean_answers=False, recode=True, numbers=False)
    return rows.select("observation_id", "person_id", "question_id", "observation_date", "answer")


SURVEY_RECODE_ANSWERS_SQL = f"""
SELECT observation_id, person_id, question_id, observation_date, answer
FROM ({answers_sql([NEIGHBORHOOD_SAFE, COPE_MOOD], clean=False, recode=True, numbers=False)})
"""


def survey_numeric_answers_query(spark: SparkSession, root: str) -> DataFrame:
    """Drinks-per-week answers as text, one row per person and answer date."""
    daily = combine_same_day(answer_rows(dataset(spark, root), [DRINKS_PER_WEEK]))
    return daily.select("person_id", "observation_date", "answer")


SURVEY_NUMERIC_ANSWERS_SQL = f"""
SELECT person_id, observation_date, answer FROM ({daily_sql([DRINKS_PER_WEEK])})
"""


def survey_multi_select_query(spark: SparkSession, root: str) -> DataFrame:
    """Race answers given on one day combined into one sorted, comma-joined string."""
    rows = answer_rows(dataset(spark, root), [RACE], clean_answers=True, recode=False)
    return combine_same_day(rows).select("person_id", "observation_date",
                                         F.col("answer").alias("answers"), "n")


SURVEY_MULTI_SELECT_SQL = f"""
SELECT person_id, observation_date, answer AS answers, n
FROM ({daily_sql([RACE], clean=True, recode=False)})
"""


def survey_wide_query(spark: SparkSession, root: str) -> DataFrame:
    """Gender identity and neighborhood safety answers, one row per person."""
    return survey(dataset(spark, root), [GENDER_IDENTITY, NEIGHBORHOOD_SAFE])


SURVEY_WIDE_SQL = wide_sql([(GENDER_IDENTITY, "gender_identity"),
                            (NEIGHBORHOOD_SAFE, "sdoh_neighborhood_safe")])


def survey_latest_query(spark: SparkSession, root: str) -> DataFrame:
    """Gender identity and smoking answers from each person's latest answer day."""
    return survey(dataset(spark, root), [GENDER_IDENTITY, SMOKING_100_CIGS], repeat="latest")


SURVEY_LATEST_SQL = wide_sql([(GENDER_IDENTITY, "gender_identity"),
                              (SMOKING_100_CIGS, "smoking_100_cigs")], repeat="latest")


def survey_by_code_query(spark: SparkSession, root: str) -> DataFrame:
    """Birthplace and income answers, questions named by their codes."""
    return survey(dataset(spark, root), ["birthplace", "annual_income"])


SURVEY_BY_CODE_SQL = wide_sql([(BIRTHPLACE, "birthplace"), (7500008, "annual_income")])


def survey_named_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Birthplace and mood answers with columns named ``x<id>``."""
    return survey(dataset(spark, root), [BIRTHPLACE, COPE_MOOD], question_output="id")


SURVEY_NAMED_COLUMNS_SQL = wide_sql([(BIRTHPLACE, "x7500002"), (COPE_MOOD, "x7500005")])


def survey_custom_names_query(spark: SparkSession, root: str) -> DataFrame:
    """Gender identity, birthplace and self-reported type 2 diabetes under column names
    chosen by the caller: the family-history answer first, then the regular answers,
    then their dates."""
    return survey(dataset(spark, root), [GENDER_IDENTITY, BIRTHPLACE, T2D_SELF],
                  question_output=["gender", "born", "t2d_self"])


SURVEY_CUSTOM_NAMES_SQL = f"""
SELECT h.person_id, h.t2d_self, w.gender, w.born, h.t2d_self_date, w.gender_date, w.born_date
FROM ({health_sql(T2D_SELF, [7520011, 7520012], 7510002, "t2d_self")}) h
JOIN ({wide_sql([(GENDER_IDENTITY, "gender"), (BIRTHPLACE, "born")])}) w ON w.person_id = h.person_id
"""


def survey_health_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Self-reported type 2 diabetes per person from the family-history questions."""
    return survey(dataset(spark, root), [T2D_SELF])


SURVEY_HEALTH_HISTORY_SQL = health_sql(T2D_SELF, [7520011, 7520012], 7510002,
                                       "endocrine_type2diabetes_self")


def survey_mixed_query(spark: SparkSession, root: str) -> DataFrame:
    """Hypertension (self), type 2 diabetes (mother) and gender identity in one table."""
    return survey(dataset(spark, root), [HYPERTENSION_SELF, T2D_MOTHER, GENDER_IDENTITY])


SURVEY_MIXED_SQL = f"""
SELECT h1.person_id, h1.circulatory_hypertension_self, h2.endocrine_type2diabetes_mother,
       w.gender_identity, h1.circulatory_hypertension_self_date,
       h2.endocrine_type2diabetes_mother_date, w.gender_identity_date
FROM ({health_sql(HYPERTENSION_SELF, [7520001, 7520002], 7510001, "circulatory_hypertension_self")}) h1
JOIN ({health_sql(T2D_MOTHER, [7520011, 7520012], 7510002, "endocrine_type2diabetes_mother")}) h2
  ON h2.person_id = h1.person_id
JOIN ({wide_sql([(GENDER_IDENTITY, "gender_identity")])}) w ON w.person_id = h1.person_id
"""


def survey_job(spark: SparkSession, root: str, out_path: str, questions=None,
               cohort: DataFrame | None = None) -> DataFrame:
    """Whole survey job: validate the cohort and questions, extract regular and health
    answers, and write one wide table at ``out_path`` (atomically, overwriting)."""
    cdm = dataset(spark, root)
    questions = [T2D_SELF, GENDER_IDENTITY, BIRTHPLACE] if questions is None else questions
    resolve_questions(cdm, questions)
    return replace_table(survey(cdm, questions, cohort=cohort), out_path)


def survey_job_query(spark: SparkSession, root: str) -> DataFrame:
    """The survey job writing its table under the shared workspace."""
    return survey_job(spark, root, f"{workspace(spark)}/tables/survey_answers",
                      questions=[GENDER_IDENTITY, BIRTHPLACE, T2D_SELF])


SURVEY_JOB_SQL = f"""
SELECT h.person_id, h.endocrine_type2diabetes_self, w.gender_identity, w.birthplace,
       h.endocrine_type2diabetes_self_date, w.gender_identity_date, w.birthplace_date
FROM ({SURVEY_HEALTH_HISTORY_SQL}) h
JOIN ({wide_sql([(GENDER_IDENTITY, "gender_identity"), (BIRTHPLACE, "birthplace")])}) w
  ON w.person_id = h.person_id
"""


def count_by_query(spark: SparkSession, root: str) -> DataFrame:
    """People by gender identity and birthplace answer, null groups included."""
    wide = survey(dataset(spark, root), [GENDER_IDENTITY, BIRTHPLACE])
    return wide.groupBy("gender_identity", "birthplace").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_SQL = f"""
SELECT gender_identity, birthplace, CAST(COUNT(*) AS BIGINT) AS n
FROM ({wide_sql([(GENDER_IDENTITY, "gender_identity"), (BIRTHPLACE, "birthplace")])})
GROUP BY gender_identity, birthplace
"""


def survey_answer_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """How many people went from each answer to each next one, per question."""
    return answer_changes(combine_same_day(answer_rows(dataset(spark, root), REGULAR_QUESTIONS)))


SURVEY_ANSWER_CHANGES_SQL = f"""
WITH d AS (SELECT person_id, question_id, observation_date AS t, string_agg(answer, ',' ORDER BY answer) AS answer FROM (
             {answers_sql([NEIGHBORHOOD_SAFE, COPE_MOOD])} UNION ALL
             {answers_sql([q for q in REGULAR_QUESTIONS if q not in (NEIGHBORHOOD_SAFE, COPE_MOOD)], recode=False)}) GROUP BY 1, 2, 3),
n AS (SELECT *, lead(answer) OVER w AS next, lead(t) OVER w AS next_t FROM d WINDOW w AS (PARTITION BY person_id, question_id ORDER BY t))
SELECT question_id, answer AS from_answer, next AS to_answer, COUNT(*) AS n_pairs, COUNT(DISTINCT person_id) AS n_persons
FROM n WHERE next_t IS NOT NULL GROUP BY 1, 2, 3
"""
