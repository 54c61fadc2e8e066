"""The tutorial study: a survey-defined cohort with diagnosis, drug, lab and
self-reported features, written as an analysis table; plus the streaming summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.concept_sets import concept_set, highest_value
from ..operators.joins import join_all
from ..operators.surveys import survey
from ..sources.store import materialize, replace_table, run_folder, workspace
from ..streaming.incremental import (daily_group_counts_stream, measurement_spans_stream,
                                     table_stream)
from .common import dataset
from .survey_queries import (BIRTHPLACE, GENDER_IDENTITY, SURVEY_HEALTH_HISTORY_SQL, T2D_SELF,
                             wide_sql)

DIABETES_DIAGNOSES = (7100005, 7100006, 7100007)
METFORMIN = (7200001, 7200002)
A1C_LABS = (7300002, 7300003)
CONDITION_GROUPS = tuple(range(7100900, 7100910))


def study_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per cohort person (women born elsewhere than the USA by their survey
    answers): diabetes diagnosis flag, metformin count and highest A1c from the first
    answer date on, and self-reported type 2 diabetes."""
    cdm = dataset(spark, root)
    answers = survey(cdm, [GENDER_IDENTITY, BIRTHPLACE, T2D_SELF], question_output=["gender", "born", "t2d_self"])
    # The cohort feeds four branches; storing it once (one row per person) keeps the
    # survey scan and pivot from running again in each of them.
    members = materialize(answers.where((F.col("gender") == "Woman") & (F.col("born") == "Other"))
                          .select("person_id", F.col("gender_date").alias("cohort_date"), "t2d_self"))
    cohort = members.select("person_id", "cohort_date")
    t2d = concept_set(cdm, DIABETES_DIAGNOSES, cohort=cohort, domains=["condition"],
                      output="indicator", concept_set_name="t2d", min_n=1, store_windows=False)
    metformin = concept_set(cdm, METFORMIN, cohort=cohort, start_date="cohort_date",
                            domains=["drug"], output="count", concept_set_name="metformin", store_windows=False)
    a1c = highest_value(cdm, A1C_LABS, cohort, "cohort_date", "max_a1c")
    return join_all([members, t2d, metformin, a1c], "left") \
        .select("person_id", "cohort_date", "t2d", "metformin", "max_a1c", "t2d_self")


def study_feature_table_query(spark: SparkSession, root: str) -> DataFrame:
    """The study feature table, written under the shared workspace and read back."""
    return replace_table(study_feature_table(spark, root),
                         f"{workspace(spark)}/tables/study_features")


STUDY_FEATURE_TABLE_SQL = f"""
WITH w AS ({wide_sql([(GENDER_IDENTITY, "gender_identity"), (BIRTHPLACE, "birthplace")])}),
c AS (SELECT person_id, gender_identity_date AS cohort_date FROM w
      WHERE gender_identity = 'Woman' AND birthplace = 'Other'),
t AS (SELECT DISTINCT person_id FROM condition_occurrence
      WHERE condition_concept_id IN (7100005, 7100006, 7100007) AND condition_start_date IS NOT NULL),
m AS (SELECT c.person_id, COUNT(*) AS n FROM c JOIN (
        SELECT DISTINCT person_id, drug_exposure_start_date AS d, drug_concept_id FROM drug_exposure
        WHERE drug_concept_id IN (7200001, 7200002)) e
      ON e.person_id = c.person_id AND e.d BETWEEN c.cohort_date AND DATE '2100-01-01' GROUP BY c.person_id),
a AS (SELECT c.person_id, MAX(x.value_as_number) AS v FROM c JOIN measurement x
        ON x.person_id = c.person_id AND x.measurement_concept_id IN (7300002, 7300003)
       AND x.measurement_date BETWEEN c.cohort_date AND DATE '2100-01-01' GROUP BY c.person_id),
h AS ({SURVEY_HEALTH_HISTORY_SQL})
SELECT c.person_id, c.cohort_date,
       CAST(CASE WHEN t.person_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS t2d,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS metformin, a.v AS max_a1c,
       h.endocrine_type2diabetes_self AS t2d_self
FROM c LEFT JOIN t ON t.person_id = c.person_id LEFT JOIN m ON m.person_id = c.person_id
LEFT JOIN a ON a.person_id = c.person_id LEFT JOIN h ON h.person_id = c.person_id
"""


def observation_period_stream_query(spark: SparkSession, root: str) -> DataFrame:
    """First and last EHR measurement date per person, maintained by a file stream over
    the measurement table, then restarted from its checkpoint."""
    cdm = dataset(spark, root)
    run = run_folder(spark, "streams")

    def start() -> DataFrame:
        stream = table_stream(spark, root, "measurement")
        return measurement_spans_stream(cdm, stream, f"{run}/spans", f"{run}/checkpoint")

    start()
    # Restarting from the checkpoint finds no new input and leaves the stored rows as they are.
    return start()


OBSERVATION_PERIOD_STREAM_SQL = """
SELECT m.person_id, MIN(m.measurement_date) AS first_date, MAX(m.measurement_date) AS last_date,
       CAST(COUNT(DISTINCT m.measurement_id) AS BIGINT) AS n
FROM measurement m JOIN measurement_ext x ON x.measurement_id = m.measurement_id
WHERE starts_with(lower(x.src_id), 'ehr site') GROUP BY m.person_id
"""


def concept_counts_stream_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of new diagnoses per condition group, maintained by a file stream over
    the condition table, then restarted from its checkpoint."""
    cdm = dataset(spark, root)
    run = run_folder(spark, "streams")

    def start() -> DataFrame:
        stream = table_stream(spark, root, "condition_occurrence")
        return daily_group_counts_stream(cdm, stream, CONDITION_GROUPS, f"{run}/counts",
                                         f"{run}/checkpoint")

    start()
    # Restarting from the checkpoint finds no new input and leaves the stored rows as they are.
    return start()


CONCEPT_COUNTS_STREAM_SQL = """
SELECT a.ancestor_concept_id AS group_id, c.condition_start_date,
       CAST(COUNT(DISTINCT c.condition_occurrence_id) AS BIGINT) AS n
FROM condition_occurrence c JOIN concept_ancestor a ON a.descendant_concept_id = c.condition_concept_id
WHERE a.ancestor_concept_id BETWEEN 7100900 AND 7100909
GROUP BY a.ancestor_concept_id, c.condition_start_date
"""
