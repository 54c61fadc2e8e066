"""Shared pieces of the study queries: dataset handles and study windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Cdm

# Type 2 diabetes diagnoses, metformin tablets and hemoglobin A1c labs: the tutorial
# study's concept set.
T2D_CONCEPTS = (7100005, 7100006, 7100007, 7200001, 7200002, 7300002, 7300003)
# The event tables the study searches.
STUDY_DOMAINS = ("condition", "drug", "measurement", "observation")
# Days after the first survey sitting that the study window covers.
WINDOW_DAYS = 730


def dataset(spark: SparkSession, root: str) -> Cdm:
    return Cdm(spark, root)


def first_survey_windows(cdm: Cdm, days: int = WINDOW_DAYS) -> DataFrame:
    """Every person with ``window_start`` = date of their first survey sitting and
    ``window_end`` = ``days`` later; null bounds for people who never sat a survey."""
    first = (cdm.table("ds_survey").groupBy("person_id")
             .agg(F.to_date(F.min("survey_datetime")).alias("window_start")))
    return (cdm.table("person").select("person_id").join(first, "person_id", "left")
            .withColumn("window_end", F.date_add("window_start", days)))


def sql_in(values) -> str:
    return ", ".join(str(v) for v in values)


def events_sql(concepts) -> str:
    """DuckDB text of the distinct concept-set events over the four study tables."""
    ids = sql_in(concepts)
    return f"""
    SELECT DISTINCT * FROM (
      SELECT person_id, condition_start_date AS concept_date, condition_concept_id AS concept_id,
             CAST(NULL AS DOUBLE) AS value_as_number, CAST(NULL AS BIGINT) AS value_as_concept_id,
             CAST(NULL AS BIGINT) AS unit_concept_id, CAST(NULL AS VARCHAR) AS value_as_string
        FROM condition_occurrence WHERE condition_concept_id IN ({ids})
      UNION ALL
      SELECT person_id, drug_exposure_start_date, drug_concept_id, NULL, NULL, NULL, NULL
        FROM drug_exposure WHERE drug_concept_id IN ({ids})
      UNION ALL
      SELECT person_id, measurement_date, measurement_concept_id, value_as_number,
             value_as_concept_id, unit_concept_id, NULL
        FROM measurement WHERE measurement_concept_id IN ({ids})
      UNION ALL
      SELECT person_id, observation_date, observation_concept_id, value_as_number,
             value_as_concept_id, unit_concept_id, value_as_string
        FROM observation WHERE observation_concept_id IN ({ids})
    ) WHERE concept_date IS NOT NULL"""


WINDOWS_SQL = f"""
    SELECT p.person_id, f.window_start, f.window_start + {WINDOW_DAYS} AS window_end
    FROM person p LEFT JOIN (
      SELECT person_id, CAST(MIN(survey_datetime) AS DATE) AS window_start
      FROM ds_survey GROUP BY person_id) f ON f.person_id = p.person_id"""
