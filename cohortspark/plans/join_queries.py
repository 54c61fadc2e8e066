"""Join queries over people, events, surveys and derived features."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join, join_all, join_between
from ..operators.periods import period_table
from ..operators.surveys import survey
from ..sources.tables import open_dataset, register_dataset
from .common import dataset
from .concept_set_queries import CONCEPT_SET_COUNT_SQL, CONCEPT_SET_INDICATOR_SQL
from .concept_set_queries import concept_set_count_query, concept_set_indicator_query
from .period_queries import OBSERVATION_PERIOD_JOB_SQL
from .survey_queries import GENDER_IDENTITY, NEIGHBORHOOD_SAFE, SURVEY_WIDE_SQL

HEART_RATE = 7300001
A1C_LABS = (7300002, 7300003)
A1C_FOLLOW_DAYS = 90


def join_inner_query(spark: SparkSession, root: str) -> DataFrame:
    """People joined to their drug exposures, matches only."""
    cdm = dataset(spark, root)
    return join(cdm.table("person").select("person_id", "year_of_birth"),
                cdm.table("drug_exposure").select("person_id", "drug_exposure_id", "drug_concept_id",
                                                  "drug_exposure_start_date"),
                "inner", by="person_id")


JOIN_INNER_SQL = """
SELECT p.person_id, p.year_of_birth, d.drug_exposure_id, d.drug_concept_id, d.drug_exposure_start_date
FROM person p JOIN drug_exposure d ON d.person_id = p.person_id
"""


def join_left_query(spark: SparkSession, root: str) -> DataFrame:
    """Every person with their observation period, nulls where none."""
    cdm = dataset(spark, root)
    periods = period_table(cdm).select("person_id", "observation_period_start_date",
                                       "observation_period_end_date")
    return join(cdm.table("person").select("person_id", "gender_concept_id"), periods, "left",
                by="person_id")


JOIN_LEFT_SQL = f"""
SELECT p.person_id, p.gender_concept_id, o.observation_period_start_date, o.observation_period_end_date
FROM person p LEFT JOIN ({OBSERVATION_PERIOD_JOB_SQL}) o ON o.person_id = p.person_id
"""


def join_right_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct survey sittings joined to people from the right."""
    cdm = dataset(spark, root)
    return join(cdm.table("person").select("person_id", "year_of_birth"),
                cdm.table("ds_survey").distinct(), "right", by="person_id")


JOIN_RIGHT_SQL = """
SELECT s.person_id, p.year_of_birth, s.survey_datetime, s.survey
FROM person p RIGHT JOIN (SELECT DISTINCT * FROM ds_survey) s ON s.person_id = p.person_id
"""


def join_full_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-person diagnosis and drug counts, full join with the key coalesced."""
    cdm = dataset(spark, root)
    cond = cdm.table("condition_occurrence").groupBy("person_id").agg(
        F.count_distinct("condition_occurrence_id").alias("n_cond"))
    drug = cdm.table("drug_exposure").groupBy("person_id").agg(
        F.count_distinct("drug_exposure_id").alias("n_drug"))
    return join(cond, drug, "full", by="person_id")


JOIN_FULL_SQL = """
SELECT COALESCE(c.person_id, d.person_id) AS person_id, c.n_cond, d.n_drug
FROM (SELECT person_id, CAST(COUNT(DISTINCT condition_occurrence_id) AS BIGINT) AS n_cond
      FROM condition_occurrence GROUP BY person_id) c
FULL JOIN (SELECT person_id, CAST(COUNT(DISTINCT drug_exposure_id) AS BIGINT) AS n_drug
           FROM drug_exposure GROUP BY person_id) d ON d.person_id = c.person_id
"""


def join_semi_query(spark: SparkSession, root: str) -> DataFrame:
    """People with at least one heart-rate reading, each once."""
    cdm = dataset(spark, root)
    hr = cdm.table("measurement").where(F.col("measurement_concept_id") == HEART_RATE)
    return join(cdm.table("person"), hr, "semi", by="person_id")


JOIN_SEMI_SQL = f"""
SELECT * FROM person p WHERE EXISTS (
  SELECT 1 FROM measurement m WHERE m.person_id = p.person_id AND m.measurement_concept_id = {HEART_RATE})
"""


def join_anti_query(spark: SparkSession, root: str) -> DataFrame:
    """People who never took a survey."""
    cdm = dataset(spark, root)
    return join(cdm.table("person").select("person_id", "year_of_birth"), cdm.table("ds_survey"),
                "anti", by="person_id")


JOIN_ANTI_SQL = """
SELECT person_id, year_of_birth FROM person p
WHERE NOT EXISTS (SELECT 1 FROM ds_survey s WHERE s.person_id = p.person_id)
"""


def join_suffix_query(spark: SparkSession, root: str) -> DataFrame:
    """People left-joined to their observations; the shared provider column is suffixed."""
    cdm = dataset(spark, root)
    obs = cdm.table("observation").select("observation_id", "person_id", "provider_id",
                                          "observation_date").distinct()
    return join(cdm.table("person").select("person_id", "provider_id", "year_of_birth"), obs,
                "left", by="person_id", hot_right=True)


JOIN_SUFFIX_SQL = """
SELECT p.person_id, p.provider_id AS provider_id_x, p.year_of_birth, o.observation_id,
       o.provider_id AS provider_id_y, o.observation_date
FROM person p LEFT JOIN (SELECT DISTINCT observation_id, person_id, provider_id, observation_date
                         FROM observation) o ON o.person_id = p.person_id
"""


def join_natural_many_query(spark: SparkSession, root: str) -> DataFrame:
    """The study's per-person features joined in turn on all shared columns."""
    cdm = dataset(spark, root)
    features = [
        cdm.table("person").select("person_id"),
        concept_set_indicator_query(spark, root),
        concept_set_count_query(spark, root),
        survey(cdm, [GENDER_IDENTITY, NEIGHBORHOOD_SAFE]),
    ]
    return join_all(features, "left")


JOIN_NATURAL_MANY_SQL = f"""
SELECT p.person_id, i.window_start, i.window_end, i.t2d, c.n, w.gender_identity,
       w.sdoh_neighborhood_safe, w.gender_identity_date, w.sdoh_neighborhood_safe_date
FROM person p
LEFT JOIN ({CONCEPT_SET_INDICATOR_SQL}) i ON i.person_id = p.person_id
LEFT JOIN ({CONCEPT_SET_COUNT_SQL}) c ON c.person_id = p.person_id
  AND c.window_start = i.window_start AND c.window_end = i.window_end
LEFT JOIN ({SURVEY_WIDE_SQL}) w ON w.person_id = p.person_id
"""


def join_concept_labels_query(spark: SparkSession, root: str) -> DataFrame:
    """A1c measurements with concept names attached to their concept and unit ids."""
    cdm = dataset(spark, root)
    m = (cdm.table("measurement").where(F.col("measurement_concept_id").isin(list(A1C_LABS)))
         .select("measurement_id", "person_id", "measurement_concept_id", "unit_concept_id",
                 "value_as_number")
         .distinct())
    names = cdm.table("concept").select("concept_id", "concept_name")
    out = join(m, names.withColumnRenamed("concept_name", "measurement_name"), "left",
               by={"measurement_concept_id": "concept_id"})
    out = join(out, names.withColumnRenamed("concept_name", "unit_name"), "left",
               by={"unit_concept_id": "concept_id"})
    return out.select("measurement_id", "person_id", "measurement_concept_id", "measurement_name",
                      "unit_concept_id", "unit_name", "value_as_number")


JOIN_CONCEPT_LABELS_SQL = f"""
SELECT m.measurement_id, m.person_id, m.measurement_concept_id, a.concept_name AS measurement_name,
       m.unit_concept_id, u.concept_name AS unit_name, m.value_as_number
FROM (SELECT DISTINCT measurement_id, person_id, measurement_concept_id, unit_concept_id, value_as_number
      FROM measurement WHERE measurement_concept_id IN (7300002, 7300003)) m
LEFT JOIN concept a ON a.concept_id = m.measurement_concept_id
LEFT JOIN concept u ON u.concept_id = m.unit_concept_id
"""


def join_range_query(spark: SparkSession, root: str) -> DataFrame:
    """Each survey sitting with the person's A1c results of the following 90 days."""
    cdm = dataset(spark, root)
    sittings = (cdm.table("ds_survey").select("person_id", "survey_datetime").distinct()
                .withColumn("sitting_date", F.to_date("survey_datetime"))
                .withColumn("__until", F.date_add("sitting_date", A1C_FOLLOW_DAYS)))
    labs = (cdm.table("measurement").where(F.col("measurement_concept_id").isin(list(A1C_LABS)))
            .select("person_id", "measurement_id", "measurement_date", "value_as_number")
            .distinct())
    return (join_between(sittings, labs, "person_id", "measurement_date", "sitting_date", "__until",
                         how="left")
            .select("person_id", "survey_datetime", "sitting_date", "measurement_id",
                    "measurement_date", "value_as_number"))


JOIN_RANGE_SQL = """
SELECT s.person_id, s.survey_datetime, s.sitting_date, m.measurement_id, m.measurement_date,
       m.value_as_number
FROM (SELECT DISTINCT person_id, survey_datetime, CAST(survey_datetime AS DATE) AS sitting_date
      FROM ds_survey) s
LEFT JOIN (SELECT DISTINCT measurement_id, person_id, measurement_date, value_as_number
           FROM measurement WHERE measurement_concept_id IN (7300002, 7300003)) m
  ON m.person_id = s.person_id AND m.measurement_date BETWEEN s.sitting_date AND s.sitting_date + 90
"""


def join_one_sided_query(spark: SparkSession, root: str) -> DataFrame:
    """Each survey sitting with every diagnosis begun before it, however long ago."""
    cdm = dataset(spark, root)
    sittings = (cdm.table("ds_survey").distinct().withColumn("sitting_date", F.to_date("survey_datetime"))
                .withColumn("day_before", F.date_sub("sitting_date", 1)))
    diagnoses = cdm.table("condition_occurrence").select(
        "person_id", "condition_occurrence_id", "condition_concept_id", "condition_start_date").distinct()
    return join_between(sittings, diagnoses, "person_id", "condition_start_date", None, "day_before", how="left").drop("day_before")


JOIN_ONE_SIDED_SQL = """
SELECT s.person_id, s.survey_datetime, s.survey, CAST(s.survey_datetime AS DATE) AS sitting_date, c.condition_occurrence_id,
       c.condition_concept_id, c.condition_start_date
FROM (SELECT DISTINCT person_id, survey_datetime, survey FROM ds_survey) s
LEFT JOIN (SELECT DISTINCT condition_occurrence_id, person_id, condition_concept_id, condition_start_date FROM condition_occurrence) c
  ON c.person_id = s.person_id AND c.condition_start_date < CAST(s.survey_datetime AS DATE)
"""


def named_dataset_join_query(spark: SparkSession, root: str) -> DataFrame:
    """People joined to their visits, with the dataset and both tables given by name."""
    name = f"study_{zlib.crc32(root.encode())}"
    register_dataset(spark, name, root, ["person", "visit_occurrence"])
    visits = join("person", "visit_occurrence", "left", by="person_id", cdm=open_dataset(spark, name), hot_right=True)
    return visits.select("person_id", "gender_concept_id", "provider_id_x", "visit_occurrence_id", "visit_concept_id", "visit_start_date", "provider_id_y")


NAMED_DATASET_JOIN_SQL = """
SELECT p.person_id, p.gender_concept_id, p.provider_id AS provider_id_x, v.visit_occurrence_id, v.visit_concept_id, v.visit_start_date,
       v.provider_id AS provider_id_y
FROM person p LEFT JOIN visit_occurrence v ON v.person_id = p.person_id
"""
