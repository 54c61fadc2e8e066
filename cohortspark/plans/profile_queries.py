"""Lab profiles and vocabulary codebooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.codebooks import answer_dictionary, codebook_search, health_codebook, question_codebook
from ..operators.profiles import (approx_quantiles, exact_quantiles, labelled_values, measurement_profile,
                                  measurement_value_kinds, quantile_sketches, sketched_quantiles)
from ..operators.quality_report import CHECKS, quality_report
from ..sources.store import run_folder
from ..sources.tables import DOMAINS, Domain
from .common import dataset

A1C_PATTERN = "hemoglobin a1c"


def measurement_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts, missing values and moments of A1c results per lab, unit and source."""
    return measurement_profile(dataset(spark, root), A1C_PATTERN)


MEASUREMENT_PROFILE_SQL = """
WITH labs AS (SELECT concept_id, concept_name FROM concept WHERE regexp_matches(concept_name, 'hemoglobin a1c', 'i')),
m AS (SELECT m.*, CASE WHEN x.src_id = 'PPI/PM' THEN 'PPI' ELSE 'EHR' END AS source
      FROM measurement m LEFT JOIN measurement_ext x ON x.measurement_id = m.measurement_id
      WHERE m.measurement_concept_id IN (SELECT concept_id FROM labs) AND m.unit_concept_id IS NOT NULL)
SELECT m.measurement_concept_id, l.concept_name, m.unit_concept_id, u.concept_name AS unit_name, m.source,
       CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE m.value_as_number IS NULL
                              AND (m.value_as_concept_id IS NULL OR m.value_as_concept_id = 0)) AS BIGINT) AS n_missing,
       CAST(COUNT(m.value_as_number) AS BIGINT) AS n_number,
       MIN(m.value_as_number) AS min_value, MAX(m.value_as_number) AS max_value,
       AVG(m.value_as_number) AS mean_value, stddev_samp(m.value_as_number) AS sd_value
FROM m JOIN labs l ON l.concept_id = m.measurement_concept_id
LEFT JOIN concept u
  ON u.concept_id = m.unit_concept_id
GROUP BY ALL
"""


def measurement_value_kinds_query(spark: SparkSession, root: str) -> DataFrame:
    """How A1c results are recorded per lab, unit and source: numbers, coded values,
    comparison operators and missing values."""
    return measurement_value_kinds(dataset(spark, root), A1C_PATTERN)


MEASUREMENT_VALUE_KINDS_SQL = """
WITH labs AS (SELECT concept_id FROM concept WHERE regexp_matches(concept_name, 'hemoglobin a1c', 'i'))
SELECT m.measurement_concept_id, m.unit_concept_id,
       CASE WHEN x.src_id = 'PPI/PM' THEN 'PPI' ELSE 'EHR' END AS source,
       CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(m.value_as_number) AS BIGINT) AS n_number,
       CAST(COUNT(*) FILTER (WHERE m.value_as_concept_id IS NOT NULL AND m.value_as_concept_id <> 0) AS BIGINT)
         AS n_concept,
       CAST(COUNT(m.operator_concept_id) AS BIGINT) AS n_operator,
       CAST(COUNT(*) FILTER (WHERE m.value_as_number IS NULL
                              AND (m.value_as_concept_id IS NULL OR m.value_as_concept_id = 0)) AS BIGINT)
         AS n_missing
FROM measurement m LEFT JOIN measurement_ext x ON x.measurement_id = m.measurement_id
WHERE m.measurement_concept_id IN (SELECT concept_id FROM labs) AND m.unit_concept_id IS NOT NULL
GROUP BY ALL
"""


def measurement_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact minimum and maximum and approximate quartiles of each lab's values."""
    return approx_quantiles(dataset(spark, root).table("measurement"), "measurement_concept_id",
                            "value_as_number")


def measurement_quantiles_exact_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete lower quartile, median and upper quartile of each lab's values."""
    return exact_quantiles(dataset(spark, root).table("measurement"), "measurement_concept_id",
                           "value_as_number", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])


MEASUREMENT_QUANTILES_EXACT_SQL = """
SELECT measurement_concept_id,
       quantile_disc(value_as_number, 0.25) AS q1, quantile_disc(value_as_number, 0.5) AS median,
       quantile_disc(value_as_number, 0.75) AS q3
FROM measurement WHERE value_as_number IS NOT NULL GROUP BY measurement_concept_id
"""


def persons_per_concept_approx_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people per lab concept (about 1% relative error)."""
    return (dataset(spark, root).table("measurement").groupBy("measurement_concept_id")
            .agg(F.approx_count_distinct("person_id", 0.01).alias("persons")))


def answer_dictionary_query(spark: SparkSession, root: str) -> DataFrame:
    """Answer code to label dictionary of opaque survey codes."""
    return answer_dictionary(dataset(spark, root))


ANSWER_DICTIONARY_SQL = r"""
SELECT DISTINCT concept_code AS code, trim(regexp_replace(concept_name, '\s+', ' ', 'g')) AS answer
FROM concept WHERE vocabulary_id = 'PPI' AND concept_class_id = 'Answer'
  AND (contains(lower(concept_code), 'cope_') OR contains(lower(concept_code), 'sdoh_')
       OR NOT contains(concept_code, '_'))
  AND concept_name IS NOT NULL
"""


def question_codebook_query(spark: SparkSession, root: str) -> DataFrame:
    """Regular survey questions with ids, codes and names."""
    return question_codebook(dataset(spark, root))


QUESTION_CODEBOOK_SQL = """
SELECT concept_id, concept_code, concept_name FROM concept
WHERE vocabulary_id = 'PPI' AND concept_class_id = 'Question'
  AND NOT ends_with(concept_code, '_condition') AND NOT contains(concept_code, '_family_v')
"""


def health_codebook_query(spark: SparkSession, root: str) -> DataFrame:
    """Family-history codebook: condition and relative answers with their questions."""
    return health_codebook(dataset(spark, root))


def codebook_search_query(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis, lab and observation concepts whose name or code mentions diabetes or A1c."""
    found = codebook_search(dataset(spark, root).table("concept"), "diabetes|a1c",
                            filters={"domain_id": ["Condition", "Measurement", "Observation"]})
    return found.select("concept_id", "concept_name", "domain_id", "vocabulary_id")


CODEBOOK_SEARCH_SQL = """
SELECT concept_id, concept_name, domain_id, vocabulary_id FROM concept
WHERE (regexp_matches(concept_name, 'diabetes|a1c', 'i') OR regexp_matches(concept_code, 'diabetes|a1c', 'i'))
  AND domain_id IN ('Condition', 'Measurement', 'Observation')
"""


QUANTILE_GROUPS = ("measurement_concept_id", "unit_concept_id", "source")


def measurement_quantiles_by_unit_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact minimum and maximum and approximate quartiles of each lab's values, per unit and source."""
    sketches = quantile_sketches(labelled_values(dataset(spark, root)), QUANTILE_GROUPS, "value_as_number")
    return sketched_quantiles(sketches, QUANTILE_GROUPS)


def dataset_quality_report_query(spark: SparkSession, root: str) -> DataFrame:
    """How many events of each table fail each check; the failing events are written as a table."""
    return quality_report(dataset(spark, root), f"{run_folder(spark, 'quality')}/failing_events")


def _quality_sql(d: Domain) -> str:
    source = f"""(SELECT t.{d.id_col} AS id, COUNT(*) OVER (PARTITION BY t.{d.id_col}) > 1 AS repeated,
                  p.person_id IS NULL AS unknown_person, c.concept_id IS NULL AS unknown_concept, t.{d.start_col} IS NULL AS no_start,
                  year(t.{d.start_col}) < p.year_of_birth AS before_birth, {f"t.{d.end_col} < t.{d.start_col}" if d.end_col else "false"} AS end_before_start
                  FROM {d.table} t LEFT JOIN (SELECT person_id, MAX(year_of_birth) AS year_of_birth FROM person GROUP BY 1) p ON p.person_id = t.person_id
                  LEFT JOIN (SELECT DISTINCT concept_id FROM concept) c ON c.concept_id = t.{d.concept_col})"""
    checks = [c for c in CHECKS if c != "end_before_start" or d.end_col]
    return "\nUNION ALL\n".join(f"""SELECT '{d.table}' AS table_name, '{c}' AS check_name, COUNT(DISTINCT id) AS n_events,
        COUNT(DISTINCT id) FILTER (WHERE {c}) AS n_failed FROM {source}""" for c in checks)


DATASET_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(map(_quality_sql, DOMAINS.values()))
