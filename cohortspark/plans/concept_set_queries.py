"""Concept-set study queries: events, per-window rows, counts and flags.

The study concept set is type 2 diabetes diagnoses, metformin and A1c labs; the window
of each person runs from their first survey sitting for two years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohorts import resolve_concept_sets
from ..operators.concept_sets import (concept_events, concept_set, drop_constant_values,
                                      validate_concept_set_args, value_columns)
from ..sources.store import replace_table, workspace
from ..sources.tables import DOMAINS, VALUE_TYPES
from .common import (STUDY_DOMAINS, T2D_CONCEPTS, WINDOWS_SQL, dataset, events_sql,
                     first_survey_windows, sql_in)

HYPERTENSION_CONCEPTS = (7100001, 7100002, 7100003, 7100004)
DIABETES_DIAGNOSES = (7100005, 7100006, 7100007)
CONDITION_GROUP = 7100901


def concept_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct study events across the four event tables, labelled from the vocabulary."""
    return concept_events(dataset(spark, root), T2D_CONCEPTS, STUDY_DOMAINS)


CONCEPT_EVENTS_SQL = f"""
SELECT e.person_id, e.concept_date, e.concept_id, c.concept_name, c.domain_id AS concept_domain,
       e.value_as_number, e.value_as_concept_id, e.unit_concept_id, e.value_as_string
FROM ({events_sql(T2D_CONCEPTS)}) e LEFT JOIN concept c ON c.concept_id = e.concept_id
"""


def concept_set_all_query(spark: SparkSession, root: str) -> DataFrame:
    """Each person's study events inside their two-year window after the first survey,
    one row per window and event, one null row for an empty window."""
    cdm = dataset(spark, root)
    return concept_set(cdm, T2D_CONCEPTS, cohort=first_survey_windows(cdm),
                       start_date="window_start", end_date="window_end",
                       domains=STUDY_DOMAINS, output="all")


CONCEPT_SET_ALL_SQL = f"""
WITH w AS ({WINDOWS_SQL}),
e AS (
  SELECT e.*, c.concept_name, c.domain_id AS concept_domain
  FROM ({events_sql(T2D_CONCEPTS)}) e LEFT JOIN concept c ON c.concept_id = e.concept_id)
SELECT w.person_id, e.concept_date, e.concept_id, e.concept_name, e.concept_domain,
       e.value_as_number, e.value_as_concept_id, e.unit_concept_id, e.value_as_string,
       w.window_start, w.window_end
FROM w LEFT JOIN e ON e.person_id = w.person_id
  AND e.concept_date BETWEEN w.window_start AND w.window_end
"""


def concept_set_count_query(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct study events per person inside their window; zero when none."""
    cdm = dataset(spark, root)
    return concept_set(cdm, T2D_CONCEPTS, cohort=first_survey_windows(cdm),
                       start_date="window_start", end_date="window_end",
                       domains=STUDY_DOMAINS, output="count", concept_set_name="n")


CONCEPT_SET_COUNT_SQL = f"""
WITH w AS ({WINDOWS_SQL}), e AS ({events_sql(T2D_CONCEPTS)})
SELECT w.person_id, w.window_start, w.window_end, CAST(COUNT(e.concept_id) AS BIGINT) AS n
FROM w LEFT JOIN e ON e.person_id = w.person_id
  AND e.concept_date BETWEEN w.window_start AND w.window_end
GROUP BY w.person_id, w.window_start, w.window_end
"""


def concept_set_indicator_query(spark: SparkSession, root: str) -> DataFrame:
    """Flag per person: 1 with at least two study events in the window, else 0."""
    cdm = dataset(spark, root)
    return concept_set(cdm, T2D_CONCEPTS, cohort=first_survey_windows(cdm),
                       start_date="window_start", end_date="window_end",
                       domains=STUDY_DOMAINS, output="indicator", concept_set_name="t2d",
                       min_n=2)


CONCEPT_SET_INDICATOR_SQL = f"""
SELECT person_id, window_start, window_end, CAST(CASE WHEN n >= 2 THEN 1 ELSE 0 END AS INTEGER) AS t2d
FROM ({CONCEPT_SET_COUNT_SQL})
"""


def survey_sitting_windows(cdm) -> DataFrame:
    """One cohort row per survey sitting, starting on the sitting's date."""
    return cdm.table("ds_survey").select(
        "person_id", F.to_date("survey_datetime").alias("window_start"))


def concept_set_windows_query(spark: SparkSession, root: str) -> DataFrame:
    """Hypertension diagnoses counted from each survey sitting onward (one-sided windows,
    several per person)."""
    cdm = dataset(spark, root)
    counts = concept_set(cdm, HYPERTENSION_CONCEPTS, cohort=survey_sitting_windows(cdm),
                         start_date="window_start", domains=["condition"], output="count",
                         concept_set_name="n")
    return counts.select("person_id", "window_start",
                         F.lit("2100-01-01").cast("date").alias("window_end"), "n")


CONCEPT_SET_WINDOWS_SQL = f"""
WITH w AS (SELECT DISTINCT person_id, CAST(survey_datetime AS DATE) AS window_start FROM ds_survey),
e AS (SELECT DISTINCT person_id, condition_start_date AS d, condition_concept_id
      FROM condition_occurrence
      WHERE condition_concept_id IN ({sql_in(HYPERTENSION_CONCEPTS)}) AND condition_start_date IS NOT NULL)
SELECT w.person_id, w.window_start, DATE '2100-01-01' AS window_end, CAST(COUNT(e.d) AS BIGINT) AS n
FROM w LEFT JOIN e ON e.person_id = w.person_id AND e.d BETWEEN w.window_start AND DATE '2100-01-01'
GROUP BY w.person_id, w.window_start
"""


def concept_set_prune_values_query(spark: SparkSession, root: str) -> DataFrame:
    """Diabetes diagnosis events, searched in the diagnosis and lab tables; no lab row
    carries these concepts, so the value columns hold one (all-null) tuple and are dropped."""
    cdm = dataset(spark, root)
    searched = ["condition", "measurement"]
    events = concept_events(cdm, DIABETES_DIAGNOSES, searched)
    return drop_constant_values(events, value_columns(searched))


CONCEPT_SET_PRUNE_VALUES_SQL = f"""
SELECT DISTINCT o.person_id, o.condition_start_date AS concept_date,
       o.condition_concept_id AS concept_id, c.concept_name, c.domain_id AS concept_domain
FROM condition_occurrence o LEFT JOIN concept c ON c.concept_id = o.condition_concept_id
WHERE o.condition_concept_id IN ({sql_in(DIABETES_DIAGNOSES)}) AND o.condition_start_date IS NOT NULL
"""


def concept_set_job(spark: SparkSession, root: str, out_path: str,
                    concepts=T2D_CONCEPTS, domains=STUDY_DOMAINS, output: str = "count") -> DataFrame:
    """Whole concept-set job: validate, count study events per window, and write the
    result table at ``out_path`` (overwriting atomically); returns the stored rows."""
    cdm = dataset(spark, root)
    cohort = first_survey_windows(cdm)
    validate_concept_set_args(cohort, "window_start", "window_end", domains, output, 1)
    result = concept_set(cdm, concepts, cohort=cohort, start_date="window_start",
                         end_date="window_end", domains=domains, output=output,
                         concept_set_name="n")
    return replace_table(result, out_path)


def concept_set_job_query(spark: SparkSession, root: str) -> DataFrame:
    """The concept-set job writing its table under the shared workspace."""
    return concept_set_job(spark, root, f"{workspace(spark)}/tables/concept_set_counts")


CONCEPT_SET_JOB_SQL = CONCEPT_SET_COUNT_SQL


def concept_set_descendants_query(spark: SparkSession, root: str) -> DataFrame:
    """Per person, distinct diagnoses under a condition group (group included), any date."""
    cdm = dataset(spark, root)
    ids = resolve_concept_sets(cdm, [[{"concept_id": CONDITION_GROUP, "descendants": True}]])[0]
    counts = concept_set(cdm, ids, cohort=cdm.table("person").select("person_id"),
                         domains=["condition"], output="count", concept_set_name="n",
                         store_windows=False)
    return counts.select("person_id", "n")


CONCEPT_SET_DESCENDANTS_SQL = f"""
WITH ids AS (SELECT descendant_concept_id AS id FROM concept_ancestor WHERE ancestor_concept_id = {CONDITION_GROUP}
             UNION SELECT {CONDITION_GROUP}),
e AS (SELECT DISTINCT person_id, condition_start_date, condition_concept_id FROM condition_occurrence
      WHERE condition_concept_id IN (SELECT id FROM ids) AND condition_start_date IS NOT NULL)
SELECT p.person_id, CAST(COUNT(e.person_id) AS BIGINT) AS n
FROM person p LEFT JOIN e ON e.person_id = p.person_id GROUP BY p.person_id
"""


# The study's concepts with two procedures, a device and a kind of visit, which live in other tables.
ALL_DOMAIN_CONCEPTS = (*T2D_CONCEPTS, 7810001, 7810002, 7820001, 7830001)


def concept_set_all_domains_query(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct events per person inside their window, over all event tables of the dataset."""
    cdm = dataset(spark, root)
    return concept_set(cdm, ALL_DOMAIN_CONCEPTS, cohort=first_survey_windows(cdm), start_date="window_start", end_date="window_end",
                       output="count", concept_set_name="n")


def _all_events_sql() -> str:
    parts = []
    for d in DOMAINS.values():
        values = ", ".join(v if v in d.value_cols else f"CAST(NULL AS {t.upper().replace('STRING', 'VARCHAR')}) AS {v}" for v, t in VALUE_TYPES.items())
        parts.append(f"SELECT person_id, {d.start_col} AS concept_date, {d.concept_col} AS concept_id, {values} FROM {d.table} "
                     f"WHERE {d.concept_col} IN ({sql_in(ALL_DOMAIN_CONCEPTS)})")
    return "\nUNION\n".join(parts)


CONCEPT_SET_ALL_DOMAINS_SQL = f"""
WITH w AS ({WINDOWS_SQL}), e AS ({_all_events_sql()})
SELECT w.person_id, w.window_start, w.window_end, CAST(COUNT(e.concept_id) AS BIGINT) AS n
FROM w LEFT JOIN e ON e.person_id = w.person_id AND e.concept_date BETWEEN w.window_start AND w.window_end
GROUP BY w.person_id, w.window_start, w.window_end
"""
