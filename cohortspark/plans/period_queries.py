"""Observation-period queries: EHR provenance, spans, periods and eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.periods import (clamp_periods, ehr_domain_spans, ehr_events, index_date,
                                 lookback_eligibility, observation_period, people_with_ehr,
                                 period_table)
from ..sources.store import materialize, replace_table, workspace
from ..sources.tables import SCHEMAS
from .common import dataset

# Periods are clamped to start no earlier than this date.
CLAMP_CUTOFF = dt.date(2018, 1, 1)


def ehr_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Event rows whose provenance marks an EHR site, one per domain and event id."""
    return ehr_events(dataset(spark, root))


def _ehr_union_sql() -> str:
    parts = []
    for dom, table, start, end in (
            ("condition", "condition_occurrence", "condition_start_date", "condition_end_date"),
            ("drug", "drug_exposure", "drug_exposure_start_date", "drug_exposure_end_date"),
            ("measurement", "measurement", "measurement_date", "NULL"),
            ("observation", "observation", "observation_date", "NULL")):
        parts.append(f"""
      SELECT DISTINCT '{dom}' AS domain, t.{table}_id AS event_id, t.person_id,
             t.{start} AS start_date, CAST({'t.' + end if end != 'NULL' else 'NULL'} AS DATE) AS end_date
      FROM {table} t JOIN {table}_ext x ON x.{table}_id = t.{table}_id
      WHERE lower(x.src_id) LIKE 'ehr site%'""")
    return "\n      UNION ALL".join(parts)


EHR_EVENTS_SQL = _ehr_union_sql()


def ehr_domain_spans_query(spark: SparkSession, root: str) -> DataFrame:
    """First and last EHR date per person and event table."""
    return ehr_domain_spans(dataset(spark, root))


EHR_DOMAIN_SPANS_SQL = f"""
SELECT person_id, domain, MIN(start_date) AS first_date,
       CASE WHEN MAX(start_date) IS NULL THEN MAX(end_date)
            WHEN MAX(end_date) IS NULL THEN MAX(start_date)
            ELSE greatest(MAX(start_date), MAX(end_date)) END AS last_date
FROM ({EHR_EVENTS_SQL}) GROUP BY person_id, domain
"""


def observation_period_query(spark: SparkSession, root: str) -> DataFrame:
    """One EHR span per person of ``person``; nulls for people without EHR data."""
    return observation_period(dataset(spark, root))


OBSERVATION_PERIOD_SQL = f"""
SELECT p.person_id, s.observation_period_start_date, s.observation_period_end_date
FROM person p LEFT JOIN (
  SELECT person_id, MIN(first_date) AS observation_period_start_date,
         MAX(last_date) AS observation_period_end_date
  FROM ({EHR_DOMAIN_SPANS_SQL}) GROUP BY person_id) s ON s.person_id = p.person_id
"""


def observation_period_job(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Derive observation periods (people with EHR data) and write them as the period
    table at ``out_path``, replacing any earlier version atomically."""
    return replace_table(period_table(dataset(spark, root)), out_path, SCHEMAS["observation_period"])


def observation_period_job_query(spark: SparkSession, root: str) -> DataFrame:
    """The period job writing its table under the shared workspace."""
    return observation_period_job(spark, root, f"{workspace(spark)}/tables/observation_period")


OBSERVATION_PERIOD_JOB_SQL = f"""
SELECT person_id AS observation_period_id, person_id, observation_period_start_date,
       observation_period_end_date
FROM ({OBSERVATION_PERIOD_SQL})
WHERE observation_period_start_date IS NOT NULL AND observation_period_end_date IS NOT NULL
"""


def index_date_query(spark: SparkSession, root: str) -> DataFrame:
    """Date of each person's first survey sitting."""
    return index_date(dataset(spark, root))


INDEX_DATE_SQL = """
SELECT person_id, CAST(MIN(survey_datetime) AS DATE) AS index_date FROM ds_survey GROUP BY person_id
"""


def lookback_eligibility_query(spark: SparkSession, root: str) -> DataFrame:
    """People observed from at least a year before their first survey through it."""
    cdm = dataset(spark, root)
    return lookback_eligibility(index_date(cdm), observation_period(cdm), months=12)


LOOKBACK_ELIGIBILITY_SQL = f"""
SELECT i.person_id, i.index_date, o.observation_period_start_date, o.observation_period_end_date
FROM ({INDEX_DATE_SQL}) i JOIN ({OBSERVATION_PERIOD_SQL}) o ON o.person_id = i.person_id
WHERE o.observation_period_start_date <= CAST(i.index_date - INTERVAL 12 MONTH AS DATE)
  AND i.index_date <= o.observation_period_end_date
"""


def clamp_periods_query(spark: SparkSession, root: str) -> DataFrame:
    """Observation periods clamped to start no earlier than 2018-01-01, keeping only
    periods that end after it."""
    return clamp_periods(observation_period(dataset(spark, root)), CLAMP_CUTOFF)


CLAMP_PERIODS_SQL = f"""
SELECT person_id,
       CASE WHEN observation_period_start_date < DATE '2018-01-01' THEN DATE '2018-01-01'
            ELSE observation_period_start_date END AS observation_period_start_date,
       observation_period_end_date
FROM ({OBSERVATION_PERIOD_SQL}) WHERE observation_period_end_date > DATE '2018-01-01'
"""


def materialize_query(spark: SparkSession, root: str) -> DataFrame:
    """Observation periods computed once into reliable checkpoint storage and served
    from there on every later use."""
    return materialize(observation_period(dataset(spark, root)))


MATERIALIZE_SQL = OBSERVATION_PERIOD_SQL


def union_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people with any EHR-provenance row in any event table."""
    return people_with_ehr(dataset(spark, root))


UNION_DISTINCT_SQL = f"""
SELECT person_id FROM ({EHR_EVENTS_SQL}) GROUP BY person_id
"""

