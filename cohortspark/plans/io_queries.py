"""Reading, writing and restricting tables: scans, SQL, lookups, CSV exchange and
validated loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join
from ..operators.lookups import MAX_BROADCAST_ROWS
from ..sources.files import export_csv, import_csv
from ..sources.loading import load_validated
from ..sources.sql import lookup_table, run_sql
from ..sources.store import run_folder
from ..sources.tables import scan
from .common import dataset

# Study concepts with their labels; 7100028 has no diagnosis rows.
STUDY_LABELS = [(7100005, "T2D"), (7100006, "T2D"), (7100001, "HTN"), (7100028, "missing")]
EXPORT_SCHEMA = "observation_id bigint, person_id bigint, observation_date date, value_as_string string"


def table_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """The measurement table as stored, with its declared schema."""
    return scan(dataset(spark, root), "measurement")


TABLE_SCAN_SQL = "SELECT * FROM measurement"

# People born after a bound year; the year is a bound parameter.
BORN_AFTER_SQL_TEXT = "SELECT person_id, year_of_birth FROM {person} WHERE year_of_birth > :y"


def sql_query_query(spark: SparkSession, root: str) -> DataFrame:
    """People born after 1980, selected by user SQL with the year bound as a parameter."""
    return run_sql(dataset(spark, root), BORN_AFTER_SQL_TEXT, args={"y": 1980}, tables=["person"])


SQL_QUERY_SQL = "SELECT person_id, year_of_birth FROM person WHERE year_of_birth > 1980"


def lookup_table_query(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses and people per study label, from a small local lookup of concepts."""
    labels = lookup_table(spark, STUDY_LABELS, "concept_id bigint, label string")
    cond = dataset(spark, root).table("condition_occurrence")
    return (join(cond, labels, "inner", by={"condition_concept_id": "concept_id"})
            .groupBy("label")
            .agg(F.count_distinct("condition_occurrence_id").alias("n"),
                 F.count_distinct("person_id").alias("persons")))


LOOKUP_TABLE_SQL = """
SELECT l.label, CAST(COUNT(DISTINCT c.condition_occurrence_id) AS BIGINT) AS n,
       CAST(COUNT(DISTINCT c.person_id) AS BIGINT) AS persons
FROM condition_occurrence c JOIN (VALUES (7100005, 'T2D'), (7100006, 'T2D'), (7100001, 'HTN'),
                                         (7100028, 'missing')) l(concept_id, label)
  ON c.condition_concept_id = l.concept_id
GROUP BY l.label
"""


def ehr_observations(spark: SparkSession, root: str) -> DataFrame:
    """EHR observation rows (not survey answers) with their free text."""
    q = F.col("observation_source_concept_id")
    return (dataset(spark, root).table("observation")
            .where(q.isNull() | ~q.between(7500000, 7699999))
            .select("observation_id", "person_id", "observation_date", "value_as_string"))


def export_table(df: DataFrame, folder: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV with a header to ``folder`` and return the rows read back."""
    export_csv(df, folder)
    return import_csv(df.sparkSession, folder, schema, pattern="*.csv")


def export_table_query(spark: SparkSession, root: str) -> DataFrame:
    """EHR observation text exported as CSV to the shared workspace and read back."""
    folder = run_folder(spark, "exports") + "/ehr_observations"
    return export_table(ehr_observations(spark, root), folder, EXPORT_SCHEMA)


EXPORT_TABLE_SQL = """
SELECT observation_id, person_id, observation_date, value_as_string FROM observation
WHERE observation_source_concept_id IS NULL OR observation_source_concept_id NOT BETWEEN 7500000 AND 7699999
"""


def restrict_to_cohort(df: DataFrame, cohort) -> DataFrame:
    """Rows of ``df`` whose ``person_id`` is in the cohort: a list of ids or a frame with
    ``person_id``. A semi join never duplicates rows, whatever the cohort repeats."""
    if isinstance(cohort, DataFrame):
        return df.join(cohort.select("person_id"), "person_id", "left_semi").select(*df.columns)
    people = sorted({int(i) for i in cohort})
    ids = df.sparkSession.createDataFrame([(i,) for i in people], "person_id bigint")
    # The list's length is its size bound: broadcast it up to the lookup limit, else shuffle.
    if len(people) <= MAX_BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return df.join(ids, "person_id", "left_semi").select(*df.columns)


def restrict_to_cohort_query(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of people who sat the lifestyle survey."""
    cdm = dataset(spark, root)
    cohort = cdm.table("ds_survey").where(F.col("survey") == "Lifestyle")
    m = cdm.table("measurement").select("measurement_id", "person_id", "measurement_concept_id")
    return restrict_to_cohort(m, cohort)


RESTRICT_TO_COHORT_SQL = """
SELECT measurement_id, person_id, measurement_concept_id FROM measurement
WHERE person_id IN (SELECT person_id FROM ds_survey WHERE survey = 'Lifestyle')
"""


def event_load_validate_query(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered diagnoses, drop repeats, quarantine invalid rows and write the
    clean and quarantine tables to a fresh folder of the shared workspace."""
    out = run_folder(spark, "loads")
    return load_validated(spark, f"{root.rstrip('/')}/condition_occurrence.parquet", "condition", out)


EVENT_LOAD_VALIDATE_SQL = """
SELECT DISTINCT * FROM condition_occurrence
WHERE condition_start_date <> DATE '1900-01-01'
  AND NOT (condition_end_date IS NOT NULL AND condition_end_date < condition_start_date)
"""
