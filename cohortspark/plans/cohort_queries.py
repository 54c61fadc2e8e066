"""Cohort generation queries for a diabetes-group study cohort.

Definition 17: enter on the first diagnosis under condition group 1 with a year of
observation before it; require a drug under ingredient 0 within 180 days after and no
diagnosis under condition group 4 in the year before; end at the period end, a year
after entry, or the first insulin dispensing, whichever comes first.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohorts import (COHORT_SCHEMA, apply_inclusion, cohort_from_sql, cohort_periods,
                                 collapse_eras, entry_events, exit_dates, expand_concepts,
                                 generate_cohort)
from ..sources.store import materialize, replace_partitions
from .common import dataset, sql_in
from .period_queries import OBSERVATION_PERIOD_JOB_SQL

STUDY_COHORT = {
    "id": 17,
    "entry": {"domain": "condition",
              "concepts": [{"concept_id": 7100901, "descendants": True}],
              "prior_days": 365, "post_days": 0, "limit": "first"},
    "inclusion": {"rules": [
        {"name": "n_drug", "domain": "drug", "concepts": [{"concept_id": 7200900, "descendants": True}],
         "from_days": 0, "to_days": 180, "op": "at_least", "n": 1},
        {"name": "n_prior_group4", "domain": "condition",
         "concepts": [{"concept_id": 7100904, "descendants": True}],
         "from_days": -365, "to_days": -1, "op": "exactly", "n": 0},
    ], "combine": "all"},
    "exit": {"offset_days": 365,
             "censor": {"domain": "drug", "concepts": [{"concept_id": 7200011}]}},
    "collapse": {"gap_days": 0},
}

# The concept set of the expansion example: a group with its descendants, one drug,
# minus one diagnosis (with its descendants).
EXPANSION_ITEMS = [
    {"concept_id": 7100901, "descendants": True},
    {"concept_id": 7200001},
    {"concept_id": 7100008, "descendants": True, "exclude": True},
]
METFORMIN = (7200001, 7200002)
ERA_GAP_DAYS = 30


def study_definition(**changes) -> dict:
    """A copy of the study definition with top-level sections replaced."""
    d = copy.deepcopy(STUDY_COHORT)
    d.update(changes)
    return d


def cohort_expand_concepts_query(spark: SparkSession, root: str) -> DataFrame:
    """Concept ids of the expansion example concept set."""
    return expand_concepts(dataset(spark, root), EXPANSION_ITEMS)


def members_sql(concept_id: int) -> str:
    """DuckDB text of a concept with its descendants."""
    return (f"(SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = {concept_id} "
            f"UNION SELECT {concept_id})")


COHORT_EXPAND_CONCEPTS_SQL = f"""
SELECT DISTINCT CAST(concept_id AS BIGINT) AS concept_id FROM (
  SELECT descendant_concept_id AS concept_id FROM concept_ancestor WHERE ancestor_concept_id = 7100901
  UNION SELECT 7100901 UNION SELECT 7200001)
WHERE concept_id NOT IN {members_sql(7100008)}
"""


def cohort_entry_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Each person's first group-1 diagnosis with a year of observation before it."""
    cdm = dataset(spark, root)
    return entry_events(cdm, cohort_periods(cdm), STUDY_COHORT["entry"])


def entry_sql(group: int = 7100901) -> str:
    return f"""
SELECT op.person_id, MIN(c.condition_start_date) AS index_date,
       op.observation_period_start_date AS period_start, op.observation_period_end_date AS period_end
FROM condition_occurrence c JOIN ({OBSERVATION_PERIOD_JOB_SQL}) op ON op.person_id = c.person_id
WHERE c.condition_concept_id IN {members_sql(group)} AND c.condition_start_date IS NOT NULL
  AND c.condition_start_date >= op.observation_period_start_date + 365
  AND c.condition_start_date <= op.observation_period_end_date
GROUP BY op.person_id, op.observation_period_start_date, op.observation_period_end_date"""


COHORT_ENTRY_EVENTS_SQL = entry_sql()


def cohort_inclusion_query(spark: SparkSession, root: str) -> DataFrame:
    """Entries with a drug within 180 days after and no group-4 diagnosis in the prior year."""
    cdm = dataset(spark, root)
    entries = materialize(entry_events(cdm, cohort_periods(cdm), STUDY_COHORT["entry"]))
    kept = apply_inclusion(cdm, entries, STUDY_COHORT["inclusion"])
    return kept.select("person_id", "index_date", "period_start", "period_end", "n_drug")


def inclusion_sql(group: int = 7100901) -> str:
    return f"""
WITH e AS ({entry_sql(group)}),
a AS (SELECT e.person_id, COUNT(DISTINCT d.drug_exposure_id) AS n FROM e JOIN drug_exposure d
        ON d.person_id = e.person_id AND d.drug_concept_id IN {members_sql(7200900)}
       AND d.drug_exposure_start_date BETWEEN e.index_date AND e.index_date + 180
       AND d.drug_exposure_start_date BETWEEN e.period_start AND e.period_end
      GROUP BY e.person_id),
b AS (SELECT e.person_id, COUNT(DISTINCT c.condition_occurrence_id) AS n FROM e JOIN condition_occurrence c
        ON c.person_id = e.person_id AND c.condition_concept_id IN {members_sql(7100904)}
       AND c.condition_start_date BETWEEN e.index_date - 365 AND e.index_date - 1
       AND c.condition_start_date BETWEEN e.period_start AND e.period_end
      GROUP BY e.person_id)
SELECT e.person_id, e.index_date, e.period_start, e.period_end, CAST(COALESCE(a.n, 0) AS BIGINT) AS n_drug
FROM e LEFT JOIN a ON a.person_id = e.person_id LEFT JOIN b ON b.person_id = e.person_id
WHERE COALESCE(a.n, 0) >= 1 AND COALESCE(b.n, 0) = 0"""


COHORT_INCLUSION_SQL = inclusion_sql()


def cohort_exit_query(spark: SparkSession, root: str) -> DataFrame:
    """Episode end per included entry: earliest of period end, a year after entry and the
    first insulin dispensing on or after entry."""
    cdm = dataset(spark, root)
    entries = materialize(entry_events(cdm, cohort_periods(cdm), STUDY_COHORT["entry"]))
    kept = materialize(apply_inclusion(cdm, entries, STUDY_COHORT["inclusion"]))
    return exit_dates(cdm, kept, STUDY_COHORT["exit"])


def exit_sql(group: int = 7100901, offset: int = 365) -> str:
    return f"""
WITH i AS ({inclusion_sql(group)}),
c AS (SELECT i.person_id, MIN(d.drug_exposure_start_date) AS first_censor FROM i JOIN drug_exposure d
        ON d.person_id = i.person_id AND d.drug_concept_id = 7200011
       AND d.drug_exposure_start_date >= i.index_date GROUP BY i.person_id)
SELECT i.person_id, i.index_date AS start_date,
       least(i.period_end, i.index_date + {offset}, COALESCE(c.first_censor, i.period_end)) AS end_date
FROM i LEFT JOIN c ON c.person_id = i.person_id"""


COHORT_EXIT_SQL = exit_sql()


def cohort_eras_query(spark: SparkSession, root: str) -> DataFrame:
    """Metformin exposures merged into eras separated by more than 30 days."""
    cdm = dataset(spark, root)
    start = F.col("drug_exposure_start_date")
    end = F.col("drug_exposure_end_date")
    episodes = (cdm.table("drug_exposure")
                .where(F.col("drug_concept_id").isin(list(METFORMIN)) & start.isNotNull())
                .select("drug_exposure_id", "person_id", start.alias("start_date"),
                        F.when(end.isNull() | (end < start), start).otherwise(end).alias("end_date"))
                .distinct())
    return collapse_eras(episodes, ERA_GAP_DAYS)


def eras_sql(episodes_sql: str, gap: int) -> str:
    """Eras over ``(person_id, s, e, k)`` rows, ``k`` a tie-breaker."""
    return f"""
WITH m AS (SELECT *, MAX(e) OVER (PARTITION BY person_id ORDER BY s, e, k
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM ({episodes_sql})),
f AS (SELECT *, SUM(CASE WHEN prev IS NULL OR s > prev + {gap} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY person_id ORDER BY s, e, k ROWS UNBOUNDED PRECEDING) AS era FROM m)
SELECT person_id, MIN(s) AS era_start, MAX(e) AS era_end, CAST(COUNT(*) AS BIGINT) AS n
FROM f GROUP BY person_id, era"""


COHORT_ERAS_SQL = eras_sql(f"""
SELECT DISTINCT person_id, drug_exposure_start_date AS s,
       CASE WHEN drug_exposure_end_date IS NULL OR drug_exposure_end_date < drug_exposure_start_date
            THEN drug_exposure_start_date ELSE drug_exposure_end_date END AS e, drug_exposure_id AS k
FROM drug_exposure WHERE drug_concept_id IN ({sql_in(METFORMIN)}) AND drug_exposure_start_date IS NOT NULL""",
                           ERA_GAP_DAYS)


def cohort_generate_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole study cohort (definition 17) as four-column episodes."""
    return generate_cohort(dataset(spark, root), STUDY_COHORT)


def generate_sql(definition_id: int = 17, group: int = 7100901, offset: int = 365) -> str:
    eras = eras_sql(f"SELECT person_id, start_date AS s, end_date AS e, 0 AS k FROM ({exit_sql(group, offset)})", 0)
    return f"""
SELECT CAST({definition_id} AS BIGINT) AS cohort_definition_id, person_id,
       era_start AS cohort_start_date, era_end AS cohort_end_date FROM ({eras})"""


COHORT_GENERATE_SQL = generate_sql()


# Definition 19: every group-1 diagnosis inside the person's observation period enters,
# each is followed for 30 days, and episodes less than 30 days apart merge into one era.
ALL_ENTRIES_COHORT = {
    "id": 19,
    "entry": {"domain": "condition", "concepts": [{"concept_id": 7100901, "descendants": True}],
              "prior_days": 0, "post_days": 0, "limit": "all"},
    "exit": {"offset_days": 30},
    "collapse": {"gap_days": 30},
}


def cohort_all_entries_query(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of repeated group-1 diagnoses: every qualifying diagnosis starts a 30-day
    episode, and nearby episodes merge into eras."""
    return generate_cohort(dataset(spark, root), ALL_ENTRIES_COHORT)


COHORT_ALL_ENTRIES_SQL = f"""
SELECT CAST(19 AS BIGINT) AS cohort_definition_id, person_id, era_start AS cohort_start_date,
       era_end AS cohort_end_date FROM ({eras_sql(f"""
  SELECT DISTINCT op.person_id, c.condition_start_date AS s,
         least(op.observation_period_end_date, c.condition_start_date + 30) AS e, 0 AS k
  FROM condition_occurrence c JOIN ({OBSERVATION_PERIOD_JOB_SQL}) op ON op.person_id = c.person_id
  WHERE c.condition_concept_id IN {members_sql(7100901)} AND c.condition_start_date IS NOT NULL
    AND c.condition_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date""",
  30)})
"""


def write_cohort_table(episodes: DataFrame, path: str, definitions: list[int]) -> DataFrame:
    """Write episodes of the given definition ids into the shared cohort table at ``path``:
    all earlier episodes of these definitions go, also when a rerun finds nobody, and others
    stay; rerunning is idempotent."""
    return replace_partitions(episodes, path, "cohort_definition_id", COHORT_SCHEMA, definitions).select(
        "cohort_definition_id", "person_id", "cohort_start_date", "cohort_end_date")


def cohort_characteristics_query(spark: SparkSession, root: str) -> DataFrame:
    """Per gender, episodes and people of the study cohort and mean age at cohort start."""
    cdm = dataset(spark, root)
    episodes = generate_cohort(cdm, STUDY_COHORT)
    person = cdm.table("person").select("person_id", "gender_concept_id", "year_of_birth")
    return (episodes.join(person, "person_id", "inner")
            .groupBy("gender_concept_id")
            .agg(F.count(F.lit(1)).alias("n_episodes"),
                 F.count_distinct("person_id").alias("n_persons"),
                 F.avg(F.year("cohort_start_date") - F.col("year_of_birth")).alias("mean_age")))


COHORT_CHARACTERISTICS_SQL = f"""
SELECT p.gender_concept_id, CAST(COUNT(*) AS BIGINT) AS n_episodes,
       CAST(COUNT(DISTINCT g.person_id) AS BIGINT) AS n_persons,
       AVG(year(g.cohort_start_date) - p.year_of_birth) AS mean_age
FROM ({COHORT_GENERATE_SQL}) g JOIN person p ON p.person_id = g.person_id
GROUP BY p.gender_concept_id
"""

# Named Spark SQL steps of a simple diabetes cohort: the first group-1 diagnosis inside
# the person's observation period, followed for at most :days days.
SQL_COHORT_STEPS = (
    ("diagnoses", """
        SELECT c.person_id AS subject_id, MIN(c.condition_start_date) AS first_dx
        FROM {condition_occurrence} c
        WHERE c.condition_concept_id IN (
            SELECT descendant_concept_id FROM {concept_ancestor} WHERE ancestor_concept_id = :grp
            UNION SELECT :grp)
        GROUP BY c.person_id"""),
    ("episodes", """
        SELECT d.subject_id, d.first_dx AS cohort_start_date,
               LEAST(op.observation_period_end_date, date_add(d.first_dx, :days)) AS cohort_end_date
        FROM {diagnoses} d JOIN {observation_period} op ON op.person_id = d.subject_id
        WHERE d.first_dx BETWEEN op.observation_period_start_date AND op.observation_period_end_date"""),
)


def cohort_from_sql_query(spark: SparkSession, root: str) -> DataFrame:
    """A diabetes cohort written as named SQL steps over the derived periods."""
    return cohort_from_sql(dataset(spark, root), 21, SQL_COHORT_STEPS,
                           args={"grp": 7100901, "days": 365})


COHORT_FROM_SQL_SQL = f"""
WITH d AS (SELECT person_id, MIN(condition_start_date) AS first_dx FROM condition_occurrence
           WHERE condition_concept_id IN {members_sql(7100901)} GROUP BY person_id)
SELECT CAST(21 AS BIGINT) AS cohort_definition_id, d.person_id, d.first_dx AS cohort_start_date,
       least(op.observation_period_end_date, d.first_dx + 365) AS cohort_end_date
FROM d JOIN ({OBSERVATION_PERIOD_JOB_SQL}) op ON op.person_id = d.person_id
WHERE d.first_dx BETWEEN op.observation_period_start_date AND op.observation_period_end_date
"""
