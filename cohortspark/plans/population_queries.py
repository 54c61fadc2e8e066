"""What studies ask of a cohort next: how it came about, who compares with it, and what happens to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import agreement, cohorts, outcomes, population, propensity
from ..sources.store import materialize
from .cohort_queries import (COHORT_GENERATE_SQL, STUDY_COHORT, cohort_entry_events_query, cohort_generate_query, entry_sql,
                             inclusion_sql, members_sql)
from .common import dataset, sql_in
from .period_queries import OBSERVATION_PERIOD_JOB_SQL
from .survey_queries import health_sql

DIABETES_GROUP = 7100901
KIDNEY_GROUP = 7100905
CONDITION_GROUPS = tuple(range(7100900, 7100910))
INGREDIENTS = tuple(range(7200900, 7200908))
FIRST_YEAR, LAST_YEAR = 2010, 2024
ATTRITION_STEPS = ("all", "diagnosis", "observed", "drug", "no excluded diagnosis")
MOST_CONTROLS = 4
# Family-history answers for oneself, each with the diagnosis group that confirms it.
SELF_REPORTS = {7620011: 7100900, 7620021: 7100906, 7620031: 7100901, 7620041: 7100902}
# Starters of the first drugs are compared with starters of the second.
METFORMIN, INSULIN = (7200001, 7200002), (7200011,)
WOMAN = 7000001


def cohort_attrition_query(spark: SparkSession, root: str) -> DataFrame:
    """People left after each step of the study cohort's definition."""
    return cohorts.attrition(dataset(spark, root), STUDY_COHORT, ATTRITION_STEPS)


COHORT_ATTRITION_SQL = f"""
WITH e AS ({entry_sql()}),
drug AS (SELECT e.person_id FROM e WHERE EXISTS (
  SELECT 1 FROM drug_exposure d WHERE d.person_id = e.person_id AND d.drug_concept_id IN {members_sql(7200900)}
     AND d.drug_exposure_start_date BETWEEN e.index_date AND e.index_date + 180
     AND d.drug_exposure_start_date BETWEEN e.period_start AND e.period_end)),
s AS (
  SELECT 0 AS step, (SELECT COUNT(DISTINCT person_id) FROM person) AS n
  UNION ALL SELECT 1, (SELECT COUNT(DISTINCT person_id) FROM condition_occurrence
                       WHERE condition_concept_id IN {members_sql(DIABETES_GROUP)} AND person_id IN (SELECT person_id FROM person))
  UNION ALL SELECT 2, (SELECT COUNT(DISTINCT person_id) FROM e WHERE person_id IN (SELECT person_id FROM person))
  UNION ALL SELECT 3, (SELECT COUNT(DISTINCT person_id) FROM drug WHERE person_id IN (SELECT person_id FROM person))
  UNION ALL SELECT 4, (SELECT COUNT(DISTINCT person_id) FROM ({inclusion_sql()}) WHERE person_id IN (SELECT person_id FROM person)))
SELECT CAST(step AS INTEGER) AS step, ['all', 'diagnosis', 'observed', 'drug', 'no excluded diagnosis'][step + 1] AS name,
       CAST(n AS BIGINT) AS n_persons, CAST(COALESCE(LAG(n) OVER (ORDER BY step) - n, 0) AS BIGINT) AS n_lost FROM s
"""


def incidence_by_year_query(spark: SparkSession, root: str) -> DataFrame:
    """New diagnoses per 1,000 person-years, for each condition group and year."""
    cdm = dataset(spark, root)
    return population.incidence_by_year(cohorts.cohort_periods(cdm), population.first_diagnoses(cdm, CONDITION_GROUPS),
                                        CONDITION_GROUPS, FIRST_YEAR, LAST_YEAR)


# Each person, group and year on its own, with the days at risk counted from the dates.
INCIDENCE_BY_YEAR_SQL = f"""
WITH g AS (SELECT CAST(unnest(range(7100900, 7100910)) AS BIGINT) AS group_id),
y AS (SELECT CAST(unnest(range({FIRST_YEAR}, {LAST_YEAR} + 1)) AS INTEGER) AS year),
members AS (SELECT ancestor_concept_id AS group_id, descendant_concept_id AS concept_id FROM concept_ancestor
            UNION SELECT group_id, group_id FROM g),
onset AS (SELECT m.group_id, c.person_id, MIN(c.condition_start_date) AS onset FROM condition_occurrence c
          JOIN members m ON m.concept_id = c.condition_concept_id GROUP BY 1, 2),
risk AS (SELECT g.group_id, p.person_id, p.observation_period_start_date AS s, o.onset,
                least(p.observation_period_end_date, COALESCE(o.onset, p.observation_period_end_date)) AS e
         FROM ({OBSERVATION_PERIOD_JOB_SQL}) p CROSS JOIN g
         LEFT JOIN onset o ON o.person_id = p.person_id AND o.group_id = g.group_id
         WHERE o.onset IS NULL OR o.onset > p.observation_period_start_date),
parts AS (SELECT y.year, r.*, least(e, make_date(year, 12, 31)) - greatest(s, make_date(year, 1, 1)) + 1 AS days
          FROM risk r JOIN y ON s <= make_date(year, 12, 31) AND e >= make_date(year, 1, 1)),
sums AS (SELECT group_id, year, COUNT(*) AS n_at_risk, SUM(days) AS person_days,
                COUNT(*) FILTER (WHERE onset = e AND year(onset) = year) AS n_cases FROM parts GROUP BY 1, 2)
SELECT g.group_id, y.year, CAST(COALESCE(n_at_risk, 0) AS BIGINT) AS n_at_risk, CAST(COALESCE(n_cases, 0) AS BIGINT) AS n_cases,
       CAST(COALESCE(person_days, 0) AS BIGINT) AS person_days, n_cases * 365250.0 / person_days AS rate
FROM g CROSS JOIN y LEFT JOIN sums s ON s.group_id = g.group_id AND s.year = y.year
"""


def _case_and_control_people(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The study cohort's episodes, and the cohort with its matched controls."""
    cdm = dataset(spark, root)
    episodes = materialize(cohort_generate_query(spark, root))
    people = cdm.table("person").select("person_id", "gender_concept_id", "year_of_birth").distinct()
    ill = population.first_diagnoses(cdm, [DIABETES_GROUP]).select("person_id")
    free = cohorts.cohort_periods(cdm).select("person_id").join(ill, "person_id", "left_anti")
    cases = people.join(episodes.select("person_id").distinct(), "person_id", "left_semi")
    return episodes, population.matched_controls(cases, people.join(free, "person_id", "left_semi"), ["gender_concept_id", "year_of_birth"], MOST_CONTROLS)


def matched_controls_query(spark: SparkSession, root: str) -> DataFrame:
    """Up to four people without diabetes for each member of the study cohort, of the same gender and birth year."""
    return _case_and_control_people(spark, root)[1]


MATCHED_CONTROLS_SQL = f"""
WITH cases AS (SELECT p.*, row_number() OVER (PARTITION BY gender_concept_id, year_of_birth ORDER BY person_id) AS r,
                      COUNT(*) OVER (PARTITION BY gender_concept_id, year_of_birth) AS c
               FROM (SELECT DISTINCT person_id, gender_concept_id, year_of_birth FROM person) p
               WHERE person_id IN (SELECT person_id FROM ({COHORT_GENERATE_SQL}))),
controls AS (SELECT p.*, row_number() OVER (PARTITION BY gender_concept_id, year_of_birth ORDER BY person_id) AS r
             FROM (SELECT DISTINCT person_id, gender_concept_id, year_of_birth FROM person) p
             WHERE person_id IN (SELECT person_id FROM ({OBSERVATION_PERIOD_JOB_SQL}))
               AND person_id NOT IN (SELECT person_id FROM condition_occurrence
                                     WHERE condition_concept_id IN {members_sql(DIABETES_GROUP)} AND person_id IS NOT NULL))
SELECT a.person_id AS case_id, CAST((b.r - 1) // a.c + 1 AS INTEGER) AS control_no, b.person_id AS control_id,
       a.gender_concept_id, a.year_of_birth
FROM cases a LEFT JOIN controls b ON a.gender_concept_id = b.gender_concept_id AND a.year_of_birth = b.year_of_birth
  AND a.r = (b.r - 1) % a.c + 1 AND (b.r - 1) // a.c < {MOST_CONTROLS}
"""


def covariate_balance_query(spark: SparkSession, root: str) -> DataFrame:
    """For every diagnosis, drug and procedure of the year before the index date: how many cases and controls had it."""
    episodes, matched = _case_and_control_people(spark, root)
    index = episodes.groupBy(F.col("person_id").alias("case_id")).agg(F.min("cohort_start_date").alias("index_date"))
    return outcomes.covariate_balance(dataset(spark, root), materialize(matched.join(index, "case_id")), ["condition", "drug", "procedure"])


COVARIATE_BALANCE_SQL = f"""
WITH m AS (SELECT m.*, g.cohort_start_date AS d, COUNT(*) OVER (PARTITION BY case_id) AS k
           FROM ({MATCHED_CONTROLS_SQL}) m JOIN ({COHORT_GENERATE_SQL}) g ON g.person_id = m.case_id WHERE control_id IS NOT NULL),
ev AS (SELECT person_id, condition_concept_id AS concept_id, condition_start_date AS t FROM condition_occurrence
       UNION SELECT person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure
       UNION SELECT person_id, procedure_concept_id, procedure_date FROM procedure_occurrence),
n AS (SELECT COUNT(DISTINCT case_id) AS n FROM m),
a AS (SELECT ev.concept_id, COUNT(DISTINCT m.case_id) / any_value(n.n) AS p FROM m JOIN ev ON ev.person_id = m.case_id
        AND ev.t BETWEEN m.d - 365 AND m.d - 1 CROSS JOIN n GROUP BY 1),
b AS (SELECT concept_id, SUM(1.0 / k) / any_value(n) AS p FROM (
        SELECT DISTINCT ev.concept_id, m.control_id, m.k, n.n FROM m JOIN ev ON ev.person_id = m.control_id
          AND ev.t BETWEEN m.d - 365 AND m.d - 1 CROSS JOIN n) GROUP BY 1),
p AS (SELECT COALESCE(a.concept_id, b.concept_id) AS concept_id, COALESCE(a.p, 0) AS p, COALESCE(b.p, 0) AS q
      FROM a FULL JOIN b ON b.concept_id = a.concept_id)
SELECT concept_id, CAST(p AS DOUBLE) AS p_cases, CAST(q AS DOUBLE) AS p_controls,
       CASE WHEN p * (1 - p) + q * (1 - q) > 1e-12 THEN (p - q) / sqrt((p * (1 - p) + q * (1 - q)) / 2) END AS smd FROM p
"""


def diagnosis_agreement_query(spark: SparkSession, root: str) -> DataFrame:
    """People by self-reported condition and recorded diagnosis."""
    return agreement.diagnosis_agreement(dataset(spark, root), SELF_REPORTS)


def _agreement_sql(answer: int, group: int) -> str:
    specific, overall = ([7520001, 7520002], 7510001) if answer < 7620030 else ([7520011, 7520012], 7510002)
    return f"""
SELECT CAST({answer} AS BIGINT) AS answer_id, h.r AS self_report,
       CAST(h.person_id IN (SELECT person_id FROM condition_occurrence WHERE condition_concept_id IN {members_sql(group)}
                            AND person_id IS NOT NULL) AS INTEGER) AS recorded, COUNT(DISTINCT h.person_id) AS n_persons
FROM ({health_sql(answer, specific, overall, "r")}) h GROUP BY 1, 2, 3"""


DIAGNOSIS_AGREEMENT_SQL = "\nUNION ALL".join(_agreement_sql(*pair) for pair in SELF_REPORTS.items())


def time_to_complication_query(spark: SparkSession, root: str) -> DataFrame:
    """Share of people with diabetes still free of kidney disease, by gender and days since the diagnosis."""
    cdm = dataset(spark, root)
    entries = cohort_entry_events_query(spark, root)
    outcome = population.first_diagnoses(cdm, [KIDNEY_GROUP]).select("person_id", "onset")
    people = cdm.table("person").select("person_id", "gender_concept_id").distinct()
    event = F.coalesce(F.col("onset") <= F.col("period_end"), F.lit(False))
    followed = (entries.join(outcome, "person_id", "left").where(F.col("onset").isNull() | (F.col("onset") > F.col("index_date")))
                .join(people, "person_id")
                .select("gender_concept_id", event.alias("event"), F.date_diff(F.when(event, F.col("onset")).otherwise(F.col("period_end")), "index_date").alias("day")))
    return outcomes.survival(followed, "gender_concept_id")


TIME_TO_COMPLICATION_SQL = f"""
WITH o AS (SELECT person_id, MIN(condition_start_date) AS onset FROM condition_occurrence
           WHERE condition_concept_id IN {members_sql(KIDNEY_GROUP)} GROUP BY 1),
f AS (SELECT p.gender_concept_id, COALESCE(o.onset <= e.period_end, false) AS event,
             CAST(CASE WHEN o.onset <= e.period_end THEN o.onset ELSE e.period_end END - e.index_date AS INTEGER) AS day
      FROM ({entry_sql()}) e JOIN (SELECT DISTINCT person_id, gender_concept_id FROM person) p ON p.person_id = e.person_id
      LEFT JOIN o ON o.person_id = e.person_id WHERE o.onset IS NULL OR o.onset > e.index_date),
d AS (SELECT gender_concept_id, day, COUNT(*) AS n_events FROM f WHERE event GROUP BY 1, 2),
r AS (SELECT d.*, (SELECT COUNT(*) FROM f WHERE f.gender_concept_id = d.gender_concept_id AND f.day >= d.day) AS n_at_risk FROM d)
SELECT gender_concept_id, day, CAST(n_at_risk AS BIGINT) AS n_at_risk, CAST(n_events AS BIGINT) AS n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY gender_concept_id ORDER BY day) AS survival FROM r
"""


def treatment_pathways_query(spark: SparkSession, root: str) -> DataFrame:
    """In which order members of the study cohort start their drugs."""
    return outcomes.treatment_pathways(dataset(spark, root), materialize(cohort_generate_query(spark, root)), INGREDIENTS)


TREATMENT_PATHWAYS_SQL = f"""
WITH g AS ({COHORT_GENERATE_SQL}),
members AS (SELECT ancestor_concept_id AS i, descendant_concept_id AS c FROM concept_ancestor WHERE ancestor_concept_id IN ({sql_in(INGREDIENTS)})
            UNION SELECT i, i FROM (SELECT CAST(unnest(range(7200900, 7200908)) AS BIGINT) AS i)),
s AS (SELECT g.person_id, m.i, MIN(d.drug_exposure_start_date) AS t FROM g JOIN drug_exposure d ON d.person_id = g.person_id
        AND d.drug_exposure_start_date BETWEEN g.cohort_start_date AND g.cohort_end_date JOIN members m ON m.c = d.drug_concept_id GROUP BY 1, 2),
days AS (SELECT person_id, t, string_agg(CAST(i AS VARCHAR), '+' ORDER BY i) AS x FROM s GROUP BY 1, 2),
p AS (SELECT person_id, string_agg(x, '>' ORDER BY t) AS path FROM days GROUP BY 1)
SELECT COALESCE(p.path, '') AS path, COUNT(*) AS n_persons FROM g LEFT JOIN p ON p.person_id = g.person_id GROUP BY 1
"""


def propensity_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a person starts metformin rather than insulin, given age, gender and earlier diagnoses."""
    cdm = dataset(spark, root)
    return propensity.propensity_scores(cdm, METFORMIN, INSULIN, CONDITION_GROUPS, WOMAN)
