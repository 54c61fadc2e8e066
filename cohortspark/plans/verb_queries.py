"""General table verbs applied to the clinical tables: projections, filters, aggregates,
reshaping, per-person row selection, sorting, set operations and scalar functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.answers import is_ehr_source, number_as_text
from ..operators.reshape import (fill_backward, fill_forward, latest_row, nest, pivot_latest, pivot_long, pivot_long_pairs,
                                 top_with_ties)
from ..sources.tables import DOMAINS
from .common import dataset

HEART_RATE = 7300001
BODY_WEIGHT = 7300004
# Vital signs pivoted to columns: concept id -> column name.
VITALS = {7300001: "hr", 7300004: "weight", 7300006: "sbp", 7300007: "dbp"}
FEMALE = 7000001
# Race concepts kept by the filter example: White and Asian.
FILTER_RACES = (7000011, 7000013)
EVENT_DOMAINS = ("condition", "drug", "measurement", "observation")
TOP_K = 10


def select_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Drug exposure columns chosen by prefix, renamed without it, then the person."""
    df = dataset(spark, root).table("drug_exposure")
    prefix = "drug_exposure_"
    picked = [c for c in df.columns if c.startswith(prefix)]
    return df.select(*[F.col(c).alias(c[len(prefix):]) for c in picked], "person_id")


SELECT_COLUMNS_SQL = """
SELECT drug_exposure_id AS id, drug_exposure_start_date AS start_date,
       drug_exposure_end_date AS end_date, person_id FROM drug_exposure
"""


def derive_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Exposure duration in days and start year, per drug exposure row."""
    df = dataset(spark, root).table("drug_exposure")
    return df.select("drug_exposure_id",
                     F.datediff("drug_exposure_end_date", "drug_exposure_start_date").alias("duration"),
                     F.year("drug_exposure_start_date").alias("start_year"))


DERIVE_COLUMNS_SQL = """
SELECT drug_exposure_id,
       CAST(drug_exposure_end_date - drug_exposure_start_date AS INTEGER) AS duration,
       CAST(year(drug_exposure_start_date) AS INTEGER) AS start_year
FROM drug_exposure
"""


def filter_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Women born after 1980 with no provider or a listed race."""
    p = dataset(spark, root).table("person")
    keep = ((F.col("gender_concept_id") == FEMALE) & (F.col("year_of_birth") > 1980)
            & (F.col("provider_id").isNull() | F.col("race_concept_id").isin(list(FILTER_RACES))))
    return p.where(keep).select("person_id", "year_of_birth")


FILTER_ROWS_SQL = """
SELECT person_id, year_of_birth FROM person
WHERE gender_concept_id = 7000001 AND year_of_birth > 1980
  AND (provider_id IS NULL OR race_concept_id IN (7000011, 7000013))
"""


def summarize_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Per person: highest and lowest heart rate and readings above 100."""
    m = (dataset(spark, root).table("measurement")
         .where(F.col("measurement_concept_id") == HEART_RATE)
         .select("measurement_id", "person_id", "value_as_number")
         .distinct())
    x = F.col("value_as_number")
    return m.groupBy("person_id").agg(F.max(x).alias("max_value"), F.min(x).alias("min_value"),
                                      F.count_if(x > 100).alias("n_high"))


SUMMARIZE_BY_SQL = """
SELECT person_id, MAX(value_as_number) AS max_value, MIN(value_as_number) AS min_value,
       CAST(COUNT(*) FILTER (WHERE value_as_number > 100) AS BIGINT) AS n_high
FROM (SELECT DISTINCT measurement_id, person_id, value_as_number FROM measurement
      WHERE measurement_concept_id = 7300001) GROUP BY person_id
"""


def distinct_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people, concepts and event ids per event table."""
    cdm = dataset(spark, root)
    parts = []
    for name in EVENT_DOMAINS:
        d = DOMAINS[name]
        parts.append(cdm.table(d.table).agg(
            F.count_distinct("person_id").alias("persons"),
            F.count_distinct(d.concept_col).alias("concepts"),
            F.count_distinct(d.id_col).alias("rows")).select(F.lit(name).alias("domain"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS domain, CAST(COUNT(DISTINCT person_id) AS BIGINT) AS persons, "
    f"CAST(COUNT(DISTINCT {DOMAINS[n].concept_col}) AS BIGINT) AS concepts, "
    f"CAST(COUNT(DISTINCT {DOMAINS[n].id_col}) AS BIGINT) AS rows FROM {DOMAINS[n].table}"
    for n in EVENT_DOMAINS)


def ordered_string_agg_query(spark: SparkSession, root: str) -> DataFrame:
    """Per person, distinct drug source codes sorted and joined by commas."""
    d = dataset(spark, root).table("drug_exposure")
    codes = d.select("person_id", "drug_source_value").distinct()
    listed = F.array_sort(F.collect_list("drug_source_value"))
    return (codes.groupBy("person_id").agg(listed.alias("__c"))
            .select("person_id", F.when(F.size("__c") > 0, F.array_join("__c", ",")).alias("codes")))


ORDERED_STRING_AGG_SQL = """
SELECT person_id, string_agg(DISTINCT drug_source_value, ',' ORDER BY drug_source_value) AS codes
FROM drug_exposure GROUP BY person_id
"""


def pivot_wide_query(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the latest value of four vital signs as columns."""
    m = (dataset(spark, root).table("measurement")
         .where(F.col("measurement_concept_id").isin(list(VITALS)) & F.col("value_as_number").isNotNull())
         .select("measurement_id", "person_id", "measurement_concept_id", "measurement_date",
                 "value_as_number")
         .distinct())
    return pivot_latest(m, "person_id", "measurement_concept_id", VITALS, "value_as_number",
                        ["measurement_date", "value_as_number"])


PIVOT_WIDE_SQL = "SELECT person_id, " + ", ".join(
    f"arg_max(CASE WHEN measurement_concept_id = {k} THEN value_as_number END, "
    f"CASE WHEN measurement_concept_id = {k} THEN (measurement_date, value_as_number) END) AS {v}"
    for k, v in VITALS.items()) + """
FROM (SELECT DISTINCT measurement_id, person_id, measurement_concept_id, measurement_date, value_as_number
      FROM measurement WHERE measurement_concept_id IN (7300001, 7300004, 7300006, 7300007)
        AND value_as_number IS NOT NULL)
GROUP BY person_id
"""


def pivot_long_query(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis start and end dates as rows of kind and date."""
    c = (dataset(spark, root).table("condition_occurrence")
         .select("condition_occurrence_id", "condition_start_date", "condition_end_date").distinct())
    return pivot_long(c, ["condition_occurrence_id"],
                      {"start": "condition_start_date", "end": "condition_end_date"},
                      names_to="kind", values_to="event_date")


PIVOT_LONG_SQL = """
SELECT DISTINCT condition_occurrence_id, 'start' AS kind, condition_start_date AS event_date
FROM condition_occurrence WHERE condition_start_date IS NOT NULL
UNION ALL
SELECT DISTINCT condition_occurrence_id, 'end', condition_end_date
FROM condition_occurrence WHERE condition_end_date IS NOT NULL
"""


def nest_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Family-history answers nested under each condition, sorted by relative."""
    c = dataset(spark, root).table("concept").where(
        (F.col("vocabulary_id") == "PPI") & (F.col("concept_class_id") == "Answer")
        & F.col("concept_name").contains(" - "))
    split = c.select(F.substring_index("concept_name", " - ", 1).alias("condition"),
                     F.regexp_extract("concept_name", r"^.*? - (.*)$", 1).alias("relative"),
                     "concept_id")
    return nest(split, ["condition"], ["relative", "concept_id"], "answers")


NEST_ROWS_SQL = """
SELECT condition, list({'relative': relative, 'concept_id': concept_id} ORDER BY relative, concept_id) AS answers
FROM (SELECT split_part(concept_name, ' - ', 1) AS condition,
             substr(concept_name, strpos(concept_name, ' - ') + 3) AS relative, concept_id
      FROM concept WHERE vocabulary_id = 'PPI' AND concept_class_id = 'Answer'
        AND contains(concept_name, ' - '))
GROUP BY condition
"""


def fill_values_query(spark: SparkSession, root: str) -> DataFrame:
    """Weight readings with each person's last known unit carried forward in date order."""
    m = (dataset(spark, root).table("measurement")
         .where(F.col("measurement_concept_id") == BODY_WEIGHT)
         .select("measurement_id", "person_id", "measurement_date", "unit_concept_id")
         .distinct())
    filled = fill_forward(m, "person_id", "measurement_date", ["measurement_date", "measurement_id"],
                          "unit_concept_id", "unit_filled")
    return filled.select("measurement_id", "person_id", "measurement_date", "unit_filled")


FILL_VALUES_SQL = """
SELECT measurement_id, person_id, measurement_date,
       last_value(unit_concept_id IGNORE NULLS) OVER (
         PARTITION BY person_id ORDER BY measurement_date, measurement_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS unit_filled
FROM (SELECT DISTINCT measurement_id, person_id, measurement_date, unit_concept_id FROM measurement
      WHERE measurement_concept_id = 7300004)
"""


def latest_row_query(spark: SparkSession, root: str) -> DataFrame:
    """Each person's most recent diagnosis (ties: the largest id)."""
    c = dataset(spark, root).table("condition_occurrence").select(
        "person_id", "condition_occurrence_id", "condition_concept_id", "condition_start_date")
    return latest_row(c, "person_id", ["condition_start_date", "condition_occurrence_id"])


LATEST_ROW_SQL = """
SELECT person_id, condition_occurrence_id, condition_concept_id, condition_start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id
                               ORDER BY condition_start_date DESC, condition_occurrence_id DESC) AS r
  FROM condition_occurrence) WHERE r = 1
"""


def top_with_ties_query(spark: SparkSession, root: str) -> DataFrame:
    """Every diagnosis on each person's latest diagnosis date."""
    c = (dataset(spark, root).table("condition_occurrence")
         .select("person_id", "condition_occurrence_id", "condition_start_date")
         .distinct())
    return top_with_ties(c, "person_id", "condition_start_date")


TOP_WITH_TIES_SQL = """
SELECT person_id, condition_occurrence_id, condition_start_date FROM (
  SELECT *, rank() OVER (PARTITION BY person_id ORDER BY condition_start_date DESC) AS r
  FROM (SELECT DISTINCT person_id, condition_occurrence_id, condition_start_date
        FROM condition_occurrence)) WHERE r = 1
"""


def sort_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Lab provenance sites by row count, descending, ties by site (nulls last), ranked.

    The rank is a global order over one row per site (a small aggregate), so the single
    ordering partition holds sites, not rows.
    """
    counts = (dataset(spark, root).table("measurement_ext").groupBy("src_id")
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.orderBy(F.col("n").desc(), F.col("src_id").asc_nulls_last())
    return (counts.select(F.row_number().over(w).cast("int").alias("rank"), "src_id", "n")
            .orderBy("rank"))


SORT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, src_id ASC NULLS LAST) AS INTEGER) AS rank, src_id, n
FROM (SELECT src_id, CAST(COUNT(*) AS BIGINT) AS n FROM measurement_ext GROUP BY src_id)
"""


def limit_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten people with the most distinct diagnoses (ties: smaller id first)."""
    counts = (dataset(spark, root).table("condition_occurrence").groupBy("person_id")
              .agg(F.count_distinct("condition_occurrence_id").alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("person_id").asc()).limit(TOP_K)


LIMIT_ROWS_SQL = """
SELECT person_id, CAST(COUNT(DISTINCT condition_occurrence_id) AS BIGINT) AS n
FROM condition_occurrence GROUP BY person_id ORDER BY n DESC, person_id LIMIT 10
"""


def union_all_query(spark: SparkSession, root: str) -> DataFrame:
    """Dated events of the four event tables stacked by column name."""
    cdm = dataset(spark, root)
    out = None
    for name in EVENT_DOMAINS:
        d = DOMAINS[name]
        cols = [F.lit(name).alias("domain"), "person_id", F.col(d.concept_col).alias("concept_id"),
                F.col(d.start_col).alias("event_date")]
        if "value_as_number" in d.value_cols:
            cols.append("value_as_number")
        part = cdm.table(d.table).select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("domain", "person_id", "concept_id", "event_date", "value_as_number")


UNION_ALL_SQL = """
SELECT 'condition' AS domain, person_id, condition_concept_id AS concept_id,
       condition_start_date AS event_date, CAST(NULL AS DOUBLE) AS value_as_number FROM condition_occurrence
UNION ALL SELECT 'drug', person_id, drug_concept_id, drug_exposure_start_date, NULL FROM drug_exposure
UNION ALL SELECT 'measurement', person_id, measurement_concept_id, measurement_date, value_as_number FROM measurement
UNION ALL SELECT 'observation', person_id, observation_concept_id, observation_date, value_as_number FROM observation
"""


def conditionals_query(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate readings classed low, normal, high or unknown; missing codes filled."""
    m = (dataset(spark, root).table("measurement")
         .where(F.col("measurement_concept_id") == HEART_RATE)
         .select("measurement_id", "value_as_number", "value_as_concept_id")
         .distinct())
    x = F.col("value_as_number")
    band = (F.when(x.isNull(), "unknown").when(x < 60, "low").when(x > 100, "high")
            .otherwise("normal"))
    return m.select("measurement_id", band.alias("band"),
                    F.coalesce(F.col("value_as_concept_id"), F.lit(0).cast("bigint")).alias("value_code"))


CONDITIONALS_SQL = """
SELECT measurement_id,
       CASE WHEN value_as_number IS NULL THEN 'unknown' WHEN value_as_number < 60 THEN 'low'
            WHEN value_as_number > 100 THEN 'high' ELSE 'normal' END AS band,
       COALESCE(value_as_concept_id, 0) AS value_code
FROM (SELECT DISTINCT measurement_id, value_as_number, value_as_concept_id FROM measurement
      WHERE measurement_concept_id = 7300001)
"""


def string_match_query(spark: SparkSession, root: str) -> DataFrame:
    """Lab provenance rows counted by prefix, substring, exact and null tests on the site."""
    src = F.col("src_id")
    low = F.lower(src)
    counts = dataset(spark, root).table("measurement_ext").agg(
        F.count_if(is_ehr_source(src)).alias("prefix"),
        F.count_if(low.contains("ehr site")).alias("contains"),
        F.count_if(src == "PPI/PM").alias("ppi"),
        F.count_if(src.isNull()).alias("null"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"`{k}`").alias("n"))
        for k in ("prefix", "contains", "ppi", "null")])))


STRING_MATCH_SQL = """
SELECT 'prefix' AS kind, CAST(COUNT(*) FILTER (WHERE starts_with(lower(src_id), 'ehr site')) AS BIGINT) AS n FROM measurement_ext
UNION ALL SELECT 'contains', COUNT(*) FILTER (WHERE contains(lower(src_id), 'ehr site')) FROM measurement_ext
UNION ALL SELECT 'ppi', COUNT(*) FILTER (WHERE src_id = 'PPI/PM') FROM measurement_ext
UNION ALL SELECT 'null', COUNT(*) FILTER (WHERE src_id IS NULL) FROM measurement_ext
"""


def string_transform_query(spark: SparkSession, root: str) -> DataFrame:
    """Normalized lab source codes and the site number taken from the provenance."""
    cdm = dataset(spark, root)
    m = cdm.table("measurement").select("measurement_id", "measurement_source_value").distinct()
    ext = cdm.table("measurement_ext")
    src = F.lower(F.trim(F.col("src_id")))
    code = F.regexp_replace(F.lower(F.regexp_replace(F.col("measurement_source_value"), r"^\s+|\s+$", "")),
                            r"\s+", " ")
    digits = F.nullif(F.regexp_extract(F.col("src_id"), r"([0-9]+)\s*$", 1), F.lit(""))
    site = F.when(src.startswith("ehr site"), digits.cast("bigint"))
    return m.join(ext, "measurement_id", "left").select("measurement_id", code.alias("code"),
                                                        site.alias("site"))


STRING_TRANSFORM_SQL = r"""
SELECT m.measurement_id,
       regexp_replace(lower(regexp_replace(m.measurement_source_value, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS code,
       CASE WHEN starts_with(lower(trim(x.src_id)), 'ehr site')
            THEN CAST(nullif(regexp_extract(x.src_id, '([0-9]+)\s*$', 1), '') AS BIGINT) END AS site
FROM (SELECT DISTINCT measurement_id, measurement_source_value FROM measurement) m
LEFT JOIN measurement_ext x ON x.measurement_id = m.measurement_id
"""


def date_diff_query(spark: SparkSession, root: str) -> DataFrame:
    """Calendar years from birth to the first survey, and months to 2025-01-01."""
    cdm = dataset(spark, root)
    first = (cdm.table("ds_survey").groupBy("person_id")
             .agg(F.to_date(F.min("survey_datetime")).alias("first_survey")))
    p = cdm.table("person").select("person_id", "year_of_birth")
    return first.join(p, "person_id", "inner").select(
        "person_id", "first_survey",
        (F.year("first_survey") - F.col("year_of_birth")).cast("bigint").alias("year_diff"),
        ((F.lit(2025) - F.year("first_survey")) * 12 + (F.lit(1) - F.month("first_survey")))
        .cast("int").alias("months_to_2025"))


DATE_DIFF_SQL = """
SELECT f.person_id, f.first_survey, CAST(year(f.first_survey) - p.year_of_birth AS BIGINT) AS year_diff,
       CAST((2025 - year(f.first_survey)) * 12 + (1 - month(f.first_survey)) AS INTEGER) AS months_to_2025
FROM (SELECT person_id, CAST(MIN(survey_datetime) AS DATE) AS first_survey FROM ds_survey GROUP BY person_id) f
JOIN person p ON p.person_id = f.person_id
"""


def date_add_query(spark: SparkSession, root: str) -> DataFrame:
    """Dates around each person's first survey sitting: 90 days before and after, and 12
    calendar months before and 24 after (month arithmetic keeps the day of the month,
    or takes the month's last day when it is shorter: 29 Feb minus 12 months is 28 Feb)."""
    first = (dataset(spark, root).table("ds_survey").groupBy("person_id")
             .agg(F.to_date(F.min("survey_datetime")).alias("first_survey")))
    d = F.col("first_survey")
    return first.select("person_id", "first_survey",
                        F.date_sub(d, 90).alias("minus_90_days"),
                        F.date_add(d, 90).alias("plus_90_days"),
                        F.add_months(d, -12).alias("minus_12_months"),
                        F.add_months(d, 24).alias("plus_24_months"))


DATE_ADD_SQL = """
SELECT person_id, d AS first_survey, CAST(d - INTERVAL 90 DAY AS DATE) AS minus_90_days,
       CAST(d + INTERVAL 90 DAY AS DATE) AS plus_90_days,
       CAST(d - INTERVAL 12 MONTH AS DATE) AS minus_12_months,
       CAST(d + INTERVAL 24 MONTH AS DATE) AS plus_24_months
FROM (SELECT person_id, CAST(MIN(survey_datetime) AS DATE) AS d FROM ds_survey GROUP BY person_id)
"""


def casts_query(spark: SparkSession, root: str) -> DataFrame:
    """Drinks-per-week answers: datetime as date, number as text and as a whole number."""
    o = (dataset(spark, root).table("observation")
         .where(F.col("observation_source_concept_id") == 7500006)
         .select("observation_id", "observation_datetime", "value_as_number")
         .distinct())
    x = F.col("value_as_number")
    return o.select("observation_id", F.to_date("observation_datetime").alias("as_date"),
                    number_as_text(x).alias("as_text"), x.cast("bigint").alias("as_long"))


CASTS_SQL = """
SELECT observation_id, CAST(observation_datetime AS DATE) AS as_date,
       CASE WHEN value_as_number = floor(value_as_number) THEN CAST(CAST(value_as_number AS BIGINT) AS VARCHAR)
            ELSE CAST(value_as_number AS VARCHAR) END AS as_text,
       CAST(trunc(value_as_number) AS BIGINT) AS as_long
FROM (SELECT DISTINCT observation_id, observation_datetime, value_as_number FROM observation
      WHERE observation_source_concept_id = 7500006)
"""


def fill_values_up_query(spark: SparkSession, root: str) -> DataFrame:
    """Lab results whose missing units and reference ranges come from the person's next result of the same lab."""
    keys = ["person_id", "measurement_concept_id"]
    rows = dataset(spark, root).table("measurement").select(
        "measurement_id", *keys, "measurement_date", "unit_concept_id", "range_low", "range_high").distinct()
    filled = fill_backward(rows, keys, ["measurement_date", "measurement_id"],
                           {"unit_concept_id": "unit_filled", "range_low": "range_low_filled", "range_high": "range_high_filled"})
    return filled.drop("unit_concept_id", "range_low", "range_high")


FILL_VALUES_UP_SQL = """
SELECT measurement_id, person_id, measurement_concept_id, measurement_date, first_value(unit_concept_id IGNORE NULLS) OVER w AS unit_filled,
       first_value(range_low IGNORE NULLS) OVER w AS range_low_filled, first_value(range_high IGNORE NULLS) OVER w AS range_high_filled
FROM (SELECT DISTINCT measurement_id, person_id, measurement_concept_id, measurement_date, unit_concept_id, range_low, range_high FROM measurement)
WINDOW w AS (PARTITION BY person_id, measurement_concept_id ORDER BY measurement_date, measurement_id
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def pivot_long_pairs_query(spark: SparkSession, root: str) -> DataFrame:
    """Question and answer of every observation as two rows, each id with its code."""
    pairs = {"question": ["observation_source_concept_id", "observation_source_value"], "answer": ["value_source_concept_id", "value_source_value"]}
    rows = dataset(spark, root).table("observation").select("observation_id", *pairs["question"], *pairs["answer"]).distinct()
    return pivot_long_pairs(rows, ["observation_id"], pairs, ["concept_id", "code"], names_to="role")


PIVOT_LONG_PAIRS_SQL = """
SELECT DISTINCT observation_id, 'question' AS role, observation_source_concept_id AS concept_id, observation_source_value AS code FROM observation
UNION ALL SELECT DISTINCT observation_id, 'answer', value_source_concept_id, value_source_value FROM observation
"""
