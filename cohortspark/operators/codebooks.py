"""Survey codebooks rebuilt from the vocabulary.

Survey items are ``PPI`` concepts: questions (class ``Question``) and answers (class
``Answer``). Family-history ("health history") items follow a naming scheme in the
concept codes, which is what these jobs read:

- a specific answer names one condition for one relative, code
  ``<category>_<condition>_<relative>`` and name ``<Condition> - <Relative>``;
- the specific questions of a category are coded ``<category>_family_v<N>`` (one per
  survey version, so an answer belongs to several questions);
- the overall question of a category is ``<category>_condition`` and its answers are
  ``<category>_condition_<condition>``;
- follow-up questions for the participant's own condition are
  ``<category>_<condition>_<kind>`` with ``kind`` one of :data:`FOLLOW_UP_KINDS`.

Everything here runs over ``concept`` only, whose size is fixed by the vocabulary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Cdm

FOLLOW_UP_KINDS = ("rx_meds", "on_txt", "age_diagnosis")


def _ppi(cdm: Cdm, concept_class: str) -> DataFrame:
    return cdm.table("concept").where(
        (F.col("vocabulary_id") == "PPI") & (F.col("concept_class_id") == concept_class))


def squish(c):
    """Runs of white space made one blank, ends trimmed."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def answer_dictionary(cdm: Cdm) -> DataFrame:
    """``code, answer`` for opaque answer codes (neighborhood, mood, or no prefix)."""
    code = F.col("concept_code")
    low = F.lower(code)
    keep = low.contains("cope_") | low.contains("sdoh_") | ~code.contains("_")
    return (_ppi(cdm, "Answer").where(keep)
            .select(code.alias("code"), squish(F.col("concept_name")).alias("answer"))
            .where(F.col("answer").isNotNull())
            .distinct())


def answer_labels(cdm: Cdm) -> DataFrame:
    """``code_key, label``: the smallest stored answer name per lower-cased answer code."""
    return (_ppi(cdm, "Answer")
            .groupBy(F.lower("concept_code").alias("code_key"))
            .agg(F.min("concept_name").alias("label")))


def question_codebook(cdm: Cdm) -> DataFrame:
    """Regular survey questions: ``concept_id, concept_code, concept_name``.

    Family-history questions (codes ending in ``_condition`` or containing ``_family_v``)
    are left out; they are asked through :func:`health_codebook`.
    """
    code = F.col("concept_code")
    family = code.endswith("_condition") | code.contains("_family_v")
    return _ppi(cdm, "Question").where(~family).select("concept_id", "concept_code", "concept_name")


def health_items(cdm: Cdm) -> DataFrame:
    """:func:`health_codebook` plus the codes of the overall question and overall answer
    (``concept_code_overall``, ``concept_code_overall_answer``)."""
    name = F.col("concept_name")
    code = F.col("concept_code")
    answers = (_ppi(cdm, "Answer")
               .where(name.contains(" - ") & code.rlike(r"^[^_]+_.+_[^_]+$"))
               .select(
                   F.trim(F.substring_index(name, " - ", 1)).alias("condition"),
                   F.lower(F.trim(F.regexp_extract(name, r"^.*? - (.*)$", 1))).alias("relative"),
                   F.regexp_extract(code, r"^([^_]+)_", 1).alias("category"),
                   F.regexp_extract(code, r"^[^_]+_(.+)_[^_]+$", 1).alias("condition_key"),
                   code.alias("concept_code"),
                   F.col("concept_id").alias("concept_id_specific")))
    questions = _ppi(cdm, "Question")
    specific_q = (questions.where(code.rlike(r"_family_v[0-9]+$"))
                  .select(F.regexp_extract(code, r"^(.+)_family_v[0-9]+$", 1).alias("category"),
                          F.col("concept_id").alias("concept_id_question")))
    overall_q = (questions.where(code.endswith("_condition"))
                 .select(F.regexp_extract(code, r"^(.+)_condition$", 1).alias("category"),
                         F.col("concept_id").alias("concept_id_overall"),
                         code.alias("concept_code_overall")))
    overall_a = (_ppi(cdm, "Answer").where(code.rlike(r"^[^_]+_condition_.+$"))
                 .select(F.regexp_extract(code, r"^([^_]+)_condition_", 1).alias("category"),
                         F.regexp_extract(code, r"^[^_]+_condition_(.+)$", 1).alias("condition_key"),
                         F.col("concept_id").alias("concept_id_overall_answer"),
                         code.alias("concept_code_overall_answer")))
    out = (answers.join(specific_q, "category", "left")
           .join(overall_q, "category", "left")
           .join(overall_a, ["category", "condition_key"], "left"))
    for kind in FOLLOW_UP_KINDS:
        fq = (questions.where(code.endswith(f"_{kind}"))
              .select(F.col("concept_code").alias(f"concept_code_{kind}"),
                      F.col("concept_id").alias(f"concept_id_{kind}"),
                      F.regexp_extract(code, rf"^(.+)_{kind}$", 1).alias("__stem")))
        stem = F.concat_ws("_", F.col("category"), F.col("condition_key"))
        out = (out.join(fq, (stem == F.col("__stem")) & (F.col("relative") == "self"), "left")
               .drop("__stem"))
    return out.drop("condition_key")


HEALTH_CODEBOOK_COLUMNS = (
    "condition", "relative", "category", "concept_code", "concept_id_specific",
    "concept_id_question", "concept_id_overall", "concept_id_overall_answer",
    *[f"concept_{part}_{kind}" for kind in FOLLOW_UP_KINDS for part in ("id", "code")])


def health_codebook(cdm: Cdm) -> DataFrame:
    """One row per specific family-history answer and question it belongs to.

    Columns: ``condition, relative, category, concept_code, concept_id_specific,
    concept_id_question, concept_id_overall, concept_id_overall_answer`` and, for each
    follow-up kind, ``concept_id_<kind>`` and ``concept_code_<kind>`` (self answers only).
    """
    return health_items(cdm).select(*HEALTH_CODEBOOK_COLUMNS)


def codebook_search(table: DataFrame, pattern: str,
                    columns: Sequence[str] = ("concept_name", "concept_code"),
                    filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Rows whose text columns match ``pattern`` (a regular expression) ignoring case,
    restricted by ``filters`` (column -> allowed values)."""
    hit = None
    for c in columns:
        test = F.col(c).rlike(f"(?i){pattern}")
        hit = test if hit is None else (hit | test)
    out = table.where(F.coalesce(hit, F.lit(False)))
    for c, allowed in (filters or {}).items():
        out = out.where(F.col(c).isin(list(allowed)))
    return out
