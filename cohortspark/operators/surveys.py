"""Surveys: what did each person answer, one column per question?

Survey answers are entity-attribute-value rows in ``observation``: the question is
``observation_source_concept_id``, the answer ``value_source_concept_id`` and its code
``value_source_value``. Two kinds of question are asked:

- *regular* questions (in :func:`~.codebooks.question_codebook`): answers are cleaned,
  opaque codes relabelled, same-day answers joined into one sorted string, and the
  result pivoted to an answer and an ``_date`` column per question;
- *health* questions, named by a specific family-history answer id (one condition for
  one relative): classified Yes / No / PreferNotToAnswer / Skip / DontKnow from the
  specific questions (all survey versions) or, failing those, the overall question.

Only the requested codebook rows are collected to the driver (their number is bounded
by the request), in one job. ``observation`` is scanned once per survey whatever the
number of questions (when both kinds are asked, the requested rows are stored once and
both read them), and every step is a grouped aggregation with partial (map-side)
aggregation, so a person with many rows does not pin one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.answers import (DONT_KNOW, NON_ANSWERS, PREFER_NOT_TO_ANSWER, SKIP,
                                 clean_answer_code, number_as_text)
from ..sources.store import materialize
from ..sources.tables import Cdm
from .codebooks import (FOLLOW_UP_KINDS, answer_labels, health_codebook, health_items,
                        question_codebook)
from .lookups import broadcast_bounded

REPEAT_MODES = ("max", "latest")
# The observation columns that regular and health answers read.
SURVEY_ROW_COLUMNS = ("observation_id", "person_id", "observation_source_concept_id",
                      "observation_date", "value_source_value", "value_source_concept_id",
                      "value_as_number")


@dataclass(frozen=True)
class Question:
    """One requested output: a regular question id, or a health answer id.

    ``sources`` lists, for a health answer, the ``(type, question_id)`` pairs that ask
    it: one ``specific`` pair per survey version and the ``overall`` question."""

    kind: str  # "regular" or "health"
    concept_id: int
    name: str
    sources: tuple[tuple[str, int], ...] = ()


def _check_questions(questions) -> list:
    if isinstance(questions, (str, int)):
        questions = [questions]
    qs = list(questions) if questions is not None else []
    if not qs:
        raise ValueError("at least one question is required")
    for q in qs:
        if q is None or (isinstance(q, str) and not q.strip()):
            raise ValueError("questions must not contain null or empty entries")
    repeated = sorted({q for q in qs if qs.count(q) > 1})
    if repeated:
        raise ValueError(f"questions are asked twice: {repeated}")
    if all(isinstance(q, str) for q in qs):
        return qs
    if all(isinstance(q, int) and not isinstance(q, bool) for q in qs):
        return qs
    raise TypeError("questions must be all concept codes (str) or all concept ids (int)")


def question_lookup(cdm: Cdm, questions: Sequence, by_code: bool) -> DataFrame:
    """Every codebook fact about the requested keys, as rows of one small frame.

    Roles: ``regular`` (a regular question), ``health`` (a specific family-history
    answer, one row per question asking it), ``overall`` (a category-level item),
    ``follow`` (a follow-up question with its parent self answer) and ``concept`` (the
    vocabulary row of an id). The family-history codebook is evaluated once and its
    roles come out of one ``explode``. The codebooks are vocabulary-sized and the rows
    are filtered to the request, so collecting this frame is bounded by the request.
    """
    col = F.col
    none_i, none_s = F.lit(None).cast("bigint"), F.lit(None).cast("string")

    def fact(role, key_id, key_code, source_type=none_s, question_id=none_i,
             parent_id=none_i, parent_code=none_s):
        return F.struct(F.lit(role).alias("role"), key_id.cast("bigint").alias("key_id"),
                        key_code.alias("key_code"), source_type.alias("source_type"),
                        question_id.alias("question_id"), parent_id.alias("parent_id"),
                        parent_code.alias("parent_code"))

    facts = [
        fact("health", col("concept_id_specific"), col("concept_code"), F.lit("specific"),
             col("concept_id_question")),
        fact("health", col("concept_id_specific"), col("concept_code"), F.lit("overall"),
             col("concept_id_overall")),
        fact("overall", col("concept_id_overall"), col("concept_code_overall")),
        fact("overall", col("concept_id_overall_answer"), col("concept_code_overall_answer")),
        *[fact("follow", col(f"concept_id_{k}"), col(f"concept_code_{k}"),
               parent_id=col("concept_id_specific"), parent_code=col("concept_code"))
          for k in FOLLOW_UP_KINDS],
    ]
    health = (health_items(cdm).select(F.explode(F.array(*facts)).alias("f")).select("f.*")
              .where(col("key_id").isNotNull()))
    regular = question_codebook(cdm).select(fact("regular", col("concept_id"), col("concept_code")).alias("f"))
    concept = cdm.table("concept").select(fact("concept", col("concept_id"), col("concept_code")).alias("f"))
    out = health.unionByName(regular.select("f.*")).unionByName(concept.select("f.*"))
    key = col("key_code") if by_code else col("key_id")
    return out.where(key.isin(list(questions))).distinct()


def resolve_questions(cdm: Cdm, questions, question_output="concept_code") -> list[Question]:
    """Validate and resolve requested questions against the codebooks (one small job).

    Raises for null or empty entries, mixed types, unknown codes, category-level
    (overall) family-history items, and a wrong number of custom names.
    """
    qs = _check_questions(questions)
    by_code = isinstance(qs[0], str)
    custom = None
    if not isinstance(question_output, str):
        custom = list(question_output)
        if len(custom) != len(qs):
            raise ValueError(f"{len(custom)} names given for {len(qs)} questions")
    elif question_output not in ("concept_code", "id"):
        raise ValueError("question_output must be 'concept_code', 'id' or a list of names")

    facts: dict[str, dict] = {role: {} for role in ("regular", "health", "overall", "follow",
                                                    "concept")}
    sources: dict = {}
    for r in question_lookup(cdm, qs, by_code).collect():
        k = r["key_code"] if by_code else r["key_id"]
        facts[r["role"]][k] = r
        if r["role"] == "health" and r["question_id"] is not None:
            sources.setdefault(k, set()).add((r["source_type"], int(r["question_id"])))
    regular, health, follow = facts["regular"], facts["health"], facts["follow"]
    too_general = [q for q in qs if q in facts["overall"] and q not in health and q not in regular]
    if too_general:
        raise ValueError(f"questions {sorted(too_general)} are category-level family-history "
                         "items; ask for a specific condition and relative answer instead")
    unknown = [q for q in qs if q not in regular and q not in health and q not in follow]
    if unknown and by_code:
        raise ValueError(f"unknown survey question codes: {unknown}")

    out = []
    for i, q in enumerate(qs):
        src: tuple = ()
        if q in health:
            row = health[q]
            kind, cid, code = "health", int(row["key_id"]), row["key_code"]
            src = tuple(sorted(sources.get(q, ())))
        elif q in regular:
            kind, cid, code = "regular", int(regular[q]["key_id"]), regular[q]["key_code"]
        elif q in follow:
            kind, cid, code = "regular", int(follow[q]["key_id"]), follow[q]["key_code"]
        else:
            known = facts["concept"].get(q)
            kind, cid, code = "regular", int(q), known["key_code"] if known else f"x{q}"
        if custom is not None:
            name = custom[i]
        elif question_output == "id":
            name = f"x{cid}"
        else:
            name = code
        out.append(Question(kind, cid, name, src))
    # A follow-up was only asked of people who reported the condition for themselves:
    # its parent answer is added (named by its code, or x<id>) to explain the gaps.
    asked = {q.concept_id for q in out if q.kind == "health"}
    for q in qs:
        if q in follow and follow[q]["parent_id"] not in asked:
            parent_id, parent_code = int(follow[q]["parent_id"]), follow[q]["parent_code"]
            asked.add(parent_id)
            name = f"x{parent_id}" if question_output == "id" else parent_code
            out.append(Question("health", parent_id, name))
    return out


def answer_rows(cdm: Cdm, question_ids: Sequence[int], clean_answers: bool = True,
                persons: DataFrame | None = None, recode: bool | None = None,
                numbers: bool = True) -> DataFrame:
    """One row per answer row (repeated deliveries once) with the answer text.

    A repeated ``observation_id`` is an identical copy, so a distinct over the selected
    columns keeps one row per id; it plans as a hash aggregate that combines map-side.

    Columns: ``observation_id, person_id, question_id, observation_date, code, answer``.
    Cleaning strips prefixes (``PMI_Skip`` -> ``Skip``); relabelling (on by default when
    cleaning) swaps opaque neighborhood and mood codes for their vocabulary label; a
    still-null answer falls back to the numeric value as text, unless ``numbers`` is off.
    """
    recode = clean_answers if recode is None else recode
    obs = cdm.table("observation").where(F.col("observation_source_concept_id").isin(list(question_ids)))
    if persons is not None:
        obs = obs.join(persons, "person_id", "left_semi")
    obs = (obs.select("observation_id", "person_id",
                      F.col("observation_source_concept_id").alias("question_id"),
                      "observation_date", F.col("value_source_value").alias("code"),
                      "value_as_number")
           .distinct())
    code = F.col("code")
    answer = clean_answer_code(code) if clean_answers else code
    if recode:
        labels = broadcast_bounded(answer_labels(cdm).where(
            F.col("code_key").contains("sdoh") | F.col("code_key").contains("cope")))
        low = F.lower(code)
        opaque = low.contains("sdoh") | low.contains("cope")
        obs = obs.join(labels, F.when(opaque, low) == F.col("code_key"), "left")
        answer = F.coalesce(F.col("label"), answer)
    if numbers:
        answer = F.coalesce(answer, number_as_text(F.col("value_as_number")))
    return obs.select("observation_id", "person_id", "question_id", "observation_date", code,
                      answer.alias("answer"))


def combine_same_day(rows: DataFrame) -> DataFrame:
    """Answers of one person, question and day as one sorted, comma-joined string.

    Duplicates are kept; the string is null when every answer is null. ``n`` counts rows.
    """
    answers = F.array_sort(F.collect_list("answer"))
    return (rows.groupBy("person_id", "question_id", "observation_date")
            .agg(answers.alias("__a"), F.count(F.lit(1)).alias("n"))
            .select("person_id", "question_id", "observation_date",
                    F.when(F.size("__a") > 0, F.array_join("__a", ",")).alias("answer"), "n"))


def answer_changes(daily: DataFrame) -> DataFrame:
    """How answers change from one answer date to the person's next: ``question_id, from_answer, to_answer, n_pairs, n_persons``.

    ``daily`` is a result of :func:`combine_same_day`. Unchanged answers count too, and a null answer is a value of its own.
    """
    dates = Window.partitionBy("person_id", "question_id").orderBy("observation_date")
    pairs = daily.select("person_id", "question_id", F.col("answer").alias("from_answer"),
                         F.lead(F.struct(F.col("answer").alias("to_answer"))).over(dates).alias("next")).where(F.col("next").isNotNull())
    change = ["question_id", "from_answer", "to_answer"]
    per_person = pairs.select("person_id", "question_id", "from_answer", "next.to_answer").groupBy("person_id", *change).agg(F.count(F.lit(1)).alias("n"))
    return per_person.groupBy(*change).agg(F.sum("n").alias("n_pairs"), F.count(F.lit(1)).alias("n_persons"))


def regular_answers(cdm: Cdm, questions: Sequence[Question], clean_answers: bool = True,
                    repeat: str = "max", persons: DataFrame | None = None) -> DataFrame:
    """``person_id`` plus an answer and a ``<name>_date`` column per regular question.

    ``repeat="max"`` takes the greatest combined answer and the latest date separately
    (they may come from different days); ``"latest"`` takes both from the latest day.
    """
    if repeat not in REPEAT_MODES:
        raise ValueError(f"repeat must be one of {REPEAT_MODES}")
    ids = [q.concept_id for q in questions]
    daily = combine_same_day(answer_rows(cdm, ids, clean_answers, persons))
    aggs = []
    for q in questions:
        hit = F.col("question_id") == q.concept_id
        date = F.when(hit, F.col("observation_date"))
        if repeat == "max":
            ans = F.max(F.when(hit, F.col("answer")))
        else:
            ans = F.max_by(F.when(hit, F.col("answer")), date)
        aggs += [ans.alias(q.name), F.max(date).alias(f"{q.name}_date")]
    return daily.groupBy("person_id").agg(*aggs)


def _flag(name: str):
    return F.coalesce(F.col(name), F.lit(False))


def health_question_map(cdm: Cdm, answer_ids: Sequence[int]) -> list[tuple[int, str, int]]:
    """``(answer_id, type, question_id)`` for the requested specific answers (a few rows
    per answer: one per survey version plus the overall question)."""
    cb = health_codebook(cdm).where(F.col("concept_id_specific").isin(list(answer_ids)))
    specific = cb.select(F.col("concept_id_specific").alias("answer_id"),
                         F.lit("specific").alias("type"),
                         F.col("concept_id_question").alias("question_id"))
    overall = cb.select(F.col("concept_id_specific").alias("answer_id"),
                        F.lit("overall").alias("type"),
                        F.col("concept_id_overall").alias("question_id"))
    rows = specific.unionByName(overall).where(F.col("question_id").isNotNull()).distinct().collect()
    return [(int(r[0]), r[1], int(r[2])) for r in rows]


def _with_sources(cdm: Cdm, questions: Sequence[Question]) -> list[Question]:
    """Health questions with their ``sources`` filled in (one codebook job, only for
    questions resolved without them, such as added follow-up parents)."""
    missing = [q.concept_id for q in questions if not q.sources]
    if not missing:
        return list(questions)
    found: dict[int, set] = {}
    for answer_id, kind, question_id in health_question_map(cdm, missing):
        found.setdefault(answer_id, set()).add((kind, question_id))
    return [q if q.sources else replace(q, sources=tuple(sorted(found.get(q.concept_id, ()))))
            for q in questions]


def health_answers(cdm: Cdm, questions: Sequence[Question], clean_answers: bool = True,
                   persons: DataFrame | None = None) -> DataFrame:
    """``person_id`` plus a result and a ``<name>_date`` column per health question.

    Per person and question type, the set of answers ever given decides, first match
    winning: the requested answer -> Yes; (specific only) any real answer -> No;
    prefer not to answer; skip; don't know; otherwise No. Specific beats overall.
    """
    spark = cdm.spark
    triples = [(q.concept_id, kind, question_id) for q in _with_sources(cdm, questions) for kind, question_id in q.sources]
    qmap = F.broadcast(spark.createDataFrame(
        triples, "answer_id bigint, type string, question_id bigint"))
    qids = sorted({t[2] for t in triples})
    obs = cdm.table("observation").where(F.col("observation_source_concept_id").isin(qids))
    if persons is not None:
        obs = obs.join(persons, "person_id", "left_semi")
    obs = obs.select("observation_id", "person_id", "observation_date",
                     F.col("observation_source_concept_id").alias("question_id"),
                     F.col("value_source_concept_id").alias("v"))
    v = F.col("v")
    per_type = (obs.join(qmap, "question_id")
                .groupBy("person_id", "answer_id", "type")
                .agg(F.max(v == F.col("answer_id")).alias("yes"),
                     F.max(~v.isin(list(NON_ANSWERS))).alias("other"),
                     F.max(v == PREFER_NOT_TO_ANSWER).alias("pnta"),
                     F.max(v == SKIP).alias("skip"),
                     F.max(v == DONT_KNOW).alias("dk"),
                     F.max("observation_date").alias("last_date")))
    prefix = "" if clean_answers else "PMI_"
    result = (F.when(_flag("yes"), "Yes")
              .when((F.col("type") == "specific") & _flag("other"), "No")
              .when(_flag("pnta"), f"{prefix}PreferNotToAnswer")
              .when(_flag("skip"), f"{prefix}Skip")
              .when(_flag("dk"), f"{prefix}DontKnow")
              .otherwise("No"))
    per_type = per_type.withColumn("result", result)
    aggs = []
    for q in questions:
        mine = F.col("answer_id") == q.concept_id
        spec = mine & (F.col("type") == "specific")
        over = mine & (F.col("type") == "overall")
        aggs += [
            F.coalesce(F.max(F.when(spec, F.col("result"))),
                       F.max(F.when(over, F.col("result")))).alias(q.name),
            F.coalesce(F.max(F.when(spec, F.col("last_date"))),
                       F.max(F.when(over, F.col("last_date")))).alias(f"{q.name}_date"),
        ]
    return per_type.groupBy("person_id").agg(*aggs)


def survey(cdm: Cdm, questions, cohort: DataFrame | None = None,
           question_output="concept_code", clean_answers: bool = True,
           repeat: str = "max") -> DataFrame:
    """Survey answers as one row per distinct cohort person (default: everyone).

    ``questions`` are all concept codes or all concept ids; family-history questions are
    named by their specific answer id. Columns: ``person_id``, health answers, regular
    answers (each group in request order), then all ``_date`` columns in the same order.
    People who never answered get nulls.
    """
    if cohort is not None and "person_id" not in cohort.columns:
        raise ValueError("the cohort must have a person_id column")
    if repeat not in REPEAT_MODES:
        raise ValueError(f"repeat must be one of {REPEAT_MODES}")
    resolved = resolve_questions(cdm, questions, question_output)
    people = (cohort if cohort is not None else cdm.table("person")).select("person_id").distinct()
    persons = people if cohort is not None else None
    health = _with_sources(cdm, [q for q in resolved if q.kind == "health"])
    regular = [q for q in resolved if q.kind == "regular"]
    if health and regular:
        # Both kinds read observation: its rows for the requested questions (a small slice
        # of a large table) are stored once, so the table is scanned once, not twice.
        qids = sorted({qid for q in health for _, qid in q.sources} | {q.concept_id for q in regular})
        rows = cdm.table("observation").where(F.col("observation_source_concept_id").isin(qids))
        if persons is not None:
            rows = rows.join(persons, "person_id", "left_semi")
        cdm = cdm.with_tables(observation=materialize(rows.select(*SURVEY_ROW_COLUMNS)))
        persons = None
    out = people
    if health:
        out = out.join(health_answers(cdm, health, clean_answers, persons), "person_id", "left")
    if regular:
        out = out.join(regular_answers(cdm, regular, clean_answers, repeat, persons),
                       "person_id", "left")
    ordered = health + regular
    return out.select("person_id", *[q.name for q in ordered],
                      *[f"{q.name}_date" for q in ordered])
