"""Population measures: new diagnoses per person-time, and comparison people for a cohort.

Both work on one row per person. Person-time is added up from the number of people whose time begins or ends on each
date, so the work after that depends on the calendar, not on the number of people or days. Comparison people are dealt out
by their rank, which is computed in ranges, so that one group of alike people may span many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import Cdm
from .lookups import broadcast_bounded
from .scans import range_chunks, running_sum


def group_members(cdm: Cdm, groups: Sequence[int]) -> DataFrame:
    """``group_id, concept_id``: each group with itself and its descendants."""
    wanted = list(groups)
    below = (cdm.table("concept_ancestor").where(F.col("ancestor_concept_id").isin(wanted))
             .select(F.col("ancestor_concept_id").alias("group_id"), F.col("descendant_concept_id").alias("concept_id")))
    selves = cdm.spark.createDataFrame([(g, g) for g in wanted], "group_id bigint, concept_id bigint")
    return broadcast_bounded(below.unionByName(selves).distinct())


def first_diagnoses(cdm: Cdm, groups: Sequence[int]) -> DataFrame:
    """``group_id, person_id, onset``: the first date of a diagnosis in each group, of any provenance."""
    diagnoses = cdm.table("condition_occurrence").select(
        "person_id", F.col("condition_concept_id").alias("concept_id"), F.col("condition_start_date").alias("onset"))
    return (diagnoses.join(group_members(cdm, groups), "concept_id")
            .groupBy("group_id", "person_id").agg(F.min("onset").alias("onset")).where(F.col("onset").isNotNull()))


def incidence_by_year(periods: DataFrame, onsets: DataFrame, groups: Sequence[int], first_year: int,
                      last_year: int) -> DataFrame:
    """New cases per 1,000 person-years for each group and calendar year, zeros included.

    ``periods`` holds ``person_id, period_start, period_end`` (one row per person), ``onsets`` the result of
    :func:`first_diagnoses`. A person is at risk from the first day of the period up to and including the onset, and never if
    that is no later than the first day. Columns: ``group_id, year, n_at_risk`` (people at risk on some day of the year),
    ``n_cases, person_days, rate``.
    """
    periods = materialize(periods)
    start, after = F.col("period_start"), F.date_add("period_end", 1)

    def mark(date, kind, people):
        return F.struct(date.alias("date"), F.lit(kind).alias("kind"), F.lit(people).cast("bigint").alias("people"))

    # Everyone's time starts and ends alike in all groups ...
    everyone = (periods.select(F.inline(F.array(mark(start, "start", 1), mark(after, "end", 1))))
                .groupBy("date", "kind").agg(F.sum("people").alias("people"))
                .withColumn("group_id", F.explode(F.lit(list(groups)).cast("array<bigint>"))))
    # ... except for people with a diagnosis, whose time ends with it or never counts.
    onset = F.col("onset")
    shortened = F.array(mark(after, "end", -1), mark(F.date_add("onset", 1), "end", 1), mark(onset, "case", 1))
    removed = F.array(mark(start, "start", -1), mark(after, "end", -1))
    diagnosed = (onsets.join(periods, "person_id").where(onset <= F.col("period_end"))
                 .select("group_id", F.inline(F.when(onset > start, shortened).otherwise(removed))))
    marks = everyone.unionByName(diagnosed).groupBy("group_id", "date", "kind").agg(F.sum("people").alias("people"))

    kind, people, year = F.col("kind"), F.col("people"), F.col("year")
    opening, closing = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    days = F.date_diff(closing, F.greatest("date", opening)) + 1  # left in the year from the mark on
    yearly = (marks.where(F.year("date") <= last_year)
              .withColumn("year", F.explode(F.sequence(F.greatest(F.year("date"), F.lit(first_year)), F.lit(last_year))))
              .select("group_id", "year",
                      F.when(kind == "start", people).when((kind == "end") & (F.col("date") <= opening), -people).otherwise(0).alias("n_at_risk"),
                      F.when((kind == "case") & (F.year("date") == year), people).otherwise(0).alias("n_cases"),
                      F.when(kind == "start", people * days).when(kind == "end", -people * days).otherwise(0).alias("person_days")))
    rows = [(g, y, 0, 0, 0) for g in groups for y in range(first_year, last_year + 1)]
    listed = periods.sparkSession.createDataFrame(rows, "group_id bigint, year int, n_at_risk bigint, n_cases bigint, person_days bigint")
    total = listed.unionByName(yearly).groupBy("group_id", "year").agg(*[F.sum(c).alias(c) for c in ("n_at_risk", "n_cases", "person_days")])
    return total.withColumn("rate", F.try_divide(F.col("n_cases") * 365250.0, F.col("person_days")))


def _ranked(people: DataFrame, alike: Sequence[str]) -> DataFrame:
    """``people`` with ``rank``: their place among those with equal values of ``alike``, by id from 1."""
    ranged = range_chunks(people.withColumn("one", F.lit(1)), alike, ["person_id"])
    return running_sum(ranged, alike, "__chunk", [F.col("person_id")], "one", "rank").drop("one", "__chunk")


def matched_controls(cases: DataFrame, controls: DataFrame, alike: Sequence[str], most: int = 4) -> DataFrame:
    """Up to ``most`` of ``controls`` for each of ``cases`` with equal values in the columns ``alike``, none used twice.

    Both hold ``person_id`` once per person and the columns ``alike``. Within each combination of values the controls go round the
    cases in order of their ids, so the cases' numbers of controls differ by one at most. Columns: ``case_id, control_no,
    control_id`` and ``alike``; a case without controls keeps one row with nulls.
    """
    cases = materialize(_ranked(cases.select("person_id", *alike), alike))
    sizes = broadcast_bounded(cases.groupBy(*alike).agg(F.max("rank").alias("n")))
    turn = F.col("rank") - 1
    dealt = (_ranked(controls.select("person_id", *alike), alike).join(sizes, list(alike))
             .select(*alike, F.col("person_id").alias("control_id"), (turn % F.col("n") + 1).alias("rank"),
                     (F.floor(turn / F.col("n")) + 1).cast("int").alias("control_no"))
             .where(F.col("control_no") <= most))
    return (cases.withColumnRenamed("person_id", "case_id").join(dealt, [*alike, "rank"], "left")
            .select("case_id", "control_no", "control_id", *alike))
