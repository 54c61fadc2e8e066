"""What happens to a cohort: time to an outcome, order of treatments, and how alike it is to its controls.

Events are reduced to one row per person, concept and day, or fewer, before they meet the cohort, so that people with very
many rows bring no more than their distinct days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import DOMAINS, Cdm
from .population import group_members


def survival(followed: DataFrame, by: str) -> DataFrame:
    """Share of people without an event as time passes, for each value of ``by`` (Kaplan-Meier).

    ``followed`` holds one row per person: ``by``, ``day`` (days followed) and ``event`` (whether one ended them). Columns: ``by``,
    ``day`` (only those with events), ``n_at_risk`` (people followed for at least that long), ``n_events`` and ``survival``. People
    are counted per day first, so the running sums see days, not people.
    """
    daily = followed.groupBy(by, "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("n_events"))
    left = Window.partitionBy(by).orderBy(F.col("day").desc())
    so_far = Window.partitionBy(by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("n_at_risk", F.sum("n").over(left)).where(F.col("n_events") > 0)
            .withColumn("survival", F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far))
            .select(by, "day", "n_at_risk", "n_events", "survival"))


def treatment_pathways(cdm: Cdm, episodes: DataFrame, ingredients: Sequence[int]) -> DataFrame:
    """How many people take each path: ``path, n_persons``.

    ``episodes`` holds one row per person: ``person_id, cohort_start_date, cohort_end_date``. A path lists the ingredients in the order
    in which the person starts them inside the episode, as in ``1+3>2``: those of one day are joined by ``+``. It is empty for people
    who start none.
    """
    drug = DOMAINS["drug"]
    taken = (cdm.table(drug.table).select("person_id", F.col(drug.concept_col).alias("concept_id"), F.col(drug.start_col).alias("date"))
             .join(group_members(cdm, ingredients), "concept_id").select("person_id", "group_id", "date").distinct())
    starts = (taken.join(episodes, "person_id").where(F.col("date").between(F.col("cohort_start_date"), F.col("cohort_end_date")))
              .groupBy("person_id", "group_id").agg(F.min("date").alias("date")))
    days = starts.groupBy("person_id", "date").agg(F.array_join(F.array_sort(F.collect_list("group_id")).cast("array<string>"), "+").alias("started"))
    steps = F.array_sort(F.collect_list(F.struct("date", "started")))
    paths = days.groupBy("person_id").agg(F.array_join(F.transform(steps, lambda step: step["started"]), ">").alias("path"))
    return (episodes.select("person_id").join(paths, "person_id", "left")
            .groupBy(F.coalesce("path", F.lit("")).alias("path")).agg(F.count(F.lit(1)).alias("n_persons")))


def covariate_balance(cdm: Cdm, matched: DataFrame, domains: Sequence[str], days: int = 365) -> DataFrame:
    """How often cases and controls had each concept in the ``days`` before the index date: ``concept_id, p_cases, p_controls, smd``.

    ``matched`` holds ``case_id, control_id, index_date``, a row per control. Every case counts alike, whatever its number of controls;
    ``smd`` is the standardised difference of the two shares, null where neither varies.
    """
    of_case = Window.partitionBy("case_id")
    rows = matched.where(F.col("control_id").isNotNull()).withColumn("share", 1 / F.count(F.lit(1)).over(of_case))
    # A case's own row comes with each of its controls, so its shares add up to 1 as well.
    people = rows.select("index_date", F.inline(F.array(
        F.struct(F.col("case_id").alias("person_id"), F.lit(True).alias("is_case"), "share"),
        F.struct(F.col("control_id").alias("person_id"), F.lit(False).alias("is_case"), "share"))))
    people = people.groupBy("person_id", "index_date", "is_case").agg(F.sum("share").alias("share"))
    events = None
    for name in domains:
        d = DOMAINS[name]
        own = cdm.table(d.table).select("person_id", F.col(d.concept_col).alias("concept_id"), F.col(d.start_col).alias("date"))
        events = own if events is None else events.unionByName(own)
    had = (events.distinct().join(people, "person_id")
           .where(F.col("date").between(F.date_sub("index_date", days), F.date_sub("index_date", 1)))
           .groupBy("person_id", "concept_id", "is_case").agg(F.max("share").alias("share")))
    n_cases = people.where("is_case").agg(F.sum("share").alias("n"))
    sums = had.groupBy("concept_id").agg(*[F.coalesce(F.sum(F.when(F.col("is_case") == case, F.col("share"))), F.lit(0.0)).alias(c)
                                           for case, c in ((True, "cases"), (False, "controls"))])
    n = F.lit(n_cases.first().n or 1.0)
    shares = sums.select("concept_id", *[F.least(F.col(c) / n, F.lit(1.0)).alias(f"p_{c}") for c in ("cases", "controls")])
    p, q = F.col("p_cases"), F.col("p_controls")
    spread = p * (1 - p) + q * (1 - q)
    return shares.withColumn("smd", F.when(spread > 1e-12, (p - q) / F.sqrt(spread / 2)))
