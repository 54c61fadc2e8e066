"""Observation periods: between which dates does each person have EHR data?

A row is EHR data when its table's provenance side table (``<table>_ext``) marks it as
coming from an EHR site. Provenance tables are as large as the fact tables, so they are
never broadcast: each domain is semi-joined to its filtered provenance on the event id
(unique, so the join cannot skew) and aggregated per person before the domains are
unioned, which keeps the final per-person aggregate small. Min and max ignore exact
repeated deliveries, so spans need no de-duplication shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.answers import is_ehr_source
from ..sources.tables import DOMAINS, Cdm, domain
from .joins import spread

EHR_DOMAINS = ("condition", "drug", "measurement", "observation")
PERIOD_COLUMNS = ("person_id", "observation_period_start_date", "observation_period_end_date")


def _ehr_ids(cdm: Cdm, name: str) -> DataFrame:
    d = domain(name)
    return cdm.table(d.ext_table).where(is_ehr_source(F.col("src_id"))).select(d.id_col)


def _ehr_rows(cdm: Cdm, name: str) -> DataFrame:
    d = domain(name)
    return cdm.table(d.table).join(_ehr_ids(cdm, name), d.id_col, "left_semi")


def ehr_events(cdm: Cdm, domains: Sequence[str] = EHR_DOMAINS) -> DataFrame:
    """One row per distinct EHR event: ``domain, event_id, person_id, start_date, end_date``.

    Repeated deliveries of an event are identical copies, so a distinct keeps one row per
    id. Nearly every row has an id of its own, so both tables are first dealt out by id into
    parts of bounded size."""
    parts = []
    for name in domains:
        d = DOMAINS[name]
        end = F.col(d.end_col) if d.end_col else F.lit(None).cast("date")
        events, ext = cdm.table(d.table), _ehr_ids(cdm, name)
        rows = events.count()
        parts.append(
            spread(events, d.id_col, rows, joined=True).join(spread(ext, d.id_col, rows, joined=True), d.id_col, "left_semi")
            .select(F.lit(name).alias("domain"), F.col(d.id_col).alias("event_id"),
                    "person_id", F.col(d.start_col).alias("start_date"), end.alias("end_date"))
            .distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def people_with_ehr(cdm: Cdm, domains: Sequence[str] = EHR_DOMAINS) -> DataFrame:
    """``person_id`` of everyone with an EHR row in any of the domains, once."""
    people = _ehr_rows(cdm, domains[0]).select("person_id")
    for name in domains[1:]:
        people = people.unionByName(_ehr_rows(cdm, name).select("person_id"))
    return people.distinct()


def ehr_domain_spans(cdm: Cdm, domains: Sequence[str] = EHR_DOMAINS) -> DataFrame:
    """First and last EHR date per person and domain.

    The first date is the minimum start date (end dates never lower it); the last is the
    greater of the maximum start and maximum end, skipping nulls.
    """
    parts = []
    for name in domains:
        d = DOMAINS[name]
        last_end = F.max(d.end_col) if d.end_col else F.lit(None).cast("date")
        parts.append(
            _ehr_rows(cdm, name)
            .groupBy("person_id")
            .agg(F.min(d.start_col).alias("first_date"),
                 F.greatest(F.max(d.start_col), last_end).alias("last_date"))
            .select("person_id", F.lit(name).alias("domain"), "first_date", "last_date")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ehr_periods(cdm: Cdm, domains: Sequence[str] = EHR_DOMAINS) -> DataFrame:
    """Periods of people with EHR data only (no cohort join)."""
    return (ehr_domain_spans(cdm, domains)
            .groupBy("person_id")
            .agg(F.min("first_date").alias("observation_period_start_date"),
                 F.max("last_date").alias("observation_period_end_date")))


def observation_period(cdm: Cdm, cohort: DataFrame | None = None,
                       domains: Sequence[str] = EHR_DOMAINS) -> DataFrame:
    """One span per person of the cohort (default: everyone in ``person``).

    Gaps never split a period; people without EHR data get null dates.
    """
    people = (cohort if cohort is not None else cdm.table("person")).select("person_id").distinct()
    return people.join(ehr_periods(cdm, domains), "person_id", "left").select(*PERIOD_COLUMNS)


def period_table(cdm: Cdm, domains: Sequence[str] = EHR_DOMAINS) -> DataFrame:
    """Observation-period table for cohort work: people with EHR data, id = person id."""
    p = ehr_periods(cdm, domains).where(
        F.col("observation_period_start_date").isNotNull()
        & F.col("observation_period_end_date").isNotNull())
    return p.select(F.col("person_id").alias("observation_period_id"), *PERIOD_COLUMNS)


def index_date(cdm: Cdm) -> DataFrame:
    """Date of each person's first survey sitting."""
    return (cdm.table("ds_survey").groupBy("person_id")
            .agg(F.to_date(F.min("survey_datetime")).alias("index_date")))


def lookback_eligibility(index: DataFrame, periods: DataFrame, months: int = 12) -> DataFrame:
    """People observed from at least ``months`` calendar months before the index date
    through the index date. Null dates fail."""
    j = index.join(periods, "person_id", "inner")
    keep = ((F.col("observation_period_start_date") <= F.add_months("index_date", -months))
            & (F.col("index_date") <= F.col("observation_period_end_date")))
    return j.where(keep).select("person_id", "index_date", "observation_period_start_date",
                                "observation_period_end_date")


def clamp_periods(periods: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Raise starts to ``cutoff``; keep periods ending strictly after it.

    A null start stays null (``greatest`` would skip it).
    """
    cut = F.lit(cutoff).cast("date")
    start = F.col("observation_period_start_date")
    return (periods.where(F.col("observation_period_end_date") > cut)
            .withColumn("observation_period_start_date",
                        F.when(start < cut, cut).otherwise(start)))
