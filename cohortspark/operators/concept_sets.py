"""Concept sets: did each person have these coded events in their window, and how many?

The plan is one union of per-domain branches (only the requested domains are read,
with the concept filter pushed into each scan), made distinct on the event's person,
date, concept and value columns, matched to windows with an equality join on
``person_id`` plus an inclusive date-range test, and labelled from ``concept``.

Scale notes: a few people hold very many events. The distinct spreads a person's events by
all their columns. Counts then reduce them to one row per day before they meet the windows, so
no person brings more rows to the join than there are days. When every event is wanted, nothing
after the join relies on its partitioning, so adaptive execution can split a hot person there. Empty windows are
added back afterwards from the (small, one row per window) aggregate or an anti join,
never by an outer join that would pin the skewed side. The distinct windows are stored
once, because several branches read them. The concept label lookup is filtered to the
requested ids before it is broadcast, so its size is bounded by the concept list the
caller passed.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import is_stored, materialize
from ..sources.tables import DOMAINS, VALUE_TYPES, Cdm, domain
from .lookups import MAX_BROADCAST_ROWS, broadcast_bounded

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(2100, 1, 1)
OUTPUTS = ("all", "count", "indicator")
EVENT_COLUMNS = ("person_id", "concept_date", "concept_id", "concept_name", "concept_domain")


def _ids(concepts) -> list[int] | DataFrame:
    """A sorted id list, or a one-column ``concept_id`` frame (e.g. an expanded set)."""
    if isinstance(concepts, DataFrame):
        return concepts.select("concept_id").distinct()
    ids = sorted({int(c) for c in concepts})
    if not ids:
        raise ValueError("a concept set needs at least one concept id")
    return ids


def _domains(domains: Sequence[str] | None) -> list[str]:
    names = list(DOMAINS) if domains is None else list(domains)
    for name in names:
        domain(name)
    if not names:
        raise ValueError("at least one domain is required")
    return names


def value_columns(domains: Sequence[str]) -> list[str]:
    """Value columns carried by any of the domains, in a fixed order."""
    present = {c for name in domains for c in DOMAINS[name].value_cols}
    return [c for c in VALUE_TYPES if c in present]


def _domain_events(cdm: Cdm, name: str, ids, values: list[str]) -> DataFrame:
    d = DOMAINS[name]
    t = cdm.table(d.table)
    if isinstance(ids, DataFrame):
        t = t.join(broadcast_bounded(ids.withColumnRenamed("concept_id", d.concept_col)),
                   d.concept_col, "left_semi")
        match = F.lit(True)
    else:
        match = F.col(d.concept_col).isin(ids)
    cols = [
        F.col("person_id"),
        F.col(d.start_col).alias("concept_date"),
        F.col(d.concept_col).alias("concept_id"),
    ]
    for v in values:
        cols.append(F.col(v) if v in d.value_cols else F.lit(None).cast(VALUE_TYPES[v]).alias(v))
    return t.where(match & F.col(d.start_col).isNotNull()).select(*cols)


def concept_labels(cdm: Cdm, ids) -> DataFrame:
    """``concept_id, concept_name, concept_domain`` for the given ids only (bounded size).

    ``concept_id`` is unique in ``concept``, so for an id list the lookup holds at most
    one row per id and is broadcast without counting; a frame of ids is counted first.
    """
    concept = cdm.table("concept")
    if isinstance(ids, DataFrame):
        concept = concept.join(ids, "concept_id", "left_semi")
    else:
        concept = concept.where(F.col("concept_id").isin(ids))
    labels = concept.select("concept_id", "concept_name", F.col("domain_id").alias("concept_domain"))
    if isinstance(ids, DataFrame) or len(ids) > MAX_BROADCAST_ROWS:
        return broadcast_bounded(labels)
    return F.broadcast(labels)


def matching_events(cdm: Cdm, ids, names: Sequence[str]) -> DataFrame:
    """Rows of the searched domains whose concept is in the set, as
    ``person_id, concept_date, concept_id`` plus value columns; not yet de-duplicated."""
    missing = [DOMAINS[n].table for n in names if not cdm.has_table(DOMAINS[n].table)]
    if missing:
        raise ValueError(f"the dataset has no table {', '.join(missing)}; pass domains= to search only the others")
    values = value_columns(names)
    branches = [_domain_events(cdm, n, ids, values) for n in names]
    events = branches[0]
    for b in branches[1:]:
        events = events.unionByName(b)
    return events


def events_per_day(events: DataFrame) -> DataFrame:
    """``person_id, concept_date, n``: how many different events each person has on each day."""
    return events.distinct().groupBy("person_id", "concept_date").agg(F.count(F.lit(1)).alias("n"))


def match_windows(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows of ``events`` joined to the person's windows that hold their ``concept_date``; ``windows`` has
    ``person_id`` and the bounds ``__ws`` and ``__we``, both inclusive."""
    return events.withColumnRenamed("person_id", "__pid").join(
        windows,
        (F.col("__pid") == F.col("person_id"))
        & (F.col("concept_date") >= F.col("__ws")) & (F.col("concept_date") <= F.col("__we")),
        "inner",
    ).drop("__pid")


def concept_events(cdm: Cdm, concepts, domains: Sequence[str] | None = None,
                   persons: DataFrame | None = None) -> DataFrame:
    """All distinct events whose concept column equals one of ``concepts`` exactly.

    ``concepts`` is a list of ids or a frame with a ``concept_id`` column.

    Columns: ``person_id, concept_date, concept_id, concept_name, concept_domain`` and the
    value columns of the searched domains (null where a domain lacks one). Same-day
    repeats count once unless their values differ; rows with no date are dropped.
    ``persons`` (a frame with ``person_id``) restricts the scan early.
    """
    ids = _ids(concepts)
    names = _domains(domains)
    values = value_columns(names)
    events = matching_events(cdm, ids, names)
    if persons is not None:
        events = events.join(persons.select("person_id").distinct(), "person_id", "left_semi")
    events = events.distinct()
    labelled = events.join(concept_labels(cdm, ids), "concept_id", "left")
    return labelled.select(*EVENT_COLUMNS, *values)


def highest_value(cdm: Cdm, concepts, cohort: DataFrame, start_date: str, name: str, domain_name: str = "measurement",
                  value: str = "value_as_number") -> DataFrame:
    """The greatest ``value`` among each person's concept-set events from ``start_date`` (a date column of ``cohort``) on:
    ``person_id, start_date, name``, only for people with such events. Values are reduced to one per person and day before they
    meet the cohort."""
    validate_concept_set_args(cohort, start_date, None, [domain_name], "all", 1)
    daily = (matching_events(cdm, _ids(concepts), [domain_name]).groupBy("person_id", "concept_date").agg(F.max(value).alias(name)))
    windows = cohort.select("person_id", F.col(start_date)).distinct()
    return (daily.join(windows, "person_id").where(F.col("concept_date") >= F.col(start_date))
            .groupBy("person_id", start_date).agg(F.max(name).alias(name)))


def drop_constant_values(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Drop the value columns when the rows hold at most one distinct value tuple.

    This looks at the data (a bounded ``distinct().limit(2)`` action), so it is opt-in.
    """
    present = [v for v in values if v in df.columns]
    if not present:
        return df
    if df.select(*present).distinct().limit(2).count() <= 1:
        return df.drop(*present)
    return df


def _check_bound(cohort: DataFrame, name: str | None, which: str) -> None:
    if name is None:
        return
    if not isinstance(name, str):
        raise TypeError(f"{which} must name a date column of the cohort, got {name!r}")
    fields = {f.name: f.dataType for f in cohort.schema.fields}
    if name not in fields:
        raise ValueError(f"{which} column {name!r} is not in the cohort")
    if not isinstance(fields[name], T.DateType):
        raise TypeError(f"{which} column {name!r} must be a date, not {fields[name].simpleString()}")


def validate_concept_set_args(cohort: DataFrame | None, start_date: str | None,
                              end_date: str | None, domains: Sequence[str] | None,
                              output: str, min_n) -> None:
    """Raise before any work for a bad cohort, bound, domain, output mode or threshold."""
    if output not in OUTPUTS:
        raise ValueError(f"unknown output {output!r}; expected one of {OUTPUTS}")
    _domains(domains)
    if output == "indicator" and (isinstance(min_n, bool) or not isinstance(min_n, (int, float))):
        raise TypeError(f"min_n must be a number, got {min_n!r}")
    if cohort is not None:
        if "person_id" not in cohort.columns:
            raise ValueError("the cohort must have a person_id column")
        _check_bound(cohort, start_date, "start_date")
        _check_bound(cohort, end_date, "end_date")


def concept_set(cdm: Cdm, concepts, cohort: DataFrame | None = None,
                start_date: str | None = None, end_date: str | None = None,
                domains: Sequence[str] | None = None, output: str = "indicator",
                concept_set_name: str = "concept_set", min_n: int = 1,
                prune_values: bool = False, store_windows: bool | None = None) -> DataFrame:
    """Concept-set events per person and window.

    ``domains`` defaults to every event domain; a domain whose table the dataset lacks is an
    error, since its events would be missing from the counts.
    ``start_date`` / ``end_date`` name date columns of ``cohort``; an omitted bound is
    open (1900-01-01 / 2100-01-01). Both bounds are inclusive and only the event's start
    date is tested; a null bound matches nothing. Repeated cohort rows collapse to one
    window, and an event counts in every window that holds it.

    ``output``: ``"all"`` gives one row per window and event (one null row for an empty
    window); ``"count"`` the number of distinct events per window; ``"indicator"`` 1 when
    that number reaches ``min_n``, else 0.

    ``store_windows``: store the distinct windows once instead of recomputing the cohort
    in each branch that reads them. By default they are stored unless the cohort is
    omitted (everyone in ``person``) and only counted, or already stored; pass ``False`` for a
    cohort that is a plain table read.
    """
    validate_concept_set_args(cohort, start_date, end_date, domains, output, min_n)
    names = _domains(domains)
    if cohort is None:
        if start_date is not None or end_date is not None:
            warnings.warn("no cohort given: using every person and ignoring the date columns",
                          stacklevel=2)
        else:
            warnings.warn("no cohort given: using every person", stacklevel=2)
        cohort = cdm.table("person")
        start_date = end_date = None
        if store_windows is None:
            # A join can be split at a hot person only if it reads both sides as they are shuffled.
            store_windows = output == "all"

    window_cols = [c for c in (start_date, end_date) if c is not None]
    # The windows drive the range join and get their counts (or empty rows) joined back,
    # so they are stored once (one row per window) instead of recomputing the cohort,
    # which may itself be an expensive query, in each of those branches.
    windows = cohort.select("person_id", *dict.fromkeys(window_cols)).distinct()
    if store_windows is None:
        store_windows = not is_stored(cohort)
    if store_windows:
        windows = materialize(windows)
    ws = F.col(start_date) if start_date else F.lit(OPEN_START)
    we = F.col(end_date) if end_date else F.lit(OPEN_END)
    keyed = windows.select("person_id", *dict.fromkeys(window_cols),
                           ws.alias("__ws"), we.alias("__we"))

    ids = _ids(concepts)
    values = value_columns(names)
    events = matching_events(cdm, ids, names)
    key = ["person_id", *dict.fromkeys(window_cols)]

    if output == "all":
        out_cols = [*EVENT_COLUMNS, *values, *[c for c in window_cols if c not in EVENT_COLUMNS]]
        # The matched rows are both the result and the evidence of non-empty windows;
        # storing them once keeps the fact tables from being scanned twice.
        matched = match_windows(events.distinct(), keyed)
        matched = materialize(matched.join(concept_labels(cdm, ids), "concept_id", "left"))
        hit = matched.select(*out_cols)
        empty_windows = keyed.join(matched.select("person_id", "__ws", "__we").distinct(),
                                   ["person_id", "__ws", "__we"], "left_anti")
        empty = empty_windows.select(*[
            F.col(c) if c in key else F.lit(None).cast(matched.schema[c].dataType).alias(c)
            for c in out_cols
        ])
        result = hit.unionByName(empty)
        return drop_constant_values(result, values) if prune_values else result

    if values:
        warnings.warn(f"output={output!r} only counts events and drops their values {values}; "
                      "use output='all' to keep them", stacklevel=2)
    counts = (match_windows(events_per_day(events), keyed)
              .groupBy("person_id", "__ws", "__we").agg(F.sum("n").alias("__n")))
    per_window = keyed.join(counts, ["person_id", "__ws", "__we"], "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    if output == "count":
        value = n.alias(concept_set_name)
    else:
        value = F.when(n >= F.lit(min_n), 1).otherwise(0).cast("int").alias(concept_set_name)
    return per_window.select(*key, value)
