"""Cohort generation: who meets a definition, from when to when?

A definition is a plain mapping, checked before any work::

    {
      "id": 17,
      "entry": {"domain": "condition", "concepts": [{"concept_id": 7100901, "descendants": True}],
                "prior_days": 365, "post_days": 0, "limit": "first"},
      "inclusion": {"rules": [{"name": "n_drug", "domain": "drug", "concepts": [...],
                               "from_days": 0, "to_days": 180, "op": "at_least", "n": 1}],
                    "combine": "all"},
      "exit": {"offset_days": 365, "censor": {"domain": "drug", "concepts": [...]}},
      "collapse": {"gap_days": 0},
    }

The stages are concept expansion (all of a definition's concept sets from one filtered
scan of ``concept_ancestor``; the resulting id lists filter the event scans), entry
events matched to each person's observation period, inclusion rules counted in windows relative to the index date (all rules in one
join), exit dates, and era collapsing. Joins keep ``person_id`` equality so they
shuffle on the person; event sides stay on the splittable side of inner joins.

Each stage reads its input more than once (an inner join and a join back, or the two
passes of the era scan), so :func:`generate_cohort` stores every stage's person-level
result once in reliable checkpoint storage: the fact tables and the derived periods
are then scanned once per stage instead of once per use, and a lost executor costs
only the stage it was running.

An unknown field anywhere in the definition is an error, because ignoring it would
silently change the cohort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import DOMAINS, Cdm, domain
from ..sources.store import materialize
from .lookups import broadcast_bounded
from .periods import period_table
from .scans import range_chunks, running_max_before, running_sum

COHORT_COLUMNS = ("cohort_definition_id", "person_id", "cohort_start_date", "cohort_end_date")
COHORT_SCHEMA = ("cohort_definition_id bigint, person_id bigint, cohort_start_date date, "
                 "cohort_end_date date")

_FIELDS = {
    None: {"id", "entry", "inclusion", "exit", "collapse"},
    "entry": {"domain", "concepts", "prior_days", "post_days", "limit"},
    "inclusion": {"rules", "combine"},
    "rule": {"name", "domain", "concepts", "from_days", "to_days", "op", "n"},
    "exit": {"offset_days", "censor"},
    "censor": {"domain", "concepts"},
    "collapse": {"gap_days"},
    "concept": {"concept_id", "descendants", "exclude"},
}
LIMITS = ("first", "last", "all")
OPS = ("at_least", "at_most", "exactly")


def _check_fields(obj: Mapping, where: str | None) -> None:
    if not isinstance(obj, Mapping):
        raise TypeError(f"{where or 'definition'} must be a mapping")
    unknown = set(obj) - _FIELDS[where]
    if unknown:
        raise ValueError(f"unknown field(s) in {where or 'definition'}: {sorted(unknown)}")


def validate_definition(definition: Mapping) -> None:
    """Raise for a missing id, an unknown field, or a bad option anywhere."""
    _check_fields(definition, None)
    if "id" not in definition or definition["id"] is None:
        raise ValueError("a cohort definition needs an id")
    if "entry" not in definition:
        raise ValueError("a cohort definition needs an entry")
    entry = definition["entry"]
    _check_fields(entry, "entry")
    domain(entry.get("domain", "condition"))
    if entry.get("limit", "first") not in LIMITS:
        raise ValueError(f"entry limit must be one of {LIMITS}")
    for item in entry.get("concepts", []):
        _check_fields(item, "concept")
    if "inclusion" in definition:
        inc = definition["inclusion"]
        _check_fields(inc, "inclusion")
        for rule in inc.get("rules", []):
            _check_fields(rule, "rule")
            domain(rule["domain"])
            if rule.get("op", "at_least") not in OPS:
                raise ValueError(f"rule op must be one of {OPS}")
            for item in rule.get("concepts", []):
                _check_fields(item, "concept")
    if "exit" in definition:
        ex = definition["exit"]
        _check_fields(ex, "exit")
        if "censor" in ex:
            _check_fields(ex["censor"], "censor")
            domain(ex["censor"]["domain"])
            for item in ex["censor"].get("concepts", []):
                _check_fields(item, "concept")
    if "collapse" in definition:
        _check_fields(definition["collapse"], "collapse")


def expand_concepts(cdm: Cdm, items: Sequence[Mapping]) -> DataFrame:
    """Concept ids of a concept set: included ids (with descendants where asked) minus
    excluded ids expanded the same way. One row per distinct ``concept_id``."""
    rows = [(int(i["concept_id"]), bool(i.get("descendants", False)), bool(i.get("exclude", False)))
            for i in items]
    if not rows:
        raise ValueError("a concept set needs at least one item")
    spark = cdm.spark
    seeds = F.broadcast(spark.createDataFrame(rows, "seed bigint, descendants boolean, exclude boolean"))
    ancestors = [r[0] for r in rows if r[1]]
    below = (cdm.table("concept_ancestor")
             .where(F.col("ancestor_concept_id").isin(ancestors or [-1]))
             .select(F.col("ancestor_concept_id").alias("seed"),
                     F.col("descendant_concept_id").alias("concept_id")))
    expanded = (seeds.join(below, "seed", "left")
                .where(F.col("descendants") & F.col("concept_id").isNotNull())
                .select("concept_id", "exclude"))
    selves = seeds.select(F.col("seed").alias("concept_id"), "exclude")
    both = expanded.unionByName(selves)
    include = both.where(~F.col("exclude")).select("concept_id").distinct()
    exclude = both.where(F.col("exclude")).select("concept_id").distinct()
    return include.join(exclude, "concept_id", "left_anti")


# Largest expanded concept set kept as a literal id list (a filter pushed into the
# Parquet scan); a larger set is semi-joined as a frame instead.
MAX_INLINE_IDS = 50_000


def resolve_concept_sets(cdm: Cdm, sets: Sequence[Sequence[Mapping]]) -> list:
    """Expand several concept sets at once: a sorted id list per set, or, when their
    descendants exceed :data:`MAX_INLINE_IDS` ids, a ``concept_id`` frame per set
    (:func:`expand_concepts`).

    One filtered scan of ``concept_ancestor`` fetches the descendants of every item that
    asks for them; the include and exclude arithmetic then runs on those ids, whose
    number is bounded by the check above.
    """
    parsed = []
    for items in sets:
        rows = [(int(i["concept_id"]), bool(i.get("descendants", False)),
                 bool(i.get("exclude", False))) for i in items]
        if not rows:
            raise ValueError("a concept set needs at least one item")
        parsed.append(rows)
    seeds = sorted({cid for rows in parsed for cid, below, _ in rows if below})
    descendants: dict[int, set[int]] = {}
    if seeds:
        pairs = (cdm.table("concept_ancestor").where(F.col("ancestor_concept_id").isin(seeds))
                 .select("ancestor_concept_id", "descendant_concept_id").distinct()
                 .limit(MAX_INLINE_IDS + 1).collect())
        if len(pairs) > MAX_INLINE_IDS:
            return [expand_concepts(cdm, items) for items in sets]
        for ancestor, descendant in pairs:
            descendants.setdefault(int(ancestor), set()).add(int(descendant))
    out = []
    for rows in parsed:
        include: set[int] = set()
        exclude: set[int] = set()
        for cid, below, excluded in rows:
            target = exclude if excluded else include
            target.add(cid)
            if below:
                target |= descendants.get(cid, set())
        out.append(sorted(include - exclude))
    return out


def domain_events(cdm: Cdm, domain_name: str, concept_ids) -> DataFrame:
    """``person_id, event_id, event_date`` of a domain's rows whose concept is in the set
    (an id list, filtered in the scan, or a ``concept_id`` frame, semi-joined)."""
    d = DOMAINS[domain_name]
    t = cdm.table(d.table)
    if isinstance(concept_ids, DataFrame):
        ids = broadcast_bounded(concept_ids.withColumnRenamed("concept_id", d.concept_col))
        t = t.join(ids, d.concept_col, "left_semi")
    else:
        t = t.where(F.col(d.concept_col).isin(list(concept_ids) or [-1]))
    return (t.where(F.col(d.start_col).isNotNull())
            .select("person_id", F.col(d.id_col).alias("event_id"),
                    F.col(d.start_col).alias("event_date")))


def cohort_periods(cdm: Cdm) -> DataFrame:
    """Derived observation periods of people with EHR data: ``person_id, period_start,
    period_end``."""
    return period_table(cdm).select(
        "person_id", F.col("observation_period_start_date").alias("period_start"),
        F.col("observation_period_end_date").alias("period_end"))


def entry_events(cdm: Cdm, periods: DataFrame, entry: Mapping, ids=None) -> DataFrame:
    """Index events: qualifying events with ``prior_days`` of observation before and
    ``post_days`` after them, inside the person's period; kept first, last or all.

    ``ids`` is the expanded concept set if already resolved. Columns:
    ``person_id, index_date, period_start, period_end``.
    """
    if ids is None:
        ids = resolve_concept_sets(cdm, [entry["concepts"]])[0]
    # One row per person and day: no person brings more rows to the join than there are days.
    events = domain_events(cdm, entry.get("domain", "condition"), ids).select("person_id", "event_date").distinct()
    prior = int(entry.get("prior_days", 0))
    post = int(entry.get("post_days", 0))
    q = (events.join(periods, "person_id", "inner")
         .where((F.date_add("period_start", prior) <= F.col("event_date"))
                & (F.col("event_date") <= F.date_sub("period_end", post))))
    limit = entry.get("limit", "first")
    keys = ["person_id", "period_start", "period_end"]
    if limit == "first":
        q = q.groupBy(*keys).agg(F.min("event_date").alias("index_date"))
    elif limit == "last":
        q = q.groupBy(*keys).agg(F.max("event_date").alias("index_date"))
    else:
        q = q.select(*keys, F.col("event_date").alias("index_date"))
    return q.select("person_id", "index_date", "period_start", "period_end")


def rule_names(rules: Sequence[Mapping]) -> list[str]:
    return [r.get("name") or f"rule_{i}" for i, r in enumerate(rules)]


def rule_passes(rules: Sequence[Mapping]) -> list[Column]:
    """For each rule, whether its count column (from :func:`rule_counts`) is as asked."""
    passes = []
    for name, rule in zip(rule_names(rules), rules):
        n, op, c = int(rule.get("n", 1)), rule.get("op", "at_least"), F.col(name)
        passes.append(c >= n if op == "at_least" else (c <= n if op == "at_most" else c == n))
    return passes


def rule_counts(cdm: Cdm, entries: DataFrame, rules: Sequence[Mapping],
                ids: Sequence | None = None) -> DataFrame:
    """All entries with one column per inclusion rule (its name): the number of distinct events of its
    concept set starting in ``[index + from_days, index + to_days]`` and inside the period.

    All rules share one range join, which events enter as counts per person and day. ``ids`` holds the
    rules' expanded concept sets if already resolved.
    """
    if ids is None:
        ids = resolve_concept_sets(cdm, [r["concepts"] for r in rules])
    tagged = None
    for i, rule in enumerate(rules):
        ev = (domain_events(cdm, rule["domain"], ids[i])
              .withColumn("__rule", F.lit(i))
              .withColumn("__from", F.lit(int(rule.get("from_days", 0))))
              .withColumn("__to", F.lit(int(rule.get("to_days", 0)))))
        tagged = ev if tagged is None else tagged.unionByName(ev)
    key = ["person_id", "index_date"]
    e = entries.select(*key, "period_start", "period_end")
    daily = (tagged.distinct().groupBy("person_id", "event_date", "__rule", "__from", "__to")
             .agg(F.count(F.lit(1)).alias("__day")))
    hits = (daily.join(e, "person_id", "inner")
            .where((F.col("event_date") >= F.date_add("index_date", F.col("__from")))
                   & (F.col("event_date") <= F.date_add("index_date", F.col("__to")))
                   & (F.col("event_date") >= F.col("period_start"))
                   & (F.col("event_date") <= F.col("period_end")))
            .groupBy(*key, "__rule").agg(F.sum("__day").alias("__n")))
    names = rule_names(rules)
    wide = hits.groupBy(*key).agg(*[
        F.max(F.when(F.col("__rule") == i, F.col("__n"))).alias(names[i]) for i in range(len(rules))])
    out = entries.join(wide, key, "left")
    return out.withColumns({name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in names})


def apply_inclusion(cdm: Cdm, entries: DataFrame, inclusion: Mapping,
                    ids: Sequence | None = None) -> DataFrame:
    """Entries passing the inclusion rules, with the columns of :func:`rule_counts`.

    A rule tests its count at least, at most or exactly ``n`` (zero works). ``combine`` is ``"all"``,
    ``"any"`` or an integer k (at least k rules pass).
    """
    rules = list(inclusion.get("rules", []))
    if not rules:
        return entries
    out = rule_counts(cdm, entries, rules, ids)
    passes = rule_passes(rules)
    combine = inclusion.get("combine", "all")
    flags = [p.cast("int") for p in passes]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    if combine == "all":
        keep = total == len(flags)
    elif combine == "any":
        keep = total >= 1
    elif isinstance(combine, int) and not isinstance(combine, bool):
        keep = total >= combine
    else:
        raise ValueError("combine must be 'all', 'any' or an integer")
    return out.where(keep)


def exit_dates(cdm: Cdm, entries: DataFrame, exit_spec: Mapping | None, ids=None) -> DataFrame:
    """``person_id, start_date, end_date``: the end is the earliest of the period end,
    ``index + offset_days`` (if given) and the first censoring event on or after index.
    ``ids`` is the censoring concept set if already resolved."""
    exit_spec = exit_spec or {}
    key = ["person_id", "index_date"]
    candidates = [F.col("period_end")]
    out = entries
    if exit_spec.get("offset_days") is not None:
        candidates.append(F.date_add("index_date", int(exit_spec["offset_days"])))
    censor = exit_spec.get("censor")
    if censor:
        if ids is None:
            ids = resolve_concept_sets(cdm, [censor["concepts"]])[0]
        ev = domain_events(cdm, censor["domain"], ids).select("person_id", "event_date").distinct()
        first = (ev.join(entries.select(*key), "person_id", "inner")
                 .where(F.col("event_date") >= F.col("index_date"))
                 .groupBy(*key).agg(F.min("event_date").alias("__censor")))
        out = out.join(first, key, "left")
        candidates.append(F.col("__censor"))
    end = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return out.select("person_id", F.col("index_date").alias("start_date"), end.alias("end_date"))


def collapse_eras(episodes: DataFrame, gap_days: int = 0, start: str = "start_date",
                  end: str = "end_date", key: str = "person_id") -> DataFrame:
    """Merge each person's overlapping or nearby episodes.

    Episodes are ordered by start; a new era begins when a start is later than the
    maximum end of all earlier episodes plus ``gap_days``. One row per era:
    ``person_id, era_start, era_end, n`` (episodes merged).
    """
    order = [F.col(start), F.col(end)]
    # Each running scan reads its input twice (rows and per-chunk summaries), so both
    # inputs are stored once rather than recomputed; a person's rows may span chunks.
    # Equal episodes belong together whatever order a sort leaves them in.
    episodes = episodes.groupBy(key, start, end).agg(F.count(F.lit(1)).alias("__copies"))
    e = range_chunks(episodes, [key], [start, end])
    e = running_max_before(e, [key], "__chunk", order, end, "__prev_end")
    e = materialize(e.withColumn("__new", F.when(
        F.col("__prev_end").isNull()
        | (F.col(start) > F.date_add("__prev_end", int(gap_days))), 1).otherwise(0)))
    e = running_sum(e, [key], "__chunk", order, "__new", "__era")
    return (e.groupBy(key, "__era")
            .agg(F.min(start).alias("era_start"), F.max(end).alias("era_end"),
                 F.sum("__copies").alias("n"))
            .select(key, "era_start", "era_end", "n"))


def generate_cohort(cdm: Cdm, definition: Mapping, periods: DataFrame | None = None, one_period: bool = False) -> DataFrame:
    """Whole cohort generation: four-column episodes using derived observation periods.

    To generate several cohorts, store :func:`cohort_periods` once and pass it as ``periods``, with ``one_period`` to say
    that nobody has more than one."""
    validate_definition(definition)
    # Derived periods hold one row per person, so first and last entries give one episode each: nothing to merge.
    single = (periods is None or one_period) and definition["entry"].get("limit", "first") != "all"
    periods = periods if periods is not None else cohort_periods(cdm)
    rules = definition.get("inclusion", {}).get("rules", [])
    censor = (definition.get("exit") or {}).get("censor")
    sets = resolve_concept_sets(cdm, [definition["entry"]["concepts"],
                                      *[r["concepts"] for r in rules],
                                      *([censor["concepts"]] if censor else [])])
    entries = materialize(entry_events(cdm, periods, definition["entry"], sets[0]))
    if "inclusion" in definition:
        entries = materialize(apply_inclusion(cdm, entries, definition["inclusion"],
                                              sets[1:1 + len(rules)]))
    episodes = exit_dates(cdm, entries, definition.get("exit"),
                          sets[1 + len(rules)] if censor else None)
    gap = int(definition.get("collapse", {}).get("gap_days", 0))
    if single:
        eras = episodes.withColumnsRenamed({"start_date": "era_start", "end_date": "era_end"})
    else:
        eras = collapse_eras(episodes, gap)
    return eras.select(F.lit(int(definition["id"])).cast("bigint").alias("cohort_definition_id"),
                       "person_id", F.col("era_start").alias("cohort_start_date"),
                       F.col("era_end").alias("cohort_end_date"))


def attrition(cdm: Cdm, definition: Mapping, names: Sequence[str] | None = None,
              periods: DataFrame | None = None) -> DataFrame:
    """How many people remain after each step of a definition: ``step, name, n_persons, n_lost``.

    The steps are everyone in ``person``, a qualifying event at any time, an entry event inside the observation
    period, and each inclusion rule in turn; all rules must pass. Every person is counted once, at the last
    step they reach, and the steps add those up. ``names`` replaces the steps' names.
    """
    validate_definition(definition)
    inclusion = definition.get("inclusion", {})
    if inclusion.get("combine", "all") != "all":
        raise ValueError("attrition needs a definition whose inclusion rules must all pass")
    rules = list(inclusion.get("rules", []))
    names = list(names) if names is not None else ["all", "event", "observed", *rule_names(rules)]
    if len(names) != 3 + len(rules):
        raise ValueError(f"{len(names)} names given for {3 + len(rules)} steps")
    entry = definition["entry"]
    sets = resolve_concept_sets(cdm, [entry["concepts"], *[r["concepts"] for r in rules]])
    d = DOMAINS[entry.get("domain", "condition")]
    concepts = sets[0]
    found = cdm.table(d.table)
    if isinstance(concepts, DataFrame):
        found = found.join(broadcast_bounded(concepts.withColumnRenamed("concept_id", d.concept_col)), d.concept_col, "left_semi")
    else:
        found = found.where(F.col(d.concept_col).isin(concepts or [-1]))
    entries = materialize(entry_events(cdm, cohort_periods(cdm) if periods is None else periods, entry, concepts))
    step = F.lit(2)
    if rules:
        entries = rule_counts(cdm, entries, rules, sets[1:])
        passed = F.lit(True)
        for ok in rule_passes(rules):
            passed = passed & ok
            step = step + passed.cast("int")
    reached = (cdm.table("person").select("person_id", F.lit(0).alias("step"), F.lit(True).alias("known"))
               .unionByName(found.select("person_id", F.lit(1).alias("step"), F.lit(False).alias("known")))
               .unionByName(entries.select("person_id", step.alias("step"), F.lit(False).alias("known")))
               .groupBy("person_id").agg(F.max("step").alias("step"), F.max("known").alias("known"))
               .where("known").groupBy("step").agg(F.count(F.lit(1)).alias("n")))
    # A person counts at every step up to the last one they reach, and as lost at the one after it.
    steps = reached.select(F.explode(F.sequence(F.lit(0), F.col("step") + 1)).alias("at"), "step", "n")
    kept = F.col("at") <= F.col("step")
    steps = steps.select(F.col("at").alias("step"), F.when(kept, F.col("n")).otherwise(0).alias("kept"),
                         F.when(kept, 0).otherwise(F.col("n")).alias("lost"))
    listed = cdm.spark.createDataFrame([(i, name, 0, 0) for i, name in enumerate(names)], "step int, name string, kept bigint, lost bigint")
    every = listed.unionByName(steps.withColumn("name", F.lit(None).cast("string")))
    return (every.groupBy("step").agg(F.max("name").alias("name"), F.sum("kept").alias("n_persons"), F.sum("lost").alias("n_lost"))
            .where(F.col("name").isNotNull()))


def cohort_from_sql(cdm: Cdm, definition_id: int, steps: Sequence[tuple[str, str]],
                    args: Mapping | None = None,
                    tables: Sequence[str] = ("condition_occurrence", "drug_exposure",
                                             "measurement", "observation", "person",
                                             "concept_ancestor")) -> DataFrame:
    """Cohort episodes from named Spark SQL steps.

    Each step is ``(name, sql)``; its text refers to dataset tables and earlier steps as
    ``{name}`` and to parameters as ``:name`` (bound, never pasted into the text).
    ``{observation_period}`` is the derived period table. The last step must return
    ``subject_id`` (renamed to ``person_id``), ``cohort_start_date`` and
    ``cohort_end_date``.
    """
    if not steps:
        raise ValueError("at least one SQL step is required")
    frames: dict[str, DataFrame] = {t: cdm.table(t) for t in tables}
    frames["observation_period"] = period_table(cdm)
    result = None
    for name, sql in steps:
        used = {k: v for k, v in frames.items() if "{" + k + "}" in sql}
        result = cdm.spark.sql(sql, args=dict(args or {}), **used)
        frames[name] = result
    if "subject_id" in result.columns:
        result = result.withColumnRenamed("subject_id", "person_id")
    return result.select(F.lit(int(definition_id)).cast("bigint").alias("cohort_definition_id"),
                         F.col("person_id").cast("bigint"),
                         F.col("cohort_start_date").cast("date"),
                         F.col("cohort_end_date").cast("date"))
