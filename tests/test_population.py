"""Population measures and cohort follow-up on small made-up rows, against plain loops and hand-computed cases."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import outcomes, population, profiles, propensity
from cohortspark.operators.cohorts import attrition
from cohortspark.operators.concept_sets import concept_set, events_per_day, match_windows
from cohortspark.operators.joins import join
from cohortspark.sources.store import materialize
from cohortspark.sources.tables import Cdm, open_dataset, register_dataset

DAY = dt.timedelta(1)


def day(n):
    return dt.date(2010, 1, 1) + n * DAY


def test_incidence_equals_a_day_by_day_loop(spark):
    draw = random.Random(7)
    periods = {p: (s := draw.randint(-400, 1400), s + draw.choice([0, 5, 200, 900])) for p in range(60)}
    onsets = {(g, p): draw.randint(-500, 2300) for g in (1, 2) for p in range(70) if draw.random() < 0.6}
    onsets[1, 0], onsets[2, 0] = periods[0]  # onset on the first and on the last day
    found = population.incidence_by_year(
        spark.createDataFrame([(p, day(s), day(e)) for p, (s, e) in periods.items()], "person_id long, period_start date, period_end date"),
        spark.createDataFrame([(g, p, day(o)) for (g, p), o in onsets.items()], "group_id long, person_id long, onset date"), [1, 2, 3], 2010, 2013)
    people, cases, days = defaultdict(set), Counter(), Counter()
    for g in (1, 2, 3):
        for p, (s, e) in periods.items():
            onset = onsets.get((g, p), math.inf)
            for d in range(s, e + 1) if onset > s else ():
                if d <= onset:
                    people[g, day(d).year].add(p)
                    days[g, day(d).year] += 1
                    cases[g, day(d).year] += d == onset
    rows = found.collect()
    assert len(rows) == 12
    for r in rows:
        k = r.group_id, r.year
        assert (r.n_at_risk, r.n_cases, r.person_days) == (len(people[k]), cases[k], days[k]), k
        assert r.rate == (pytest.approx(cases[k] * 365250 / days[k]) if days[k] else None)


def test_controls_are_used_once_and_a_large_group_spans_tasks(spark):
    people = spark.range(4000).select(F.col("id").alias("person_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 40).alias("kind"))
    cases, controls = people.where("person_id % 100 < 7"), people.where("person_id % 100 >= 7")
    rows = population.matched_controls(cases, controls, ["kind"]).collect()
    used = [r.control_id for r in rows if r.control_id is not None]
    assert len(set(used)) == len(used) and {r.case_id for r in rows} == {r.person_id for r in cases.collect()}
    assert all(r.case_id % 100 < 7 <= r.control_id % 100 for r in rows if r.control_id is not None)
    of_kind = defaultdict(Counter)
    for r in rows:
        of_kind[r.kind][r.case_id] += r.control_id is not None
    assert all(max(n.values()) - min(n.values()) <= 1 and max(n.values()) <= 4 for n in of_kind.values())
    ranked = population._ranked(people, ["kind"]).where("kind = 1").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    from cohortspark.operators.scans import range_chunks
    assert range_chunks(people, ["kind"], ["person_id"]).where("kind = 1").select("__chunk").distinct().count() > 1


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def small_partitions(spark):
    wanted = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def hot_events(spark, n=60_000):
    """Half of all events belong to person 0, on 400 days."""
    person = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, n, 1, 8).select(person.alias("person_id"), F.date_add(F.lit(day(0)), (F.col("id") % 400).cast("int")).alias("concept_date"),
                                          F.col("id").alias("concept_id"))


def test_one_person_with_half_the_events_is_no_single_task(spark, small_partitions):
    events = hot_events(spark)
    windows = materialize(events.select("person_id").distinct().withColumns({"__ws": F.lit(day(0)), "__we": F.lit(day(9999))}))
    assert "skew=true" in executed_plan(match_windows(events.distinct(), windows))
    daily = events_per_day(events)
    assert daily.where("person_id = 0").count() == 200 and daily.agg(F.sum("n")).first()[0] == 60_000
    people = windows.select("person_id")
    assert "skew=true" in executed_plan(join(people, events, "left", by="person_id", hot_right=True))


def test_left_join_with_hot_right_side_keeps_the_same_rows(spark):
    x = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k long, v string")
    y = spark.createDataFrame([(1, 5), (1, 6), (3, 7), (None, 8)], "k long, w long")
    plain, split = (sorted(map(str, join(x, y, "left", by="k", hot_right=hot).collect())) for hot in (False, True))
    assert plain == split and len(split) == 6


def test_counting_warns_that_values_are_lost(spark, sf0001):
    cdm = Cdm(spark, sf0001)
    with pytest.warns(UserWarning, match="drops their values"):
        concept_set(cdm, [7300002], domains=["measurement"], output="count")


def test_attrition_follows_each_person_to_their_last_step(spark):
    date, first = "date", dt.date(2020, 1, 1)
    frames = {
        "person": spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "person_id long"),
        "condition_occurrence": spark.createDataFrame(
            [(1, 2, 10, None), (2, 3, 10, first), (3, 4, 10, first), (4, 5, 10, first), (5, 5, 10, first + 9 * DAY), (6, 99, 10, first)],
            f"condition_occurrence_id long, person_id long, condition_concept_id long, condition_start_date {date}"),
        "drug_exposure": spark.createDataFrame([(1, 5, 20, first + 9 * DAY)], f"drug_exposure_id long, person_id long, drug_concept_id long, drug_exposure_start_date {date}"),
        "concept_ancestor": spark.createDataFrame([], "ancestor_concept_id long, descendant_concept_id long")}
    periods = spark.createDataFrame([(p, first - DAY, first + 99 * DAY) for p in (4, 5, 99)], "person_id long, period_start date, period_end date")
    definition = {"id": 1, "entry": {"domain": "condition", "concepts": [{"concept_id": 10}], "limit": "all"},
                  "inclusion": {"rules": [{"name": "drug", "domain": "drug", "concepts": [{"concept_id": 20}], "to_days": 0}]}}
    rows = sorted(attrition(Cdm(spark, frames=frames), definition, periods=periods).collect())
    assert [tuple(r) for r in rows] == [(0, "all", 5, 0), (1, "event", 4, 1), (2, "observed", 2, 2), (3, "drug", 1, 1)]
    with pytest.raises(ValueError, match="names given"):
        attrition(Cdm(spark, frames=frames), definition, names=["a"], periods=periods)


def test_survival_of_a_small_group(spark):
    rows = [("a", 5, True), ("a", 5, False), ("a", 8, True), ("a", 9, False), ("b", 1, False)]
    found = outcomes.survival(spark.createDataFrame(rows, "sex string, day int, event boolean"), "sex").orderBy("day").collect()
    assert [tuple(r) for r in found] == [("a", 5, 4, 1, 0.75), ("a", 8, 2, 1, 0.375)]


def test_propensity_scores_are_at_the_optimum(spark, sf001):
    groups = [7100901, 7100902]
    cdm = Cdm(spark, sf001)
    rows = propensity.propensity_scores(cdm, [7200001, 7200002], [7200011], groups, 7000001)
    sums = rows.agg(F.sum("score"), F.sum("treated"), F.count("*"), F.count_distinct("person_id")).first()
    assert sums[0] == pytest.approx(sums[1], abs=1e-4) and sums[2] == sums[3]
    alone = propensity.propensity_scores(cdm, [7200001, 7200002], [-1], groups, 7000001)
    assert alone.where("score is not null").count() == 0 < alone.count()


def test_sketches_of_deliveries_merge_within_a_hundredth_of_the_ranks(spark):
    draw = random.Random(1)
    values = [draw.lognormvariate(0, 2) for _ in range(30_000)] + [7.0] * 9_000 + [math.nan, None]
    draw.shuffle(values)
    table = spark.createDataFrame([("a", v, i % 3) for i, v in enumerate(values)], "lab string, x double, part int")
    parts = [profiles.quantile_sketches(table.where(F.col("part") == i), ["lab"], "x") for i in range(3)]
    merged = profiles.merge_sketches(parts[0].unionByName(parts[1]).unionByName(parts[2]), ["lab"])
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    for sketches in (merged, profiles.quantile_sketches(table, ["lab"], "x")):
        (r,) = profiles.sketched_quantiles(sketches, ["lab"]).collect()
        assert r.n == len(clean) and (r.q[0], r.q[-1]) == (clean[0], clean[-1]) and r.q == sorted(r.q)
        for p, v in zip((0.25, 0.5, 0.75), r.q[1:4], strict=True):
            assert sum(x < v for x in clean) / len(clean) <= p + 0.01 and sum(x <= v for x in clean) / len(clean) >= p - 0.01 and v in clean


def test_datasets_are_opened_by_name(spark, sf0001):
    register_dataset(spark, "small_study", sf0001, ["person", "visit_occurrence"])
    register_dataset(spark, "small_study", sf0001, ["person"])  # known already
    cdm = open_dataset(spark, "small_study")
    assert join("person", "visit_occurrence", "semi", by="person_id", cdm=cdm).count() > 0
    with pytest.raises(KeyError, match="no table 'measurement'"):
        join("person", "measurement", cdm=cdm)
    with pytest.raises(ValueError, match="no table 'person'"):
        open_dataset(spark, "default")
    with pytest.raises(ValueError, match="no dataset named"):
        open_dataset(spark, "absent")
    with pytest.raises(ValueError, match="need cdm="):
        join("person", "visit_occurrence")


def test_bucketed_tables_join_without_a_shuffle(spark, sf0001, small_partitions):
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed_study")
    for name in ("person", "visit_occurrence"):
        if not spark.catalog.tableExists(f"bucketed_study.{name}"):
            Cdm(spark, sf0001).table(name).write.bucketBy(4, "person_id").sortBy("person_id").saveAsTable(f"bucketed_study.{name}")
    cdm = open_dataset(spark, "bucketed_study")
    plan = join(cdm.table("person").select("person_id"), cdm.table("visit_occurrence"), by="person_id")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange hashpartitioning", plan)
