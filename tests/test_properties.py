"""Laws that hold for any input: checked on generated people, events and episodes.

All rows here are generated for the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortspark.operators.cohorts import collapse_eras
from cohortspark.operators.concept_sets import concept_set
from cohortspark.sources.tables import SCHEMAS, Cdm

BASE = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.integers(1, 4), st.sampled_from([100, 101, 200]), st.integers(0, 60)),
                  min_size=0, max_size=40)
windows = st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), st.integers(0, 60)),
                             st.integers(0, 60)), min_size=1, max_size=8)


@SETTINGS
@given(rows=events, cohort_rows=windows, min_n=st.integers(0, 3))
def test_count_indicator_and_all_agree(spark, rows, cohort_rows, min_n):
    cond = spark.createDataFrame(
        [(i, p, c, BASE + dt.timedelta(days=d), None, 0, "x", None) for i, (p, c, d) in enumerate(rows)],
        SCHEMAS["condition_occurrence"])
    concept = spark.createDataFrame([], SCHEMAS["concept"])
    cdm = Cdm(spark, frames={"condition_occurrence": cond, "concept": concept})
    cohort = spark.createDataFrame(
        [(p, None if s is None else BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s2))
         for p, s, s2 in cohort_rows], "person_id bigint, s date, e date")
    args = dict(cohort=cohort, start_date="s", end_date="e", domains=["condition"])
    counts = {(r[0], r[1], r[2]): r[3] for r in concept_set(cdm, [100, 101], output="count", **args).collect()}
    flags = {(r[0], r[1], r[2]): r[3]
             for r in concept_set(cdm, [100, 101], output="indicator", min_n=min_n, **args).collect()}
    every = concept_set(cdm, [100, 101], output="all", **args).collect()
    held = {}
    for r in every:
        held.setdefault((r["person_id"], r["s"], r["e"]), 0)
        if r["concept_id"] is not None:
            held[(r["person_id"], r["s"], r["e"])] += 1
    assert set(counts) == set(flags) == set(held)
    assert counts == held
    assert all(flags[k] == int(counts[k] >= min_n) for k in counts)
    # Brute force: distinct (day, concept) events of the person inside the window.
    for (p, s, e), n in counts.items():
        inside = {(d, c) for pp, c, d in rows if pp == p and c in (100, 101) and s is not None
                  and s <= BASE + dt.timedelta(days=d) <= e}
        assert n == len(inside)


episodes = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 200), st.integers(0, 20)),
                    min_size=1, max_size=40)


@SETTINGS
@given(rows=episodes, gap=st.integers(0, 10), parts=st.sampled_from([1, 3, 8]))
def test_eras_cover_episodes_and_never_overlap(spark, rows, gap, parts):
    df = spark.createDataFrame(
        [(p, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)) for p, s, n in rows],
        "person_id bigint, start_date date, end_date date").repartition(parts)
    eras = sorted(tuple(r) for r in collapse_eras(df, gap_days=gap).collect())
    for p in {r[0] for r in rows}:
        mine = [e for e in eras if e[0] == p]
        for a, b in zip(mine, mine[1:]):
            assert b[1] > a[2] + dt.timedelta(days=gap)
        assert sum(e[3] for e in mine) == sum(1 for r in rows if r[0] == p)
        for _, s, n in (r for r in rows if r[0] == p):
            start, end = BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n)
            assert any(e[1] <= start and end <= e[2] for e in mine)
