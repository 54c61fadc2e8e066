"""Queries without a SQL statement, checked against brute force over the same tables:
approximate quantiles by rank error, approximate distinct people by relative error, and
the family-history codebook by its naming scheme."""

import bisect
import os
import re

import pandas as pd
import pytest

from cohortspark.plans import profile_queries as pf


def _table(root, name, columns=None):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"), columns=columns)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_quantiles_are_group_values_within_rank_error(spark, root):
    got = {r["measurement_concept_id"]: r for r in pf.measurement_quantiles_query(spark, root).collect()}
    m = _table(root, "measurement", ["measurement_concept_id", "value_as_number"]).dropna()
    expected = {k: sorted(g["value_as_number"].tolist()) for k, g in m.groupby("measurement_concept_id")}
    assert set(got) == set(expected)
    for key, values in expected.items():
        n = len(values)
        q = got[key]["q"]
        assert got[key]["n"] == n
        assert len(q) == 5
        assert q[0] == values[0] and q[4] == values[-1]
        for p, v in zip((0.25, 0.5, 0.75), q[1:4]):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, (key, v)  # an actual value of the group
            # Some position i of v (ties span [lo, hi)) has a rank within 0.01 of p,
            # counting positions from 0 (i / n) or from 1 ((i + 1) / n).
            best = min(abs((min(max(round(p * n - c), lo), hi - 1) + c) / n - p) for c in (0, 1))
            assert best <= 0.01, (key, p, v, lo, hi, n)


def test_distinct_people_per_concept_within_five_percent(spark, root):
    got = {r[0]: r[1] for r in pf.persons_per_concept_approx_query(spark, root).collect()}
    m = _table(root, "measurement", ["measurement_concept_id", "person_id"])
    exact = m.groupby("measurement_concept_id")["person_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_health_codebook_follows_the_naming_scheme(spark, root):
    got = pf.health_codebook_query(spark, root).toPandas()
    c = _table(root, "concept")
    ppi = c[c["vocabulary_id"] == "PPI"]
    answers = ppi[ppi["concept_class_id"] == "Answer"]
    questions = ppi[ppi["concept_class_id"] == "Question"]
    code_of = dict(zip(ppi["concept_id"], ppi["concept_code"]))
    specific = answers[answers["concept_name"].str.contains(" - ", regex=False)
                       & answers["concept_code"].str.match(r"^[^_]+_.+_[^_]+$")]
    expected = set()
    for _, a in specific.iterrows():
        category, rest = a["concept_code"].split("_", 1)
        condition_key = rest.rsplit("_", 1)[0]
        relative = a["concept_name"].split(" - ", 1)[1].strip().lower()
        family = [q for q, code in zip(questions["concept_id"], questions["concept_code"])
                  if re.fullmatch(rf"{re.escape(category)}_family_v[0-9]+", code)]
        overall = [q for q, code in zip(questions["concept_id"], questions["concept_code"])
                   if code == f"{category}_condition"]
        overall_answer = [i for i, code in zip(answers["concept_id"], answers["concept_code"])
                          if code == f"{category}_condition_{condition_key}"]
        for q in family or [None]:
            expected.add((a["concept_id"], relative, q, overall[0] if overall else None,
                          overall_answer[0] if overall_answer else None))
    rows = {(r.concept_id_specific, r.relative,
             None if pd.isna(r.concept_id_question) else int(r.concept_id_question),
             None if pd.isna(r.concept_id_overall) else int(r.concept_id_overall),
             None if pd.isna(r.concept_id_overall_answer) else int(r.concept_id_overall_answer))
            for r in got.itertuples()}
    assert rows == expected
    assert len(got) == len(rows)
    # Every specific answer is present, and its code is the vocabulary code.
    assert set(got["concept_id_specific"]) == set(specific["concept_id"])
    assert all(code_of[i] == code for i, code in zip(got["concept_id_specific"], got["concept_code"]))
