"""Whitening against numpy's eigenvectors, fingerprints by their laws, and token alignment against a plain loop. All texts
and vectors are made up."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortspark.llm import alignment, fingerprints, queries, whitening

VECTORS = "vec_id long, embedding array<double>, kept string, component string"


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x") for i, v in enumerate(vectors)], VECTORS)


def test_whitening_matches_eigenvectors(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(0, 1, (200, 7)) * np.array([9, 5, 3, 2, 1, 1, 0.5])).tolist()
    odd = [None, [], [None] * 7, [math.nan] * 7, [math.inf, *[0.0] * 6], [1.0, 2.0], [1e300] * 7]
    table = vector_table(spark, [*good, *good[:90], *[good[0]] * 50, *odd])
    model = whitening.fit(table)
    x = np.floor(256 * np.array(good))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == 200 and model.sums == x.sum(axis=0).astype(int).tolist() and model.error < 1e-12
    assert np.allclose(model.variances, values[::-1][:4]) and np.allclose(model.explained, (values / values.sum())[::-1][:4])
    assert np.allclose(np.abs(np.sum(model.components * vectors[:, ::-1][:, :4], axis=0)), 1)
    rows = {r.kept.vec_id: r for r in whitening.whiten(table, model, keep=table.columns).collect()}
    assert set(rows) == set(range(340))
    found = np.array([rows[i].whitened for i in range(200)])
    assert np.allclose(np.cov(found.T, bias=True), np.eye(4), atol=1e-9)
    away = 200 * x[7] - x.sum(axis=0)
    assert rows[7].deviation == int((away * away).sum())


def test_whitening_with_equal_few_or_no_variances(spark):
    corners = [[a, b, 0.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]  # two equal variances, one of 0
    model = whitening.fit(vector_table(spark, corners))
    assert np.allclose(model.variances, 256**2) and np.allclose(model.components.T @ model.components, np.eye(2))
    assert whitening.fit(vector_table(spark, [[1.0, 2.0]] * 5)).components.shape == (2, 0)
    empty = vector_table(spark, [None])
    assert whitening.fit(empty) is None and whitening.whiten(empty, None, keep=["vec_id"]).count() == 0


def test_characteristic_polynomial_and_its_roots(spark):
    draw = random.Random(5)
    base = [[draw.randint(-9, 9) for _ in range(5)] for _ in range(5)]
    matrix = [[sum(a * b for a, b in zip(u, v, strict=True)) for v in base] for u in base]
    found = whitening.characteristic_polynomial(spark, matrix)
    assert found == [round(c) for c in np.poly(np.array(matrix, float))[::-1]]
    assert np.allclose([float(r) for r in whitening.largest_roots(found, 5)], np.linalg.eigvalsh(matrix)[::-1])
    assert [float(r) for r in whitening.largest_roots([-12, 16, -7, 1], 9)] == [3, 2, 2]


def texts_with_lines(seed, lines):
    draw = random.Random(seed)
    return ["".join(" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(12)) + ".\n") for _ in range(lines)]


def test_fingerprints_tell_equality_and_locate_edits(spark):
    lines = texts_with_lines(1, 60)
    text = "".join(lines)
    longer = "".join([*lines[:30], "a new line\n", *lines[30:]])
    changed = "".join([*lines[:10], "changed\n", *lines[11:]])
    rows = [(0, text, text), (1, text, changed), (2, text, longer), (3, None, ""), (4, "", "x"), (5, "x", None), (6, "é 漢字\t" * 3, "é 漢字\t" * 3),
            (7, "word " * 100_000, "word " * 100_000 + "end"), (8, " \n\n ", "\n")]
    table = spark.createDataFrame([(i, a, b, "own") for i, a, b in rows], "doc_id long, text string, other string, fingerprint string")
    found = {r.kept.doc_id: r for r in fingerprints.compare_texts(table, "text", ["other"], keep=table.columns[:1] + ["fingerprint"]).collect()}
    assert all((found[i].fingerprint == found[i].other.fingerprint) == ((a or "") == (b or "")) for i, a, b in rows)
    start = len("".join(lines[:10]))
    assert [tuple(s) for s in found[1].other.changes] == [(start, start + len(lines[10]))]
    assert found[2].other.changes == [] and 0.98 < found[2].other.likeness < 1
    assert [found[i].other.likeness for i in (0, 3, 4, 5, 6)] == [1, 1, 0, 0, 1]
    assert fingerprints.compare_texts(table.limit(0), "text", ["other"], keep=["doc_id"]).count() == 0


def test_leaves_hold_the_whole_text():
    for text in ("", " ", "a", " a.b  c! \n\n d\u2028e", "x" * 1000, "one. two three", *texts_with_lines(2, 3)):
        level, leaves = [fingerprints.merkle_tree(text)], []
        while level:
            leaves, level = level, [part for node in level for part in node.parts]
        assert sum(node.size for node in leaves) == len(text)


def plain_alignment(texts, first, second):
    """Groups by common end offsets, all links one by one."""
    groups_of, links_of = [], []
    for text in texts:
        sides = [first.encode(" " + text), second.encode(text)] if text else [[], []]
        if text and any(b"".join(t.tokens[i] for i in ids) != (" " + text).encode() for t, ids in zip((first, second), sides, strict=True)):
            sides = [[], []]
        ends = [np.cumsum([len(t.tokens[i]) for i in ids]).tolist() for t, ids in zip((first, second), sides, strict=True)]
        groups, at = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            upto = [e.index(cut) + 1 for e in ends]
            groups.append([ids[a:b] for ids, a, b in zip(sides, at, upto, strict=True)])
            at = upto
        groups_of.append((sides, groups))
        links_of.append(Counter((a, b) for own, other in groups for a in own for b in other))
    return groups_of, links_of


def test_alignment_matches_a_plain_loop(spark):
    texts = [None, "", " ", "One  two\u0000three é ﬁ <s> <|endoftext|>", "a literal ▁ mark", "a" * 3001, "1234567" * 500, "漢字😀" * 300,
             *["shared words here"] * 3, *texts_with_lines(4, 5), "".join(texts_with_lines(5, 80)), " " * 250_000]
    folder = os.environ["TOKENIZER_DIR"]
    first, second = alignment.ByteTokenizer(f"{folder}/byte_bpe_50k.json"), alignment.PieceTokenizer(f"{folder}/piece_bpe_32k.model")
    groups, links = plain_alignment(texts, first, second)
    counts = Counter(pair for own in links for pair in own)
    top = Counter()
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row int")
    for most in (1_000_000, 30):  # the second looks most pairs up by a join
        rows = {r.doc_id: r for r in alignment.align_corpus(table, most=most).collect()}
        for i, ((a, b), own) in enumerate(groups):
            shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
            assert tuple(rows[i]) == (
                i, len(a), len(b), len(own), links[i].total(), sum(n for p, n in links[i].items() if counts[p] == top[p[0]]),
                sum(n * counts[p] for p, n in links[i].items()), hashlib.sha256(shown.encode()).hexdigest() if own else "")
    tokens = {r.doc_id: r for r in alignment.align_texts(table).collect()}
    assert all(tokens[i].a_ids == list(a) and len(tokens[i].b_cuts) == len(own) for i, ((a, _), own) in enumerate(groups))
    assert alignment.align_corpus(table.limit(0)).count() == 0


def test_fast_and_slow_byte_tokenizers_agree():
    first = alignment.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" It's 12 o'clock\r\n\t — naïve", "\u0085\u2003 x ½Ⅷ", "<|endoftext|>"):
        assert first.encode(text) == first._slow.encode(text, add_special_tokens=False).ids


def test_registered_vector_and_token_queries(spark, sf0001):
    rows = queries.whitened_vectors(spark, sf0001)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    assert rows.count() == 4 * vectors.count() and rows.agg(F.max("identity_error")).first()[0] < 1e-4
    assert queries.aligned_tokens(spark, sf0001).where("n_links >= greatest(n_a, n_b) and n_best <= n_links").count() == 200
