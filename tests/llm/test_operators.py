"""Every corpus operator on small rows against a plain version of its rule, with nulls, empty and long
texts, ties, repeated rows, empty tables and extra columns named like results. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import (archives, cover_trees, decontaminate, language_id, near_duplicates, quality,
                             reputation, segmentations, sharding)
from cohortspark.llm.words import NON_SPACE, split_words

EXTRA = "doc_id long, text string, id string, kept string, n string, place string, score string, lang string"


def make_words(seed, n, alphabet="abcdefghij"):
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    rows = [(i, t, "x", "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, EXTRA)


def odd_texts():
    base = make_words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    return [" ".join(base), " ".join(near), " ".join(base), None, "", "   ", "One", "é ▁ 漢字\n\t😀", " ".join(make_words(2, 3000))]


def test_passages_are_found_where_all_their_words_follow(spark):
    item = make_words(5, 12)
    texts = [" ".join(["x", *item, "y"]).upper(), " ".join(item[:9]), " ".join(item[1:11]) + ". tail", "short item", *odd_texts()]
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "Item!"), ("c", None), ("d", "")], "item_id string, text string")
    index = decontaminate.build_index(documents(spark, texts), segment_mb=1)
    for block in (20_000, 1):
        found = decontaminate.summarize(decontaminate.find_passages(index, items, block=block))
        rows = {r.doc_id: r for r in found.collect()}
        assert len(rows) == len(texts)
        assert [(rows[i].n_words, rows[i].n_hit, rows[i].n_items) for i in range(4)] == [(14, 12, 1), (9, 0, 0), (11, 10, 1), (2, 1, 1)]
        assert not any(rows[i].contaminated for i in range(4, len(texts)))
    near = spark.createDataFrame([("a", " ".join([item[2], item[1], item[3]]))], "item_id string, text string")
    assert decontaminate.find_passages(index, near, slop=2).where(F.size("hits") > 0).count() >= 1


def test_near_duplicates_match_all_pairs(spark):
    base = make_words(3, 50)
    draw = random.Random(4)
    texts = odd_texts()
    for changes in (1, 2, 3, 4, 5, 8) * 6:  # copies of one text that differ in ever more words
        own = list(base)
        for at in draw.sample(range(50), changes):
            own[at] = f"w{draw.random()}"
        texts.append(" ".join(own))
    rows = near_duplicates.group_near_duplicates(documents(spark, texts), size=2).collect()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    keys = spark.range(3000).withColumn("a", sharding.shard_of(F.col("id"), [1, 1, 2])).withColumn(
        "b", sharding.shard_of(F.col("id"), [1, 1, 2, 1]))
    rows = sharding.number_slots(keys, shard="a").collect()
    assert all(r.b in (r.a, 3) for r in rows)
    sizes = Counter(r.a for r in rows)
    assert all(sorted(r.slot for r in rows if r.a == s) == list(range(n)) for s, n in sizes.items())
    assert abs(sizes[2] - 1500) < 150
    assert sharding.number_slots(keys.limit(0), shard="a").count() == 0


def test_urls_follow_the_longest_rule_and_then_their_host(spark):
    urls = ["http://A.example.net/en/1?x", "http://bad.org/x", "no url", None, "http://example.net", "http://good.org/#a", "x://net/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, extra string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 40 + [("good.org", 0)] * 40 + [(None, 1), ("good.org", None)], "host string, bad int")
    rules = [reputation.Rule("block", "net"), reputation.Rule("allow", "example.net", "/en/")]
    rows = {r.page_id: r for r in reputation.judge(pages, outcomes, rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("bad.org", "/x", None, "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("example.net", "", None, "allow"), ("good.org", "/", None, "allow"), ("net", "/", "net/", "block")]
    assert reputation.judge(pages, outcomes.limit(0)).where("verdict = 'block'").count() == 0


def test_hosts_without_outcomes_follow_their_domain(spark):
    hosts = [(f"{i}.{name}", bad) for name, bad in (("bad.com", 1), ("good.com", 0), ("fine.org", 0), ("low.biz", 1), ("poor.biz", 1)) for i in range(8)]
    outcomes = spark.createDataFrame(hosts * 10, "host string, bad int")
    new = {"new.bad.com": "block", "bad.com:80": "block", "new.good.com": "allow", "new.biz": "block", "new.org": "allow", "new.info": "allow", "": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/x",) for h in new], "url string")
    assert {r.host: r.verdict for r in reputation.judge(pages, outcomes).collect()} == new


def test_languages_of_held_out_texts(spark):
    kinds = {"one": "abcdeé", "two": "uvwxyz"}
    rows = [(i, " ".join(make_words(i, 30, kinds[lang])), lang) for i in range(120) for lang in kinds]
    learned = spark.createDataFrame([*rows, (1, None, "one"), (2, "abc", None), (3, "12 !", "one")], "doc_id long, text string, lang string")
    models = language_id.train(learned)
    tests = documents(spark, ["Abba decade", "zyx wuv", None, "", "123 ?!", "ab " * 50_000])
    found = {r.kept.doc_id: r for r in language_id.predict(tests, models, keep=tests.columns, unpacked=False).collect()}
    assert [found[i].lang for i in range(6)] == ["one", "two", "und", "und", "und", "one"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.train(learned.limit(0)) is None
    assert language_id.predict(tests, None, keep=["doc_id"]).where("lang = 'und'").count() == 6


def test_a_language_with_few_texts_takes_no_foreign_script(spark):
    kinds = {"one": ("abcdeé", 100), "rare": ("uvwxyz", 12), "single": ("klmnop", 1)}
    rows = [(" ".join(make_words(i, 60, letters)), lang) for lang, (letters, n) in kinds.items() for i in range(n)]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert models.languages == ["one", "rare", "single"] and set(models.fit) == set(kinds)
    texts = [" ".join(make_words(900, 60, letters)) for letters in ("абвгдежзик", "uvwxyz", "klmnop", "abcdeé")]
    found = {r.doc_id: r for r in language_id.predict(documents(spark, texts), models, keep=["doc_id"], unpacked=False)
             .select("kept.doc_id", "lang", "rejected", "bits").collect()}
    assert found[0].rejected, found
    assert [(found[i].lang, found[i].rejected) for i in (1, 2, 3)] == [("rare", False), ("single", False), ("one", False)], found


def test_quality_tells_prose_from_marks(spark):
    good = [" ".join(make_words(i, 40)).capitalize() + "." for i in range(80)]
    bad = [" ".join(w + "***" for w in make_words(i + 500, 40)) for i in range(20)]
    docs = documents(spark, [*good, *bad, None, ""])
    rows = {r.kept.doc_id: r for r in quality.predict(docs, quality.train(docs), keep=docs.columns, unpacked=False).collect()}
    assert sum(rows[i].rejected for i in range(80)) == 0 and all(rows[i].rejected for i in range(80, 102))
    assert quality.train(docs.limit(0)) is None


def test_variety_is_measured_over_whole_texts():
    fresh = [f"w{i}" for i in range(2000)]
    texts = pa.array([" ".join(fresh), " ".join([*fresh, *["on and on"] * 20_000]), " ".join(fresh * 3)])
    found = quality.measures(texts, split_words(texts, NON_SPACE))["few different words"]
    assert found[0] == found[2] == 0 and found[1] > quality.LABELLERS["few different words"][1]


def test_segmentations_differ_and_decode_exactly(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    rows = {r.doc_id: r.samples for r in segmentations.sample_segmentations(docs, k=3).collect()}
    again = {r.doc_id: r.samples for r in segmentations.sample_segmentations(docs.repartition(3), k=3).collect()}
    import os
    vocabulary = segmentations.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert rows == again and rows[3] is None
    for i, text in enumerate(texts):
        if text is not None:
            assert all(vocabulary.decode(s.ids) == text for s in rows[i])
            assert len({tuple(s.ids) for s in rows[i]}) == len(rows[i]) >= 1


def test_encoded_columns_decode_to_their_texts(spark):
    # A long text without spaces, one with rare characters in it, and the odd ones.
    texts = [*odd_texts(), "abcdéfghij" * 3_000, " ".join(["a\u2581b", "\U0001f600" * 300, "  x", "y" * 199, "z" * 201])]
    docs = documents(spark, texts).withColumn("decoded", F.lit("own"))
    encoded = segmentations.sample_segmentations(docs, k=2)
    best = encoded.withColumn("ids", F.col("samples")[0]["ids"])
    assert {r.doc_id: r.decoded for r in segmentations.decode_pieces(best, "ids").collect()} == dict(enumerate(texts))
    last = encoded.select("doc_id", F.element_at("samples", -1)["ids"].alias("ids"))
    assert {r.doc_id: r.decoded for r in segmentations.decode_pieces(last, "ids").collect()} == dict(enumerate(texts))
    assert segmentations.decode_pieces(best.limit(0), "ids").count() == 0


def test_segmentations_do_not_depend_on_the_texts_before(spark):
    import os
    vocabulary = segmentations.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [" ".join(make_words(i, 300)) for i in range(12)]
    keys = np.arange(12, dtype=np.uint64) * np.uint64(7)
    lattice, alone, kept = segmentations.Lattice(vocabulary, room=6_000), [], []
    for i, text in enumerate(texts):
        one = pa.array([text])
        found, lattice = segmentations.encode(one, keys[i : i + 1], lattice, 3)
        kept += found.to_pylist()
        alone += segmentations.encode(one, keys[i : i + 1], segmentations.Lattice(vocabulary), 3)[0].to_pylist()
    assert kept == alone


def test_common_words_stay_in_the_lattice(spark):
    import os
    vocabulary = segmentations.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    common, first = make_words(0, 12_000) * 2, segmentations.Lattice(vocabulary)
    lattice = first
    for i in range(1, 4):  # each slice also has many words of its own
        text = pa.array([" ".join(common + make_words(i, 70_000))])
        lattice = segmentations.encode(text, np.zeros(1, np.uint64), lattice, 1)[1]
    assert lattice is first and len(lattice.common[0]) > 10_000


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(0, 0.2, (300, 6)).tolist() + [[0.5] * 6] * 30
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (950, [None] * 6), (1000, [math.nan] * 6), (1050, []), (0, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = cover_trees.top_k(table, F.col("vec_id") % 50 == 0, block=64, query_block=4).collect()
    whole = np.floor(256 * np.array(vectors))
    expected = set()
    for q in range(0, 330, 50):
        scores = whole @ whole[q]
        order = sorted((i for i in range(330) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert cover_trees.top_k(table.limit(0), F.lit(True)).count() == 0


def test_archives_keep_every_byte(spark, scratch):
    import gzip
    import pathlib
    version = b"1 0 made up\nURL IP-address Archive-date Content-type Archive-length\n"
    bodies = [b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nsame", b"HTTP/1.1 200 OK\r\nA: c\r\n\r\nsame", b"\x00\xff\r\n\r\nWARC/1.1\r\n", b""]
    data = b"filedesc://x 0.0.0.0 20010203040506 text/plain %d\n" % len(version) + version + b"\n" + b"".join(
        b"http://h/a b%d 192.0.2.1 20010203040506 text/html %d\n" % (i, len(b)) + b + b"\n" for i, b in enumerate(bodies))
    folder = pathlib.Path(scratch, "arc")
    folder.mkdir()
    (folder / "x.arc.gz").write_bytes(gzip.compress(data))
    path = archives.convert(archives.read_arc(spark, str(folder)), rank=F.col("url"))
    rows = {r.url[-1]: r for r in archives.read_warc(spark, path).collect()}
    assert [rows[str(i)].type for i in range(4)] == ["response", "revisit", "resource", "resource"]
    assert bytes(rows["2"].payload) == bodies[2] and rows["0"].date == "2001-02-03T04:05:06Z"
    assert rows["1"].refers_to == rows["0"].record_id and rows["1"].digest == archives.payload_digest(b"same")
