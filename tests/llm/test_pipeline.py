"""The whole pipeline on small folders of made-up documents, and laws of the language model and the phrase search."""

import random

import numpy as np
import pytest

import corpus_pipeline
from cohortspark.llm import decontaminate, language_id, queries


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 8))) for _ in range(n)).capitalize() + "."


def folder_of(spark, scratch, lang, extra="source string"):
    passage = prose(900, 14)
    texts = [prose(i) for i in range(60)]
    texts += [texts[0], texts[1] + " more", prose(901) + " " + passage + " " + prose(902)]
    rows = [(i, t, lang, "x") for i, t in enumerate(texts)]
    rows += [(None, prose(903) + " " + passage, lang, "x"), (None, prose(904), lang, "x"), (70, None, lang, "x"), (71, "", lang, "x")]
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, {extra}").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return texts


@pytest.mark.parametrize("lang", ["en", None])
def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch, lang):
    folder_of(spark, scratch, lang)
    rows = corpus_pipeline.run(spark, scratch).collect()
    ids = sorted(r.doc_id for r in rows if r.doc_id is not None)
    # 60 and 61 are copies of 0 and 1, 62 and one document without an id hold the passage, 70 and 71 have no text.
    assert ids == list(range(60)) and [r.text for r in rows if r.doc_id is None] == [prose(904)]
    assert all(len(r.samples) == 2 for r in rows)


def test_pipeline_rejects_a_column_it_would_overwrite(spark, scratch):
    folder_of(spark, scratch, "en", "samples string")
    with pytest.raises(ValueError, match="samples"):
        corpus_pipeline.run(spark, scratch)


def test_nearby_words_count_only_within_one_document(spark):
    texts = ["x y alpha beta", "gamma z", "gamma alpha", "alpha q gamma"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = decontaminate.find_passages(decontaminate.build_index(docs), spark.createDataFrame([("i", "alpha gamma")], "item_id string, text string"), slop=2)
    assert {int(r.id): len(r.hits) for r in found.collect()} == {0: 0, 1: 0, 2: 1, 3: 1}


def test_languages_without_letters_teach_nothing(spark):
    rows = [(prose(i), "en") for i in range(30)] + [("12 34 !", "digits")] * 30
    assert language_id.train(spark.createDataFrame(rows, "text string, lang string")).languages == ["en"]
