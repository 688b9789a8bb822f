"""Filters of the corpus pipeline on small made-up documents, among them rows without an id or with one in common."""

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import decontamination, packing, quality, similarity_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n))


def test_benchmark_text_goes_by_its_own_text(spark):
    rng = random.Random(1)
    item, clean = _words(rng, 20), [_words(rng, 30) for _ in range(3)]
    rows = [(1, clean[0]), (1, f"x {item} y"), (None, item), (None, clean[1]), (2, None), (3, clean[2]), (4, "nul\0byte " + item)]
    docs = spark.createDataFrame([(*r, None, None, 1) for r in rows], DOCS)
    for item_id in ("7", None):
        benchmark = spark.createDataFrame([(item_id, item)], "item_id string, text string")
        kept = decontamination.drop_benchmark_text(docs, benchmark)
        assert kept.columns == docs.columns
        assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, clean[0]), (None, clean[1]), (2, None), (3, clean[2])}
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(docs.where("doc_id = 4"), benchmark).collect()}
    assert found[4].contaminated and found[4]["items"] == []


def test_poor_rows_go_by_their_own_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels, F.lit(True)).where("predicted = 1").select("doc_id")
    expected = collections.Counter(r.text for r in docs.join(scored, "doc_id").collect())
    # Half of the rows lose their id after the model has learned the same labels.
    nameless = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = quality.drop_poor_documents(nameless, labels)
    assert kept.columns == docs.columns
    assert collections.Counter(r.text for r in kept.where("doc_id is null").collect()) == expected
    assert 0 < sum(expected.values()) < docs.count()


def test_a_zero_byte_is_part_of_its_word(spark):
    rows = [(1, "a\0b c d e f"), (2, "a b c d e f"), (3, "a\0B c d e f")]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {1: (1, 1), 2: (2, 2), 3: (1, 1)}


def test_word_ids_equal_the_tokenizers_own():
    from pathlib import Path

    path = packing.default_tokenizer()
    words, rng = packing.WordTokenizer(Path(path).read_text()), random.Random(3)
    letters = "abzéßıİKſøŠ́̇İ中ａ" + "'.,-!1"
    texts = ["KAYSERİ. İ! aİ,", *(" ".join("".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(40)) for _ in range(60))]
    for text, ids in zip(texts, words.encode(texts)):
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == expected, text


def test_a_worker_tokenizes_a_word_once_for_all_its_tasks(monkeypatch):
    from pathlib import Path

    definition, asked = Path(packing.default_tokenizer()).read_text(), []
    learn = packing.WordTokenizer._learn
    monkeypatch.setattr(packing.WordTokenizer, "_learn", lambda self, new: (asked.extend(new), learn(self, new))[1])
    packing.word_tokenizer.cache_clear()
    first = packing.word_tokenizer(definition).encode([" A  b\tc ", None, "", "b"])
    again = packing.word_tokenizer(definition).encode(["a b c", "d"])
    assert first[0] == again[0] and first[1:3] == [b"", b""] and first[3] in first[0]
    assert sorted(asked) == [b"a", b"b", b"c", b"d"]


@pytest.fixture()
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_the_whole_pipeline_packs_what_its_filters_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    total = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert total and all(r.n == r.tokens for r in total)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert len(total) < documents.count() and packed.join(documents, "doc_id", "left_anti").count() == 0
