"""The training-data operators against plain Python versions, on small made-up rows.

Every table holds missing and empty texts, repeated rows and a column whose name operators use inside.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    language_id,
    packing,
    quality,
    sharding,
    similarity_join,
    toxicity,
    url_filter,
    vector_search,
)
from tarmac.sources.workspace import folder_names, shared_dir

DOCS = "doc_id long, text string, n long"


def _words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [" ".join(_words(rng, rng.choice([1, 3, 8, 60, 120]))) for _ in range(40)]
    base = _words(rng, 100)
    for i in range(12):  # near copies that differ in one to three words
        copy = list(base)
        for _ in range(1 + i % 3):
            copy[rng.randrange(100)] = f"x{i}"
        texts.append(" ".join(copy))
    shared = " ".join(_words(rng, 55))
    texts += [" ".join([*_words(rng, 30), shared, *_words(rng, 40)]) for _ in range(4)]
    texts += [texts[3], texts[3], None, "", " \n ", "Ünï Çödé", "z " * 3000]
    return [(i, t, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _similar(rows):
    """Set size and group of every document, by comparing all pairs."""
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_documents_equal_brute_force(docs, rows):
    got = {r[0]: (r[1], r[2]) for r in similarity_join.similar_documents(docs).collect()}
    assert got == _similar(rows)


def test_copies_near_the_limit_equal_brute_force(spark):
    """Many copies of one text with so many changes that some are linked with few others, or none."""
    rng = random.Random(9)
    base, rows = _words(rng, 140), []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(140), rng.choice([1, 2, 3, 4, 5, 6])):
            copy[at] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy[: rng.choice([140, 140, 125])]), 1))
    expected = _similar(rows)
    assert 5 < len({group for _, group in expected.values()}) < 120
    found = similarity_join.similar_documents(spark.createDataFrame(rows, DOCS).repartition(4))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected


def test_similar_documents_leave_no_scratch_files(spark, docs):
    similarity_join.similar_documents(docs).collect()
    assert not [name for name in folder_names(spark, f"{shared_dir(spark)}/tarmac") if name.startswith("shingle-lists")]


def test_benchmark_text_equals_brute_force(spark, docs, rows, tmp_dir):
    items = [(1, " ".join(rows[52][1].split()[35:60])), (2, "ünï çödé"), (3, None), (4, ""), (10, rows[3][1]), (10, rows[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    benchmark.write.parquet(f"{tmp_dir}/benchmark.parquet")
    got = decontamination.run_benchmark_overlap(spark, tmp_dir).collect()
    places = decontamination.find_benchmark_text(docs, benchmark).collect()

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = collections.defaultdict(set)
    for item, text in items:
        w = split(text)
        for j in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[j : j + 10])].add(str(item))
    expected, where = {}, {}
    for i, text, _ in rows:
        w, hit, found = split(text), set(), set()
        for k in {len(x) for x in windows}:
            for j in range(len(w) - k + 1):
                if tuple(w[j : j + k]) in windows:
                    hit |= set(range(j, j + k))
                    found |= windows[tuple(w[j : j + k])]
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
        where[i] = ([j for j in sorted(hit) if j - 1 not in hit], [j + 1 for j in sorted(hit) if j + 1 not in hit], sorted(found))
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert {r.doc_id: ([s.first_word for s in r.spans], [s.end_word for s in r.spans], r["items"]) for r in places} == where


def test_url_verdicts(spark):
    urls = ["https://WWW.example.com/en/1?x", "http://a.example.com/en/", "http://example.com/en", "x.net/es/", None, "http://b.net/es/2#t", "http://com"]
    rules = spark.createDataFrame(url_filter.DEFAULT_RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("www.example.com/en/", "allow"),
        ("example.com/en/", "block"),
        ("com/", "allow"),
        (None, "allow"),
        (None, "allow"),
        ("net/es/", "block"),
        (None, "allow"),
    ]


def test_shards_keep_their_limit(docs, rows):
    got = sharding.assign_shards(docs, 1000).collect()
    assert sorted(r.doc_id for r in got) == [i for i, _, _ in rows]
    sizes = collections.defaultdict(list)
    for r in got:
        sizes[r.shard].append(r.n_bytes)
    assert all(sum(s) <= 1000 or len(s) == 1 for s in sizes.values())
    assert not any(b != a and b.startswith(a) for a in sizes for b in sizes)


def test_packing_holds_every_token_once(spark, docs, rows, tmp_dir):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    got = packing.run_packing(spark, tmp_dir).toPandas()
    packed = packing.pack_documents(docs.union(docs.where("doc_id = 3")), path).toPandas()
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in got[got.doc_id == i].sort_values("start").itertuples():
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
        pieces = b"".join(packed[packed.doc_id == i].sort_values("start").ids)
        assert pieces == ids.tobytes() * (2 if i == 3 else 1)
    for result in (got, packed):
        for _, own in result.sort_values("offset").groupby("sequence_id"):
            assert own.length.sum() <= 4096 and (own.offset == own.length.cumsum() - own.length).all()


def test_nearest_vectors_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 16)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    found = 0
    for query, own in got.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(2000), -score.round(9)))[:10]
        found += len(set(best) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 11))
    assert got.query_id.nunique() == 100 and found >= 0.9 * 1000


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = docs.select("doc_id", "lang").join(labels, "doc_id", "left")
    share = F.avg(F.expr("int(truth = guess)"))
    for result, truth, guess, least in (
        (language_id.run_languages(spark, folder), "lang", "lang_pred", 0.98),
        (toxicity.run_toxicity(spark, folder), "toxic", "predicted", 0.9),
        (quality.run_quality(spark, folder), "quality", "predicted", 0.93),
    ):
        tested = result.where("held_out").join(known, "doc_id").select(F.col(truth).alias("truth"), F.col(guess).alias("guess"))
        assert tested.where("truth is not null").agg(share).first()[0] >= least
