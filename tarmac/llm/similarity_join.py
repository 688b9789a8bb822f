"""Groups documents whose sets of five-word shingles are alike (Jaccard similarity).

A document can only resemble another if both hold enough shingles in common, at least T. As in
DivideSkip, each document's shingles are ordered from rare to common. The lists of its rarest
n - T + 1 shingles are merged to find candidates, since two alike documents must meet in one of
them. Its T - 1 most common shingles have long lists, which are never merged: a candidate's set
is only probed for them.

Copies with equal sets are one vertex from the start. A list of m alike sets is not expanded to
m * m pairs: its members are compared with two of them first, and afterwards only members that
are still in different groups are compared with each other. Each set has a sketch of a few bits per
document for this: sketches differ in no more bits than their sets do in members, so most pairs
that are too different are seen to be so where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import smallest_reachable
from tarmac.llm.own_ids import OWN_ID, with_own_ids
from tarmac.llm.text_hash import SPACED, encoded, mix, sequence_hashes, word_hashes
from tarmac.operators.lookup import broadcast_if_small
from tarmac.sources.workspace import delete_folder, release_finished, scratch_dir, shared_dir

WORDS = 5
PERCENT = 80
# Shingles treated as common: in at least this many documents of the corpus, the most common
# first, at most this many. The order only decides which lists are merged, never the result.
COMMON_DOCUMENTS = 20
COMMON_SHINGLES = 1 << 17
# 64-bit parts of a set's sketch.
SKETCH_PARTS = 8


def shingle_sets(texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text (empty without words)."""
    words, first = word_hashes(encoded(texts), SPACED)
    shingles = sequence_hashes(words, WORDS)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(shingles[a : b - WORDS + 1]))
        else:
            sets.append(sequence_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that several documents of a batch hold, with the number of these documents."""
    for batch in batches:
        parts = [np.concatenate(shingle_sets(batch["text"].iloc[at : at + 1000])) for at in range(0, len(batch), 1000)]
        shingles = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        del parts
        shingles.sort()
        first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1]))) if len(shingles) else np.zeros(0, int)
        n = np.diff(first, append=len(shingles))
        yield pd.DataFrame({"shingle": shingles[first[n > 1]].view(np.int64), "n": n[n > 1]})


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the corpus's most common shingles (a bounded number)."""
    rows = (
        texts.mapInPandas(_counts, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= COMMON_DOCUMENTS)
        .orderBy(F.desc("n"), "shingle")
        .limit(COMMON_SHINGLES)
        .select("shingle")
        .toPandas()
    )
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total ^ np.bitwise_xor.reduce(shingles)], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of a few bits, whether an odd number of the set's members falls on it."""
    bits = SKETCH_PARTS * 64
    odd = np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signer(common):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often = common.value
        for batch in (b.iloc[at : at + 1000] for b in batches for at in range(0, len(b), 1000)):
            ids, sizes, sketches, rare = [], [], [], []
            for s in shingle_sets(batch["text"]):
                ids.append(_set_id(s) if len(s) else None)
                sizes.append(len(s))
                sketches.append(_sketch(s))
                if len(often) and len(s):
                    at = np.minimum(np.searchsorted(often, s), len(often) - 1)
                    s = np.concatenate((s[often[at] != s], s[often[at] == s]))
                merged = len(s) - -(-PERCENT * len(s) // 100) + 1 if len(s) else 0
                rare.append(s[:merged].view(np.int64))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "set_id": pd.array(ids, dtype="Int64"),
                    "n": sizes,
                    "sketch": sketches,
                    "rare": rare,
                }
            )

    return sign


SIGNED = "doc_id long, set_id long, n long, sketch array<long>, rare array<long>"


def _similar_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Probes one document's whole set for the other's."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            alike = []
            for x, y in zip(shingle_sets(part["text_a"]), shingle_sets(part["text_b"])):
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield part.loc[alike, ["a", "b"]]


def _comparable(n, m):
    """Whether sets of sizes n and m can be similar enough at all."""
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def _near(n, sketch, m, other_sketch):
    """Whether sets of sizes n and m can be similar enough by their sketches."""
    differing = sum(F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH_PARTS))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (n + m)


def _alike(pairs: DataFrame, sizes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents that are similar enough.

    ``pairs`` says how many of the merged lists both are in (``common``), ``sizes`` how many shingles each has.
    """

    def probed(n):  # members of a document's set whose lists are not merged
        return F.ceil(PERCENT * n / 100) - 1

    n_a, n_b = F.col("n_a"), F.col("n_b")
    # Beyond the merged lists, at most one document's other members can be common.
    enough = (100 + PERCENT) * (F.col("common") + F.greatest(probed(n_a), probed(n_b))) >= PERCENT * (n_a + n_b)
    likely = (
        pairs.join(sizes.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a")), "a")
        .join(sizes.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b")), "b")
        .where(_comparable(n_a, n_b) & enough)
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    wanted, _ = broadcast_if_small(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint())
    held = texts.join(wanted, "doc_id", "left_semi")
    return (
        likely.join(held.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(held.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(_similar_texts, "a long, b long")
        .checkpoint()
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable over links. Texts without words have no shingles and are in a group of
    their own. Rows with one doc_id are one document with several texts. Sets are told apart by 64-bit
    fingerprints.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select("doc_id", "text")
    common = spark.sparkContext.broadcast(common_shingles(texts))
    path = scratch_dir(spark, "shingle-lists")
    texts.mapInPandas(_signer(common), SIGNED).write.parquet(path)
    documents = spark.read.parquet(path)

    # Copies are represented by the smallest doc_id that has their set.
    owner = documents.where("n > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("owner")).checkpoint()
    small_owner, _ = broadcast_if_small(owner)
    owned = documents.join(small_owner, "set_id").where("doc_id = owner").select("doc_id", "n", "sketch", "rare")
    sizes = owned.select("doc_id", "n", "sketch").distinct().checkpoint()
    postings = owned.select(F.explode("rare").alias("shingle"), "doc_id")
    lists = postings.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = postings.join(lists, "shingle").checkpoint()

    def pair(x, y):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    # Most members of a list of alike documents resemble its first or last one. Linking these first
    # leaves few to compare with each other.
    links = None
    group = sizes.select(F.col("doc_id").alias("vertex"), F.col("doc_id").alias("root")).distinct()
    for centre in ("low", "high"):
        pairs = met.where(F.col("doc_id") != F.col(centre)).groupBy(*pair("doc_id", centre)).agg(F.count(F.lit(1)).alias("common"))
        for end in ("a", "b"):
            pairs = pairs.join(group.select(F.col("vertex").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
        apart = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
        found = _alike(pairs.where(apart).select("a", "b", "common"), sizes, texts)
        links = found if links is None else links.unionByName(found)
        del pairs, apart
        release_finished(spark)
        group = smallest_reachable(links)
        release_finished(spark)

    # Members of a list that are outside its largest group meet every member of other groups, so
    # that all lists which two documents of different groups share are counted.
    grouped = (
        met.select("shingle", "doc_id")
        .join(group.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
        .checkpoint()
    )
    largest = grouped.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max(F.struct("count", "root")).alias("most"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1").select("shingle", F.col("most.root").alias("largest"))
    divided = grouped.join(largest, "shingle").join(sizes, "doc_id").checkpoint()
    rest = divided.where("root <> largest").select(
        "shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "root", "n", "sketch"))
    )
    # Two members outside the largest group meet twice; one of these meetings counts.
    once = (F.col("root") == F.col("largest")) | (F.col("doc_id") < F.col("other_doc_id"))
    n, other_n = F.col("n"), F.col("other_n")
    left = (
        rest.join(divided, "shingle")
        .where((F.col("root") != F.col("other_root")) & once & _comparable(n, other_n))
        .where(_near(n, F.col("sketch"), other_n, F.col("other_sketch")))
        .groupBy(*pair("doc_id", "other_doc_id"))
        .agg(F.count(F.lit(1)).alias("common"))
    )
    # Copies stay linked to their owner, also where one doc_id has several texts.
    copies = documents.join(small_owner, "set_id").where("doc_id <> owner").select(F.col("owner").alias("a"), F.col("doc_id").alias("b"))
    links = links.unionByName(_alike(left, sizes, texts)).unionByName(copies)
    release_finished(spark)
    group = smallest_reachable(links)
    groups = (
        documents.join(group.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
        .checkpoint()
    )
    delete_folder(spark, path)
    return groups


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest doc_id.

    Rows without doc_id, and all but one of those that share one, count as documents of their own, later than
    the rest. Rows without words all stay.
    """
    rows = with_own_ids(docs)
    groups = similar_documents(rows.select(F.col(OWN_ID).alias("doc_id"), "text"))
    release_finished(docs.sparkSession)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(OWN_ID))
    return rows.join(kept, OWN_ID, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar documents over the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
