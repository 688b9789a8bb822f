"""Which beginnings conversations share, as a trie whose nodes are sequences of turns.

Every conversation becomes the digests of its prefixes. A count-min sketch of all of them, small enough for every
task to hold, proves most prefixes to occur once: these tails are nodes on their own and never leave their conversation.
Only prefixes that may be shared are shuffled and grouped exactly.

A node belongs to its smallest conversation. That conversation then owns all its longer prefixes too, so each
conversation owns one chain of nodes, and a node's totals are sums of what its conversations add to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.workspace import scratch_dir

# Counters of the sketch: this many for each prefix, up to a limit. Beyond it more prefixes take the exact way.
COUNTERS_PER_PREFIX = 8
MOST_COUNTERS = 1 << 26
ROWS = 4  # counters that each prefix is counted in
CHUNK = 1 << 16
ROOT = b""
# Conversation ids joined in one piece when the list of a node's last turns is hashed.
ID_RUN = 1024


def _stored(rows: DataFrame, name: str) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_dir(spark, f"trie-{name}")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def n_words(text: Column) -> Column:
    """Words between ASCII white space."""
    plain = F.translate(text, "\t\n\x0b\f\r", "     ")
    return F.size(F.array_remove(F.split(plain, " "), "")).cast("long")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``prefixes``, the digests of its first 1, 2, ... turns, and each turn's ``words``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", role.alias("role"), content.alias("content"), n_words(text).alias("words"))
    listed = turns.select("conv_id", turn.alias("t")).where("conv_id is not null").unionByName(
        conversations.select("conv_id", F.lit(None).alias("t")).where("conv_id is not null")
    )
    grouped = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    grouped = grouped.select("conv_id", F.col("t.content").alias("prefixes"), F.col("t.words").alias("words"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["prefixes"] = [
                list(accumulate(own, lambda before, turn: hashlib.sha256(before + turn).digest()[:16], initial=ROOT))[1:]
                for own in batch["prefixes"]
            ]
            yield batch

    return grouped.mapInPandas(chain, "conv_id long, prefixes array<binary>, words array<long>")


def _counters(prefixes: list[bytes], size: int) -> np.ndarray:
    """Places of each prefix's counters, one row per prefix."""
    parts = np.frombuffer(b"".join(prefixes), "<u4").reshape(-1, ROWS).astype(np.int64)
    return parts % (size // ROWS) + np.arange(ROWS) * (size // ROWS)


def _seen_once(conversations: DataFrame, size: int) -> np.ndarray:
    """The sketch, reduced to one bit a counter: whether it counted exactly one prefix."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            prefixes = [p for own in batch["prefixes"] for p in own]
            if prefixes:
                places, n = np.unique(_counters(prefixes, size), return_counts=True)
                counts[places] = np.minimum(counts[places] + n, 2)
        for chunk, part in enumerate(np.split(counts, size // CHUNK)):
            if part.any():
                yield pd.DataFrame({"chunk": [chunk], "counts": [zlib.compress(part.tobytes(), 1)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"], batch["counts"]):
                part = np.frombuffer(zlib.decompress(packed), np.uint8)
                sums[chunk] = np.minimum(sums[chunk] + part, 2) if chunk in sums else part
        for chunk, part in sums.items():
            yield pd.DataFrame({"chunk": [chunk], "counts": [np.packbits(part == 1).tobytes()]})

    bits = np.zeros(size // 8, np.uint8)
    schema = "chunk int, counts binary"
    merged = conversations.select("prefixes").mapInPandas(count, schema).repartition("chunk").mapInPandas(add, schema)
    for chunk, part in merged.collect():  # at most one bit for each of MOST_COUNTERS
        bits[chunk * CHUNK // 8 : (chunk + 1) * CHUNK // 8] = np.frombuffer(part, np.uint8)
    return bits


def _screened(conversations: DataFrame) -> DataFrame:
    """Adds ``shared``: how many of a conversation's prefixes may occur elsewhere. All longer ones are its own."""
    spark = conversations.sparkSession
    total = conversations.agg(F.sum(F.size("prefixes"))).first()[0] or 0
    size = CHUNK
    while size < min(total * COUNTERS_PER_PREFIX, MOST_COUNTERS):
        size *= 2
    once = spark.sparkContext.broadcast(_seen_once(conversations, size))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = []
            for own in batch["prefixes"]:
                if len(own):
                    places = _counters(list(own), size)
                    single = ((once.value[places // 8] >> (7 - places % 8)) & 1).any(axis=1)
                    shared.append(int(single.argmax()) if single.any() else len(own))
                else:
                    shared.append(0)
            yield batch.assign(shared=shared)

    return conversations.mapInPandas(screen, "conv_id long, prefixes array<binary>, words array<long>, shared int")


def _digest_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids in ascending order, joined by commas.

    Runs of ids are joined before they meet, and the hash takes one run after the other, so no list is held whole.
    """
    runs = ends.groupBy("prefix", F.floor(F.col("conv_id") / ID_RUN).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for prefix, ids in zip(batch["prefix"], batch["ids"]):
                if state is not None and prefix == current:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = prefix, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["prefix", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame({"prefix": [current], "ends_sha256": [state.hexdigest()]})

    ordered = runs.repartition("prefix").sortWithinPartitions("prefix", "run").select("prefix", "ids")
    return ordered.mapInPandas(digest, "prefix binary, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, a missing one first, then by role and content. A missing role or text is
    empty. ``conversations`` (``conv_id``) may name conversations without turns as well; rows without ``conv_id`` belong to
    none. One conversation's digests, about 40 bytes a turn, are held together. Returns per node, the textless root included:

    - ``conv_id``, the smallest conversation that begins so, ``depth`` in turns, and ``parent_conv_id``, the parent's;
    - ``n_convs``, conversations that begin so; ``n_children``; ``n_leaves``, childless nodes at and below it;
    - ``saved_words``, the words at and below it that need no second reading if each node is read once;
    - ``ends_sha256``, of the ids of the conversations that end there.

    Without conversations there are no nodes.
    """
    named = turns if conversations is None else conversations
    convs = _stored(_screened(_stored(_prefixes(turns, named), "prefixes")), "conversations")
    length = F.size("prefixes")

    # Who owns which of the prefixes that may be shared, the root among them.
    prefix = F.when(F.col("depth") == 0, F.lit(ROOT)).otherwise(F.get("prefixes", F.col("depth") - 1))
    depths = F.explode(F.sequence(F.lit(0), "shared")).alias("depth")
    members = convs.select("*", depths).withColumn("prefix", prefix)
    owners = _stored(
        members.groupBy("prefix", "depth").agg(F.min("conv_id").alias("conv_id"), F.max(length > F.col("depth")).alias("inner")), "owners"
    )
    chains = owners.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max(~F.col("inner")).alias("leaf"))
    own_tail = length > F.col("shared")
    convs = convs.join(chains, "conv_id", "left").select(
        "conv_id",
        "prefixes",
        "words",
        "shared",
        # A conversation that owns no node starts beyond its end.
        F.coalesce("first", F.when(own_tail, F.col("shared") + 1), length + 1).alias("first"),
        (own_tail | F.coalesce("leaf", F.lit(False))).cast("long").alias("leaf"),
    )
    convs = _stored(convs, "chains")

    # Words from each depth on in nodes that another conversation owns.
    saved = F.expr("aggregate(slice(words, greatest(depth, 1), greatest(first - greatest(depth, 1), 0)), 0L, (n, w) -> n + w)")
    child = (F.col("depth") + 1 >= F.col("first")) & (F.col("depth") < length)
    shared = (
        convs.select("*", depths)
        .withColumn("prefix", prefix)
        .groupBy("prefix", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum(child.cast("long")).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            F.sum(saved).alias("saved_words"),
        )
    )
    ends = _digest_of_ids(convs.where(~own_tail).select(F.coalesce(F.get("prefixes", length - 1), F.lit(ROOT)).alias("prefix"), "conv_id"))
    none = F.sha2(F.lit(""), 256)
    shared = shared.join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("prefix")

    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    last = F.col("depth") == length
    tails = convs.where(own_tail).select("*", F.explode(F.sequence(F.col("shared") + 1, length)).alias("depth"))
    tails = tails.select(
        "depth",
        "conv_id",
        one.alias("n_convs"),
        F.when(last, zero).otherwise(one).alias("n_children"),
        one.alias("n_leaves"),
        zero.alias("saved_words"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"),
    )

    # Only the first node of a chain has a parent that another conversation owns.
    heads = convs.where((F.col("first") > 0) & (F.col("first") <= length)).withColumn("depth", F.col("first") - 1)
    heads = heads.select("conv_id", "first", prefix.alias("prefix")).join(
        owners.select("prefix", F.col("conv_id").alias("above")), "prefix"
    )
    heads = heads.select("conv_id", F.col("first").alias("depth"), "above")
    parent = F.when(F.col("depth") > 0, F.coalesce("above", "conv_id"))
    return (
        shared.unionByName(tails)
        .join(heads, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            parent.alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_words",
            "ends_sha256",
        )
    )
