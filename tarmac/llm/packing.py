"""Packs tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut into whole sequences and one rest. How to combine the rests is
a cutting-stock problem, solved on the histogram of their lengths alone: a linear program chooses how
often to use each pattern of lengths, and a knapsack over its prices finds the next pattern worth
adding, until none is. Patterns are used as often as the rounded-down solution says; the few rests
left over go first-fit, longest first. The documents of each length, in ranked order, then take the
patterns' places.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.workspace import scratch_dir, shared_dir

SEQUENCE = 4096
END_OF_TEXT = 2
# Lengths are told apart in steps of this many tokens, which bounds the linear program.
STEP = 16
CAPACITY = SEQUENCE // STEP
# Distinct words whose ids a Python worker remembers.
REMEMBERED = 1 << 20
# Characters of text that are looked up together.
TOGETHER = 1 << 22
# Pieces that one task ranks.
RANKED = 100_000

# Letters and then ASCII marks, which tokenizers split between the two. An apostrophe can belong to letters.
_MARKED = re.compile(rb"([a-z\x80-\xFF]+)([!-&(-/:-@\[-`{-~]+)")


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and so treat words independently.

    Ids are remembered by word. New words are tokenized together, and cut apart again after the tokens
    that end a word.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: set[bytes]) -> None:
        plain, marked = set(), []
        for word in new:
            parts = _MARKED.fullmatch(word)
            letters = parts[1] if parts else word
            if not letters.decode().lower().isalpha():  # lower-casing can add a mark to a letter
                self.known[word] = self._alone(word.decode())
                continue
            if parts:
                marked.append((word, letters, parts[2]))
            if letters not in self.known:
                plain.add(letters)
        if plain:
            words = list(plain)
            ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(words):
                data, start = ids.tobytes(), 0
                for word, end in zip(words, (ends * 4).tolist()):
                    self.known[word] = data[start:end]
                    start = end
            else:  # a letter whose normal form is not a letter splits its word
                for word in words:
                    self.known[word] = self._alone(word.decode())
        for word, letters, marks in marked:
            if marks not in self.known:
                self.known[marks] = self._alone(marks.decode())
            self.known[word] = self.known[letters] + self.known[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # Each distinct word of these texts is looked up once, however often it occurs.
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([t or "" for t in texts], pa.string())))
        coded = split.values.dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_pylist()
        self.known[b""] = b""  # stands before leading and after trailing white space
        ids = list(map(self.known.get, words))
        if None in ids:
            self._learn({w for w, known in zip(words, ids) if known is None})
            ids = list(map(self.known.get, words))
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, ends, data = joined.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, which a Python worker keeps for its next tasks with the words it knows."""
    return WordTokenizer(definition)


def _together(texts: pd.Series) -> Iterator[slice]:
    """Slices of ``texts`` of about ``TOGETHER`` characters, or one longer text."""
    part = np.cumsum([len(t or "") for t in texts]) // TOGETHER
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(starts, starts[1:]))


def _pieces(definition):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = word_tokenizer(definition.value), np.array([END_OF_TEXT], "<u4").tobytes()
        piece = TaskContext.get().partitionId() << 40
        for batch in batches:
            for near in _together(batch["text"]):
                part, rows = batch.iloc[near], []
                for doc, ids in zip(part["doc_id"].tolist(), tokenizer.encode(part["text"].tolist())):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, SEQUENCE):
                        own = ids[4 * start : 4 * (start + SEQUENCE)]
                        rows.append((piece, doc, start, len(own) // 4, zlib.crc32(own), n, own))
                        piece += 1
                yield pd.DataFrame(rows, columns=["piece", "doc_id", "start", "length", "sum", "doc_tokens", "ids"])

    return cut


def best_pattern(sizes: np.ndarray, prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` within ``CAPACITY`` (unbounded knapsack)."""
    value, taken = np.zeros(CAPACITY + 1), np.full(CAPACITY + 1, -1)
    for room in range(1, CAPACITY + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            worth = value[room - sizes[:fits]] + prices[:fits]
            j = int(worth.argmax())
            if worth[j] > value[room]:
                value[room], taken[room] = worth[j], j
    pattern, room = np.zeros(len(sizes)), CAPACITY
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return value[CAPACITY], pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, so that every piece has exactly one place.

    ``sizes`` are distinct and ascending, ``demand`` says how many pieces have each. The basis starts with
    patterns of one size each and takes in the best-priced pattern until none improves it.
    """
    n = len(sizes)
    if not n:
        return []
    basis = np.diag(CAPACITY // sizes).astype(float)
    inverse = np.diag(1 / (CAPACITY // sizes))
    used = inverse @ demand
    for _ in range(20 * n + 100):
        value, pattern = best_pattern(sizes, inverse.sum(0))
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        basis[:, out] = pattern
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    rest, result = demand.astype(np.int64), []
    for times, pattern in zip(np.floor(used + 1e-6).astype(np.int64).tolist(), basis.T.astype(np.int64)):
        held = pattern > 0
        times = min(times, int((rest[held] // pattern[held]).min()))
        if times:
            result.append((times, pattern))
            rest = rest - times * pattern
    while rest.any():
        room, pattern = CAPACITY, np.zeros(n, np.int64)
        for j in range(n - 1, -1, -1):
            pattern[j] = min(rest[j], room // sizes[j])
            room -= pattern[j] * sizes[j]
        times = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        result.append((times, pattern))
        rest = rest - times * pattern
    return result


def _places(patterns: list[tuple[int, np.ndarray]], sizes: np.ndarray) -> dict[int, np.ndarray]:
    """For each size, which ranks go to which sequences: rows of (first rank, first sequence, pieces in each)."""
    places, filled, sequence = {int(s): [] for s in sizes}, np.zeros(len(sizes), np.int64), 0
    for times, pattern in patterns:
        for j in np.flatnonzero(pattern):
            places[int(sizes[j])].append((filled[j], sequence, pattern[j]))
        filled += times * pattern
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Places all tokens of ``docs`` (``doc_id``, ``text``; other columns are ignored) in sequences.

    ``tokenizer_path`` names a tokenizer definition of the ``tokenizers`` library that drops white space. A
    document is its text's ids and one end token; a missing text has the end token only. Returns a row
    per piece: ``doc_id``, ``start`` (its document's tokens before it), ``length``, ``doc_tokens``, ``ids`` (its
    tokens' ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in that sequence. The ids of a
    sequence's pieces, ordered by ``offset``, are the sequence.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text())
    path = scratch_dir(spark, "pieces")
    docs.select("doc_id", "text").mapInPandas(
        _pieces(definition), "piece long, doc_id long, start long, length long, sum long, doc_tokens long, ids binary"
    ).write.parquet(path)
    written = spark.read.parquet(path)
    # Places are found without the ids, which are large.
    columns = ["piece", "doc_id", "start", "length", "sum"]
    pieces = written.select(*columns, F.expr(f"cast(ceil(length / {STEP}) as int)").alias("size"))

    histogram = np.array([tuple(r) for r in pieces.groupBy("size").count().orderBy("size").collect()], np.int64).reshape(-1, 2)
    sizes, demand = histogram[:, 0], histogram[:, 1]
    places = spark.sparkContext.broadcast(_places(cutting_patterns(sizes, demand), sizes))

    # A size's pieces are ranked in parts, however many of them there are.
    parts = int(demand.sum() // RANKED) + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "sum"), F.lit(parts)))
    counts = dealt.groupBy("size", "part").count()
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("size", "part").orderBy("doc_id", "start", "sum", "length")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(offsets, ["size", "part"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.zeros(len(batch), np.int64)
            size, rank = batch["size"].to_numpy(), batch["rank"].to_numpy()
            for s in np.unique(size):
                mine, table = size == s, places.value[int(s)]
                row = table[np.searchsorted(table[:, 0], rank[mine], side="right") - 1]
                sequence[mine] = row[:, 1] + (rank[mine] - row[:, 0]) // row[:, 2]
            yield batch.drop(columns=["size", "rank"]).assign(sequence_id=sequence)

    placed = ranked.select(*columns, "size", (F.col("rank") + F.col("before")).alias("rank")).mapInPandas(
        place, "piece long, doc_id long, start long, length long, sum long, sequence_id long"
    )
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "sum")
    earlier = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    found = placed.select("piece", "sequence_id", F.coalesce(earlier, F.lit(0)).alias("offset"))
    # Hashing the places spares sorting the ids.
    return written.drop("sum").join(found.hint("shuffle_hash"), "piece").drop("piece")


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table with the word tokenizer in the folder TOKENIZER_DIR names.

    Each piece's ids are told by their CRC-32, ``ids_crc32``.
    """
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word tokenizer's path in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
