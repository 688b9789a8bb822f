"""Finds benchmark passages in training documents by winnowing.

A text's fingerprints are the smallest hash of ``GRAM`` consecutive words in every run of
``WINDOW - GRAM + 1`` such hashes. Two texts that share ``WINDOW`` words in a row share a whole run
and so at least one fingerprint. Joining the fingerprints therefore finds every document that
can hold a window of an item; these documents are then compared window by window.

Only built-in Spark functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.lookup import broadcast_if_small
from tarmac.sources.workspace import scratch_dir, shared_dir

WINDOW = 10
GRAM = 4

_UPPER = "".join(map(chr, range(65, 91)))
_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    plain = F.translate(text, _UPPER + _BETWEEN, _UPPER.lower() + " " * len(_BETWEEN))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def _grams(words: str, k: int) -> Column:
    """Hash of every ``k`` consecutive words of the array column ``words`` (empty if there are fewer)."""
    parts = ", ".join(f"get({words}, i + {j})" for j in range(k))
    return F.expr(
        f"if(size({words}) < {k}, array(), transform(sequence(0, greatest(size({words}) - {k}, 0)), i -> xxhash64({parts})))"
    )


def _with_fingerprints(df: DataFrame) -> DataFrame:
    """Adds ``marks``, the winnowed fingerprints of the array column ``words``."""
    run = WINDOW - GRAM + 1
    return (
        df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("grams", _grams("hashes", GRAM))
        .withColumn(
            "marks",
            F.expr(
                f"if(size(grams) < {run}, array(), array_distinct("
                f"transform(sequence(1, greatest(size(grams) - {run - 1}, 1)), i -> array_min(slice(grams, i, {run})))))"
            ),
        )
        .drop("hashes", "grams")
    )


def _windows(df: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """Every window of the given lengths: ``key``, its first word's position, length and hash."""
    parts = [
        df.select(key, F.posexplode(_grams("words", k)).alias("start", "window")).withColumn("length", F.lit(k)) for k in lengths
    ]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where each document repeats which benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. An item's windows are its runs of ten words, or all its words if it has fewer.
    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (stretches of words inside occurrences
    of windows, as ``first_word`` and ``end_word``, counted from 0, end excluded), ``items`` (ids of the items
    with such windows, sorted as strings) and ``contaminated``. A missing text has no words, and an
    item without words has no windows. Text of an item without an id counts, but the item isn't listed.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(
        "size(words) > 0"
    ).checkpoint()
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    lengths = [*short, WINDOW]

    path = scratch_dir(spark, "fingerprints")
    (
        _with_fingerprints(docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_id"), words_of(F.col("text")).alias("words")))
        # An item of fewer words than a window is looked for among all runs of its length.
        .withColumn("marks", F.concat("marks", *[_grams("words", k) for k in short]))
        .select("doc_id", "text_id", F.size("words").cast("long").alias("n_words"), "marks")
        .write.parquet(path)
    )
    documents = spark.read.parquet(path)

    item_marks = _with_fingerprints(items.where(F.size("words") >= WINDOW)).select(F.explode("marks").alias("mark"))
    for k in short:
        item_marks = item_marks.unionByName(items.where(F.size("words") == k).select(F.explode(_grams("words", k)).alias("mark")))
    item_marks, _ = broadcast_if_small(item_marks.distinct().checkpoint())
    met = documents.select("text_id", F.explode("marks").alias("mark")).join(item_marks, "mark", "left_semi")
    met, _ = broadcast_if_small(met.select("text_id").distinct().checkpoint())

    texts = docs.select(F.md5(F.coalesce("text", F.lit(""))).alias("text_id"), "text").join(met, "text_id", "left_semi")
    texts = texts.dropDuplicates(["text_id"]).select("text_id", words_of(F.col("text")).alias("words")).checkpoint()
    whole = items.where(F.size("words") >= WINDOW)
    item_windows = _windows(whole, "item_id", [WINDOW])
    for k in short:
        item_windows = item_windows.unionByName(_windows(items.where(F.size("words") == k), "item_id", [k]))
    # Items that share a window are listed with it, so that a hit stays one row.
    item_windows = item_windows.groupBy("window", "length").agg(F.collect_set("item_id").alias("items")).checkpoint()
    item_windows, _ = broadcast_if_small(item_windows)
    hits = _windows(texts, "text_id", lengths).join(item_windows, ["window", "length"]).checkpoint()

    # Words in a row are as far from their rank as each other.
    rank = F.row_number().over(Window.partitionBy("text_id").orderBy("word"))
    spans = (
        hits.select("text_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"))
        .distinct()
        .withColumn("stretch", F.col("word") - rank)
        .groupBy("text_id", "stretch")
        .agg(F.min("word").alias("first_word"), (F.max("word") + 1).alias("end_word"))
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias("spans"))
    )
    found = (
        hits.select("text_id", F.explode("items").alias("item_id"))
        .distinct()
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    )
    return (
        documents.drop("marks")
        .join(spans.join(found, "text_id", "left"), "text_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.expr("coalesce(spans, cast(array() as array<struct<first_word: int, end_word: int>>))").alias("spans"),
            F.expr("coalesce(items, cast(array() as array<string>))").alias("items"),
            F.col("spans").isNotNull().alias("contaminated"),
        )
    )


def drop_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat a window of a benchmark item.

    Rows are told apart by their text, so those without ``doc_id`` or with one in common are judged by their own.
    """
    text_id = F.md5(F.coalesce(F.col("text"), F.lit("")))
    found = find_benchmark_text(docs.select(text_id.alias("doc_id"), "text"), benchmark)
    repeated = found.where("contaminated").select(F.col("doc_id").alias("__text_id")).distinct().checkpoint()
    return docs.join(repeated, text_id == F.col("__text_id"), "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark text in the whole ``documents`` table.

    Counts the words in spans, ``n_hit``, and the items, whose ids joined by commas ``items_sha256`` tells.
    """
    found = find_benchmark_text(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
