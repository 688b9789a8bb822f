"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Parts in which the documents of one label are ranked first.
PARTS = 256


def remainder(n: int) -> Column:
    """CRC-32 of doc_id as text, modulo ``n``: deals documents into folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> pd.DataFrame:
    """Texts and labels of at most ``per_label`` documents for each label, dealt by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``label``. Texts longer than ``max_chars`` are left out whole, so
    the driver holds a bounded amount of text.
    """
    rank = [F.xxhash64("doc_id"), F.col("doc_id")]
    # Each part passes on its own first ones, so no task ranks all documents of a label.
    part = Window.partitionBy("label", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*rank)
    order = Window.partitionBy("label").orderBy(*rank)
    texts = docs.where(F.length("text") <= max_chars).select("doc_id", "text")
    chosen = (
        labels.where("label is not null")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .withColumn("n", F.row_number().over(part))
        .where(F.col("n") <= per_label)
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_label)
        .select("doc_id", "label")
        .dropDuplicates(["doc_id"])
    )
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    return rows.sort_values("doc_id", ignore_index=True)
