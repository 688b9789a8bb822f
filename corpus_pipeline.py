"""Turns raw documents into packed training sequences.

Poor documents go, one document of each group of similar ones stays, passages that earlier documents hold
are cut, documents with benchmark text go, and the rest is packed. Every stage's result is written to the
session's shared folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import drop_benchmark_text
from tarmac.llm.packing import default_tokenizer, pack_documents
from tarmac.llm.passages import cut_repeated_passages
from tarmac.llm.quality import drop_poor_documents
from tarmac.llm.similarity_join import drop_similar_documents
from tarmac.sources.workspace import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_similar_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return cut_repeated_passages(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark text", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences' pieces, from the ``documents``, ``labels`` and ``benchmark`` tables in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
