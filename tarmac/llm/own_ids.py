"""Gives every row of a document table an id of its own, so that each is judged by its own text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import broadcast_if_small
from tarmac.sources.workspace import scratch_dir, shared_dir

OWN_ID = "__own_id"


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``OWN_ID``: ``doc_id``, or a new number greater than every doc_id.

    Rows without doc_id get a new number, and so do all but one of the rows that share a doc_id. These rows are
    written once, so that their numbers stay the same. Tables without such rows are returned as they are.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ids = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select(F.col("doc_id").alias("__shared")).checkpoint()
    if ids.isEmpty():
        return docs.withColumn(OWN_ID, F.col("doc_id"))
    shared, _ = broadcast_if_small(ids)
    same, path = F.col("doc_id").eqNullSafe(F.col("__shared")), scratch_dir(spark, "own-ids")
    top = docs.agg(F.max("doc_id")).first()[0] or 0
    docs.join(shared, same, "left_semi").withColumn("__new", F.monotonically_increasing_id() + (top + 1)).write.parquet(path)
    rows = spark.read.parquet(path)
    first = rows.where("doc_id is not null").groupBy(F.col("doc_id").alias("__old")).agg(F.min("__new").alias("__new"))
    named = rows.join(first, "__new", "left").withColumn(OWN_ID, F.coalesce("__old", "__new")).drop("__old", "__new")
    return docs.join(shared, same, "left_anti").withColumn(OWN_ID, F.col("doc_id")).unionByName(named)
