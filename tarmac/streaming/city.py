"""City loads as a change stream, each arriving load upserted into the current city table.

The table is split by a hash of the city id. Each micro-batch is validated (no NULL ids, no conflicting rows
within a load), reduced to its latest row per city, and merged into the parts that hold these cities, the later
load day winning. Only those parts are written again, each to a new folder (``tarmac.sources.parts``). A batch
replayed after a restart reads the parts as they were before it and writes the same rows, and a load applied twice
changes nothing, so the result does not depend on where the job stopped. A load may come in several files, in one
batch or in several.

Copies of parts that a run replaced are removed by the same run; the last ones before a restart stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.operators import changes
from tarmac.sources import parts

STATE_DDL = schemas.CITY_BRONZE_DDL + ", created_on date, updated_on date"
KEYS = [schemas.CITY_KEY]
TRACKED = schemas.CITY_TRACKED
BUCKET = "bucket"
BUCKETS = 64  # parts of a new table; a table keeps its number for good


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int")


def city_drops(spark: SparkSession, bronze_cities: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed city loads (Parquet in load-day folders) as a stream, oldest files first."""
    reader = spark.readStream.format("parquet").schema(schemas.CITY_RAW_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(bronze_cities)


def _upsert_batch(sink: str, buckets: int = BUCKETS):
    made: set[int] = set()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch before this one is final now, so copies that it replaced are no longer needed.
        parts.drop_replaced(spark, sink, made, before=batch_id)
        incoming = changes.latest_state(batch, KEYS, TRACKED).withColumn(BUCKET, _bucket(buckets)).persist()
        try:
            touched = {f"{BUCKET}={r[0]}" for r in incoming.select(BUCKET).distinct().collect()}
            if touched:
                stored = parts.read_parts(spark, sink, STATE_DDL, only=touched, before=batch_id)
                merged = changes.merge_state(stored, incoming, KEYS, TRACKED).withColumn(BUCKET, _bucket(buckets))
                parts.write_parts(merged, sink, [BUCKET], number=batch_id)
                made.add(batch_id)
        finally:
            incoming.unpersist()

    return upsert


def start_city_upsert(
    spark: SparkSession,
    bronze_cities: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Starts upserting arriving city loads into the current city table kept under ``sink`` in ``buckets`` parts."""
    writer = (
        city_drops(spark, bronze_cities, max_files_per_trigger)
        .writeStream.foreachBatch(_upsert_batch(sink, buckets))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, sink: str) -> DataFrame:
    """The current city table as the stream left it."""
    return parts.read_parts(spark, sink, STATE_DDL)
