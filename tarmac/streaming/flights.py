"""Structured Streaming over landed flight drops: continuous silver ingest and hourly departures.

Both queries read the bronze flights folder as a file stream under the fixed schema; the
load day comes from the ``dw_load_date=...`` folder of each file. Progress (which files each
micro-batch took) lives in the query's checkpoint, so a restart neither skips nor repeats a
file, and a file landing late in an earlier day's folder is still picked up.

Sinks are idempotent per micro-batch, which makes the end result exactly-once even when a
batch is replayed after a failure:

- the ingest writes each batch into partitions keyed by (load day, batch id) with dynamic
  partition overwrite, so a replayed batch rewrites exactly its own files;
- the hourly counts are written per batch in the same way and added up when they are read, so
  they need no state beyond the files, and late rows count whenever they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.functions import with_batch_row_id
from tarmac.plans import cleaning
from tarmac.plans.daily import CSV_NULL_MARKER

LOAD = schemas.LOAD_DATE
BATCH = "batch_id"
# Files a micro-batch takes at most, so that a first run over a long history is many batches of ordinary size.
MAX_FILES = 1000
STREAM_SCHEMA = T.StructType(schemas.FLIGHTS_BRONZE.fields + [T.StructField(LOAD, T.DateType(), True)])


def flight_drops(spark: SparkSession, bronze_flights: str, max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """The landed flight drops (header CSV in load-day folders) as a stream under the fixed schema."""
    reader = (
        spark.readStream.format("csv")
        .schema(STREAM_SCHEMA)
        .option("header", "true")
        .option("nullValue", CSV_NULL_MARKER)
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(bronze_flights)


def _write_silver_batch(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = with_batch_row_id(cleaning.clean_flights(batch, with_row_id=False), batch_id, "stg_id")
        rows = cleaned.select(*schemas.SILVER_FLIGHT_COLUMNS).withColumn(BATCH, F.lit(int(batch_id)))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD, BATCH)
            .parquet(sink)
        )

    return write_batch


def start_flight_ingest(
    spark: SparkSession,
    bronze_flights: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES,
) -> StreamingQuery:
    """Starts cleaning landed flight drops into silver flights at ``sink`` (partitioned by load day).

    With ``available_now`` the query processes every file present and stops; otherwise it keeps
    polling. Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    stream = flight_drops(spark, bronze_flights, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_write_silver_batch(sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """Silver flights written by the ingest stream, in the silver column layout."""
    return spark.read.parquet(sink).select(*schemas.SILVER_FLIGHT_COLUMNS)


HOURLY_COLUMNS = ["Origin", "window_start", "window_end", "departures", "cancelled"]


def hourly_departures(drops: DataFrame) -> DataFrame:
    """Departures and cancellations per origin airport and clock hour of the actual departure."""
    flights = cleaning.clean_flights(drops, with_row_id=False).where(F.col("DepTime").isNotNull())
    return (
        flights.groupBy("Origin", F.window("DepTime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("departures"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"))
        .select("Origin", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "departures", "cancelled")
    )


def _write_hourly_batch(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            hourly_departures(batch)
            .withColumn(BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(sink)
        )

    return write_batch


def start_hourly_departures(
    spark: SparkSession,
    bronze_flights: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = MAX_FILES,
) -> StreamingQuery:
    """Starts counting hourly departures; each batch's counts are added to the table at ``sink``."""
    stream = flight_drops(spark, bronze_flights, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_write_hourly_batch(sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly(spark: SparkSession, sink: str) -> DataFrame:
    """The hourly departure table: the counts of all batches added up."""
    return (
        spark.read.parquet(sink)
        .groupBy("Origin", "window_start", "window_end")
        .agg(F.sum("departures").alias("departures"), F.sum("cancelled").alias("cancelled"))
        .select(*HOURLY_COLUMNS)
    )
