import os

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.plans import cleaning, city
from tarmac.plans.daily import Layout
from tarmac.sources import parts, raw_table
from tarmac.sources.workspace import path_exists
from tarmac.streaming import city as city_stream
from tarmac.streaming import flights as flight_stream
from tests.helpers import land, spark_rows


def test_ingest_resumes_without_loss_or_repeat(spark, sf0001, tmp_dir):
    layout = Layout(os.path.join(tmp_dir, "lake"))
    target = layout.bronze("flights")
    raw = raw_table(spark, sf0001, "flight_legs")
    days = [r[0] for r in raw.select("dw_load_date").distinct().orderBy("dw_load_date").collect()]
    cut = days[len(days) // 2]
    raw.where(F.col("dw_load_date") < cut).write.partitionBy("dw_load_date").option("header", "true").csv(target)
    sink, checkpoint = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "checkpoint")
    flight_stream.start_flight_ingest(spark, target, sink, checkpoint, max_files_per_trigger=20).awaitTermination()
    first = flight_stream.read_ingested(spark, sink).count()
    raw.where(F.col("dw_load_date") >= cut).write.mode("append").partitionBy("dw_load_date").option("header", "true").csv(target)
    flight_stream.start_flight_ingest(spark, target, sink, checkpoint, max_files_per_trigger=20).awaitTermination()
    flight_stream.start_flight_ingest(spark, target, sink, checkpoint).awaitTermination()
    got = flight_stream.read_ingested(spark, sink)
    want = cleaning.silver_flights(spark, sf0001)
    cols = [c for c in schemas.SILVER_FLIGHT_COLUMNS if c != "stg_id"]
    assert 0 < first < got.count()
    assert sorted(spark_rows(got, cols), key=repr) == sorted(spark_rows(want, cols), key=repr)
    assert got.select("stg_id").distinct().count() == got.count()


def test_city_stream_matches_batch_upsert(spark, sf0001, tmp_dir):
    layout = Layout(os.path.join(tmp_dir, "lake"))
    land(spark, sf0001, layout.root, ["cities"])
    sink, checkpoint = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "checkpoint")
    city_stream.start_city_upsert(spark, layout.bronze("cities"), sink, checkpoint).awaitTermination()
    got = city_stream.read_current(spark, sink)
    want = city.run_city_upsert(spark, sf0001)
    assert sorted(spark_rows(got, want.columns), key=repr) == sorted(spark_rows(want), key=repr)


def test_hourly_counts_survive_a_batch_written_twice(spark, sf0001, tmp_dir):
    sink = os.path.join(tmp_dir, "hourly")
    raw = raw_table(spark, sf0001, "flight_legs")
    halves = [raw.where(F.col("Origin") < "M"), raw.where(~(F.col("Origin") < "M") | F.col("Origin").isNull())]
    write = flight_stream._write_hourly_batch(sink)
    for batch_id in (0, 1, 1, 0):
        write(halves[batch_id], batch_id)
    got = flight_stream.read_hourly(spark, sink)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(flight_stream.hourly_departures(raw)), key=repr)


def test_city_load_in_two_files_must_agree(spark, tmp_dir):
    """Made-up cities: one load arrives in two batches, first in agreement, then in conflict."""
    sink = os.path.join(tmp_dir, "cities")
    upsert = city_stream._upsert_batch(sink)

    def part(*rows):
        return spark.createDataFrame(rows, schemas.CITY_BRONZE_DDL).withColumn("dw_load_date", F.lit("2024-03-01").cast("date"))

    upsert(part((1, "One", "AAA", "X", 5)), 0)
    upsert(part((1, "One", "AAA", "X", 5), (2, "Two", "AAA", None, 6)), 1)
    assert city_stream.read_current(spark, sink).count() == 2
    with pytest.raises(Exception, match="conflicting rows"):
        upsert(part((2, "Two", "AAA", "Y", 6)), 2)


def test_a_city_batch_rewrites_only_its_parts(spark, tmp_dir):
    """Made-up cities in many parts: a batch with one of them leaves the others' files alone, and a replay changes nothing."""
    sink = os.path.join(tmp_dir, "cities")
    upsert = city_stream._upsert_batch(sink, 16)

    def load(ids, name, day):
        rows = [(i, name, "AAA", "X", 5) for i in ids]
        return spark.createDataFrame(rows, schemas.CITY_BRONZE_DDL).withColumn("dw_load_date", F.lit(day).cast("date"))

    upsert(load(range(100), "old", "2024-03-01"), 0)
    first = parts.part_folders(spark, sink)
    upsert(load([7], "new", "2024-03-08"), 1)
    second = parts.part_folders(spark, sink)
    assert len(first) == 16 and sum(second[part] != first[part] for part in first) == 1
    city_stream._upsert_batch(sink, 16)(load([7], "new", "2024-03-08"), 1)  # as after a restart
    rows = {r["id"]: (r["name"], str(r["updated_on"])) for r in city_stream.read_current(spark, sink).collect()}
    assert rows == {i: ("new", "2024-03-08") if i == 7 else ("old", "2024-03-01") for i in range(100)}
    upsert(load([7], "newer", "2024-03-15"), 2)
    replaced = next(first[part] for part in first if second[part] != first[part])
    assert not path_exists(spark, replaced) and path_exists(spark, next(p for p in first.values() if p != replaced))
