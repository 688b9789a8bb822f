import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.plans import network, reporting
from tarmac.sources import catalog, readers, writers
from tarmac.sources.workspace import path_exists
from tests.helpers import plan_text


def _files(root):
    return sorted(os.path.join(d, n) for d, _, names in os.walk(root) for n in names)


def test_read_validates_format_in_any_case(spark, tmp_dir):
    path = os.path.join(tmp_dir, "codes")
    spark.createDataFrame([("A", "x")], schemas.CODES_BRONZE_DDL).write.parquet(path)
    assert readers.read(spark, path, "PARQUET", schemas.CODES_BRONZE_DDL).count() == 1
    with pytest.raises(ValueError, match="unsupported format"):
        readers.read(spark, path, "xml")


def test_csv_reads_bad_numbers_as_null(spark, tmp_dir):
    path = os.path.join(tmp_dir, "bad.csv")
    with open(path, "w") as out:
        out.write("a,b\n1,x\n2,3\n")
    got = [tuple(r) for r in readers.read_csv(spark, path, "a int, b int", header=True).orderBy("a").collect()]
    assert got == [(1, None), (2, 3)]


def test_merge_schema_append_and_type_conflict(spark, tmp_dir):
    path = os.path.join(tmp_dir, "carriers")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 8)
    first = spark.createDataFrame([("AA", "Alpha", d1)], schemas.CODES_RAW_DDL)
    writers.write(first, path, mode="append", schema_mode="merge")
    second = spark.createDataFrame([("BB", "Beta", d2)], schemas.CODES_RAW_DDL).withColumn("code_length", F.lit(2))
    writers.write(second, path, mode="append", schema_mode="merge")
    before = _files(path)
    # a batch whose Code arrives as an int, made up to trigger the type check
    bad = spark.createDataFrame([(7, "Gamma", d2)], "Code int, Description string, dw_load_date date")
    with pytest.raises(writers.SchemaConflictError, match="Code"):
        writers.write(bad, path, mode="append", schema_mode="merge")
    assert _files(path) == before
    back = {r["Code"]: r["code_length"] for r in writers.read_table_files(spark, path).collect()}
    assert back == {"AA": None, "BB": 2}


def test_observed_write_counts_during_the_write(spark, tmp_dir):
    df = spark.range(1234).withColumn("dw_load_date", F.lit(dt.date(2024, 3, 1)))
    audit = os.path.join(tmp_dir, "audit")
    version, rows = writers.audited_write(df, os.path.join(tmp_dir, "t"), audit, "t", dt.date(2024, 3, 1))
    assert (version, rows) == (1, 1234)
    version, rows = writers.audited_write(df.limit(10), os.path.join(tmp_dir, "t2"), audit, "t", dt.date(2024, 3, 2))
    assert (version, rows) == (2, 10)
    got = sorted((r["version"], r["row_count"]) for r in writers.read_audit(spark, audit).collect())
    assert got == [(1, 1234), (2, 10)]


def test_register_recovers_partitions_and_drop_keeps_files(spark, tmp_dir):
    path = os.path.join(tmp_dir, "planes")
    df = spark.createDataFrame(
        [("N1", dt.date(2024, 3, 1)), ("N2", dt.date(2024, 3, 8))], "tailnum string, dw_load_date date"
    )
    df.write.partitionBy("dw_load_date").parquet(path)
    catalog.create_layers(spark)
    catalog.register(spark, "silver.test_planes", path)
    assert spark.table("silver.test_planes").count() == 2
    catalog.drop_tables(spark, ["silver.test_planes"])
    assert not spark.catalog.tableExists("silver.test_planes")
    assert path_exists(spark, path)


def test_declared_gold_table_has_partition_columns_last(spark, tmp_dir):
    path = os.path.join(tmp_dir, "gold")
    catalog.create_layers(spark)
    table = catalog.declare_partitioned_table(spark, "gold.test_reporting", path, schemas.GOLD_DDL, schemas.GOLD_PARTITIONS)
    assert table.columns[-2:] == schemas.GOLD_PARTITIONS
    assert len(table.columns) == 29
    partitions = [c.name for c in spark.catalog.listColumns("gold.test_reporting") if c.isPartition]
    assert partitions == schemas.GOLD_PARTITIONS


def test_load_date_filter_prunes_folders(spark, tmp_dir):
    path = os.path.join(tmp_dir, "days")
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    spark.createDataFrame([(1, days[0]), (2, days[1])], "x int, dw_load_date date").write.partitionBy("dw_load_date").parquet(path)
    df = readers.for_load_date(spark.read.parquet(path), "2024-03-02")
    assert [r["x"] for r in df.collect()] == [2]
    assert "PartitionFilters: [isnotnull(dw_load_date" in plan_text(df)


def test_report_runs_without_python_evaluation(spark, sf0001):
    plan = plan_text(reporting.run_flight_report(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_whole_table_overwrite_ignores_a_dynamic_session_default(spark, tmp_dir):
    path = os.path.join(tmp_dir, "snap")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 8)
    writers.write(spark.createDataFrame([(1, d1)], "x int, dw_load_date date"), path, partition_by=["dw_load_date"])
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writers.write(spark.createDataFrame([(2, d2)], "x int, dw_load_date date"), path, partition_by=["dw_load_date"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [2]


def test_route_scan_reads_three_columns_and_pushes_the_filter(spark, sf0001):
    plan = plan_text(network.flown_routes(readers.raw_table(spark, sf0001, "flight_legs")))
    assert "PushedFilters: [IsNotNull(Cancelled), EqualTo(Cancelled,0)]" in plan
    assert "ReadSchema: struct<Origin:string,Dest:string,Cancelled:int>" in plan
