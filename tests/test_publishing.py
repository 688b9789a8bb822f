import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.plans import cleaning, daily, publishing, reporting
from tarmac.sources import parts, raw_table
from tests.helpers import assert_same_rows, duck_connection, spark_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_orc_and_avro_round_trips_are_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    orc = publishing.orc_round_trip(spark, path)
    assert orc.columns == ["id", "name", "countrycode", "district", "population", "dw_load_date"]
    assert sorted(spark_rows(orc), key=repr) == sorted(spark_rows(raw_table(spark, path, "city_loads")), key=repr)
    avro = publishing.avro_round_trip(spark, path)
    assert sorted(spark_rows(avro), key=repr) == sorted(spark_rows(raw_table(spark, path, "plane_registry")), key=repr)


def test_register_silver_tables_counts_match_jobs(spark, sf0001):
    got = {r["table_name"]: r["row_count"] for r in publishing.register_silver_tables(spark, sf0001).collect()}
    for table, (job, _) in publishing.SILVER_OUTPUTS.items():
        assert got[f"silver.{table}"] == job(spark, sf0001).count()
    partitions = spark.sql("SHOW PARTITIONS silver.flights").count()
    assert partitions == raw_table(spark, sf0001, "flight_legs").select("dw_load_date").distinct().count()


def test_load_history_counts_each_day(spark, odd, tmp_dir):
    raw = raw_table(spark, odd, "flight_legs")
    days = [r[0] for r in raw.select("dw_load_date").distinct().orderBy("dw_load_date").limit(12).collect()]
    folder = os.path.join(tmp_dir, "raw")
    raw.where(F.col("dw_load_date").isin(days)).write.parquet(os.path.join(folder, "flight_legs.parquet"))
    got = publishing.load_history(spark, folder).orderBy("version").collect()
    want = (
        raw.where(F.col("dw_load_date").isin(days)).groupBy("dw_load_date").count().orderBy("dw_load_date").collect()
    )
    assert [(r["version"], r["dw_load_date"], r["row_count"]) for r in got] == [
        (i + 1, w["dw_load_date"], w["count"]) for i, w in enumerate(want)
    ]
    assert {r["operation"] for r in got} == {"WRITE"} and {r["table_name"] for r in got} == {"flights"}


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            full = os.path.join(folder, name)
            found[full] = os.stat(full).st_mtime_ns
    return found


def test_gold_refresh_rewrites_only_that_day(spark, sf0001, tmp_dir):
    day = dt.date(2024, 3, 20)
    gold = os.path.join(tmp_dir, "gold")
    full = reporting.run_flight_report(spark, sf0001)
    full.write.partitionBy(*schemas.GOLD_PARTITIONS).parquet(gold)
    before = _files(gold)
    publishing.refresh_gold_day(spark, sf0001, gold, day)
    after = _files(gold)
    marker = f"dw_load_date={day.isoformat()}"
    untouched = {k: v for k, v in before.items() if marker not in k}
    assert all(after.get(k) == v for k, v in untouched.items())
    assert any(marker in k for k in after if k not in before)
    refreshed = spark.read.parquet(gold).where(F.col("dw_load_date") == F.lit(day))
    expected = full.where(F.col("dw_load_date") == F.lit(day))
    cols = [c for c in schemas.GOLD_COLUMNS if c != "stg_id"]
    assert sorted(spark_rows(refreshed, cols), key=repr) == sorted(spark_rows(expected, cols), key=repr)


def test_gold_incremental_refresh_query(spark, sf0001):
    got = publishing.gold_incremental_refresh(spark, sf0001, dt.date(2024, 3, 20))
    assert got.columns == schemas.GOLD_COLUMNS
    flights = cleaning.silver_flights(spark, sf0001).where(F.col("dw_load_date") == F.lit(dt.date(2024, 3, 20)))
    assert got.count() == flights.count()
    assert got.select("stg_id").distinct().count() == got.count()


def test_a_new_planes_column_shows_under_the_old_name(spark, odd, duck_odd):
    table = publishing.planes_table_new_column(spark, odd)
    assert_same_rows(table, duck_odd, publishing.PLANES_TABLE_NEW_COLUMN_SQL)
    assert table.columns[-2:] == ["year", "dw_load_date"]


def test_gold_history_adds_days_and_keeps_stored_ones(spark, odd, tmp_dir):
    """A few days around two lookup drops: all as the SQL says, then one day comes again with fewer flights."""
    days = [dt.date(2024, 3, d) for d in (1, 7, 8, 14, 15, 16)]
    for table in ("flight_legs", "carrier_codes", "plane_registry"):
        raw = raw_table(spark, odd, table)
        (raw.where(F.col("dw_load_date").isin(days)) if table == "flight_legs" else raw).coalesce(1).write.parquet(f"{tmp_dir}/{table}")
        os.rename(next(f"{tmp_dir}/{table}/{n}" for n in os.listdir(f"{tmp_dir}/{table}") if n.endswith(".parquet")), f"{tmp_dir}/{table}.parquet")
    columns = [c for c in schemas.GOLD_COLUMNS if c != "stg_id"]
    got = publishing.gold_history_table(spark, tmp_dir)
    assert_same_rows(got, duck_connection(tmp_dir), publishing.GOLD_HISTORY_TABLE_WITHOUT_ROW_ID_SQL, columns)
    named = spark.table("gold.reporting")
    assert sorted(spark_rows(named, columns), key=repr) == sorted(spark_rows(got, columns), key=repr)

    root = spark.sql("DESCRIBE TABLE EXTENDED gold.reporting").where("col_name = 'Location'").first()["data_type"]
    flights = cleaning.silver_flights(spark, tmp_dir).where("dw_load_date = '2024-03-08'").limit(3)
    before = parts.part_folders(spark, root)
    carriers = reporting.carrier_versions(cleaning.silver_carriers(spark, tmp_dir))
    daily.add_gold_days(flights, carriers, reporting.plane_versions(cleaning.silver_planes(spark, tmp_dir)), root)
    after = parts.part_folders(spark, root)
    assert {day for day in after if after[day] != before[day]} == {"dw_load_date=2024-03-08"}
    assert spark.table("gold.reporting").where("dw_load_date = '2024-03-08'").count() == 3
    assert spark.table("gold.reporting").where("dw_load_date <> '2024-03-08'").count() == got.where("dw_load_date <> '2024-03-08'").count()
