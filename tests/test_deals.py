"""How load days are dealt over tasks and writes."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import dedupe
from tarmac.plans import cleaning, daily, reporting
from tarmac.sources import parts
from tarmac.sources.writers import deal_days
from tests.helpers import plan_text, spark_rows

DAYS = [dt.date(2024, 4, day) for day in (1, 2, 3)]


def test_gold_days_added_in_turn_are_looked_up_together(spark, tmp_dir, monkeypatch):
    fields = schemas.FLIGHTS_RAW.fieldNames()
    common = {"Year": 2024, "Month": 4, "DayofMonth": 1, "UniqueCarrier": "XX", "Origin": "AAA", "Dest": "BBB", "Cancelled": 0}
    made_up = [common | {"FlightNum": n, "Diverted": 0, "dw_load_date": day} for n, day in enumerate(DAYS)]
    raw = spark.createDataFrame([tuple(row.get(c) for c in fields) for row in made_up], schemas.FLIGHTS_RAW)
    names = spark.createDataFrame([("XX", "Old", DAYS[0]), ("XX", "New", DAYS[2])], "Code string, Description string, dw_load_date date")
    registry = spark.createDataFrame([], schemas.PLANES_RAW_DDL)
    versions = reporting.carrier_versions(names), reporting.plane_versions(cleaning.clean_planes(registry))
    looked_up = []
    report = reporting.flight_report_as_of
    monkeypatch.setattr(reporting, "flight_report_as_of", lambda *args: looked_up.append(args) or report(*args))
    gold = f"{tmp_dir}/gold"
    daily.add_gold_days(cleaning.clean_flights(raw), *versions, gold, name="gold.in_turn", in_turn=True)
    stored = parts.read_parts(spark, gold, schemas.GOLD_DDL)
    assert sorted(spark_rows(stored, ["FlightNum", "Airline_Name"])) == [(0, "Old"), (1, "Old"), (2, "New")]
    assert len(looked_up) == 1
    assert parts.next_write(spark, gold) == len(DAYS)


def test_gold_days_added_in_turn_are_shuffled_once_for_all_days(spark, tmp_dir, monkeypatch):
    fields = schemas.FLIGHTS_RAW.fieldNames()
    common = {"Year": 2024, "Month": 4, "UniqueCarrier": "XX", "Origin": "AAA", "Dest": "BBB", "Cancelled": 0, "Diverted": 0}
    # Made up: on each load day two equal rows, a flight of an earlier day and one without a flying day.
    made_up = [common | {"FlightNum": n, "DayofMonth": d, "dw_load_date": day} for day in DAYS for n, d in ((1, 1), (1, 1), (2, 3), (3, None))]
    raw = spark.createDataFrame([tuple(row.get(c) for c in fields) for row in made_up], schemas.FLIGHTS_RAW)
    names = spark.createDataFrame([], "Code string, Description string, dw_load_date date")
    registry = spark.createDataFrame([], schemas.PLANES_RAW_DDL)
    versions = reporting.carrier_versions(names), reporting.plane_versions(cleaning.clean_planes(registry))
    dealt, hint = [], type(raw).hint

    def noted(df, name, *columns):
        dealt.extend([columns] if name == "rebalance" else [])
        return hint(df, name, *columns)

    monkeypatch.setattr(type(raw), "hint", noted)
    gold = f"{tmp_dir}/gold"
    daily.add_gold_days(cleaning.clean_flights(raw), *versions, gold, name="gold.dealt_once", in_turn=True)
    assert dealt == [("dw_load_date", "fly_date")]
    stored = parts.read_parts(spark, gold, schemas.GOLD_DDL)
    first, third = dt.date(2024, 4, 1), dt.date(2024, 4, 3)
    want = [(day, n, date) for day in DAYS for n, date in ((1, first), (1, first), (2, third), (3, None))]
    assert sorted(spark_rows(stored, ["dw_load_date", "FlightNum", "fly_date"]), key=str) == sorted(want, key=str)
    assert stored.select("stg_id").distinct().count() == len(made_up)


def test_a_load_day_is_dealt_over_several_tasks(spark):
    rows = spark.range(100).withColumn("dw_load_date", F.date_add(F.lit(DAYS[0]), (F.col("id") % 2).cast("int")))
    dealt = deal_days(rows)
    assert dealt.count() == 100
    assert "hashpartitioning(dw_load_date" in plan_text(dealt) and "pmod(xxhash64(" in plan_text(dealt)


def test_drops_may_land_apart_from_the_deployment():
    layout = daily.Layout("/deployment", landing="/drops/")
    assert layout.bronze("flights") == "/drops/bronze/flights"
    assert layout.silver("flights") == "/deployment/silver/flights"


def test_tasks_that_group_equal_rows_get_no_more_rows_in_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_TOGETHER", 10)
    rows = spark.range(195).select((F.col("id") % 150).alias("n"))
    dealt = dedupe.meet_equal_rows(rows, ["n"])
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.groupBy("n").count().groupBy("count").count().orderBy("count").collect() == [(1, 105), (2, 45)]
