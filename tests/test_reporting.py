import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.plans import cleaning, reporting
from tarmac.operators.lookup import salted_left_join
from tests.helpers import assert_same_rows, plan_text, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flight_report_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    df = reporting.run_flight_report(spark, path)
    assert df.columns == schemas.GOLD_COLUMNS
    cols = [c for c in df.columns if c != "stg_id"]
    assert_same_rows(df, con, reporting.FLIGHT_REPORT_WITHOUT_ROW_ID_SQL, cols)


def test_report_with_cancellation_reasons(spark, sf001, duck_sf001):
    df = reporting.run_flight_report_with_reasons(spark, sf001)
    assert df.columns == schemas.GOLD_COLUMNS + ["Cancellation_Reason"]
    sql = f"""
        WITH r AS ({reporting.FLIGHT_REPORT_WITHOUT_ROW_ID_SQL}),
        reasons AS (
            SELECT replace(Code, '"', '') AS Code, replace(Description, '"', '') AS Description
            FROM cancel_reasons
            QUALIFY row_number() OVER (PARTITION BY replace(Code, '"', '')
                                       ORDER BY dw_load_date DESC, replace(Description, '"', '') DESC) = 1
        )
        SELECT r.*, reasons.Description AS Cancellation_Reason
        FROM r LEFT JOIN reasons ON reasons.Code = r.CancellationCode
    """
    cols = [c for c in df.columns if c != "stg_id"]
    assert_same_rows(df, duck_sf001, sql, cols)


def test_gold_rows_equal_fact_rows(spark, sf001):
    gold = reporting.run_flight_report(spark, sf001)
    silver = cleaning.silver_flights(spark, sf001)
    assert gold.count() == silver.count()
    assert gold.select("stg_id").distinct().count() == silver.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_dimensions_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    assert_same_rows(reporting.run_latest_carriers(spark, path), con, reporting.LATEST_CARRIERS_SQL)
    assert_same_rows(reporting.run_latest_planes(spark, path), con, reporting.LATEST_PLANES_SQL)


def test_renamed_carrier_takes_latest_name(spark):
    # a carrier renamed between two made-up drops
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 8)
    carriers = spark.createDataFrame(
        [("AA", "Old Name", d1), ("AA", "New Name", d2), ("AA", "Old Name", d1)], schemas.CODES_RAW_DDL
    )
    planes = spark.createDataFrame([], "tailnum string, " + ", ".join(f"{c} string" for c in schemas.PLANE_ATTRIBUTES) + ", dw_load_date date")
    flights_raw = spark.createDataFrame(
        [(2024, 3, 2, 6, 900, 900, 1100, 1100, "AA", 1, "N1") + (None,) * 18 + (d2,),
         (2024, 3, 2, 6, 900, 900, 1100, 1100, None, 2, None) + (None,) * 18 + (d2,)],
        schemas.FLIGHTS_RAW,
    )
    report = reporting.flight_report(cleaning.clean_flights(flights_raw), carriers, planes)
    got = sorted((r["FlightNum"], r["Airline_Name"], r["manufacturer"]) for r in report.collect())
    assert got == [(1, "New Name", None), (2, None, None)]


def test_lookups_are_broadcast_and_fact_is_not_shuffled(spark, sf001):
    plan = plan_text(reporting.run_flight_report(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_oversized_dimension_falls_back_to_shuffle_join(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reporting.flight_report(
            cleaning.silver_flights(spark, sf001),
            cleaning.silver_carriers(spark, sf001),
            cleaning.silver_planes(spark, sf001),
            max_broadcast_bytes=1,
        )
        plan = plan_text(df)
        assert "SortMergeJoin" in plan
        cols = [c for c in df.columns if c != "stg_id"]
        broadcast = reporting.run_flight_report(spark, sf001)
        assert sorted(spark_rows(df, cols), key=repr) == sorted(spark_rows(broadcast, cols), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_salted_join_equals_plain_join(spark):
    # many NULL and placeholder keys, as a skewed fact would have
    fact_rows = [(i, None if i % 3 == 0 else ("0" if i % 3 == 1 else f"N{i % 11}")) for i in range(600)]
    fact = spark.createDataFrame(fact_rows, "id int, tail string")
    side = spark.createDataFrame([("0", "placeholder")] + [(f"N{i}", f"maker{i}") for i in range(8)], "k string, maker string")
    salted = salted_left_join(fact, side, "tail", "k", hot_keys=("0",), buckets=7)
    plain = fact.join(side, fact["tail"] == side["k"], "left").drop("k")
    assert salted.columns == plain.columns
    assert sorted(spark_rows(salted), key=repr) == sorted(spark_rows(plain), key=repr)


def test_extra_columns(spark, sf0001):
    df = reporting.flight_report(
        cleaning.silver_flights(spark, sf0001),
        cleaning.silver_carriers(spark, sf0001),
        cleaning.silver_planes(spark, sf0001),
        cleaning.silver_cancellations(spark, sf0001),
        extra_columns=("Cancellation_Reason", "ArrDelay"),
    )
    assert df.columns[-2:] == ["Cancellation_Reason", "ArrDelay"]
    assert df.where(F.col("CancellationCode") == "A").where(F.col("Cancellation_Reason").isNull()).count() == 0
