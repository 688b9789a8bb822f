import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import date_from_parts, hhmm_to_timestamp
from tarmac.plans import cleaning
from tarmac.sources import raw_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (cleaning.silver_planes, cleaning.CLEAN_PLANES_SQL),
        (cleaning.silver_airports, cleaning.CLEAN_AIRPORTS_SQL),
        (cleaning.silver_cancellations, cleaning.CLEAN_CANCELLATIONS_SQL),
        (cleaning.silver_carriers, cleaning.CLEAN_CARRIERS_SQL),
        (cleaning.silver_airlines, cleaning.CLEAN_AIRLINES_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lookup_cleaning_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    assert_same_rows(job(spark, path), con, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_flights_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    df = cleaning.silver_flights(spark, path)
    assert df.columns == schemas.SILVER_FLIGHT_COLUMNS
    assert dict(df.dtypes)["DepTime"] == "timestamp_ntz"
    cols = [c for c in df.columns if c != "stg_id"]
    assert_same_rows(df, con, cleaning.CLEAN_FLIGHTS_WITHOUT_ROW_ID_SQL, cols)
    ids = df.agg(F.count("stg_id").alias("n"), F.count_distinct("stg_id").alias("d"), F.count("*").alias("rows")).first()
    assert ids["n"] == ids["d"] == ids["rows"]


def test_row_ids_unique_when_days_load_separately(spark, sf0001):
    raw = raw_table(spark, sf0001, "flight_legs")
    days = [r[0] for r in raw.select("dw_load_date").distinct().orderBy("dw_load_date").limit(3).collect()]
    parts = [cleaning.clean_flights(raw.where(F.col("dw_load_date") == d)) for d in days]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    stats = union.agg(F.count("*").alias("rows"), F.count_distinct("stg_id").alias("ids")).first()
    assert stats["rows"] == stats["ids"]


def test_row_id_fails_instead_of_repeating(spark):
    from tarmac.functions import with_batch_row_id, with_load_row_id

    late = spark.createDataFrame([(dt.date(2070, 1, 1),)], "dw_load_date date")
    with pytest.raises(Exception, match="row id overflow"):
        with_load_row_id(late).collect()
    with pytest.raises(Exception, match="row id overflow"):
        with_batch_row_id(spark.range(1), batch_id=1 << 26).collect()
    ids = with_batch_row_id(spark.range(100).repartition(4), batch_id=3).select("stg_id").collect()
    assert len({r[0] for r in ids}) == 100 and all(r[0] >> 37 == 3 for r in ids)


def test_clock_edge_cases(spark):
    rows = [(v,) for v in (5, 45, 130, 754, 1343, 2400, 1275, 2500, -1, None, 2360)]
    df = spark.createDataFrame(rows, "v int").select(
        "v", hhmm_to_timestamp(F.lit(dt.date(2008, 1, 31)), "v").alias("ts")
    )
    got = {r["v"]: r["ts"] for r in df.collect()}
    day = dt.datetime(2008, 1, 31)
    assert got[5] == day.replace(minute=5)
    assert got[45] == day.replace(minute=45)
    assert got[130] == day.replace(hour=1, minute=30)
    assert got[754] == day.replace(hour=7, minute=54)
    assert got[1343] == day.replace(hour=13, minute=43)
    assert got[2400] == dt.datetime(2008, 2, 1)
    for bad in (1275, 2500, -1, None, 2360):
        assert got[bad] is None


def test_impossible_dates_are_null(spark):
    df = spark.createDataFrame([(2023, 2, 28), (2023, 2, 29), (None, 1, 1), (2024, 2, 30)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None]


def test_airport_description_edge_cases(spark):
    # descriptions made up for the test, one per split rule
    rows = [
        ("A1", "Agra, India: Agra Airport"),
        ("A2", "Oslo, Norway"),
        ("A3", "Nowhere: Strip"),
        ("A4", "A, B, C: D: E"),
        ("A5", None),
    ]
    df = spark.createDataFrame(rows, "Code string, Description string").withColumn(
        "dw_load_date", F.lit(dt.date(2024, 3, 1))
    )
    got = {r["Code"]: (r["City"], r["Country"], r["Airport_Name"]) for r in cleaning.clean_airports(df).collect()}
    assert got["A1"] == ("Agra", "India", "Agra Airport")
    assert got["A2"] == ("Oslo", "Norway", None)
    assert got["A3"] == ("Nowhere: Strip", None, "Strip")
    assert got["A4"] == ("A", "B", "D")
    assert got["A5"] == (None, None, None)


def test_planes_defaults_and_junk(spark):
    rows = [
        ("#Classification:", None, None, None, None, None, None, None, 1990),
        (None, "x", None, None, None, None, None, None, 1990),
        ("N1", None, None, None, None, None, None, None, None),
        ("N2", None, "M", "01/01/2000", "X", "Valid", "Balloon", "Jet", 2001),
        ("tailnum", "type", "manufacturer", "issue_date", "model", "status", "aircraft_type", "engine_type", None),
    ]
    df = spark.createDataFrame(rows, schemas.PLANES_BRONZE_DDL).withColumn("dw_load_date", F.lit(dt.date(2024, 3, 1)))
    got = {r["tailnum"]: r for r in cleaning.clean_planes(df).collect()}
    assert set(got) == {"N1", "N2", "tailnum"}
    n1 = got["N1"]
    assert (n1["issue_date"], n1["manufacturer"], n1["model"], n1["status"], n1["engine_type"]) == (
        "9999-12-31",
        "Unknown",
        "Unknown",
        "Unknown",
        "Unknown",
    )
    assert n1["type"] is None and n1["aircraft_type"] is None
    assert got["N2"]["status"] == "Valid"
    assert "year" not in cleaning.clean_planes(df).columns


def test_airline_feed_edge_cases(spark):
    df = spark.createDataFrame(
        [
            ([{"iata_code": None, "icao_code": None, "name": "X"}, {"iata_code": "ZZ", "icao_code": None, "name": None}], 1),
            ([], 2),
            (None, 3),
            ([None], 4),
        ],
        schemas.AIRLINE_FEED_BRONZE,
    ).withColumn("dw_load_date", F.lit(dt.date(2024, 3, 1)))
    got = sorted((tuple(r)[:3] for r in cleaning.clean_airlines(df).collect()), key=repr)
    assert got == sorted([("NA", "NA", "X"), ("ZZ", "NA", None), ("NA", "NA", None)], key=repr)


def test_strip_quotes(spark):
    df = spark.createDataFrame([('"AA"', 'Air "X" Ltd'), (None, None)], "Code string, Description string")
    got = [tuple(r) for r in cleaning.clean_codes(df).collect()]
    assert got == [("AA", "Air X Ltd"), (None, None)]
