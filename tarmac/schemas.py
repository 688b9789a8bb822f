"""Fixed schemas of the bronze drops and the silver and gold tables.

Schemas are declared, never inferred, so a malformed file cannot change a table's shape.
Column names keep the source feed's mixed case.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_DATE = "dw_load_date"

# Raw on-time feed, in file order (29 columns).
FLIGHT_COLUMNS = [
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("CRSDepTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("CRSArrTime", T.IntegerType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.IntegerType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("AirTime", T.IntegerType()),
    ("ArrDelay", T.IntegerType()),
    ("DepDelay", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("TaxiIn", T.IntegerType()),
    ("TaxiOut", T.IntegerType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.IntegerType()),
    ("CarrierDelay", T.IntegerType()),
    ("WeatherDelay", T.IntegerType()),
    ("NASDelay", T.IntegerType()),
    ("SecurityDelay", T.IntegerType()),
    ("LateAircraftDelay", T.IntegerType()),
]


def _struct(columns, with_load_date: bool) -> T.StructType:
    fields = [T.StructField(name, dtype, True) for name, dtype in columns]
    if with_load_date:
        fields.append(T.StructField(LOAD_DATE, T.DateType(), True))
    return T.StructType(fields)


FLIGHTS_BRONZE = _struct(FLIGHT_COLUMNS, with_load_date=False)
FLIGHTS_RAW = _struct(FLIGHT_COLUMNS, with_load_date=True)

# Header-less aircraft registry CSV.
PLANES_BRONZE_DDL = (
    "tailnum string, type string, manufacturer string, issue_date string, model string, "
    "status string, aircraft_type string, engine_type string, year int"
)
PLANES_RAW_DDL = PLANES_BRONZE_DDL + ", dw_load_date date"
PLANE_ATTRIBUTES = [
    "type",
    "manufacturer",
    "issue_date",
    "model",
    "status",
    "aircraft_type",
    "engine_type",
]

# Two-column code lookups: airports (CSV), cancellation reasons and carriers (Parquet).
CODES_BRONZE_DDL = "Code string, Description string"
CODES_RAW_DDL = CODES_BRONZE_DDL + ", dw_load_date date"

# Weekly city extracts.
CITY_BRONZE_DDL = "id long, name string, countrycode string, district string, population long"
CITY_RAW_DDL = CITY_BRONZE_DDL + ", dw_load_date date"
CITY_KEY = "id"
CITY_TRACKED = ["name", "countrycode", "district", "population"]

# Airline reference feed, landed as JSON lines.
AIRLINE_ELEMENT = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), True),
        T.StructField("icao_code", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]
)
AIRLINE_FEED_BRONZE = T.StructType(
    [
        T.StructField("response", T.ArrayType(AIRLINE_ELEMENT, True), True),
        T.StructField("page", T.IntegerType(), True),
    ]
)
AIRLINE_FEED_RAW = T.StructType(AIRLINE_FEED_BRONZE.fields + [T.StructField(LOAD_DATE, T.DateType(), True)])
AIRLINE_FEED_FULL_ELEMENT = T.StructType(
    AIRLINE_ELEMENT.fields
    + [
        T.StructField("callsign", T.StringType(), True),
        T.StructField("fleet_size", T.IntegerType(), True),
    ]
)
AIRLINE_FEED_FULL = T.StructType(
    [
        T.StructField("response", T.ArrayType(AIRLINE_FEED_FULL_ELEMENT, True), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField(LOAD_DATE, T.DateType(), True),
    ]
)

# Commit history of the downstream tables, as a table format reports it.
TABLE_HISTORY_DDL = (
    "table_name string, version long, commit_ts timestamp, operation string, "
    "operation_metrics map<string,string>"
)

# Calendar parts of the raw feed, replaced by fly_date in silver.
FLIGHT_CALENDAR_PARTS = ["Year", "Month", "DayofMonth", "DayOfWeek"]

# Silver flights column order: the feed without its calendar parts, then the derived columns.
SILVER_FLIGHT_COLUMNS = [name for name, _ in FLIGHT_COLUMNS if name not in FLIGHT_CALENDAR_PARTS] + [
    "fly_date",
    "stg_id",
    LOAD_DATE,
]

# Gold reporting table, in its declared order; the two partition columns come last.
GOLD_COLUMNS = [
    "FlightNum",
    "Tail_Num",
    "Origin",
    "Dest",
    "fly_date",
    "DepTime",
    "CRSDepTime",
    "ArrTime",
    "CRSArrTime",
    "UniqueCarrier",
    "Distance",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "stg_id",
    "Airline_Name",
    "type",
    "manufacturer",
    "issue_date",
    "model",
    "status",
    "aircraft_type",
    "engine_type",
    LOAD_DATE,
]
GOLD_PARTITIONS = [LOAD_DATE, "fly_date"]

# Declared gold table: 27 data columns, then the two partition columns.
GOLD_DDL = """
    FlightNum int, Tail_Num string, Origin string, Dest string, DepTime timestamp_ntz, CRSDepTime int,
    ArrTime timestamp_ntz, CRSArrTime int, UniqueCarrier string, Distance int, Cancelled int,
    CancellationCode string, Diverted int, CarrierDelay int, WeatherDelay int, NASDelay int,
    SecurityDelay int, LateAircraftDelay int, stg_id long, Airline_Name string, type string,
    manufacturer string, issue_date string, model string, status string, aircraft_type string,
    engine_type string, dw_load_date date, fly_date date
"""

# Load-audit table written next to each audited silver table.
AUDIT_DDL = "table_name string, version long, operation string, dw_load_date date, row_count long, path string"
