"""Silver to gold: the denormalised flight reporting table.

Carriers and planes are appended on every load, so a code can hold several rows. Each
dimension is first reduced to its latest row per key (one aggregation), which makes the key
unique: an enrichment join can then neither multiply nor drop a flight, and the gold table
has exactly one row per silver flight. The fact is never shuffled when the dimensions pass
their broadcast size check: the whole report is then one map-only stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas
from tarmac.operators.dedupe import latest_per_key
from tarmac.operators.lookup import DEFAULT_BROADCAST_BYTES, lookup, lookup_versions
from tarmac.plans import cleaning


def latest_carriers(carriers: DataFrame) -> DataFrame:
    """One row per non-NULL carrier code: the latest load day's description, ties to the greatest."""
    return latest_per_key(carriers.select("Code", "Description", schemas.LOAD_DATE), ["Code"], [schemas.LOAD_DATE, "Description"])


def latest_planes(planes: DataFrame) -> DataFrame:
    """One row per tail number: the latest load day's attributes, ties to the greatest attribute tuple."""
    columns = ["tailnum", *schemas.PLANE_ATTRIBUTES, schemas.LOAD_DATE]
    return latest_per_key(planes.select(*columns), ["tailnum"], [schemas.LOAD_DATE, *schemas.PLANE_ATTRIBUTES])


def latest_cancellations(cancellations: DataFrame) -> DataFrame:
    """One row per cancellation code: the description of the latest load day holding the code."""
    return latest_per_key(
        cancellations.select("Code", "Description", schemas.LOAD_DATE), ["Code"], [schemas.LOAD_DATE, "Description"]
    )


# Tail numbers the on-time feed uses when the aircraft is unknown; they can carry a large share
# of the flights, so a shuffle join spreads them over several tasks.
TAIL_PLACEHOLDERS = ("0", "000000", "UNKNOW")

# Columns a caller may add to the declared gold layout.
OPTIONAL_COLUMNS = ("Cancellation_Reason", "ArrDelay", "DepDelay")


def flight_report(
    flights: DataFrame,
    carriers: DataFrame,
    planes: DataFrame,
    cancellations: DataFrame | None = None,
    extra_columns: tuple[str, ...] = (),
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Gold rows: each silver flight with its airline name and aircraft attributes.

    ``flights`` is silver flights; ``carriers``, ``planes`` and ``cancellations`` are the
    accumulated silver lookups. The result has the 29 declared columns, plus any of
    ``Cancellation_Reason``, ``ArrDelay`` and ``DepDelay`` named in ``extra_columns``.
    """
    unknown = set(extra_columns) - set(OPTIONAL_COLUMNS)
    if unknown:
        raise ValueError(f"unknown extra columns: {sorted(unknown)}")
    fact = flights.withColumnRenamed("TailNum", "Tail_Num")
    fact = lookup(fact, latest_carriers(carriers), "UniqueCarrier", "Code", {"Description": "Airline_Name"}, max_broadcast_bytes)
    fact = lookup(
        fact, latest_planes(planes), "Tail_Num", "tailnum", schemas.PLANE_ATTRIBUTES, max_broadcast_bytes, TAIL_PLACEHOLDERS
    )
    if "Cancellation_Reason" in extra_columns:
        if cancellations is None:
            raise ValueError("Cancellation_Reason needs the cancellation lookup")
        fact = lookup(
            fact,
            latest_cancellations(cancellations),
            "CancellationCode",
            "Code",
            {"Description": "Cancellation_Reason"},
            max_broadcast_bytes,
        )
    return fact.select(*schemas.GOLD_COLUMNS, *[c for c in OPTIONAL_COLUMNS if c in extra_columns])


def known_on_day(
    fact: DataFrame, carriers: DataFrame, planes: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Adds the airline name and aircraft attributes that were valid on each row's load day.

    ``fact`` has ``UniqueCarrier``, ``Tail_Num`` and the load day; ``carriers`` and ``planes`` are versions of the silver
    lookups (``carrier_versions``, ``plane_versions``).
    """
    day = schemas.LOAD_DATE
    names = {"Description": "Airline_Name"}
    fact = lookup(fact, carriers, "UniqueCarrier", "Code", names, max_broadcast_bytes, on_day=day)
    return lookup(
        fact, planes, "Tail_Num", "tailnum", schemas.PLANE_ATTRIBUTES, max_broadcast_bytes, TAIL_PLACEHOLDERS, on_day=day
    )


def flight_report_as_of(flights: DataFrame, carriers: DataFrame, planes: DataFrame) -> DataFrame:
    """Gold rows in which each flight has the airline name and aircraft attributes known on its own load day.

    ``carriers`` and ``planes`` are versions. Drops later than a flight's load day don't change its row, so a day's
    rows are the same whenever they are built.
    """
    return known_on_day(flights.withColumnRenamed("TailNum", "Tail_Num"), carriers, planes).select(*schemas.GOLD_COLUMNS)


def carrier_versions(carriers: DataFrame) -> DataFrame:
    """Each carrier code's name over time, from the accumulated silver carriers."""
    return lookup_versions(carriers, "Code", ["Description"])


def plane_versions(planes: DataFrame) -> DataFrame:
    """Each tail number's attributes over time, from the accumulated silver planes."""
    return lookup_versions(planes, "tailnum", schemas.PLANE_ATTRIBUTES)


def run_flight_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold rows for every load day of the raw folder."""
    return flight_report(
        cleaning.silver_flights(spark, raw_dir),
        cleaning.silver_carriers(spark, raw_dir),
        cleaning.silver_planes(spark, raw_dir),
    )


def run_flight_report_with_reasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold rows plus the readable cancellation reason of each flight's cancellation code."""
    return flight_report(
        cleaning.silver_flights(spark, raw_dir),
        cleaning.silver_carriers(spark, raw_dir),
        cleaning.silver_planes(spark, raw_dir),
        cleaning.silver_cancellations(spark, raw_dir),
        extra_columns=("Cancellation_Reason",),
    )


def run_latest_carriers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The carrier dimension the report joins to."""
    return latest_carriers(cleaning.silver_carriers(spark, raw_dir))


def run_latest_planes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The aircraft dimension the report joins to."""
    return latest_planes(cleaning.silver_planes(spark, raw_dir))


# DuckDB SQL over the raw tables stating what the report and its dimensions hold; the tests
# compare the jobs with it. The report's stg_id is left out: its values are only required to be unique.
LATEST_CARRIERS_SQL = f"""
SELECT Code, Description, dw_load_date
FROM ({cleaning.CLEAN_CARRIERS_SQL})
WHERE Code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY Code ORDER BY dw_load_date DESC NULLS LAST, Description DESC NULLS LAST) = 1
"""

LATEST_PLANES_SQL = f"""
SELECT tailnum, type, manufacturer, issue_date, model, status, aircraft_type, engine_type, dw_load_date
FROM ({cleaning.CLEAN_PLANES_SQL})
QUALIFY row_number() OVER (
    PARTITION BY tailnum
    ORDER BY dw_load_date DESC NULLS LAST, type DESC NULLS LAST, manufacturer DESC NULLS LAST,
             issue_date DESC NULLS LAST, model DESC NULLS LAST, status DESC NULLS LAST,
             aircraft_type DESC NULLS LAST, engine_type DESC NULLS LAST) = 1
"""

FLIGHT_REPORT_WITHOUT_ROW_ID_SQL = f"""
SELECT f.FlightNum, f.TailNum AS Tail_Num, f.Origin, f.Dest, f.fly_date, f.DepTime, f.CRSDepTime, f.ArrTime,
       f.CRSArrTime, f.UniqueCarrier, f.Distance, f.Cancelled, f.CancellationCode, f.Diverted, f.CarrierDelay,
       f.WeatherDelay, f.NASDelay, f.SecurityDelay, f.LateAircraftDelay, c.Description AS Airline_Name,
       p.type, p.manufacturer, p.issue_date, p.model, p.status, p.aircraft_type, p.engine_type, f.dw_load_date
FROM ({cleaning.CLEAN_FLIGHTS_WITHOUT_ROW_ID_SQL}) f
LEFT JOIN ({LATEST_CARRIERS_SQL}) c ON c.Code = f.UniqueCarrier
LEFT JOIN ({LATEST_PLANES_SQL}) p ON p.tailnum = f.TailNum
"""
