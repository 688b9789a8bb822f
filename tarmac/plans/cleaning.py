"""Bronze to silver: the cleaning step of each dataset.

Each ``clean_*`` function is a pure DataFrame transform of one or many load days; it never
reads or writes storage, so the daily job (one day, pruned to its folder) and a backfill
(all days in one pass) share the same code. Each is a single projection or filter that runs
inside whole-stage codegen, with no shuffle.

``run_clean_*`` functions apply the transform to every load day of a raw table folder in one
job, the result of running the daily job once per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import (
    date_from_parts,
    description_city,
    description_country,
    description_name,
    hhmm_to_timestamp,
    strip_quotes,
    with_load_row_id,
)
from tarmac.sources.readers import raw_table

# Registry rows that are not aircraft: the classification line the registry export ends with.
PLANE_SENTINELS = ("#Classification:",)

# Defaults for missing registry attributes.
PLANE_DEFAULTS = {
    "manufacturer": "Unknown",
    "issue_date": "9999-12-31",
    "model": "Unknown",
    "status": "Unknown",
    "engine_type": "Unknown",
}

# Placeholder for a missing airline code in the airline feed.
MISSING_CODE = "NA"


def clean_flights(df: DataFrame, with_row_id: bool = True) -> DataFrame:
    """Silver flights: real ``fly_date``, clock times as wall-clock timestamps, a unique ``stg_id``.

    ``fly_date`` comes from Year, Month and DayofMonth (NULL when a part is NULL or the date does
    not exist). ``DepTime`` and ``ArrTime`` become ``timestamp_ntz`` on ``fly_date``; 2400 is the
    next midnight and an invalid clock is NULL. Arrival is dated on the flight day even when it
    is earlier than departure, since the feed carries no time zones to prove an overnight leg.
    Scheduled times stay HHMM ints. The calendar parts are dropped. Reports that never read
    ``stg_id`` pass ``with_row_id=False`` and get every other column.
    """
    dated = df.withColumn("fly_date", date_from_parts("Year", "Month", "DayofMonth"))
    timed = dated.withColumns(
        {
            "DepTime": hhmm_to_timestamp("fly_date", "DepTime"),
            "ArrTime": hhmm_to_timestamp("fly_date", "ArrTime"),
        }
    )
    if not with_row_id:
        return timed.select(*[c for c in schemas.SILVER_FLIGHT_COLUMNS if c != "stg_id"])
    return with_load_row_id(timed, "stg_id").select(*schemas.SILVER_FLIGHT_COLUMNS)


def drop_sentinels(df: DataFrame, column: str, values=PLANE_SENTINELS) -> DataFrame:
    """Removes rows whose ``column`` is NULL or exactly one of ``values`` (case and spaces count)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replaces NULL in each named column with its default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def clean_planes(df: DataFrame, sentinels=PLANE_SENTINELS, keep_year: bool = False) -> DataFrame:
    """Silver planes: junk rows removed, missing attributes defaulted, build year dropped unless ``keep_year``.

    ``status`` is defaulted from itself; ``type`` and ``aircraft_type`` stay as given, and so does a kept year.
    """
    kept = fill_defaults(drop_sentinels(df, "tailnum", sentinels), PLANE_DEFAULTS)
    return kept if keep_year else kept.drop("year")


def clean_airports(df: DataFrame) -> DataFrame:
    """Silver airport: ``City, Country: Airport_Name`` split out of each description."""
    d = F.col("Description")
    return df.withColumns(
        {
            "City": description_city(d),
            "Country": description_country(d),
            "Airport_Name": description_name(d),
        }
    ).select("Code", "Description", "City", "Country", "Airport_Name", schemas.LOAD_DATE)


def clean_codes(df: DataFrame) -> DataFrame:
    """Silver carriers and cancellation reasons: delivery quotes removed from code and description."""
    return df.withColumns({"Code": strip_quotes("Code"), "Description": strip_quotes("Description")})


def clean_airlines(df: DataFrame) -> DataFrame:
    """Silver airlines: one row per element of each page's ``response`` array.

    A NULL or empty array gives no row; a NULL element gives a row of NULL fields. Missing codes
    become ``NA``; the name stays NULL. Nothing is de-duplicated.
    """
    entries = df.select(F.explode("response").alias("entry"), schemas.LOAD_DATE)
    return entries.select(
        F.coalesce(F.col("entry.iata_code"), F.lit(MISSING_CODE)).alias("iata_code"),
        F.coalesce(F.col("entry.icao_code"), F.lit(MISSING_CODE)).alias("icao_code"),
        F.col("entry.name").alias("name"),
        schemas.LOAD_DATE,
    )


def silver_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned flights of every load day in the raw folder."""
    return clean_flights(raw_table(spark, raw_dir, "flight_legs"))


def report_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned flights of every load day, without the row id the reports never read."""
    return clean_flights(raw_table(spark, raw_dir, "flight_legs"), with_row_id=False)


def silver_planes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned registry rows of every load day, as the appended silver table holds them."""
    return clean_planes(raw_table(spark, raw_dir, "plane_registry"))


def silver_airports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split airport descriptions of every load day."""
    return clean_airports(raw_table(spark, raw_dir, "airport_codes"))


def silver_cancellations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unquoted cancellation reasons of every load day."""
    return clean_codes(raw_table(spark, raw_dir, "cancel_reasons"))


def silver_carriers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unquoted carrier rows of every load day, repeats kept, as the appended silver table holds them."""
    return clean_codes(raw_table(spark, raw_dir, "carrier_codes"))


def silver_airlines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flattened airline feed over every landed page."""
    return clean_airlines(raw_table(spark, raw_dir, "airline_feed"))


# DuckDB SQL over the raw tables stating what the cleaning jobs return; the tests compare the
# jobs with it. stg_id is left out: its values are only required to be unique.
def _clock_sql(column: str) -> str:
    return (
        f"CASE WHEN {column} BETWEEN 0 AND 2400 AND {column} % 100 < 60 "
        f"THEN fly_date::TIMESTAMP + to_minutes(({column} // 100) * 60 + {column} % 100) END"
    )


CLEAN_FLIGHTS_WITHOUT_ROW_ID_SQL = f"""
WITH dated AS (
    SELECT *, try(make_date(Year, Month, DayofMonth)) AS fly_date FROM flight_legs
)
SELECT {_clock_sql("DepTime")} AS DepTime, CRSDepTime, {_clock_sql("ArrTime")} AS ArrTime, CRSArrTime,
       UniqueCarrier, FlightNum, TailNum, ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay,
       Origin, Dest, Distance, TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay,
       WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, fly_date, dw_load_date
FROM dated
"""

CLEAN_PLANES_SQL = """
SELECT tailnum, type, coalesce(manufacturer, 'Unknown') AS manufacturer,
       coalesce(issue_date, '9999-12-31') AS issue_date, coalesce(model, 'Unknown') AS model,
       coalesce(status, 'Unknown') AS status, aircraft_type, coalesce(engine_type, 'Unknown') AS engine_type,
       dw_load_date
FROM plane_registry
WHERE tailnum IS NOT NULL AND tailnum <> '#Classification:'
"""

CLEAN_AIRPORTS_SQL = """
SELECT Code, Description,
       string_split(Description, ',')[1] AS City,
       trim(string_split(string_split(Description, ':')[1], ',')[2]) AS Country,
       trim(string_split(Description, ':')[2]) AS Airport_Name,
       dw_load_date
FROM airport_codes
"""

CLEAN_CANCELLATIONS_SQL = """
SELECT replace(Code, '"', '') AS Code, replace(Description, '"', '') AS Description, dw_load_date
FROM cancel_reasons
"""

CLEAN_CARRIERS_SQL = """
SELECT replace(Code, '"', '') AS Code, replace(Description, '"', '') AS Description, dw_load_date
FROM carrier_codes
"""

CLEAN_AIRLINES_SQL = """
SELECT coalesce(e.iata_code, 'NA') AS iata_code, coalesce(e.icao_code, 'NA') AS icao_code, e.name AS name,
       dw_load_date
FROM (SELECT unnest(response) AS e, dw_load_date FROM airline_feed WHERE response IS NOT NULL)
"""
