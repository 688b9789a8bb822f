"""Flights and the drops that delivered them.

The feed sends some flights more than once, on the same load day or on later ones, and others late. Reports
that must not count repeats, or that need to know when a day is complete, start here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import hhmm_minutes
from tarmac.operators.dedupe import meet_equal_rows
from tarmac.plans import cleaning

LOAD = schemas.LOAD_DATE
FLIGHT_COLUMNS = [c for c in schemas.SILVER_FLIGHT_COLUMNS if c not in ("stg_id", LOAD)]


def unique_flights(flights: DataFrame) -> DataFrame:
    """Each flight once, with its first and last load day and how often it was delivered.

    Silver rows that agree in every column but row id and load day are deliveries of one flight.
    """
    return meet_equal_rows(flights, FLIGHT_COLUMNS).groupBy(*FLIGHT_COLUMNS).agg(
        F.min(LOAD).alias("first_load_date"), F.max(LOAD).alias("last_load_date"), F.count(F.lit(1)).alias("deliveries")
    )


def flight_day_completeness(unique: DataFrame) -> DataFrame:
    """How far each flying day had filled up by each load day that brought new flights of it.

    ``unique`` is the result of ``unique_flights``. Only per-day counts reach the running totals.
    """
    arrived = unique.where("fly_date is not null").groupBy("fly_date", F.col("first_load_date").alias(LOAD))
    day = Window.partitionBy("fly_date")
    so_far = F.sum("new_flights").over(day.orderBy(LOAD))
    return arrived.agg(F.count(F.lit(1)).alias("new_flights")).select(
        "fly_date",
        LOAD,
        "new_flights",
        so_far.alias("flights_so_far"),
        (so_far / F.sum("new_flights").over(day)).alias("complete_share"),
        F.date_diff(LOAD, "fly_date").alias("days_after"),
    )


# Planned minutes between two flights that make a connection, and the least real ones that let travellers change.
CONNECTION_MINUTES = (45, 180)
CHANGE_MINUTES = 20


def missed_connections(unique: DataFrame) -> DataFrame:
    """Onward connections per carrier and airport, and how many break because of the first flight.

    ``unique`` is the result of ``unique_flights``. Clocks are minutes of the flying day. Flights meet by carrier, day,
    airport and stretch of three hours, so a hub's day is spread over many tasks and only near flights are paired.
    Each flight is told apart into its two ends before any are left out, so both sides of the join share one
    shuffle of the unique flights.
    """
    shortest, longest = CONNECTION_MINUTES
    planned = unique.where("fly_date is not null").select(
        "*", hhmm_minutes("CRSDepTime").alias("leaves"), hhmm_minutes("CRSArrTime").alias("lands")
    ).where("leaves is not null and lands is not null")

    def end(arrives: bool, counts, airport: str, other: str, minute: str, delay: str) -> Column:
        return F.struct(
            F.lit(arrives).alias("arrives"),
            counts.alias("counts"),
            F.col(airport).alias("airport"),
            F.col(other).alias("other"),
            F.col(minute).alias("minute"),
            F.coalesce(delay, F.lit(0)).alias("delay"),
            F.col("Cancelled").alias("cancelled"),
            F.col("Diverted").alias("diverted"),
        )

    landing = end(True, F.col("lands") >= F.col("leaves"), "Dest", "Origin", "lands", "ArrDelay")
    start = end(False, F.col("Cancelled") == 0, "Origin", "Dest", "leaves", "DepDelay")
    ends = planned.select("UniqueCarrier", "fly_date", F.explode(F.array(landing, start)).alias("end"))
    ends = ends.select("UniqueCarrier", "fly_date", "end.*").where("counts")
    stretches = F.array_distinct(F.array(*[F.floor((F.col("minute") + m) / longest) for m in CONNECTION_MINUTES]))
    first = ends.where("arrives").select(
        "UniqueCarrier",
        "fly_date",
        "airport",
        F.col("other").alias("came_from"),
        F.explode(stretches).alias("stretch"),
        F.col("minute").alias("lands"),
        F.col("delay").alias("arr_delay"),
        "cancelled",
        "diverted",
    )
    second = ends.where("not arrives").select(
        "UniqueCarrier",
        "fly_date",
        "airport",
        F.col("other").alias("goes_to"),
        F.floor(F.col("minute") / longest).alias("stretch"),
        F.col("minute").alias("leaves"),
        F.col("delay").alias("dep_delay"),
    )
    wait = F.col("leaves") - F.col("lands")
    pairs = first.join(second, ["UniqueCarrier", "fly_date", "airport", "stretch"]).where(
        wait.between(shortest, longest) & (F.col("goes_to") != F.col("came_from"))
    )
    cancelled, diverted = F.col("cancelled") == 1, F.col("diverted") == 1
    late = wait + F.col("dep_delay") - F.col("arr_delay") < CHANGE_MINUTES
    return pairs.groupBy("UniqueCarrier", "airport").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(~cancelled & diverted).alias("diverted"),
        F.count_if(~cancelled & ~diverted & late).alias("too_late"),
    )


def run_missed_connections(spark: SparkSession, raw_dir: str) -> DataFrame:
    return missed_connections(run_unique_flights(spark, raw_dir))


def run_unique_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    return unique_flights(cleaning.report_flights(spark, raw_dir))


def run_flight_day_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return flight_day_completeness(run_unique_flights(spark, raw_dir))


# DuckDB SQL over the raw tables stating what each job returns.
UNIQUE_FLIGHTS_SQL = f"""
SELECT {", ".join(FLIGHT_COLUMNS)}, min(dw_load_date) AS first_load_date, max(dw_load_date) AS last_load_date,
       count(*) AS deliveries
FROM ({cleaning.CLEAN_FLIGHTS_WITHOUT_ROW_ID_SQL})
GROUP BY {", ".join(FLIGHT_COLUMNS)}
"""

FLIGHT_DAY_COMPLETENESS_SQL = f"""
WITH u AS ({UNIQUE_FLIGHTS_SQL})
SELECT d.fly_date, d.first_load_date AS dw_load_date,
       count(*) FILTER (WHERE u.first_load_date = d.first_load_date) AS new_flights,
       count(*) FILTER (WHERE u.first_load_date <= d.first_load_date) AS flights_so_far,
       count(*) FILTER (WHERE u.first_load_date <= d.first_load_date) / count(*) AS complete_share,
       date_diff('day', d.fly_date, d.first_load_date) AS days_after
FROM (SELECT DISTINCT fly_date, first_load_date FROM u) d JOIN u ON u.fly_date = d.fly_date
GROUP BY ALL
"""

_MINUTES = "CASE WHEN {0} BETWEEN 0 AND 2400 AND {0} % 100 < 60 THEN {0} // 100 * 60 + {0} % 100 END"

MISSED_CONNECTIONS_SQL = f"""
WITH planned AS (
    SELECT *, {_MINUTES.format("CRSDepTime")} AS leaves, {_MINUTES.format("CRSArrTime")} AS lands
    FROM ({UNIQUE_FLIGHTS_SQL}) WHERE fly_date IS NOT NULL
)
SELECT a.UniqueCarrier, a.Dest AS airport, count(*) AS connections,
       count(*) FILTER (WHERE a.Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE a.Cancelled <> 1 AND a.Diverted = 1) AS diverted,
       count(*) FILTER (WHERE a.Cancelled <> 1 AND a.Diverted <> 1
                          AND b.leaves - a.lands + coalesce(b.DepDelay, 0) - coalesce(a.ArrDelay, 0) < 20) AS too_late
FROM planned a JOIN planned b
  ON b.UniqueCarrier = a.UniqueCarrier AND b.fly_date = a.fly_date AND b.Origin = a.Dest AND b.Dest <> a.Origin
WHERE a.lands >= a.leaves AND b.lands IS NOT NULL AND b.Cancelled = 0 AND b.leaves - a.lands BETWEEN 45 AND 180
GROUP BY ALL
"""
