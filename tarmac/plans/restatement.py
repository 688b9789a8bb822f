"""Corrects stored gold days after lookup drops arrive late.

Gold days are built with the carrier and aircraft data at hand. A drop that comes later, but was due before a
flight's load day, changes what the flight should show. Only days that hold such flights are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.plans import daily, reporting
from tarmac.sources import parts

LOAD = schemas.LOAD_DATE
ENRICHED = ["Airline_Name", *schemas.PLANE_ATTRIBUTES]


def restate_gold_days(carriers: DataFrame, planes: DataFrame, gold_days: str, name: str = daily.GOLD_TABLE) -> DataFrame:
    """Brings the gold days stored under ``gold_days`` to what all lookup drops say now.

    ``carriers`` and ``planes`` are the accumulated silver lookups. Every stored row is looked up again from its own codes,
    so neither raw flights nor row ids are needed. Returns one row per corrected load day: its ``gold_rows`` and how
    many changed their airline name, their aircraft data, or either. A second run finds nothing.
    """
    spark = carriers.sparkSession
    stored = parts.read_parts(spark, gold_days, schemas.GOLD_DDL)
    old = stored.select(*[F.col(c).alias(f"old_{c}") if c in ENRICHED else F.col(c) for c in stored.columns])
    renewed = reporting.known_on_day(old, reporting.carrier_versions(carriers), reporting.plane_versions(planes))

    def differs(columns: list[str]) -> F.Column:
        return ~F.struct(*[F.col(f"old_{c}").alias(c) for c in columns]).eqNullSafe(F.struct(*columns))

    airline, aircraft = differs(ENRICHED[:1]), differs(ENRICHED[1:])
    found = (
        renewed.groupBy(LOAD)
        .agg(
            F.count(F.lit(1)).alias("gold_rows"),
            F.count_if(airline).alias("airline_changed"),
            F.count_if(aircraft).alias("aircraft_changed"),
            F.count_if(airline | aircraft).alias("rows_changed"),
        )
        .where("rows_changed > 0")
    )
    report = spark.createDataFrame(found.collect(), found.schema)  # at most one row per load day
    days = [r[LOAD] for r in report.collect()]
    if days:
        daily.replace_gold_days(renewed.where(F.col(LOAD).isin(days)).select(*schemas.GOLD_COLUMNS), gold_days, name)
    return report
