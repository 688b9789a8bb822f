"""Writing, registering and auditing the silver and gold tables.

These jobs run over a raw table folder and write under a fresh folder of the session's
shared checkpoint location (see ``tarmac.sources.workspace``), then read back through the
catalog or the files, so what they return is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.operators.quality import ACCEPTED
from tarmac.plans import city, cleaning, daily, history, reporting
from tarmac.sources import catalog, parts
from tarmac.sources.readers import raw_table, read
from tarmac.sources.workspace import scratch_dir
from tarmac.sources.writers import deal_days, read_audit, replace_day, write

LOAD = schemas.LOAD_DATE
REFRESH_DAY = dt.date(2024, 4, 15)


def round_trip(df: DataFrame, path: str, fmt: str, schema: T.StructType | str) -> DataFrame:
    """Writes ``df`` in ``fmt`` and reads it back under the declared ``schema``."""
    write(df, path, mode="overwrite", fmt=fmt)
    return read(df.sparkSession, path, fmt, schema)


def orc_round_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw city loads written as ORC and read back under the fixed city schema."""
    return round_trip(raw_table(spark, raw_dir, "city_loads"), scratch_dir(spark, "city-orc"), "orc", schemas.CITY_RAW_DDL)


def avro_round_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw aircraft registry written as Avro and read back under the fixed registry schema."""
    return round_trip(
        raw_table(spark, raw_dir, "plane_registry"), scratch_dir(spark, "planes-avro"), "avro", schemas.PLANES_RAW_DDL
    )


# Silver tables written from every load day at once, with their partitioning.
SILVER_OUTPUTS = {
    "flights": (cleaning.silver_flights, [LOAD]),
    "planes": (cleaning.silver_planes, [LOAD]),
    "airport": (cleaning.silver_airports, [LOAD]),
    "cancellation": (cleaning.silver_cancellations, [LOAD]),
    "carriers": (cleaning.silver_carriers, [LOAD]),
    "city": (city.run_scd2_city, [LOAD]),
    "airlines": (cleaning.silver_airlines, []),
}


def register_silver_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Writes every silver table from all load days, registers each by name and counts it through the catalog.

    The silver and gold databases are created if missing; each table is registered at its
    files after they are written, with its partitions recovered.
    """
    root = scratch_dir(spark, "silver")
    catalog.create_layers(spark)
    counts = []
    for table, (job, partitions) in SILVER_OUTPUTS.items():
        path = f"{root}/{table}"
        rows = job(spark, raw_dir)
        write(rows.hint("rebalance", *partitions) if partitions else rows, path, mode="overwrite", partition_by=partitions)
        name = daily.SILVER_TABLES[table]
        catalog.register(spark, name, path, rows.schema, partitions)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def load_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads silver flights day by day in load-date order and returns the audit row of each write.

    Every write replaces the table with that day's batch; its row count is observed during the
    write itself and appended to the load-audit table with the next version. No gate applies.
    The days run one after another: appends to one table must not run concurrently, since
    concurrent writers to one folder share the file committer's temporary folder.
    """
    layout = daily.Layout(scratch_dir(spark, "load-history"))
    # Split by day once, so that each load reads its own day only.
    by_day = f"{layout.root}/raw"
    write(deal_days(raw_table(spark, raw_dir, "flight_legs")), by_day, partition_by=[LOAD])
    raw = read(spark, by_day, "parquet", schemas.FLIGHTS_RAW)
    days = [r[0] for r in raw.select(LOAD).distinct().orderBy(LOAD).collect()]
    for version, day in enumerate(days, start=1):
        daily.load_flights(spark, layout, day, raw.where(F.col(LOAD) == F.lit(day)), gate=False, version=version)
    return read_audit(spark, layout.audit).select("table_name", "version", "operation", LOAD, "row_count")


def gold_incremental_refresh(spark: SparkSession, raw_dir: str, load_date: dt.date = REFRESH_DAY) -> DataFrame:
    """Builds gold for every load day, then refreshes only ``load_date``'s partitions; returns that day's gold rows.

    The refresh recomputes the day's report rows against lookups built from all load days and
    overwrites exactly the partitions under ``dw_load_date=load_date``; partitions of other
    days are not rewritten.
    """
    gold_path = f"{scratch_dir(spark, 'gold')}/reporting"
    write(
        reporting.run_flight_report(spark, raw_dir).hint("rebalance", *schemas.GOLD_PARTITIONS),
        gold_path,
        mode="overwrite",
        partition_by=schemas.GOLD_PARTITIONS,
    )
    refresh_gold_day(spark, raw_dir, gold_path, load_date)
    gold = read(spark, gold_path, "parquet", schemas.GOLD_DDL)
    return gold.where(F.col(LOAD) == F.lit(load_date)).select(*schemas.GOLD_COLUMNS)


def refresh_gold_day(spark: SparkSession, raw_dir: str, gold_path: str, load_date: dt.date) -> None:
    """Rewrites the gold partitions of one load day from that day's flights, leaving the others untouched."""
    flights = cleaning.clean_flights(raw_table(spark, raw_dir, "flight_legs").where(F.col(LOAD) == F.lit(load_date)))
    day_rows = reporting.flight_report(flights, cleaning.silver_carriers(spark, raw_dir), cleaning.silver_planes(spark, raw_dir))
    replace_day(day_rows, gold_path, load_date, "fly_date")


def gold_history_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A gold table that gains each accepted load day in turn and keeps the days before it as they are.

    Days are judged by the volume gate first. A flight takes the carrier and aircraft data known on its own
    load day. Returns the whole table after the last day.
    """
    gold = f"{scratch_dir(spark, 'gold-history')}/reporting"
    raw = raw_table(spark, raw_dir, "flight_legs")
    versions = {}
    for name, rows in (
        ("carriers", reporting.carrier_versions(cleaning.silver_carriers(spark, raw_dir))),
        ("planes", reporting.plane_versions(cleaning.silver_planes(spark, raw_dir))),
    ):
        path = scratch_dir(spark, f"{name}-versions")
        write(rows, path)
        versions[name] = spark.read.parquet(path)
    gate = history.flights_volume_gate(raw).where(F.col("status") == ACCEPTED)
    accepted = [r[0] for r in gate.select(LOAD).collect()]
    flights = cleaning.clean_flights(raw.where(F.col(LOAD).isin(accepted)))
    daily.add_gold_days(flights, versions["carriers"], versions["planes"], gold, in_turn=True)
    return parts.read_parts(spark, gold, schemas.GOLD_DDL).select(*schemas.GOLD_COLUMNS)


# From this drop on the registry's build year is kept.
YEAR_FROM = dt.date(2024, 4, 15)


def planes_table_new_column(spark: SparkSession, raw_dir: str, year_from: dt.date = YEAR_FROM) -> DataFrame:
    """Silver planes, named while still empty, then appended drop by drop; later drops bring ``year``.

    The new column shows up under the table's name with the first drop that has it, NULL for older rows.
    """
    layout = daily.Layout(scratch_dir(spark, "planes-growing"))
    raw = raw_table(spark, raw_dir, "plane_registry")
    name = daily.SILVER_TABLES["planes"]
    catalog.create_layers(spark)
    catalog.register(spark, name, layout.silver("planes"), cleaning.clean_planes(raw).schema, [LOAD])
    for day in sorted(r[0] for r in raw.select(LOAD).distinct().collect()):
        drop = cleaning.clean_planes(raw.where(F.col(LOAD) == F.lit(day)), keep_year=day >= year_from)
        daily.append_days(drop, layout, "planes")
    return spark.table(name)


GOLD_HISTORY_TABLE_WITHOUT_ROW_ID_SQL = f"""
WITH RECURSIVE counts AS (
    SELECT dw_load_date AS day, count(*) AS n, row_number() OVER (ORDER BY dw_load_date) AS i
    FROM flight_legs GROUP BY dw_load_date
), gate AS (
    SELECT i, day, true AS ok, n AS baseline FROM counts WHERE i = 1
    UNION ALL
    SELECT c.i, c.day, (c.n - g.baseline) * 100.0 / g.baseline <= 10,
           CASE WHEN (c.n - g.baseline) * 100.0 / g.baseline <= 10 THEN c.n ELSE g.baseline END
    FROM gate g JOIN counts c ON c.i = g.i + 1
), carriers AS (
    SELECT Code, dw_load_date, max(Description) AS Description FROM ({cleaning.CLEAN_CARRIERS_SQL}) GROUP BY ALL
), planes AS (
    SELECT * FROM ({cleaning.CLEAN_PLANES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY tailnum, dw_load_date
        ORDER BY type DESC NULLS LAST, manufacturer DESC NULLS LAST, issue_date DESC NULLS LAST, model DESC NULLS LAST,
                 status DESC NULLS LAST, aircraft_type DESC NULLS LAST, engine_type DESC NULLS LAST) = 1
)
SELECT f.FlightNum, f.TailNum AS Tail_Num, f.Origin, f.Dest, f.fly_date, f.DepTime, f.CRSDepTime, f.ArrTime,
       f.CRSArrTime, f.UniqueCarrier, f.Distance, f.Cancelled, f.CancellationCode, f.Diverted, f.CarrierDelay,
       f.WeatherDelay, f.NASDelay, f.SecurityDelay, f.LateAircraftDelay, c.Description AS Airline_Name,
       p.type, p.manufacturer, p.issue_date, p.model, p.status, p.aircraft_type, p.engine_type, f.dw_load_date
FROM ({cleaning.CLEAN_FLIGHTS_WITHOUT_ROW_ID_SQL}) f
JOIN gate g ON g.day = f.dw_load_date AND g.ok
ASOF LEFT JOIN carriers c ON c.Code = f.UniqueCarrier AND c.dw_load_date <= f.dw_load_date
ASOF LEFT JOIN planes p ON p.tailnum = f.TailNum AND p.dw_load_date <= f.dw_load_date
"""

PLANES_TABLE_NEW_COLUMN_SQL = f"""
SELECT tailnum, type, coalesce(manufacturer, 'Unknown') AS manufacturer,
       coalesce(issue_date, '9999-12-31') AS issue_date, coalesce(model, 'Unknown') AS model,
       coalesce(status, 'Unknown') AS status, aircraft_type, coalesce(engine_type, 'Unknown') AS engine_type,
       CASE WHEN dw_load_date >= DATE '{YEAR_FROM}' THEN year END AS year, dw_load_date
FROM plane_registry
WHERE tailnum IS NOT NULL AND tailnum <> '#Classification:'
"""
