"""Gold data as a star: flight facts that link to versioned airline, aircraft and airport tables.

A fact links to the version that was valid on its load day. Each dimension has an unknown member for facts
without one, so dashboards can join without losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.lookup import VALID_FROM, VALID_TO, lookup, lookup_versions
from tarmac.plans import cleaning, reporting
from tarmac.sources import catalog
from tarmac.sources.workspace import scratch_dir
from tarmac.sources.writers import write

LOAD = schemas.LOAD_DATE
UNKNOWN = -1
AIRPORT_COLUMNS = ["City", "Country", "Airport_Name"]

# The fact column that links to each role's dimension, and the silver column it replaces.
ROLES = {
    "airline": ("airline", "airline_key", "UniqueCarrier"),
    "aircraft": ("aircraft", "aircraft_key", "TailNum"),
    "origin": ("airport", "origin_key", "Origin"),
    "destination": ("airport", "destination_key", "Dest"),
}


def _dimension(versions: DataFrame, code: str) -> DataFrame:
    """Versions with a surrogate key and ``code``, and the unknown member."""
    keyed = versions.withColumnRenamed(code, "code").withColumn("key", F.monotonically_increasing_id())
    unknown = keyed.sparkSession.createDataFrame([(UNKNOWN,)], "key long")
    return keyed.unionByName(unknown, allowMissingColumns=True)


def publish_star(flights: DataFrame, carriers: DataFrame, planes: DataFrame, airports: DataFrame, root: str) -> dict[str, DataFrame]:
    """Writes the star's tables under ``root`` and names them ``gold.star_<table>``.

    All inputs are silver tables over every load day. Returns ``airline``, ``aircraft``, ``airport`` and ``flights``.
    """
    spark = flights.sparkSession
    versions = {
        "airline": _dimension(reporting.carrier_versions(carriers), "Code"),
        "aircraft": _dimension(reporting.plane_versions(planes), "tailnum"),
        "airport": _dimension(lookup_versions(airports, "Code", AIRPORT_COLUMNS), "Code"),
    }
    catalog.create_layers(spark)

    def publish(table: str, rows: DataFrame, partition_by: list[str]) -> DataFrame:
        # Keys count once the table is written; facts link to the written ones.
        write(rows, f"{root}/{table}", partition_by=partition_by)
        return catalog.register(spark, f"gold.star_{table}", f"{root}/{table}", rows.schema, partition_by)

    star = {table: publish(table, rows, []) for table, rows in versions.items()}
    facts = flights
    for dimension, key, column in ROLES.values():
        hot = reporting.TAIL_PLACEHOLDERS if column == "TailNum" else ()
        side = star[dimension].where(F.col("key") != UNKNOWN)
        facts = lookup(facts, side, column, "code", {"key": key}, hot_keys=hot, on_day=LOAD)
        facts = facts.withColumn(key, F.coalesce(key, F.lit(UNKNOWN)))
    star["flights"] = publish("flights", facts.drop(*[column for *_, column in ROLES.values()]).hint("rebalance", LOAD), [LOAD])
    return star


def linked_facts(star: dict[str, DataFrame]) -> DataFrame:
    """How many facts link to each version of each role's dimension, the unknown member and idle versions included."""
    result = None
    for role, (dimension, key, _) in ROLES.items():
        counts = star["flights"].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("fact_rows"))
        rows = star[dimension].select("key", "code", VALID_FROM, VALID_TO).join(counts, "key", "left")
        rows = rows.select(F.lit(role).alias("role"), "code", VALID_FROM, VALID_TO, F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"))
        result = rows if result is None else result.unionByName(rows)
    return result


def run_gold_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The star over every load day of the raw folder: the facts linked to each dimension row."""
    star = publish_star(
        cleaning.silver_flights(spark, raw_dir),
        cleaning.silver_carriers(spark, raw_dir),
        cleaning.silver_planes(spark, raw_dir),
        cleaning.silver_airports(spark, raw_dir),
        scratch_dir(spark, "star"),
    )
    return linked_facts(star)


def _versions_sql(table: str, key: str, columns: list[str]) -> str:
    values, greatest = ", ".join(columns), ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return f"""
    SELECT code, valid_from, lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to FROM (
        SELECT {key} AS code, dw_load_date AS valid_from, row({values}) AS v,
               lag(row({values})) OVER (PARTITION BY {key} ORDER BY dw_load_date) AS before,
               row_number() OVER (PARTITION BY {key} ORDER BY dw_load_date) AS n
        FROM (SELECT * FROM ({table})
              QUALIFY row_number() OVER (PARTITION BY {key}, dw_load_date ORDER BY {greatest}) = 1)
    ) WHERE n = 1 OR v IS DISTINCT FROM before"""


# DuckDB SQL over the raw tables stating how many facts link to each version.
GOLD_STAR_SCHEMA_SQL = f"""
WITH airline AS ({_versions_sql(cleaning.CLEAN_CARRIERS_SQL, "Code", ["Description"])}),
aircraft AS ({_versions_sql(cleaning.CLEAN_PLANES_SQL, "tailnum", schemas.PLANE_ATTRIBUTES)}),
airport AS ({_versions_sql(cleaning.CLEAN_AIRPORTS_SQL, "Code", AIRPORT_COLUMNS)}),
versions AS (
    SELECT 'airline' AS role, * FROM airline UNION ALL SELECT 'aircraft', * FROM aircraft
    UNION ALL SELECT 'origin', * FROM airport UNION ALL SELECT 'destination', * FROM airport
),
facts AS (
    SELECT unnest(['airline', 'aircraft', 'origin', 'destination']) AS role,
           unnest([UniqueCarrier, TailNum, Origin, Dest]) AS code, dw_load_date
    FROM flight_legs
),
counts AS (
    SELECT role, code, dw_load_date, count(*) AS n FROM facts GROUP BY ALL
),
linked AS (
    SELECT c.role, v.code, v.valid_from, c.n
    FROM counts c LEFT JOIN versions v
      ON v.role = c.role AND v.code = c.code AND v.valid_from <= c.dw_load_date
     AND (v.valid_to IS NULL OR c.dw_load_date < v.valid_to)
)
SELECT v.role, v.code, v.valid_from, v.valid_to, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS fact_rows
FROM versions v LEFT JOIN linked l ON l.role = v.role AND l.code = v.code AND l.valid_from = v.valid_from
GROUP BY ALL
UNION ALL
SELECT r.role, NULL, NULL, NULL, CAST(coalesce(sum(l.n), 0) AS BIGINT)
FROM (SELECT unnest(['airline', 'aircraft', 'origin', 'destination']) AS role) r
LEFT JOIN linked l ON l.role = r.role AND l.code IS NULL
GROUP BY ALL
"""
