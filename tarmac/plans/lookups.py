"""Reports over the lookup dimensions: carriers, planes, airports, cancellation reasons, airlines.

These check what the accumulated lookups hold before the report joins to them: duplicate
and conflicting codes, renamed carriers, aircraft whose attributes drift between drops,
junk registry rows, and the snapshot each replace-on-load table currently shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import description_has_extra_parts
from tarmac.operators.dedupe import duplicate_keys
from tarmac.plans import cleaning, reporting
from tarmac.sources.readers import raw_table

LOAD = schemas.LOAD_DATE

# Registry tail numbers that mark junk rows, checked in this order.
SENTINEL_TAILNUM = "#Classification:"
HEADER_TAILNUM = "tailnum"


def _count_if(condition) -> F.Column:
    return F.count(F.when(condition, F.lit(1)))


def latest_snapshot(df: DataFrame, column: str = LOAD) -> DataFrame:
    """Rows of the latest load day of a replace-on-load table.

    The latest day is a one-row aggregate, so broadcasting it is bounded by construction.
    """
    latest = df.agg(F.max(column).alias("__latest"))
    return df.join(F.broadcast(latest), F.col(column) == F.col("__latest"), "inner").drop("__latest")


def carrier_duplicate_codes(carriers: DataFrame) -> DataFrame:
    """Carrier codes on more than one row of the accumulated carriers table, with their counts."""
    return duplicate_keys(carriers, ["Code"], "n")


def carrier_code_conflicts(carriers: DataFrame) -> DataFrame:
    """(code, load day) pairs whose rows carry two or more different names, NULL counted as a name."""
    grouped = carriers.groupBy("Code", LOAD).agg(
        (F.count_distinct("Description") + F.max(F.col("Description").isNull().cast("int"))).alias("n_names"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return grouped.where(F.col("n_names") >= 2).select("Code", LOAD, F.col("n_names").cast("long"), "n_rows")


def distinct_carriers(carriers: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs of the accumulated carriers table, ignoring the load day."""
    return carriers.select("Code", "Description").distinct()


def carrier_renames(carriers: DataFrame) -> DataFrame:
    """Names each carrier code gained (``added``) or lost (``removed``) against its previous load day.

    Built from joins over distinct (code, day, name) rows, so no group is ever collected.
    """
    names = carriers.select("Code", LOAD, "Description").distinct()
    days = names.select("Code", LOAD).distinct()
    by_code = F.lag(LOAD).over(Window.partitionBy("Code").orderBy(LOAD))
    steps = days.withColumn("prev_day", by_code).where(F.col("prev_day").isNotNull())

    cur = names.join(steps, ["Code", LOAD], "inner")
    prev = names.select(
        F.col("Code").alias("p_code"), F.col(LOAD).alias("p_day"), F.col("Description").alias("p_desc")
    )
    same_prev = (
        (cur["Code"] == prev["p_code"]) & (cur["prev_day"] == prev["p_day"]) & cur["Description"].eqNullSafe(prev["p_desc"])
    )
    added = cur.join(prev, same_prev, "left_anti").select("Code", LOAD, "Description", F.lit("added").alias("change"))

    was = steps.join(
        prev, (steps["Code"] == prev["p_code"]) & (steps["prev_day"] == prev["p_day"]), "inner"
    ).select("Code", LOAD, F.col("p_desc").alias("Description"))
    now = names.select(F.col("Code").alias("n_code"), F.col(LOAD).alias("n_day"), F.col("Description").alias("n_desc"))
    still = (was["Code"] == now["n_code"]) & (was[LOAD] == now["n_day"]) & was["Description"].eqNullSafe(now["n_desc"])
    removed = was.join(now, still, "left_anti").select("Code", LOAD, "Description", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def plane_attribute_changes(planes: DataFrame) -> DataFrame:
    """Tail numbers with two or more distinct attribute tuples across drops, and their first and last load."""
    attrs = schemas.PLANE_ATTRIBUTES
    tuples = planes.groupBy("tailnum", *attrs).agg(F.min(LOAD).alias("first"), F.max(LOAD).alias("last"))
    per_tail = tuples.groupBy("tailnum").agg(
        F.count(F.lit(1)).alias("versions"), F.min("first").alias("first_load"), F.max("last").alias("last_load")
    )
    return per_tail.where(F.col("versions") >= 2)


def plane_junk_rows(registry: DataFrame) -> DataFrame:
    """Raw registry rows per load day and reason: NULL tail, sentinel, header line, or extra copy of a row.

    A row takes the first reason that applies. Identical rows are first grouped with a count,
    so a repeated row costs one grouped row however often it was sent.
    """
    copies = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("copies"))
    tail = F.col("tailnum")
    reason = (
        F.when(tail.isNull(), F.lit("null_tailnum"))
        .when(tail == SENTINEL_TAILNUM, F.lit("sentinel"))
        .when(tail == HEADER_TAILNUM, F.lit("header_line"))
        .otherwise(F.lit("repeat"))
    )
    counted = copies.select(
        LOAD,
        reason.alias("reason"),
        F.when(reason == "repeat", F.col("copies") - 1).otherwise(F.col("copies")).alias("rows"),
    )
    return counted.groupBy(LOAD, "reason").agg(F.sum("rows").cast("long").alias("rows")).where(F.col("rows") > 0)


def airport_description_quality(airports: DataFrame) -> DataFrame:
    """Per load day: airports, and descriptions that are NULL, lack a country or name, or have extra parts."""
    described = F.col("Description").isNotNull()
    return airports.groupBy(LOAD).agg(
        F.count(F.lit(1)).alias("airports"),
        _count_if(~described).alias("null_description"),
        _count_if(described & F.col("Country").isNull()).alias("no_country"),
        _count_if(described & F.col("Airport_Name").isNull()).alias("no_name"),
        _count_if(description_has_extra_parts("Description")).alias("extra_parts"),
    )


def airline_directory(airlines: DataFrame) -> DataFrame:
    """Distinct airline entries of the flattened feed with first and last day seen, days and rows."""
    return airlines.groupBy("iata_code", "icao_code", "name").agg(
        F.min(LOAD).alias("first_seen"),
        F.max(LOAD).alias("last_seen"),
        F.count_distinct(LOAD).alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )


def airline_code_match(carriers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every airline code of the carrier lookup or the airline feed: who knows it, and whether the names agree.

    ``carriers`` has one row per ``Code``; ``feed`` is the landed feed, whose missing codes match nothing. Names are
    compared without regard to case and outer spaces.
    """
    entries = feed.select(F.inline("response")).where("iata_code is not null")
    named = entries.groupBy("iata_code").agg(F.sort_array(F.collect_set("name")).alias("names"))
    joined = carriers.select("Code", "Description").join(named, F.col("Code") == F.col("iata_code"), "full")

    def plain(name):
        return F.lower(F.trim(name))

    names = F.coalesce("names", F.array().cast("array<string>"))
    agrees = F.exists(names, lambda name: plain(name) == plain(F.col("Description")))
    return joined.select(
        F.coalesce("Code", "iata_code").alias("code"),
        F.when(F.col("iata_code").isNull(), "carriers").when(F.col("Code").isNull(), "feed").otherwise("both").alias("source"),
        F.col("Description").alias("carrier_name"),
        names.alias("feed_names"),
        F.when(F.col("Description").isNotNull() & (F.size(names) > 0), agrees).alias("same_name"),
    )


def run_airline_code_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    return airline_code_match(reporting.run_latest_carriers(spark, raw_dir), raw_table(spark, raw_dir, "airline_feed"))


def run_carrier_duplicate_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return carrier_duplicate_codes(cleaning.silver_carriers(spark, raw_dir))


def run_carrier_code_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return carrier_code_conflicts(cleaning.silver_carriers(spark, raw_dir))


def run_distinct_carriers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distinct_carriers(cleaning.silver_carriers(spark, raw_dir))


def run_carrier_renames(spark: SparkSession, raw_dir: str) -> DataFrame:
    return carrier_renames(cleaning.silver_carriers(spark, raw_dir))


def run_plane_attribute_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return plane_attribute_changes(cleaning.silver_planes(spark, raw_dir))


def run_plane_junk_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return plane_junk_rows(raw_table(spark, raw_dir, "plane_registry"))


def run_airport_description_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return airport_description_quality(cleaning.silver_airports(spark, raw_dir))


def run_airport_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The airport lookup as its latest drop left it."""
    return latest_snapshot(cleaning.silver_airports(spark, raw_dir))


def run_cancellation_current(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cancellation lookup as its latest drop left it."""
    return latest_snapshot(cleaning.silver_cancellations(spark, raw_dir))


def run_airline_directory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return airline_directory(cleaning.silver_airlines(spark, raw_dir))


# DuckDB SQL over the raw tables stating what each lookup report returns; the tests compare
# the reports with it.
_CARRIERS = f"WITH carriers AS ({cleaning.CLEAN_CARRIERS_SQL})\n"

CARRIER_DUPLICATE_CODES_SQL = _CARRIERS + "SELECT Code, count(*) AS n FROM carriers GROUP BY Code HAVING count(*) > 1"

CARRIER_CODE_CONFLICTS_SQL = _CARRIERS + """
SELECT Code, dw_load_date,
       count(DISTINCT Description) + max(CASE WHEN Description IS NULL THEN 1 ELSE 0 END) AS n_names,
       count(*) AS n_rows
FROM carriers GROUP BY Code, dw_load_date
HAVING n_names >= 2
"""

DISTINCT_CARRIERS_SQL = _CARRIERS + "SELECT DISTINCT Code, Description FROM carriers"

CARRIER_RENAMES_SQL = _CARRIERS + """
, names AS (SELECT DISTINCT Code, dw_load_date, Description FROM carriers),
days AS (
    SELECT Code, dw_load_date, lag(dw_load_date) OVER (PARTITION BY Code ORDER BY dw_load_date) AS prev_day
    FROM (SELECT DISTINCT Code, dw_load_date FROM names)
)
SELECT n.Code, n.dw_load_date, n.Description, 'added' AS change
FROM names n JOIN days d USING (Code, dw_load_date)
WHERE d.prev_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM names p WHERE p.Code = n.Code AND p.dw_load_date = d.prev_day
                  AND p.Description IS NOT DISTINCT FROM n.Description)
UNION ALL
SELECT d.Code, d.dw_load_date, p.Description, 'removed' AS change
FROM days d JOIN names p ON p.Code = d.Code AND p.dw_load_date = d.prev_day
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.Code = d.Code AND n.dw_load_date = d.dw_load_date
                  AND n.Description IS NOT DISTINCT FROM p.Description)
"""

PLANE_ATTRIBUTE_CHANGES_SQL = f"""
WITH planes AS ({cleaning.CLEAN_PLANES_SQL})
SELECT tailnum, count(*) AS versions, min(first_load) AS first_load, max(last_load) AS last_load
FROM (
    SELECT tailnum, type, manufacturer, issue_date, model, status, aircraft_type, engine_type,
           min(dw_load_date) AS first_load, max(dw_load_date) AS last_load
    FROM planes GROUP BY ALL
)
GROUP BY tailnum HAVING count(*) >= 2
"""

PLANE_JUNK_ROWS_SQL = """
WITH copies AS (
    SELECT tailnum, dw_load_date, count(*) AS copies FROM plane_registry
    GROUP BY tailnum, type, manufacturer, issue_date, model, status, aircraft_type, engine_type, year, dw_load_date
),
reasons AS (
    SELECT dw_load_date,
           CASE WHEN tailnum IS NULL THEN 'null_tailnum' WHEN tailnum = '#Classification:' THEN 'sentinel'
                WHEN tailnum = 'tailnum' THEN 'header_line' ELSE 'repeat' END AS reason,
           copies
    FROM copies
)
SELECT dw_load_date, reason, sum(CASE WHEN reason = 'repeat' THEN copies - 1 ELSE copies END) AS rows
FROM reasons GROUP BY ALL
HAVING rows > 0
"""

AIRPORT_DESCRIPTION_QUALITY_SQL = f"""
WITH airports AS ({cleaning.CLEAN_AIRPORTS_SQL})
SELECT dw_load_date, count(*) AS airports,
       count(*) FILTER (WHERE Description IS NULL) AS null_description,
       count(*) FILTER (WHERE Description IS NOT NULL AND Country IS NULL) AS no_country,
       count(*) FILTER (WHERE Description IS NOT NULL AND Airport_Name IS NULL) AS no_name,
       count(*) FILTER (WHERE len(string_split(Description, ':')) > 2
                           OR len(string_split(string_split(Description, ':')[1], ',')) > 2) AS extra_parts
FROM airports GROUP BY dw_load_date
"""

AIRPORT_CURRENT_SQL = f"""
SELECT * FROM ({cleaning.CLEAN_AIRPORTS_SQL}) WHERE dw_load_date = (SELECT max(dw_load_date) FROM airport_codes)
"""

CANCELLATION_CURRENT_SQL = f"""
SELECT * FROM ({cleaning.CLEAN_CANCELLATIONS_SQL}) WHERE dw_load_date = (SELECT max(dw_load_date) FROM cancel_reasons)
"""

AIRLINE_DIRECTORY_SQL = f"""
SELECT iata_code, icao_code, name, min(dw_load_date) AS first_seen, max(dw_load_date) AS last_seen,
       count(DISTINCT dw_load_date) AS days, count(*) AS rows
FROM ({cleaning.CLEAN_AIRLINES_SQL})
GROUP BY iata_code, icao_code, name
"""

AIRLINE_CODE_MATCH_SQL = f"""
WITH carriers AS ({reporting.LATEST_CARRIERS_SQL}),
feed AS (
    SELECT e.iata_code AS code, coalesce(list_sort(list(DISTINCT e.name) FILTER (WHERE e.name IS NOT NULL)), []) AS names
    FROM (SELECT unnest(response) AS e FROM airline_feed) WHERE e.iata_code IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.Code, f.code) AS code,
       CASE WHEN f.code IS NULL THEN 'carriers' WHEN c.Code IS NULL THEN 'feed' ELSE 'both' END AS source,
       c.Description AS carrier_name, coalesce(f.names, []) AS feed_names,
       CASE WHEN c.Description IS NOT NULL AND len(f.names) > 0
            THEN list_contains(list_transform(f.names, lambda n: lower(trim(n))), lower(trim(c.Description))) END AS same_name
FROM carriers c FULL JOIN feed f ON f.code = c.Code
"""
