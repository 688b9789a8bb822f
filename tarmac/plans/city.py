"""City dimension: type-2 history, current-state upserts and load validation.

The weekly city extracts hold a subset of the cities each; a missing city is not deleted.
Every report here is computed for all loads in one pass (see ``tarmac.operators.changes``):
the rows are shuffled once by city id, and every window and aggregation after that reuses
the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import changes
from tarmac.sources.readers import raw_table

KEYS = [schemas.CITY_KEY]
TRACKED = schemas.CITY_TRACKED
AS_OF = dt.date(2024, 4, 15)


def city_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_table(spark, raw_dir, "city_loads")


def scd2_city(loads: DataFrame) -> DataFrame:
    """Final type-2 history of every city: one row per version, ``is_active`` 1 on the current one."""
    return changes.scd2_history(loads, KEYS, TRACKED)


def city_change_classes(loads: DataFrame) -> DataFrame:
    """Each (city, load) classified as new, changed or unchanged, with the changed columns."""
    classes = changes.change_classes(loads, KEYS, TRACKED)
    return classes.select("id", schemas.LOAD_DATE, "change", "changed_columns")


def city_version_timeline(history: DataFrame) -> DataFrame:
    """Each type-2 version with the day it became valid and the day the next version replaced it (NULL if current)."""
    by_id = Window.partitionBy(*KEYS).orderBy(schemas.LOAD_DATE)
    return history.select(
        *KEYS,
        *TRACKED,
        F.col(schemas.LOAD_DATE).alias("valid_from"),
        F.lead(schemas.LOAD_DATE).over(by_id).alias("valid_to"),
        changes.ACTIVE,
    )


def city_change_sets(loads: DataFrame) -> DataFrame:
    """The change set each load stages before its merge: inserts (new ids) and updates (changed ids), flagged active.

    Inserts and updates are joined by column name, duplicates kept; both come from the same
    classification, so the input is shuffled once.
    """
    classes = changes.change_classes(loads, KEYS, TRACKED)
    columns = [*KEYS, *TRACKED, F.lit(1).cast("int").alias(changes.ACTIVE), schemas.LOAD_DATE]
    inserts = classes.where(F.col("change") == "new").select(*columns)
    updates = classes.where(F.col("change") == "changed").select(*columns)
    return inserts.unionByName(updates)


def city_upsert(loads: DataFrame) -> DataFrame:
    """Current city table after upserting every load in date order: latest values, first and last load day."""
    return changes.latest_state(loads, KEYS, TRACKED)


def new_city_keys(loads: DataFrame) -> DataFrame:
    """Each city id on the first load that contained it, with its name in that load."""
    first = F.min(F.struct(F.col(schemas.LOAD_DATE), F.col("name"))).alias("first")
    return (
        loads.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(first)
        .select("id", F.col(f"first.{schemas.LOAD_DATE}").alias("first_load"), F.col("first.name").alias("name"))
    )


def city_as_of(history: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The version of each city that was active on ``as_of``, with the day it became valid."""
    latest = F.max(F.struct(F.col(schemas.LOAD_DATE), *[F.col(c) for c in TRACKED])).alias("v")
    return (
        history.where(F.col(schemas.LOAD_DATE) <= F.lit(as_of))
        .groupBy("id")
        .agg(latest)
        .select("id", *[F.col(f"v.{c}").alias(c) for c in TRACKED], F.col(f"v.{schemas.LOAD_DATE}").alias("valid_from"))
    )


def city_load_validation(loads: DataFrame) -> DataFrame:
    """Per load: rows, distinct ids, NULL ids, repeated rows and ids with conflicting rows."""
    columns = [schemas.LOAD_DATE, *KEYS, *TRACKED]
    copies = loads.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = copies.groupBy(schemas.LOAD_DATE, "id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows")
    )
    per_day = per_id.groupBy(schemas.LOAD_DATE).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_ids"),
        (F.sum("rows") - F.sum("variants")).cast("long").alias("repeated_rows"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("variants") > 1), F.lit(1))).alias("conflicting_ids"),
    )
    return per_day.withColumn("valid", (F.col("null_ids") == 0) & (F.col("conflicting_ids") == 0))


def run_scd2_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scd2_city(city_loads(spark, raw_dir))


def run_city_change_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_change_classes(city_loads(spark, raw_dir))


def run_city_version_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_version_timeline(scd2_city(city_loads(spark, raw_dir)))


def run_city_change_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_change_sets(city_loads(spark, raw_dir))


def run_city_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_upsert(city_loads(spark, raw_dir))


def run_new_city_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return new_city_keys(city_loads(spark, raw_dir))


def run_city_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_as_of(scd2_city(city_loads(spark, raw_dir)))


def run_city_load_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return city_load_validation(city_loads(spark, raw_dir))


# DuckDB SQL over the raw tables stating what each city report returns; the tests compare the
# reports with it and with the load-by-load operators.
_DIFFERS = " OR ".join(f"p_{c} IS DISTINCT FROM {c}" for c in TRACKED)
_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in TRACKED)

_CLASSES_CTE = f"""
WITH d AS (SELECT DISTINCT id, name, countrycode, district, population, dw_load_date FROM city_loads),
c AS (
    SELECT *, lag(dw_load_date) OVER w AS prev_date, {_LAGS}
    FROM d WINDOW w AS (PARTITION BY id ORDER BY dw_load_date)
)
"""

SCD2_CITY_SQL = _CLASSES_CTE + f"""
, v AS (SELECT * FROM c WHERE prev_date IS NULL OR {_DIFFERS})
SELECT id, name, countrycode, district, population,
       CAST(CASE WHEN lead(dw_load_date) OVER (PARTITION BY id ORDER BY dw_load_date) IS NULL THEN 1 ELSE 0 END
            AS INTEGER) AS is_active,
       dw_load_date
FROM v
"""

CITY_CHANGE_CLASSES_SQL = _CLASSES_CTE + f"""
SELECT id, dw_load_date,
       CASE WHEN prev_date IS NULL THEN 'new' WHEN {_DIFFERS} THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN prev_date IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{", ".join(f"CASE WHEN p_{c} IS DISTINCT FROM {c} THEN '{c}' END" for c in TRACKED)}],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM c
"""

CITY_VERSION_TIMELINE_SQL = f"""
SELECT id, name, countrycode, district, population, dw_load_date AS valid_from,
       lead(dw_load_date) OVER (PARTITION BY id ORDER BY dw_load_date) AS valid_to, is_active
FROM ({SCD2_CITY_SQL})
"""

CITY_CHANGE_SETS_SQL = _CLASSES_CTE + f"""
SELECT id, name, countrycode, district, population, 1 AS is_active, dw_load_date
FROM c WHERE prev_date IS NULL OR {_DIFFERS}
"""

CITY_UPSERT_SQL = """
SELECT id, name, countrycode, district, population, created_on, dw_load_date AS updated_on
FROM (SELECT *, min(dw_load_date) OVER (PARTITION BY id) AS created_on FROM city_loads)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dw_load_date DESC) = 1
"""

NEW_CITY_KEYS_SQL = """
SELECT id, dw_load_date AS first_load, name
FROM city_loads
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dw_load_date, name NULLS FIRST) = 1
"""

CITY_AS_OF_SQL = f"""
SELECT id, name, countrycode, district, population, dw_load_date AS valid_from
FROM ({SCD2_CITY_SQL})
WHERE dw_load_date <= DATE '{AS_OF.isoformat()}'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dw_load_date DESC) = 1
"""

CITY_LOAD_VALIDATION_SQL = """
WITH variants AS (
    SELECT dw_load_date, id, count(*) AS variants
    FROM (SELECT DISTINCT * FROM city_loads) GROUP BY dw_load_date, id
),
per_day AS (
    SELECT dw_load_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
           count(*) FILTER (WHERE id IS NULL) AS null_ids
    FROM city_loads GROUP BY dw_load_date
),
distinct_rows AS (SELECT dw_load_date, count(*) AS n FROM (SELECT DISTINCT * FROM city_loads) GROUP BY dw_load_date),
conflicts AS (
    SELECT dw_load_date, count(*) FILTER (WHERE id IS NOT NULL AND variants > 1) AS conflicting_ids
    FROM variants GROUP BY dw_load_date
)
SELECT p.dw_load_date, p.rows, p.distinct_ids, p.null_ids, p.rows - d.n AS repeated_rows, c.conflicting_ids,
       p.null_ids = 0 AND c.conflicting_ids = 0 AS valid
FROM per_day p JOIN distinct_rows d USING (dw_load_date) JOIN conflicts c USING (dw_load_date)
"""
