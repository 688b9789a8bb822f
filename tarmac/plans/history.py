"""Commit-history checks and the flights volume gate, as queries over a raw table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import quality
from tarmac.sources.readers import raw_table


def daily_flight_counts(raw_flights: DataFrame) -> DataFrame:
    """Rows per load day of the raw flights feed, repeats included."""
    return raw_flights.groupBy(schemas.LOAD_DATE).agg(F.count(F.lit(1)).alias("row_count"))


def flights_volume_gate(raw_flights: DataFrame, max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT) -> DataFrame:
    """Each load day judged in date order against the previous accepted day; rejected days never become a baseline."""
    counts = daily_flight_counts(raw_flights).withColumn("table_name", F.lit("flights"))
    verdicts = quality.gate_loads(counts, ["table_name"], schemas.LOAD_DATE, "row_count", max_growth_pct)
    return verdicts.select(schemas.LOAD_DATE, "row_count", "previous_count", "change_pct", "status")


def run_latest_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.latest_load(raw_table(spark, raw_dir, "table_history"))


def run_volume_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.volume_check(raw_table(spark, raw_dir, "table_history"))


def run_history_write_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.history_write_gaps(raw_table(spark, raw_dir, "table_history"))


def run_flights_volume_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return flights_volume_gate(raw_table(spark, raw_dir, "flight_legs"))


# DuckDB SQL over the raw tables stating what the history checks return; the tests compare the
# checks with it. The volume gate is a recurrence and is tested against a plain Python loop.
_ROWS = "TRY_CAST(operation_metrics['numOutputRows'] AS BIGINT)"

LATEST_LOAD_SQL = f"""
SELECT table_name, version, commit_ts, {_ROWS} AS row_count
FROM table_history WHERE operation = 'WRITE'
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY version DESC) = 1
"""

VOLUME_CHECK_SQL = f"""
WITH w AS (
    SELECT table_name, version, {_ROWS} AS row_count FROM table_history WHERE operation = 'WRITE'
),
p AS (SELECT *, lag(row_count) OVER (PARTITION BY table_name ORDER BY version) AS previous_count FROM w),
c AS (
    SELECT *, CASE WHEN previous_count IS NULL OR previous_count = 0 OR row_count IS NULL THEN NULL
                   ELSE (row_count - previous_count) * 100.0 / previous_count END AS change_pct
    FROM p
)
SELECT table_name, version, row_count, previous_count, CAST(change_pct AS DOUBLE) AS change_pct,
       CASE WHEN row_count IS NULL THEN NULL
            WHEN previous_count IS NULL THEN TRUE
            WHEN previous_count = 0 THEN row_count = 0
            ELSE change_pct <= 10 END AS passed
FROM c
"""

HISTORY_WRITE_GAPS_SQL = """
WITH c AS (
    SELECT table_name, version, commit_ts, operation IN ('WRITE', 'MERGE') AS is_data FROM table_history
),
pairs AS (
    SELECT table_name, version AS from_version, commit_ts AS from_ts,
           lead(version) OVER (PARTITION BY table_name ORDER BY version) AS to_version,
           lead(commit_ts) OVER (PARTITION BY table_name ORDER BY version) AS to_ts
    FROM c WHERE is_data
)
SELECT p.table_name, p.from_version, p.to_version,
       CAST(date_diff('day', CAST(timezone('UTC', p.from_ts) AS DATE), CAST(timezone('UTC', p.to_ts) AS DATE)) AS INTEGER)
           AS days_between,
       (SELECT count(*) FROM c WHERE c.table_name = p.table_name AND NOT c.is_data
          AND c.version > p.from_version AND c.version < p.to_version) AS other_commits
FROM pairs p WHERE p.to_version IS NOT NULL
"""
