"""Row reduction: whole-row de-duplication, latest row per key, duplicate-key reports.

All but ``meet_equal_rows`` are aggregations with a map-side partial step: each task first reduces
its own rows to one per key, so a key holding a large share of the input still ships only one row
per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows that one task groups whole, at most on average.
ROWS_TOGETHER = 2_000_000


def distinct_rows(df: DataFrame, ignore: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Collapses identical rows (NULL equal to NULL), optionally ignoring some columns first."""
    return df.drop(*ignore).distinct()


def meet_equal_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` dealt over tasks so that rows equal in ``columns`` meet, ready to be grouped by all of them.

    For wide rows of which few repeat. Grouped where they are read, they would fill a task's memory with nearly
    its whole file split and hardly get fewer. Dealt first, a task holds one shuffle partition. Large tables get more
    partitions than the session's usual number, so that a task's memory does not grow with the table. For
    this, the rows are counted first.
    """
    needed = -(-df.count() // ROWS_TOGETHER)
    if needed <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*columns)
    return df.repartition(needed, *columns)


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the row that is greatest on ``order_by`` compared left to right, NULL lowest.

    Every other column comes from that same row. Computed as ``max(struct(order_by..., rest...))``
    per key, one aggregation with a partial step, instead of a window that would sort every row.
    Rows greatest on ``order_by`` and differing elsewhere are broken by the remaining columns.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ranked = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("__latest")
    source = df
    if drop_null_keys:
        for k in keys:
            source = source.where(F.col(k).isNotNull())
    reduced = source.groupBy(*keys).agg(ranked)
    return reduced.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "n") -> DataFrame:
    """Keys that occur on more than one row, with their row counts; a NULL key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
