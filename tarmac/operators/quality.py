"""Load quality checks: commit history summaries and the row-volume gate.

A table's commit history (one row per commit: table, version, timestamp, operation and
metrics) is tiny next to the data it describes, so every check here is a window or an
aggregation over it partitioned by table. The volume gate needs the previous *accepted*
load, which depends on every earlier decision; that recurrence runs per table with
a built-in aggregate over the per-load counts (one entry per load, never the data itself).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import utc_epoch_day

WRITE = "WRITE"
MERGE = "MERGE"
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
DEFAULT_MAX_GROWTH_PCT = 10.0  # a load more than 10% larger than the previous accepted one is rejected


class VolumeCheckError(RuntimeError):
    """A load changed volume beyond the allowed percentage."""


def unique_commits(history: DataFrame) -> DataFrame:
    """One row per (table, version); copies of a commit row collapse."""
    return history.dropDuplicates(["table_name", "version"])


def output_rows(metrics: str = "operation_metrics") -> Column:
    """Rows a commit wrote, from its metrics map; NULL when absent or not a number."""
    return F.try_element_at(F.col(metrics), F.lit("numOutputRows")).try_cast("long")


def write_commits(history: DataFrame) -> DataFrame:
    """WRITE commits with the number of rows each wrote."""
    return (
        unique_commits(history)
        .where(F.col("operation") == WRITE)
        .select("table_name", "version", "commit_ts", output_rows().alias("row_count"))
    )


def latest_load(history: DataFrame) -> DataFrame:
    """Per table, its newest WRITE commit and the rows that write produced."""
    newest = F.max(F.struct("version", "commit_ts", "row_count")).alias("w")
    return (
        write_commits(history)
        .groupBy("table_name")
        .agg(newest)
        .select("table_name", "w.version", "w.commit_ts", "w.row_count")
    )


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) * 100 / previous as a double; NULL for a NULL input or a zero previous."""
    return F.try_divide((current - previous).cast("double") * 100.0, previous.cast("double"))


def passes(
    current: Column, previous: Column, pct: Column, max_growth_pct: float, max_drop_pct: float | None
) -> Column:
    """Gate verdict for one load against its baseline.

    NULL when the current count is unknown; true for a first load, or when both counts are 0;
    false when growing from 0. Otherwise the change must not exceed ``max_growth_pct`` (exactly
    the limit passes); drops pass unless ``max_drop_pct`` is set and exceeded.
    """
    within = pct <= F.lit(max_growth_pct)
    if max_drop_pct is not None:
        within = within & (pct >= F.lit(-max_drop_pct))
    return (
        F.when(current.isNull(), F.lit(None).cast("boolean"))
        .when(previous.isNull(), F.lit(True))
        .when(previous == 0, current == 0)
        .otherwise(within)
    )


def volume_check(
    history: DataFrame, max_growth_pct: float = DEFAULT_MAX_GROWTH_PCT, max_drop_pct: float | None = None
) -> DataFrame:
    """Each WRITE commit compared with the same table's previous WRITE commit."""
    writes = write_commits(history)
    previous = F.lag("row_count").over(Window.partitionBy("table_name").orderBy("version"))
    with_prev = writes.withColumn("previous_count", previous)
    pct = change_pct(F.col("row_count"), F.col("previous_count"))
    return with_prev.select(
        "table_name",
        "version",
        "row_count",
        "previous_count",
        pct.alias("change_pct"),
        passes(F.col("row_count"), F.col("previous_count"), pct, max_growth_pct, max_drop_pct).alias("passed"),
    )


def history_write_gaps(history: DataFrame, operations=(WRITE, MERGE)) -> DataFrame:
    """Consecutive data commits (WRITE or MERGE) per table: calendar days between them and other commits in between.

    ``days_between`` compares UTC dates, whatever the session time zone. Other commits are
    counted with a running total over all commits, so no pair needs a join.
    """
    commits = unique_commits(history)
    is_data = F.col("operation").isin(*operations)
    by_version = Window.partitionBy("table_name").orderBy("version")
    running = by_version.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = commits.select(
        "table_name",
        "version",
        "commit_ts",
        is_data.alias("is_data"),
        F.sum(F.when(is_data, F.lit(0)).otherwise(F.lit(1))).over(running).alias("others_so_far"),
    )
    data = counted.where("is_data")
    nxt = Window.partitionBy("table_name").orderBy("version")
    paired = data.select(
        "table_name",
        F.col("version").alias("from_version"),
        F.lead("version").over(nxt).alias("to_version"),
        (utc_epoch_day(F.lead("commit_ts").over(nxt)) - utc_epoch_day("commit_ts")).cast("int").alias("days_between"),
        (F.lead("others_so_far").over(nxt) - F.col("others_so_far")).cast("long").alias("other_commits"),
    )
    return paired.where(F.col("to_version").isNotNull())


def judge_load(
    baseline: int | None,
    current: int | None,
    max_growth_pct: float = DEFAULT_MAX_GROWTH_PCT,
    max_drop_pct: float | None = None,
) -> tuple[bool, float | None]:
    """One gate decision: ``(accepted, change_pct)`` for a load of ``current`` rows after ``baseline``.

    The first load (no baseline) passes; from 0 rows only another 0 passes; otherwise the change
    must not exceed ``max_growth_pct`` (exactly the limit passes) and, if set, ``max_drop_pct``.
    """
    if baseline is None:
        return True, None
    if current is None:
        return False, None
    if baseline == 0:
        return current == 0, None
    pct = (current - baseline) * 100.0 / baseline
    return pct <= max_growth_pct and (max_drop_pct is None or pct >= -max_drop_pct), pct


def gate_loads(
    counts: DataFrame,
    keys: list[str],
    order_col: str,
    count_col: str = "row_count",
    max_growth_pct: float = DEFAULT_MAX_GROWTH_PCT,
    max_drop_pct: float | None = None,
    start_baseline: int | None = None,
) -> DataFrame:
    """Judges each load (one row per ``keys`` and ``order_col``) against the previous accepted load.

    ``previous_count`` is the latest earlier accepted count (``start_baseline`` before the
    first load, NULL by default); ``change_pct`` follows ``change_pct``. A rejected load never
    becomes a baseline. Each table's (``keys``) per-load counts, one small entry per load, are
    folded in order of ``order_col`` by a built-in aggregate; the loaded rows take no part.
    """
    fields = {f.name: f.dataType.simpleString() for f in counts.select(order_col).schema.fields}
    verdict = f"`{order_col}`:{fields[order_col]},row_count:bigint,previous_count:bigint,change_pct:double,status:string"

    def judge(state, load):
        baseline, count = state["baseline"], load["row_count"]
        pct = F.when(baseline != 0, (count - baseline) * F.lit(100.0) / baseline)
        fits = pct <= max_growth_pct
        if max_drop_pct is not None:
            fits = fits & (pct >= -max_drop_pct)
        passed = F.when(baseline.isNull(), True).when(count.isNull(), False).when(baseline == 0, count == 0).otherwise(fits)
        row = F.struct(
            load[order_col].alias(order_col),
            count.alias("row_count"),
            baseline.alias("previous_count"),
            pct.alias("change_pct"),
            F.when(passed, ACCEPTED).otherwise(REJECTED).alias("status"),
        )
        return F.struct(
            F.when(passed, count).otherwise(baseline).alias("baseline"), F.concat(state["verdicts"], F.array(row)).alias("verdicts")
        )

    start = F.struct(
        F.lit(start_baseline).cast("bigint").alias("baseline"), F.array().cast(f"array<struct<{verdict}>>").alias("verdicts")
    )
    loads = F.array_sort(F.collect_list(F.struct(order_col, F.col(count_col).cast("bigint").alias("row_count"))))
    judged = counts.groupBy(*keys).agg(loads.alias("loads")).select(*keys, F.aggregate("loads", start, judge)["verdicts"].alias("verdicts"))
    return judged.select(*keys, F.inline("verdicts"))


def enforce(verdicts: DataFrame, status_col: str = "status", pct_col: str = "change_pct") -> None:
    """Raises ``VolumeCheckError`` naming the percentage of the first rejected load, if any."""
    bad = verdicts.where(F.col(status_col) == REJECTED).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        pct = row.get(pct_col)
        shown = "n/a (growth from zero rows)" if pct is None else f"{pct:.2f}%"
        raise VolumeCheckError(f"row volume check failed: change of {shown} exceeds the allowed limit ({row})")
