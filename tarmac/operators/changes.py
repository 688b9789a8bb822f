"""Change capture over keyed batches: validation, upserts and type-2 history.

Two forms of each operation are offered:

- *Incremental* (``detect_changes``, ``scd2_merge``, ``upsert``): apply one batch to the
  stored table, as the daily job does. The result is always written to a new folder, never
  over the table it was computed from.
- *Bulk* (``scd2_history``, ``change_classes``, ``latest_state``): the table that applying
  every batch in date order would leave, computed in one pass. All batches are shuffled once by
  key; every window afterwards reuses that partitioning, so no loop over dates runs on the
  driver and lineage does not grow with the number of batches.

Both forms follow the same rules: identical rows within a batch count once; a batch with a
NULL key, or two different rows for one key, fails the job; NULL equals NULL when comparing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.compare import changed_columns, differs

ACTIVE = "is_active"


def _fail_when(condition: Column, message: str) -> Column:
    """A filter predicate that is true, except that it fails the job where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True))


def validated_batch(batch: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Distinct rows of one batch, failing on a NULL key or on two different rows for one key."""
    rows = batch.select(*keys, *columns).distinct()
    per_key = Window.partitionBy(*keys)
    checked = rows.withColumn("__variants", F.count(F.lit(1)).over(per_key))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        checked.where(_fail_when(null_key, f"batch holds a NULL key in {keys}"))
        .where(_fail_when(F.col("__variants") > 1, f"batch holds different rows for one key {keys}"))
        .drop("__variants")
    )


def _ordered_distinct(loads: DataFrame, keys: list[str], columns: list[str], date: str) -> DataFrame:
    """One row per (key, date, values), checked: fails on a NULL key or on conflicting rows of one load.

    Rows are shuffled by key once and sorted by (date, values), so copies sit next to each
    other and are dropped by comparing each row with the one before it.
    """
    by_key = Window.partitionBy(*keys).orderBy(date, *columns)
    lagged = loads.select(*keys, *columns, date).withColumns(
        {f"__prev_{c}": F.lag(c).over(by_key) for c in [date, *columns]}
    )
    prev = {c: F.col(f"__prev_{c}") for c in [date, *columns]}
    cur = {c: F.col(c) for c in [date, *columns]}
    same_date = prev[date].eqNullSafe(cur[date])
    flagged = lagged.withColumns(
        {"__copy": same_date & ~differs(prev, cur, columns), "__conflict": same_date & differs(prev, cur, columns)}
    ).drop(*[f"__prev_{c}" for c in [date, *columns]])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        flagged.where(_fail_when(null_key, f"a load holds a NULL key in {keys}"))
        .where(_fail_when(F.col("__conflict"), f"a load holds different rows for one key {keys}"))
        .where(~F.col("__copy"))
        .drop("__copy", "__conflict")
    )


def change_classes(loads: DataFrame, keys: list[str], columns: list[str], date: str = "dw_load_date") -> DataFrame:
    """Every (key, load) classified as ``new``, ``changed`` or ``unchanged`` against the key's active version.

    The active version before a load always holds the values of the latest earlier load that
    contained the key, so each row is compared with its predecessor in load order.
    ``changed_columns`` lists the differing columns in order (empty unless changed).
    """
    rows = _ordered_distinct(loads, keys, columns, date)
    by_key = Window.partitionBy(*keys).orderBy(date)
    prev = {c: F.lag(c).over(by_key) for c in columns}
    cur = {c: F.col(c) for c in columns}
    first = F.lag(date).over(by_key).isNull()
    diff = changed_columns(prev, cur, columns)
    return rows.select(
        *keys,
        *columns,
        date,
        F.when(first, F.lit("new")).when(F.size(diff) > 0, F.lit("changed")).otherwise(F.lit("unchanged")).alias("change"),
        F.when(first, F.array().cast("array<string>")).otherwise(diff).alias("changed_columns"),
    )


def scd2_history(
    loads: DataFrame, keys: list[str], columns: list[str], date: str = "dw_load_date", flag: str = ACTIVE
) -> DataFrame:
    """Type-2 history that applying every load in ascending date order to an empty table leaves.

    A version starts at a key's first load and at every load whose values differ from the
    previous load holding the key; it is dated with that load. The last version of a key is
    active (``flag`` 1), the others retired (0). Keys absent from a load are left as they are.
    """
    classes = change_classes(loads, keys, columns, date)
    versions = classes.where(F.col("change") != "unchanged")
    by_key = Window.partitionBy(*keys).orderBy(date)
    active = F.when(F.lead(date).over(by_key).isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return versions.select(*keys, *columns, active.alias(flag), date)


def latest_state(
    loads: DataFrame,
    keys: list[str],
    columns: list[str],
    date: str = "dw_load_date",
    created: str = "created_on",
    updated: str = "updated_on",
) -> DataFrame:
    """The table that upserting every load in date order into an empty table leaves.

    One row per key with the values of the latest load holding it; ``created`` is the key's
    first load day and ``updated`` its latest.
    """
    rows = _ordered_distinct(loads, keys, columns, date)
    latest = F.max(F.struct(F.col(date), *[F.col(c) for c in columns])).alias("__latest")
    grouped = rows.groupBy(*keys).agg(latest, F.min(date).alias(created))
    return grouped.select(
        *keys,
        *[F.col(f"__latest.{c}").alias(c) for c in columns],
        created,
        F.col(f"__latest.{date}").alias(updated),
    )


def detect_changes(
    active: DataFrame, batch: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Pairs each validated batch row with the stored active row of its key and classifies it.

    Returns the batch columns plus ``change`` (``new``, ``changed`` or ``unchanged``) and
    ``changed_columns``. The join is an ordinary shuffle join on the key: both sides grow with
    the data, so neither is broadcast.
    """
    source = validated_batch(batch, keys, columns)
    stored = active.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in columns], F.lit(True).alias("__t_present"))
    joined = source.join(stored, keys, "left")
    t = {c: F.col(f"__t_{c}") for c in columns}
    s = {c: F.col(c) for c in columns}
    diff = changed_columns(t, s, columns)
    matched = F.col("__t_present").isNotNull()
    return joined.select(
        *keys,
        *columns,
        F.when(~matched, F.lit("new")).when(F.size(diff) > 0, F.lit("changed")).otherwise(F.lit("unchanged")).alias("change"),
        F.when(matched, diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def new_rows(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key the target does not hold yet."""
    return source.join(target.select(*keys), keys, "left_anti")


def scd2_merge(
    history: DataFrame,
    changes: DataFrame,
    keys: list[str],
    columns: list[str],
    load_date: dt.date,
    date: str = "dw_load_date",
    flag: str = ACTIVE,
) -> DataFrame:
    """Merges a change set (new and changed rows) into a type-2 history.

    The active row of each changed key is retired and keeps its own date; every change row
    is inserted active, dated ``load_date``. Retired rows and untouched keys pass through.
    Only active rows are matched, so history is never overwritten or reactivated.
    """
    retired_before = history.where(F.col(flag) == 0).select(*keys, *columns, flag, date)
    active = history.where(F.col(flag) == 1).select(*keys, *columns, date, F.lit(True).alias("__t"))
    incoming = changes.select(
        *keys, *[F.col(c).alias(f"__s_{c}") for c in columns], F.lit(True).alias("__s")
    )
    joined = active.join(incoming, keys, "full")
    stored_row = F.struct(
        *[F.col(k) for k in keys],
        *[F.col(c).alias(c) for c in columns],
        F.when(F.col("__s").isNotNull(), F.lit(0)).otherwise(F.lit(1)).cast("int").alias(flag),
        F.col(date).alias(date),
    )
    new_row = F.struct(
        *[F.col(k) for k in keys],
        *[F.col(f"__s_{c}").alias(c) for c in columns],
        F.lit(1).cast("int").alias(flag),
        F.lit(load_date).alias(date),
    )
    rows = F.array_compact(F.array(F.when(F.col("__t").isNotNull(), stored_row), F.when(F.col("__s").isNotNull(), new_row)))
    merged = joined.select(F.explode(rows).alias("__row")).select("__row.*")
    return retired_before.unionByName(merged)


def merge_state(
    stored: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    columns: list[str],
    created: str = "created_on",
    updated: str = "updated_on",
) -> DataFrame:
    """Merges a current-state table into another by key, the later ``updated`` day winning.

    Both sides hold one row per key with ``created`` and ``updated`` days (``latest_state``
    output). A key present on both sides takes every value (NULL included) of the side updated
    later, and the earlier ``created`` day; re-merging rows already merged changes nothing.
    Different rows of one key for the same day are an error, as they are within one load.
    """
    s = incoming.select(
        *keys, *[F.col(c).alias(f"__s_{c}") for c in columns], F.col(created).alias("__s_created"), F.col(updated).alias("__s_updated")
    )
    joined = stored.select(*keys, *columns, created, updated).join(s, keys, "full")
    same = F.struct(*columns).eqNullSafe(F.struct(*[F.col(f"__s_{c}").alias(c) for c in columns]))
    message = F.concat(F.lit("conflicting rows for key "), F.to_json(F.struct(*keys)), F.lit(" in the load of "), F.col(updated))
    take = (
        F.when((F.col("__s_updated") == F.col(updated)) & ~same, F.raise_error(message).cast("boolean"))
        .otherwise(F.col("__s_updated").isNotNull() & (F.col(updated).isNull() | (F.col("__s_updated") >= F.col(updated))))
    )
    return joined.select(
        *keys,
        *[F.when(take, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        F.least(F.col(created), F.col("__s_created")).alias(created),
        F.when(take, F.col("__s_updated")).otherwise(F.col(updated)).alias(updated),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    columns: list[str],
    load_date: dt.date,
    created: str = "created_on",
    updated: str = "updated_on",
) -> DataFrame:
    """Updates matched keys with every incoming value (NULL included), inserts new keys, deletes nothing.

    Values are picked by a source-present marker rather than ``coalesce``, so an update to NULL
    survives. ``created`` keeps the first day a key was loaded; ``updated`` is ``load_date`` for
    the keys in ``source``.
    """
    src = validated_batch(source, keys, columns)
    incoming = src.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in columns], F.lit(True).alias("__s"))
    stored = target.select(*keys, *columns, created, updated)
    joined = stored.join(incoming, keys, "full")
    present = F.col("__s").isNotNull()
    return joined.select(
        *keys,
        *[F.when(present, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        F.coalesce(F.col(created), F.lit(load_date)).alias(created),
        F.when(present, F.lit(load_date)).otherwise(F.col(updated)).alias(updated),
    )
