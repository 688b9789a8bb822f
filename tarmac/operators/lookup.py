"""Enrichment joins of a large fact with a dimension that holds one row per key.

A dimension is broadcast only after its size has been checked: the rows are counted and
multiplied by a per-type width estimate, and only a side under ``max_bytes`` gets the
broadcast hint. A larger dimension is joined by a salted shuffle join instead: NULL keys and
known hot keys (for example a placeholder tail number) are spread over several tasks rather
than sent to one, and adaptive execution splits any other partition a hot key makes large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.dedupe import latest_per_key

# Broadcast budget per dimension. Every executor holds a copy, so this stays far below
# executor memory even when several lookups run in one stage.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Assumed in-memory width of a value of each type, used to bound a dimension's size.
_TYPE_BYTES = {
    T.StringType: 48,
    T.IntegerType: 4,
    T.LongType: 8,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DoubleType: 8,
    T.BooleanType: 1,
}


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough upper estimate of the bytes one row of ``schema`` takes in a broadcast table."""
    total = 16
    for field in schema.fields:
        total += 8 + _TYPE_BYTES.get(type(field.dataType), 64)
    return total


def broadcast_if_small(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Returns ``(dim, hinted)``: ``dim`` with a broadcast hint when its checked size fits ``max_bytes``.

    The check counts the dimension's rows, a job over the dimension only.
    """
    rows = dim.count()
    fits = rows * estimated_row_bytes(dim.schema) <= max_bytes
    return (F.broadcast(dim) if fits else dim), fits


DEFAULT_SALT_BUCKETS = 32

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def lookup_versions(drops: DataFrame, key: str, columns: list[str], day: str = "dw_load_date") -> DataFrame:
    """What a lookup that is sent again and again said about each key, and from which day to which.

    One row per key and run of drops that give it the same values: ``key``, ``columns``, ``valid_from`` (the run's first
    drop) and ``valid_to`` (the drop that changed them, NULL while they hold). A drop without the key
    changes nothing. Of a key's rows within one drop the greatest counts; rows without a key are left out.
    """
    per_drop = latest_per_key(drops.select(key, *columns, day), [key, day], columns)
    by_day = Window.partitionBy(key).orderBy(day)
    values = F.struct(*columns)
    starts = per_drop.withColumn("__same", F.lag(values).over(by_day).eqNullSafe(values)).where("not __same")
    return starts.select(key, *columns, F.col(day).alias(VALID_FROM), F.lead(day).over(by_day).alias(VALID_TO))


def salted_left_join(
    fact: DataFrame,
    side: DataFrame,
    fact_key: str,
    side_key: str,
    hot_keys: list[str] | tuple[str, ...] = (),
    buckets: int = DEFAULT_SALT_BUCKETS,
    condition: Column | None = None,
) -> DataFrame:
    """Shuffle left join that spreads NULL keys and known hot keys over ``buckets`` tasks.

    Fact rows whose key is NULL or one of ``hot_keys`` get a salt from a hash of the whole
    row (deterministic, so a recomputed task salts the same way); every other row gets salt 0.
    Only the side rows of hot keys are copied once per salt value, so the side grows by at most
    ``len(hot_keys) * buckets`` rows. A NULL key still matches nothing, and each fact row still
    meets exactly one copy of its side row, so the result equals the unsalted join. ``condition`` narrows the
    match further; it names columns that only one side has.
    """
    salt = "__salt"
    hot = F.col(fact_key).isNull()
    if hot_keys:
        hot = hot | F.col(fact_key).isin(*hot_keys)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(salt, F.when(hot, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int"))
    copies = F.when(
        F.col(side_key).isin(*hot_keys) if hot_keys else F.lit(False),
        F.sequence(F.lit(0), F.lit(buckets - 1)),
    ).otherwise(F.array(F.lit(0)))
    salted_side = side.withColumn(salt, F.explode(copies))
    cond = (salted_fact[fact_key] == salted_side[side_key]) & (salted_fact[salt] == salted_side[salt])
    if condition is not None:
        cond = cond & condition
    return salted_fact.join(salted_side, cond, "left").drop(salt).drop(salted_side[side_key])


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: list[str] | dict[str, str],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_keys: list[str] | tuple[str, ...] = (),
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    on_day: str | None = None,
) -> DataFrame:
    """Left-joins ``columns`` of ``dim`` onto ``fact`` where ``fact[fact_key] == dim[dim_key]``.

    ``dim`` must hold at most one row per key, so no fact row is duplicated or dropped. With ``on_day``, ``dim``
    holds versions (see ``lookup_versions``), and each fact row takes the one valid on its day in that column.
    ``columns`` is a list of names, or a mapping from dimension name to output name.
    A NULL or unknown key leaves the looked-up columns NULL.

    A dimension that passes the size check is broadcast and the fact is not shuffled. A larger
    one is joined by a salted shuffle join (``salted_left_join``), which spreads NULL keys and
    the given ``hot_keys`` (for example placeholder codes known to carry many rows) over
    ``salt_buckets`` tasks; adaptive execution additionally splits any other skewed partition.
    """
    mapping = columns if isinstance(columns, dict) else {c: c for c in columns}
    key = "__lookup_key"
    valid = [] if on_day is None else [F.col(VALID_FROM).alias("__from"), F.col(VALID_TO).alias("__to")]
    side = dim.select(F.col(dim_key).alias(key), *[F.col(src).alias(dst) for src, dst in mapping.items()], *valid)
    side, fits = broadcast_if_small(side, max_broadcast_bytes)
    within = None
    if on_day is not None:
        within = (F.col("__from") <= F.col(on_day)) & (F.col("__to").isNull() | (F.col(on_day) < F.col("__to")))
    if fits:
        matched = fact[fact_key] == side[key]
        return fact.join(side, matched if within is None else matched & within, "left").drop(key, "__from", "__to")
    return salted_left_join(fact, side, fact_key, key, hot_keys, salt_buckets, within).drop("__from", "__to")
