"""Surrogate row ids that stay unique across partitions, loads and micro-batches.

``monotonically_increasing_id`` packs the partition index above bit 33 and the row's
position within its partition below it. It is unique within one job but repeats across
jobs, so two daily loads would hand out the same ids. ``prefixed_row_id`` packs a caller
prefix (the load day, or a micro-batch id) into the top bits instead:

    prefix | partition index | position within the partition

No shuffle or sort is needed, and since file splits are deterministic a recomputed task
after an executor loss hands out the same ids again. A value that does not fit its bit
field fails the job rather than produce a duplicate id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import epoch_day

ROW_BITS = 28  # 268 million rows per task
ID_BITS = 63  # ids stay positive


def _with_prefixed_id(df: DataFrame, out: str, prefix: Column, prefix_bits: int, row_bits: int = ROW_BITS) -> DataFrame:
    partition_bits = ID_BITS - prefix_bits - row_bits
    mono = "__row_mono"
    staged = df.withColumn(mono, F.monotonically_increasing_id())
    part = F.shiftright(F.col(mono), 33)
    row = F.col(mono).bitwiseAND(F.lit((1 << 33) - 1))
    fits = (
        prefix.isNotNull()
        & (prefix >= 0)
        & (prefix < (1 << prefix_bits))
        & (part < (1 << partition_bits))
        & (row < (1 << row_bits))
    )
    packed = (
        F.shiftleft(prefix.cast("long"), partition_bits + row_bits)
        .bitwiseOR(F.shiftleft(part, row_bits))
        .bitwiseOR(row)
    )
    value = F.when(fits, packed).otherwise(
        F.raise_error(F.lit(f"row id overflow: prefix, partition or row index too large for column {out}"))
    )
    return staged.withColumn(out, value.cast("long")).drop(mono)


def with_load_row_id(df: DataFrame, out: str = "stg_id", load_date: str = "dw_load_date") -> DataFrame:
    """Adds a unique long id whose top 15 bits are the load day (days since 1970, good to 2059).

    Rows of different load days never share an id, whether the days are loaded one at a time
    or together; below the day, 20 bits hold the task index and 28 bits the row position.
    """
    return _with_prefixed_id(df, out, epoch_day(load_date), prefix_bits=15)


def with_batch_row_id(df: DataFrame, batch_id: int, out: str = "stg_id") -> DataFrame:
    """Adds a unique long id for a streaming micro-batch: batch id (26 bits), task (12 bits), row (25 bits).

    With a batch each minute the batch ids last 127 years. A replayed micro-batch keeps its batch id and its input
    files, so it reproduces its ids.
    """
    return _with_prefixed_id(df, out, F.lit(int(batch_id)), prefix_bits=26, row_bits=25)
