"""Writers for silver and gold tables.

Plain Parquet has no transaction log, so the safety a table format would give is rebuilt here
with DataFrame calls:

- ``schema_mode="merge"`` checks column types against the stored table *before* any file is
  written, then appends; older files simply lack the new column and read it as NULL.
- ``audited_write`` counts rows while writing (an ``Observation``, no second scan) and appends
  one row to a load-audit table, which stands in for a commit history.
- A job never overwrites a path its own plan reads: results that depend on the current table
  go to a fresh folder (see ``tarmac.sources.workspace``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tarmac import schemas
from tarmac.sources.readers import format_name
from tarmac.sources.workspace import path_exists


class SchemaConflictError(ValueError):
    """An append would store a column under a different type than the table holds."""


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table stored at ``path``, merged over all its files; None when nothing is there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(format_name(fmt)).option("mergeSchema", "true").load(path).schema
    except AnalysisException:
        return None


def check_append_schema(new: T.StructType, stored: T.StructType | None) -> None:
    """Raises ``SchemaConflictError`` when a column of ``new`` exists in ``stored`` with another type.

    New columns are accepted; names are matched without regard to case, as Spark resolves them.
    """
    if stored is None:
        return
    existing = {f.name.lower(): f for f in stored.fields}
    for field in new.fields:
        old = existing.get(field.name.lower())
        if old is not None and old.dataType != field.dataType:
            raise SchemaConflictError(
                f"column {field.name!r} is stored as {old.dataType.simpleString()} "
                f"but the batch holds {field.dataType.simpleString()}"
            )


def write(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | tuple[str, ...] = (),
    fmt: str = "parquet",
    schema_mode: str | None = None,
    dynamic_partitions: bool = False,
    **options,
) -> None:
    """Writes ``df`` to ``path``.

    ``mode`` is ``overwrite`` or ``append``. ``schema_mode="merge"`` accepts new columns on an
    append after checking that no existing column changes type; ``schema_mode="replace"``
    replaces data and schema together. ``dynamic_partitions`` overwrites only the partitions
    present in ``df`` and leaves the others untouched.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if schema_mode not in (None, "merge", "replace"):
        raise ValueError(f"unsupported schema mode {schema_mode!r}")
    if schema_mode == "merge":
        check_append_schema(df.schema, stored_schema(df.sparkSession, path, fmt))
    if schema_mode == "replace" and mode != "overwrite":
        raise ValueError("replacing the schema needs mode='overwrite'")
    writer = df.write.format(format_name(fmt)).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Always explicit, so a session-wide default cannot turn a whole-table replacement into a
    # partial one (or the reverse).
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic_partitions else "static")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def deal_days(df: DataFrame, within: str | None = None) -> DataFrame:
    """Rows dealt over tasks for a write by load day, each large day over as many as can run at once.

    A day then lies in several files, and jobs that read one day at a time keep all cores busy. For a write by load day
    and a column ``within`` it, rows that agree in both stay together, and adaptive execution splits only large groups.
    So each folder gets few files.
    """
    if within is not None:
        return df.hint("rebalance", schemas.LOAD_DATE, within)
    shares = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(schemas.LOAD_DATE, F.pmod(F.xxhash64(*df.columns), F.lit(shares)))


def replace_day(df: DataFrame, path: str, day: dt.date, partition_by: str) -> None:
    """Makes ``df`` all that the table at ``path``, partitioned by load day and ``partition_by``, holds for ``day``.

    Folders that the day no longer fills go as well, which a dynamic partition overwrite would
    leave behind. Other days' files are not touched.
    """
    rows = df.drop(schemas.LOAD_DATE).hint("rebalance", partition_by)
    write(rows, f"{path}/{schemas.LOAD_DATE}={day.isoformat()}", mode="overwrite", partition_by=[partition_by])


def read_table_files(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Reads a written table back, merging the schemas of files written at different times."""
    reader = spark.read.format(format_name(fmt)).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "overwrite",
    balance: bool = True,
) -> None:
    """Publishes ``df`` as the external catalog table ``name`` stored at ``path``.

    With ``balance`` the rows are rebalanced on the partition columns first, so each partition
    folder gets a few well-sized files instead of one per task; adaptive execution splits a
    partition value that holds a large share of the rows instead of sending it to one task.
    """
    if partition_by and balance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format("parquet").mode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def _audit_schema() -> T.StructType:
    return T.StructType.fromDDL(schemas.AUDIT_DDL)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The load-audit table; empty when nothing was audited yet."""
    if not path_exists(spark, audit_path):
        return spark.createDataFrame([], _audit_schema())
    return spark.read.schema(_audit_schema()).parquet(audit_path)


def next_version(spark: SparkSession, audit_path: str, table_name: str) -> int:
    """One more than the highest audited version of ``table_name``; 1 for its first write."""
    top = (
        read_audit(spark, audit_path)
        .where(F.col("table_name") == table_name)
        .agg(F.max("version").alias("v"))
        .first()
    )
    return int(top["v"] or 0) + 1


def append_audit(
    spark: SparkSession,
    audit_path: str,
    table_name: str,
    version: int,
    operation: str,
    load_date: dt.date | None,
    row_count: int | None,
    path: str | None,
) -> None:
    """Appends one row to the load-audit table."""
    append_audit_rows(spark, audit_path, [(table_name, int(version), operation, load_date, row_count, path)])


def append_audit_rows(spark: SparkSession, audit_path: str, rows: list[tuple]) -> None:
    """Appends audit rows ``(table, version, operation, load day, rows, path)`` in one small file."""
    if rows:
        spark.createDataFrame(rows, _audit_schema()).coalesce(1).write.mode("append").parquet(audit_path)


def observed_write(df: DataFrame, path: str, **write_args) -> int:
    """Writes ``df`` and returns the number of rows written, counted during the write itself."""
    obs = Observation(f"rows_written_{uuid.uuid4().hex[:12]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, **write_args)
    return int(obs.get["rows"])


def audited_write(
    df: DataFrame,
    path: str,
    audit_path: str,
    table_name: str,
    load_date: dt.date | None,
    operation: str = "WRITE",
    **write_args,
) -> tuple[int, int]:
    """Writes ``df``, then records (table, version, operation, load day, rows, path) in the audit table.

    Returns ``(version, rows)``. The row count comes from the write itself.
    """
    spark = df.sparkSession
    rows = observed_write(df, path, **write_args)
    version = next_version(spark, audit_path, table_name)
    append_audit(spark, audit_path, table_name, version, operation, load_date, rows, path)
    return version, rows
