"""Catalog set-up: layer databases and external tables over written files.

Tables are external: dropping a name never deletes its files. A name that exists is changed in
place, so readers find it at all times: columns are added, and the table and its partitions are pointed at
newly written folders.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.sources.workspace import matching_paths, path_exists, qualified

LAYERS = ("silver", "gold")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # folder name of a missing partition value


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layers(spark: SparkSession, names=LAYERS) -> None:
    """Creates the layer databases if they are missing."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}")


def drop_tables(spark: SparkSession, names) -> None:
    """Unregisters tables; their files stay where they are."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def location(spark: SparkSession, name: str) -> str | None:
    """Folder that a table name stands for; None if there is no such name."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def registered_schema(spark: SparkSession, name: str, path: str) -> T.StructType | None:
    """Columns on record for ``name``, without a look at its files; None unless it stands for ``path``."""
    return spark.table(name).schema if location(spark, name) == qualified(spark, path) else None


def add_columns(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Adds the columns of ``schema`` that the table lacks; rows already stored show NULL there."""
    known = {c.lower() for c in spark.table(name).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({', '.join(new)})")


def _spec(partition: str) -> str:
    """``a=1/b=2`` as a partition clause."""
    values = []
    for part in partition.split("/"):
        column, _, value = part.partition("=")
        values.append(f"`{column}` = {'NULL' if value == NO_VALUE else _text(unquote(value))}")
    return f"PARTITION ({', '.join(values)})"


def set_partitions(spark: SparkSession, name: str, folders: dict[str, str], within: str = "", moved: bool = True) -> None:
    """Makes ``folders`` (by partition, as ``a=1/b=2``) all partitions of a table, or all ``within`` one of the first column.

    Partitions that moved are pointed at their new folder first and stale ones go last, so that no reader misses a row.
    """
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    known = {p for p in known if not within or p.startswith(f"{within}/") or p == within}
    table = f"ALTER TABLE {_quote(name)}"
    for partition in sorted(known & folders.keys()) if moved else []:
        spark.sql(f"{table} {_spec(partition)} SET LOCATION {_text(folders[partition])}")
    added = [f"{_spec(p)} LOCATION {_text(folders[p])}" for p in sorted(folders.keys() - known)]
    if added:
        spark.sql(f"{table} ADD IF NOT EXISTS {' '.join(added)}")
    stale = sorted(known - folders.keys())
    if stale:
        spark.sql(f"{table} DROP IF EXISTS {', '.join(map(_spec, stale))}")


def leaf_folders(spark: SparkSession, path: str, levels: int) -> dict[str, str]:
    """The partition folders ``levels`` below ``path``, by partition."""
    found = matching_paths(spark, path.rstrip("/") + "/*=*" * levels)
    return {"/".join(folder.split("/")[-levels:]): folder for folder in found}


def _fits(spark: SparkSession, name: str, schema: T.StructType, partition_by) -> bool:
    """Whether ``name`` exists and needs no more than new columns to take ``schema``."""
    if not spark.catalog.tableExists(name):
        return False
    wanted = {f.name.lower(): f.dataType for f in schema.fields}
    columns = spark.table(name).schema.fields
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return partitions == list(partition_by) and all(wanted.get(f.name.lower()) == f.dataType for f in columns)


def register(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType | str | None = None,
    partition_by: list[str] | tuple[str, ...] = (),
    fmt: str = "parquet",
    folders: dict[str, str] | None = None,
) -> DataFrame:
    """Makes ``name`` an external table over the files at ``path``, with every partition found there.

    Without a schema the table takes the schema of its files. A name whose columns are all in
    ``schema`` is changed in place; otherwise it is registered anew. Partitions that lie elsewhere are given by ``folders``.
    """
    struct = schema if schema is None or isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if struct is not None and _fits(spark, name, struct, partition_by):
        add_columns(spark, name, struct)
        moved = location(spark, name) != qualified(spark, path)
        if partition_by:
            found = leaf_folders(spark, path, len(partition_by)) if folders is None else folders
            set_partitions(spark, name, found, moved=moved or folders is not None)
        if moved:
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_text(path)}")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    drop_tables(spark, [name])
    if struct is None:
        spark.catalog.createTable(name, path=path, source=fmt)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
        partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING {fmt}{partitioned} LOCATION {_text(path)}")
    if folders is not None:
        set_partitions(spark, name, folders)
    elif path_exists(spark, path) and (partition_by or _is_partitioned(spark, name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def declare_partitioned_table(
    spark: SparkSession, name: str, path: str, ddl: str, partition_by: list[str] | tuple[str, ...]
) -> DataFrame:
    """Declares a table with a fixed column list and partition columns at ``path``."""
    return register(spark, name, path, ddl, partition_by)
