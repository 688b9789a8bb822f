"""Tables kept in parts, such as load days, of which each write replaces only its own.

A write goes to a folder of its own (``write=<number>/<column>=<value>/...``) with all rows of the parts it holds.
Readers take each part from the newest finished write. So a write that stops half-way changes nothing, the files
of other parts are never touched, and a reader that has begun keeps its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.workspace import delete_folder, matching_paths, path_exists

WRITE = "write"


def _folder(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{WRITE}={number:010d}"


def _numbered(paths: list[str]) -> dict[int, list[str]]:
    """Paths by the number of the write they belong to."""
    found: dict[int, list[str]] = {}
    for path in paths:
        number = path.rpartition(f"/{WRITE}=")[2].partition("/")[0]
        found.setdefault(int(number), []).append(path)
    return found


def next_write(spark: SparkSession, root: str) -> int:
    """A number above those of all writes so far, finished or not."""
    return max(_numbered(matching_paths(spark, f"{root.rstrip('/')}/{WRITE}=*")), default=-1) + 1


def write_parts(df: DataFrame, root: str, by: list[str], number: int | None = None, dealt: bool = False) -> int:
    """Writes ``df`` as the new content of every part it holds; returns the write's number.

    The first column of ``by`` names the part, further ones split it into folders. A part needs a row to be
    replaced. A ``number`` used before does that write again, for a caller that repeats its steps after a failure.
    Rows are shuffled so that each folder gets few files, unless they are ``dealt`` so already, such as those read from
    a table split by the same columns.
    """
    spark = df.sparkSession
    if number is None:
        number = next_write(spark, root)
    rows = df if dealt else df.hint("rebalance", *by)
    rows.write.mode("overwrite").partitionBy(*by).parquet(_folder(root, number))
    return number


def part_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """The folder that holds each part (``column=value``), as of all writes or of those ``before`` a number."""
    base = root.rstrip("/")
    if not path_exists(spark, base):
        return {}
    finished = _numbered(matching_paths(spark, f"{base}/{WRITE}=*/_SUCCESS"))
    parts = _numbered(matching_paths(spark, f"{base}/{WRITE}=*/*=*"))
    return {
        path.rpartition("/")[2]: path
        for number in sorted(parts)
        if number in finished and (before is None or number < before)
        for path in parts[number]
    }


def read_parts(spark: SparkSession, root: str, schema: str, only: set[str] | None = None, before: int | None = None) -> DataFrame:
    """The table under ``root``, or ``only`` some of its parts."""
    folders = part_folders(spark, root, before)
    paths = [path for part, path in folders.items() if only is None or part in only]
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(empty.columns)


def drop_replaced(spark: SparkSession, root: str, made: set[int], before: int | None = None) -> None:
    """Deletes the parts of the writes ``made``, which the caller did itself in this run, that newer ones replaced.

    With ``before``, only writes below that number count as newer, so that a step still to be repeated finds its input.
    """
    current = set(part_folders(spark, root, before).values())
    for number in made:
        for path in matching_paths(spark, f"{_folder(root, number)}/*=*"):
            if path not in current:
                delete_folder(spark, path)
