"""Schema-fixed readers for the landing formats.

Every reader takes a declared schema (a ``StructType`` or a DDL string), so a bad file cannot
change a table's shape and no inference pass scans the data first. CSV reads are PERMISSIVE:
a field that does not parse under the declared type becomes NULL instead of failing the job.
Load days live in ``dw_load_date=YYYY-MM-DD`` folders; partition discovery adds the column, and a
filter on it prunes whole folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas

# Formats a bronze or silver table may use.
SUPPORTED_FORMATS = ("text", "csv", "parquet", "delta", "orc", "avro", "json")

# Short names Spark cannot resolve without an extra package, mapped to the built-in class.
_FORMAT_CLASSES = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}


def format_name(fmt: str) -> str:
    """Validated Spark source name for a format; the name is matched in any case."""
    key = fmt.strip().lower()
    if key not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {', '.join(SUPPORTED_FORMATS)}")
    return _FORMAT_CLASSES.get(key, key)


def read(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Reads files of one format under a declared schema.

    ``schema`` may be a ``StructType`` or a DDL string; ``None`` lets the source infer it, which
    costs an extra pass and should be kept for exploration. Options take any value type; booleans
    are passed to Spark as ``true``/``false``.
    """
    reader = spark.read.format(format_name(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, _option_value(value))
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths[0]) if len(paths) == 1 else reader.load(paths)


def _option_value(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def read_csv(spark: SparkSession, path: str, schema, header: bool) -> DataFrame:
    """CSV under a fixed schema; short rows are NULL-padded and unparsable fields become NULL."""
    return read(spark, path, "csv", schema, header=header, mode="PERMISSIVE", enforceSchema=True)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, the line break removed, in a ``value`` column."""
    return read(spark, path, "text", "value string")


def load_date_filter(load_date: str | dt.date, column: str = schemas.LOAD_DATE) -> Column:
    """Predicate selecting one load day; on a folder-partitioned table it prunes the other folders."""
    day = load_date if isinstance(load_date, dt.date) else dt.date.fromisoformat(str(load_date))
    return F.col(column) == F.lit(day)


def for_load_date(df: DataFrame, load_date: str | dt.date, column: str = schemas.LOAD_DATE) -> DataFrame:
    """Rows of one load day."""
    return df.where(load_date_filter(load_date, column))


def table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)


# Raw tables as landed for the jobs: one Parquet dataset per table, carrying dw_load_date.
RAW_SCHEMAS: dict[str, T.StructType | str] = {
    "flight_legs": schemas.FLIGHTS_RAW,
    "plane_registry": schemas.PLANES_RAW_DDL,
    "city_loads": schemas.CITY_RAW_DDL,
    "carrier_codes": schemas.CODES_RAW_DDL,
    "cancel_reasons": schemas.CODES_RAW_DDL,
    "airport_codes": schemas.CODES_RAW_DDL,
    "airline_feed": schemas.AIRLINE_FEED_RAW,
    "table_history": schemas.TABLE_HISTORY_DDL,
}


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Reads raw table ``name`` (``<raw_dir>/<name>.parquet``) under its fixed schema."""
    if name not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {name!r}")
    return read(spark, f"{raw_dir.rstrip('/')}/{name}.parquet", "parquet", RAW_SCHEMAS[name])
