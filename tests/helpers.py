"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "flight_legs",
    "plane_registry",
    "city_loads",
    "carrier_codes",
    "cancel_reasons",
    "airport_codes",
    "airline_feed",
    "table_history",
    "drop_arrivals",
    "events",
    "nation",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns is None:
        return [tuple(_norm(v) for v in r) for r in rows]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(df, con, sql, columns=None):
    """The Spark result equals the DuckDB result as a multiset of rows, on ``columns``."""
    cols = columns or df.columns
    got = Counter(spark_rows(df, cols))
    want = Counter(duck_rows(con, sql, cols))
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ on {cols}: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"expected but missing: {missing}\nunexpected: {extra}"
        )


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def land(spark, raw_dir: str, root: str, datasets=None):
    """Writes raw tables as bronze landing folders (one per load day) in each feed's format."""
    from tarmac.plans.daily import BRONZE, Layout
    from tarmac.sources import raw_table

    sources = {
        "flights": "flight_legs",
        "planes": "plane_registry",
        "airports": "airport_codes",
        "cancellations": "cancel_reasons",
        "carriers": "carrier_codes",
        "cities": "city_loads",
        "airline_feed": "airline_feed",
    }
    for dataset in datasets or BRONZE:
        spec = BRONZE[dataset]
        df = raw_table(spark, raw_dir, sources[dataset])
        if dataset == "airline_feed":
            df = df.select("response", "page", "dw_load_date")
        writer = df.write.mode("overwrite").partitionBy("dw_load_date").format(spec.fmt)
        writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        for key, value in spec.options:
            if key == "header":
                writer = writer.option(key, str(value).lower())
        writer.save(Layout(root).bronze(dataset))
