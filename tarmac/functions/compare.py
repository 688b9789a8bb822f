"""NULL-safe row comparison used by change capture."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: dict[str, Column], right: dict[str, Column], columns) -> Column:
    """True when any tracked column differs; NULL equals NULL and differs from every value."""
    terms = [~left[c].eqNullSafe(right[c]) for c in columns]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def changed_columns(left: dict[str, Column], right: dict[str, Column], columns) -> Column:
    """Names of the tracked columns whose values differ (NULL-safe), in the given order."""
    flags = [F.when(~left[c].eqNullSafe(right[c]), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*flags))


def row_fingerprint(columns) -> Column:
    """A struct of the given columns, usable as a NULL-safe grouping or ordering key."""
    return F.struct(*[F.col(c) for c in columns])
