"""String cleaning of the lookup drops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(value) -> Column:
    """Removes every double-quote character, inner ones included; nothing is trimmed, NULL stays NULL."""
    return F.translate(_col(value), '"', "")


def description_city(description) -> Column:
    """Text before the first comma, untrimmed, or the whole description when it has no comma."""
    return F.get(F.split(_col(description), ",", -1), 0)


def description_country(description) -> Column:
    """Second comma piece of the text before the first colon, trimmed; NULL when that text has no comma."""
    before_colon = F.get(F.split(_col(description), ":", -1), 0)
    return F.trim(F.get(F.split(before_colon, ",", -1), 1))


def description_name(description) -> Column:
    """Second colon piece of the description, trimmed; NULL when there is no colon."""
    return F.trim(F.get(F.split(_col(description), ":", -1), 1))


def description_has_extra_parts(description) -> Column:
    """True when a description has more than one colon, or more than one comma before its first colon."""
    d = _col(description)
    before_colon = F.get(F.split(d, ":", -1), 0)
    colons = F.size(F.split(d, ":", -1)) - 1
    commas = F.size(F.split(before_colon, ",", -1)) - 1
    return (colons > 1) | (commas > 1)
