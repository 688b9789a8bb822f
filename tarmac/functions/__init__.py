"""Column expressions shared by the jobs; all are built-in Spark functions, no Python UDFs."""

from tarmac.functions.clock import (
    bad_hhmm,
    date_from_parts,
    epoch_day,
    hhmm_minutes,
    hhmm_to_timestamp,
    utc_epoch_day,
    valid_hhmm,
)
from tarmac.functions.compare import changed_columns, differs, row_fingerprint
from tarmac.functions.ids import with_batch_row_id, with_load_row_id
from tarmac.functions.text import (
    description_city,
    description_country,
    description_has_extra_parts,
    description_name,
    strip_quotes,
)

__all__ = [
    "bad_hhmm",
    "changed_columns",
    "date_from_parts",
    "description_city",
    "description_country",
    "description_has_extra_parts",
    "description_name",
    "differs",
    "epoch_day",
    "hhmm_minutes",
    "hhmm_to_timestamp",
    "row_fingerprint",
    "strip_quotes",
    "utc_epoch_day",
    "valid_hhmm",
    "with_batch_row_id",
    "with_load_row_id",
]
