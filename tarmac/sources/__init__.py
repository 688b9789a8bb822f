"""Readers, writers and catalog helpers for the bronze, silver and gold layers."""

from tarmac.sources.catalog import create_layers, declare_partitioned_table, drop_tables, register
from tarmac.sources.readers import (
    RAW_SCHEMAS,
    SUPPORTED_FORMATS,
    for_load_date,
    load_date_filter,
    raw_table,
    read,
    read_csv,
    read_text,
    table,
)
from tarmac.sources.workspace import scratch_dir, shared_dir
from tarmac.sources.writers import (
    SchemaConflictError,
    audited_write,
    check_append_schema,
    observed_write,
    read_audit,
    read_table_files,
    save_table,
    stored_schema,
    write,
)

__all__ = [
    "RAW_SCHEMAS",
    "SUPPORTED_FORMATS",
    "SchemaConflictError",
    "audited_write",
    "check_append_schema",
    "create_layers",
    "declare_partitioned_table",
    "drop_tables",
    "for_load_date",
    "load_date_filter",
    "observed_write",
    "raw_table",
    "read",
    "read_audit",
    "read_csv",
    "read_table_files",
    "read_text",
    "register",
    "save_table",
    "scratch_dir",
    "shared_dir",
    "stored_schema",
    "table",
    "write",
]
