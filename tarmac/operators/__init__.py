"""Reusable DataFrame operators: row reduction, size-checked lookups, change capture, quality checks, graphs."""
