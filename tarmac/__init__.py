"""tarmac: a layered airline-operations ETL on PySpark.

Raw daily drops (bronze) are cleaned into silver tables, checked by a volume gate and
joined into a denormalised gold reporting table. Every step is a DataFrame-in,
DataFrame-out function, so Catalyst plans each job as a whole.

Subpackages:

- ``functions``: column expressions (clock times, quote stripping, description splits, row ids).
- ``operators``: reusable DataFrame operators (latest row per key, size-checked lookups,
  change capture and upserts, quality checks, graph traversals).
- ``sources``: readers, writers and catalog helpers for the bronze, silver and gold layers.
- ``plans``: the dataset jobs, the reporting table, the analytics reports and the daily load.
- ``streaming``: Structured Streaming versions of the flight ingest and the city upsert.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
