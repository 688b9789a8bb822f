"""Structured Streaming versions of the flight ingest, the hourly departure counts and the city upsert."""
