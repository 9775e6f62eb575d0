"""Composite jobs: raw to silver, backfills, vault loads, marts and the full refresh."""
