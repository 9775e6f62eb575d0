"""Scans, sinks, object listings and the per-run workspace."""
