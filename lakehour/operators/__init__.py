"""``DataFrame -> DataFrame`` building blocks of the lakehouse jobs.

- ``ingest``: parse, flatten, stamp and deduplicate raw messages into silver rows.
- ``vault``: hub and satellite candidates, null-safe comparison with history, conformance.
- ``marts``: counts, orders, previews and top-k per group over silver.
- ``partitions``: landing hours from object listings, pending hours, late files.
- ``quality``: ingestion and vault health checks.
- ``history``: latest profiles and effective-dated profile versions.
- ``approx``: approximate distinct counts, heavy hitters and quantiles with stated bounds.
- ``enrich``: gender filled in from first names.
- ``ranking``: global positional ranks without a single-task sort.
"""
