"""lakehour: incremental lakehouse processing of hourly JSON message batches on Spark.

Raw hourly Parquet batches of JSON user profiles become a typed, deduplicated silver table;
missing hours are found and backfilled in one application; an insert-only Data Vault hub and
satellite are loaded with hash keys and change detection; aggregate marts are rebuilt.

Subpackages:

- ``functions``: column expressions (JSON parsing, timestamp parsing, hashing, partition paths).
- ``sources``: scans, sinks, object listings and the run workspace.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: composite jobs (raw to silver, backfills, vault loads, marts, the full refresh).
- ``streaming``: Structured Streaming versions of the silver, vault and mart jobs.
"""

__version__ = "0.1.0"
