"""Structured Streaming versions of the silver, vault and mart jobs.

Each job reads a table as a stream of landed files, keeps its progress in a checkpoint and
writes every micro-batch idempotently, so a restart neither loses nor repeats rows.
Micro-batches take at most ``max_files_per_trigger`` files (1,000 by default), which bounds what
a batch holds; ``available_now`` drains what has landed and stops, otherwise the query runs on.
"""
