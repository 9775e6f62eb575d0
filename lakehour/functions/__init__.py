"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from lakehour.functions.hashing import hash_diff, hash_key
from lakehour.functions.json import parse_payload, payload_problem
from lakehour.functions.paths import format_partition_path, hour_id, parse_partition_path
from lakehour.functions.timestamps import (
    hour_end,
    hour_start,
    parse_timestamp,
    timestamp_literal,
    utc_text,
)

__all__ = [
    "format_partition_path",
    "hash_diff",
    "hash_key",
    "hour_end",
    "hour_id",
    "hour_start",
    "parse_partition_path",
    "parse_payload",
    "parse_timestamp",
    "payload_problem",
    "timestamp_literal",
    "utc_text",
]
