"""Data Vault hash keys and change-detection hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakehour.functions.timestamps import utc_text

HASHDIFF_SEPARATOR = "|"


def hash_key(business_key: Column | str) -> Column:
    """SHA-256 of the key's UTF-8 bytes as 64 lowercase hex characters; NULL stays NULL.

    No trimming, case folding or normalization is applied.
    """
    c = F.col(business_key) if isinstance(business_key, str) else business_key
    return F.sha2(c, 256)


def hash_diff(columns: Sequence[Column | str], timestamp_columns: Sequence[str] = ()) -> Column:
    """SHA-256 of the ``|``-joined non-NULL values of ``columns``, in order.

    NULLs are skipped and nothing is escaped, so ``(a, NULL, b)`` and ``(a, b, NULL)`` hash
    alike, as existing satellites expect; an all-NULL tuple hashes the empty string. Columns
    named in ``timestamp_columns`` are rendered as UTC text, so the hash does not change with
    the session time zone.
    """
    parts = []
    for c in columns:
        if isinstance(c, str):
            parts.append(utc_text(c) if c in timestamp_columns else F.col(c))
        else:
            parts.append(c)
    return F.sha2(F.concat_ws(HASHDIFF_SEPARATOR, *parts), 256)
