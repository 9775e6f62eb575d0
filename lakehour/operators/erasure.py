"""Which stored rows belong to users who asked to be erased.

Rows that hold one of the user ids are *named*. Rows without any user id are *anonymous*; they belong
to the users too when their email also stands on a named row of any table. The ``mark_*`` functions add
``_named``, ``_anonymous`` and ``_email`` to the rows of one table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakehour.functions.json import parse_payload

MARKS = ("_named", "_anonymous", "_email")

_OWNER_SCHEMA = StructType([StructField("email", StringType()),
                            StructField("login", StructType([StructField("uuid", StringType())]))])


def _mark(rows: DataFrame, named: Column, anonymous: Column, email: Column) -> DataFrame:
    return rows.withColumns({"_named": F.coalesce(named, F.lit(False)), "_anonymous": anonymous,
                             "_email": email})


def _any(*conditions: Column) -> Column:
    """True when a condition is true, whatever the others are."""
    return reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in conditions])


def _hash_of_one(column: str, uuids: Sequence[str]) -> Column:
    return F.col(column).isin(*[hashlib.sha256(u.encode()).hexdigest() for u in uuids])


def mark_messages(messages: DataFrame, uuids: Sequence[str]) -> DataFrame:
    """Raw or quarantined messages: ids are looked for in the key and anywhere in the payload.

    Only some payloads are parsed. Of rows that are neither named nor anonymous the email is of no
    use and left out.
    """
    within = F.exists(F.array(*map(F.lit, uuids)), lambda u: F.contains(F.col("payload"), u))
    rows = messages.withColumn("_found", _any(F.col("kafka_key").isin(*uuids), within))
    # An id that the text does not hold as it is can only be written with escapes, or be a nested value.
    hidden = F.lit(any(u.startswith(("{", "[")) for u in uuids)) | F.contains(F.col("payload"), F.lit("\\"))
    parsed = F.when(F.col("_found") | F.col("kafka_key").isNull() | hidden,
                    parse_payload("payload", _OWNER_SCHEMA))
    rows = rows.withColumn("_owner", parsed)
    uuid = F.col("_owner.login.uuid")
    named = _any(F.col("_found"), uuid.isin(*uuids))
    return _mark(rows, named, F.col("kafka_key").isNull() & uuid.isNull(),
                 F.col("_owner.email")).drop("_owner", "_found")


def mark_silver(silver: DataFrame, uuids: Sequence[str]) -> DataFrame:
    return _mark(silver, F.col("uuid").isin(*uuids), F.col("uuid").isNull(), F.col("email"))


def mark_hub(hub: DataFrame, uuids: Sequence[str]) -> DataFrame:
    """Hub rows carry no email, so none of them is found by one."""
    named = _any(F.col("user_bk").isin(*uuids), _hash_of_one("user_hk", uuids))
    return _mark(hub, named, F.lit(False), F.lit(None).cast("string"))


def mark_satellite(satellite: DataFrame, uuids: Sequence[str]) -> DataFrame:
    return _mark(satellite, _hash_of_one("user_hk", uuids), F.col("user_hk").isNull(), F.col("email"))


def marked_counts(marked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows are named or may be found by an email, by ``columns``, mark and email (``_rows``)."""
    rows = marked.where(F.col("_named") | _traceable())
    return rows.groupBy(*columns, *MARKS).agg(F.count(F.lit(1)).alias("_rows"))


def emails_of_named(tables: Iterable[DataFrame]) -> DataFrame:
    """Distinct emails on the named rows of all marked tables."""
    found = [t.where(F.col("_named") & F.col("_email").isNotNull()).select("_email") for t in tables]
    return reduce(DataFrame.unionByName, found).distinct()


def _traceable() -> Column:
    return ~F.col("_named") & F.col("_anonymous") & F.col("_email").isNotNull()


def found_by_email(marked: DataFrame, emails: DataFrame) -> DataFrame:
    """Anonymous rows that carry one of the emails."""
    return marked.where(_traceable()).join(emails, "_email", "left_semi")


def not_found_by_email(marked: DataFrame, emails: DataFrame) -> DataFrame:
    """All other rows. Only anonymous rows with an email are joined, the many without one are not."""
    rest = marked.where(~_traceable())
    return rest.unionByName(marked.where(_traceable()).join(emails, "_email", "left_anti"))
