"""One person behind several accounts of the user-profile feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.operators.linkage import linked_accounts


def linked_users(silver: DataFrame, account: str = "uuid") -> DataFrame:
    """Every account with ``person``, the smallest account found to be the same person's.

    The evidence is first and last name, gender, birth date (in UTC) and city, from all rows of an
    account. Names and cities are compared without case, outer blanks and what follows a hyphen,
    since people add a name when they marry. The country follows from the city and adds nothing.
    """
    plain = lambda c: F.nullif(F.regexp_extract(F.lower(F.trim(c)), r"^([^-]*)", 1), F.lit(""))
    born = F.floor(F.unix_micros("dob_date") / 86_400_000_000).cast("string")
    evidence = {"first_name": plain("first_name"), "last_name": plain("last_name"),
                "born": born, "city": plain("city"), "gender": F.lower("gender")}
    profiles = silver.where(F.col(account).isNotNull()).select(
        account, *[value.alias(name) for name, value in evidence.items()])
    blocks = [("first_name", "last_name"), ("first_name", "born"), ("last_name", "born")]
    return linked_accounts(profiles, account, list(evidence), blocks)
