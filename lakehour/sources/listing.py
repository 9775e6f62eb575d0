"""Object listings of a lake: which data files exist under a table prefix.

A listing is a DataFrame of ``object_key`` (relative to the bucket or lake root),
``size_bytes`` and ``last_modified``. It comes either from an inventory table of the object
store or from listing storage with Spark itself.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehour.sources.tables import is_missing_path_error

LISTING_DDL = "object_key string, size_bytes bigint, last_modified timestamp"


def _qualified(root: str) -> str:
    root = root.rstrip("/")
    if root.startswith("file://"):
        return "file:" + root[len("file://"):]
    if "://" in root or root.startswith("file:"):
        return root
    return "file:" + os.path.abspath(root)


def storage_listing(spark: SparkSession, lake_root: str) -> DataFrame:
    """List every visible file under ``lake_root`` with Spark's parallel file listing.

    Only file metadata is read, never file contents. Spark's listing already hides names
    starting with ``_`` or ``.`` (markers, staging trees, checksums) and skips zero-byte files,
    which are never readable Parquet; a zero-row Parquet file still has a footer and is
    listed. A missing root gives zero rows.
    """
    base = _qualified(lake_root) + "/"
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(lake_root))
    except AnalysisException as error:
        if is_missing_path_error(error):
            return spark.createDataFrame([], LISTING_DDL)
        raise
    return (
        files.select("path", "length", "modificationTime")
        .filter(F.col("path").startswith(base))
        .select(
            F.substring(F.col("path"), len(base) + 1, 1 << 30).alias("object_key"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("last_modified"),
        )
    )


def list_table_files(listing: DataFrame, prefix: str) -> DataFrame:
    """Visible data files under a table prefix.

    A key is listed when it starts with ``prefix`` exactly (``raw/topic10/`` is not under
    ``raw/topic1/``), does not end with ``/`` (a directory marker), and no path segment after
    the prefix begins with ``_`` or ``.`` (markers such as ``_SUCCESS``, ``_temporary`` staging
    trees, ``.crc`` files). Zero-byte and zero-row data files are listed.
    """
    rest = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    return listing.filter(
        F.col("object_key").startswith(prefix)
        & ~F.col("object_key").endswith("/")
        & ~rest.rlike(r"(^|/)[_.]")
    ).select("object_key", "size_bytes", "last_modified")
