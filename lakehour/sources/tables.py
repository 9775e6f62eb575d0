"""Scans and sinks of Parquet tables addressed by path.

Every function takes any Hadoop URI (local paths, ``s3a://`` and so on); object-store settings
belong to the caller's session.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from lakehour.profile import HOUR_COLUMNS, RAW_SCHEMA, SILVER_SCHEMA
from lakehour.sources.folders import Hour, all_hour_folders, folders_of_hours, visible_entries


def table_path(tables_root: str, name: str) -> str:
    """Path of a table stored as ``<tables_root>/<name>.parquet``."""
    return f"{tables_root.rstrip('/')}/{name}.parquet"


def hour_directory(root: str, year: int, month: int, day: int, hour: int) -> str:
    """The zero-padded directory of one landing hour under ``root``."""
    return f"{root.rstrip('/')}/year={year}/month={month:02d}/day={day:02d}/hour={hour:02d}/"


def scan_hour_partition(spark: SparkSession, raw_root: str, year: int, month: int, day: int,
                        hour: int, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Read one landing hour of a raw zone with the declared schema.

    The hour's zero-padded directory must exist; a missing one raises ``PATH_NOT_FOUND`` rather
    than returning zero rows. The four hour columns are recovered from the directory names.
    Nothing is parsed or deduplicated.
    """
    leaf = hour_directory(raw_root, year, month, day, hour)
    return spark.read.schema(schema).option("basePath", raw_root).parquet(leaf)


def scan_partitioned_table(spark: SparkSession, root: str,
                           schema: StructType = SILVER_SCHEMA) -> DataFrame:
    """Read a whole hour-partitioned table; ``month=3`` and ``month=03`` both read as 3."""
    return spark.read.schema(schema).parquet(root)


def scan_folders(spark: SparkSession, root: str, folders: Iterable[str],
                 schema: StructType) -> DataFrame:
    """Read only the given hour folders (relative to ``root``); none give no rows."""
    base = root.rstrip("/")
    paths = [f"{base}/{folder}" for folder in sorted(set(folders))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def scan_hours(spark: SparkSession, root: str, hour_ids: Iterable[int],
               schema: StructType) -> DataFrame:
    """Read only the given landing hours (``yyyyMMddHH`` ids) of an hour-partitioned table.

    Neither listing nor reading touches other hours. Hours the table lacks give no rows.
    """
    hours = [(i // 1_000_000, i // 10_000 % 100, i // 100 % 100, i % 100) for i in hour_ids]
    return scan_folders(spark, root, [f.path for f in folders_of_hours(spark, root, hours)], schema)


def is_missing_path_error(error: AnalysisException) -> bool:
    """True when an analysis error only says that a path does not exist."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    name = condition() if callable(condition) else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(error))


def scan_optional_target(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a target that may not exist yet.

    A missing location, or a folder without visible files, reads as zero rows with ``schema``.
    Anything else that is not a table with these columns and types (a corrupt or zero-byte file,
    an unreadable object, another table) raises, so a caller never mistakes an unreadable history
    for an initial load, nor appends to a foreign table. Further columns are ignored.
    """
    try:
        stored = spark.read.parquet(path).schema
    except AnalysisException as error:
        if is_missing_path_error(error) or not any(True for _ in visible_entries(spark, path)):
            return spark.createDataFrame([], schema)
        raise
    types = {field.name: field.dataType for field in stored.fields}
    wrong = [f.name for f in schema.fields if types.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{path} is not the expected table: columns {wrong} are missing or have "
                         f"another type")
    return spark.read.schema(schema).parquet(path)


def scan_after_write(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Re-read a table after a write; a new scan lists the files as they are now."""
    spark.catalog.refreshByPath(path)
    return spark.read.schema(schema).parquet(path)


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _into_stored_folders(df: DataFrame, root: str,
                         hours: Iterable[Hour] | None) -> tuple[DataFrame, list[str]]:
    """Name the hours of ``df`` after the folders that hold them, such as ``month=03``.

    Also returns further folders of these hours, which an earlier load left beside the first.
    """
    spark, names, further = df.sparkSession, {}, {}
    stored = all_hour_folders(spark, root) if hours is None else folders_of_hours(spark, root, hours)
    for hour, path in stored:
        if hour in names:
            further.setdefault(hour, []).append(path)
        names.setdefault(hour, path)
    plain = "year={}/month={}/day={}/hour={}/".format
    odd = [(*hour, *[part.split("=")[1] for part in path.split("/")[:4]])
           for hour, path in names.items() if path != plain(*hour)]
    if further:
        written = df.select(*HOUR_COLUMNS).distinct().collect()
        further = {hour: further[hour] for hour in map(tuple, written) if hour in further}
    if odd:
        texts = [f"_{c}" for c in HOUR_COLUMNS]
        kinds = [f"{c} int" for c in HOUR_COLUMNS] + [f"{c} string" for c in texts]
        renamed = F.broadcast(spark.createDataFrame(odd, ", ".join(kinds)))
        df = df.join(renamed, HOUR_COLUMNS, "left").select(*[
            F.coalesce(f"_{c}", F.col(c).cast("string")).alias(c) if c in HOUR_COLUMNS else c
            for c in df.columns])
    return df, [path for paths in further.values() for path in paths]


def sink_partition_overwrite(df: DataFrame, root: str,
                             partition_columns: Sequence[str] = tuple(HOUR_COLUMNS),
                             hours: Iterable[Hour] | None = None) -> int:
    """Write rows into a partitioned table, replacing only the partitions present in them.

    Uses the per-write dynamic overwrite option, so other partitions are untouched whatever the
    session default; zero rows create and clear no partition. An hour given as whole numbers is
    replaced whatever its folder is called, ``month=3`` or ``month=03``; an hour given as text goes
    to the folder of exactly that name. Where the caller knows which ``hours`` the rows belong to,
    the folders of no other hour are listed. Returns the rows written, counted during the write.
    """
    further: list[str] = []
    by_hour = list(partition_columns) == HOUR_COLUMNS
    if by_hour and all(isinstance(df.schema[c].dataType, IntegerType) for c in HOUR_COLUMNS):
        df, further = _into_stored_folders(df, root, hours)
    observed, obs = _observed(df, "partition_overwrite")
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_columns).parquet(root))
    nothing = df.sparkSession.createDataFrame([], df.drop(*partition_columns).schema)
    for folder in further:
        sink_overwrite(nothing, f"{root.rstrip('/')}/{folder}")
    return int(obs.get["rows"])


def sink_overwrite(df: DataFrame, path: str) -> int:
    """Replace a whole table; returns the rows written, counted during the write."""
    observed, obs = _observed(df, "overwrite")
    observed.write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def sink_append(df: DataFrame, path: str, partition_columns: Sequence[str] = ()) -> int:
    """Append rows without touching existing files; returns the rows appended."""
    observed, obs = _observed(df, "append")
    observed.write.mode("append").partitionBy(*partition_columns).parquet(path)
    return int(obs.get["rows"])
