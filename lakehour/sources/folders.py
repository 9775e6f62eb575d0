"""Hour folders of a partitioned table, found by listing directories rather than scanning files.

The work grows with the number of landing hours, never with the size of their files. Names that
start with ``_`` or ``.`` are invisible, as they are to Spark's own scans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

from lakehour.functions.paths import HOUR_PATTERN

Hour = tuple[int, int, int, int]

# Listing calls wait for the storage service, so several run at once.
LISTING_THREADS = 16


class HourFolder(NamedTuple):
    """One folder of a landing hour; ``path`` is relative to the table and ends with a slash."""

    hour: Hour
    path: str


def _open(spark: SparkSession, location: str):
    """The Hadoop file system of a location and its path object."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def visible_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Name and size of each visible entry of a folder, listed lazily; none if it is missing."""
    fs, path = _open(spark, folder)
    if not fs.exists(path):
        return
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name, entry.getLen()


def _matching(spark: SparkSession, root: str, pattern: str) -> list[HourFolder]:
    fs, path = _open(spark, f"{root.rstrip('/')}/{pattern}")
    found = []
    for status in fs.globStatus(path) or []:
        match = re.search(HOUR_PATTERN + "$", status.getPath().toString() + "/")
        if match:
            found.append(HourFolder(tuple(int(part) for part in match.groups()), match.group()))
    return found


def hour_folders(spark: SparkSession, root: str) -> list[HourFolder]:
    """Folders of a table that hold a visible file, by hour; ``month=03`` and ``month=3`` both."""
    folders = all_hour_folders(spark, root)

    def holds_file(folder: HourFolder) -> bool:
        return any(True for _ in visible_entries(spark, f"{root.rstrip('/')}/{folder.path}"))

    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        held = list(pool.map(holds_file, folders))
    return sorted(folder for folder, keep in zip(folders, held) if keep)


def all_hour_folders(spark: SparkSession, root: str) -> list[HourFolder]:
    """Every folder of a landing hour, with or without files."""
    return sorted(_matching(spark, root, "year=*/month=*/day=*/hour=*"))


def folders_of_hours(spark: SparkSession, root: str, hours: Iterable[Hour]) -> list[HourFolder]:
    """The existing folders of the given hours, without listing any other hour."""
    def of_hour(hour: Hour) -> list[HourFolder]:
        year, *rest = hour
        padded = (f"{name}={{{value},{value:02d}}}"
                  for name, value in zip(("month", "day", "hour"), rest))
        return _matching(spark, root, "/".join([f"year={year}", *padded]))

    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        return sorted({folder for found in pool.map(of_hour, set(hours)) for folder in found})


def hidden_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Locations of the folders directly below ``root`` whose names start with ``prefix``."""
    fs, path = _open(spark, f"{root.rstrip('/')}/{prefix}*")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when the last write of a whole folder came to its end, which Spark marks by a file."""
    fs, path = _open(spark, f"{folder.rstrip('/')}/_SUCCESS")
    return fs.exists(path)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the calling job itself created in this run."""
    fs, path = _open(spark, folder)
    fs.delete(path, True)
