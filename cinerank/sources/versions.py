"""Versions of stored tables: every write goes to a folder of its own, and a marker makes it the current one.

A version may hold several tables, which then change together.  Older versions stay readable, so a result that is
read late still finds its files; the storage's retention policy clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKERS = "_versions"


def _folder(spark: SparkSession, path: str):
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return as_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), as_path


def _markers(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _folder(spark, f"{path}/{MARKERS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version under ``path``; None if nothing was committed there."""
    names = _markers(spark, path.rstrip("/"))
    return f"{path.rstrip('/')}/{names[-1].split('-')[1]}" if names else None


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Fills a new folder with ``write(folder)`` and then makes it the current version of ``path``.

    Creating the marker is one step of the file system, so readers see either the whole old or the whole new
    version, and a failed write changes nothing.  Of two writers that end at once, one wins for all readers."""
    path, version = path.rstrip("/"), f"v{uuid.uuid4().hex}"
    write(f"{path}/{version}")
    names = _markers(spark, path)
    number = int(names[-1].split("-")[0]) + 1 if names else 0
    fs, marker = _folder(spark, f"{path}/{MARKERS}/{number:012d}-{version}")
    if not fs.createNewFile(marker):
        raise OSError(f"could not commit {path}/{version}")
    return f"{path}/{version}"
