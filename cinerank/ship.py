"""Making the package importable by Python workers.

Grouped-map Pandas functions run in Python workers that import this package.
Before building such a plan the library calls ``ship_to_workers``, which zips
the package once per application and adds it with ``SparkContext.addPyFile``,
so workers import the same code as the driver whether or not the package is
installed on the executors.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _package_zip() -> str:
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="cinerank-pyfiles-"), "cinerank.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    return out


def ship_to_workers(spark: SparkSession) -> None:
    """Add the package to the Python path of every worker of this session, once."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    sc.addPyFile(_package_zip())
    _shipped.add(sc.applicationId)


def ship_on_session_start() -> None:
    """Ship to the active session when there is one."""
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_to_workers(active)
