"""Scan of the stored tables of one folder, each bound to its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.schemas import TABLE_SCHEMAS
from cinerank.sources.versions import current_version


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet", versions: bool = True) -> DataFrame:
    """Scan a stored table and bind it to ``schema`` by column name.

    Of a table with ``versions`` the current one is read; ``versions=False`` takes ``path`` as it is.
    Only the declared columns are projected, cast to their declared types, so
    Catalyst prunes everything else at the scan and pushes filters into it.
    """
    df = spark.read.format(fmt).load((versions and current_version(spark, path)) or path)
    if schema is None:
        return df
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select([
        F.col(f.name) if stored.get(f.name) == f.dataType.simpleString()
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


class Tables:
    """Lazy access to the tables of one folder, ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS.get(name), versions=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
