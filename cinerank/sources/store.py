"""Publishing tables: versioned snapshots, keyed JSON export, idempotent appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinerank.sources.tables import read_table
from cinerank.sources.versions import current_version, write_version


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = (), fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path`` with a new snapshot of ``df``; returns the snapshot's own folder.

    ``sort_by`` clusters rows inside each file so that file min/max statistics let
    later lookups on those columns skip row groups; it sorts within partitions only,
    so no extra shuffle is added.  ``read_table`` finds the latest complete snapshot; results read from an
    older one stay readable.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return write_version(df.sparkSession, path, writer.save)


def publish(spark: SparkSession, df: DataFrame, path: str, sort_by: Sequence[str] = (),
            schema=None) -> DataFrame:
    """Write ``df`` as a snapshot and return the table read back from the store.

    Reading back cuts the lineage, so the caller's result never recomputes the job.
    """
    snapshot = write_table(df, path, sort_by=sort_by)
    return read_table(spark, snapshot, schema if schema is not None else df.schema)


def export_documents(docs: DataFrame, path: str, id_col: str = "mid",
                     order_by: Sequence = ()) -> None:
    """Replace a search corpus with one JSON document per ``id_col``.

    When several rows share an id, the first one under ``order_by`` wins (any one
    when no order is given); documents are partitioned by id so a corpus loader
    can route them by key.  The whole corpus is replaced once the new one is complete.
    """
    if order_by:
        w = Window.partitionBy(id_col).orderBy(*order_by)
        docs = docs.withColumn("_doc_rank", F.row_number().over(w)).filter("_doc_rank = 1").drop("_doc_rank")
    else:
        docs = docs.dropDuplicates([id_col])
    writer = docs.repartition(id_col).sortWithinPartitions(id_col).write.option("ignoreNullFields", "false")
    write_version(docs.sparkSession, path, writer.json)


def read_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported JSON corpus under its declared schema."""
    return spark.read.schema(schema).json(current_version(spark, path) or path)
