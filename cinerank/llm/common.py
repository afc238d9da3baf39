"""What the text operators share: normal forms, intermediate tables and batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.session import store_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.  Pure ASCII texts take the faster ``lower``, which is then the same."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, a null text as the empty string."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder in the shared store for one intermediate table or file set."""
    return f"{store_root(spark)}/text/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared store and read back, which cuts its lineage and keeps results stable
    when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ids_name_rows(docs: DataFrame) -> bool:
    """Whether every row of ``docs`` has a doc_id of its own: none is null and none repeated."""
    return docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty()


def numbered(docs: DataFrame, given: str = "given_id") -> DataFrame:
    """``docs`` with a number of its own for each row as ``doc_id``, in the order of the ids, null first.

    The ids stand in column ``given``, which ``docs`` may not have yet.  Rows with the same id are spread at random over the tasks that sort."""
    ordered = docs.withColumn(given, F.col("doc_id")).orderBy(given, F.rand(1))
    return stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-rows")


def slices(frames: Iterator[pd.DataFrame], max_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in order, in pieces of about ``max_chars`` characters of ``text`` at most
    (one longer text makes a piece of its own), so that working memory doesn't follow the batch size."""
    for frame in frames:
        if len(frame):
            size = frame["text"].str.len().to_numpy().cumsum()
            for _, piece in frame.groupby(size // max_chars, sort=True):
                yield piece


def first_by_hash(rows: DataFrame, group: str, n: int) -> DataFrame:
    """Of ``rows`` (``doc_id``, ``group``) the ``n`` per group with the smallest hashed ids.

    The hash range is cut into 4,096 slices.  Their counts tell in which slice a group's ``n``-th row
    stands, so that only the rows up to there are ranked, however many the group has."""
    hashed = stored(rows.select("doc_id", group, F.xxhash64("doc_id").alias("hash")), "hashed-ids")
    hashed = hashed.withColumn("slice", F.shiftright("hash", 52))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    needed = hashed.groupBy(group, "slice").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(before), F.lit(0))).filter(F.col("before") < n)
    near = hashed.join(needed.select(group, "slice"), [group, "slice"], "left_semi")
    place = F.row_number().over(Window.partitionBy(group).orderBy("hash", "doc_id"))
    return near.withColumn("n", place).filter(F.col("n") <= n).select("doc_id", group)


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_label: int = 2000,
                    max_chars: int = 20_000) -> dict[int, list[str]]:
    """Training texts by the value (0 or 1) of ``label`` in ``labels`` (``doc_id``, ``label``).

    Per value at most ``per_label`` documents, those with the smallest hashed ids among texts of at most
    ``max_chars`` characters.  Rows with a null label or text aren't used."""
    usable = docs.filter(F.length("text") <= max_chars).select("doc_id")
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).join(
        usable, "doc_id", "left_semi")
    first = first_by_hash(known, "label", per_label)
    out: dict[int, list[str]] = {0: [], 1: []}
    for row in docs.select("doc_id", "text").join(F.broadcast(first), "doc_id").orderBy("doc_id").select(
            "label", "text").collect():
        out[row.label].append(row.text)
    return out
