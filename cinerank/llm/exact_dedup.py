"""Exact deduplication by block naming, in DataFrame functions only.

A text is cut into fixed-size blocks.  Each distinct block has an integer name, neighbouring names
are joined pair by pair and named again, and after log2(blocks) steps one name stands for the text.
A name is the value's place in a 64-bit hash order.  That no name stands for two different values
is checked over the whole table; if one does, all names are drawn anew from another order.  So
equal names mean equal texts, without moving a text more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import ascii_lower, stored, texts_of

BLOCK_BYTES = 4096


def _blocks(body: Column, size: int) -> Column:
    last = F.greatest(F.lit(0), F.floor((F.octet_length(body) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * size + 1, F.lit(size)))


def _name_pairs(names: Column, order: int) -> Column:
    """Names of neighbouring pairs; an odd last name is paired with nothing."""
    return F.transform(F.sequence(F.lit(0), F.size(names) - 1, F.lit(2)),
                       lambda i: F.xxhash64(F.lit(order), F.get(names, i),
                                            F.coalesce(F.get(names, i + 1), F.lit(0)), F.size(names)))


def named_texts(docs: DataFrame, order: int = 0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``names`` of its blocks, ``blocks`` and the text's digest."""
    body = texts_of(docs).select("doc_id", F.encode(ascii_lower(F.col("text")), "UTF-8").alias("body"))
    return body.select("doc_id", F.sha2("body", 256).alias("text_sha256"), _blocks(F.col("body"), block_bytes)
                       .alias("blocks")).withColumn("names", F.transform("blocks", lambda b: F.xxhash64(F.lit(order), b)))


def with_identity(named: DataFrame, order: int = 0) -> DataFrame:
    """Adds ``identity``, the one name left when neighbouring names are joined again and again."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size("names"))).cast("int"))
    joined = F.aggregate(steps, F.col("names"),
                         lambda names, _: F.when(F.size(names) > 1, _name_pairs(names, order)).otherwise(names))
    return named.withColumn("identity", F.xxhash64(F.size("names"), F.get(joined, F.lit(0))))


def ambiguous_names(blocks: DataFrame, identities: DataFrame) -> DataFrame:
    """Names that stand for more than one block, or for more than one sequence of block names."""
    values = blocks.select(F.lit(0).alias("level"), "name", "value").unionByName(
        identities.select(F.lit(1).alias("level"), F.col("identity").alias("name"),
                          F.encode(F.array_join(F.col("names").cast("array<string>"), ","), "UTF-8").alias("value")))
    return values.distinct().groupBy("level", "name").count().filter("count > 1")


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups rows whose texts are equal after lower-casing A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the group's largest doc_id, whose
    row stays), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.  A null text
    counts as empty.  Rows that repeat a doc_id with the same text are all marked alike; a null
    doc_id is kept only if its whole group has none.
    """
    order = 0
    while True:
        named = named_texts(docs, order, block_bytes)
        known = stored(with_identity(named, order).select("doc_id", "text_sha256", "names", "identity"), "identities")
        blocks = named.select(F.explode(F.arrays_zip("names", "blocks")).alias("b")).select(
            F.col("b.names").alias("name"), F.col("b.blocks").alias("value"))
        if ambiguous_names(blocks, known).isEmpty():
            break
        order += 1
    groups = stored(known.groupBy("identity").agg(F.max("doc_id").alias("keep_id"),
                                                  F.count("*").alias("group_size")), "groups")
    return known.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
