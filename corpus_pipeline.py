"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it keeps, with all their
columns; the last returns the places of their pieces in training sequences.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import contamination, exact_dedup, jaccard, language, packing
from cinerank.llm.common import ids_name_rows, numbered, stored
from cinerank.llm.jobs import documents, tokenizer_path


def by_row(stage: Callable) -> Callable:
    """Lets a stage that chooses by doc_id judge each row alone: where ids are repeated or null, it works on numbered rows."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if ids_name_rows(docs):
            return stage(spark, docs, sf_dir)
        given = "given_id"
        while given in docs.columns:
            given += "_"
        return stage(spark, numbered(docs, given), sf_dir).withColumn("doc_id", F.col(given)).select(docs.columns)

    return run_stage


@by_row
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, those whose text is null or has no letter, and names the language of
    those that have no ``lang``.  If no document has one, all texts with a letter stay as they are."""
    trees = language.train_languages(docs)
    if not trees.languages:
        return docs.filter(language.has_letter(F.col("text")))
    known = language.identify_languages(docs, trees).filter(F.col("lang_pred") != language.UNKNOWN)
    lang = F.coalesce("d.lang", "known.lang_pred").alias("lang")
    return docs.alias("d").join(known.alias("known"), "doc_id").select(
        *[lang if c == "lang" else "doc_id" if c == "doc_id" else F.col(f"d.`{c}`") for c in docs.columns])


@by_row
def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts; null and empty ones are equal."""
    return docs.join(exact_dedup.exact_groups(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


@by_row
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of similar ones, and all without words."""
    groups = jaccard.similar_groups(docs)
    return docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


@by_row
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(contamination.contaminated_items(docs, benchmark).select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences.  Rows are packed one by one, also repeated ones; a text that is null or
    empty is one end id."""
    return packing.pack(packing.cut_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each result written to the shared store and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
