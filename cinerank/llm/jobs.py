"""One job per text operator, applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (contamination, exact_dedup, filter_audit, jaccard, language, licences, minhash, packing, quality,
                          ranked_search, secrets, token_files, toxicity)
from cinerank.llm.common import sample_labelled, scratch_path

#: Rows of the documents that one exact group query returns, in DuckDB's dialect.
EXACT_GROUPS_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM t WINDOW same AS (PARTITION BY body)"""


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def run_exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_groups(documents(spark, tables_dir))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 ids."""
    return packing.pack(packing.cut_pieces(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json")))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' ids to compressed token files and returns what stands in them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences declared in each document that declares any."""
    return licences.licences_of(documents(spark, tables_dir))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two of three folds of the labelled ones."""
    docs, held_out = documents(spark, tables_dir), fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").filter(~held_out)
    sample = sample_labelled(docs, labels, "quality")
    return _scored(quality.score_quality(docs, quality.train_quality(sample[0], sample[1])), held_out)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items' ids."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return contamination.contaminated_documents(documents(spark, tables_dir), benchmark)


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, all spans, and how many values look live or widely copied."""
    base = secrets.span_list(F.col("base"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, lambda k: F.when(k == kind, k)))).cast("long").alias(f"n_{kind}")
              for kind, *_ in secrets.BASE_PATTERNS]
    return secrets.scan_secrets(documents(spark, tables_dir)).select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
        secrets.span_list(F.concat("base", "added")).alias("spans"), "n_live", "n_copied")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four of five folds of the labelled ones."""
    docs, held_out = documents(spark, tables_dir), fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").filter(~held_out)
    sample = sample_labelled(docs, labels, "toxic")
    return _scored(toxicity.score_toxicity(docs, toxicity.train_toxicity(sample[1], sample[0])), held_out)


def run_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams."""
    return jaccard.similar_groups(documents(spark, tables_dir))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs, held_out = documents(spark, tables_dir), fold(F.col("doc_id"), 5) == 0
    found = language.identify_languages(docs, language.train_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its wording comes from."""
    return ranked_search.search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stays of each."""
    return minhash.near_duplicates(documents(spark, tables_dir))


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes per source, in every order of the filters."""
    return filter_audit.audit_filters(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
