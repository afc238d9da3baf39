"""Loading a delivery of text files into the store, and maintaining stored tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.catalog import films_with_tags, item_tag_sets
from cinerank.operators.stats import distinct_films
from cinerank.plans.sqlparts import FILM_LINES_CTE, RATING_LINES_CTE, TAG_LINES_CTE
from cinerank.schemas import FILM_COLUMNS, FILMS, RATINGS, TAGS
from cinerank.session import store_path
from cinerank.sources import delimited
from cinerank.sources.store import export_documents, publish, read_documents, write_table
from cinerank.sources.tables import Tables, read_table

SEARCH_DOCUMENT_SCHEMA = T.StructType(FILMS.fields + [T.StructField("tags", T.StringType())])


def run_parse_film_lines(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed film rows from the delivered catalogue file."""
    return delimited.parse_film_lines(Tables(spark, tables_dir).film_lines, on_error)


PARSE_FILM_LINES_SQL = f"WITH {FILM_LINES_CTE} SELECT * FROM valid_films"


def run_parse_rating_lines(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed rating rows from the delivered rating file."""
    return delimited.parse_rating_lines(Tables(spark, tables_dir).rating_lines, on_error)


PARSE_RATING_LINES_SQL = f"WITH {RATING_LINES_CTE} SELECT * FROM valid_ratings"


def run_parse_tag_lines(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed tag rows from the delivered tag file."""
    return delimited.parse_tag_lines(Tables(spark, tables_dir).tag_lines, on_error)


PARSE_TAG_LINES_SQL = f"WITH {TAG_LINES_CTE} SELECT * FROM valid_tags"


def run_rejected_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of unparsable delivered lines, written next to the loaded tables."""
    t = Tables(spark, tables_dir)
    bad = delimited.rejected_lines(t.film_lines, t.rating_lines, t.tag_lines)
    return publish(spark, bad, store_path(spark, "load/rejected_lines"), sort_by=["file", "line_no"])


REJECTED_DELIVERY_LINES_SQL = f"""
WITH {FILM_LINES_CTE}, {RATING_LINES_CTE}, {TAG_LINES_CTE}
SELECT 'film_lines' AS file, line_no, value FROM film_lines WHERE line_no NOT IN (SELECT line_no FROM valid_films)
UNION ALL
SELECT 'rating_lines', line_no, value FROM rating_lines WHERE line_no NOT IN (SELECT line_no FROM valid_ratings)
UNION ALL
SELECT 'tag_lines', line_no, value FROM tag_lines WHERE line_no NOT IN (SELECT line_no FROM valid_tags)
"""


def search_documents(films: DataFrame, tags: DataFrame) -> DataFrame:
    """One document per catalogue mid: its fields plus the pipe-joined tag set."""
    return films_with_tags(films, tags)


def run_data_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the delivery that stands in the line tables of a folder; see ``load_delivery``."""
    t = Tables(spark, tables_dir)
    return load_delivery(spark, t.film_lines, t.rating_lines, t.tag_lines)


def run_file_load_job(spark: SparkSession, films_path: str, ratings_path: str, tags_path: str) -> DataFrame:
    """Loads a delivery of text files, each path a file, a folder or a pattern; see ``load_delivery``."""
    return load_delivery(spark, *[delimited.read_lines(spark, path) for path in (films_path, ratings_path, tags_path)])


def load_delivery(spark: SparkSession, film_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Loads one delivery of catalogue, rating and tag lines (``line_no``, ``value``) into the store.

    Writes typed ``films``, ``ratings`` and ``tags`` snapshots (every valid line,
    repeats kept), a ``rejected_lines`` quarantine, and replaces the search
    corpus with one JSON document per mid, built from the latest valid line of
    each film and the tags delivered for it.  Returns the exported documents.
    """
    # each file is read and typed once; valid rows and the quarantine come from the same pass
    typed = {kind: delimited.typed_lines(lines, kind).persist(StorageLevel.MEMORY_AND_DISK)
             for kind, lines in [("film", film_lines), ("rating", rating_lines), ("tag", tag_lines)]}
    write_table(delimited.valid_rows(typed["film"], "film"), store_path(spark, "load/films"), sort_by=["mid"])
    write_table(delimited.valid_rows(typed["rating"], "rating").drop("line_no"), store_path(spark, "load/ratings"),
                sort_by=["uid", "mid"])
    write_table(delimited.valid_rows(typed["tag"], "tag").drop("line_no"), store_path(spark, "load/tags"),
                sort_by=["mid"])
    rejected = (delimited.bad_rows(typed["film"], "film_lines")
                .unionByName(delimited.bad_rows(typed["rating"], "rating_lines"))
                .unionByName(delimited.bad_rows(typed["tag"], "tag_lines")))
    write_table(rejected, store_path(spark, "load/rejected_lines"), sort_by=["file", "line_no"])
    for df in typed.values():
        df.unpersist()
    films = read_table(spark, store_path(spark, "load/films"))
    tags = read_table(spark, store_path(spark, "load/tags"), TAGS)
    latest = delimited.latest_per_key(films, "mid", "line_no").select(*FILM_COLUMNS)
    docs = latest.join(item_tag_sets(tags), "mid", "left")
    corpus = store_path(spark, "load/search_documents")
    export_documents(docs, corpus, "mid")
    return read_documents(spark, corpus, SEARCH_DOCUMENT_SCHEMA)


DATA_LOAD_JOB_SQL = f"""
WITH {FILM_LINES_CTE}, {TAG_LINES_CTE},
latest AS (SELECT * EXCLUDE (line_no, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY line_no DESC) AS rn FROM valid_films) WHERE rn = 1),
t AS (SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "binary") AS tags
      FROM (SELECT DISTINCT mid, tag FROM valid_tags) GROUP BY mid)
SELECT latest.*, t.tags FROM latest LEFT JOIN t USING (mid)
"""


def run_export_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the search corpus with the tag-enriched catalogue; returns the corpus read back."""
    t = Tables(spark, tables_dir)
    corpus = store_path(spark, "search_documents")
    export_documents(search_documents(t.films, t.film_tags), corpus, "mid")
    return read_documents(spark, corpus, SEARCH_DOCUMENT_SCHEMA)


EXPORT_SEARCH_DOCUMENTS_SQL = """
WITH t AS (SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "binary") AS tags
           FROM (SELECT DISTINCT mid, tag FROM film_tags) GROUP BY mid)
SELECT f.*, t.tags FROM (SELECT DISTINCT * FROM films) f LEFT JOIN t USING (mid)
"""


def run_store_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rating log as a snapshot clustered by (uid, mid) and read it back.

    Range partitioning on (uid, mid) plus a sort inside each file keeps every
    file and row group to a narrow key range, so readers filtering on uid (and
    mid within a user) skip the rest by file statistics.
    """
    ratings = Tables(spark, tables_dir).film_ratings
    path = store_path(spark, "film_ratings_snapshot")
    clustered = ratings.repartitionByRange("uid", "mid")
    write_table(clustered, path, sort_by=["uid", "mid"])
    return read_table(spark, path, RATINGS)


STORE_ROUND_TRIP_SQL = 'SELECT uid, mid, score, "timestamp" FROM film_ratings'


def run_merge_catalogue_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the delivered catalogue into the stored one by mid; published as ``catalogue``.

    The delivered side is reduced to its latest line per mid with a partial
    aggregate; stored rows survive through an anti join on the delivered mids.
    """
    t = Tables(spark, tables_dir)
    delivered = delimited.latest_per_key(delimited.parse_film_lines(t.film_lines), "mid", "line_no")
    delivered = delivered.select(*FILM_COLUMNS, F.lit("delivered").alias("source"))
    stored = (distinct_films(t.films).join(delivered.select("mid"), "mid", "left_anti")
              .select(*FILM_COLUMNS, F.lit("stored").alias("source")))
    return publish(spark, delivered.unionByName(stored), store_path(spark, "catalogue"), sort_by=["mid"])


MERGE_CATALOGUE_DELIVERY_SQL = f"""
WITH {FILM_LINES_CTE},
latest AS (SELECT * EXCLUDE (line_no, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY line_no DESC) AS rn FROM valid_films) WHERE rn = 1)
SELECT *, 'delivered' AS source FROM latest
UNION ALL
SELECT *, 'stored' AS source FROM (SELECT DISTINCT * FROM films) WHERE mid NOT IN (SELECT mid FROM latest)
"""


def delivery_id(lines: DataFrame) -> str:
    """An id made from the delivered lines themselves: the same file has the same id, another file another one."""
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("line_no", "value")).alias("x"),
                    F.bit_xor(F.xxhash64("value", "line_no")).alias("y")).first()
    return f"d{row.n}-{(row.x or 0) & (2 ** 64 - 1):016x}{(row.y or 0) & (2 ** 64 - 1):016x}"


def append_ratings(spark: SparkSession, ratings_path: str, rows: DataFrame, delivery: str) -> DataFrame:
    """Append ``rows`` to the rating table at ``ratings_path`` as delivery ``delivery``; returns its stored rows.

    Each delivery owns the folder ``delivery=<id>``, written even when it has no valid row, so every
    delivery is on record.  Re-running one replaces its own rows and appends nothing; others are untouched.
    """
    path = f"{ratings_path}/delivery={delivery}"
    rows.select("uid", "mid", "score", "timestamp").sortWithinPartitions("uid", "mid").write.mode("overwrite").parquet(path)
    return read_table(spark, path, RATINGS)


def run_append_rating_delivery(spark: SparkSession, tables_dir: str, delivery: str | None = None) -> DataFrame:
    """Stored ratings plus the valid delivered ones, idempotent per delivery.

    Only the delivery is written, beside the deliveries before it, so an append never copies the
    stored log.  ``delivery`` names it; by default its content does.
    """
    t = Tables(spark, tables_dir)
    rows = append_ratings(spark, store_path(spark, "rating_deliveries"), delimited.parse_rating_lines(t.rating_lines),
                          delivery or delivery_id(t.rating_lines))
    return t.film_ratings.unionByName(rows)


APPEND_RATING_DELIVERY_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT uid, mid, score, "timestamp" FROM film_ratings
UNION ALL SELECT uid, mid, score, "timestamp" FROM valid_ratings
"""
