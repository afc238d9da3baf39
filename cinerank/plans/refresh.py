"""Bringing the stored library up to date with a delivery of text files.

Delivered ratings, tags and rejected lines stay in a folder per delivery; the logs are never copied.  One stored version holds
the catalogue and the record of deliveries that count, so readers see all of a delivery or nothing of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.catalog import item_tag_sets
from cinerank.operators.stats import distinct_films
from cinerank.schemas import FILM_COLUMNS, FILMS, RATINGS, TAGS
from cinerank.session import tables_home
from cinerank.sources import delimited
from cinerank.sources.store import export_documents, read_documents
from cinerank.sources.tables import Tables, read_table
from cinerank.sources.versions import current_version, write_version

LIBRARY_DOCUMENTS = T.StructType([*FILMS.fields, T.StructField("tags", T.StringType()), T.StructField("count", T.LongType()),
                                  T.StructField("avg", T.DoubleType())])


def content_id(*files: DataFrame) -> str:
    """An id made from the names of delivered files and the lines in them, in whatever order Spark reads them."""
    lines = [f.select(F.lit(kind).alias("kind"), "file", "value") for kind, f in enumerate(files)]
    parts = [F.sum(F.xxhash64(F.lit(seed), "kind", "file", "value").cast("decimal(38,0)")) for seed in (1, 2)]
    n, *sums = lines[0].unionByName(lines[1]).unionByName(lines[2]).agg(F.count(F.lit(1)), *parts).first()
    return f"d{n}-" + "".join(f"{int(x or 0) % (1 << 64):016x}" for x in sums)


def library(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The catalogue, rating log and tag log as of the last delivery, and the record of deliveries (``delivery``)."""
    t, home = Tables(spark, tables_dir), tables_home(spark, "library", tables_dir)
    version = current_version(spark, home)
    if version is None:
        return distinct_films(t.films), t.film_ratings, t.film_tags, spark.createDataFrame([], "delivery string")
    deliveries = read_table(spark, f"{version}/deliveries", versions=False)

    def with_deliveries(stored: DataFrame, name: str, schema: T.StructType) -> DataFrame:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("delivery", T.StringType())])).parquet(f"{home}/{name}")
        return stored.unionByName(rows.join(deliveries, "delivery", "left_semi").drop("delivery"))

    return (read_table(spark, f"{version}/films", FILMS, versions=False), with_deliveries(t.film_ratings, "ratings", RATINGS),
            with_deliveries(t.film_tags, "tags", TAGS), deliveries)


def run_delivery_refresh_job(spark: SparkSession, tables_dir: str, films_path: str, ratings_path: str, tags_path: str) -> DataFrame:
    """Loads a delivery, each path a folder of text files, into the stored library and publishes every film with its tags
    and rating statistics as search documents.

    A delivered film replaces the stored one; of its versions the last line in the last file counts.  Ratings and tags are added.
    Unparsable lines go to ``rejected`` with their file.  A delivery with the same files and lines as an earlier one adds nothing.
    Deliveries are loaded one at a time.  Returns the documents.
    """
    home = tables_home(spark, "library", tables_dir)
    lines = {kind: delimited.read_delivery(spark, path) for kind, path in (("film", films_path), ("rating", ratings_path), ("tag", tags_path))}
    delivery = content_id(*lines.values())
    films, _, _, deliveries = library(spark, tables_dir)
    if deliveries.filter(F.col("delivery") == delivery).isEmpty():
        typed = {kind: delimited.typed_lines(rows, kind) for kind, rows in lines.items()}
        rejected = delimited.bad_rows(typed["film"]).unionByName(delimited.bad_rows(typed["rating"])).unionByName(delimited.bad_rows(typed["tag"]))
        for name, rows in (("ratings", delimited.valid_rows(typed["rating"], "rating").drop("line_no")),
                           ("tags", delimited.valid_rows(typed["tag"], "tag").drop("line_no")), ("rejected", rejected)):
            rows.write.mode("overwrite").parquet(f"{home}/{name}/delivery={delivery}")
        new = delimited.latest_per_key(delimited.valid_rows(typed["film"], "film"), "mid", "line_no").select(*FILM_COLUMNS)
        record = deliveries.unionByName(spark.createDataFrame([(delivery,)], "delivery string"))

        def write(folder: str) -> None:
            new.write.parquet(f"{folder}/delivered")
            delivered = read_table(spark, f"{folder}/delivered", FILMS, versions=False)
            films.select(*FILM_COLUMNS).join(delivered.select("mid"), "mid", "left_anti").unionByName(delivered).write.parquet(f"{folder}/films")
            record.coalesce(1).write.parquet(f"{folder}/deliveries")

        write_version(spark, home, write)
    films, ratings, tags, _ = library(spark, tables_dir)
    scores = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg"))
    docs = films.join(item_tag_sets(tags), "mid", "left").join(scores, "mid", "left").fillna(0, "count")
    export_documents(docs, f"{home}/search_documents", "mid")
    return read_documents(spark, f"{home}/search_documents", LIBRARY_DOCUMENTS)
