"""Catalogue enrichment: tag sets, tagged catalogue, overviews and tag popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.lists import top_k_per_key
from cinerank.operators.stats import distinct_films


def joined_tag_set(tags: Column, sep: str = "|") -> Column:
    """Aggregate expression: distinct tags, case-sensitive, sorted by code point, joined by ``sep``.

    Spark compares strings by their UTF-8 bytes, which orders like code points.
    """
    return F.concat_ws(sep, F.array_sort(F.collect_set(tags)))


def item_tag_sets(tags: DataFrame, sep: str = "|") -> DataFrame:
    """One row per tagged mid with its pipe-joined distinct tags: (mid, tags).

    Tags are deduplicated per (mid, tag) before the per-film collect, so a film
    tagged by many users ships each distinct tag once through the shuffle.
    """
    pairs = tags.select("mid", "tag").distinct()
    return pairs.groupBy("mid").agg(joined_tag_set(F.col("tag"), sep).alias("tags"))


def films_with_tags(films: DataFrame, tags: DataFrame, sep: str = "|") -> DataFrame:
    """Each catalogue film with its tag set; NULL for untagged films, unknown mids ignored."""
    return distinct_films(films).join(item_tag_sets(tags, sep), "mid", "left")


def untagged_films(films: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalogue films that nobody tagged: (mid, name)."""
    return distinct_films(films, ["mid", "name"]).join(tags.select("mid").distinct(), "mid", "left_anti")


def film_summary(films: DataFrame, ratings: DataFrame, tags: DataFrame, sep: str = "|") -> DataFrame:
    """One overview row per catalogue film: ratings, distinct raters, mean score, tag set."""
    per_film = ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("uid").alias("raters"),
        F.avg("score").alias("avg_score"))
    base = distinct_films(films, ["mid", "name"])
    return (base.join(per_film, "mid", "left").join(item_tag_sets(tags, sep), "mid", "left")
            .select("mid", "name", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
                    F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"), "avg_score", "tags"))


def tag_popularity(tags: DataFrame, casefold: bool = False) -> DataFrame:
    """Per tag: uses (rows), distinct films and distinct users.

    With ``casefold`` tags are lower-cased first (full Unicode mapping), so case
    variants count as one tag.
    """
    t = tags.select(F.lower("tag").alias("tag") if casefold else F.col("tag"), "mid", "uid")
    return t.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("mid").alias("films"),
                                F.countDistinct("uid").alias("users"))


def top_tags_per_film(tags: DataFrame, k: int = 5) -> DataFrame:
    """Each film's ``k`` most used tags, exact strings, ties by tag: (mid, rank, tag, uses).

    Uses are counted per (mid, tag) with a partial aggregate first, so a tag given
    to a film by many users reaches the ranking as one row.
    """
    uses = tags.groupBy("mid", "tag").agg(F.count(F.lit(1)).alias("uses"))
    w = top_k_per_key(uses, "mid", "uses", "tag", k)
    return w.select("mid", F.col("rank").cast("int"), "tag", "uses")


def tag_trend(tags: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per exact tag and calendar month of tagging: uses and distinct films.

    (tag, yearmonth, uses, films); each (tag, month) is one group, so a popular
    tag is spread over its months.
    """
    from cinerank.functions.time import year_month

    return (tags.select("tag", year_month(F.col("timestamp"), tz).alias("yearmonth"), "mid")
            .groupBy("tag", "yearmonth")
            .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("mid").alias("films")))
