"""Popularity and average-score statistics, per-genre rankings and rating profiles.

All aggregations are plain ``groupBy`` aggregates, so Spark combines partial
results map-side before the shuffle: a film holding a tenth of all ratings costs
one partial row per map task, not a hot reducer.  The genre labels are a fixed
twenty-entry literal array matched per film in a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.time import year_month
from cinerank.operators.lists import top_k_per_key

# The twenty genre labels of the per-genre rankings, in their published order.
GENRE_LABELS = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family",
    "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery", "Romance", "Science", "Tv",
    "Thriller", "War", "Western",
)


def distinct_films(films: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One catalogue row per mid; rows sharing a mid are identical copies.

    With ``columns`` (which must include ``mid``) only those are kept, and a hash
    ``distinct`` over them does the work without sorting long text columns.
    """
    if columns:
        return films.select(*columns).distinct()
    return films.dropDuplicates(["mid"])


def rating_counts(ratings: DataFrame) -> DataFrame:
    """All-time ratings per film, repeats included: (mid, count)."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def rating_months(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each rating with its calendar month ``yyyyMM`` in zone ``tz``: (mid, score, yearmonth)."""
    return ratings.select("mid", "score", year_month(F.col("timestamp"), tz).alias("yearmonth"))


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings per film per month, every month of the log: (mid, count, yearmonth)."""
    return (rating_months(ratings, tz).groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("count")).select("mid", "count", "yearmonth"))


def month_cells(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """(yearmonth, mid, count, score_sum): the rating log reduced to one row per film and month,
    from which counts, monthly counts and means all roll up."""
    return (ratings.select(year_month(F.col("timestamp"), tz).alias("yearmonth"), "mid", "score")
            .groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("score_sum")))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per film, no minimum count: (mid, avg)."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def films_with_average(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows joined to their mean score; unrated films and unknown mids drop out."""
    return distinct_films(films).join(average_scores(ratings), "mid")


def film_labels(films: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """(genres, mid) for every label contained, ignoring case, in a film's genre string.

    Substring matching is kept on purpose: ``Music`` matches ``Musical`` and ``Tv``
    matches ``TV Movie``.  The label list is a literal array tested against each
    film in one projection, so the match needs no join, broadcast or shuffle.
    """
    lowered = F.lower(F.col("genres"))
    lab = F.array(*[F.lit(lbl) for lbl in labels])
    matched = F.filter(lab, lambda lbl: lowered.contains(F.lower(lbl)))
    return (distinct_films(films, ["mid", "genres"]).filter(F.col("genres").isNotNull() & (F.col("genres") != ""))
            .select(F.explode(matched).alias("genres"), "mid"))


def genre_members(films: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """(genres, mid, avg) for every rated film whose genres contain the label."""
    return film_labels(films, labels).join(average_scores(ratings), "mid").select("genres", "mid", "avg")


def genre_top_items(films: DataFrame, ratings: DataFrame, k: int = 10,
                    labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """The ``k`` best-averaged films per label, ranked: (genres, rank, mid, avg)."""
    ranked = top_k_per_key(genre_members(films, ratings, labels), "genres", "avg", "mid", k)
    return ranked.select("genres", F.col("rank").cast("int"), "mid", "avg")


def top_films_per_month(ratings: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``k`` most rated films of every month: (yearmonth, rank, mid, count)."""
    counts = monthly_rating_counts(ratings, tz)
    ranked = top_k_per_key(counts, "yearmonth", "count", "mid", k)
    return ranked.select("yearmonth", F.col("rank").cast("int"), "mid", "count")


def genre_rating_counts(films: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Per label: rated member films, their ratings and mean score.

    Ratings are first reduced to one row per film, then fanned out to labels, so
    the label join touches films, not ratings.
    """
    per_film = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    return (film_labels(films, labels).join(per_film, "mid").groupBy("genres")
            .agg(F.count(F.lit(1)).alias("films"), F.sum("n").alias("ratings"),
                 (F.sum("s") / F.sum("n")).alias("avg_score")))


def genre_monthly_counts(films: DataFrame, ratings: DataFrame, tz: str = "UTC",
                         labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Ratings per label per month: (genres, yearmonth, count)."""
    per_film_month = (ratings.select("mid", year_month(F.col("timestamp"), tz).alias("yearmonth"))
                      .groupBy("mid", "yearmonth").agg(F.count(F.lit(1)).alias("n")))
    return (film_labels(films, labels).join(per_film_month, "mid").groupBy("genres", "yearmonth")
            .agg(F.sum("n").alias("count")))


def user_genre_profile(films: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Per (uid, label): ratings of member films and their mean score.

    Ratings are reduced to (uid, mid) first; the film-to-label map is small next to
    the ratings, and the join lets adaptive execution split a hot film.
    """
    per_pair = ratings.groupBy("uid", "mid").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    return (per_pair.join(film_labels(films, labels), "mid").groupBy("uid", "genres")
            .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("avg_score")))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct films, mean score, first and last rating time."""
    return ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("mid").alias("films"),
        F.avg("score").alias("avg_score"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """(uid, mid) pairs rated more than once, with their score and time spread."""
    return (ratings.groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("ratings"), F.min("score").alias("min_score"),
        F.max("score").alias("max_score"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts")).filter(F.col("ratings") >= 2))


def orphan_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Films referenced by ratings but missing from the catalogue: (mid, ratings, users)."""
    per_film = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("ratings"),
                                          F.countDistinct("uid").alias("users"))
    return per_film.join(films.select("mid"), "mid", "left_anti")


def score_histogram(ratings: DataFrame) -> DataFrame:
    """Per film, how many ratings gave each score: (mid, score, count)."""
    return ratings.groupBy("mid", "score").agg(F.count(F.lit(1)).alias("count"))


def film_rating_drift(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per film and month: ratings, mean score, the mean of the film's previous rated
    month and the change: (mid, yearmonth, ratings, avg, prev_avg, change).

    Ratings are first reduced to one row per film and month; the window then runs
    over a film's months only, so even the most rated film is a short partition.
    """
    from pyspark.sql import Window

    cells = month_cells(ratings, tz).select(
        "mid", "yearmonth", F.col("count").alias("ratings"), (F.col("score_sum") / F.col("count")).alias("avg"))
    prev = F.lag("avg").over(Window.partitionBy("mid").orderBy("yearmonth"))
    return (cells.withColumn("prev_avg", prev)
            .withColumn("change", F.col("avg") - F.col("prev_avg")))


def user_taste_shift(films: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Per user, the labels whose share of the user's ratings changed most between the halves of their history.

    (uid, rank, genres, first_share, second_share, change).  Ratings are ordered by time, then film; of an odd number the
    second half has one more.  Users with one rating are left out.  Changes are ranked as exact fractions: both have the
    denominator n1 * n2, so whole numerators are compared.
    """
    from pyspark.sql import Window

    own = Window.partitionBy("uid")
    placed = ratings.select(
        "uid", "mid", F.row_number().over(own.orderBy("timestamp", "mid")).alias("place"), F.count(F.lit(1)).over(own).alias("n"))
    first = F.col("place") <= F.floor(F.col("n") / 2)
    per_film = placed.filter("n > 1").groupBy("uid", "mid").agg(
        F.max("n").alias("n"), F.count_if(first).alias("a"), F.count_if(~first).alias("b"))
    shares = per_film.join(film_labels(films, labels), "mid").groupBy("uid", "genres").agg(
        F.floor(F.max("n") / 2).alias("n1"), F.ceil(F.max("n") / 2).alias("n2"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    size = F.abs(F.col("b") * F.col("n1") - F.col("a") * F.col("n2"))
    return shares.select(
        "uid", F.row_number().over(own.orderBy(size.desc(), "genres")).alias("rank"), "genres",
        (F.col("a") / F.col("n1")).alias("first_share"), (F.col("b") / F.col("n2")).alias("second_share")).withColumn(
        "change", F.col("second_share") - F.col("first_share"))
