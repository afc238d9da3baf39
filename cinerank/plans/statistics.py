"""Popularity and average-score statistics, genre rankings and profiling reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, stats
from cinerank.operators.lists import sorted_recs, top_k_per_key
from cinerank.operators.yardstick import rating_yardstick
from cinerank.plans.sqlparts import LABELS_CTE
from cinerank.session import store_path
from cinerank.sources.store import publish
from cinerank.sources.tables import Tables

_LABELS_SQL = ", ".join(f"('{g}')" for g in stats.GENRE_LABELS)
_MONTH_SQL = "(year(make_timestamp(\"timestamp\" * 1000000)) * 100 + month(make_timestamp(\"timestamp\" * 1000000)))::INT"
_MEMBERS_CTE = f"""
labels(label) AS (VALUES {_LABELS_SQL}),
f AS (SELECT DISTINCT mid, genres FROM films),
film_labels AS (SELECT label AS genres, f.mid FROM f JOIN labels
                ON contains(lower(f.genres), lower(label)))
"""


def run_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time ratings per film, most rated first; published as ``rating_counts``."""
    out = publish(spark, stats.rating_counts(Tables(spark, tables_dir).film_ratings),
                  store_path(spark, "rating_counts"), sort_by=["mid"])
    return out.orderBy(F.desc("count"), "mid")


RATING_COUNTS_SQL = """
SELECT mid, count(*) AS count FROM film_ratings GROUP BY mid ORDER BY count DESC, mid
"""


def run_rating_months(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Each rating tagged with its calendar month ``yyyyMM``."""
    return stats.rating_months(Tables(spark, tables_dir).film_ratings, tz)


RATING_MONTHS_SQL = f"SELECT mid, score, {_MONTH_SQL} AS yearmonth FROM film_ratings"


def run_monthly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per film and month over the whole log; published as ``monthly_rating_counts``."""
    out = publish(spark, stats.monthly_rating_counts(Tables(spark, tables_dir).film_ratings),
                  store_path(spark, "monthly_rating_counts"), sort_by=["yearmonth", "mid"])
    return out.orderBy("yearmonth", "count", "mid")


MONTHLY_RATING_COUNTS_SQL = f"""
SELECT mid, count(*) AS count, {_MONTH_SQL} AS yearmonth FROM film_ratings
GROUP BY ALL ORDER BY yearmonth, count, mid
"""


def run_average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean score per rated film; published as ``average_scores``."""
    return publish(spark, stats.average_scores(Tables(spark, tables_dir).film_ratings),
                   store_path(spark, "average_scores"), sort_by=["mid"])


AVERAGE_SCORES_SQL = "SELECT mid, avg(score) AS avg FROM film_ratings GROUP BY mid"


def run_films_with_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue joined to mean scores; unrated films drop out."""
    t = Tables(spark, tables_dir)
    return stats.films_with_average(t.films, t.film_ratings)


FILMS_WITH_AVERAGE_SQL = """
SELECT f.*, a.avg FROM (SELECT DISTINCT * FROM films) f
JOIN (SELECT mid, avg(score) AS avg FROM film_ratings GROUP BY mid) a USING (mid)
"""


def run_genre_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated film under each genre label its genre string contains."""
    t = Tables(spark, tables_dir)
    return stats.genre_members(t.films, t.film_ratings)


GENRE_MEMBERS_SQL = f"""
WITH {_MEMBERS_CTE},
a AS (SELECT mid, avg(score) AS avg FROM film_ratings GROUP BY mid)
SELECT genres, mid, avg FROM film_labels JOIN a USING (mid)
"""


def run_genre_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated films of each genre label, as ranked rows."""
    t = Tables(spark, tables_dir)
    return stats.genre_top_items(t.films, t.film_ratings, k=10)


GENRE_TOP_ITEMS_SQL = f"""
WITH {_MEMBERS_CTE},
a AS (SELECT mid, avg(score) AS avg FROM film_ratings GROUP BY mid),
r AS (SELECT genres, mid, avg, row_number() OVER (PARTITION BY genres ORDER BY avg DESC, mid) AS rank
      FROM film_labels JOIN a USING (mid))
SELECT genres, rank::INT AS rank, mid, avg FROM r WHERE rank <= 10
"""


def run_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics job: publishes rating_counts, monthly_rating_counts,
    average_scores and genre_top_items, and returns the genre lists.

    The rating log is scanned once: it is reduced to per (month, film) counts and
    score sums, kept in memory and on disk (a lost block is recomputed from the
    scan), and the three statistics are rolled up from that much smaller table.
    Score sums of half-step scores are exact, so the means equal a direct average.
    """
    t = Tables(spark, tables_dir)
    ratings, films = t.film_ratings, t.films
    cells = stats.month_cells(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    publish(spark, cells.select("mid", "count", "yearmonth"), store_path(spark, "monthly_rating_counts"),
            sort_by=["yearmonth", "mid"])
    per_film = cells.groupBy("mid").agg(F.sum("count").alias("count"), F.sum("score_sum").alias("score_sum"))
    publish(spark, per_film.select("mid", "count"), store_path(spark, "rating_counts"), sort_by=["mid"])
    averages = publish(spark, per_film.select("mid", (F.col("score_sum") / F.col("count")).alias("avg")),
                       store_path(spark, "average_scores"), sort_by=["mid"])
    members = stats.film_labels(films).join(averages, "mid")
    ranked = top_k_per_key(members, "genres", "avg", "mid", 10)
    lists = ranked.groupBy("genres").agg(sorted_recs(F.col("mid"), F.col("avg")).alias("recs"))
    out = publish(spark, lists, store_path(spark, "genre_top_items"), sort_by=["genres"])
    cells.unpersist()
    return out


STATISTICS_JOB_SQL = f"""
WITH {_MEMBERS_CTE},
a AS (SELECT mid, avg(score) AS avg FROM film_ratings GROUP BY mid),
r AS (SELECT genres, mid, avg, row_number() OVER (PARTITION BY genres ORDER BY avg DESC, mid) AS rank
      FROM film_labels JOIN a USING (mid))
SELECT genres, list({{'mid': mid, 'score': avg}} ORDER BY rank) AS recs FROM r WHERE rank <= 10 GROUP BY genres
"""


def run_top_films_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most rated films of every calendar month."""
    return stats.top_films_per_month(Tables(spark, tables_dir).film_ratings, k=10)


TOP_FILMS_PER_MONTH_SQL = f"""
WITH c AS (SELECT {_MONTH_SQL} AS yearmonth, mid, count(*) AS count FROM film_ratings GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid) AS rank FROM c)
SELECT yearmonth, rank::INT AS rank, mid, count FROM r WHERE rank <= 10
"""


def run_genre_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre label: rated member films, their ratings and mean score."""
    t = Tables(spark, tables_dir)
    return stats.genre_rating_counts(t.films, t.film_ratings)


GENRE_RATING_COUNTS_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT genres, count(DISTINCT mid) AS films, count(*) AS ratings, avg(score) AS avg_score
FROM film_labels JOIN film_ratings USING (mid) GROUP BY genres
"""


def run_genre_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per genre label per calendar month."""
    t = Tables(spark, tables_dir)
    return stats.genre_monthly_counts(t.films, t.film_ratings)


GENRE_MONTHLY_COUNTS_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT genres, {_MONTH_SQL} AS yearmonth, count(*) AS count
FROM film_labels JOIN film_ratings USING (mid) GROUP BY ALL
"""


def run_user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings and mean score per genre label."""
    t = Tables(spark, tables_dir)
    return stats.user_genre_profile(t.films, t.film_ratings)


USER_GENRE_PROFILE_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT uid, genres, count(*) AS ratings, avg(score) AS avg_score
FROM film_labels JOIN film_ratings USING (mid) GROUP BY uid, genres
"""


def run_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating user's activity summary."""
    return stats.user_activity(Tables(spark, tables_dir).film_ratings)


USER_ACTIVITY_SQL = """
SELECT uid, count(*) AS ratings, count(DISTINCT mid) AS films, avg(score) AS avg_score,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM film_ratings GROUP BY uid
"""


def run_repeated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-film pairs rated more than once, with their spread."""
    return stats.repeated_ratings(Tables(spark, tables_dir).film_ratings)


REPEATED_RATINGS_SQL = """
SELECT uid, mid, count(*) AS ratings, min(score) AS min_score, max(score) AS max_score,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM film_ratings GROUP BY uid, mid HAVING count(*) >= 2
"""


def run_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films referenced by ratings but missing from the catalogue."""
    t = Tables(spark, tables_dir)
    return stats.orphan_ratings(t.film_ratings, t.films)


ORPHAN_RATINGS_SQL = """
SELECT mid, count(*) AS ratings, count(DISTINCT uid) AS users FROM film_ratings
WHERE mid NOT IN (SELECT mid FROM films) GROUP BY mid
"""


def run_item_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tagged film's distinct tags, pipe-joined."""
    return catalog.item_tag_sets(Tables(spark, tables_dir).film_tags)


ITEM_TAG_SETS_SQL = """
SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "binary") AS tags
FROM (SELECT DISTINCT mid, tag FROM film_tags) GROUP BY mid
"""


def run_films_with_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue film with its pipe-joined tag set."""
    t = Tables(spark, tables_dir)
    return catalog.films_with_tags(t.films, t.film_tags)


FILMS_WITH_TAGS_SQL = """
WITH t AS (SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "binary") AS tags
           FROM (SELECT DISTINCT mid, tag FROM film_tags) GROUP BY mid)
SELECT f.*, t.tags FROM (SELECT DISTINCT * FROM films) f LEFT JOIN t USING (mid)
"""


def run_untagged_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue films nobody tagged."""
    t = Tables(spark, tables_dir)
    return catalog.untagged_films(t.films, t.film_tags)


UNTAGGED_FILMS_SQL = """
SELECT DISTINCT mid, name FROM films WHERE mid NOT IN (SELECT mid FROM film_tags)
"""


def run_film_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per catalogue film."""
    t = Tables(spark, tables_dir)
    return catalog.film_summary(t.films, t.film_ratings, t.film_tags)


FILM_SUMMARY_SQL = """
WITH t AS (SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "binary") AS tags
           FROM (SELECT DISTINCT mid, tag FROM film_tags) GROUP BY mid),
r AS (SELECT mid, count(*) AS ratings, count(DISTINCT uid) AS raters, avg(score) AS avg_score
      FROM film_ratings GROUP BY mid)
SELECT f.mid, f.name, coalesce(r.ratings, 0) AS ratings, coalesce(r.raters, 0) AS raters,
       r.avg_score, t.tags
FROM (SELECT DISTINCT mid, name FROM films) f LEFT JOIN r USING (mid) LEFT JOIN t USING (mid)
"""


def run_tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag use counts, each exact tag string its own tag."""
    return catalog.tag_popularity(Tables(spark, tables_dir).film_tags)


TAG_POPULARITY_SQL = """
SELECT tag, count(*) AS uses, count(DISTINCT mid) AS films, count(DISTINCT uid) AS users
FROM film_tags GROUP BY tag
"""


def run_tag_popularity_casefold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag use counts with case ignored."""
    return catalog.tag_popularity(Tables(spark, tables_dir).film_tags, casefold=True)


TAG_POPULARITY_CASEFOLD_SQL = """
SELECT lower(tag) AS tag, count(*) AS uses, count(DISTINCT mid) AS films, count(DISTINCT uid) AS users
FROM film_tags GROUP BY lower(tag)
"""


def run_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ratings each film received at each score."""
    return stats.score_histogram(Tables(spark, tables_dir).film_ratings)


SCORE_HISTOGRAM_SQL = "SELECT mid, score, count(*) AS count FROM film_ratings GROUP BY mid, score"


def run_top_tags_per_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's five most used tags, ranked."""
    return catalog.top_tags_per_film(Tables(spark, tables_dir).film_tags, k=5)


TOP_TAGS_PER_FILM_SQL = """
WITH u AS (SELECT mid, tag, count(*) AS uses FROM film_tags GROUP BY mid, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY uses DESC, tag COLLATE "binary") AS rank FROM u)
SELECT mid, rank::INT AS rank, tag, uses FROM r WHERE rank <= 5
"""


def run_film_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month change of each film's mean score."""
    return stats.film_rating_drift(Tables(spark, tables_dir).film_ratings)


FILM_RATING_DRIFT_SQL = f"""
WITH c AS (SELECT mid, {_MONTH_SQL} AS yearmonth, count(*) AS ratings, avg(score) AS avg
           FROM film_ratings GROUP BY ALL)
SELECT mid, yearmonth, ratings, avg, lag(avg) OVER (PARTITION BY mid ORDER BY yearmonth) AS prev_avg,
       avg - lag(avg) OVER (PARTITION BY mid ORDER BY yearmonth) AS change
FROM c
"""


def run_tag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and distinct films of each tag per calendar month."""
    return catalog.tag_trend(Tables(spark, tables_dir).film_tags)


TAG_TREND_SQL = f"""
SELECT tag, {_MONTH_SQL} AS yearmonth, count(*) AS uses, count(DISTINCT mid) AS films
FROM film_tags GROUP BY ALL
"""


def run_user_taste_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the genre labels whose share of the user's ratings changed most over time."""
    t = Tables(spark, tables_dir)
    return stats.user_taste_shift(t.films, t.film_ratings)


USER_TASTE_SHIFT_SQL = f"""
WITH {LABELS_CTE},
r AS (SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY "timestamp", mid) AS place,
             count(*) OVER (PARTITION BY uid) AS n FROM film_ratings),
s AS (SELECT uid, genres, any_value(n // 2) AS n1, any_value(n - n // 2) AS n2,
             count(*) FILTER (place <= n // 2) AS a, count(*) FILTER (place > n // 2) AS b
      FROM r JOIN film_labels USING (mid) WHERE n > 1 GROUP BY uid, genres)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY abs(b * n1 - a * n2) DESC, genres)::INT AS rank, genres,
       a / n1 AS first_share, b / n2 AS second_share, b / n2 - a / n1 AS change FROM s
"""


def run_rating_yardstick_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly error of plain averages known beforehand, which a trained model must beat."""
    return rating_yardstick(Tables(spark, tables_dir).film_ratings)


RATING_YARDSTICK_SQL = f"""
WITH earlier AS (SELECT *, avg(score) OVER (PARTITION BY mid ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS film,
                        avg(score) OVER (PARTITION BY uid ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS "user",
                        avg(score) OVER (ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overall
                 FROM film_ratings),
errors AS (SELECT {_MONTH_SQL} AS yearmonth, score, unnest([{{'m': 'film', 'p': film}}, {{'m': 'user', 'p': "user"}}, {{'m': 'overall', 'p': overall}}]) AS x
           FROM earlier WHERE film IS NOT NULL AND "user" IS NOT NULL)
SELECT yearmonth, x.m AS method, count(*) AS judged, sqrt(avg(pow(x.p - score, 2))) AS rmse FROM errors GROUP BY ALL
"""
