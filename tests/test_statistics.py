import pytest

from cinerank.plans import statistics as st
from tests.compare import assert_same_rows, duck

CASES = [
    (st.run_rating_counts, st.RATING_COUNTS_SQL),
    (st.run_rating_months, st.RATING_MONTHS_SQL),
    (st.run_monthly_rating_counts, st.MONTHLY_RATING_COUNTS_SQL),
    (st.run_average_scores, st.AVERAGE_SCORES_SQL),
    (st.run_films_with_average, st.FILMS_WITH_AVERAGE_SQL),
    (st.run_genre_members, st.GENRE_MEMBERS_SQL),
    (st.run_genre_top_items, st.GENRE_TOP_ITEMS_SQL),
    (st.run_statistics_job, st.STATISTICS_JOB_SQL),
    (st.run_top_films_per_month, st.TOP_FILMS_PER_MONTH_SQL),
    (st.run_genre_rating_counts, st.GENRE_RATING_COUNTS_SQL),
    (st.run_genre_monthly_counts, st.GENRE_MONTHLY_COUNTS_SQL),
    (st.run_user_genre_profile, st.USER_GENRE_PROFILE_SQL),
    (st.run_user_activity, st.USER_ACTIVITY_SQL),
    (st.run_repeated_ratings, st.REPEATED_RATINGS_SQL),
    (st.run_orphan_ratings, st.ORPHAN_RATINGS_SQL),
    (st.run_item_tag_sets, st.ITEM_TAG_SETS_SQL),
    (st.run_films_with_tags, st.FILMS_WITH_TAGS_SQL),
    (st.run_untagged_films, st.UNTAGGED_FILMS_SQL),
    (st.run_film_summary, st.FILM_SUMMARY_SQL),
    (st.run_tag_popularity, st.TAG_POPULARITY_SQL),
    (st.run_tag_popularity_casefold, st.TAG_POPULARITY_CASEFOLD_SQL),
    (st.run_score_histogram, st.SCORE_HISTOGRAM_SQL),
    (st.run_top_tags_per_film, st.TOP_TAGS_PER_FILM_SQL),
    (st.run_film_rating_drift, st.FILM_RATING_DRIFT_SQL),
    (st.run_tag_trend, st.TAG_TREND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(folder), sql)


def test_ordered_outputs(spark, sf001):
    con = duck(sf001)
    assert_same_rows(st.run_rating_counts(spark, sf001), con, st.RATING_COUNTS_SQL, ordered=True)
    assert_same_rows(st.run_monthly_rating_counts(spark, sf001), con, st.MONTHLY_RATING_COUNTS_SQL, ordered=True)


def test_month_is_zone_safe(spark):
    from pyspark.sql import functions as F
    from cinerank.functions.time import year_month

    df = spark.createDataFrame([(1454284799,), (1454284800,), (-1,), (0,)], "ts bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Shanghai"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(year_month(F.col("ts"))).collect()]
            assert got == [201601, 201602, 196912, 197001]
            shanghai = [r[0] for r in df.select(year_month(F.col("ts"), "Asia/Shanghai")).collect()]
            assert shanghai == [201602, 201602, 197001, 197001]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
