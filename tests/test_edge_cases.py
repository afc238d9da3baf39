"""Small hand-built inputs for the semantic corner cases of the operators."""

from cinerank.operators import cf, stats

FILM_COLS = "mid bigint, name string, descri string, timelong string, issue string, shoot string, " \
            "language string, genres string, actors string, director string"
RATING_COLS = "uid bigint, mid bigint, score double, timestamp bigint"


def films(spark, rows):
    return spark.createDataFrame([(m, f"f{m}", "", "", "", "", "", g, "", "") for m, g in rows], FILM_COLS)


def test_ties_keep_the_lowest_ids(spark):
    f = films(spark, [(m, "Drama") for m in range(1, 12)])
    r = spark.createDataFrame([(1, m, 4.0, 0) for m in range(1, 12)], RATING_COLS)
    top = stats.genre_top_items(f, r).filter("genres = 'Drama'").orderBy("rank").collect()
    assert [x.mid for x in top] == list(range(1, 11))


def test_substring_labels(spark):
    f = films(spark, [(1, "Musical"), (2, "TV Movie"), (3, "science fiction"), (4, None), (5, "")])
    r = spark.createDataFrame([(1, m, 3.0, 0) for m in range(1, 6)], RATING_COLS)
    got = sorted((x.genres, x.mid) for x in stats.genre_members(f, r).collect())
    assert got == [("Music", 1), ("Science", 3), ("Tv", 2)]


def test_recommendations_stay_in_the_catalogue(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(10, [5.0, 0.0]), (11, [3.0, 0.0]), (12, [-1.0, 0.0])],
                                  "id bigint, features array<float>")
    f = films(spark, [(11, "Drama"), (12, "Drama")])
    r = spark.createDataFrame([(1, 11, 3.0, 0)], RATING_COLS)
    recs = cf.user_top_recs(r, f, users, items, k=20).collect()
    assert [(x.mid, x.score) for x in recs[0].recs] == [(11, 3.0)]
    unseen = cf.user_top_recs(r, f, users, items, k=20, exclude_rated=True).collect()
    assert unseen == []
