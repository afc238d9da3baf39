"""The factor model in use: new users, promotion and evaluation, served lists, and refreshing the library from files."""

import os

import numpy as np
import pytest

from cinerank.operators import cf
from cinerank.plans import refresh
from cinerank.plans import statistics
from cinerank.session import tables_home
from cinerank.sources.tables import Tables, read_table
from cinerank.sources.versions import current_version, write_version
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (statistics.run_user_taste_shift, statistics.USER_TASTE_SHIFT_SQL),
])
def test_jobs_match_sql(spark, sf0001, odd, job, sql):
    for tables in (sf0001, odd):
        assert_same_rows(job(spark, tables), duck(tables), sql)


def test_taste_shift_ranks_equal_changes_by_label(spark):
    films = spark.createDataFrame([(1, "Drama"), (2, "War|Crime"), (3, None)], "mid long, genres string")
    ratings = spark.createDataFrame([(7, 1, 1.0, 5), (7, 2, 1.0, 5), (7, 3, 1.0, 6), (8, 1, 1.0, 1)], "uid long, mid long, score double, timestamp long")
    from cinerank.operators.stats import user_taste_shift

    assert [tuple(r) for r in user_taste_shift(films, ratings).orderBy("rank").collect()] == [
        (7, 1, "Drama", 1.0, 0.0, -1.0), (7, 2, "Crime", 0.0, 0.5, 0.5), (7, 3, "War", 0.0, 0.5, 0.5)]


def test_repeating_all_ratings_changes_no_vector(spark):
    rng = np.random.default_rng(1)
    items = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=3)]) for i in range(40)], "id long, features array<double>")
    ratings = spark.createDataFrame([(u, int(m), float(s)) for u in range(3) for m, s in zip(rng.integers(0, 40, 30 * u + 1), rng.integers(1, 6, 30 * u + 1))],
                                    "uid long, mid long, score double").coalesce(1)
    nobody = items.limit(0)
    once, twice = ({r.id: r.features for r in cf.fold_in_users(r, nobody, items).collect()} for r in (ratings, ratings.union(ratings)))
    assert len(once) == 3 and all(np.allclose(once[u], twice[u]) for u in once)


def test_versions_keep_old_results_readable(spark, tmp_path):
    path = str(tmp_path / "v")
    assert current_version(spark, path) is None
    folders = [write_version(spark, path, lambda f, n=n: spark.range(n).write.parquet(f"{f}/a")) for n in (1, 2)]
    assert current_version(spark, path) == folders[1]
    assert [spark.read.parquet(f"{f}/a").count() for f in folders] == [1, 2]


def test_delivery_is_loaded_once_and_last_versions_win(spark, sf0001, tmp_path):
    """The delivered lines are made up for the test."""
    def deliver(name, films, ratings, tags):
        for kind, files in (("films", films), ("ratings", ratings), ("tags", tags)):
            os.makedirs(tmp_path / name / kind)
            for k, text in enumerate(files):
                (tmp_path / name / kind / f"{k}.txt").write_text(text)
        return [str(tmp_path / name / kind) for kind in ("films", "ratings", "tags")]

    tables = str(tmp_path / "tables")
    t = Tables(spark, sf0001)
    for name in ("films", "film_ratings", "film_tags"):
        t.table(name).limit(0).write.parquet(f"{tables}/{name}.parquet")
    film = "1^{}^^^^^^Drama^^\n"
    first = deliver("first", [film.format("old") + film.format("older"), film.format("new"), "x^bad\n"], ["5,1,4,9\n5,1,4,9\nbad\n"], ["5,1,b,9\n5,1,a,9\n"])
    for _ in range(2):
        row, = refresh.run_delivery_refresh_job(spark, tables, *first).collect()
        assert (row["name"], row["tags"], row["count"], row["avg"], row["descri"]) == ("new", "a|b", 2, 4.0, "")
    bad = spark.read.parquet(f"{tables_home(spark, 'library', tables)}/rejected").collect()
    assert {(r.file, r.value) for r in bad} == {("2.txt", "x^bad"), ("0.txt", "bad")}
    second = deliver("second", ["2^two^^^^^^^^\n"], ["5,1,1,9\n"], [""])
    rows = {r.mid: r for r in refresh.run_delivery_refresh_job(spark, tables, *second).collect()}
    assert (rows[1]["count"], rows[1]["avg"], rows[2]["count"], rows[2]["avg"], rows[2]["tags"]) == (3, 3.0, 0, None, None)
