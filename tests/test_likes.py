"""Films liked by the same users, explained lists, the yardstick of plain averages, new films, and erased users."""

import math
import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cinerank.operators.yardstick import rating_yardstick
from cinerank.plans import erasure, statistics
from cinerank.sources.tables import read_table
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def new_films(sf0001, tmp_path_factory):
    """A tables folder whose factor model doesn't know every third film."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("films", "film_ratings", "film_tags", "tag_lines", "app_log", "user_factors"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), folder)
    items = pq.read_table(os.path.join(sf0001, "item_factors.parquet")).sort_by("id")
    keep = [i % 3 > 0 for i in range(len(items))]
    pq.write_table(items.filter(keep), folder / "item_factors.parquet")
    return str(folder)


@pytest.mark.parametrize("job,sql,err", [
    (statistics.run_rating_yardstick_job, statistics.RATING_YARDSTICK_SQL, 1e-9),
    (erasure.run_user_erasure_job, erasure.USER_ERASURE_SQL, 0),
])
def test_jobs_match_sql(spark, sf0001, odd, job, sql, err):
    for tables in (sf0001, odd):
        assert_same_rows(job(spark, tables), duck(tables), sql, abs_=err)


def test_later_ratings_change_no_earlier_month(spark):
    day = 86400
    rows = [(1, 1, 4.0, 10), (1, 1, 2.0, 10), (2, 1, 5.0, 20), (1, 2, 3.0, day), (2, 1, 1.0, day + 5), (1, 1, 4.5, 40 * day)]
    schema = "uid long, mid long, score double, timestamp long"
    got = {(r.yearmonth, r.method): (r.judged, r.rmse) for r in rating_yardstick(spark.createDataFrame(rows, schema)).collect()}
    # in the first month only the fifth row has earlier ratings of both its film and its user
    assert got[197001, "film"] == (1, pytest.approx(11 / 3 - 1))
    assert got[197001, "user"] == (1, pytest.approx(4.0))
    assert got[197001, "overall"] == (1, pytest.approx(14 / 4 - 1))
    fewer = {(r.yearmonth, r.method): (r.judged, r.rmse) for r in rating_yardstick(spark.createDataFrame(rows[:-1], schema)).collect()}
    assert fewer == {k: v for k, v in got.items() if k[0] == 197001}


@pytest.mark.parametrize("line,uid", [
    ("10:00 INFO MOVIE_RATING_PREFIX: 7 |3|x|y", 7), ("MOVIE_RATING_PREFIX:8:uid=9", 8), ("MOVIE_RATING_PREFIX:x|1 uid=9", None),
    ("login uid=12, uid=13", 12), ("login uid= uid=13", None), ("uid=99999999999999999999", None), ("started", None), ("", None)])
def test_user_of_a_log_line(spark, line, uid):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(erasure.log_line_user(F.col("value"))).first()[0] == uid
