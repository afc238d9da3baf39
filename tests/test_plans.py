"""Shape of the physical plans: built-in expressions only in the statistics,
a partial top-k before every ranking shuffle, and pruned scans."""

import pytest
from cinerank.plans import log_events, statistics


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TOP_K = [statistics.run_genre_top_items, statistics.run_top_films_per_month, log_events.run_recent_ratings]


@pytest.mark.parametrize("fn", TOP_K, ids=[f.__name__ for f in TOP_K])
def test_top_k_limits_before_the_shuffle(spark, sf0001, fn):
    p = plan(fn(spark, sf0001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan(statistics.run_genre_top_items(spark, sf0001))
    # the catalogue scan reads mid and genres, the rating scan mid and score
    assert "ReadSchema: struct<mid:bigint,genres:string>" in p
    assert "ReadSchema: struct<mid:bigint,score:double>" in p
