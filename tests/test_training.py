import math

import pytest

from cinerank.operators import cf


@pytest.fixture(scope="module")
def small_ratings(spark):
    # planted rank-2 ratings: 60 users x 40 films, every pair rated
    rows = []
    for u in range(60):
        for m in range(40):
            a = math.sin(u) * math.cos(m) + math.cos(u * 0.7) * math.sin(m * 1.3)
            rows.append((u, 1000 + m, round(3.0 + a, 3), 1500000000 + u * 100 + m))
    return spark.createDataFrame(rows, "uid bigint, mid bigint, score double, timestamp bigint")


def test_als_recovers_planted_low_rank(spark, small_ratings):
    model = cf.train_als(small_ratings, rank=4, iterations=10, reg=0.01)
    users, items = cf.factor_tables(model)
    r = cf.rmse(small_ratings, users, items).first()
    assert r["rows"] == 2400 and r["rmse"] < 0.1
    assert all(len(x.features) == 4 for x in items.collect())


def test_finished_iterations_leave_the_disks(spark, small_ratings):
    """The factors that were exchanged in earlier iterations don't stay until the fit ends."""
    shuffles = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()

    def left(iterations: int) -> int:
        before = {str(k) for k in _keys(shuffles)}
        cf.train_als(small_ratings, rank=2, iterations=iterations)
        return len({str(k) for k in _keys(shuffles)} - before)

    assert left(12) < 12


def _keys(scala_map) -> list:
    found, it = [], scala_map.keysIterator()
    while it.hasNext():
        found.append(it.next())
    return found
