import pytest

from cinerank.operators.blocks import clean_vectors, similar_pairs_blocked


def test_zero_and_parallel_vectors(spark):
    f = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])],
                              "id bigint, features array<float>")
    got = sorted(tuple(r) for r in similar_pairs_blocked(clean_vectors(f), 0.6).collect())
    assert got == [(1, 2, 1.0), (2, 1, 1.0)]


def test_blocking_does_not_change_pairs(spark, sf001):
    from cinerank.sources.tables import Tables
    v = clean_vectors(Tables(spark, sf001).item_factors)
    one = sorted((r.mid, r.rec_mid) for r in similar_pairs_blocked(v, 0.6).collect())
    many = sorted((r.mid, r.rec_mid) for r in
                  similar_pairs_blocked(v, 0.6, block_rows=37).collect())
    assert one == many and len(one) > 0


@pytest.mark.parametrize("exclude_rated", [False, True])
def test_top_k_paths_agree(spark, sf001, exclude_rated):
    from cinerank.operators import cf
    from cinerank.operators.blocks import top_k_blocked
    from cinerank.sources.tables import Tables

    t = Tables(spark, sf001)
    users, items = cf.vectors(t.user_factors), cf.vectors(t.item_factors)
    ex = t.film_ratings.select("uid", "mid") if exclude_rated else None

    def run(**kw):
        df = top_k_blocked(users, items, k=20, exclude=ex, **kw)
        return sorted((r.uid, r.mid, round(r.score, 9), r.rank) for r in df.collect())

    whole = run()
    assert whole == run(block_rows=101)
    assert len(whole) > 0


@pytest.mark.parametrize("block_rows", [8192, 13])
def test_ties_go_to_smaller_ids_and_cosines_stay_within_one(spark, block_rows):
    from cinerank.operators.blocks import top_k_blocked

    vector = [0.1, 0.7, 0.3]
    items = spark.createDataFrame([(i, vector) for i in range(160, 99, -1)], "id bigint, vec array<double>")
    users = spark.createDataFrame([(u, [1.0, 1.0, float(u)]) for u in range(5)], "id bigint, vec array<double>")
    banned = spark.createDataFrame([(2, 100), (2, 104), (9, 100)], "uid bigint, mid bigint")
    got = {}
    for r in top_k_blocked(users, items, 20, banned, block_rows=block_rows).collect():
        got.setdefault(r.uid, []).append(r.mid)
    assert {u: sorted(m) for u, m in got.items()} == {
        u: [m for m in range(100, 123) if u != 2 or m not in (100, 104)][:20] for u in range(5)}
    scaled = items.selectExpr("id", "transform(vec, x -> x * id / 7) AS vec")
    scores = [r.score for r in similar_pairs_blocked(scaled, 0.6, block_rows=block_rows).collect()]
    assert len(scores) == 61 * 60 and max(scores) <= 1


def test_partial_lists_stay_few_for_a_large_catalogue():
    from cinerank.operators.blocks import DEFAULT_BLOCK_ROWS, block_grid

    users, items = 2_000_000, 400_000
    nu, ni = block_grid(users, items, DEFAULT_BLOCK_ROWS, 12)
    # each user's vector and partial list is written once per item block, each film's vector once per user block
    assert ni <= 4 and nu * items <= 4 * users


def test_an_owner_of_several_vectors_shares_exclusions(spark):
    from cinerank.operators.blocks import top_k_blocked

    items = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(1, 7)], "id bigint, vec array<double>")
    asked = spark.createDataFrame([(1, 5, [1.0, 1.0]), (1, 6, [1.0, 0.0]), (2, 5, [1.0, 1.0])], "owner bigint, id bigint, vec array<double>")
    banned = spark.createDataFrame([(1, 4), (1, 1)], "uid bigint, mid bigint")
    got = {}
    for r in top_k_blocked(asked, items, 2, banned, block_rows=2, not_itself=True).orderBy("rank").collect():
        got.setdefault((r.owner, r.uid), []).append(r.mid)
    assert got == {(1, 5): [6, 3], (1, 6): [2, 3], (2, 5): [6, 4]}


def test_lists_are_made_without_shuffling_pairs(spark, sf0001):
    from cinerank.operators.blocks import similar_lists_blocked
    from cinerank.sources.tables import Tables

    vectors = clean_vectors(Tables(spark, sf0001).item_factors)
    lists = similar_lists_blocked(vectors, 0.3, list_rows=7)
    pairs = {(r.mid, r.rec_mid): r.score for r in similar_pairs_blocked(vectors, 0.3).collect()}
    rows = lists.collect()
    assert {(r.mid, x.mid): x.score for r in rows for x in r.recs} == pairs and pairs
    assert all([x.mid for x in r.recs] == [x.mid for x in sorted(r.recs, key=lambda x: (-x.score, x.mid))] for r in rows)
    plan = lists._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1


def test_whole_lists_leave_each_task(spark):
    from cinerank.operators.blocks import top_k_blocked

    users = spark.createDataFrame([(u, [1.0, u / 50]) for u in range(50)], "id bigint, vec array<double>")
    items = spark.createDataFrame([(i, [i / 9, 1.0]) for i in range(9)], "id bigint, vec array<double>")
    banned = spark.createDataFrame([(u, 8) for u in range(0, 50, 2)], "uid bigint, mid bigint")
    top = top_k_blocked(users, items, 2, banned)
    assert {(r.uid, r["rank"]): r.mid for r in top.collect()} == {(u, k): 8 - k + u % 2 for u in range(50) for k in (1, 2)}
    plan = top._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange") == 1


def test_predictions_join_by_id_in_any_blocks(spark):
    from cinerank.operators.blocks import products_of_pairs

    users = spark.createDataFrame([(u, [float(u), 1.0]) for u in range(9)] + [(3, [0.5, 0.0])], "id bigint, vec array<double>")
    items = spark.createDataFrame([(m, [1.0, float(m)]) for m in range(7)], "id bigint, vec array<double>")
    rows = [(u, m, "x") for u in range(11) for m in range(9)] + [(1, 1, "again"), (None, 1, "null")]
    pairs = spark.createDataFrame(rows, "uid bigint, mid bigint, note string")
    want = sorted([(u, m, n, float(u + m)) for u, m, n in rows if u is not None and u < 9 and m < 7] + [(3, m, "x", 0.5) for m in range(7)])
    for block_rows in (2, 100):
        assert sorted(tuple(r) for r in products_of_pairs(pairs, users, items, block_rows).collect()) == want


def test_vectors_are_not_sent_with_every_rating(spark):
    """A hundred ratings a user: joined row by row, each would take its user's vector through a shuffle."""
    from cinerank.operators import cf

    side = spark.range(200).selectExpr("id", "array_repeat(cast(1 as float), 50) AS features")
    ratings = spark.range(20000).selectExpr("id % 200 AS uid", "id div 200 AS mid")
    plan = cf.predict_pairs(ratings, side, side)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert cf.predict_pairs(ratings, side, side).count() == 20000


def test_genre_coverage_makes_the_lists_once(spark):
    from cinerank.operators import cf

    side = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 4)], "id bigint, features array<float>")
    films = spark.createDataFrame([(1, "Drama|Comedy"), (2, "Drama"), (3, None)], "mid bigint, genres string")
    ratings = spark.createDataFrame([(u, 1) for u in (1, 2)], "uid bigint, mid bigint")
    coverage = cf.recs_genre_coverage(cf.user_top_recs(ratings, films, side, side), films)
    assert sorted(tuple(r) for r in coverage.collect()) == [(1, 3, 2), (2, 3, 2)]
    assert coverage._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1
    unknown = spark.createDataFrame([(7, [])], "uid bigint, recs array<struct<mid:bigint,score:double>>")
    assert [tuple(r) for r in cf.recs_genre_coverage(unknown, films).collect()] == [(7, 0, 0)]
