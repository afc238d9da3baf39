"""Collaborative filtering: ALS training and evaluation, and scoring with factor tables.

Scoring works on plain factor tables (id, features) as well as on a fitted model
(``factor_tables``), so everything after the fit can be checked on fixed vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import as_doubles
from cinerank.operators.blocks import products_of_pairs, top_lists_blocked
from cinerank.session import checkpoint_dir
from cinerank.ship import ship_to_workers

DEFAULT_SEED = 20170601


def train_als(ratings: DataFrame, rank: int = 50, iterations: int = 5, reg: float = 0.01,
              seed: int = DEFAULT_SEED, checkpoint_interval: int = 1, blocks: int | None = None) -> ALSModel:
    """Explicit-feedback ALS on every rating row (repeats included).

    ALS partitions users and items into ``blocks`` blocks each (by default one per
    core of the cluster, at least 10) and exchanges factors between them each
    iteration.  Item factors are checkpointed into the shared checkpoint folder
    every ``checkpoint_interval`` iterations.  What was exchanged before then leaves
    the disks, which would otherwise hold every iteration's factors, many times the
    ratings, until the fit ends.  Ids must fit 32-bit integers, as ALS requires; a
    larger id fails the cast instead of wrapping.
    """
    spark = ratings.sparkSession
    checkpoint_dir(spark)
    if blocks is None:
        blocks = max(10, spark.sparkContext.defaultParallelism)
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="uid", itemCol="mid",
              ratingCol="score", coldStartStrategy="drop", nonnegative=False, implicitPrefs=False,
              checkpointInterval=checkpoint_interval, numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(ratings.select(F.col("uid").cast("int"), F.col("mid").cast("int"), "score"))


def factor_tables(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """(user_factors, item_factors) of a model as (id bigint, features array<double>)."""
    def conv(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("bigint"), as_doubles(F.col("features")).alias("features"))
    return conv(model.userFactors), conv(model.itemFactors)


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Dot-product predictions for (uid, mid) pairs, other columns kept; pairs with an untrained side drop out."""
    return products_of_pairs(pairs, vectors(user_factors), vectors(item_factors))


def predict_rated_pairs(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Prediction for every distinct rated (uid, mid) with both sides trained."""
    pairs = ratings.select("uid", "mid").distinct()
    return predict_pairs(pairs, user_factors, item_factors).select("uid", "mid", "prediction")


def rmse(test: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """(rmse, rows) over test rows whose user and item are both trained; each row counts once."""
    p = predict_pairs(test.select("uid", "mid", "score"), user_factors, item_factors)
    err = F.col("prediction") - F.col("score")
    return p.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows"))


def holdout_rmse(test: DataFrame, model: ALSModel) -> DataFrame:
    """(rmse, scored_rows, test_rows) of a fitted model in one pass: rows with an untrained
    side get no prediction, so they are counted but not scored."""
    rows = test.select(F.col("uid").cast("int"), F.col("mid").cast("int"), F.col("score"))
    p = model.copy().setColdStartStrategy("nan").transform(rows).withColumn(
        "error", F.nanvl(F.col("prediction").cast("double"), F.lit(None)) - F.col("score"))
    return p.agg(F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.count("error").alias("scored_rows"),
                 F.count(F.lit(1)).alias("test_rows"))


def label_split(ratings: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every rating with side 'train' or 'test', each row independently."""
    return ratings.withColumn("side", F.when(F.rand(seed) < test_share, "test").otherwise("train"))


def vectors(factors: DataFrame) -> DataFrame:
    return factors.select("id", as_doubles(F.col("features")).alias("vec"))


def user_top_recs(ratings: DataFrame, films: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  k: int = 20, exclude_rated: bool = False) -> DataFrame:
    """Each rating user's ``k`` best positive predictions over catalogue films: (uid, recs).

    Candidate items are trained items that are in the catalogue, semi-joined
    before ranking.  With ``exclude_rated`` films the user rated are left out
    before the top-k is taken.
    """
    users = vectors(user_factors.join(ratings.select(F.col("uid").alias("id")).distinct(), "id", "left_semi"))
    items = vectors(item_factors.join(films.select(F.col("mid").alias("id")), "id", "left_semi"))
    exclude = ratings.select("uid", "mid") if exclude_rated else None
    # factor-table sizes bound the candidate sets and size the blocks without
    # evaluating the semi-joins twice
    return top_lists_blocked(users, items, k=k, exclude=exclude, min_score=0.0,
                             n_users=user_factors.count(), n_items=item_factors.count())


def recs_genre_coverage(user_recs: DataFrame, films: DataFrame) -> DataFrame:
    """Per user: how many films its list holds and how many genre labels they cover.

    ``user_recs`` has one row per user and is read once, since making the lists is most of the work."""
    from cinerank.operators.stats import film_labels

    flat = user_recs.select("uid", F.size("recs").cast("bigint").alias("films"), F.explode_outer("recs.mid").alias("mid"))
    return flat.join(film_labels(films), "mid", "left").groupBy("uid").agg(
        F.max("films").alias("films"), F.countDistinct("genres").alias("labels"))


def _few_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The equations of each user, as many as there are unknowns at most.

    A user's rows of (features, score) can be replaced by the triangle of their QR decomposition, which has the same sums of
    squares.  So a user with any number of ratings sends few rows from each task."""
    for frame in frames:
        if not len(frame):
            continue
        width = len(frame["equation"].iat[0])
        many = frame.groupby("uid")["uid"].transform("size").to_numpy() > width
        yield frame[~many]
        for uid, own in frame[many].groupby("uid"):
            rows = np.linalg.qr(np.stack(own["equation"].to_numpy()), mode="r")
            n = np.zeros(len(rows), np.int64)
            n[0] = own["n"].sum()
            yield pd.DataFrame({"uid": uid, "n": n, "equation": list(rows)})


def fold_in_users(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """Vectors (id, features array<double>) for users whom the model doesn't know, from their own ratings.

    A user's vector x minimises the sum of (score - x.v)^2 over their n ratings of trained films with vector v,
    repeats included, plus ``reg`` * n * |x|^2.  Users of ``user_factors`` and users without such a rating get none.
    """
    def solve(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(frame["equation"].to_numpy())
        films, scores = rows[:, :-1], rows[:, -1]
        penalty = reg * frame["n"].sum() * np.eye(films.shape[1])
        return pd.DataFrame({"id": [key[0]], "features": [np.linalg.solve(films.T @ films + penalty, films.T @ scores)]})

    ship_to_workers(ratings.sparkSession)
    items = item_factors.select(F.col("id").alias("mid"), as_doubles(F.col("features")).alias("v"))
    new = ratings.select("uid", "mid", "score").join(user_factors.select(F.col("id").alias("uid")), "uid", "left_anti")
    equations = new.join(items, "mid").select("uid", F.lit(1).cast("long").alias("n"), F.concat("v", F.array("score")).alias("equation"))
    schema = "uid long, n long, equation array<double>"
    return equations.mapInPandas(_few_rows, schema).groupBy("uid").applyInPandas(solve, "id long, features array<double>")
