"""Ranking and nesting of scored rows: top-k per key and recommendation lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def top_k_per_key(df: DataFrame, key, score: str, item: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``key`` by ``score`` descending, then ``item`` ascending.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before the
    shuffle, so at most ``k`` rows per key leave each map task, however hot the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sorted_recs(items: Column, scores: Column) -> Column:
    """Aggregate expression: a list of (mid, score) structs, score descending then mid.

    Sorting the collected structs on (-score, mid) avoids a window sort.
    """
    packed = F.sort_array(F.collect_list(F.struct((-scores).alias("neg"), items.alias("mid"))))
    return F.transform(packed, lambda x: F.struct(x["mid"].cast("bigint").alias("mid"),
                                                  (-x["neg"]).cast("double").alias("score")))


def nest_recs(df: DataFrame, key: str, item: str = "rec_mid", score: str = "score") -> DataFrame:
    """One row per ``key`` with all its scored items as ``recs``, best first."""
    return df.groupBy(key).agg(sorted_recs(F.col(item), F.col(score)).alias("recs"))


def flatten_recs(df: DataFrame, key: str, item: str = "rec_mid") -> DataFrame:
    """Inverse of nest_recs: one row per (key, item, score, rank)."""
    return (df.select(key, F.posexplode("recs").alias("pos", "r"))
            .select(key, (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.mid").alias(item), F.col("r.score").alias("score")))
