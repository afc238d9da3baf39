"""How document filters interact: what each removes in every order in which they could run.

Which filters a document fails fixes the subsets of filters that it would survive.  Those subsets are
one truth table, a 32-bit word for five filters, with bit s set if the document survives subset s (bit f
of s for filter f).  The words of a part are added up position by position with carry-save adders,
which gives the survivors of all 32 subsets at once.  Any order of the filters is then a walk through these counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import slices, stored
from cinerank.ship import ship_to_workers

#: short, repetitive, shouting, with markup signs, copy of an earlier document
FILTERS = "ABCDE"
COPY = FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_UPPER_PERCENT = 5
MARKUP = b"#$%&*|"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, bit f for filter f: too few words, too few distinct ones among
    them, too many capitals A-Z, a markup sign.  Words stand between ASCII white space."""
    body = text.encode("utf-8", "surrogatepass")
    words = body.split()
    upper = len(body) - len(body.translate(None, _UPPER))
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
             100 * upper > MOST_UPPER_PERCENT * len(text), len(body.translate(None, MARKUP)) < len(body))
    return sum(bit << f for f, bit in enumerate(fails))


#: The word of each set of failed filters: a document survives the subsets that share none of them.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bit positions, the number of ``words`` with that bit set.

    A carry-save adder turns three words into one of sums and one of carries, which weigh double."""
    counts, weight, places = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c, rest = words[:n], words[n:2 * n], words[2 * n:3 * n], words[3 * n:]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, rest])
        counts += weight * ((words[:, None] >> places) & np.uint32(1)).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def survival_words(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``, ``part`` and the ``word`` of filter subsets it survives.

    A null text is empty and a null source the part ''.  A row is a copy if a smaller doc_id has the identical
    text; rows that share a doc_id aren't copies of each other, and a null doc_id neither is one nor makes one."""
    ship_to_workers(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield frame[["doc_id", "part"]].assign(
                failed=[failed_filters(t) for t in frame["text"]],
                digest=[hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in frame["text"]])

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(rows.mapInPandas(judge, f"doc_id {kind}, part string, failed int, digest binary"), "failed-filters")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    failed = F.col("failed") + F.when(F.col("doc_id") > F.col("first"), 1 << COPY).otherwise(0)
    words = F.array(*[F.lit(int(w)) for w in SURVIVAL_WORDS])
    return judged.join(first, "digest", "left").select("doc_id", "part", F.get(words, failed).alias("word"))


def subset_survivors(words: DataFrame) -> DataFrame:
    """Per ``part`` and ``subset`` of filters: the documents that survive it (``docs``) and those of them marked
    ``good`` and ``toxic``.  ``words`` has ``part``, ``word`` and these two marks."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, own in frame.groupby("part"):
                word = own["word"].to_numpy(np.int64).astype(np.uint32)
                yield pd.DataFrame({"part": part, "subset": range(SUBSETS), "docs": positional_counts(word)[:SUBSETS],
                                    "good": positional_counts(word[own["good"]])[:SUBSETS],
                                    "toxic": positional_counts(word[own["toxic"]])[:SUBSETS]})

    ship_to_workers(words.sparkSession)
    return words.select("part", "word", "good", "toxic").mapInPandas(
        count, "part string, subset int, docs long, good long, toxic long").groupBy("part", "subset").agg(
        *[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def filter_orders(survivors: DataFrame) -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``: what the step's filter does when the filters run in that order.

    ``kept`` and ``removed`` count documents; ``redundant`` fail the filter but were removed before it,
    ``unique_fails`` fail no other; ``good_lost`` and ``toxic_lost`` are removed ones with that label;
    ``shapley`` adds up what the filter removes over all orders."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[k] for k in order), "step": step, "only": (1 << f), "before": before})
            before |= 1 << f
    walk = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,only:int,before:int>>")
    packed = survivors.groupBy("part").agg(*[
        F.transform(F.array_sort(F.collect_list(F.struct("subset", F.col(c).alias("n")))), lambda s: s["n"]).alias(c)
        for c in ("docs", "good", "toxic")])
    after, everything = F.col("before").bitwiseOR(F.col("only")), SUBSETS - 1
    failing = F.get("docs", F.lit(0)) - F.get("docs", F.col("only"))

    def lost(counts: str) -> Column:
        return F.get(counts, F.col("before")) - F.get(counts, after)

    return packed.select("*", F.inline(walk)).select(
        "part", "filter_order", "step", F.get("docs", after).alias("kept"), lost("docs").alias("removed"),
        (failing - lost("docs")).alias("redundant"),
        (F.get("docs", everything - F.col("only")) - F.get("docs", F.lit(everything))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.sum(lost("docs")).over(Window.partitionBy("part", "only")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` of ``docs`` with the marks of ``labels`` (``doc_id``, ``quality``, ``toxic``).

    A document is good or toxic if any of its rows in ``labels`` says 1.  An empty table has no parts."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = survival_words(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    return filter_orders(stored(subset_survivors(marked), "subset-survivors"))
