"""Exact Jaccard similarity join of documents on word n-grams, by vertical partitioning.

The 64-bit hash order of all n-grams is cut into fragments.

1. Each fragment counts in how many documents its n-grams stand, which tells frequent ones.
2. Ordered by (frequent, hash), two similar documents share an n-gram among the first few of both.
   Groups of near copies are first joined through one member each, so that the join of these
   prefixes only has to find links between groups.
3. The overlap of each candidate pair is counted fragment by fragment and summed per pair.  The first
   fragment already rules out most pairs that aren't similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import ids_name_rows, numbered, slices, stored, texts_of
from cinerank.llm.graph import connected_components
from cinerank.ship import ship_to_workers

WORDS = 5
PERCENT = 80
FREQUENT = 8
TABLE_BITS = 27
BANDS, BAND_ROWS = 8, 3
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def ngram_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; fewer words make one n-gram, none make none.

    Words are what stands between ASCII white space, with A-Z lower-cased."""
    from xxhash import xxh3_64_intdigest

    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(codes))
    n = len(codes) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out += codes[k:k + n] * _MIX[k % len(_MIX)]
        out ^= out >> np.uint64(32)
    out *= _MIX[0]
    return np.unique(out ^ (out >> np.uint64(29)))


def required_overlap(a, b, percent: int = PERCENT):
    """The least overlap of two sets of sizes a and b that are at least ``percent`` similar."""
    return -(-percent * (a + b) // (100 + percent))


def packed(codes: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as the gaps between them, all first bytes before all second ones: where many numbers lie
    close together the upper bytes are nearly all zero, and shuffle files compress them away."""
    return np.diff(codes, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().cumsum(dtype=np.uint32)


def spread_bits(texts: DataFrame, least: tuple[int, ...], words: int = WORDS, bits: int = TABLE_BITS) -> list[np.ndarray]:
    """For each number in ``least``, a table of 2**bits bits by the upper bits of a hash: whether an n-gram
    there stands in so many documents.

    The size doesn't depend on the data.  Where n-grams share a bit, each counts as the most frequent
    of them, which changes the order of n-grams and the work, but no result."""
    cuts = min(12, max(4, int(np.ceil(np.log2(max(1, texts.rdd.getNumPartitions()))))))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, 24_000_000):
            codes = np.sort(np.concatenate([ngram_set(t, words) for t in frame["text"]]))
            ends = np.searchsorted(codes, np.arange(1, 1 << cuts, dtype=np.uint64) << np.uint64(64 - cuts))
            low = (codes >> np.uint64(32 - cuts)).astype(np.uint32)
            yield pd.DataFrame({"fragment": range(1 << cuts), "grams": [packed(x) for x in np.split(low, ends)]})

    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        low = np.sort(np.concatenate([unpacked(x) for x in frame["grams"]]))
        marks = np.zeros((len(least), 1 << (bits - cuts)), bool)
        for row, n in zip(marks, least):
            often = low[n - 1:][low[n - 1:] == low[:max(0, len(low) - n + 1)]]
            row[often >> np.uint32(32 - bits + cuts)] = True
        return pd.DataFrame({"fragment": [key[0]], "marks": [np.packbits(marks).tobytes()]})

    parts = texts.mapInPandas(deal, "fragment int, grams binary").groupBy("fragment").applyInPandas(
        count, "fragment int, marks binary").toPandas()
    tables = np.zeros((len(least), 1 << cuts, (1 << (bits - cuts)) // 8), np.uint8)
    for fragment, marks in zip(parts["fragment"], parts["marks"]):
        tables[:, fragment] = np.frombuffer(marks, np.uint8).reshape(len(least), -1)
    return [t.ravel() for t in tables]


def marked(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = grams >> np.uint64(64 - int(np.log2(len(table) * 8)))
    return (table[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8))) & 1 == 1


def _profile(grams: np.ndarray, shared: np.ndarray, frequent: np.ndarray, percent: int) -> tuple:
    """A digest of the set, its share of frequent n-grams, its band keys for finding near copies, and its prefix in the order of (frequent, hash):
    places and n-grams, without n-grams that no other document has."""
    from xxhash import xxh3_128_digest

    edges = np.arange(BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64((1 << 64) // (BANDS * BAND_ROWS))
    first = np.searchsorted(grams, edges)
    least = np.where(first < len(grams), grams[np.minimum(first, len(grams) - 1)], 0).astype(np.uint64)
    keys = (least.reshape(BANDS, BAND_ROWS) * _MIX[:BAND_ROWS]).sum(1, dtype=np.uint64) * _MIX[4] + np.arange(BANDS, dtype=np.uint64)
    often = marked(frequent, grams)
    length = len(grams) - -(-percent * len(grams) // 100) + 1
    prefix = np.concatenate([grams[~often][:length], grams[often][:length]])[:length]
    places = np.flatnonzero(marked(shared, prefix))
    return xxh3_128_digest(grams.tobytes()), float(often.mean()), keys.view(np.int64), places, prefix[places].view(np.int64)


def _member_bits(ids: DataFrame, bits: int = 24) -> np.ndarray:
    """A table of 2**bits bits that marks hashed ids; others may be marked too."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits))
    words = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("marks")).toPandas()
    table = np.zeros(1 << (bits - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["marks"].to_numpy(np.int64).astype(np.uint32)
    return table


def similar_pairs(texts: DataFrame, pairs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                  fragments: int = 4) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, distinct ids of ``texts``) that are at least ``percent`` similar.
    No id may stand in two rows of ``texts``.

    Each document's n-grams are dealt to fragments of the hash order; a pair's overlap is counted in
    each fragment and summed.  Only pairs that can still be similar after the first fragment are counted in
    the others.  Least is moved if few documents stand in ``a``."""
    spark = texts.sparkSession
    sides = spark.sparkContext.broadcast([_member_bits(pairs.select(F.col(side).alias("doc_id"))) for side in ("a", "b")])
    bits = int(np.log2(len(sides.value[0]))) + 5

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.arange(1, fragments, dtype=np.uint64) * np.uint64((1 << 64) // fragments)
        for frame in frames:
            slot = frame["slot"].to_numpy(np.int64)
            is_a, is_b = ((table[slot >> 5] >> (slot & 31)) & 1 == 1 for table in sides.value)
            rows = []
            for doc_id, text, on_a, on_b in frame[["doc_id", "text"]].assign(a=is_a, b=is_b)[is_a | is_b].itertuples(index=False):
                grams = ngram_set(text, words)
                rows += [(doc_id, on_a, on_b, k, len(grams), g.tobytes())
                         for k, g in enumerate(np.split(grams, np.searchsorted(grams, edges)))]
            yield pd.DataFrame(rows, columns=["doc_id", "is_a", "is_b", "fragment", "size", "grams"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shared = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(frame["left"], frame["right"])]
            rest = np.minimum(frame["size_a"] - frame["left"].str.len() // 8, frame["size_b"] - frame["right"].str.len() // 8)
            yield frame[["a", "b"]].assign(sizes=frame["size_a"] + frame["size_b"], shared=shared, rest=rest)

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits)).alias("slot")
    kind = dict(texts.dtypes)["doc_id"]
    sets = stored(texts.select("doc_id", "text", slot).mapInPandas(
        cut, f"doc_id {kind}, is_a boolean, is_b boolean, fragment int, size long, grams binary"), "ngram-fragments")
    left = sets.filter("is_a").select(F.col("doc_id").alias("a"), "fragment", F.col("size").alias("size_a"), F.col("grams").alias("left"))
    right = sets.filter("is_b").select(F.col("doc_id").alias("b"), "fragment", F.col("size").alias("size_b"), F.col("grams").alias("right"))

    def overlaps(some: DataFrame, fragment: str) -> DataFrame:
        return some.join(left.filter(fragment), "a").join(right.filter(fragment), ["b", "fragment"]).select(
            "a", "b", "size_a", "size_b", "left", "right").mapInPandas(
            count, f"a {kind}, b {kind}, sizes long, shared long, rest long")

    enough = F.lit(100 + percent) * F.col("shared") >= F.lit(percent) * F.col("sizes")
    possible = F.lit(100 + percent) * (F.col("shared") + F.col("rest")) >= F.lit(percent) * F.col("sizes")
    first = stored(overlaps(pairs.select("a", "b"), "fragment = 0").filter(possible), "possible-overlaps")
    return first.unionByName(overlaps(first.select("a", "b"), "fragment > 0")).groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), F.max("sizes").alias("sizes")).filter(enough).select("a", "b")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups documents that are linked by a chain of similar pairs.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams is at least
    ``percent``.  Returns per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest doc_id it is linked with).  Texts without words, null among them,
    are linked with nothing.  Rows with a repeated or null doc_id count as documents of their own;
    ``component_id`` is null if no linked row has an id.
    """
    if ids_name_rows(docs):
        return _groups_by_id(texts_of(docs), words, percent)
    rows = numbered(texts_of(docs))
    found = stored(_groups_by_id(texts_of(rows), words, percent).join(rows.select("doc_id", "given_id"), "doc_id"), "row-groups")
    least = found.groupBy("component_id").agg(F.min("given_id").alias("least"))
    return found.join(least, "component_id").select(
        F.col("given_id").alias("doc_id"), "n_shingles", F.col("least").alias("component_id"))


def _groups_by_id(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``similar_groups`` of rows that each have a doc_id of their own."""
    spark = texts.sparkSession
    ship_to_workers(spark)
    kind = dict(texts.dtypes)["doc_id"]
    tables = spark.sparkContext.broadcast(spread_bits(texts, (2, FREQUENT), words))

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            sets = [ngram_set(t, words) for t in frame["text"]]
            rows = [(len(s), *(_profile(s, *tables.value, percent) if len(s) else [None] * 5)) for s in sets]
            yield pd.DataFrame(rows, columns=["size", "digest", "frequent", "bands", "places", "grams"]).assign(
                doc_id=frame["doc_id"].to_numpy())

    profiles = stored(texts.mapInPandas(
        profile, f"size long, digest binary, frequent double, bands array<long>, places array<long>, grams array<long>, doc_id {kind}"),
        "ngram-profiles")
    some = profiles.filter("size > 0")
    same = stored(some.groupBy("digest").agg(F.min("doc_id").alias("first")), "equal-sets")
    one_each = some.join(same, (some["digest"] == same["digest"]) & (some["doc_id"] == same["first"]), "left_semi")
    one_each = stored(one_each.select("doc_id", "size", "frequent", "bands", "places", "grams"), "distinct-sets")

    # the hub of a band is a member with few n-grams of its own, to which most others are similar
    bands = one_each.select("doc_id", "size", "frequent", F.explode("bands").alias("band"))
    rank = F.struct("frequent", F.xxhash64("doc_id"), "doc_id")
    hubs = bands.groupBy("band").agg(F.max(rank).alias("rank"), F.max_by("size", rank).alias("hub_size"), F.count("*").alias("n")).filter(
        "n > 1").select("band", F.col("rank.doc_id").alias("hub"), "hub_size", "rank")
    close = F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * percent  # others can't be similar
    near = stored(bands.join(hubs, "band").filter((F.col("hub") != F.col("doc_id")) & close).select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b"), "rank").distinct(), "near-pairs")
    # most documents are linked through the highest of their hubs; the others are tried where that leaves them apart
    first = stored(near.groupBy("b").agg(F.max("rank").alias("rank")).select(F.col("rank.doc_id").alias("a"), "b"), "first-pairs")
    links = stored(similar_pairs(texts, first, words, percent), "first-links")
    groups = connected_components(links)
    x, y = (groups.select(F.col("node").alias(side), F.col("component").alias(f"part_{side}")) for side in ("a", "b"))
    apart = near.select("a", "b").join(first, ["a", "b"], "left_anti").join(x, "a", "left").join(y, "b", "left").filter(
        F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")
    links = links.unionByName(stored(similar_pairs(texts, stored(apart, "apart-pairs"), words, percent), "near-links"))
    groups = connected_components(links)

    postings = stored(one_each.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "size", F.coalesce("component", "doc_id").alias("part"),
        F.explode(F.arrays_zip("places", "grams")).alias("p")).select(
        "doc_id", "size", "part", F.col("p.places").alias("place"), F.col("p.grams").alias("gram")), "prefixes")
    x, y = postings.alias("x"), postings.alias("y")
    overlap = F.expr(f"ceil({percent} * (x.size + y.size) / {100 + percent})")
    across = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                    & (F.col("x.part") != F.col("y.part"))
                    & (F.col("x.place") <= F.col("x.size") - overlap) & (F.col("y.place") <= F.col("y.size") - overlap))
    pairs = stored(across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), "prefix-pairs")
    more = similar_pairs(texts, pairs, words, percent)

    parts = connected_components(links.unionByName(more))
    whole = same.join(parts, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return profiles.join(stored(whole, "set-groups"), "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
