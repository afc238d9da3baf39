"""Near-duplicate groups by fast similarity sketching.

A sketch has a fixed number of coordinates.  In each round every n-gram of a document is hashed to one
coordinate, and coordinates that no earlier round has filled keep the least hash they get; late rounds send all n-grams
to one coordinate each, so that none stays empty.  The share of equal coordinates is then close to the
Jaccard similarity for small and large sets alike.

Documents that agree on a whole band of coordinates are candidates.  The most typical member of a band is
compared with all others first, which joins most near copies.  What is left between groups is compared
only where two documents share a rare n-gram, or their sizes and frequent n-grams leave room for a link.
All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import ids_name_rows, numbered, slices, stored, texts_of
from cinerank.llm.graph import connected_components
from cinerank.llm.jaccard import marked, ngram_set, similar_pairs, spread_bits
from cinerank.ship import ship_to_workers

WORDS = 4
PERCENT = 80
BANDS, BAND_ROWS = 18, 3
FREQUENT = 64
CELLS = 128
SIZE_STEP = 1.04
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def sketches(sets: list[np.ndarray], size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` coordinates for each of ``sets``, arrays of distinct 64-bit hashes, none of them empty."""
    out = np.full(len(sets) * size, np.iinfo(np.uint64).max, np.uint64)
    items = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for k in range(2 * size):
        if not len(items):
            break
        drawn = (items + np.uint64(k * 0xA0761D6478BD642F % (1 << 64))) * _MIX[0]
        drawn = (drawn ^ (drawn >> np.uint64(32))) * _MIX[1]
        value = np.uint64(k << 32) | (drawn & np.uint64(0xFFFFFFFF))  # above all values of earlier rounds
        place = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if k < size else k - size
        np.minimum.at(out, owner * size + place, value)
        open_rows = (out.reshape(-1, size) == np.iinfo(np.uint64).max).any(axis=1)
        left = open_rows[owner]
        items, owner = items[left], owner[left]
    return out.reshape(-1, size)


def band_keys(sketch: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key per band of a sketch's coordinates, different in each band."""
    rows = sketch.reshape(len(sketch), bands, sketch.shape[1] // bands)
    keys = (rows * _MIX[:rows.shape[2]]).sum(axis=2, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(29))) * _MIX[2] + np.arange(bands, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))).view(np.int64)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups documents that are linked by a chain of near duplicates.

    Two documents are linked if the Jaccard similarity of their sets of word n-grams is at least ``percent``.  At
    80 %, three in a million links have no band in common and are missed.  Returns per row of ``docs``: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (the smallest doc_id it is linked with) and ``kept``, whether that is itself.

    A text with fewer words is one n-gram; one without words, or null, is linked with nothing.  Rows with a repeated
    or null doc_id count as documents of their own, of which only the first by id is kept; ``component_id`` is null
    if no linked row has an id.
    """
    texts = texts_of(docs)
    if ids_name_rows(texts):
        return _groups_by_id(texts, words, percent).withColumn("kept", F.col("doc_id") == F.col("component_id"))
    rows = numbered(texts)
    found = stored(_groups_by_id(rows.select("doc_id", "text"), words, percent).join(rows.select("doc_id", "given_id"), "doc_id"), "row-groups")
    least = found.groupBy("component_id").agg(F.min("given_id").alias("least"), F.min_by("doc_id", F.struct(F.col("given_id").isNull(), "given_id", "doc_id")).alias("first"))
    return found.join(least, "component_id").select(
        F.col("given_id").alias("doc_id"), "n_shingles", F.col("least").alias("component_id"), (F.col("doc_id") == F.col("first")).alias("kept"))


def _groups_by_id(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` of rows that each have a doc_id of their own."""
    ship_to_workers(texts.sparkSession)
    kind = dict(texts.dtypes)["doc_id"]

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        for frame in slices(frames):
            sets = [ngram_set(t, words) for t in frame["text"]]
            filled = [s for s in sets if len(s)]
            keys = iter(band_keys(sketches(filled)))
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "size": [len(s) for s in sets],
                                "digest": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                                "bands": [next(keys) if len(s) else None for s in sets]})

    profiles = stored(texts.mapInPandas(profile, f"doc_id {kind}, size long, digest binary, bands array<long>"), "sketches")
    same = stored(profiles.filter("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min_by(F.struct("size", "bands"), "doc_id").alias("s")), "equal-sets")
    placed = same.select(F.col("first").alias("doc_id"), "s.size", F.explode("s.bands").alias("band"))
    busy = stored(placed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "shared-bands")
    members = stored(placed.join(busy, "band"), "band-members")

    typical = members.groupBy("doc_id").agg(F.sum("n").alias("near"))
    hubs = members.join(typical, "doc_id").groupBy("band").agg(
        F.max_by(F.struct("doc_id", "size"), F.struct("near", F.xxhash64("doc_id"))).alias("hub"))
    near = stored(members.join(hubs, "band").filter(
        (F.col("hub.doc_id") != F.col("doc_id")) & (F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent)).select(
        F.least("hub.doc_id", "doc_id").alias("a"), F.greatest("hub.doc_id", "doc_id").alias("b")).distinct(), "hub-pairs")
    links = stored(similar_pairs(texts, near, words, percent), "hub-links")

    grouped = stored(members.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", "size", F.coalesce("component", "doc_id").alias("part")), "grouped-members")
    pairs = stored(_open_pairs(texts, grouped, near, words, percent), "open-pairs")
    parts = connected_components(links.unionByName(similar_pairs(texts, pairs, words, percent)))
    whole = same.join(parts, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("component"))
    return profiles.join(stored(whole, "set-groups"), "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _open_pairs(texts: DataFrame, grouped: DataFrame, tried: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of members of one band but different parts that may still be similar.

    Members of open bands, those with several parts, have rare and frequent n-grams.  A similar pair either shares a
    rare one, of which few documents need be compared, or has its whole overlap among the frequent ones.  With so many of them
    a document can only be similar to sets up to a certain size (``reach``).  Members outside a band's largest part look
    for partners of the sizes that are left, by steps of size, so that hot bands aren't compared pair by pair."""
    counts = grouped.groupBy("band", "part").agg(F.count("*").alias("n"))
    main = counts.groupBy("band").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    members = stored(grouped.join(main, "band"), "open-members")
    ids = stored(members.select("doc_id", "part", "size").distinct(), "open-documents")
    some = stored(texts.join(ids, "doc_id", "left_semi"), "open-texts")
    tables = texts.sparkSession.sparkContext.broadcast(spread_bits(some, (2, FREQUENT), words))
    kind = dict(texts.dtypes)["doc_id"]

    def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            rows = []
            for doc_id, text in frame[["doc_id", "text"]].itertuples(index=False):
                grams = ngram_set(text, words)
                often, shared = marked(tables.value[1], grams), marked(tables.value[0], grams)
                rare, frequent = grams[shared & ~often], int(often.sum())
                # the rest of the rare ones can't make up an overlap alone
                needed = max(1, -(-percent * len(grams) // 100) - frequent)
                first = rare[:max(0, len(rare) - needed + 1)].view(np.int64)
                cells = np.bincount((grams[shared] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
                rows.append((doc_id, len(grams), frequent, first, frequent + len(rare) - np.arange(len(first)), cells))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "frequent", "rare", "room", "cells"])

    parted = stored(some.mapInPandas(part, f"doc_id {kind}, size long, frequent long, rare array<long>, room array<long>, cells array<int>"),
        "parted-ngrams")
    rare = stored(ids.join(parted.select("doc_id", "rare", "room"), "doc_id").select("doc_id", "part", "size", F.explode(F.arrays_zip("rare", "room")).alias("g")).select(
        "doc_id", "part", "size", F.col("g.rare").alias("gram"), F.col("g.room").alias("room")), "rare-ngrams")
    # room: the largest overlap that begins with this n-gram
    alike = (F.col("x.part") != F.col("y.part")) & (
        F.least("x.room", "y.room") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent)
    by_rare = rare.alias("x").join(rare.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.doc_id") < F.col("y.doc_id")) & alike)

    reach = F.floor(F.col("frequent") * (100 + percent) / percent) - F.col("size")
    able = members.join(parted.select("doc_id", "frequent"), "doc_id").withColumn(
        "reach", F.least(reach, F.floor(F.col("size") * 100 / percent))).filter(F.col("reach") * 100 >= F.col("size") * percent)

    def step(size):
        return F.floor(F.log(size) / float(np.log(SIZE_STEP))).cast("int")

    steps = F.sequence(step(F.ceil(F.col("size") * percent / 100)), step(F.col("reach")))
    x = able.filter("part != main").withColumn("step", F.explode(steps)).alias("x")
    y = able.withColumn("step", step(F.col("size"))).alias("y")
    by_size = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.step") == F.col("y.step")) & (F.col("x.part") != F.col("y.part"))
                     & (F.col("y.size") <= F.col("x.reach")) & (F.col("x.size") <= F.col("y.reach")))
    pair = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    pairs = stored(by_rare.select(*pair).union(by_size.select(*pair)).distinct().join(tried, ["a", "b"], "left_anti"), "possible-pairs")

    # an overlap has no more n-grams in any cell of the hash range than either document
    one = parted.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("cells").alias("cells_a"))
    other = parted.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("cells").alias("cells_b"))
    most = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    return pairs.join(one, "a").join(other, "b").filter(
        most * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b")
