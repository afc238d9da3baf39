"""Benchmark decontamination by the q-gram lemma.

An edit changes at most q of a passage's q-grams, so a region within k edits of a passage of n
characters shares at least n - q + 1 - kq of them, all near one diagonal.  Shared q-grams are
counted in overlapping bands of diagonals; regions with enough of them are aligned in that band.

Passages of two lengths begin every few characters of an item.  The short ones find excerpts, since any
excerpt of about 120 characters holds a whole one; the long ones also find text whose edits stand close together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import slices, texts_of
from cinerank.ship import ship_to_workers

Q = 16
PASSAGE_CHARS = (100, 160)
STEP_CHARS = 20
LEAST_CHARS = 40
EDIT_SHARE = 0.05
BLOCK_CHARS = 4_000_000
_SLOTS = 1 << 22


def normalise(text: str) -> np.ndarray:
    """Lower-case code points with each run of white space as one blank."""
    return np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le"), np.uint32)


def qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the q characters at each position; q is a power of two."""
    if len(codes) < q:
        return np.empty(0, np.uint64)
    out, span = codes.astype(np.uint64), 1
    while span < q:  # hashes of twice the length from two neighbours
        out = out[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + out[span:]
        out ^= out >> np.uint64(31)
        span *= 2
    return out


def within(passage: np.ndarray, text: np.ndarray, diagonal: int, edits: int) -> bool:
    """Whether ``passage`` aligns with some part of ``text`` within ``edits`` edits, on diagonals (text position
    minus passage position) up to ``edits`` away from ``diagonal``."""
    if diagonal >= 0 and np.array_equal(text[diagonal:diagonal + len(passage)], passage):
        return True
    steps = np.arange(2 * edits + 1)
    row = np.zeros(len(steps), np.int64)  # the part of the text may begin anywhere in the band
    for i, c in enumerate(passage):
        at = i + diagonal - edits + steps
        inside = (at >= 0) & (at < len(text))
        same = np.zeros(len(steps), bool)
        same[inside] = text[at[inside]] == c
        best = np.minimum(row + ~same, np.append(row[1:], edits) + 1)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > edits:
            return False
    return True


class ShortItems:
    """Benchmark items too short for q-grams, found as they are between characters other than letters and digits."""

    def __init__(self, items: list[tuple[int, str]]):
        self.by_word: dict[str, list[tuple[re.Pattern, int]]] = {}
        for item, text in items:
            whole = " ".join(text.lower().split())
            words = re.findall(r"\w+", whole)
            if words and len(whole) < LEAST_CHARS:
                self.by_word.setdefault(max(words, key=len), []).append((re.compile(rf"(?<!\w){re.escape(whole)}(?!\w)"), item))

    def find(self, text: str) -> set[int]:
        if not self.by_word:
            return set()
        whole = " ".join(text.lower().split())
        return {item for word in self.by_word.keys() & set(re.findall(r"\w+", whole)) for pattern, item in self.by_word[word]
                if pattern.search(whole)}


class PassageIndex:
    """Passages of benchmark items, findable by their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items, self.codes, spans = [], [], []
        for item, text in items:
            codes = normalise(text)
            if len(codes) >= LEAST_CHARS:
                sizes = {min(size, len(codes)) for size in PASSAGE_CHARS}
                spans += sorted((len(self.items), s, size) for size in sizes
                                for s in {*range(0, len(codes) - size, STEP_CHARS), len(codes) - size})
                self.items.append(item)
                self.codes.append(codes)
        of, self.start, self.size = np.array(spans, np.int64).reshape(-1, 3).T
        self.passages = np.searchsorted(of, np.arange(len(self.items) + 1))
        # of short passages, as many as the lemma can bound
        self.edits = np.minimum((self.size * edit_share).astype(np.int64), (self.size - Q) // Q)
        self.least = np.maximum(1, self.size - Q + 1 - Q * self.edits)
        grams = [qgrams(c) for c in self.codes]
        keys = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.empty(0, np.int64)])[order].astype(np.int64)
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.keys % _SLOTS] = True

    def find(self, codes: np.ndarray, grams: np.ndarray) -> set[int]:
        """Items of which a passage stands in the text."""
        at = np.flatnonzero(self.slots[grams % _SLOTS])
        first = np.searchsorted(self.keys, grams[at], "left")
        count = np.searchsorted(self.keys, grams[at], "right") - first
        if not count.sum():
            return set()
        where = np.repeat(at, count)
        hit = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        order = np.lexsort((self.place[hit], self.owner[hit]))
        owner, place, where = self.owner[hit][order], self.place[hit][order], where[order]
        shared, begin = np.unique(owner, return_index=True)
        return {self.items[i] for i, a, b in zip(shared, begin, np.append(begin[1:], len(owner)))
                if self._holds(codes, i, place[a:b], where[a:b] - place[a:b])}

    def _holds(self, codes: np.ndarray, item: int, place: np.ndarray, diagonal: np.ndarray) -> bool:
        """Whether a passage of the item stands in the text, from the places of shared q-grams in the item, in order,
        and their diagonals."""
        own = slice(self.passages[item], self.passages[item + 1])
        first = np.searchsorted(place, self.start[own], "left")
        last = np.searchsorted(place, self.start[own] + self.size[own] - Q, "right")
        for k in np.flatnonzero(last - first >= self.least[own]):
            p = own.start + k
            start, band = self.start[p], int(self.edits[p])
            lines, n = np.unique(diagonal[first[k]:last[k]], return_counts=True)
            total = np.append(0, np.cumsum(n))
            shared = total[np.searchsorted(lines, lines + band, "right")] - total[:-1]  # bands begin on each diagonal
            passage = self.codes[item][start:start + self.size[p]]
            if any(within(passage, codes, int(d + start), band) for d in lines[shared >= self.least[p]]):
                return True
        return False


def contaminated_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Benchmark items of which a passage stands in a document, up to a share of edits.

    ``benchmark`` has ``item_id`` and ``text``.  It is taken in blocks of a bounded number of
    characters, each compared with all documents.  Case and the amount of white space don't matter;
    items under 40 characters are found as exact copies between word ends.  Null texts and short items without a
    letter or digit match nothing.  Returns ``doc_id`` and ``item_id``.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    found, block, size = [], [], 0
    rows = benchmark.select("item_id", "text").dropna().dropDuplicates(["item_id", "text"]).toLocalIterator()
    for row in rows:
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            found.append(_against_block(docs, block, benchmark, edit_share))
            block, size = [], 0
    found.append(_against_block(docs, block, benchmark, edit_share))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _against_block(docs: DataFrame, block: list, benchmark: DataFrame, edit_share: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, short = PassageIndex(shared.value, edit_share), ShortItems(shared.value)
        for frame in slices(frames):
            hits = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                codes = normalise(text)
                hits += [(doc_id, item) for item in sorted(index.find(codes, qgrams(codes)) | short.find(text))]
            yield pd.DataFrame(hits, columns=["doc_id", "item_id"])

    kinds = {c: t for c, t in docs.dtypes + benchmark.dtypes if c in ("doc_id", "item_id")}
    return texts_of(docs).filter(F.length("text") > 0).mapInPandas(search, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per contaminated document: ``doc_id`` and the sorted ids of its benchmark items, ``item_ids``."""
    return contaminated_items(docs, benchmark, edit_share).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
