"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes with the counts of what followed.  The
code length of a byte is taken in the longest context known for it; each context that hasn't seen
the byte costs its escape first.  Counts are frozen after training, so a word always costs the same
and is coded once per worker.  The language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import first_by_hash, slices, texts_of
from cinerank.llm.tokens import forget_words
from cinerank.ship import ship_to_workers

ORDER = 4
DOCS_PER_LANGUAGE = 300
MAX_TRAINING_CHARS = 20_000
MAX_WORDS = 400_000
UNKNOWN = "und"


def _contexts(words: list[str], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 1 to order+1 bytes that end at each byte of ``words``, one column per length, and the
    word of each byte.  A word is coded after a blank and ends with one; contexts don't reach beyond it."""
    coded = [w.encode("utf-8", "surrogatepass") for w in words]
    text = np.frombuffer((b" " + b"  ".join(coded) + b" ") if coded else b"", np.uint8).astype(np.uint64)
    size = np.array([len(c) + 2 for c in coded], np.int64)
    begin = np.repeat(np.cumsum(size) - size, size)
    place = np.arange(len(text)) - begin
    keys = np.zeros((len(text), order + 1), np.uint64)
    key = np.zeros(len(text), np.uint64)
    for k in range(order + 1):
        inside = place >= k
        key[inside] |= text[np.flatnonzero(inside) - k] << np.uint64(8 * k)
        keys[:, k] = np.where(inside, key | np.uint64((k + 1) << 56), 0)
    coded_bytes = place > 0
    return keys[coded_bytes], np.repeat(np.arange(len(words)), size)[coded_bytes]


class ContextTrees:
    """Frozen byte statistics of several languages."""

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER):
        self.languages = sorted(texts)
        self.order = order
        if not texts:
            return
        grams, counts, owner = [], [], []
        for k, name in enumerate(self.languages):
            words, n = np.unique([w for t in texts[name] for w in t.lower().split()] or [""], return_counts=True)
            keys, word = _contexts(words.tolist(), order)
            gram, place = np.unique(keys[keys > 0], return_inverse=True)
            weight = np.broadcast_to(n[word][:, None], keys.shape)[keys > 0]
            grams.append(gram)
            counts.append(np.bincount(place, weight, len(gram)))
            owner.append(np.full(len(gram), k))
        self.grams, place = np.unique(np.concatenate(grams), return_inverse=True)
        seen = np.zeros((len(self.grams), len(self.languages)))
        seen[place, np.concatenate(owner)] = np.concatenate(counts)
        context = self._context(self.grams)
        self.context_keys, place = np.unique(context, return_inverse=True)
        total = np.zeros((len(self.context_keys), len(self.languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, place, seen)
        np.add.at(kinds, place, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.bits = np.where(seen > 0, np.log2((total + kinds)[place] / seen), np.inf).astype(np.float32)
            self.escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0).astype(np.float32)

    @staticmethod
    def _context(keys: np.ndarray) -> np.ndarray:
        """The key of the bytes before the last one."""
        mask = np.uint64((1 << 56) - 1)
        return ((keys & mask) >> np.uint64(8)) | (keys & ~mask)

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Code length in bits of each word in each language."""
        keys, word = _contexts(words, self.order)
        cost = np.full((len(keys), len(self.languages)), 8, np.float32)  # a byte never seen at all
        for k in range(self.order + 1):
            gram = np.minimum(np.searchsorted(self.grams, keys[:, k]), len(self.grams) - 1)
            before = self._context(keys[:, k])
            context = np.minimum(np.searchsorted(self.context_keys, before), len(self.context_keys) - 1)
            escape = np.where((self.context_keys[context] == before)[:, None], self.escape[context], 0)
            bits = np.where((self.grams[gram] == keys[:, k])[:, None], self.bits[gram], np.inf)
            cost = np.where(np.isfinite(bits), bits, cost + escape)
        return np.add.reduceat(cost.astype(np.float64), np.searchsorted(word, np.arange(len(words))))


def train_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from a sample of labelled documents: per ``lang``, the ``docs_per_language`` with the
    smallest hashed ids among those with a text of at most ``MAX_TRAINING_CHARS`` characters."""
    labelled = docs.filter(F.col("lang").isNotNull() & (F.length("text") <= MAX_TRAINING_CHARS) & (F.length("text") > 0))
    first = first_by_hash(labelled, "lang", docs_per_language).select("doc_id")
    texts: dict[str, list[str]] = {}
    for row in labelled.select("doc_id", "lang", "text").join(F.broadcast(first), "doc_id", "left_semi").select(
            "lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return ContextTrees(texts)


class _Coder:
    """Code lengths of whole texts, with each distinct word coded once."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self.place: dict[str, int] = {}
        self.bits = np.zeros((0, len(trees.languages)))

    def text_bits(self, texts: list[str]) -> np.ndarray:
        split = [t.lower().split() for t in texts]
        words = set().union(*split)
        new = words.difference(self.place)
        if len(self.place) + len(new) > MAX_WORDS:
            self.place, self.bits, new = {}, self.bits[:0], words
        if new:
            part = list(new)
            self.place.update(zip(part, range(len(self.bits), len(self.bits) + len(part))))
            self.bits = np.concatenate([self.bits, *[self.trees.word_bits(part[k:k + 50_000]) for k in range(0, len(part), 50_000)]])
        return np.array([self.bits[list(map(self.place.__getitem__, words))].sum(0) for words in split])


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred`` and ``score``, its share of the probability.

    A text that is null or has no letter is ``und`` with score 0; so is every text if nothing was learned.
    Of equally likely languages the first by name is taken.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    model = spark.sparkContext.broadcast(trees)
    kind = dict(docs.dtypes)["doc_id"]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()  # workers are used again, and both word tables at once take too much memory
        coder = _Coder(model.value)
        for frame in slices(frames):
            lang, score = np.full(len(frame), UNKNOWN, object), np.zeros(len(frame))
            rows = np.flatnonzero(frame["letter"].to_numpy(bool))
            if len(rows) and model.value.languages:
                bits = coder.text_bits(frame["text"].iloc[rows].tolist())
                best = bits.argmin(1)
                more = np.minimum(bits - bits.min(1, keepdims=True), 60)
                lang[rows] = np.array(model.value.languages, object)[best]
                score[rows] = 1 / np.exp2(-more).sum(1)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": lang, "score": score})

    return texts_of(docs).withColumn("letter", has_letter(F.col("text"))).mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double")
