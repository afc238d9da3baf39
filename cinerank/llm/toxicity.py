"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.  Each holds the
strings that are typical of its kind.  The windows of a document are its words with the blanks beside
them; each is compressed with both dictionaries.  A window that the toxic dictionary shortens by more
than a threshold, calibrated on the training documents, speaks for toxic text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cinerank.llm.common import slices, texts_of
from cinerank.ship import ship_to_workers

DICTIONARY_CHARS = 8_000
LEAST_DOCS = 4
TIMES_MORE = 12
MAX_WINDOWS = 400_000
_WORD = re.compile(r"\w+")


def _coded(windows: list[str]) -> list[bytes]:
    """Each four neighbouring characters as eight bytes that depend on all of them and on their place in the word.
    So only beginnings of words match, from four characters on, and what a match saves grows fast with its length."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams = codes[:-3].copy()
    for k in range(1, 4):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(codes) - 3 + k]
    blank = np.maximum.accumulate(np.where(codes == 32, np.arange(len(codes)), 0))[:-3]
    grams ^= (np.arange(len(grams)) - blank).astype(np.uint64) << np.uint64(40)
    grams ^= grams >> np.uint64(29)
    coded = (grams * np.uint64(0xC2B2AE3D27D4EB4F)).tobytes()
    ends = np.cumsum([len(w) for w in windows]).tolist()
    return [coded[8 * a:8 * max(a, b - 3)] for a, b in zip([0, *ends], ends)]


def without_copies(texts: list[str]) -> list[str]:
    """``texts`` without those of which a fifth or more of the word triples stand in an earlier one."""
    seen: set[int] = set()
    out = []
    for text in texts:
        words = text.split()
        triples = set(map(hash, zip(words, words[1:], words[2:])))
        if not triples or 5 * len(triples & seen) < len(triples):
            out.append(text)
        seen |= triples
    return out


def _stems(words: set[str]) -> set[str]:
    """Words and their beginnings of four characters or more, by which inflected forms are recognised."""
    return {w[:k] for w in words for k in range(4, min(len(w), 12) + 1)} | {w for w in words if len(w) > 2}


def typical_strings(these: list[str], others: list[str]) -> list[str]:
    """Words and beginnings of words that stand in many more of ``these`` texts than of the ``others``, the most
    common last, where a compressor reaches them cheapest.  Of a word and its beginning only the one that says
    as much is taken."""
    inside, outside = Counter(), Counter()
    for texts, count in ((these, inside), (others, outside)):
        for text in texts:
            count.update(_stems(set(_WORD.findall(text.lower()))))
    ratio = len(these) / max(1, len(others))
    typical = {s: n for s, n in inside.items() if n >= max(LEAST_DOCS, len(these) // 200) and n >= TIMES_MORE * ratio * (outside[s] + 1)}
    longer = {s[:-1] for s, n in typical.items() if n >= 0.8 * typical.get(s[:-1], n + n)}
    chosen = [s for s in typical if s not in longer and (s[:-1] not in typical or s[:-1] in longer)]
    chosen.sort(key=lambda s: (-typical[s], s))
    return chosen[:int(np.searchsorted(np.cumsum([len(s) + 1 for s in chosen]), DICTIONARY_CHARS))][::-1]


@dataclass
class ToxicityModel:
    """The contents of both dictionaries, and the saving in bytes from which a window counts as toxic."""

    ordinary: bytes
    toxic: bytes
    threshold: float = 14.0

    def __post_init__(self) -> None:
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "threshold": self.threshold, "known": {}}

    def _compressors(self) -> list:
        import zstandard as zstd

        return [zstd.ZstdCompressor(
            dict_data=zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT),
            compression_params=zstd.ZstdCompressionParameters(
                window_log=17, chain_log=16, hash_log=16, search_log=4, min_match=7, target_length=64,
                strategy=zstd.STRATEGY_DFAST, write_content_size=False, write_checksum=False, write_dict_id=False)).compress
            for content in (self.ordinary, self.toxic)]

    def savings(self, texts: list[str]) -> np.ndarray:
        """The most bytes that the toxic dictionary saves against the ordinary one in a window of each text."""
        split = [set(_WORD.findall(t.lower())) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > MAX_WINDOWS:
            self.known, new = {}, set().union(*split)
        if new:
            plain, toxic = self._compressors()
            part = list(new)
            self.known.update((w, len(plain(c)) - len(toxic(c))) for w, c in zip(part, _coded([f" {w} " for w in part])))
        return np.array([max(map(self.known.__getitem__, words), default=-99) for words in split], float)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of toxic text: a half at the threshold."""
        return 1 / (1 + np.exp(np.clip((self.threshold - self.savings(texts)) / 2, -30, 30)))


def train_toxicity(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Trains both dictionaries and calibrates the threshold on the same texts.  Without toxic texts nothing is toxic."""
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    contents = [_coded([f" {' '.join(typical_strings(*pair))} "])[0] for pair in ((ordinary, toxic), (toxic, ordinary))]
    noise = np.random.default_rng(0).bytes(8 * DICTIONARY_CHARS)  # makes both equally long and matches nothing
    model = ToxicityModel(*(noise[len(c):] + c for c in contents))
    if not toxic:
        model.threshold = 1e9
        return model
    bad, good = np.sort(model.savings(toxic)), np.sort(model.savings(ordinary))
    cuts = np.arange(4, 40) + 0.5
    right = 1 - np.searchsorted(bad, cuts) / len(bad) + 3 * np.searchsorted(good, cuts) / max(1, len(good))
    best = cuts[right >= right.max() - 1e-9]
    model.threshold = float(best[len(best) // 2])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; a null or empty text scores near 0."""
    spark = docs.sparkSession
    ship_to_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)["doc_id"]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": shared.value.score(frame["text"].tolist())})

    return texts_of(docs).mapInPandas(predict, f"doc_id {kind}, score double")
