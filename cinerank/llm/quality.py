"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from how its characters are distributed
and how far it compresses; gated attention weighs the passages; the weighted mean is classified.
Only documents have labels, from which both the encoder and the attention are learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cinerank.llm.common import slices, texts_of
from cinerank.ship import ship_to_workers

PASSAGE_BYTES = 600
HIDDEN = 12
STEPS = 400
#: Byte classes: control, blank, line end, digit, upper case, lower case, sentence marks, other marks, non-ASCII.
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:32] = 0
_CLASS[32], _CLASS[10] = 1, 2
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 3, 4, 5, 8
_CLASS[[ord(c) for c in ".,;:?'\"-"]] = 6
N_CLASSES = 9


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the row at which each text's passages begin.  An empty text has one passage."""
    import zstandard as zstd

    coded = [t.encode("utf-8", "surrogatepass") or b" " for t in texts]
    cuts = [range(0, len(c), PASSAGE_BYTES) for c in coded]
    squeeze = zstd.ZstdCompressor(level=1, write_content_size=False).compress
    packed = np.array([len(squeeze(c[k:k + PASSAGE_BYTES])) for c, ks in zip(coded, cuts) for k in ks], float)
    size = np.array([min(PASSAGE_BYTES, len(c) - k) for c, ks in zip(coded, cuts) for k in ks], float)
    kinds = _CLASS[np.frombuffer(b"".join(coded), np.uint8)]
    begin = (np.cumsum(size) - size).astype(np.int64)
    mixed = kinds[1:] != kinds[:-1]
    columns = [np.add.reduceat(kinds == k, begin, dtype=np.int32) / size for k in range(N_CLASSES)]
    columns += [np.add.reduceat(np.append(mixed, False), begin, dtype=np.int32) / size, packed / (size + 20), np.log(size)]
    per_text = np.array([len(ks) for ks in cuts])
    return np.stack(columns, 1), np.cumsum(per_text) - per_text


class AttentionClassifier:
    """Gated attention over the passages of a document (Ilse et al. 2018), trained by Adam on all documents at once."""

    def __init__(self, features: np.ndarray, begin: np.ndarray, labels: np.ndarray, hidden: int = HIDDEN, steps: int = STEPS):
        rng = np.random.default_rng(7)
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-6
        d = features.shape[1]
        self.w = {"encode": rng.normal(0, d ** -0.5, (d, hidden)), "shift": np.zeros(hidden),
                  "look": rng.normal(0, 0.3, (hidden, hidden)), "gate": rng.normal(0, 0.3, (hidden, hidden)),
                  "weigh": rng.normal(0, 0.3, hidden), "judge": np.zeros(hidden), "bias": np.zeros(1)}
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
        for t in range(1, steps + 1):
            for k, g in self._gradient(features, begin, labels, share).items():
                g = g + 1e-4 * self.w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.w[k] = self.w[k] - 0.02 * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)

    def _forward(self, features: np.ndarray, begin: np.ndarray) -> tuple:
        w = self.w
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        bag = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(x))))
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-h @ w["gate"]))
        energy = np.exp((look * gate) @ w["weigh"])
        attention = energy / np.add.reduceat(energy, begin)[bag]
        whole = np.add.reduceat(attention[:, None] * h, begin)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["judge"] + w["bias"], -30, 30)))
        return x, bag, h, look, gate, attention, whole, score

    def _gradient(self, features: np.ndarray, begin: np.ndarray, labels: np.ndarray, share: np.ndarray) -> dict:
        w = self.w
        x, bag, h, look, gate, attention, whole, score = self._forward(features, begin)
        miss = (score - labels) * share
        to_whole = (miss[:, None] * w["judge"])[bag]
        to_attention = (h * to_whole).sum(1)
        mean = np.add.reduceat(attention * to_attention, begin)[bag]
        to_energy = (attention * (to_attention - mean))[:, None]
        to_look = to_energy * w["weigh"] * gate * (1 - look ** 2)
        to_gate = to_energy * w["weigh"] * look * gate * (1 - gate)
        to_h = (attention[:, None] * to_whole + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ to_h, "shift": to_h.sum(0), "look": h.T @ to_look, "gate": h.T @ to_gate,
                "weigh": (look * gate * to_energy).sum(0), "judge": whole.T @ miss, "bias": miss.sum(keepdims=True)}

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 of each text."""
        return self._forward(*passages(texts))[-1] if texts else np.zeros(0)


def train_quality(poor: list[str], good: list[str]) -> AttentionClassifier:
    """Learns from texts of label 0 and 1.  Without any text every score is a half."""
    texts = [*poor, *good] or [""]
    labels = np.array([0.0] * len(poor) + [1.0] * len(good)) if poor or good else np.array([0.5])
    return AttentionClassifier(*passages(texts), labels)


def score_quality(docs: DataFrame, model: AttentionClassifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; a null text scores as the empty text."""
    spark = docs.sparkSession
    ship_to_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)["doc_id"]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": shared.value.score(frame["text"].tolist())})

    return texts_of(docs).mapInPandas(predict, f"doc_id {kind}, score double")
