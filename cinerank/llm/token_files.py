"""Token ids in compressed files that can be searched.

A shard holds the ids of neighbouring documents as a wavelet matrix: one plane of bits per bit of an
id, each plane ordered by the bits above it, with running counts.  From these alone a single token
is read, a token's occurrences in a range are counted and its n-th occurrence is found.  Each shard
is a row of a Parquet table, so Spark writes and reads it in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import slices, texts_of
from cinerank.llm.tokens import encoder
from cinerank.ship import ship_to_workers

END_ID = 2
SHARD_TOKENS = 250_000
BLOCK = 512
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes with running counts of ones."""

    def __init__(self, length: int, planes: list[bytes], counts: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, np.uint32) for c in counts]
        self.zeros = [length - int(c[-1]) for c in self.counts]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        kind = np.uint16 if values.max(initial=0) < 1 << 16 else np.uint32
        values = values.astype(kind)
        for k in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> kind(k)) & kind(1) == 1
            plane = np.packbits(ones)
            full = np.append(plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8))
            in_block = _ONES[full].reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
            planes.append(plane.tobytes())
            counts.append(np.append(0, np.cumsum(in_block)).astype(np.uint32).tobytes())
            values = np.concatenate([values.compress(~ones), values.compress(ones)])
        return cls(len(values), planes, counts)

    def _ones_before(self, level: int, at: int) -> int:
        block, plane = at // BLOCK, self.planes[level]
        ones = int(self.counts[level][block]) + int(_ONES[plane[block * (BLOCK // 8):at // 8]].sum())
        return ones + (int(_ONES[plane[at // 8] >> (8 - at % 8)]) if at % 8 else 0)

    def _step(self, level: int, at: int, one: bool) -> int:
        ones = self._ones_before(level, at)
        return self.zeros[level] + ones if one else at - ones

    def access(self, at: int) -> int:
        """The value at one position."""
        value = 0
        for level, plane in enumerate(self.planes):
            one = bool(plane[at // 8] >> (7 - at % 8) & 1)
            value = 2 * value + one
            at = self._step(level, at, one)
        return value

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            one = bool(value >> (len(self.planes) - 1 - level) & 1)
            begin, end = self._step(level, begin, one), self._step(level, end, one)
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """Occurrences of ``value`` from ``begin`` up to ``end``."""
        if value >> len(self.planes):
            return 0
        low, high = self._range(value, begin, self.length if end is None else end)
        return high - low

    def locate(self, value: int, n: int) -> int:
        """The position of the n-th occurrence of ``value``, from 0; -1 if there are fewer."""
        if n < 0 or n >= self.count(value):
            return -1
        at = self._range(value, 0, 0)[0] + n
        for level in reversed(range(len(self.planes))):
            one = bool(value >> (len(self.planes) - 1 - level) & 1)
            rank = at - self.zeros[level] if one else at
            low, high = 0, self.length - 1  # the first position with rank + 1 such bits up to it
            while low < high:
                mid = (low + high) // 2
                ones = self._ones_before(level, mid + 1)
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > rank else (mid + 1, high)
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint32)
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:] | np.uint32(1 << k)
            out = above
        return out


SHARDS = ("part int, shard int, doc_ids array<{0}>, lengths array<long>, n_tokens long, "
          "planes array<binary>, counts array<binary>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes all ids in ascending ``doc_id`` order to ``path``.

    A shard ends with the document that brings it to ``shard_tokens``.  A null text is empty: only its end id is
    written.  Null doc_ids come first.  Special tokens' strings in a text are ordinary text."""
    ship_to_workers(docs.sparkSession)

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        doc_ids, ids, size, n = [], [], 0, 0

        def row() -> pd.DataFrame:
            values = np.frombuffer(b"".join(ids), "<u4")
            matrix = WaveletMatrix.of(values)
            return pd.DataFrame({"part": [part], "shard": [n], "doc_ids": [doc_ids], "lengths": [[len(x) // 4 for x in ids]],
                                 "n_tokens": [len(values)], "planes": [[p.tobytes() for p in matrix.planes]],
                                 "counts": [[c.tobytes() for c in matrix.counts]]})

        for frame in slices(frames, 1_000_000):
            for doc_id, coded in zip(frame["doc_id"].tolist(), encoder(tokenizer, True).encode(frame["text"].tolist())):
                doc_ids.append(doc_id)
                ids.append(coded + end)
                size += len(ids[-1]) // 4
                if size >= shard_tokens:
                    yield row()
                    doc_ids, ids, size, n = [], [], 0, n + 1
        if ids:
            yield row()

    kind = dict(docs.dtypes)["doc_id"]
    texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(
        shards, SHARDS.format(kind)).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers."""
    ship_to_workers(spark)
    files = spark.read.parquet(path)
    kind = dict(files.dtypes)["doc_ids"][len("array<"):-1]

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids = WaveletMatrix(row.n_tokens, row.planes, row.counts).values().tobytes()
                ends = np.cumsum(row.lengths)
                begins = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "part": row.part, "shard": row.shard, "begin": begins,
                                    "n_tokens": row.lengths,
                                    "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins, ends)]})

    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toPandas()  # a row per task
    before = spark.createDataFrame([(int(p), int(n)) for p, n in zip(parts["part"], parts["n"].cumsum() - parts["n"])],
                                   "part int, part_start long")
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("shard_start")).join(
        before, "part")
    return files.mapInPandas(documents, f"doc_id {kind}, part int, shard int, begin long, n_tokens long, ids_crc32 long").join(
        starts, ["part", "shard"]).select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("begin")).alias("start"),
                                          "n_tokens", "ids_crc32")
