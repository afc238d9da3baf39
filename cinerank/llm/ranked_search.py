"""Ranked search over bit-sliced signatures.

Every document has a Bloom signature of its terms; documents of like size share a block, which stores the
signatures transposed: one row of bits per position, one bit per document.  The rows of a query's terms,
combined with AND, tell which documents may hold each term, and how often at most, since a term that stands
t times is also entered for 2, 4, 8, ... up to t.  The weighted sum over these rows is an upper bound of each
document's score.  Documents whose bound can't reach the k-th best exact score are excluded; all others are scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import ids_name_rows, numbered, slices, stored, texts_of
from cinerank.ship import ship_to_workers

BITS_PER_ENTRY = 12
PROBES = 4
BATCH_TERMS = 20_000
LENGTH_SHARE, BASE_LENGTH = 90, 10
#: ASCII characters other than digits and letters part terms; A-Z become a-z
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_LEVEL = 0xD6E8FEB86659FD93
INDEX = "docs long, terms long, doc_ids array<{0}>, lengths array<long>, digests binary, width int, levels int, slices binary, hashes binary, counts binary"


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def hashes_of(terms: Iterable[bytes], n: int) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, n)


def positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The rows of a block of ``width`` rows (a power of two) that an entry sets, one column per probe."""
    key = hashes ^ np.uint64(_LEVEL * level % (1 << 64))
    key = (key ^ (key >> np.uint64(31)))[:, None] * _MIX
    return (key ^ (key >> np.uint64(29))) * _MIX[0] >> np.uint64(64 - int(width).bit_length() + 1)


def build_index(docs: DataFrame) -> DataFrame:
    """The blocks of ``docs`` (``doc_id``, ``text``) and, in rows without documents, partial document frequencies by term hash."""
    from xxhash import xxh3_128_digest

    kind = dict(docs.dtypes)["doc_id"]
    nothing = {"docs": 0, "terms": 0, "doc_ids": [], "lengths": [], "digests": b"", "width": 2, "levels": 0, "slices": b"",
               "hashes": b"", "counts": b""}

    def frequencies(parts: list[np.ndarray]) -> pd.DataFrame:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame([nothing | {"hashes": found.tobytes(), "counts": n.astype(np.int64).tobytes()}])

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, size = [], 0
        for frame in slices(frames):
            found: dict[int, list] = {}
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                terms = terms_of(text)
                if terms:
                    held = Counter(terms)
                    times = np.fromiter(held.values(), np.int64, len(held))
                    entries = int(np.frexp(times)[1].sum())
                    own = hashes_of(held, len(held))
                    seen.append(own)
                    size += len(own)
                    found.setdefault((entries * BITS_PER_ENTRY).bit_length(), []).append(
                        (doc_id, len(terms), xxh3_128_digest(b" ".join(terms)), own, times))
            for bits, rows in found.items():
                yield pd.DataFrame([nothing | block(rows, 1 << bits)])
            if size > 4_000_000:
                yield frequencies(seen)
                seen, size = [], 0
        if seen:
            yield frequencies(seen)

    def block(rows: list[tuple], width: int) -> dict:
        doc_ids, lengths, digests, hashes, times = zip(*rows)
        owner = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
        hashes, times = np.concatenate(hashes), np.concatenate(times)
        bits = np.zeros((width, len(rows)), bool)
        levels = int(times.max()).bit_length()
        for level in range(levels):
            often = times >= 1 << level
            bits[positions(hashes[often], level, width).T, owner[often]] = True
        return {"docs": len(rows), "terms": sum(lengths), "doc_ids": list(doc_ids), "lengths": list(lengths), "width": width,
                "digests": b"".join(digests), "levels": levels, "slices": np.packbits(bits, axis=1).tobytes()}

    return texts_of(docs).mapInPandas(index, INDEX.format(kind))


def part_scores(times, lengths, n_docs: int, n_terms: int):
    """What one unit of a term's weight adds to a document's score if the term stands there so many times."""
    norm = BASE_LENGTH + LENGTH_SHARE * lengths * n_docs // n_terms
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


class Queries:
    """A batch of queries with the weights of their terms; a query is known by its place."""

    def __init__(self, texts: list[str]):
        self.terms = [sorted(set(terms_of(t))) for t in texts]
        known = sorted(set().union(*self.terms))
        hashes = hashes_of(known, len(known))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.names = [known[i] for i in order]
        self.place = {t: i for i, t in enumerate(self.names)}

    def weigh(self, frequency: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.n_docs, self.n_terms = n_docs, n_terms
        self.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) if df else 0 for df in frequency], np.int64)
        self.matrix = np.zeros((len(self.terms), len(self.names)), np.float32)
        for row, terms in zip(self.matrix, self.terms):
            own = [self.place[t] for t in terms]
            row[own] = self.weights[own]

    def bounds(self, block) -> np.ndarray:
        """Per query and document of a block, a number that its score doesn't exceed."""
        n, lengths = len(block.doc_ids), np.asarray(block.lengths, np.int64)
        rows = np.frombuffer(block.slices, np.uint8).reshape(block.width, -1)
        total, before = np.zeros((len(self.terms), n)), np.zeros(n)
        for level in range(block.levels):
            held = np.bitwise_and.reduce(rows[positions(self.hashes, level, block.width)], axis=1)
            some = np.flatnonzero(held.any(axis=1))
            most = part_scores((2 << level) - 1, lengths, self.n_docs, self.n_terms)
            present = np.unpackbits(held[some], axis=1, count=n).astype(np.float32)
            total += (self.matrix[:, some] @ present) * (most - before)
            before = most
        return total * (1 + 1e-5)  # above any rounding of the single-precision sums

    def score(self, query: int, held: Counter, length: int) -> int:
        """A document's exact score, from its terms' counts."""
        out = 0
        for term in self.terms[query]:
            if term in held:
                out += int(self.weights[self.place[term]]) * part_scores(held[term], length, self.n_docs, self.n_terms)
        return out


def _batches(queries: DataFrame) -> Iterator[list]:
    """Rows of ``queries`` in lists of about ``BATCH_TERMS`` terms."""
    batch, size = [], 0
    for row in queries.toLocalIterator():
        batch.append(row)
        size += len(set(terms_of(row.text)))
        if size >= BATCH_TERMS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; equal scores go by ``doc_id``.  Null texts, of
    documents or queries, have no terms and match nothing.  Each row counts as a document or query of its own,
    also where ids repeat or are null; null ids come first among equals."""
    spark = docs.sparkSession
    ship_to_workers(spark)
    texts = texts_of(docs)
    by_id = ids_name_rows(texts)
    rows = texts if by_id else numbered(texts)
    index = stored(build_index(rows), "signatures")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    item_kind = dict(queries.dtypes)["item_id"]
    out = spark.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {dict(rows.dtypes)['doc_id']}, score long")
    if n_docs:
        for batch in _batches(queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))):
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(batch)], f"query int, item_id {item_kind}")
            best = _search_batch(rows, index, Queries([r.text for r in batch]), int(n_docs), int(n_terms), k)
            out = out.unionByName(best.join(F.broadcast(names), "query").select(out.columns))
    if by_id:
        return out
    return out.join(rows.select("doc_id", "given_id"), "doc_id").select("item_id", "rank", F.col("given_id").alias("doc_id"), "score")


def _search_batch(docs: DataFrame, index: DataFrame, queries: Queries, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query``, ``rank``, ``doc_id`` and ``score`` of one batch."""
    spark, kind = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    wanted = spark.sparkContext.broadcast(queries.hashes)

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for hashes, counts in zip(frame["hashes"], frame["counts"]):
                _, place, at = np.intersect1d(wanted.value, np.frombuffer(hashes, np.uint64), assume_unique=True, return_indices=True)
                yield pd.DataFrame({"term": place, "docs": np.frombuffer(counts, np.int64)[at]})

    found = index.filter("docs = 0").select("hashes", "counts").mapInPandas(frequencies, "term int, docs long").groupBy("term").agg(
        F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros(len(queries.hashes), np.int64)
    frequency[found["term"]] = found["docs"]
    queries.weigh(frequency, n_docs, n_terms)
    blocks = index.filter("docs > 0").select("doc_ids", "lengths", "digests", "width", "levels", "slices")

    def promising(least: np.ndarray | None) -> DataFrame:
        """Documents whose bound reaches the query's ``least`` score; without it, each task's ``k`` highest bounds.
        Of equal texts, which score alike, only a task's first ``k`` ids are needed."""
        shared = spark.sparkContext.broadcast((queries, least))

        def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            asked, reach = shared.value
            best = None
            for frame in frames:
                for block in frame.itertuples(index=False):
                    bounds = asked.bounds(block)
                    if reach is None:
                        few = np.argsort(-bounds, axis=1)[:, :k]
                        query, doc = np.repeat(np.arange(len(bounds)), few.shape[1]), few.ravel()
                    else:
                        query, doc = np.nonzero(bounds >= reach[:, None])
                    digests = np.frombuffer(block.digests, "V16")[doc]
                    new = pd.DataFrame({"query": query, "doc_id": np.asarray(block.doc_ids)[doc], "bound": bounds[query, doc],
                                        "digest": [d.tobytes() for d in digests]})
                    new = new[new["bound"] > 0]
                    if reach is not None:
                        yield new
                    else:
                        best = pd.concat([best, new]).sort_values("bound", ascending=False).groupby("query").head(k)
            if best is not None:
                yield best

        return blocks.mapInPandas(look, f"query int, doc_id {kind}, bound double, digest binary")

    def scored(pairs: DataFrame, name: str) -> DataFrame:
        shared = spark.sparkContext.broadcast(queries)

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in slices(frames):
                rows = []
                for doc_id, text, asked in frame[["doc_id", "text", "queries"]].itertuples(index=False):
                    terms = terms_of(text)
                    held = Counter(terms)
                    rows += [(q, doc_id, shared.value.score(q, held, len(terms))) for q in asked.tolist()]
                yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

        asked = stored(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), name)
        return docs.select("doc_id", "text").join(asked, "doc_id").mapInPandas(score, f"query int, doc_id {kind}, score long")

    def first(rows: DataFrame, keys: list[str], *order) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= k)

    likely = scored(first(promising(None), ["query"], F.desc("bound"), "doc_id"), "likely-documents")
    least = np.ones(len(queries.terms))
    reached = first(likely, ["query"], F.desc("score"), "doc_id").filter(F.col("rank") == k).select("query", "score").toPandas()
    least[reached["query"]] = np.maximum(1, reached["score"])
    rest = first(promising(least), ["query", "digest"], "doc_id")
    return first(stored(scored(rest, "possible-documents").filter("score > 0"), "scores"), ["query"], F.desc("score"), "doc_id")
