"""Packing documents into training sequences by a grouping genetic algorithm.

A solution is a set of bins.  Crossover takes whole well-filled bins of another solution, removes
the bins they collide with and puts displaced pieces back by best fit.  Mutation empties some bins, mostly those with
room left, and fills them anew by pairs of pieces.  Pieces are dealt to cells of
bounded size; in each cell several islands evolve on their own, then their best solutions meet and
evolve together.  Pieces of bins that stay loose move on to the next round's fewer cells.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import slices, stored, texts_of
from cinerank.llm.tokens import encoder
from cinerank.ship import ship_to_workers

CAPACITY = 2048
END_ID = 0
CELL_PIECES = 1500
ISLANDS = 2
ROUNDS = 6


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The ids of every whole text with an end id, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.  A null text is one end id."""
    ship_to_workers(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        for frame in slices(frames, 1_000_000):
            coded = [c + end for c in encoder(tokenizer, False).encode(frame["text"].tolist())]
            rows = [(d, k // capacity, k, min(capacity, len(c) // 4 - k), zlib.crc32(c[4 * k:4 * (k + capacity)]))
                    for d, c in zip(frame["doc_id"].tolist(), coded) for k in range(0, len(c) // 4, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(docs).mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], capacity: int = CAPACITY) -> list[list[int]]:
    """Adds ``items``, largest first, each to the fullest of ``bins`` that has room for it, or to a new bin."""
    rooms = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    bins = [list(b) for b in bins]
    for i in sorted(items, key=lambda i: (-sizes[i], i)):
        at = bisect_left(rooms, (sizes[i], -1))
        if at == len(rooms):
            bins.append([i])
            insort(rooms, (capacity - sizes[i], len(bins) - 1))
        else:
            room, k = rooms.pop(at)
            bins[k].append(i)
            insort(rooms, (room - sizes[i], k))
    return bins


def fitness(sizes: list[int], bins: list[list[int]], capacity: int = CAPACITY) -> tuple[int, float]:
    """Fewer bins are better; of as many, those with more of their room in few bins."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(sizes: list[int], one: list[list[int]], other: list[list[int]], rng: np.random.Generator,
              capacity: int = CAPACITY) -> list[list[int]]:
    """``one`` with about half of the well-filled bins of ``other`` put in whole."""
    full = [b for b in other if sum(sizes[i] for i in b) >= 0.995 * capacity and rng.random() < 0.5]
    taken = {i for b in full for i in b}
    kept = [b for b in one if taken.isdisjoint(b)]
    displaced = [i for b in one if not taken.isdisjoint(b) for i in b if i not in taken]
    return best_fit(sizes, displaced, kept + full, capacity)


def fill_by_pairs(sizes: list[int], items: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of ``items``, each begun with the largest one left and filled up with the pairs that leave the least room."""
    left = np.array(sorted(items, key=lambda i: (sizes[i], i)), np.int64)
    size = np.array(sizes, np.int64)[left]
    bins = []
    while len(left):
        own, room = [int(left[-1])], capacity - size[-1]
        left, size = left[:-1], size[:-1]
        while len(left) and size[0] <= room:
            fits = size[:np.searchsorted(size, room, "right")]
            other = np.minimum(np.searchsorted(size, room - fits, "right"), np.arange(len(fits))) - 1  # -1: none
            total = fits + np.where(other >= 0, size[other], 0)
            i = int(total.argmax())
            taken = [i, int(other[i])] if other[i] >= 0 else [i]
            own += left[taken].tolist()
            room -= total[i]
            left, size = np.delete(left, taken), np.delete(size, taken)
        bins.append(own)
    return bins


def mutate(sizes: list[int], bins: list[list[int]], rng: np.random.Generator, capacity: int = CAPACITY) -> list[list[int]]:
    """``bins`` with about half of those that have room left, and a few of the full ones, filled anew."""
    loose = np.array([sum(sizes[i] for i in b) < 0.995 * capacity for b in bins])
    emptied = rng.random(len(bins)) < np.where(loose, 0.5, 0.1)
    return [b for b, e in zip(bins, emptied) if not e] + fill_by_pairs(
        sizes, [i for b, e in zip(bins, emptied) if e for i in b], capacity)


def evolve(sizes: list[int], solutions: list[list[list[int]]], seed: int, generations: int = 30,
           capacity: int = CAPACITY) -> list[list[int]]:
    """The best solution after some generations, from ``solutions``, a randomised best fit and bins filled by pairs.

    It ends early only with as few bins as the total size needs, which no solution can beat."""
    rng = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    if not solutions:
        solutions = [best_fit(sizes, list(range(len(sizes))), [], capacity)]
    if min(len(s) for s in solutions) > least:
        some = rng.permutation(len(sizes))[:len(sizes) // 4].tolist()
        rest = set(range(len(sizes))).difference(some)
        solutions = [*solutions, best_fit(sizes, list(rest), best_fit(sizes, some, [], capacity), capacity),
                     fill_by_pairs(sizes, list(range(len(sizes))), capacity)]
    solutions = sorted(solutions, key=lambda s: fitness(sizes, s, capacity), reverse=True)
    for _ in range(generations):
        if len(solutions[0]) == least:
            break
        one, other = (solutions[k] for k in rng.permutation(len(solutions))[:2])
        children = [crossover(sizes, one, other, rng, capacity), mutate(sizes, solutions[0], rng, capacity)]
        solutions = sorted([*solutions, *children], key=lambda s: fitness(sizes, s, capacity), reverse=True)[:len(solutions)]
    return solutions[0]


def pack(pieces: DataFrame, capacity: int = CAPACITY, cell_pieces: int = CELL_PIECES, islands: int = ISLANDS) -> DataFrame:
    """Places ``pieces`` (``doc_id``, ``piece``, ``length``, others kept) in as few sequences as it can.

    Adds ``sequence_id`` and ``offset``, without gaps from 0 in each sequence.  Pieces of full length are
    sequences by themselves."""
    ship_to_workers(pieces.sparkSession)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    whole = pieces.filter(F.col("length") >= capacity).select(
        "row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.filter(F.col("length") < capacity).select("row", "length")
    placed, left = [whole], loose.count()
    for level in range(ROUNDS):
        cells = max(1, -(-left // cell_pieces))
        last = cells == 1 or level == ROUNDS - 1
        done = stored(_pack_cells(loose, cells, level, capacity, islands, last), "packed")
        placed.append(done.filter("settled").select("row", "sequence_id", "offset"))
        if last:
            break
        loose = done.filter("not settled").select("row", "length")
        left = loose.count()
        if not left:
            break
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return pieces.join(out, "row").drop("row")


def _pack_cells(loose: DataFrame, cells: int, level: int, capacity: int, islands: int, last: bool) -> DataFrame:
    """One round: islands of every cell, then their solutions together.  Bins with much room left aren't settled
    unless it is the last round."""

    def island(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        bins = evolve(frame["length"].tolist(), [], 31 * key[0] + key[1], capacity=capacity)
        at = np.empty(len(frame), np.int64)
        for k, b in enumerate(bins):
            at[b] = k
        return frame.assign(bin=at)

    def meet(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["island", "row"], ignore_index=True)
        solutions = []
        for _, own in frame.groupby("island"):
            bins: dict[int, list[int]] = {}
            for i, b in enumerate(own["bin"].tolist()):
                bins.setdefault(b, []).append(i)
            solutions.append(list(bins.values()))
        rows, sizes = own["row"].to_numpy(), own["length"].tolist()
        out = []
        for k, b in enumerate(evolve(sizes, solutions, key[0], capacity=capacity)):
            used = np.cumsum([sizes[i] for i in b])
            settled = last or capacity - used[-1] <= capacity // 200
            out += [(rows[i], sizes[i], (level << 48) + (key[0] << 16) + k, end - sizes[i], settled) for i, end in zip(b, used)]
        return pd.DataFrame(out, columns=["row", "length", "sequence_id", "offset", "settled"])

    dealt = loose.select("row", "length", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(cells)).alias("cell"),
                         F.explode(F.sequence(F.lit(1), F.lit(islands))).alias("island"))
    return dealt.groupBy("cell", "island").applyInPandas(island, "row long, length long, cell long, island int, bin long") \
        .groupBy("cell").applyInPandas(meet, "row long, length long, sequence_id long, offset long, settled boolean")
