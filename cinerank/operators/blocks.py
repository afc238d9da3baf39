"""Exact blocked scoring of vector pairs.

All-pairs cosine and per-user top-k over a catalogue are quadratic.  Instead of
joining rows pairwise, vectors are hashed into blocks of at most ``block_rows``
rows; each (left block, right block) cell is one group, scored in a task
as a dense matrix product in tiles, and only the rows that survive the
threshold or the per-row top-k leave the task.  Shuffle volume is
``n * n_blocks`` vectors, task memory is bounded by ``block_rows`` and the tile
size, and nothing is sampled or dropped.  Products are first taken in single
precision, with a margin for its rounding; those that may count are taken again in double.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import as_doubles, has_nan, norm
from cinerank.ship import ship_to_workers

DEFAULT_BLOCK_ROWS = 1 << 17
TOP_BLOCK_ROWS = 1 << 18
PAIR_BLOCK_ROWS = 1 << 19
_TILE_ROWS = 256
_TILE_COLUMNS = 4096
_TOP_COLUMNS = 512
_EXACT_AT_ONCE = 1 << 22


def clean_vectors(factors: DataFrame, id_col: str = "id", vec_col: str = "features") -> DataFrame:
    """(id, vec) without NULL, NaN-holding or zero-norm vectors, in the precision that they are stored in."""
    v = F.col("vec")
    return (factors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))
            .filter(v.isNotNull() & ~has_nan(v) & (norm(as_doubles(v)) > 0)))


def block_count(n_rows: int, block_rows: int, at_least: int = 1) -> int:
    """Blocks of at most ``block_rows`` rows, and at least ``at_least`` (capped by the row count)."""
    return max(1, min(max(math.ceil(n_rows / block_rows), at_least), max(n_rows, 1)))


def block_grid(n_users: int, n_items: int, block_rows: int, cells: int) -> tuple[int, int]:
    """Numbers of user and item blocks, with at least ``cells`` pairs of blocks where the rows allow it.

    Each further block of one side copies all rows of the other, and a user's lists from several item blocks have to be
    merged.  Of all grids with user blocks of at most ``block_rows`` the one that moves the fewest rows is taken."""
    grids = [(block_count(n_users, block_rows, math.ceil(cells / ni)), ni) for ni in range(1, min(cells, max(n_items, 1)) + 1)]
    return min(grids, key=lambda g: (g[0] * g[1] < min(cells, n_users * n_items), g[0] * n_items + n_users * (g[1] if g[1] == 1 else 4 * g[1])))


def _parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def _block_of(n_blocks: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(n_blocks)).cast("int")


def _by_cell(cells: DataFrame, n_cells: int):
    """Groups by ``cell`` (0 to ``n_cells`` - 1), each in a task of its own: cells hold few bytes but much work."""
    return cells.repartitionById(n_cells, F.col("cell")).groupBy("cell")


def _matrix(vectors: pa.Array, unit: bool) -> np.ndarray:
    """The vectors of a list column as the rows of a matrix, in double; with ``unit`` scaled to length one.

    They are widened and scaled here and not before, since single precision takes half the room on the way to the tasks."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64, copy=False)
    return rows / np.sqrt(sum(x * x for x in rows.T))[:, None] if unit else rows


def _sides(batches: Iterator[pa.RecordBatch], *columns: str, unit: bool = False) -> dict[int, list[np.ndarray]]:
    """Of each ``side`` in a cell the given columns and, where it has vectors (not null or empty ones), their ``_matrix``."""
    found: dict[int, list] = {}
    for batch in batches:
        sides = batch.column("side").to_numpy(zero_copy_only=False)
        for side in np.unique(sides).tolist():
            own = batch.filter(pa.array(sides == side))
            vectors = own.column("vec")
            arrays = [own.column(c).to_numpy(zero_copy_only=False) for c in columns]
            found.setdefault(side, []).append([*arrays, _matrix(vectors, unit)] if len(vectors.flatten()) else arrays)
    return {side: [np.concatenate(parts) for parts in zip(*rows)] for side, rows in found.items()}


def _products(a: np.ndarray, b: np.ndarray, r: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Dot products of the rows ``r`` of ``a`` with the rows ``c`` of ``b``, in double."""
    out, step = np.empty(len(r)), max(1, _EXACT_AT_ONCE // a.shape[1])
    for s in range(0, len(r), step):
        part = slice(s, s + step)
        out[part] = np.einsum("ij,ij->i", a[r[part]], b[c[part]])
    return out


class _Tile:
    """Room for one tile of products, used again for the next one: new memory for each would cost more than the products."""

    def __init__(self):
        self.products = np.empty(_TILE_ROWS * _TILE_COLUMNS, np.float32)
        self.found = np.empty(_TILE_ROWS * _TILE_COLUMNS, bool)

    def above(self, a: np.ndarray, b: np.ndarray, least) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``a`` and of ``b`` whose product is at least ``least``, one number or a column of them."""
        size = len(a) * len(b)
        products, found = (x[:size].reshape(len(a), len(b)) for x in (self.products, self.found))
        np.greater_equal(np.matmul(a, b.T, out=products), least, out=found)
        return np.divmod(np.flatnonzero(self.found[:size]), len(b))


def _margin(width: int) -> float:
    """More than single precision can add to or take from the product of two vectors of length one."""
    return 2.4e-7 * (width + 4)


def similar_pairs_blocked(vectors: DataFrame, threshold: float = 0.6, block_rows: int = DEFAULT_BLOCK_ROWS,
                          n_rows: int | None = None) -> DataFrame:
    """All ordered pairs (mid, rec_mid, score) of different ids with cosine above ``threshold``.

    ``vectors`` is (id, vec) with non-zero finite vectors.  Each unordered pair is
    scored once, in the cell (block(a), block(b)) with block(a) <= block(b), and
    emitted in both directions, tile by tile, so a task never holds all its pairs.
    """
    ship_to_workers(vectors.sparkSession)
    if n_rows is None:
        n_rows = vectors.count()
    # enough blocks that the nb * (nb + 1) / 2 cells keep every core busy
    nb = block_count(n_rows, block_rows, math.ceil(math.sqrt(2 * _parallelism(vectors))))
    blk = vectors.withColumn("b", _block_of(nb))
    # a row goes to the cells (b, j) for j > b and (i, b) for i <= b, each once; in (b, b) it stands for both sides
    blk = blk.select("b", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("other"), "id", "vec")
    low, high = F.least("b", "other"), F.greatest("b", "other")
    cells = blk.select((high * (high + 1) / 2 + low).cast("int").alias("cell"), (low == high).alias("diagonal"),
                       (F.col("b") > F.col("other")).cast("int").alias("side"), "id", "vec")

    def score_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(batches, "diagonal", "id", unit=True)
        if 0 not in sides:
            return
        (diagonal, *_), a_ids, a = sides[0]
        if not diagonal and 1 not in sides:
            return
        b_ids, b = (a_ids, a) if diagonal else sides[1][1:]
        a32, b32 = a.astype(np.float32), b.astype(np.float32)
        least, tile = np.float32(threshold - _margin(a.shape[1])), _Tile()
        for s in range(0, len(a), _TILE_ROWS):
            for t in range(0, len(b), _TILE_COLUMNS):
                if diagonal and t + _TILE_COLUMNS <= s:
                    continue
                r, c = tile.above(a32[s:s + _TILE_ROWS], b32[t:t + _TILE_COLUMNS], least)
                r, c = r + s, c + t
                keep = a_ids[r] != b_ids[c]
                if diagonal:
                    keep &= r < c
                r, c = r[keep], c[keep]
                score = _products(a, b, r, c)
                keep = score > threshold
                if not keep.any():
                    continue
                x, y, score = a_ids[r[keep]], b_ids[c[keep]], np.minimum(score[keep], 1.0)  # rounding can take parallel vectors above 1
                for mid, rec_mid in ((x, y), (y, x)):
                    yield pa.RecordBatch.from_arrays([pa.array(mid), pa.array(rec_mid), pa.array(score)], ["mid", "rec_mid", "score"])

    return _by_cell(cells, nb * (nb + 1) // 2).applyInArrow(score_cell, "mid bigint, rec_mid bigint, score double")


def similar_lists_blocked(vectors: DataFrame, threshold: float = 0.6, list_rows: int = 4096) -> DataFrame:
    """Per vector of ``vectors`` (id, vec) all others with cosine above ``threshold``, best first, ties by smaller id:
    (mid, recs); no row without neighbours.

    Each task makes the whole lists of at most about ``list_rows`` vectors while all vectors pass by, so pairs are never
    shuffled.  Rows leave each task in order of ``mid``.
    """
    ship_to_workers(vectors.sparkSession)
    nb = block_count(vectors.count(), list_rows, _parallelism(vectors))
    own = vectors.select(_block_of(nb).alias("cell"), F.lit(0).alias("side"), "id", "vec")
    every = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("cell"), F.lit(1).alias("side"), "id", "vec")

    def lists_of_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, a, tile, found = [], None, _Tile(), []
        for batch in batches:  # the cell's own vectors come first
            sides = _sides([batch], "id", unit=True)
            if 0 in sides:
                mine.append(sides[0])
            if 1 not in sides or not mine:
                continue
            if a is None:
                ids, a = (np.concatenate(parts) for parts in zip(*mine))
                order = np.argsort(ids)
                ids, a = ids[order], a[order]
                a32, least = a.astype(np.float32), np.float32(threshold - _margin(a.shape[1]))
            b_ids, b = sides[1]
            b32 = b.astype(np.float32)
            for s in range(0, len(a), _TILE_ROWS):
                for t in range(0, len(b), _TILE_COLUMNS):
                    r, c = tile.above(a32[s:s + _TILE_ROWS], b32[t:t + _TILE_COLUMNS], least)
                    r, c = r + s, c + t
                    score = _products(a, b, r, c)
                    keep = (score > threshold) & (ids[r] != b_ids[c])
                    found.append((r[keep].astype(np.int32), b_ids[c[keep]], np.minimum(score[keep], 1.0)))
        if not found:
            return
        r, mids, score = (np.concatenate(parts) for parts in zip(*found))
        found.clear()
        order = np.lexsort((mids, -score, r))
        ends = np.cumsum(np.bincount(r, minlength=len(ids)))
        for s in range(0, len(ids), 64):
            offsets = np.concatenate([[ends[s - 1] if s else 0], ends[s:s + 64]])
            some = order[offsets[0]:offsets[-1]]
            recs = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.StructArray.from_arrays(
                [pa.array(mids[some]), pa.array(score[some])], ["mid", "score"]))
            lists = pa.RecordBatch.from_arrays([pa.array(ids[s:s + 64]), recs], ["mid", "recs"])
            yield lists.filter(pa.array(np.diff(offsets) > 0))

    cells = own.unionByName(every).repartitionById(nb, F.col("cell")).sortWithinPartitions("cell", "side")
    return cells.groupBy("cell").applyInArrow(lists_of_cell, "mid bigint, recs array<struct<mid:bigint,score:double>>")


def similar_top_blocked(vectors: DataFrame, k: int = 20, threshold: float = 0.6) -> DataFrame:
    """Per vector of ``vectors`` (id, vec), the ``k`` others with the highest cosine above ``threshold``:
    (mid, rec_mid, score, rank), ties by smaller id.  Only the best ``k`` leave a task."""
    top = top_k_blocked(vectors, vectors, k, min_score=threshold, max_score=1.0, not_itself=True, cosine=True)
    return top.select(F.col("uid").alias("mid"), F.col("mid").alias("rec_mid"), "score", F.col("rank").cast("int"))


def _banned_pairs(owners: np.ndarray, banned: list[np.ndarray]):
    """Tells which pairs (row of ``owners``, item id) are banned, given the banned (owner, id)."""
    names, row_owner = np.unique(owners, return_inverse=True)
    at_owner = np.minimum(np.searchsorted(names, banned[0]), len(names) - 1)
    known = names[at_owner] == banned[0]
    ids = np.unique(banned[1][known])
    keys = np.sort(at_owner[known] * len(ids) + np.searchsorted(ids, banned[1][known]))

    def test(r: np.ndarray, asked: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(r), bool)
        at = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
        key = row_owner[r] * len(ids) + at
        return (ids[at] == asked) & (keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key)

    return test


class _Best:
    """Per row of ``a`` the ``k`` items with the highest product above ``min_score`` among those that passed by, ties by smaller id.

    A product can't exceed that of the two lengths.  So if long vectors pass first, most later ones are out of reach of most rows."""

    def __init__(self, a: np.ndarray, k: int, min_score: float, max_score: float, is_banned):
        self.a, self.a32, self.lengths = a, a.astype(np.float32), np.linalg.norm(a, axis=1)
        self.k, self.min_score, self.max_score, self.is_banned = k, float(min_score), max_score, is_banned
        self.scores, self.ids = np.full((len(a), k), -np.inf), np.zeros((len(a), k), np.int64)
        self.least, self.seen, self.tile = np.full(len(a), float(min_score)), 0, _Tile()

    def pass_by(self, ids: np.ndarray, b: np.ndarray) -> None:
        t = 0
        while t < len(b):  # few at first: they already rule out most of the next
            step = max(128, self.seen)
            self._score(ids[t:t + step], b[t:t + step])
            t, self.seen = t + step, self.seen + step

    def _score(self, ids: np.ndarray, b: np.ndarray) -> None:
        lengths = np.linalg.norm(b, axis=1)
        if np.isnan(lengths).any():
            ids, b, lengths = (x[~np.isnan(lengths)] for x in (ids, b, lengths))
        if not len(b):
            return
        most = self.lengths * lengths.max()
        least = self.least - most * _margin(b.shape[1])
        open_rows, b32 = np.flatnonzero(most >= least), b.astype(np.float32)
        for s in range(0, len(open_rows), _TILE_ROWS):
            rows = open_rows[s:s + _TILE_ROWS]
            own32, own_least = self.a32[rows], least[rows].astype(np.float32)[:, None]
            found = [(r, c + t) for t in range(0, len(b), _TOP_COLUMNS)
                     for r, c in [self.tile.above(own32, b32[t:t + _TOP_COLUMNS], own_least)] if len(r)]
            if found:
                r, c = (np.concatenate(parts) for parts in zip(*found))
                self._keep(rows[r], ids[c], np.minimum(_products(self.a, b, rows[r], c), self.max_score))

    def _keep(self, r: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = (scores > self.min_score) & (scores >= self.least[r])
        r, ids, scores = r[keep], ids[keep], scores[keep]
        keep = ~self.is_banned(r, ids)
        r, ids, scores = r[keep], ids[keep], scores[keep]
        if not len(r):
            return
        rows = np.unique(r)
        r = np.concatenate([np.repeat(rows, self.k), r])
        ids, scores = np.concatenate([self.ids[rows].ravel(), ids]), np.concatenate([self.scores[rows].ravel(), scores])
        order = np.lexsort((ids, -scores, r))
        r = r[order]
        best = order[np.arange(len(r)) - np.searchsorted(r, r) < self.k]
        self.ids[rows], self.scores[rows] = ids[best].reshape(-1, self.k), scores[best].reshape(-1, self.k)
        self.least[rows] = np.maximum(self.min_score, self.scores[rows, -1])

    def lists(self, owners: np.ndarray, u_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The lists as rows (owner, uid, recs), none for rows without items."""
        for s in range(0, len(self.a), 4096):
            scores = self.scores[s:s + 4096]
            held = scores > -np.inf
            offsets = np.concatenate([[0], np.cumsum(held.sum(axis=1))])
            recs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(self.ids[s:s + 4096][held]), pa.array(scores[held])], ["mid", "score"]))
            out = pa.RecordBatch.from_arrays([pa.array(owners[s:s + 4096]), pa.array(u_ids[s:s + 4096]), recs], ["owner", "uid", "recs"])
            yield out.filter(pa.array(held[:, 0]))


def top_lists_blocked(users: DataFrame, items: DataFrame, k: int = 20, exclude: DataFrame | None = None,
                      min_score: float = 0.0, max_score: float = np.inf, block_rows: int = TOP_BLOCK_ROWS,
                      n_users: int | None = None, n_items: int | None = None, not_itself: bool = False,
                      cosine: bool = False) -> DataFrame:
    """Per user, the list of the ``k`` items with the highest dot product above ``min_score``, best first, ties by smaller
    id: (uid, recs), no row without items.  Products above ``max_score`` count as that.

    ``users`` and ``items`` are (id, vec).  ``exclude`` holds (uid, mid) pairs that may not be recommended (e.g. already
    rated).  Each task holds one block of users while the items pass by, long vectors first, so its lists are whole and
    nothing but they leave it.  Only where users are few are the items cut into blocks too, whose lists are then merged.

    If ``users`` has a column ``owner``, one owner may have several vectors; then ``exclude`` names owners, and
    the answer has their column too.  With ``not_itself`` a vector never gets the item that has its own id.
    With ``cosine`` vectors, then none of length zero, are compared by their angle alone.
    """
    ship_to_workers(users.sparkSession)
    if n_users is None:
        n_users = users.count()
    if n_items is None:
        n_items = items.count()
    nu, ni = block_grid(n_users, n_items, block_rows, _parallelism(users))
    owned = "owner" in users.columns
    none = F.lit(None)

    def block(column: str, n_blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(n_blocks)).cast("int")

    def every(n_blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))) if n_blocks > 1 else F.lit(0)

    def dealt(rows: DataFrame, side: int, bu, bi) -> DataFrame:
        return rows.withColumn("bu", bu).withColumn("bi", bi).select(
            (F.col("bu") * ni + F.col("bi")).alias("cell"), F.lit(side).alias("side"), "length", "owner", "id", "vec")

    own = users.select(none.cast("float").alias("length"), (F.col("owner") if owned else F.col("id")).alias("owner"), "id", "vec")
    passing = items.select(norm(F.col("vec")).cast("float").alias("length"), none.cast("bigint").alias("owner"), "id", "vec")
    cells = dealt(own.dropna(subset="vec"), 0, block("owner", nu), every(ni)).unionByName(
        dealt(passing.dropna(subset="vec"), 2, every(nu), block("id", ni)))
    if exclude is not None:
        # an empty array, since Spark goes through all null ones of a batch again for each row that it adds to the batch
        banned = exclude.select(none.cast("float").alias("length"), F.col("uid").alias("owner"), F.col("mid").alias("id"),
                                F.array().cast(dict(users.dtypes)["vec"]).alias("vec"))
        cells = cells.unionByName(dealt(banned.dropna(subset=["owner", "id"]), 1, block("owner", nu), block("id", ni)))

    def lists_of_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, banned, best = [], [[np.zeros(0, np.int64)] * 2], None
        for batch in batches:  # users come first, then what is banned, then the items
            sides = _sides([batch], "owner", "id", unit=cosine)
            if 0 in sides:
                mine.append(sides[0])
            if not mine:
                return
            if 1 in sides:
                banned.append(sides[1])
            if 2 not in sides:
                continue
            if best is None:
                owners, u_ids, a = (np.concatenate(parts) for parts in zip(*mine))
                excluded = _banned_pairs(owners, [np.concatenate(parts) for parts in zip(*banned)])
                banned.clear()
                best = _Best(a, k, min_score, max_score,
                             (lambda r, ids: excluded(r, ids) | (u_ids[r] == ids)) if not_itself else excluded)
            best.pass_by(*sides[2][1:])
        if best is not None:
            yield from best.lists(owners, u_ids)

    cells = cells.repartitionById(nu * ni, F.col("cell")).sortWithinPartitions("cell", "side", F.desc("length"))
    lists = cells.groupBy("cell").applyInArrow(lists_of_cell, "owner bigint, uid bigint, recs array<struct<mid:bigint,score:double>>")
    keys = ["owner", "uid"] if owned else ["uid"]
    if ni == 1:
        return lists.select(*keys, "recs")
    ordered = F.sort_array(F.transform(F.flatten(F.collect_list("recs")), lambda x: F.struct((-x["score"]).alias("neg"), x["mid"].alias("mid"))))
    return lists.groupBy(*keys).agg(F.transform(F.slice(ordered, 1, k), lambda x: F.struct(
        x["mid"].alias("mid"), (-x["neg"]).alias("score"))).alias("recs"))


def top_k_blocked(users: DataFrame, items: DataFrame, k: int = 20, exclude: DataFrame | None = None, **options) -> DataFrame:
    """The lists of ``top_lists_blocked`` as ranked rows: (uid, mid, score, rank), with the owner first where users have one."""
    lists = top_lists_blocked(users, items, k, exclude, **options)
    keys = [c for c in lists.columns if c != "recs"]
    return lists.select(*keys, F.posexplode("recs").alias("pos", "r")).select(
        *keys, F.col("r.mid").alias("mid"), F.col("r.score").alias("score"), (F.col("pos") + 1).alias("rank"))


def _by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def _places(ids: np.ndarray, asked: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each id of ``asked`` its first place in the sorted ``ids`` and how often it stands there."""
    asked = asked.to_numpy(zero_copy_only=False)
    first = np.searchsorted(ids, asked)
    return first, np.searchsorted(ids, asked, "right") - first


def products_of_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, block_rows: int = PAIR_BLOCK_ROWS,
                      cosine: bool = False) -> DataFrame:
    """``pairs`` (uid, mid, others kept) with the dot product of their vectors in ``users`` and ``items`` (id, vec) as
    ``prediction``, or with ``cosine`` of the vectors scaled to length one; pairs without one of the vectors drop out.

    Each task holds one block of users and one of items while their pairs pass by.  So vectors are sent once per
    block of the other side, not once per pair, of which there are far more.
    """
    ship_to_workers(pairs.sparkSession)
    nu, ni = block_count(users.count(), block_rows, _parallelism(pairs)), block_count(items.count(), block_rows)
    names, kinds = pairs.columns, dict(pairs.dtypes)

    def block(column: str, n_blocks: int):
        return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(n_blocks)).cast("int")

    def every(n_blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def dealt(rows: DataFrame, side: int, bu, bi) -> DataFrame:
        return rows.withColumn("_bu", bu).withColumn("_bi", bi).select(
            (F.col("_bu") * ni + F.col("_bi")).alias("_cell"), F.lit(side).alias("_side"), "_id", "_vec", *names)

    def side_of(vectors: DataFrame) -> DataFrame:
        return vectors.dropna().select(F.col("id").cast("bigint").alias("_id"), F.col("vec").alias("_vec"),
                                       *[F.lit(None).cast(kinds[c]).alias(c) for c in names])

    passing = pairs.dropna(subset=["uid", "mid"]).select(F.lit(0).cast("bigint").alias("_id"), F.array().cast(dict(users.dtypes)["vec"]).alias("_vec"), *names)
    cells = dealt(side_of(users), 0, block("_id", nu), every(ni)).unionByName(dealt(side_of(items), 1, every(nu), block("_id", ni))).unionByName(
        dealt(passing, 2, block("uid", nu), block("mid", ni)))

    def score_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = ([], []), None
        for batch in batches:  # vectors come first
            sides = batch.column("_side").to_numpy(zero_copy_only=False)
            if sides.min() < 2:
                own = batch.select(["_side", "_id", "_vec"]).rename_columns(["side", "id", "vec"]).filter(pa.array(sides < 2))
                for side, arrays in _sides([own], "id", unit=cosine).items():
                    held[side].append(arrays)
            rows = batch.filter(pa.array(sides == 2))
            if not len(rows):
                continue
            if not held[0] or not held[1]:
                return
            if known is None:
                known = [_by_id(*(np.concatenate(parts) for parts in zip(*side))) for side in held]
            (u_ids, u), (i_ids, i) = known
            (u_first, u_n), (i_first, i_n) = _places(u_ids, rows.column("uid")), _places(i_ids, rows.column("mid"))
            # a repeated id gives a row for each of its vectors, as in a join
            found = np.repeat(np.arange(len(rows)), u_n * i_n)
            nth = np.arange(len(found)) - np.searchsorted(found, found)
            score = _products(u, i, u_first[found] + nth // i_n[found], i_first[found] + nth % i_n[found])
            rows = rows.select(names).take(pa.array(found))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], [*names, "prediction"])

    # each cell is a partition of its own
    cells = cells.repartitionById(nu * ni, F.col("_cell")).sortWithinPartitions("_side").drop("_cell")
    return cells.mapInArrow(score_cell, ", ".join(f"`{c}` {kinds[c]}" for c in names) + ", prediction double")
