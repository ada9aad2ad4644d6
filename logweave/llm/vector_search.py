"""Exact search for the vectors with the highest inner products.

Vectors lie in blocks in vertical layout, one row per dimension. A tile of
queries and candidates adds up its products a few dimensions at a time. After
each step the lengths of what is left of both vectors bound the rest of the sum
(Cauchy-Schwarz), and pairs that can't reach the query's k-th best score any more
are dropped; once few are left, they are compacted into a list.

All queries meet all candidates in a grid of cells: a cell holds one group of
queries in memory and streams one share of the candidate blocks past them. Only
the best k of each query and cell are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.common import checkpointed

#: Vectors of one block of candidates, and queries compared with it at once.
BLOCK, TILE = 4096, 256
#: Dimensions added up between two looks at the bounds.
STEP = 16
#: Queries that a task holds in memory, and candidates that it compares them with, about.
GROUP, SHARE = 16_384, 4_000_000
#: Below this part of a tile, pairs are kept as a list.
SPARSE = 0.125
PACKED = "turn int, first long, size int, dims int, ids binary, vectors binary"
FOUND = "query long, query_id long, id long, score double"


def _pack(turn: int, first: int, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """A block of vectors of one length, by ascending id; single precision where it loses nothing."""
    order = np.argsort(ids, kind="stable")
    vertical = np.ascontiguousarray(vectors[order].T)
    single = vertical.astype(np.float32)
    vertical = single if (single == vertical).all() else vertical
    values = {"turn": turn, "first": first, "size": len(ids), "dims": len(vertical), "ids": ids[order].tobytes(), "vectors": vertical.tobytes()}
    types = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values.values(), types)], list(values))


def _to_blocks(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        turn, first, waiting = part, part << 32, {}
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            lengths = vectors.value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                matrix = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dims)
                waiting.setdefault(dims, []).append((ids[rows], matrix))
                if sum(len(i) for i, _ in waiting[dims]) >= size:
                    i, v = map(np.concatenate, zip(*waiting.pop(dims)))
                    yield _pack(turn, first, i, v)
                    turn, first = turn + 1, first + len(i)
        for rest in waiting.values():
            i, v = map(np.concatenate, zip(*rest))
            yield _pack(turn, first, i, v)
            turn, first = turn + 1, first + len(i)

    return pack


def _remaining(vertical: np.ndarray) -> np.ndarray:
    """The length of each vector from every step on, rounded up."""
    squares = np.square(vertical, dtype=np.float64)
    tails = [np.sqrt(squares[at:].sum(axis=0)) for at in range(0, len(vertical) + 1, STEP)]
    return np.array(tails) * (1 + 1e-6)


class _Queries:
    """Queries of one length with the best candidates found so far, at most ``k`` each."""

    def __init__(self, k: int, blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.k = k
        self.keys, self.ids = (np.concatenate([b[n] for b in blocks]) for n in (0, 1))
        self.vertical = np.concatenate([b[2] for b in blocks], axis=1)
        self.tails = _remaining(self.vertical)
        self.whole = bool((self.vertical == np.floor(self.vertical)).all())
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.zeros((len(self.ids), k), np.int64)

    def compare(self, ids: np.ndarray, vertical: np.ndarray) -> None:
        tails = _remaining(vertical)
        # Sums of whole numbers are exact in single precision if they stay below 2^24.
        exact = self.whole and bool((vertical == np.floor(vertical)).all()) and self.tails[0].max() * tails[0].max() < 1 << 24
        kind = np.float32 if exact else np.float64
        vertical, tails, queries = vertical.astype(kind), tails.astype(kind), self.vertical.astype(kind)
        for at in range(0, len(self.ids), TILE):
            tile = slice(at, at + TILE)
            self._merge(tile, ids, *self._reaching(queries[:, tile], self.tails[:, tile].astype(kind), vertical, tails, self.scores[tile, -1].astype(kind)))

    def _reaching(self, queries: np.ndarray, query_tails: np.ndarray, vertical: np.ndarray, tails: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of query and candidate that score at least ``least``, by query and then candidate."""
        sums, pairs = np.zeros((queries.shape[1], vertical.shape[1]), vertical.dtype), None
        for step, at in enumerate(range(0, len(vertical), STEP), 1):
            q, v = queries[at : at + STEP], vertical[at : at + STEP]
            if pairs is None:
                sums += q.T @ v
            else:
                sums += np.einsum("dn,dn->n", q[:, pairs[0]], v[:, pairs[1]])
            if at + STEP >= len(vertical):
                break
            if pairs is None:
                alive = sums + np.outer(query_tails[step], tails[step]) >= least[:, None]
                if np.count_nonzero(alive) < SPARSE * alive.size:
                    pairs = np.nonzero(alive)
                    sums = sums[pairs]
            else:
                alive = sums + query_tails[step][pairs[0]] * tails[step][pairs[1]] >= least[pairs[0]]
                pairs, sums = (pairs[0][alive], pairs[1][alive]), sums[alive]
        if pairs is None:
            most = self.k + 1
            if sums.shape[1] > 4 * most and np.isneginf(least).any():
                least = np.maximum(least, np.partition(sums, -most, axis=1)[:, -most])
            pairs = np.nonzero(sums >= least[:, None])
            sums = sums[pairs]
        return *pairs, sums

    def _merge(self, tile: slice, ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, sums: np.ndarray) -> None:
        other = ids[columns] != self.ids[tile][rows]
        rows, columns, sums = rows[other], columns[other], sums[other]
        rows, columns, sums = self._first_ties(rows, columns, sums)
        if not len(rows):
            return
        touched = np.unique(rows)
        old = touched.repeat(self.k)
        row = np.concatenate([old, rows])
        score = np.concatenate([self.scores[tile][touched].ravel(), sums.astype(np.float64)])
        found = np.concatenate([self.found[tile][touched].ravel(), ids[columns]])
        order = np.lexsort((found, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, touched).repeat(np.unique(row, return_counts=True)[1])
        best = order[place < self.k]
        self.scores[tile.start + touched] = score[best].reshape(-1, self.k)
        self.found[tile.start + touched] = found[best].reshape(-1, self.k)

    def _first_ties(self, rows: np.ndarray, columns: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of many candidates with one score for a query only the first ``k``, which have the smallest ids."""
        if len(rows) <= self.k:
            return rows, columns, sums
        order = np.lexsort((columns, sums, rows))
        r, s = rows[order], sums[order]
        new = np.concatenate([[True], (r[1:] != r[:-1]) | (s[1:] != s[:-1])])
        starts = np.flatnonzero(new)
        place = np.arange(len(order)) - starts.repeat(np.diff([*starts, len(order)]))
        kept = order[place < self.k]
        return rows[kept], columns[kept], sums[kept]

    def results(self) -> pa.RecordBatch:
        rows, places = np.nonzero(~np.isneginf(self.scores))
        columns = (self.keys[rows], self.ids[rows], self.found[rows, places], self.scores[rows, places])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "id", "score"])


def _search(k: int):
    """Each cell's query blocks come first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, blocks, groups = None, {}, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["cell"] != cell:
                    yield from (g.results() for g in groups.values())
                    cell, blocks, groups = row["cell"], {}, {}
                ids, dims = np.frombuffer(row["ids"], np.int64), row["dims"]
                kind = np.float32 if len(row["vectors"]) == 4 * dims * len(ids) else np.float64
                vertical = np.frombuffer(row["vectors"], kind).reshape(dims, len(ids))
                if row["asks"]:
                    blocks.setdefault(dims, []).append((row["first"] + np.arange(len(ids)), ids, vertical))
                elif dims in blocks or dims in groups:
                    if dims in blocks:
                        groups[dims] = _Queries(k, blocks.pop(dims))
                    groups[dims].compare(ids, vertical)
        yield from (g.results() for g in groups.values())

    return search


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    id_column, vector = vectors.columns
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return checkpointed(usable.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).mapInArrow(_to_blocks(size), PACKED))


def _count(blocks: DataFrame) -> int:
    return blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product.

    Both tables have two columns, an id and an array of numbers. Returns
    ``query_id, rank, id, score``, rank 1 being the highest score and equal
    scores going by the smaller id. A query is compared with all vectors of
    its length but those of its own id; if they are fewer than ``k``, all of
    them are returned. A repeated query is answered each time, a repeated
    vector ranks each time. Rows whose id or vector is null, or whose vector is
    empty or holds a null or infinite component or NaN, take no part. Scores
    of whole numbers are exact up to 2^53; otherwise they are sums in double
    precision, and ties are as exact as those.
    """
    spark = vectors.sparkSession
    asked, given = _blocks(queries, TILE), _blocks(vectors, BLOCK)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = ceil(max(1, _count(asked)) / GROUP)
    shares = max(ceil(parts / groups), ceil(_count(given) / SHARE))
    cell = lambda group, share: (group * shares + share).cast("int").alias("cell")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    packed = ("first", "dims", "ids", "vectors")
    left = asked.select(F.pmod("turn", F.lit(groups)).alias("own"), *packed, every(shares, "other")).select(cell(F.col("own"), F.col("other")), F.lit(True).alias("asks"), *packed)
    right = given.select(F.pmod("turn", F.lit(shares)).alias("own"), *packed, every(groups, "other")).select(cell(F.col("other"), F.col("own")), F.lit(False).alias("asks"), *packed)
    cells = left.unionByName(right).repartitionById(groups * shares, F.col("cell")).sortWithinPartitions("cell", F.desc("asks"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = cells.mapInArrow(_search(k), FOUND).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def whole_steps(vector: Column | str, steps: int = 64) -> Column:
    """Every component counted in whole steps of ``1 / steps``, rounded down; infinite ones and NaN become null."""
    scaled = lambda x: F.lit(float(steps)) * x.cast("double")
    # Doubles from 2^52 on have no fraction, and NaN counts as larger than any number.
    small = lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).when(F.abs(x) < float("inf"), x)
    return F.transform(vector, lambda x: small(scaled(x)))
