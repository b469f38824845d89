"""Approximate nearest neighbours by a tree of k-means clusters.

The tree is fitted on a bounded sample; then every vector is filed under the
leaf it falls into.  A query walks the tree best bin first: a priority queue
holds the nodes seen so far by the inner product with their centres, and the
next leaf is always the most promising one.  How many leaves a query visits is
calibrated: exact neighbours of some queries are found by brute force over all
vectors, and visits are widened until the wanted share of them is reached.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.llm.vector_blocks import highest, matrix, packed, ranked, unpacked, usable_vectors
from profspark.session import saved

HELD_ROWS = 1_000_000  # results that a task holds before it drops all but the best


class ClusterTree:
    """Centres of a k-means tree; nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, branches: int = 8, leaf_rows: int = 500, seed: int = 0) -> None:
        self.rng, self.branches, self.leaf_rows = np.random.default_rng(seed), branches, leaf_rows
        self.centres: list[np.ndarray] = [sample.mean(axis=0)]
        self.children: list[np.ndarray] = [np.zeros(0, int)]
        self._split(0, sample)
        self.leaves = [i for i, c in enumerate(self.children) if not len(c)]

    def _split(self, node: int, rows: np.ndarray) -> None:
        if len(rows) <= self.leaf_rows:
            return
        centres = rows[self.rng.choice(len(rows), self.branches, replace=False)]
        for _ in range(12):
            near = self._nearest(rows, centres)
            filled = np.unique(near)
            centres = np.stack([rows[near == i].mean(axis=0) for i in filled])
        near = self._nearest(rows, centres)
        filled = np.unique(near)
        if len(filled) < 2:  # equal vectors cannot be told apart
            return
        first = len(self.centres)
        self.centres += list(centres[filled])
        self.children += [np.zeros(0, int)] * len(filled)
        self.children[node] = np.arange(first, first + len(filled))
        for i, part in enumerate(filled):
            self._split(first + i, rows[near == part])

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf, pending = np.zeros(len(rows), int), [(0, np.arange(len(rows)))]
        while pending:
            node, at = pending.pop()
            if not len(self.children[node]):
                leaf[at] = node
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            near = self._nearest(rows[at], centres)
            pending += [(c, at[near == i]) for i, c in enumerate(self.children[node]) if (near == i).any()]
        return leaf

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first leaves of a best-bin-first walk."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (-float(self.centres[child] @ query), int(child)))
        return found


def exact_neighbours(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """Brute force for a bounded list of queries over all vectors: ``query_id, rank, vec_id, score``."""
    ids, rows = np.array([q for q, _ in queries], np.int64), np.array([v for _, v in queries], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(np.diff(batch.column("vector").offsets.to_numpy()) == rows.shape[1]))
            numbers = some.column("vec_id").to_numpy()
            if len(numbers):
                yield from _best(ids, rows, numbers, matrix(some.column("vector")), k)

    return ranked(vectors.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score double"), k)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best vectors of a block for each query, without the query itself."""
    for i in range(0, len(queries), 256):
        scores = queries[i : i + 256] @ vectors.T
        scores[query_ids[i : i + 256, None] == ids[None, :]] = -np.inf
        best = [(q, at) for q, at in enumerate(highest(row, k) for row in scores)]
        of = np.repeat([q for q, _ in best], [len(at) for _, at in best])
        at = np.concatenate([at for _, at in best])
        real = scores[of, at] > -np.inf
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[i + of[real]]), pa.array(ids[at[real]]), pa.array(scores[of[real], at[real]])], ["query_id", "vec_id", "score"])


def _best_of(found: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The ``k`` best of all rows found so far for each query."""
    query, ids, scores = (np.concatenate([b.column(i).to_numpy() for b in found]) for i in range(3))
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return pa.RecordBatch.from_arrays([pa.array(query[place < k]), pa.array(ids[order]), pa.array(scores[order])], ["query_id", "vec_id", "score"])


def nearest_neighbours(
    embeddings: DataFrame, every: int = 20, k: int = 20, recall: float = 0.95, sample_rows: int = 20_000, calibration_queries: int = 200
) -> DataFrame:
    """The nearest vectors by inner product for each query, about ``recall`` of them found.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates
    are all rows but the query's own.  Returns ``query_id, rank, vec_id,
    score``, nearest first and ties to the smaller id; all found candidates if
    there are fewer than ``k``.  Vectors that are null or zero or hold null or
    non-finite components take no part, and vectors are only compared with
    others of their length.  Rows that repeat an id count as candidates each.
    The tree sees at most ``sample_rows`` vectors and calibration at most
    ``calibration_queries``; every vector is filed and searched.
    """
    spark = embeddings.sparkSession
    vectors = saved(spark, usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0)), "vectors")
    queries = vectors.where(F.col("vec_id") % every == 0)
    shuffled = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    by_size: dict[int, list] = defaultdict(list)
    for row in shuffled:
        by_size[len(row[0])].append(row[0])
    sizes = [r[0] for r in vectors.select(F.size("vector")).distinct().collect()]
    trees, visits = {}, {}
    for size in sizes:
        trees[size] = tree = ClusterTree(np.array(by_size.get(size) or [[0.0] * size]))
        asked = [(r[0], r[1]) for r in queries.where(F.size("vector") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(calibration_queries).collect()]
        visits[size] = _calibrated(vectors.where(F.size("vector") == size), tree, asked, k, recall) if asked else 0
    shared = spark.sparkContext.broadcast((trees, visits))

    def filed(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        leaf = shared.value[0][rows.shape[1]].file(rows)
        return ((i, np.flatnonzero(leaf == i)) for i in np.unique(leaf))

    def visited(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        trees, visits = shared.value
        asking = defaultdict(list)
        for i, row in enumerate(rows):
            for leaf in trees[rows.shape[1]].visit(row, visits[rows.shape[1]]):
                asking[leaf].append(i)
        return ((leaf, np.array(at)) for leaf, at in asking.items())

    asked = packed(queries, visited).select("part", "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    blocks = packed(vectors, filed).join(asked, ["part", "size"]).select("query_ids", "queries", "ids", "vectors")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of all blocks in the task for each query."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for query_ids, rows, ids, block in zip(*(c.to_pylist() for c in batch.columns)):
                held += _best(*unpacked(query_ids, rows), *unpacked(ids, block), k)
            if sum(map(len, held)) > HELD_ROWS:
                held = [_best_of(held, k)]
                if len(held[0]) > HELD_ROWS // 2:
                    yield held.pop()
        if held:
            yield _best_of(held, k)

    return ranked(blocks.mapInArrow(score, "query_id long, vec_id long, score double"), k)


def _calibrated(vectors: DataFrame, tree: ClusterTree, asked: list[tuple[int, list[float]]], k: int, recall: float) -> int:
    """The fewest visits that reach the wanted share of exact neighbours."""
    exact = exact_neighbours(vectors, asked, k).select("query_id", "vec_id").join(vectors, "vec_id").select("query_id", "vector").collect()
    if not exact:
        return 1
    leaf = tree.file(np.array([r[1] for r in exact]))
    place = {q: {leaf: i for i, leaf in enumerate(tree.visit(np.array(v), len(tree.leaves)))} for q, v in asked}
    needed = np.sort([place[r[0]][at] + 1 for r, at in zip(exact, leaf)])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])
