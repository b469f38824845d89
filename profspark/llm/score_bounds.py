"""Exact search for the highest inner products of integer vectors by score bounds.

Every component of a query is a term, and every stored vector has a value for
it.  In a block of vectors the terms are ordered by the most they can add to a
score.  The heaviest terms are essential: without them no vector could reach
the ``k``-th best score known so far.  These are added up for all vectors; the
other terms are only looked up for vectors that can still get among the best.
The best of all blocks are merged at the end, so the result is exact.

Doubles add whole numbers exactly up to 2**53.  Where a query could exceed that
in a block, its scores there are computed as integers instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.llm.vector_blocks import EXACT, highest, meeting, packed, ranked, unpacked, usable_vectors, whole_steps
from profspark.session import saved

LOOKUPS = 8  # terms looked up between two checks of who can still win


class TermBlock:
    """Vectors of whole numbers with the range of every term and its highest postings."""

    def __init__(self, rows: np.ndarray, k: int) -> None:
        self.rows, self.low, self.high = rows, rows.min(axis=0), rows.max(axis=0)
        order = np.argsort(rows, axis=0, kind="stable")
        self.least, self.most = order[: 2 * k], order[-2 * k :]

    def best(self, query: np.ndarray, k: int, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best rows, ties to the first; ``skip`` takes no part."""
        gain = np.maximum(query * self.low, query * self.high)
        spread = np.abs(query) * (self.high - self.low)
        terms = np.argsort(-spread, kind="stable")
        # Known scores: the rows with the best values of the heaviest terms.
        known = np.unique(np.concatenate([(self.most if query[t] > 0 else self.least)[:, t] for t in terms[:4]]))
        known = known[known != skip] if skip is not None else known
        scores = self.rows[known] @ query
        needed = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf
        # What the terms from a place on can add at most, and how far a row falls short of its highest score.
        rest = np.append(np.cumsum(gain[terms][::-1])[::-1], 0)
        lost = np.append(np.cumsum(spread[terms][::-1])[::-1], 0)
        essential = max(1, int(np.argmax(gain.sum() - lost[0] + lost < needed)) if np.isfinite(needed) else len(terms))
        at = np.arange(len(self.rows))
        total = self.rows[:, terms[:essential]] @ query[terms[:essential]]
        for i in range(essential, len(terms) + LOOKUPS, LOOKUPS):
            able = total + rest[min(i, len(terms))] >= needed
            at, total = at[able], total[able]
            more = terms[i : i + LOOKUPS]
            if len(more):
                total = total + self.rows[np.ix_(at, more)] @ query[more]
        if skip is not None:
            at, total = at[at != skip], total[at != skip]
        top = highest(total, k)
        return at[top], total[top]


def best_of_large(rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int | None]]:
    """Numbers and scores of the ``k`` best rows, ties to the first, where doubles are not exact.

    A score below the range of a long is None and comes last; one above it is an error.
    """
    rows, query = rows[:, query != 0], query[query != 0]
    with np.errstate(invalid="ignore", over="ignore"):
        safe = np.abs(rows) @ np.abs(query) < 2.0**62  # no sum on the way leaves the range of a long
        scores = rows.astype(np.int64) @ query.astype(np.int64)
    low = np.zeros(len(rows), bool)
    for i in np.flatnonzero(~safe):
        score = sum(int(a) * int(b) for a, b in zip(rows[i].tolist(), query.tolist()) if a)
        if score >= 1 << 63:
            raise ValueError(f"a score of {score} does not fit a long")
        low[i] = score < -(1 << 63)
        scores[i] = 0 if low[i] else score
    top = np.lexsort((~scores, low))[:k]
    return top, [None if low[i] else int(scores[i]) for i in top]


def highest_products(embeddings: DataFrame, every: int = 50, k: int = 5, steps: int = 256) -> DataFrame:
    """The highest inner products of vectors rounded down to whole ``steps``-ths, exactly.

    Each component x becomes floor(steps * x).  Queries are the rows whose
    ``vec_id`` is divisible by ``every``; candidates are all rows but the
    query's own.  Returns ``query_id, rank, vec_id, score`` with whole scores,
    ties to the smaller id; all candidates if there are fewer than ``k``.
    Vectors that are null or empty or hold null or non-finite components take no part, zero
    vectors do; vectors are only compared with others of their length.  A
    result whose score does not fit a long is an error.
    """
    spark = embeddings.sparkSession
    whole = usable_vectors(embeddings).select("vec_id", whole_steps("vector", steps).alias("vector"))
    vectors = saved(spark, whole, "whole-vectors")
    whole_part = lambda rows: [(0, np.arange(len(rows)))]
    asked = packed(vectors.where(F.col("vec_id") % every == 0), whole_part, 512).select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    joined = meeting(asked, packed(vectors, whole_part).drop("part"), vectors.count())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                (query_ids, queries), (ids, rows) = unpacked(query_ids, queries), unpacked(ids, vectors)
                block, out = TermBlock(rows, k), []
                largest = np.abs(rows).max()
                for query_id, query in zip(query_ids.tolist(), queries):
                    if np.abs(query).max() * largest * len(query) < EXACT:
                        own = np.flatnonzero(ids == query_id)
                        at, total = block.best(query, k + max(0, len(own) - 1), own[0] if len(own) else None)
                        out += [(query_id, i, s) for i, s in zip(ids[at].tolist(), total.astype(np.int64).tolist()) if i != query_id]
                    else:
                        others = np.flatnonzero(ids != query_id)
                        at, total = best_of_large(rows[others], query, k)
                        out += [(query_id, i, s) for i, s in zip(ids[others[at]].tolist(), total)]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["query_id", "vec_id", "score"])

    best = ranked(joined.mapInArrow(score, "query_id long, vec_id long, score long"), k)
    return best.withColumn("score", F.coalesce("score", F.raise_error(F.lit("a score does not fit a long")).cast("long")))
