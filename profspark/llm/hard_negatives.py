"""Hard negatives: vectors with another label that score almost as high as a positive.

Anchors are searched twice against all vectors: first for their positives, the
best rows with the same label, then for the best rows with another label whose
score is close to a positive's.  Both searches prune by coordinates.  Vectors are
kept in buckets of similar length, and each coordinate of a bucket is a sorted
list.  A score threshold becomes a largest angle between the anchor and a vector of
the bucket, and this bounds the values that the vector can have in any one
coordinate.  The ranges of the anchor's largest coordinates (its focus) are looked
up in the sorted lists; only candidates that lie in all of them are scored.

Vectors are multiplied by ``steps`` and rounded down, so scores are whole numbers
and exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profspark.llm.vector_blocks import BLOCK_ROWS, EXACT, matrix, meeting, usable_vectors, whole_steps
from profspark.session import saved

ANCHOR_ROWS = 256
FOCUS = 4  # coordinates whose ranges are looked up
KEPT_BUCKETS = 8  # that a task remembers with their lists
SLACK = 1e-6  # keeps rounding from excluding a candidate on the edge of a range

Found = tuple[np.ndarray, np.ndarray]  # numbers of rows in a bucket, and their scores


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Products of whole vectors: 64-bit integers, or Python's where these could overflow."""
    if len(rows) and np.abs(rows).max() * np.abs(query).max() * len(query) >= EXACT:
        return np.array([[int(x) for x in row] for row in rows.tolist()], object) @ np.array([int(x) for x in query.tolist()], object)
    return (rows @ query).astype(np.int64)


class LengthBucket:
    """Vectors of similar length with a sorted list for every coordinate that is asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        lengths = np.linalg.norm(self.rows, axis=1)
        self.longest = float(lengths.max())
        self.directions = self.rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers in the order of a coordinate, and its values."""
        if coordinate not in self.lists:
            order = np.argsort(self.directions[:, coordinate], kind="stable")
            self.lists[coordinate] = order, self.directions[order, coordinate]
        return self.lists[coordinate]

    def likely(self, query: np.ndarray, rows: int) -> np.ndarray:
        """Rows that probably score high: one end of the list of the query's largest coordinate."""
        largest = int(np.argmax(np.abs(query)))
        order, _ = self._list(largest)
        return order[-rows:] if query[largest] > 0 else order[:rows]

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """All rows that can score ``least`` or more, and few others, by ascending id."""
        length = float(np.linalg.norm(query))
        reach = length * self.longest
        if least > reach * (1 + SLACK):
            return np.zeros(0, np.int64)
        if least <= 0:
            return np.arange(len(self.ids))
        angle, direction = np.arccos(min(1.0, least / reach)), query / length
        ranges = []
        for coordinate in np.argsort(-np.abs(direction), kind="stable")[:FOCUS].tolist():
            own = np.arccos(min(1.0, max(-1.0, direction[coordinate])))
            low, high = np.cos(min(np.pi, own + angle)) - SLACK, np.cos(max(0.0, own - angle)) + SLACK
            _, values = self._list(coordinate)
            first, last = np.searchsorted(values, low), np.searchsorted(values, high, "right")
            ranges.append((last - first, first, last, coordinate, low, high))
        _, first, last, shortest, _, _ = min(ranges)
        found = self._list(shortest)[0][first:last]
        for _, _, _, coordinate, low, high in ranges:
            if coordinate != shortest:
                values = self.directions[found, coordinate]
                found = found[(values >= low) & (values <= high)]
        return np.sort(found)

    def positives(self, anchor: int, label: int, query: np.ndarray, k: int) -> Found:
        """The anchor's ``k`` best rows with its own label."""
        fits = (self.labels == label) & (self.ids != anchor)
        known = self.likely(query, 8 * k)
        scores = sorted(exact_scores(self.rows[known[fits[known]]], query).tolist(), reverse=True)
        found = self.candidates(query, scores[k - 1] if len(scores) >= k else -np.inf)
        found = found[fits[found]]
        scores = exact_scores(self.rows[found], query)
        best = _top(scores, k)
        return found[best], scores[best]

    def negatives(self, label: int, query: np.ndarray, bands: list[tuple[int, int]], k: int) -> list[Found]:
        """For each band of scores, its ``k`` best rows with another label."""
        found = self.candidates(query, min(low for low, _ in bands))
        found = found[self.labels[found] != label]
        scores = exact_scores(self.rows[found], query)
        result = []
        for low, high in bands:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            best = inside[_top(scores[inside], k)]
            result.append((found[best], scores[best]))
        return result


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` highest scores, the first among equals."""
    if len(scores) > k and scores.dtype != object:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return at[np.argsort(-scores[at], kind="stable")][:k]
    return np.array(sorted(range(len(scores)), key=lambda i: -int(scores[i]))[:k], np.int64)


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack ``vec_id, numbers, vector`` into blocks of vectors of similar length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = defaultdict(list)

        def blocks(size: int) -> Iterator[pa.RecordBatch]:
            ids, numbers, values = (np.concatenate(x) for x in zip(*held.pop(size)))
            order = np.argsort(np.linalg.norm(values, axis=1), kind="stable")
            for i in range(0, len(order), rows):
                packed = [x[order[i : i + rows]].tobytes() for x in (ids, numbers, values)]
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)], ["size", "ids", "numbers", "vectors"])

        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == size))
                held[size].append((some.column("vec_id").to_numpy(), matrix(some.column("numbers")), matrix(some.column("vector"))))
                if sum(len(ids) for ids, _, _ in held[size]) >= 8 * rows:
                    yield from blocks(size)
        for size in list(held):
            yield from blocks(size)

    return vectors.select("vec_id", "numbers", "vector").mapInArrow(run, "size int, ids binary, numbers binary, vectors binary")


def _unpacked(ids: bytes, numbers: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(ids) // 8
    return np.frombuffer(ids, np.int64), np.frombuffer(numbers, np.int64).reshape(n, -1), np.frombuffer(vectors, float).reshape(n, -1)


def _searched(anchors: DataFrame, stored: DataFrame, vectors: int, search: Callable[..., Iterator[tuple]], names: list[str]) -> DataFrame:
    """What ``search(bucket, id, numbers, vector)`` finds for every anchor in every bucket."""
    asked = _packed(anchors, ANCHOR_ROWS).select("size", *(F.col(c).alias(f"asked_{c}") for c in ("ids", "numbers", "vectors")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets: dict[bytes, LengthBucket] = {}
        for batch in batches:
            for *queries, ids, numbers, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                if ids not in buckets:
                    if len(buckets) >= KEPT_BUCKETS:
                        buckets.clear()
                    unpacked = _unpacked(ids, numbers, vectors)
                    buckets[ids] = LengthBucket(unpacked[0], unpacked[1][:, 0], unpacked[2])
                found = [row for query in zip(*_unpacked(*queries)) for row in search(buckets[ids], *query)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    return meeting(asked, stored, vectors).mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _fitting(score: int) -> int | None:
    """The score, or None if it is below the range of a long; one above it is an error."""
    return None if score < -(1 << 63) else score


def mine_hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, between: tuple[int, int] = (80, 100), steps: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive, by exact scores.

    Each component x of ``embedding`` becomes floor(steps * x), and a score is an
    inner product of these whole vectors.  Anchors are the rows whose ``vec_id``
    is divisible by ``every``; their positives are the best other rows of the same
    ``label``.  For each of these, the negatives are the best rows of another
    label whose score lies ``between`` these percentages of the positive's, ends
    included; a positive below zero has none.  All are returned if there are
    fewer than asked for, and ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null id or label, or a vector that is null or
    empty or has null or non-finite components, take no part; vectors are only
    compared with others of their length.  Rows that repeat an id count each as a
    candidate, but only one of them as an anchor.  A result whose score does not
    fit a long is an error.
    """
    spark = embeddings.sparkSession
    usable = usable_vectors(embeddings, "label").where("label is not null")
    vectors = saved(spark, usable.select("vec_id", F.array(F.col("label").cast("long")).alias("numbers"), whole_steps("vector", steps).alias("vector")), "whole-vectors")
    count = vectors.count()
    stored = saved(spark, _packed(vectors, BLOCK_ROWS), "length-buckets")
    anchors = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("numbers", "vector")).alias("row"))
    anchors = saved(spark, anchors.select("vec_id", "row.*"), "anchors")

    def find_positives(bucket: LengthBucket, anchor: int, numbers: np.ndarray, query: np.ndarray) -> Iterator[tuple]:
        for at, score in zip(*bucket.positives(anchor, numbers[0], query, positives)):
            yield anchor, bucket.ids[at], _fitting(score)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    known = _searched(anchors, stored, count, find_positives, ["anchor_id", "positive_id", "score"])
    known = known.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    known = saved(spark, known.withColumn("score", F.coalesce("score", F.raise_error(F.lit("a score does not fit a long")).cast("long"))), "positives")

    # An anchor takes the scores of its positives along, -1 for none.
    wanted = known.groupBy("anchor_id").agg(F.array(*(F.coalesce(F.max(F.when(F.col("place") == i + 1, F.greatest("score", F.lit(-1)))), F.lit(-1)).cast("long") for i in range(positives))).alias("wanted"))
    asking = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select("vec_id", F.concat("numbers", "wanted").alias("numbers"), "vector")
    low, high = between

    def find_negatives(bucket: LengthBucket, anchor: int, numbers: np.ndarray, query: np.ndarray) -> Iterator[tuple]:
        asked = [(place, score) for place, score in enumerate(numbers[1:].tolist(), 1) if score >= 0]
        if asked:
            bands = [(-(-low * score // 100), high * score // 100) for _, score in asked]
            for (place, _), found in zip(asked, bucket.negatives(numbers[0], query, bands, negatives)):
                for at, score in zip(*found):
                    yield anchor, place, bucket.ids[at], score

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    hard = _searched(asking, stored, count, find_negatives, ["anchor_id", "place", "negative_id", "negative_score"])
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return hard.join(known.withColumnRenamed("score", "positive_score"), ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
