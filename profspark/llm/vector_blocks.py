"""Vectors packed into blocks, the unit in which searches move and score them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "part int, size int, ids binary, vectors binary"
BLOCK_ROWS = 4096
EXACT = 2.0**53  # whole numbers up to here are exact as doubles


def usable_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """``vec_id, vector`` (doubles) and ``others`` of rows with an id and at least one component, all finite."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *others)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def whole_steps(vector: str, steps: int) -> Column:
    """Each component x as floor(steps * x); large doubles are whole, and may be too large for a long."""
    floor = lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)
    return F.transform(vector, lambda x: floor(x * steps))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def packed(vectors: DataFrame, parts_of: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]], rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack ``vec_id, vector`` rows into blocks of at most ``rows`` vectors of one part and length.

    ``parts_of`` names, for the rows of a matrix, the parts they belong to and
    the numbers of the rows in each; a row may belong to many.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list] = defaultdict(list)
        count: dict[tuple[int, int], int] = defaultdict(int)
        total = 0

        def block(key: tuple[int, int]) -> Iterator[pa.RecordBatch]:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(key)))
            count.pop(key)
            for i in range(0, len(ids), rows):
                values = [pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([ids[i : i + rows].tobytes()]), pa.array([vectors[i : i + rows].tobytes()])]
                yield pa.RecordBatch.from_arrays(values, ["part", "size", "ids", "vectors"])

        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(lengths):
                some = batch.filter(pa.array(lengths == size))
                ids, vectors = some.column("vec_id").to_numpy(), matrix(some.column("vector"))
                for part, at in parts_of(vectors):
                    key = (int(part), int(size))
                    held[key].append((ids[at], vectors[at]))
                    count[key] += len(at)
                    total += len(at)
                    if count[key] >= rows:
                        total -= count[key]
                        yield from block(key)
            if total > 16 * rows:
                for key in list(held):
                    yield from block(key)
                total = 0
        for key in list(held):
            yield from block(key)

    return vectors.select("vec_id", "vector").mapInArrow(run, BLOCK)


def meeting(asked: DataFrame, stored: DataFrame, vectors: int) -> DataFrame:
    """Every block of queries beside every block of stored vectors of its ``size``.

    ``vectors`` is the number of stored vectors.  Their blocks are dealt to places
    and shuffled once; the queries, which are few, are copied to each place.  The
    planner sees the size of the queries without their copies, so it must be told
    not to broadcast them: the copies would all pass through the driver.
    """
    partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = max(1, min(partitions, -(-vectors // BLOCK_ROWS)))
    dealt = stored.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int"))
    copied = asked.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    columns = [c for c in asked.columns + stored.columns if c != "size"]
    # The stored blocks come first in the join, so each meets all queries in turn.
    return dealt.join(copied.hint("merge"), ["size", "place"]).select(columns)


def unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of a block, by ascending id."""
    numbers = np.frombuffer(ids, np.int64)
    order = np.argsort(numbers, kind="stable")
    return numbers[order], np.frombuffer(vectors, float).reshape(len(numbers), -1)[order]


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` highest scores, the first among equals."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")][:k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows ``query_id, vec_id, score`` of each query with their rank, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")
