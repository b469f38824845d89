"""Which sets of columns identify a row.

Column sets are searched level by level: single columns, then pairs, then triples, and
a set that contains a key is never looked at.  A set is no key as soon as two different
rows agree in it.  Most sets fall to such a pair in a small sample of rows.  The others
are compared on a share of their hashes that is smaller the more sets are left, so that a
row sends only a few hashes however many sets there are.  Last, all rows count, but a row
can only agree with another one if it shares its value in the set's most varied column,
so rows without such a partner are left out.  Rows travel as two hashes of their values,
128 bits together, which are worked out anew for each comparison instead of being kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import ident
from profspark.session import saved

SAMPLE_ROWS = 10_000
HASHES = 4  # that a row sends, on average, while many sets are compared
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _hashes(codes: np.ndarray, columns: tuple[int, ...], sides: int = 2) -> list[np.ndarray]:
    """One or two 64-bit hashes of each row's values in some columns."""
    found = []
    for side, factor in enumerate(MIX[:sides]):
        h = np.zeros(len(codes), np.uint64)
        for c in columns:
            h = (h ^ codes[:, c, side]) * factor
            h ^= h >> np.uint64(29)
        found.append(h * factor)
    return found


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1, 2)


def _repeated(codes: DataFrame, sets: list[tuple[int, ...]], share: int) -> set[int]:
    """Numbers of the sets in which some rows agree, among those whose hash is a multiple of ``share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _codes(batch)
            for number, columns in enumerate(sets):
                (first,) = _hashes(values, columns, 1)
                at = np.flatnonzero((first >> np.uint64(32)) % np.uint64(share) == 0)
                if len(at):
                    found = [np.full(len(at), number, np.int32), *(h.view(np.int64) for h in _hashes(values[at], columns))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["number", "first", "second"])

    hashes = codes.mapInArrow(run, "number int, first long, second long")
    again = hashes.groupBy("number", "first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return {r[0] for r in again.select("number").distinct().collect()}  # one row for each set at most


def _screened(codes: DataFrame, sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets that are left after comparing shares of their hashes for as long as most sets fall."""
    while len(sets) > 2 * HASHES:
        repeated = _repeated(codes, sets, len(sets) // HASHES)
        before, sets = len(sets), [s for i, s in enumerate(sets) if i not in repeated]
        if len(sets) > before / 2:
            break
    return sets


def _by_column(sets: list[tuple[int, ...]], varied: list[int]) -> dict[int, list[tuple[int, ...]]]:
    """The sets by their most varied column."""
    found: dict[int, list[tuple[int, ...]]] = {}
    for s in sets:
        found.setdefault(max(s, key=varied.__getitem__), []).append(s)
    return found


def _sharing(codes: DataFrame, column: int) -> DataFrame:
    """The rows whose value in a column occurs in other rows, too."""
    value = F.col("codes")[2 * column].alias("value")
    shared = codes.groupBy(value).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    # Mostly few values are shared; as their number is known, the rows need not be shuffled then.
    shared = saved(codes.sparkSession, shared, "shared-values")
    return codes.select("codes", value).join(shared, "value", "left_semi").select("codes")


def candidate_keys(df: DataFrame, most_columns: int = 3) -> list[tuple[str, ...]]:
    """The minimal sets of at most ``most_columns`` columns in which no two different rows agree.

    Exact repeats of rows count once.  NULL equals NULL, NaN equals NaN and -0.0
    equals 0.0.  A table with fewer than two different rows has no keys.
    """
    plain = [f"{ident(f.name)} + 0.0D" if f.dataType.typeName() in ("double", "float") else ident(f.name) for f in df.schema.fields]
    code = ", ".join(f"xxhash64(isnull({c}), {c}), xxhash64({c}, isnull({c}), 7)" for c in plain)
    codes = saved(df.sparkSession, df.distinct(), "different-rows").select(F.expr(f"array({code})").alias("codes"))
    some = codes.limit(SAMPLE_ROWS).toArrow().combine_chunks().to_batches()
    if not some or some[0].num_rows < 2:
        return []
    sample, keys = _codes(some[0]), []
    varied = [len(np.unique(sample[:, c, 0])) for c in range(sample.shape[1])]
    # The sample can't tell which of the columns is best where nearly every row has a value of its own.
    varied = [n if n < 0.9 * len(sample) else codes.select(F.col("codes")[2 * c]).distinct().count() for c, n in enumerate(varied)]
    for size in range(1, most_columns + 1):
        sets = [s for s in combinations(range(len(df.columns)), size) if not any(set(key) <= set(s) for key in keys)]
        sets = [s for s in sets if len(np.unique(_hashes(sample, s, 1)[0])) == len(sample)]
        for column, some_sets in _by_column(_screened(codes, sets), varied).items():
            rows = _sharing(codes, column)
            some_sets = _screened(rows, some_sets)
            repeated = _repeated(rows, some_sets, 1) if some_sets else set()
            keys += [s for i, s in enumerate(some_sets) if i not in repeated]
    return [tuple(df.columns[i] for i in key) for key in keys]
