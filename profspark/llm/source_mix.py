"""Mixing the sources of a corpus to target weights, document by document.

Each source gets a word budget.  Whole copies of the source fill it as far as
they go.  For the rest, documents are counted by exact length: an even share of
every length is taken, and bounded-knapsack dynamic programming over the
remaining lengths closes the gap to the budget, usually to the word.  Which
documents of a length are taken follows a seeded hash of their ids.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profspark.llm.common import word_count
from profspark.session import saved

#: Seeded order is kept in this many slices, so documents of one length are never ranked in one task.
SLICES = 1024
MIX_COLUMNS = ["size", "source_size", "target", "taken"]
#: Words that the last documents of a budget fill at most, which bounds the memory for their sums.
MOST_RESERVED = 1 << 18


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> dict[str | None, float]:
    """Share out the sum of all sizes by weight.

    Sources take the repeating weights in code point order, null last.  A target
    stops at ``most`` times its source's size; the excess goes to the others by
    weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, rest = float(sum(sizes.values())), dict(weight)
    while rest:
        unit = left / sum(rest.values())
        full = [s for s in rest if unit * rest[s] >= most * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in rest.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left = max(0.0, left - targets[s])
            del rest[s]
    return targets


def fit_budget(counts: dict[int, int], budget: int, seed: int = 0) -> dict[int, int]:
    """How many documents of each length to take so that their lengths add up to ``budget``.

    ``counts`` has the documents by positive length.  The sum never exceeds the
    budget; it falls short only by what no choice of the last documents fills.
    Texts too long for these are placed first, so memory does not depend on the
    longest text.
    """
    total = sum(size * n for size, n in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {size: n * budget // total for size, n in counts.items()}
    left = budget - sum(size * n for size, n in taken.items())
    # Words that the last documents fill; the more, the more sums they can make.
    reserve = min(8 * max(counts), MOST_RESERVED)
    for most in (1, max(counts.values())):  # one more of each length, the longest first, then as many as fit
        for size in sorted(counts, reverse=True):
            room = left if size > reserve else left - reserve
            more = min(most, counts[size] - taken[size], max(0, room) // size)
            taken[size] += more
            left -= more * size
    for size in sorted(s for s in counts if s > reserve and counts[s] > taken[s]):  # a long one in place of many others
        if left > reserve and size <= left + sum(s * taken[s] for s in counts if s < size):
            taken[size] += 1
            left -= size
            for other in sorted((s for s in counts if s < size), reverse=True):
                back = min(taken[other], -(min(0, left) // other))
                taken[other] -= back
                left += back * other
    for size in sorted(counts):  # the short ones are given back if nearly all documents are taken
        back = min(taken[size], max(0, reserve - left) // size)
        taken[size] -= back
        left += back * size
    order = sorted(size for size in counts if counts[size] > taken[size])
    random.Random(seed).shuffle(order)
    # reachable: bit i is set if lengths seen so far can add up to i.
    reachable, steps, within = 1, [], (1 << (left + 1)) - 1
    for size in order:
        free, lot = min(counts[size] - taken[size], left // size), 1
        while free > 0 and not reachable >> left & 1:
            lot = min(lot, free)
            more = (reachable | reachable << size * lot) & within
            if more != reachable:
                steps.append((size, lot, reachable))
                reachable = more
            free -= lot
            lot *= 2
    at = reachable.bit_length() - 1
    for size, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[size] += lot
            at -= size * lot
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """How much of every document a mixture with the given source weights takes.

    Returns all columns of ``docs`` with ``size`` (words of the text, 0 for
    null), ``source_size``, ``target`` (words wanted from the source) and
    ``taken`` (words the mixture takes, repeats counted: a multiple of the size
    up to ``most`` times).  Columns of ``docs`` with these names are replaced.
    Empty texts take nothing.  Null is a source of its own.  One row per source
    is read by the master process; a mixture names its sources, so these are few.
    """
    docs = docs.drop(*MIX_COLUMNS)
    return _mixed(docs, weights, most, seed).select(*(F.col(f"row.`{c}`") for c in docs.columns), *MIX_COLUMNS)


def _mixed(docs: DataFrame, weights: tuple[float, ...], most: int, seed: int) -> DataFrame:
    """The rows of ``docs`` as ``row``, beside the columns of the mixture."""
    spark = docs.sparkSession
    order = F.xxhash64("doc_id", "text", F.lit(seed))  # rows without an id spread by their texts
    row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("mix_source"),
        word_count("text").alias("size"),
        order.alias("place"),
        F.pmod(order, F.lit(SLICES)).cast("int").alias("slice"),
    )
    slices = saved(spark, row.groupBy("mix_source", "size", "slice").agg(F.count("*").alias("n")), "mix-slices")
    totals = {r[0]: int(r[1]) for r in slices.groupBy("mix_source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    named = {key[1:] if key else None: n for key, n in totals.items()}
    budgets = source_targets(named, weights, most)
    targets = spark.createDataFrame([(key, n, budgets[key[1:] if key else None]) for key, n in totals.items()], "mix_source string, source_size long, target double")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        counts = {int(s): int(n) for s, n in zip(lengths["size"], lengths["n"]) if s > 0}
        total, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        copies = min(most, int(target // total)) if total else 0
        more = fit_budget(counts, round(target - copies * total), seed) if total and copies < most else {}
        return pd.DataFrame({"mix_source": lengths["mix_source"], "size": lengths["size"], "copies": copies, "more": [more.get(int(s), 0) for s in lengths["size"]]})

    lengths = slices.groupBy("mix_source", "size").agg(F.sum("n").alias("n")).join(targets, "mix_source")
    plan = saved(spark, lengths.groupBy("mix_source").applyInPandas(fit, "mix_source string, size long, copies long, more long"), "mix-plan")
    earlier = Window.partitionBy("mix_source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    quotas = slices.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(plan, ["mix_source", "size"]).join(targets, "mix_source")
    quotas = saved(spark, quotas.select("mix_source", "size", "slice", "copies", (F.col("more") - F.col("before")).alias("quota"), "source_size", "target"), "mix-quotas")
    place = F.row_number().over(Window.partitionBy("mix_source", "size", "slice").orderBy("place", "row.doc_id"))
    chosen = row.join(quotas, ["mix_source", "size", "slice"]).withColumn("taken", F.col("size") * (F.col("copies") + (place <= F.col("quota")).cast("long")))
    return chosen.select("row", *MIX_COLUMNS)


def mixture(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mixture itself: every document as often as it is taken, with the columns of ``docs``."""
    copies = (F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    repeated = _mixed(docs, weights, most, seed).select("row", F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select("row.*")
