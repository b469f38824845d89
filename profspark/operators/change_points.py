"""When a series of values began to differ: the strongest change over time.

A split parts the values of a group by time.  Its strength is how many more pairs of
an earlier and a later value rise than fall, or the other way round.  No pair is
formed: each value scores how many values of its group lie above it less how many lie
below, and the strength is the sum of all earlier scores.  Both the ranks behind the
scores and the sums over time are running sums cut into bands, so no task orders a whole
group.  Values move twice, to their scores and to their days; a day leaves one row, with
its sum and the extremes within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profspark.operators.distribution import distribution_profile, value_band
from profspark.operators.ranking import banded_rank
from profspark.operators.util import join_keys
from profspark.session import saved

DAY = 86_400_000_000  # microseconds; the width of a band of times


def change_points(long: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``keys..., n, changed_at, median_before, median_after, p_value`` of each group.

    ``long`` has rows ``keys..., value`` with a timestamp ``time``, none of them null.
    ``changed_at`` is the first time after the strongest split, the earliest one on
    ties.  ``p_value`` is how likely a change as strong is by chance alone (Pettitt's
    bound).  Without any change, it is 1 and the other columns are null.
    """
    keys = list(keys)
    spark = long.sparkSession
    cells = long.select(*keys, "value", F.unix_micros(time).alias("at"))
    values = saved(spark, cells.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("count")), "values")
    totals = saved(spark, values.groupBy(*keys).agg(F.sum("count").alias("n")), "totals")
    ranks = banded_rank(values, keys, value_band("value"), [F.col("value")], F.col("count"), "before")
    scores = join_keys(ranks, totals, keys).select(*keys, "value", F.expr("n - count - 2 * before").alias("score"))
    scored = join_keys(cells, saved(spark, scores, "scores"), [*keys, "value"]).select(*keys, F.expr(f"at div {DAY}").alias("day"), "at", "score")
    # One shuffle by day serves the sums by time, the running sums and the extremes.
    times = scored.repartition(*keys, "day").groupBy(*keys, "day", "at").agg(F.sum("score").alias("score"))
    within = Window.partitionBy(*keys, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = times.withColumn("sum", F.sum("score").over(within) - F.col("score"))
    days = earlier.groupBy(*keys, "day").agg(F.sum("score").alias("score"), F.max(F.struct("sum", (-F.col("at")).alias("at"))).alias("high"), F.min(F.struct("sum", "at")).alias("low"))
    running = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = saved(spark, days, "days").withColumn("start", F.sum("score").over(running) - F.col("score"))
    rise = F.struct((F.col("start") + F.col("high.sum")).alias("strength"), F.col("high.at").alias("at"))
    fall = F.struct((-F.col("start") - F.col("low.sum")).alias("strength"), (-F.col("low.at")).alias("at"))
    best = days.groupBy(*keys).agg(F.max(F.greatest(rise, fall)).alias("best"))
    best = join_keys(totals, best.select(*keys, F.col("best.strength").alias("strength"), (-F.col("best.at")).alias("split")), keys, "left")
    best = saved(spark, best.withColumn("split", F.when(F.col("strength") > 0, F.col("split"))), "strongest-splits")
    sides = join_keys(cells, best.select(*keys, "split").where("split is not null"), keys).withColumn("later", F.expr("at >= split"))
    sides = sides.groupBy(*keys, "later", "value").agg(F.count(F.lit(1)).alias("count"))
    medians = distribution_profile(sides, [*keys, "later"], {"median": 0.5})
    medians = medians.groupBy(*keys).agg(F.max(F.when(~F.col("later"), F.col("median"))).alias("median_before"), F.max(F.when(F.col("later"), F.col("median"))).alias("median_after"))
    k, n = F.coalesce("strength", F.lit(0)).cast("double"), F.col("n").cast("double")
    p = F.when(k > 0, F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n)))).otherwise(F.lit(1.0))
    return join_keys(best, medians, keys, "left").select(*keys, "n", F.timestamp_micros("split").alias("changed_at"), "median_before", "median_after", p.alias("p_value"))
