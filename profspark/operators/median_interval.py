"""How sure a median is when values come in groups, such as repeated measurements.

Drawing groups at random with replacement would give other medians.  Whether such a
median lies below a value depends on one sum: over the drawn groups, how many of their
values lie below it, less half their number.  With many groups this sum is normally
distributed, and its deviation follows from one number per group at the median.  So
the ends of the interval are quantiles of the values themselves, a little below and
above the middle, and no resample is ever drawn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import dbl, ident
from profspark.operators.distribution import distribution_profile, value_band
from profspark.operators.frequency import value_frequencies
from profspark.operators.long import feature_values, finite
from profspark.operators.ranking import banded_rank
from profspark.schema import positions_of
from profspark.session import saved


def _spread(df: DataFrame, columns: Sequence[str], by: str, medians: Mapping[int, float]) -> DataFrame:
    """``position, n_ids, spread``: groups with values, and the deviation of the sum over as many drawn groups.

    A group travels as one row with a small number for each column, never as its values.
    """
    positions = {c: positions_of(df)[c] for c in columns}
    # Values below the median less those above, NULL for a group without values; those at the median count half on each side.
    side = "sum(CASE WHEN abs({x}) < double('inf') THEN CASE WHEN {x} < {m} THEN 1 WHEN {x} > {m} THEN -1 ELSE 0 END END) AS side{p}".format
    sides = [F.expr(side(x=f"CAST({ident(c)} AS DOUBLE)", m=dbl(medians.get(p, 0.0)), p=p)) for c, p in positions.items()]
    cells = ", ".join(f"named_struct('position', {p}, 'side', side{p} / 2.0D)" for p in positions.values())
    groups = df.groupBy(by).agg(*sides).select(F.expr(f"inline(array({cells}))")).where("side IS NOT NULL")
    spread = F.sqrt(F.sum(F.col("side") * F.col("side")) - F.sum("side") * F.sum("side") / F.count(F.lit(1)))
    return groups.groupBy("position").agg(F.count(F.lit(1)).alias("n_ids"), spread.alias("spread"))


def median_intervals(df: DataFrame, columns: Sequence[str], by: str, deviations: float = 1.96) -> DataFrame:
    """``position, n_ids, median, lower, upper`` of each column with values.

    ``by`` names the groups that are drawn as a whole; ``n_ids`` counts those with
    values.  ``lower`` and ``upper`` lie ``deviations`` standard deviations from the
    middle, 2.5 percent of resampled medians beyond each by default.
    """
    freq = saved(df.sparkSession, value_frequencies(finite(feature_values(df, columns)), ["position"]), "value-counts")
    medians = saved(df.sparkSession, distribution_profile(freq, ["position"], {"median": 0.5}).select("position", "n", "median"), "medians")
    spread = _spread(df, columns, by, {r.position: r["median"] for r in medians.collect()})
    reach = medians.join(spread, "position").withColumn("away", F.lit(deviations) * F.col("spread"))
    # The value whose rows cover a rank; ranks count from zero.
    ranked = banded_rank(freq, ["position"], value_band("value"), [F.col("value")], F.col("count"), "_before").join(reach, "position")
    ends = {"lower": "greatest(0.0D, n / 2 - away - 0.5D)", "upper": "least(n - 1.0D, n / 2 + away - 0.5D)"}
    ends = [F.expr(f"max(CASE WHEN round({rank}) >= _before AND round({rank}) < _before + count THEN value END)").alias(name) for name, rank in ends.items()]
    found = ranked.groupBy("position").agg(F.max("n_ids").alias("n_ids"), F.max("median").alias("median"), *ends)
    return found.select("position", "n_ids", "median", F.least("lower", "median").alias("lower"), F.greatest("upper", "median").alias("upper"))
