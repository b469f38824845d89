"""Profile any table: each column summarised according to its type.

Numeric columns get value statistics (mode, mean, sample variance, exact
quartiles); string, boolean, date and timestamp columns get a code
dictionary and statistics of the codes over rows, as the categorical summary
does.  Nested, binary and interval columns are listed with counts only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.operators import categorical
from profspark.plans.numeric import SUMMARY_QUANTILES, numeric_profile
from profspark.schema import categorical_columns, numeric_columns, positions_of

PROFILE_COLUMNS = [
    "column_name", "position", "data_type", "kind", "n_rows", "n_null", "n_present",
    "n_distinct", "mode", "mean", "median", "variance", "q25", "q50", "q75",
]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` in column order; see the module text for the statistics."""
    positions = positions_of(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    nums, cats = numeric_columns(df), categorical_columns(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(
            *[
                F.struct(F.lit(positions[c]).alias("position"), F.sum(F.col(f"`{c}`").isNull().cast("long")).alias("n_null"))
                for c in df.columns
            ]
        ).alias("_c"),
    ).select("n_rows", F.inline("_c"))
    parts = []
    if nums:
        prof = numeric_profile(df, nums, quantiles=SUMMARY_QUANTILES)
        parts.append(
            prof.select(
                "position", F.lit("numeric").alias("kind"), "n_distinct",
                F.col("mode").cast("string").alias("mode"), "mean", "median", "variance", "q25", "q50", "q75",
            )
        )
    if cats:
        d = categorical.category_dictionary(df, cats)
        stats = categorical.code_statistics(d)
        modes = categorical.categorical_mode(d).select("position", "mode")
        distinct = d.groupBy("position").agg(F.count(F.lit(1)).alias("n_distinct"))
        parts.append(
            stats.join(modes, "position").join(distinct, "position").select(
                "position", F.lit("categorical").alias("kind"), "n_distinct", "mode",
                F.col("mean_code").alias("mean"), F.col("median_code").alias("median"),
                F.col("variance_code").alias("variance"), F.col("q25_code").alias("q25"),
                F.col("q50_code").alias("q50"), F.col("q75_code").alias("q75"),
            )
        )
    feats = df.sparkSession.createDataFrame(
        [(c, positions[c], types[c]) for c in df.columns], "column_name string, position int, data_type string"
    )
    out = feats.join(counts, "position")
    if parts:
        out = out.join(reduce(DataFrame.unionByName, parts), "position", "left")
    else:
        out = out.select("*", *[F.lit(None).alias(c) for c in PROFILE_COLUMNS if c not in out.columns])
    out = out.withColumn("kind", F.coalesce(F.col("kind"), F.lit("other")))
    out = out.withColumn("n_present", F.col("n_rows") - F.col("n_null"))
    return out.select(*PROFILE_COLUMNS).orderBy("position")
