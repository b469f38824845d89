"""Categorical columns: code dictionaries, encoding, counts, modes and code statistics.

Categories are the distinct non-NULL values of a column compared exactly (no
case or blank normalisation).  Codes number them 0..k-1 in the column's own
order (binary, i.e. code-point order for strings, so ``'10' < '9' < 'B' <
'b'``); NULL is not a category and gets a NULL code.  Non-string categories
are ranked in their own type before being shown as text.

Everything starts from one count per column and category (an aggregate that
combines on the map side), so later steps touch distinct categories, not rows.
Codes and frequency ranks are found range by range: no column's dictionary is
ever ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.operators.distribution import distribution_profile, value_band
from profspark.operators.ranking import banded_rank, ordered_rank
from profspark.operators.util import join_keys
from profspark.schema import categorical_columns, positions_of
from profspark.session import saved

CODE_QUANTILES = {"median_code": 0.5, "q25_code": 0.25, "q50_code": 0.5, "q75_code": 0.75}


def category_dictionary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(feature, position, category, code, count)``: one row per column and category.

    ``count`` is the number of rows holding the category.
    """
    columns = list(columns) if columns is not None else categorical_columns(df)
    positions = positions_of(df)
    parts = []
    for c in columns:
        cat = F.col(f"`{c}`")
        counts = (
            df.where(cat.isNotNull())
            .groupBy(cat.alias("_cat"))
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("position", F.lit(positions[c]))
        )
        ranked = ordered_rank(counts, ["position"], [F.col("_cat")])
        parts.append(
            ranked.select(
                F.lit(c).alias("feature"),
                "position",
                F.col("_cat").cast("string").alias("category"),
                F.col("_rank").cast("int").alias("code"),
                "count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def encode(df: DataFrame, column: str, dictionary: DataFrame, code_col: str = "code") -> DataFrame:
    """``df`` with ``code_col`` holding the code of ``column`` (NULL for NULL).

    The dictionary holds one row per category.  It is written first, so Spark
    knows its size when it plans the join: a small one is broadcast and no row
    of ``df`` moves, a large one is shuffled.
    """
    d = saved(df.sparkSession, dictionary, "dictionary").where(F.col("feature") == column).select(
        F.col("category").alias("_cat"), F.col("code").alias(code_col)
    )
    return df.join(d, df[f"`{column}`"].cast("string") == d["_cat"], "left").drop("_cat")


def categorical_mode(dictionary: DataFrame) -> DataFrame:
    """``(feature, position, mode, mode_count)``: most rows, smallest code on ties."""
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("code").alias("code"), F.col("category").alias("cat")))
    return (
        dictionary.groupBy("feature", "position")
        .agg(best.alias("_b"))
        .select("feature", "position", F.col("_b.cat").alias("mode"), (-F.col("_b.neg")).alias("mode_count"))
    )


def value_counts(dictionary: DataFrame) -> DataFrame:
    """``(feature, position, category, code, count, rank)``; rank 1 is the most frequent.

    Ties in count are ranked by code.
    """
    ranked = banded_rank(
        dictionary,
        ["position"],
        value_band("CAST(-count AS DOUBLE)"),
        [F.col("count").desc(), F.col("code")],
    )
    return ranked.withColumn("rank", (F.col("_rank") + 1).cast("int")).drop("_rank")


def code_statistics(dictionary: DataFrame) -> DataFrame:
    """``(feature, position, n, mean_code, median_code, variance_code, q25_code, q50_code, q75_code)``.

    Statistics run over the codes of all non-NULL rows (each row counts), read
    from the dictionary's counts, so no row-level join is needed.
    """
    freq = dictionary.select(
        "feature", "position", F.col("code").cast("double").alias("value"), "count"
    )
    prof = distribution_profile(freq, ["feature", "position"], CODE_QUANTILES)
    return prof.select(
        "feature",
        "position",
        "n",
        F.col("mean").alias("mean_code"),
        "median_code",
        F.col("variance").alias("variance_code"),
        "q25_code",
        "q50_code",
        "q75_code",
    )


def categorical_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per categorical column: dictionary and value-count maps, mode and code statistics.

    The maps hold one entry per category, so they suit columns with modest
    numbers of categories; ``category_dictionary`` and ``value_counts`` give
    the same content as rows for columns with many.
    """
    columns = list(columns) if columns is not None else categorical_columns(df)
    positions = positions_of(df)
    dictionary = category_dictionary(df, columns)
    maps = dictionary.groupBy("feature", "position").agg(
        F.sort_array(F.collect_list(F.struct("code", "category", "count"))).alias("_entries"),
    )
    maps = maps.select(
        "feature",
        "position",
        F.map_from_arrays(F.col("_entries.category"), F.col("_entries.code")).alias("category_to_code"),
        F.map_from_arrays(F.col("_entries.category"), F.col("_entries.count")).alias("value_counts"),
    )
    feats = df.sparkSession.createDataFrame(
        [(c, positions[c]) for c in columns], "feature string, position int"
    )
    out = join_keys(feats, maps.drop("feature"), ["position"], "left")
    out = join_keys(out, categorical_mode(dictionary).drop("feature"), ["position"], "left")
    out = join_keys(out, code_statistics(dictionary).drop("feature"), ["position"], "left")
    return out.select(
        "feature",
        "position",
        "category_to_code",
        "mode",
        "mean_code",
        "median_code",
        "variance_code",
        "q25_code",
        "q50_code",
        "q75_code",
        "value_counts",
    ).orderBy("position")
