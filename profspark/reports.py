"""Ready-made specimen reports: each function takes a session and a data folder.

The data folder holds the specimen tables as Parquet (``specimens``,
``case_lines``, ``batches``, ``labs``, ``feature_dictionary``).  Each report
reads what it needs from there and returns a DataFrame; reports that must
persist something (quarantine tables, current tables, stream output) write it
under the session's checkpoint folder and return what they wrote.

Conventions shared by every report: a measure's values are its non-NULL,
non-NaN cells over all rows as stored (repeated rows included); quantiles
interpolate linearly at zero-based rank p(n - 1); variances have divisor
n - 1 and standard deviations divisor n; skewness and kurtosis are the
uncorrected moment ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profspark.functions import labels
from profspark.functions.formatting import fixed, percent
from profspark.functions.dates import utc_date
from profspark.operators import approx, association, categorical, classifier, columns, quality, versions
from profspark.operators.candidate_keys import candidate_keys as minimal_keys
from profspark.operators.change_points import change_points
from profspark.operators.distribution import distribution_profile
from profspark.operators.frequency import value_frequencies
from profspark.operators.histogram import histogram as histogram_op, histogram_drift
from profspark.operators.inclusions import column_inclusions as inclusions
from profspark.operators.long import feature_name, feature_values, finite
from profspark.operators.median_interval import median_intervals
from profspark.operators.moments import wide_moments
from profspark.operators.outliers import unusual_rows
from profspark.operators.sampling import DEFAULT_CAP, DEFAULT_SEED, capped_sample as capped_sample_op, hash_prefix, row_hash
from profspark.operators.shapiro import shapiro_wilk, shapiro_wilk_all
from profspark.plans import clean, current, generic, incremental, quantile_history
from profspark.plans import numeric as numeric_plans
from profspark.sources import delivered
from profspark.streaming import specimen_stream
from profspark.schema import BENIGN, MALIGNANT, MEASURE_COLUMNS, positions_of
from profspark.session import saved, sized, work_dir
from profspark.sources.tables import read_table

SPECIMEN_TABLES = ["specimens", "case_lines", "batches", "labs", "feature_dictionary"]
QUANTILE_LEVELS = {"p05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p95": 0.95}


def specimens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "specimens")


def measures_frame(df: DataFrame) -> DataFrame:
    """``(feature, position)`` of the 30 measures; one row per column."""
    pos = positions_of(df)
    return df.sparkSession.createDataFrame(
        [(c, pos[c]) for c in MEASURE_COLUMNS], "feature string, position int"
    )


def _every_measure(df: DataFrame, per_feature: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join per-feature results onto all 30 measures, in column order."""
    out = measures_frame(df).join(per_feature, "feature", "left")
    if "n" in out.columns:
        out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long")))
    return out.orderBy("position").select(*cols)


def _labelled(df: DataFrame) -> DataFrame:
    """Rows whose diagnosis is exactly 'B' or 'M'."""
    return df.where(F.col("diagnosis").isin(BENIGN, MALIGNANT))


# ------------------------------------------------------------ projections


def select_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Specimen rows restricted to their numeric columns."""
    return columns.select_numeric(specimens(spark, root))


def select_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Specimen rows restricted to their non-numeric columns."""
    return columns.select_categorical(specimens(spark, root))


def select_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Specimen rows without the label and the loading batch."""
    return columns.select_by_name(specimens(spark, root), exclude=["diagnosis", "batch_id"])


def name_columns(spark: SparkSession, root: str) -> DataFrame:
    """Specimen columns renamed by position into the alternate naming scheme.

    The dictionary has one row per record column, so reading it on the driver
    is bounded by the schema width.
    """
    df = specimens(spark, root)
    dictionary = read_table(spark, root, "feature_dictionary").select("position", "alt_name")
    names = {int(r.position): r.alt_name for r in dictionary.collect()}
    return columns.rename_by_position(df, names)


def feature_values_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per present measure cell: id, batch, feature, position, value."""
    df = specimens(spark, root)
    long = feature_values(df, MEASURE_COLUMNS, keys=["id", "batch_id"])
    return long.select("id", "batch_id", feature_name(df).alias("feature"), "position", "value")


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Observation count and the number of profiled measures."""
    return columns.dataset_shape(specimens(spark, root), len(MEASURE_COLUMNS))


# ------------------------------------------------------------ data quality


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL, NaN, zero and present cells of every specimen column."""
    return quality.missing_value_report(specimens(spark, root))


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct and singleton counts of every specimen column."""
    return quality.distinct_value_counts(specimens(spark, root))


def negative_measure_cells(spark: SparkSession, root: str) -> DataFrame:
    """Measure cells below zero, written to a quarantine table and read back."""
    cells = quality.negative_cells(specimens(spark, root), MEASURE_COLUMNS)
    path = work_dir(spark, "negative-measure-cells")
    cells.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def unit_error_cells(spark: SparkSession, root: str) -> DataFrame:
    """Measure cells 50 to 200 times their feature's median: probably recorded in a unit 100 times smaller."""
    df = specimens(spark, root)
    medians = numeric_plans.numeric_profile(df, MEASURE_COLUMNS, quantiles={"median": 0.5}).select("position", "median")
    medians = saved(spark, medians.where("median > 0"), "medians")
    cells = feature_values(df, MEASURE_COLUMNS, keys=["id", "batch_id"]).join(medians, "position")
    cells = cells.where(F.col("value").between(50 * F.col("median"), 200 * F.col("median")))
    return cells.select("id", "batch_id", feature_name(df).alias("feature"), "value", "median")


def unknown_lab_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose lab code matches no known lab after trimming and upper-casing."""
    batches = read_table(spark, root, "batches")
    labs = read_table(spark, root, "labs").select(F.col("lab_code").alias("_known"))
    norm = F.upper(F.trim(F.col("lab_code")))
    return batches.join(labs, norm == F.col("_known"), "left_anti").select(
        "batch_id", "lab_code", "status"
    )


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """HLL estimates of the distinct values of every specimen column."""
    return approx.approx_distinct_counts(specimens(spark, root))


# ------------------------------------------------------------ numeric


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mode, median, mean, sample variance and quartiles of id and every measure."""
    df = specimens(spark, root)
    return numeric_plans.numeric_summary(df, ["id"] + MEASURE_COLUMNS)


def _moment_report(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    df = specimens(spark, root)
    m = wide_moments(df, MEASURE_COLUMNS, fields=fields)
    return _every_measure(df, m, ["feature"] + fields)


def numeric_mean(spark: SparkSession, root: str) -> DataFrame:
    """Count and arithmetic mean of every measure."""
    return _moment_report(spark, root, ["n", "mean"])


def sample_variance(spark: SparkSession, root: str) -> DataFrame:
    """Count and sample variance (divisor n - 1) of every measure."""
    return _moment_report(spark, root, ["n", "variance"])


def population_std(spark: SparkSession, root: str) -> DataFrame:
    """Count and population standard deviation (divisor n) of every measure."""
    return _moment_report(spark, root, ["n", "std"])


def skewness(spark: SparkSession, root: str) -> DataFrame:
    """Uncorrected skewness of every measure."""
    return _moment_report(spark, root, ["skewness"])


def excess_kurtosis(spark: SparkSession, root: str) -> DataFrame:
    """Uncorrected excess kurtosis of every measure."""
    df = specimens(spark, root)
    m = wide_moments(df, MEASURE_COLUMNS, fields=["kurtosis"])
    return _every_measure(df, m, ["feature", "kurtosis"])


def _profile(spark: SparkSession, root: str, quantiles: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    df = specimens(spark, root)
    return df, numeric_plans.numeric_profile(df, MEASURE_COLUMNS, quantiles=quantiles)


def numeric_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of every measure, smallest on ties."""
    df, prof = _profile(spark, root, {})
    return _every_measure(df, prof.drop("position"), ["feature", "n", "mode"])


def numeric_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of every measure."""
    df, prof = _profile(spark, root, {"median": 0.5})
    return _every_measure(df, prof.drop("position"), ["feature", "n", "median"])


def quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quantiles at 5, 25, 50, 75 and 95 percent of every measure."""
    df, prof = _profile(spark, root, QUANTILE_LEVELS)
    return _every_measure(df, prof.drop("position"), ["feature", "n", *QUANTILE_LEVELS])


def iqr(spark: SparkSession, root: str) -> DataFrame:
    """First and third exact quartiles and their difference."""
    df, prof = _profile(spark, root, {"q1": 0.25, "q3": 0.75})
    prof = prof.withColumn("iqr", F.col("q3") - F.col("q1"))
    return _every_measure(df, prof.drop("position"), ["feature", "q1", "q3", "iqr"])


def iqr_ratio(spark: SparkSession, root: str) -> DataFrame:
    """IQR as a share of the central 90 % range (NULL when that range is zero)."""
    df, prof = _profile(spark, root, {"q1": 0.25, "q3": 0.75, "p05": 0.05, "p95": 0.95})
    spread = F.col("p95") - F.col("p05")
    prof = prof.withColumn("iqr_ratio", F.when(spread != 0, (F.col("q3") - F.col("q1")) / spread))
    return _every_measure(df, prof.drop("position"), ["feature", "iqr_ratio"])


def percentile_table(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentiles 1 to 99 of every measure, one row per percentile."""
    df = specimens(spark, root)
    names = {f"p{k}": k / 100 for k in range(1, 100)}
    prof = numeric_plans.numeric_profile(df, MEASURE_COLUMNS, quantiles=names)
    pairs = F.array(*[F.struct(F.lit(k).alias("percentile"), F.col(f"p{k}").alias("value")) for k in range(1, 100)])
    return prof.select("feature", F.inline(pairs))


def distribution_shape(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, spread, moments and shape labels of every measure."""
    df = specimens(spark, root)
    shape = numeric_plans.distribution_shape(df, MEASURE_COLUMNS)
    return shape.select(
        "feature", "q1", "q3", "iqr", "median", "mean", "std", "skewness", "kurtosis",
        "tail_description", "iqr_description", "normality_description", "iqr_ratio",
    )


def _shape_labels(spark: SparkSession, root: str) -> DataFrame:
    """Shape metrics and labels of all 30 measures; one without values gets the labels of undefined metrics."""
    df = specimens(spark, root)
    shape = numeric_plans.distribution_shape(df, MEASURE_COLUMNS)
    shape = shape.drop("position", "tail_description", "iqr_description", "normality_description")
    return numeric_plans.add_shape_labels(measures_frame(df).join(shape, "feature", "left"))


def tail_label(spark: SparkSession, root: str) -> DataFrame:
    """Tail direction of every measure from its skewness."""
    return _shape_labels(spark, root).select("feature", "skewness", "tail_description")


def iqr_label(spark: SparkSession, root: str) -> DataFrame:
    """Width of the IQR relative to the central 90 % range, in words."""
    return _shape_labels(spark, root).select("feature", "iqr_ratio", "iqr_description")


def normality_label(spark: SparkSession, root: str) -> DataFrame:
    """Closeness to a normal shape from skewness and excess kurtosis, in words."""
    return _shape_labels(spark, root).select("feature", "skewness", "kurtosis", "normality_description")


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 5/95 % points within 0.01 % rank error."""
    df = specimens(spark, root)
    long = feature_values(df, MEASURE_COLUMNS)
    q = approx.approx_quantiles(long, ["position"], [0.05, 0.25, 0.5, 0.75, 0.95])
    return q.select(feature_name(df).alias("feature"), "p", "value")


def frequent_values_approx(spark: SparkSession, root: str) -> DataFrame:
    """Values holding more than 1 % of a measure's values, with their counts."""
    df = specimens(spark, root)
    freq = value_frequencies(feature_values(df, MEASURE_COLUMNS), ["position"])
    fv = approx.frequent_values(freq, ["position"], 0.01)
    return fv.select(feature_name(df).alias("feature"), "value", "est_count")


# ------------------------------------------------------------ histograms


def _measure_freq(df: DataFrame, by: list[str] = ()) -> DataFrame:
    return value_frequencies(feature_values(df, MEASURE_COLUMNS, keys=by), list(by) + ["position"])


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """30 equal-width bins of every measure over its own range, empty bins included."""
    df = specimens(spark, root)
    h = histogram_op(_measure_freq(df), ["position"])
    return h.select(feature_name(df).alias("feature"), "bin", "lower", "upper", "count")


def histogram_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Benign, malignant and other counts of every measure on shared 30-bin edges."""
    df = specimens(spark, root)
    cls = F.when(F.col("diagnosis") == BENIGN, F.lit(BENIGN)).when(
        F.col("diagnosis") == MALIGNANT, F.lit(MALIGNANT)
    ).otherwise(F.lit("other"))
    freq = _measure_freq(df.withColumn("_class", cls), ["_class"])
    h = histogram_op(
        freq, ["position"], split_col="_class",
        split_values={"count_b": BENIGN, "count_m": MALIGNANT, "count_other": None},
    )
    return h.select(
        feature_name(df).alias("feature"), "bin", "lower", "upper", "count_b", "count_m", "count_other"
    )


def histogram_with_markers(spark: SparkSession, root: str) -> DataFrame:
    """Every measure's 30-bin histogram with its Q1, median, Q3 and IQR on each row."""
    return _histogram_with_markers(specimens(spark, root))


def _histogram_with_markers(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    freq = _measure_freq(df) if freq is None else freq
    h = histogram_op(freq, ["position"])
    marks = distribution_profile(freq, ["position"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).select(
        "position", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )
    out = h.join(marks, "position")
    return out.select(
        feature_name(df).alias("feature"), "bin", "lower", "upper", "count", "q1", "median", "q3", "iqr"
    )


# ------------------------------------------------------------ normality


def _sample(df: DataFrame, by: list[str] = ()) -> DataFrame:
    """The capped reproducible sample of every measure (cap 5000, seed 42)."""
    hashed = df.withColumn("_h", row_hash(DEFAULT_SEED, ["id", "batch_id"]))
    hashed = hashed.withColumn("_hp", hash_prefix(F.col("_h")))
    long = feature_values(hashed, MEASURE_COLUMNS, keys=by, extra=["id", "batch_id", "_h", "_hp"])
    return capped_sample_op(
        long, list(by) + ["position"], ["id", "batch_id"], DEFAULT_CAP, DEFAULT_SEED,
        hash_col="_h", prefix_col="_hp",
    )


def capped_sample(spark: SparkSession, root: str) -> DataFrame:
    """At most 5000 reproducibly chosen values per measure (seed 42)."""
    df = specimens(spark, root)
    return _sample(df).select(feature_name(df).alias("feature"), "id", "batch_id", "value")


def _shapiro(df: DataFrame, by: list[str] = ()) -> DataFrame:
    sw = shapiro_wilk(_sample(df, by), list(by) + ["position"])
    return sw.select(*by, feature_name(df).alias("feature"), "position", "n", "w", "p_value")


def shapiro_statistic(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk W of every measure on its capped sample."""
    return _shapiro(specimens(spark, root)).select("feature", "n", "w")


def shapiro_p_value(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk p-value of every measure on its capped sample."""
    return _shapiro(specimens(spark, root)).select("feature", "n", "p_value")


def normality_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Whether the test accepts normality at 0.05, without multiple-test correction."""
    sw = _shapiro(specimens(spark, root))
    ok = labels.is_normal(F.col("p_value"))
    return sw.select("feature", "p_value", ok.alias("is_normal"), labels.yes_no(ok).alias("normal_text"))


def feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Every measure in column order: shape metrics and labels with W, p and verdict."""
    return _feature_report(specimens(spark, root))


def _feature_report(df: DataFrame, freq: DataFrame | None = None) -> DataFrame:
    shape = numeric_plans.distribution_shape(df, MEASURE_COLUMNS, freq=freq).drop("position")
    sw = _shapiro(df).select(
        "feature", F.col("w").alias("shapiro_statistic"), F.col("p_value").alias("shapiro_p_value")
    )
    out = measures_frame(df).join(shape, "feature", "left").join(sw, "feature", "left")
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long")))
    # A measure without values still gets the labels of undefined metrics.
    out = out.drop("tail_description", "iqr_description", "normality_description")
    out = numeric_plans.add_shape_labels(out)
    return out.select(
        "feature", "position", "n", "q1", "q3", "iqr", "median", "mean", "std", "skewness", "kurtosis",
        "tail_description", "iqr_description", "normality_description", "iqr_ratio",
        "shapiro_statistic", "shapiro_p_value",
        labels.is_normal(F.col("shapiro_p_value")).alias("is_normal"),
    ).orderBy("position")


def format_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Report text: skewness and kurtosis to 3 decimals, ratio as a percentage, p to 6 decimals."""
    df = specimens(spark, root)
    shape = numeric_plans.distribution_shape(df, MEASURE_COLUMNS)
    sw = _shapiro(df).select("position", "p_value")
    out = shape.join(sw, "position", "left")
    return out.select(
        "feature",
        fixed(F.col("skewness"), 3).alias("skewness_text"),
        fixed(F.col("kurtosis"), 3).alias("kurtosis_text"),
        percent(F.col("iqr_ratio"), 2).alias("iqr_ratio_text"),
        fixed(F.col("p_value"), 6).alias("p_value_text"),
    )


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """The export table of the distribution report, in column order, as text.

    Written as one headed CSV file under the checkpoint folder and read back
    with its explicit all-text schema.
    """
    return _write_summary(feature_report(spark, root), f"{work_dir(spark, 'distribution-summary')}/distribution_summary")


def _write_summary(report: DataFrame, path: str) -> DataFrame:
    table = report.select(
        F.col("feature").alias("Feature"),
        fixed(F.col("skewness"), 3).alias("Skewness"),
        fixed(F.col("kurtosis"), 3).alias("Kurtosis"),
        percent(F.col("iqr_ratio"), 2).alias("IQR/Range"),
        fixed(F.col("shapiro_p_value"), 6).alias("Shapiro-Wilk p-value"),
        labels.yes_no(F.col("is_normal")).alias("Normal?"),
        "position",
    )
    delivered.write_csv(table, path, "position")
    schema = ", ".join(f"`{c}` string" for c in table.columns if c != "position")
    return report.sparkSession.read.schema(schema).option("header", "true").csv(path)


# ------------------------------------------------------------ by diagnosis


def numeric_summary_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """The numeric summary of every measure within benign and within malignant rows."""
    df = _labelled(specimens(spark, root))
    prof = numeric_plans.numeric_profile(
        df, MEASURE_COLUMNS, by=["diagnosis"], quantiles=numeric_plans.SUMMARY_QUANTILES
    )
    return prof.select("diagnosis", "feature", "n", "mode", "median", "mean", "variance", "q25", "q50", "q75")


def distribution_shape_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Distribution shape and labels of every measure within each class."""
    df = _labelled(specimens(spark, root))
    shape = numeric_plans.distribution_shape(df, MEASURE_COLUMNS, by=["diagnosis"])
    return shape.select(
        "diagnosis", "feature", "n", "q1", "median", "q3", "iqr", "mean", "std", "skewness", "kurtosis",
        "iqr_ratio", "tail_description", "iqr_description", "normality_description",
    )


def normality_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk test of every measure within each class, each on its own sample."""
    df = _labelled(specimens(spark, root))
    sw = _shapiro(df, ["diagnosis"])
    return sw.select(
        "diagnosis", "feature", "n", "w", "p_value", labels.is_normal(F.col("p_value")).alias("is_normal")
    )


# ------------------------------------------------------------ categorical


def _diagnosis_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return categorical.category_dictionary(specimens(spark, root), ["diagnosis"])


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Code of every distinct diagnosis value, in code-point order from zero."""
    return _diagnosis_dictionary(spark, root).select("feature", "category", "code")


def category_encode(spark: SparkSession, root: str) -> DataFrame:
    """Every specimen row with the dictionary code of its diagnosis."""
    df = specimens(spark, root)
    d = categorical.category_dictionary(df, ["diagnosis"])
    return categorical.encode(df.select("id", "batch_id", "diagnosis"), "diagnosis", d)


def categorical_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent diagnosis value, first in code order on ties."""
    df = specimens(spark, root)
    d = categorical.category_dictionary(df, ["diagnosis"])
    feats = spark.createDataFrame([("diagnosis",)], "feature string")
    return feats.join(categorical.categorical_mode(d).drop("position"), "feature", "left")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per diagnosis value, ranked from the most frequent."""
    v = categorical.value_counts(_diagnosis_dictionary(spark, root))
    return v.select("feature", "category", "count", "rank")


def category_code_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, sample variance and quartiles of the diagnosis codes over rows."""
    s = categorical.code_statistics(_diagnosis_dictionary(spark, root))
    feats = spark.createDataFrame([("diagnosis",)], "feature string")
    return feats.join(s.drop("position", "n"), "feature", "left")


def categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary, mode, code statistics and value counts of the diagnosis column."""
    return categorical.categorical_summary(specimens(spark, root), ["diagnosis"]).drop("position")


# ------------------------------------------------------------ grouped profiles


def _with_lab(spark: SparkSession, root: str) -> DataFrame:
    """Specimen rows with their lab code, matched after trimming and upper-casing."""
    batches = read_table(spark, root, "batches").select(
        F.col("batch_id").alias("_bid"), F.upper(F.trim(F.col("lab_code"))).alias("_norm")
    )
    labs = read_table(spark, root, "labs").select(
        F.col("lab_code").alias("_lab"), F.col("lab_name").alias("_lab_name")
    )
    known = batches.join(labs, F.col("_norm") == F.col("_lab"), "inner").select("_bid", "_lab", "_lab_name")
    known = sized(spark, known, "lab-batches")  # one short row per batch: the join is a broadcast as long as they fit one
    df = specimens(spark, root)
    joined = df.join(known, df["batch_id"] == known["_bid"], "left")
    return joined.withColumnRenamed("_lab", "lab_code").withColumnRenamed("_lab_name", "lab_name").drop("_bid")


def lab_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median and population std of every measure per sending lab."""
    df = _with_lab(spark, root)
    prof = numeric_plans.numeric_profile(
        df, MEASURE_COLUMNS, by=["lab_code", "lab_name"], quantiles={"median": 0.5}
    )
    return prof.select("lab_code", "lab_name", "feature", "n", "mean", "median", "std")


def lab_normality(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk test of every measure within each sending lab, over all of the lab's values."""
    df = specimens(spark, root)
    values = feature_values(_with_lab(spark, root), MEASURE_COLUMNS, keys=["lab_code"])
    keys = ["lab_code", "position"]
    sw = shapiro_wilk_all(value_frequencies(finite(values), keys), keys)
    return sw.select("lab_code", feature_name(df).alias("feature"), "n", "w", "p_value", labels.is_normal(F.col("p_value")).alias("is_normal"))


def batch_histogram_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each batch's 30-bin histogram from the whole table's, per measure, with unusual batches flagged."""
    df = specimens(spark, root)
    freq = value_frequencies(finite(feature_values(df, MEASURE_COLUMNS, keys=["batch_id"])), ["batch_id", "position"])
    drift = histogram_drift(freq, ["position"], "batch_id")
    return drift.select("batch_id", feature_name(df).alias("feature"), "n", "distance", "flagged")


def measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every pair of measures over the rows that have both."""
    return association.correlations(specimens(spark, root), MEASURE_COLUMNS)


def diagnosis_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well each measure alone tells malignant from benign rows, best first by ``rank``."""
    df = specimens(spark, root)
    auc = association.separation(_labelled(df), MEASURE_COLUMNS, F.col("diagnosis") == MALIGNANT)
    out = measures_frame(df).join(auc, "position", "left")
    strength = F.abs(F.col("auc") - 0.5).desc_nulls_last()
    zero = F.lit(0).cast("long")
    return out.select(
        "feature", F.coalesce("n_negative", zero).alias("n_b"), F.coalesce("n_positive", zero).alias("n_m"), "auc",
        F.row_number().over(Window.orderBy(strength, "position")).alias("rank"),  # one row per measure
    )


def diagnosis_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance of malignancy for specimens that the classifier has not seen.

    Complete labelled rows take part; every fifth id is held out and scored.
    """
    df = classifier.complete_rows(_labelled(specimens(spark, root)), MEASURE_COLUMNS)
    held_out = F.col("id") % 5 == 0
    model = classifier.fit_classifier(df.where(~held_out), MEASURE_COLUMNS, F.col("diagnosis") == MALIGNANT)
    scored = classifier.chances(df.where(held_out), model)
    predicted = F.when(F.col("chance") >= 0.5, MALIGNANT).otherwise(BENIGN)
    return scored.select("id", "batch_id", F.col("diagnosis").alias("label"), F.col("chance").alias("p_malignant"), predicted.alias("predicted"))


def unusual_specimens(spark: SparkSession, root: str) -> DataFrame:
    """How far each specimen row lies from the others in all its measures together."""
    return unusual_rows(specimens(spark, root), MEASURE_COLUMNS, ["id", "batch_id"])


def median_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each measure's median with a 95 percent interval that counts a specimen once, however often it was measured."""
    df = specimens(spark, root)
    found = median_intervals(df, MEASURE_COLUMNS, "id")
    out = measures_frame(df).join(found, "position", "left").orderBy("position")
    return out.select("feature", F.coalesce("n_ids", F.lit(0).cast("long")).alias("n_ids"), "median", "lower", "upper")


def lab_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Per lab and measure, when its values changed most over scan time, and whether that is significant."""
    df = specimens(spark, root)
    rows = _with_lab(spark, root).where("lab_code is not null and scanned_at is not null")
    long = finite(feature_values(rows, MEASURE_COLUMNS, keys=["lab_code", "scanned_at"]))
    found = change_points(long, ["lab_code", "position"], "scanned_at")
    return found.select("lab_code", feature_name(df).alias("feature"), "n", "changed_at", "median_before", "median_after", "p_value", (F.col("p_value") <= 0.05).alias("changed"))


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The smallest sets of up to three columns that identify a row of each specimen table."""
    found = [(name, ",".join(key), len(key)) for name in SPECIMEN_TABLES for key in minimal_keys(read_table(spark, root, name))]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int")


def column_inclusions(spark: SparkSession, root: str) -> DataFrame:
    """For columns of all specimen tables, how many of one column's values occur in another."""
    return inclusions({name: read_table(spark, root, name) for name in SPECIMEN_TABLES})


def measure_repeatability(spark: SparkSession, root: str) -> DataFrame:
    """How much repeated measurements of one specimen differ, per measure."""
    df = specimens(spark, root)
    within = association.spread_within(versions.exact_dedup(df), "id", MEASURE_COLUMNS)
    zero = F.lit(0).cast("long")
    out = measures_frame(df).join(within, "feature", "left")
    return out.select("feature", F.coalesce("n_ids", zero).alias("n_ids"), F.coalesce("n_values", zero).alias("n_values"), "within_std")


def batch_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, missing cells, mean, population std, min and max of every measure per batch."""
    df = specimens(spark, root)
    m = wide_moments(df, MEASURE_COLUMNS, by=["batch_id"], fields=["n", "n_missing", "mean", "std", "min", "max"])
    return m.where(F.col("n") > 0)


def monthly_feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and exact median of every measure per UTC month of scanning."""
    df = specimens(spark, root).where(F.col("scanned_at").isNotNull())
    df = df.withColumn("month", F.trunc(utc_date(F.col("scanned_at")), "month"))
    prof = numeric_plans.numeric_profile(df, MEASURE_COLUMNS, by=["month"], quantiles={"median": 0.5})
    return prof.select("month", "feature", "n", "mean", "median")


def late_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows scanned over 30 days before arrival, rows without scan time, earliest scan."""
    df = specimens(spark, root)
    batches = read_table(spark, root, "batches").select(
        F.col("batch_id").alias("_bid"), "received_at"
    )
    joined = df.select("batch_id", "scanned_at").join(batches, F.col("batch_id") == F.col("_bid"), "left")
    late = (
        F.col("scanned_at").isNotNull()
        & F.col("received_at").isNotNull()
        & (F.col("received_at") > F.col("scanned_at") + F.expr("INTERVAL 30 DAYS"))
    )
    return joined.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum(late.cast("long")).alias("n_late"),
        F.sum(F.col("scanned_at").isNull().cast("long")).alias("n_no_scan"),
        F.min("scanned_at").alias("min_scanned_at"),
    )


# ------------------------------------------------------------ versions


def specimen_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Specimen rows with exact repeats removed."""
    return versions.exact_dedup(specimens(spark, root))


def repeated_specimen_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids with several rows: row, version and batch counts and label disagreement."""
    return versions.repeated_ids(specimens(spark, root))


# ------------------------------------------------------------ delivered files


def _delivered(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Stage every batch's lines as one CSV file, read them back and classify each line."""
    base = work_dir(spark, "delivered")
    delivered.stage_files(read_table(spark, root, "case_lines"), f"{base}/files")
    classified = delivered.classify_lines(delivered.read_staged(spark, f"{base}/files"))
    return base, classified


def _load(spark: SparkSession, root: str) -> tuple[str, DataFrame, DataFrame]:
    """Write the delivered lines' records and, beside them, the quarantine; returns the folder and both tables."""
    base, classified = _delivered(spark, root)
    # The files are many and small, and parsing takes longest, so both tables come from one reading.
    lines = saved(spark, delivered.outcomes(classified), "read-lines")
    delivered.valid_records(lines).write.mode("error").parquet(f"{base}/records")
    delivered.rejected(lines).write.mode("error").parquet(f"{base}/quarantine")
    return base, spark.read.parquet(f"{base}/records"), spark.read.parquet(f"{base}/quarantine")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed specimen records of every valid delivered line; rejects go to quarantine."""
    return _load(spark, root)[1]


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that cannot be read as records, with the first failing rule."""
    return _load(spark, root)[2]


def batch_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Declared record counts of received files against lines delivered, valid, rejected and skipped."""
    base, classified = _delivered(spark, root)
    return delivered.audit(classified, read_table(spark, root, "batches"))


def descriptive_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the delivered files, summarise id, the measures and the diagnosis, write both summaries.

    Returns the numeric summary; both summaries are written as CSV files
    beside the staged files and the quarantine table.
    """
    base, records, _ = _load(spark, root)
    recs = records.select("id", "diagnosis", *MEASURE_COLUMNS)
    profiled = ["id", *MEASURE_COLUMNS]
    numeric = numeric_plans.numeric_summary(recs, profiled, numeric_plans.written_frequencies(recs, profiled)).select(
        "feature", "mode", "median", "mean", "variance", "q25", "q50", "q75", "position"
    )
    cat = categorical.categorical_summary(recs, ["diagnosis"])
    delivered.write_csv(numeric, f"{base}/numeric_summary", "position")
    delivered.write_csv(cat, f"{base}/categorical_summary", "position")
    schema = "feature string, mode double, median double, mean double, variance double, q25 double, q50 double, q75 double"
    return spark.read.schema(schema).option("header", "true").csv(f"{base}/numeric_summary")


def distribution_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the delivered files, describe the shape of every measure and test it for normality.

    Histograms with their markers, the full report and its summary as one CSV
    file are written beside the records and the quarantine.
    """
    base, records, _ = _load(spark, root)
    recs = records.select("id", "diagnosis", *MEASURE_COLUMNS, "batch_id")
    freq = numeric_plans.written_frequencies(recs, MEASURE_COLUMNS)
    _histogram_with_markers(recs, freq).write.mode("error").parquet(f"{base}/histograms")
    _feature_report(recs, freq).write.mode("error").parquet(f"{base}/report")
    report = spark.read.parquet(f"{base}/report").orderBy("position")
    _write_summary(report, f"{base}/distribution_summary")
    return report.select(
        "feature", "position", "n", "skewness", "kurtosis", "iqr_ratio", "tail_description", "iqr_description",
        "normality_description", "shapiro_statistic", "shapiro_p_value", "is_normal",
    )


def clean_specimens_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring delivered files and loaded rows together into one clean table of current specimens.

    The clean table and the ids in conflict are written beside the records and the
    quarantine of the delivered files.
    """
    base, records, _ = _load(spark, root)
    loaded = specimens(spark, root)
    delivered_rows = records.withColumn("scanned_at", F.lit(None).cast("timestamp")).select(loaded.columns)
    rows, conflicts = current.current_versions(loaded.unionByName(delivered_rows), read_table(spark, root, "batches"), write=True)
    conflicts.write.mode("error").parquet(f"{base}/conflicts")
    clean.clean_rows(saved(spark, rows.drop("received_at"), "current-versions")).write.mode("error").parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


def generic_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type-driven profile of the delivery batches table."""
    return generic.table_profile(read_table(spark, root, "batches"))


# ------------------------------------------------------------ current versions


def current_specimens_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Current version per specimen id, reached by upserting the batches that are new.

    The current table and its conflict side table are kept in the folder
    ``state``, one committed version per run; without one, a new folder is used.
    """
    folder = state or work_dir(spark, "current-specimens")
    current.upsert_batches(spark, specimens(spark, root), read_table(spark, root, "batches"), folder)
    rows, _ = current.current_table(spark, folder)
    return rows


def current_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summary of the measures over current specimen versions only."""
    rows, _ = current.current_versions(specimens(spark, root), read_table(spark, root, "batches"))
    prof = numeric_plans.numeric_profile(
        rows.select(*specimens(spark, root).columns), MEASURE_COLUMNS, quantiles=numeric_plans.SUMMARY_QUANTILES
    )
    return prof.select("feature", "n", "mode", "median", "mean", "variance", "q25", "q50", "q75")


def incremental_profile_merge(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running per-measure profile, kept in ``state``, merged from a partial profile of each new batch."""
    folder = state or work_dir(spark, "running-profile")
    incremental.apply_batches(spark, specimens(spark, root), MEASURE_COLUMNS, folder)
    return incremental.running_profile(spark, folder)


def incremental_quantiles(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Approximate quartiles of every measure as of each delivery, from sketches kept in ``state``."""
    folder = state or work_dir(spark, "quantile-history")
    quantile_history.follow_batches(spark, specimens(spark, root), read_table(spark, root, "batches"), MEASURE_COLUMNS, folder)
    return quantile_history.quantile_history(spark, folder)


# ------------------------------------------------------------ streams


def _stream_folders(spark: SparkSession, name: str, state: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; a stream goes on from those it finds in ``state``."""
    base = state or work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def _specimen_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = specimens(spark, root).schema
    return specimen_stream.file_stream(spark, f"{root}/specimens.parquet", schema)


def streaming_numeric_moments(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running moments of every measure over the specimen stream, as published."""
    out, ckpt = _stream_folders(spark, "stream-moments", state)
    table = specimen_stream.EpochTable(spark, out)
    specimen_stream.numeric_moments(_specimen_stream(spark, root), MEASURE_COLUMNS, table, ckpt)
    return table.read()


def streaming_value_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running row counts per diagnosis value over the specimen stream."""
    out, ckpt = _stream_folders(spark, "stream-value-counts", state)
    table = specimen_stream.EpochTable(spark, out)
    specimen_stream.value_counts(_specimen_stream(spark, root), "diagnosis", table, ckpt)
    return table.read()


def streaming_quantiles_approx(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running approximate quartiles of every measure over the specimen stream."""
    out, ckpt = _stream_folders(spark, "stream-quantiles", state)
    table = specimen_stream.EpochTable(spark, out)
    specimen_stream.quantiles_approx(_specimen_stream(spark, root), MEASURE_COLUMNS, table, ckpt)
    return table.read()


def streaming_daily_feature_means(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Daily per-measure counts and means by scan date, dropping rows over 30 days late."""
    out, ckpt = _stream_folders(spark, "stream-daily-means", state)
    table = specimen_stream.EpochTable(spark, out)
    specimen_stream.daily_feature_means(
        _specimen_stream(spark, root), read_table(spark, root, "batches"), MEASURE_COLUMNS, table, ckpt
    )
    return specimen_stream.daily_means(table)


def streaming_current_specimens(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The current table of specimen versions kept up to date from the stream."""
    out, ckpt = _stream_folders(spark, "stream-current", state)
    table = specimen_stream.EpochTable(spark, f"{out}/top")
    conflicts = specimen_stream.EpochTable(spark, f"{out}/conflicts")
    specimen_stream.current_specimens(
        _specimen_stream(spark, root), read_table(spark, root, "batches"), table, conflicts, ckpt
    )
    return specimen_stream.current_rows(table)
