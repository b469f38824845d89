"""One clean table from everything known about the specimens.

Delivered files and loaded rows are put together, the current version of each
specimen is chosen, and its cells are cleaned: labels are written alike, and values
that cannot be right become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import dbl, ident, string_lit
from profspark.plans.numeric import numeric_profile, written_frequencies
from profspark.schema import BENIGN, MALIGNANT, MEASURE_COLUMNS

#: How labs write the two diagnoses, in lower case; the last one is Cyrillic.
SPELLINGS = {BENIGN: ["b", "benign"], MALIGNANT: ["m", "malignant", "м"]}
#: Values this many times their median were probably recorded in another unit.
UNIT_ERROR = (50, 200)


def clean_diagnosis(column: str) -> str:
    """SQL text of the label B or M that a typed diagnosis means, else NULL."""
    typed = f"lower(trim(BOTH ' \\t' FROM {column}))"
    return "CASE " + " ".join(f"WHEN {typed} IN ({', '.join(map(string_lit, known))}) THEN '{label}'" for label, known in SPELLINGS.items()) + " END"


def clean_rows(current: DataFrame) -> DataFrame:
    """The rows of ``current`` with cleaned cells and ``n_cleared``, how many cells of each became NULL.

    A measure is cleared if it is NaN, infinite, negative or 50 to 200 times the median
    of its column.  Medians are taken before anything is cleaned.
    """
    profile = numeric_profile(current, MEASURE_COLUMNS, quantiles={"median": 0.5}, freq=written_frequencies(current, MEASURE_COLUMNS))
    medians = {r.feature: r.median for r in profile.collect()}
    known = [m if m is not None and 0 < m < float("inf") else None for m in map(medians.get, MEASURE_COLUMNS)]
    scales = ", ".join("CAST(NULL AS DOUBLE)" if m is None else dbl(m) for m in known)
    unit_error = f"coalesce(x / element_at(array({scales}), i + 1) BETWEEN {dbl(UNIT_ERROR[0])} AND {dbl(UNIT_ERROR[1])}, false)"
    wrong = f"isnan(x) OR abs(x) = double('inf') OR x < 0 OR {unit_error}"
    # One expression for all cells: with one for each measure, the generated code is too large for Java to compile.
    cells = current.select("*", F.array(*map(ident, MEASURE_COLUMNS)).alias("_cells"))
    cells = cells.withColumn("_clean", F.expr(f"transform(_cells, (x, i) -> CASE WHEN NOT ({wrong}) THEN x END)"))
    cleaned = {c: f"_clean[{i}]" for i, c in enumerate(MEASURE_COLUMNS)} | {"diagnosis": clean_diagnosis("diagnosis")}
    cleared = F.expr("size(array_compact(_cells)) - size(array_compact(_clean))").alias("n_cleared")
    return cells.select(*(F.expr(cleaned.get(c, ident(c))).alias(c) for c in current.columns), cleared)
