"""Which columns refer to others: how many values of one occur in another.

All tables are turned into one long list of ``(kind, value, column)``.  Grouping it
by value gives the set of columns that share the value, and there are only a few
different sets, so counting these is cheap.  No column is compared with another one
directly, and a frequent value is one row per column before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import ident

#: Column types that can be compared, by what they hold.
KINDS = {"tinyint": "whole", "smallint": "whole", "int": "whole", "bigint": "whole", "double": "double", "string": "text", "timestamp": "time"}


def _value(column: str, kind: str) -> str:
    """SQL text of a cell as text that is equal exactly where the values are; NULL if there is none."""
    if kind == "double":
        return f"CASE WHEN NOT isnan({column}) THEN CAST({column} + 0.0D AS STRING) END"
    return f"CAST(unix_micros({column}) AS STRING)" if kind == "time" else f"CAST({column} AS STRING)"


def column_inclusions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns with common values.

    Returns ``from_table, from_column, to_table, to_column, n_values, n_found,
    is_included``: of the distinct values of the first column, ``n_found`` occur in
    the second.  Whole numbers, doubles, text and timestamps are compared among
    themselves; NULL and NaN are no values, and -0.0 is 0.0.
    """
    names, long = [], None
    for table, df in tables.items():
        cells = []
        for field in df.schema.fields:
            kind = KINDS.get(field.dataType.simpleString())
            if kind:
                cells.append(f"named_struct('kind', '{kind}', 'value', {_value(ident(field.name), kind)}, 'at', {len(names)})")
                names.append((len(names), table, field.name))
        if cells:
            rows = df.select(F.expr(f"inline(array({', '.join(cells)}))")).where("value IS NOT NULL").distinct()
            long = rows if long is None else long.unionByName(rows)
    spark = next(iter(tables.values())).sparkSession
    sets = long.groupBy("kind", "value").agg(F.sort_array(F.collect_list("at")).alias("columns")).groupBy("columns").agg(F.count("*").alias("n"))
    sizes = F.explode("columns")
    pairs = sets.select(F.explode("columns").alias("a"), "columns", "n").select("a", F.explode("columns").alias("b"), "n")
    common = pairs.groupBy("a", "b").agg(F.sum("n").alias("n_found"))
    values = sets.select(sizes.alias("a"), "n").groupBy("a").agg(F.sum("n").alias("n_values"))
    name = lambda at, side: spark.createDataFrame(names, f"{at} int, {side}_table string, {side}_column string")
    found = common.where("a <> b").join(values, "a").join(name("a", "from"), "a").join(name("b", "to"), "b")
    return found.select("from_table", "from_column", "to_table", "to_column", "n_values", "n_found", (F.col("n_found") == F.col("n_values")).alias("is_included"))
