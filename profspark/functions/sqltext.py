"""Helpers that write Spark SQL expression text.

Large expressions (polynomials, long CASE chains, one struct per column) are
built as SQL text and handed to ``F.expr`` in one call.  Building the same
tree from ``Column`` objects costs one round trip to the JVM per node, which
for a few thousand nodes takes seconds before any data is read.
"""

from __future__ import annotations

from collections.abc import Sequence


def ident(name: str) -> str:
    """A backquoted identifier, safe for any column name."""
    return "`" + name.replace("`", "``") + "`"


def dbl(x: float) -> str:
    """A double literal that round-trips exactly."""
    return f"({float(x)!r}D)"


def poly(coeffs: Sequence[float], x: str) -> str:
    """Horner form of ``sum coeffs[i] * x^i`` with ``x`` an expression."""
    acc = dbl(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = f"({acc} * ({x}) + {dbl(c)})"
    return acc


def string_lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_double(col_sql: str) -> str:
    """Cast to double, NaN to NULL, -0.0 to 0.0."""
    d = f"CAST({col_sql} AS DOUBLE)"
    return f"CASE WHEN isnan({d}) THEN CAST(NULL AS DOUBLE) WHEN {d} = 0.0D THEN 0.0D ELSE {d} END"
