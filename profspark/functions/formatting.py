"""Fixed-decimal report text for metrics.

``format_string('%.3f', x)`` keeps plain digits (no thousands separators, no
exponent), unlike ``format_number``.  A NULL metric gives NULL text instead of
the literal ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with exactly ``decimals`` digits after the point; NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", x))


def percent(x: Column, decimals: int = 2) -> Column:
    """``100 x`` with ``decimals`` digits and a ``%`` suffix: 0.3693 -> ``36.93%``."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f%%", x * 100.0))
