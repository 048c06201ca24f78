"""Exact money arithmetic for report cells.

Means of decimal(19,4) amounts are rounded once, half away from zero, to
cents using integer arithmetic: with the sum ``S`` in units of 0.0001 and the
count ``n``, cents = sign(S) * floor((2|S| + 100n) / (200n)).  No double
rounding and no floating point is involved, and the decimal(38,0)
intermediates do not overflow where a 64-bit integer would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for non-negative decimal(38,0) operands."""
    return ((a - a % b) / b).cast(_WHOLE)


def mean_cents(total: Column, count: Column) -> Column:
    """Mean ``total / count`` in whole cents, half away from zero; null when count is 0."""
    units = (total * F.lit(10000)).cast(_WHOLE)
    n = count.cast(_WHOLE)
    magnitude = _floor_div(F.abs(units) * 2 + n * 100, n * 200)
    return F.when(count > 0, F.when(units < 0, -magnitude).otherwise(magnitude))


def cents_text(cents: Column) -> Column:
    """Plain text with exactly two decimals and no separators, '-' before negatives."""
    whole = _floor_div(F.abs(cents), F.lit(100).cast(_WHOLE))
    frac = (F.abs(cents) % F.lit(100)).cast("int")
    return F.concat(F.when(cents < 0, F.lit("-")).otherwise(F.lit("")),
                    whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 2, "0"))
