"""Column helpers for rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 0) -> Column:
    """Scale, round half to even, unscale: the rounding of NumPy's ``round``.

    Spark's ``round`` is half-up and ``bround`` rounds the decimal value, so both can
    differ from the results analysts get from NumPy on ties such as 1.015 -> 1.01.
    """
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = F.lit(10.0 ** places)
    return F.rint(c * scale) / scale


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of failing (ANSI) on a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))
