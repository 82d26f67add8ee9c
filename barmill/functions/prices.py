"""Price arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(value: Column, base: Column) -> Column:
    """Return the percentage change from base to value, or null if the base is null or zero."""
    return F.try_divide(value - base, base) * 100


def round_cents(value: Column) -> Column:
    """Round to two decimals as NumPy does: scale, round half to even, scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values such as
    1.015. Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(value * 100) / 100 + 0.0
