"""Numeric helpers as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import scrub

# An optionally signed decimal: digits, optionally a dot and digits.
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def round2(x: Column) -> Column:
    """Round a double to 2 places the way a correctly rounded decimal print does.

    The double's exact binary value is rounded half-to-even, so 1/32 of 100
    gives 3.12 and 0.125 gives 0.12; negative zero becomes zero. Spark's
    ``round`` rounds the shortest decimal form instead and differs on ties.
    """
    text = F.regexp_replace(F.format_number(x, 2), ",", "")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        text.try_cast("double") + F.lit(0.0)
    )


def pct(numerator: Column, denominator: Column) -> Column:
    """Percentage of two counts as round2(numerator / denominator * 100), 0 when undefined."""
    rate = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return round2(F.coalesce(rate, F.lit(0.0)) * F.lit(100.0))


def rate_pct(rate: Column) -> Column:
    """A stored rate as a rounded percentage, a null rate as 0."""
    return round2(F.coalesce(rate, F.lit(0.0)) * F.lit(100.0))


def lenient_amount(c: Column) -> Column:
    """Scrubbed text without thousands commas as a double; anything else is 0."""
    s = F.regexp_replace(scrub(c), ",", "")
    return F.when(s.rlike(SIGNED_DECIMAL), s.try_cast("double")).otherwise(F.lit(0.0))
