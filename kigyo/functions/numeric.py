"""Numeric helpers: clamping and Python-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp01(c: Column) -> Column:
    """Limit to [0, 1].  A null input is treated as 0, never as the top score."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(c, F.lit(0.0))))


def round_half_even(c: Column, places: int) -> Column:
    """Round a double in (-1000, 1000) to ``places`` decimals like Python's ``round``.

    Python rounds the exact binary value half-to-even; ``format_number`` does
    the same except for the values +-5e-(places+1), whose shortest decimal
    forms look like ties.  Values here are ratios and scores well below 1000,
    so no thousands separator appears.
    """
    tie = 5 * 10 ** -(places + 1)
    step = 10.0 ** -places
    formatted = F.regexp_replace(F.format_number(c, places), ",", "").cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(c == F.lit(tie), F.lit(step))
        .when(c == F.lit(-tie), F.lit(-step))
        .otherwise(formatted)
    )
