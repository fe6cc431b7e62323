"""Intent scores as native column arithmetic.

hiring = clamp(v / 3) with v the ratio of current to previous 30-day job
postings (1 when growing from zero, 0 when idle); growth = clamp(rate / 0.5);
funding = clamp(events_90d / 2); news = clamp(mentions_30d / 10).  The composite
weights the unrounded parts 0.35, 0.30, 0.25 and 0.10, summed in that order;
the four published values are rounded to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kigyo.functions.numeric import clamp01, round_half_even

# Composite weights of the four intent parts.
WEIGHT_HIRING = 0.35
WEIGHT_GROWTH = 0.30
WEIGHT_FUNDING = 0.25
WEIGHT_NEWS = 0.10
MODEL_VERSION = "v1.0.0"


def hiring_part(cur: Column, prev: Column) -> Column:
    cur = F.coalesce(cur, F.lit(0))
    prev = F.coalesce(prev, F.lit(0))
    velocity = (
        F.when(prev == 0, F.when(cur > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(cur.cast("double") / prev.cast("double"))
    )
    return clamp01(velocity / F.lit(3.0))


def growth_part(rate: Column) -> Column:
    return clamp01(F.coalesce(rate, F.lit(0.0)) / F.lit(0.5))


def funding_part(events_90d: Column) -> Column:
    return clamp01(F.coalesce(events_90d, F.lit(0)).cast("double") / F.lit(2.0))


def news_part(mentions_30d: Column) -> Column:
    return clamp01(F.coalesce(mentions_30d, F.lit(0)).cast("double") / F.lit(10.0))


def composite(hiring: Column, growth: Column, funding: Column, news: Column) -> Column:
    return (
        F.lit(WEIGHT_HIRING) * hiring
        + F.lit(WEIGHT_GROWTH) * growth
        + F.lit(WEIGHT_FUNDING) * funding
        + F.lit(WEIGHT_NEWS) * news
    )


def round4(c: Column) -> Column:
    return round_half_even(c, 4)
