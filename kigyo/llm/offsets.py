"""Global offsets of rows that were numbered within their own partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_offset(table: DataFrame, shard: str, end: str, name: str) -> DataFrame:
    """Add ``name``: the total of all lower shards, where ``end`` is each row's running total within its shard.

    The second pass of a two-pass prefix sum: it needs one total for each
    partition of the input, however many rows they hold, and is small enough to
    send to all tasks.
    """
    totals = table.groupBy(shard).agg(F.max(end).alias("_total"))
    before = Window.orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(shard, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias(name))
    return table.join(F.broadcast(offsets), shard)
