"""Connected components of an undirected graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.session import remove_table, write_table


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Large-star: every vertex points its larger neighbours at the smallest vertex around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    hub = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(hub, "high")
        .filter(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
        .distinct()
    )


def _to_smallest_parent(edges: DataFrame) -> DataFrame:
    """Small-star: every vertex and its smaller neighbours point at the smallest of them."""
    hub = edges.groupBy("high").agg(F.min("low").alias("least"))
    siblings = (
        edges.join(hub, "high")
        .filter(F.col("low") > F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return siblings.unionByName(hub.withColumnRenamed("least", "low")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id (``label``) of each vertex's connected component.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst``, in any
    direction and with any repeats or loops.  Large-star and small-star steps
    alternate until the edges no longer change; then each vertex points at its
    component's smallest id.  The number of rounds grows with the logarithm of
    the longest path, so long chains need no limit on rounds.  Each round is a
    written table, and the table before it is removed once it has been read.
    """
    spark = edges.sparkSession
    state, path = write_table(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen, old = mark, path
        state, path = write_table(_to_smallest_parent(_to_smallest_neighbour(state)))
        remove_table(spark, old)
    roots = state.select(F.col("high").alias("id"), F.col("low").alias("_root"))
    return (
        vertices.select("id").distinct().join(roots, "id", "left")
        .select("id", F.coalesce("_root", "id").alias("label"))
    )
