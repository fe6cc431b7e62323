"""Exact top-k search by inner product, with a table of distances to pivots.

Give every candidate x one more component, so that all have the same norm R.
Then the distance between a query q and x is a falling function of their inner
product, and the triangle inequality holds: for every pivot p, the distance is
at least |d(q, p) - d(x, p)|.  The largest of these bounds, over many pivots,
bounds the inner product from above.  Candidates are evaluated in the order of
their bounds until no bound reaches the k-th best score; the rest is out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.llm.vectors import HITS, BestHits, matrix, search_in_blocks, usable_vectors
from kigyo.session import cut_lineage

PIVOTS = 32
#: Candidates evaluated between two looks at the bounds.
STEP = 1024


def _distances(vectors: np.ndarray, pivots: np.ndarray, radius2: float, lifted: bool) -> np.ndarray:
    """Distances to the pivots after the further component, which queries lack (``lifted`` false)."""
    norm2 = (vectors**2).sum(axis=1)
    lift = np.sqrt(np.maximum(0.0, radius2 - norm2)) if lifted else np.zeros(len(vectors))
    pivot_lift = np.sqrt(np.maximum(0.0, radius2 - (pivots**2).sum(axis=1)))
    squares = norm2[:, None] + lift[:, None] ** 2 + radius2 - 2 * (vectors @ pivots.T + np.outer(lift, pivot_lift))
    return np.sqrt(np.maximum(0.0, squares))


def top_inner_products(
    table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query vector, ``rank`` 1 first.

    Components become the integers floor(``scale`` * x), and scores are exact
    as long as they stay below 2**53.  ``is_query`` is a condition on
    ``vec_id``; every row but the query's own is a candidate.  Ties go to the
    smaller id.  Vectors that are null, empty, or hold null or non-finite
    components take no part, and only vectors of equal length are compared.  Of
    rows that repeat an id, the one with the smallest vector counts.
    """
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = cut_lineage(usable_vectors(table, id_column, vector_column).withColumn("vector", scaled))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)

    def search(length: int, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
        if length not in tables:
            same = vectors.filter(F.size("vector") == length)
            radius2 = same.agg(F.max(square)).first()[0]
            chosen = same.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
            pivots = np.array([row.vector for row in chosen])

            def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    far = _distances(matrix(batch.column("vector"), length), pivots, radius2, lifted=True)
                    ends = pa.array(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1])
                    yield batch.append_column("far", pa.ListArray.from_arrays(ends, pa.array(far.ravel())))

            measured = same.select("vec_id", "vector").mapInArrow(measure, "vec_id long, vector array<double>, far array<double>")
            tables[length] = cut_lineage(measured), pivots, radius2
        table, pivots, radius2 = tables[length]
        sent = table.sparkSession.sparkContext.broadcast((query_ids, queries))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted = sent.value
            best = BestHits(ids, k, np.int64)
            to_pivots = _distances(wanted, pivots, radius2, lifted=False)
            reach = (wanted**2).sum(axis=1) + radius2
            for batch in batches:
                candidate, values = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), length)
                far = np.ascontiguousarray(matrix(batch.column("far"), len(pivots)).T)
                for q in range(len(ids)):
                    least = np.zeros(len(candidate))
                    for own, others in zip(to_pivots[q], far):
                        np.maximum(least, np.abs(others - own), out=least)
                    most = (reach[q] - least**2) / 2 + 1e-9 * reach[q] + 0.5
                    order = np.argsort(-most)
                    for at in range(0, len(order), STEP):
                        part = order[at : at + STEP]
                        part = part[most[part] >= best.score[q, -1]]
                        if not len(part):
                            break
                        scores = (values[part] @ wanted[q]).astype(np.int64)
                        good = scores >= best.score[q, -1]
                        if good.any():
                            best.add(np.array([q]), candidate[part[good]], scores[None, good])
            yield best.rows()

        return table.mapInArrow(find, HITS.format(kind="long"))

    tables: dict[int, tuple[DataFrame, np.ndarray, float]] = {}
    found = search_in_blocks(vectors, is_query, k, search)
    return found.withColumn("score", F.col("score").cast("long"))
