"""What the vector searches share: usable vectors, blocks of queries, and merging of the best hits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kigyo.session import fresh_path

#: Queries sent to the tasks at once. This bounds the broadcast, whatever the number of queries.
QUERY_BLOCK = 4096
HITS = "query_id long, vec_id long, score {kind}"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of all vectors without null or non-finite components.

    Of rows that repeat an id, the one with the smallest vector stays. Null ids, null vectors and empty ones go.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


class BestHits:
    """The ``k`` best hits of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int, kind: type) -> None:
        self._ids, self._k = ids, k
        self._none = -(1 << 62) if np.issubdtype(kind, np.integer) else -np.inf  # its negative is a valid integer too
        self.score = np.full((len(ids), k), self._none, kind)
        self.hit = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer candidates ``ids`` with their ``scores`` to some queries (by row); no query takes its own row."""
        own = self._ids[queries, None] == ids
        score = np.concatenate([self.score[queries], np.where(own, self._none, scores)], axis=1)
        hit = np.concatenate([self.hit[queries], np.where(own, np.iinfo(np.int64).max, np.broadcast_to(ids, own.shape))], axis=1)
        if score.shape[1] > 4 * self._k:  # leave out what is surely too low before sorting
            worst = -np.partition(-score, self._k - 1, axis=1)[:, self._k - 1]
            most = int((score >= worst[:, None]).sum(axis=1).max())
            if most < score.shape[1] // 2:
                high = np.argpartition(-score, most - 1, axis=1)[:, :most]
                score, hit = np.take_along_axis(score, high, 1), np.take_along_axis(hit, high, 1)
        order = np.lexsort((hit, -score), axis=1)[:, : self._k]
        self.score[queries] = np.take_along_axis(score, order, 1)
        self.hit[queries] = np.take_along_axis(hit, order, 1)

    def rows(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.hit != np.iinfo(np.int64).max)
        columns = self._ids[query], self.hit[query, rank], self.score[query, rank]
        return pa.record_batch([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])


def search_in_blocks(
    vectors: DataFrame, is_query: Column, k: int, search: Callable[[int, np.ndarray, np.ndarray], DataFrame]
) -> DataFrame:
    """Run ``search`` for blocks of the query vectors and return each query's ``k`` best hits with their ``rank``.

    ``search`` takes the length of the vectors, the queries' ids and their
    matrix, and returns hits of all candidates of that length.  Each block's
    result is stored before the next block begins.
    """
    queries = vectors.filter(is_query).withColumn("length", F.size("vector"))
    path = fresh_path(vectors.sparkSession, "hits")
    done = None
    for length, count in queries.groupBy("length").count().collect():  # one row for each length in use
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            mine = (F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
            rows = queries.filter(mine).select("vec_id", "vector").toArrow().combine_chunks()
            if rows.num_rows:
                ids = rows.column("vec_id").to_numpy()
                hits = search(length, ids, matrix(rows.column("vector").combine_chunks(), length))
                best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
                ranked = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                done = ranked.select("query_id", "rank", "vec_id", "score")
                done.write.mode("append").parquet(path)
    spark = vectors.sparkSession
    if done is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return spark.read.schema(done.schema).parquet(path)
