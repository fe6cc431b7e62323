"""Exact cosine nearest neighbours of stored vectors.

Vectors are split into blocks as large as a task can hold, as every vector is
sent once for each block, or smaller where that leaves cores idle.  Every (query block, candidate
block) pair of the same dimension meets in one task, which scores the two
blocks with one matrix product and keeps only the top k candidates per query;
a ranked window (limited per task before its shuffle) then merges those
partial lists.  No task holds more than two blocks, and no all-pairs table is
ever materialized; the work is the exact O(n^2 d) comparison the answer needs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

_PARTIAL = StructType(
    [
        StructField("query_id", LongType()),
        StructField("neighbor_id", LongType()),
        StructField("similarity", DoubleType()),
    ]
)


#: Numbers in one block of vectors, and in one strip of similarities.
BLOCK_NUMBERS = 4_000_000
#: Blocks are not made smaller than this to keep more cores busy.
LEAST_ROWS = 1024


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """(id, dim, vec) for vectors that have a direction: not null, all components finite, not all of them zero."""
    v = F.col(vec_col)
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(finite & F.exists(v, lambda x: x != 0)).select(F.col(id_col).alias("id"), F.size(v).alias("dim"), v.alias("vec"))


def embedding_neighbors(vectors: DataFrame, k: int = 10, block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """Top-k most cosine-similar other vectors for every vector (rank 1 = most similar).

    Ties go to the smaller id.  Vectors of another length are not compared, and
    those that are null, zero or hold null or non-finite components take no part.
    """
    usable = usable_vectors(vectors)
    counts = usable.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
    busy = math.ceil(math.sqrt(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    blocks = F.greatest(F.ceil(F.col("n") * F.col("dim") / block_numbers), F.least(F.ceil(F.col("n") / LEAST_ROWS), F.lit(busy))).cast("int")
    with_blocks = usable.join(F.broadcast(counts), "dim").withColumn("nblocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("nblocks")).cast("int")
    )
    every = F.sequence(F.lit(0), F.col("nblocks") - 1)
    queries = with_blocks.select("dim", F.col("block").alias("qb"), F.explode(every).alias("cb"), "id", "vec")
    cands = with_blocks.select(
        F.col("dim").alias("c_dim"), F.explode(every).alias("qb"), F.col("block").alias("cb"),
        F.col("id").alias("c_id"), F.col("vec").alias("c_vec"),
    )

    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "neighbor_id": [], "similarity": []})
        qm = np.array([np.asarray(x, dtype=np.float64) for x in q["vec"]])
        cm = np.array([np.asarray(x, dtype=np.float64) for x in c["c_vec"]])
        qn = np.sqrt((qm * qm).sum(axis=1))
        cn = np.sqrt((cm * cm).sum(axis=1))
        qids, cids = q["id"].to_numpy(), c["c_id"].to_numpy()
        take = min(k, len(cids))
        strip = max(1, BLOCK_NUMBERS // len(cids))
        out_q, out_c, out_s = [], [], []
        for start in range(0, len(qids), strip):
            rows = slice(start, start + strip)
            sims = (qm[rows] @ cm.T) / np.outer(qn[rows], cn)
            sims[qids[rows, None] == cids] = -np.inf
            for i, scores in enumerate(sims, start):
                # The matrix product can round equal vectors differently, so the best are scored again in one fixed order.
                least = np.partition(scores, -take)[-take]
                near = np.flatnonzero((scores >= least - 1e-9) & np.isfinite(scores))
                exact = (cm[near] * qm[i]).sum(axis=1) / (cn[near] * qn[i])
                best = np.lexsort((cids[near], -exact))[:take]
                out_q += [qids[i]] * len(best)
                out_c += cids[near][best].tolist()
                out_s += exact[best].tolist()
        return pd.DataFrame({"query_id": out_q, "neighbor_id": out_c, "similarity": out_s})

    partial = queries.groupBy("dim", "qb", "cb").cogroup(cands.groupBy("c_dim", "qb", "cb")).applyInPandas(score, _PARTIAL)
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("neighbor_id").asc())
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast(IntegerType()).alias("rank"), "neighbor_id", "similarity")
    )
