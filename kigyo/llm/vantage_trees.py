"""Nearest neighbours by cosine with vantage-point trees, one for each shard of the table.

A node has a vantage point and a radius that halves its vectors: the near ones
and the far ones.  By the triangle inequality a half can be left out when it
lies farther from the query than the k-th neighbour found so far.  A ``factor``
below one shrinks that distance and leaves out more; factor one is exact.
Vectors are compared on the unit sphere, where distance falls as cosine rises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.llm.vectors import HITS, BestHits, matrix, search_in_blocks, usable_vectors
from kigyo.session import cut_lineage

#: Most vectors in a tree, and in a leaf.
SHARD, LEAF = 16_384, 128
_NODE = np.dtype([("vantage", "<i4"), ("radius", "<f8"), ("start", "<i4"), ("middle", "<i4"), ("end", "<i4")])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1))[:, None]


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the vectors and the nodes in preorder. A node's halves are the spans beside its middle; leaves have none."""
    unit, order, nodes = _unit(vectors), np.arange(len(vectors)), []
    spans = [(0, len(vectors))]
    while spans:
        start, end = spans.pop()
        if end - start <= LEAF:
            nodes.append((-1, 0.0, start, start, end))
            continue
        rows = order[start:end]
        middle = (end - start) // 2
        vantage = int(rows[0])
        far = ((unit[rows] - unit[vantage]) ** 2).sum(axis=1)
        halves = np.argpartition(far, middle)
        order[start:end] = rows[halves]
        nodes.append((vantage, float(np.sqrt(far[halves[middle]])), start, start + middle, end))
        spans += [(start + middle, end), (start, start + middle)]
    return order, np.array(nodes, _NODE)


def search_tree(
    best: BestHits, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, vantages: np.ndarray, factor: float
) -> None:
    """Add a tree's hits for all queries to ``best``. Each node is visited once, with the queries that need it."""
    unit = _unit(queries)
    norms, own = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))

    def visit(at: int, active: np.ndarray, bound: np.ndarray) -> int:
        """Visit the node at ``at`` and all below it; return the place of the next one."""
        node = nodes[at]
        reach = factor * np.sqrt(np.maximum(0.0, 2 - 2 * best.score[active, -1])) + 1e-9
        active, bound = active[bound <= reach], bound[bound <= reach]
        if node["vantage"] < 0:
            if len(active):
                leaf = slice(node["start"], node["end"])
                # einsum adds up each pair in the same order, so equal vectors get equal scores
                dots = np.einsum("qd,nd->qn", queries[active], vectors[leaf])
                best.add(active, ids[leaf], dots / (own[active, None] * norms[leaf]))
            return at + 1
        far = np.sqrt(np.maximum(0.0, 2 - 2 * (unit[active] @ vantages[at])))
        at = visit(at + 1, active, np.maximum(bound, far - node["radius"]))
        return visit(at, active, np.maximum(bound, node["radius"] - far))

    visit(0, np.arange(len(queries)), np.zeros(len(queries)))


def nearest_by_cosine(
    table: DataFrame, is_query: Column, k: int = 5, factor: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """About the ``k`` nearest candidates by cosine for each query vector, ``rank`` 1 first.

    ``is_query`` is a condition on ``vec_id``; every row but the query's own is
    a candidate, and all are indexed.  ``score`` is the cosine of the original
    vectors in double precision; ties go to the smaller id.  Vectors that are
    null, empty, zero, or hold null or non-finite components take no part, and
    only vectors of equal length are compared.  Of rows that repeat an id, the
    one with the smallest vector counts.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    vectors = cut_lineage(usable_vectors(table, id_column, vector_column).filter(nonzero))

    def index(length: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for batch in batches:
                held.append((batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), length)))
                rows += batch.num_rows
                while rows >= SHARD:
                    ids, values = (np.concatenate(x) for x in zip(*held))
                    yield tree(ids[:SHARD], values[:SHARD])
                    held, rows = [(ids[SHARD:], values[SHARD:])], rows - SHARD
            if rows:
                yield tree(*(np.concatenate(x) for x in zip(*held)))

        def tree(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            order, nodes = build_tree(values)
            vantages = _unit(values[nodes["vantage"]])
            parts = ids[order], values[order], nodes, vantages
            return pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in parts], ["ids", "vectors", "nodes", "vantages"])

        return run

    def search(length: int, query_ids: np.ndarray, queries: np.ndarray) -> DataFrame:
        if length not in trees:
            same = vectors.filter(F.size("vector") == length)
            trees[length] = cut_lineage(same.mapInArrow(index(length), "ids binary, vectors binary, nodes binary, vantages binary"))
        sent = vectors.sparkSession.sparkContext.broadcast((query_ids, queries))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted = sent.value
            best = BestHits(ids, k, np.float64)
            for batch in batches:
                for row in zip(*batch.columns):
                    hits, values, nodes, vantages = (x.as_buffer() for x in row)
                    search_tree(
                        best, wanted, np.frombuffer(hits, np.int64), np.frombuffer(values).reshape(-1, length),
                        np.frombuffer(nodes, _NODE), np.frombuffer(vantages).reshape(-1, length), factor,
                    )
            yield best.rows()

        return trees[length].mapInArrow(find, HITS.format(kind="double"))

    trees: dict[int, DataFrame] = {}
    return search_in_blocks(vectors, is_query, k, search)
