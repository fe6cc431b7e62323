"""Near-duplicate groups by SimHash, with the anchors of a covering code as meeting points.

A fingerprint has 64 bits.  Two documents link when their fingerprints differ
in at most ``max_bits`` bits; groups are the connected components of the links.

The anchors are the code words of two binary Golay codes, one on each of two
23-bit parts of the fingerprint.  That code is perfect: every 23-bit word lies
within 3 bits of exactly one code word.  A fingerprint is at home at its
nearest anchor and is copied to every anchor within the covering radius plus
``max_bits``, so two linked fingerprints always meet at the home of either.
Only there are they compared.  Each distinct fingerprint makes about 61 copies
for two bits, however many documents share it, and an anchor reports a spanning
tree of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.llm.text import byte_words
from kigyo.operators.components import connected_components
from kigyo.session import cut_lineage

PART_BITS = 23
RADIUS = 3
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
#: Pairs of fingerprints compared in one step.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set when it is set in over half of the shingles' XXH64 values (seed 42).

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = byte_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):
        part = hashes[at : at + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and its fingerprint as a signed long (``bits``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["id", "bits"])

    ids = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return ids.mapInArrow(run, f"id {ids.schema['id'].dataType.simpleString()}, bits long")


def _remainder(word: int) -> int:
    """Remainder of a 23-bit word divided by the code's generator; zero for code words."""
    for bit in range(PART_BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache
def _patterns(max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each single bit; and by remainder, the flips that lead to code words, with their bits beyond the radius."""
    single = np.array([_remainder(1 << i) for i in range(PART_BITS)], np.int64)
    by_remainder: list[list[tuple[int, int]]] = [[] for _ in range(2048)]
    for weight in range(RADIUS + max_bits + 1):
        for bits in combinations(range(PART_BITS), weight):
            left = 0
            for i in bits:
                left ^= int(single[i])
            by_remainder[left].append((sum(1 << i for i in bits), max(0, weight - RADIUS)))
    width = max(map(len, by_remainder))
    flips, beyond = np.zeros((2048, width), np.int64), np.full((2048, width), 99, np.int8)
    for left, found in enumerate(by_remainder):
        flips[left, : len(found)] = [f for f, _ in found]
        beyond[left, : len(found)] = [b for _, b in found]
    return single, flips, beyond


def anchors(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and anchor of every copy of the fingerprints; ``max_bits`` 0 gives each its home alone."""
    single, flips, beyond = _patterns(max_bits)
    parts = []
    for shift in (0, PART_BITS):
        word = bits >> shift & ((1 << PART_BITS) - 1)
        left = np.zeros(len(word), np.int64)
        for i in range(PART_BITS):
            left ^= np.where(word >> i & 1, single[i], 0)
        parts.append((word[:, None] ^ flips[left], beyond[left]))
    (low, low_beyond), (high, high_beyond) = parts
    row, i, j = np.nonzero(low_beyond[:, :, None] + high_beyond[:, None, :] <= max_bits)
    return row, low[row, i] | high[row, j] << PART_BITS


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of the same components as the links a-b, at most one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (root[left], root[right], left, right):
            np.minimum.at(new, end, least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    keep = root != np.arange(len(nodes))
    return nodes[keep], nodes[root[keep]]


def _compare(anchor: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the fingerprints at home at an anchor and all its copies; rows of one anchor stand together."""
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[first, len(anchor)])
    start, size = np.repeat(first, size), np.repeat(size, size)
    crowded = np.flatnonzero(size > 1)
    home = crowded[anchors(bits[crowded], 0)[1] == anchor[crowded]]
    end = np.cumsum(size[home])
    at = 0
    while at < len(home):
        to = max(at + 1, int(np.searchsorted(end, (end[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        rows = home[at:to]
        one = np.repeat(rows, size[rows])
        other = np.arange(len(one)) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows]) + start[one]
        a, b = bits[one], bits[other]
        near = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits)
        if near.any():
            yield _forest(a[near], b[near])
        at = to


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``src``-``dst`` that connect all distinct fingerprints (``bits``) within ``max_bits`` of each other."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(bits), 4000):
                row, anchor = anchors(bits[at : at + 4000], max_bits)
                yield pa.record_batch([pa.array(anchor), pa.array(bits[at : at + 4000][row])], ["anchor", "bits"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, rows
            anchor, bits = (np.concatenate(x) for x in zip(*held))
            cut = len(anchor) if last else int(np.searchsorted(anchor, anchor[-1]))
            for a, b in _compare(anchor[:cut], bits[:cut], max_bits):
                yield pa.record_batch([pa.array(a), pa.array(b)], ["src", "dst"])
            held, rows = [(anchor[cut:], bits[cut:])], len(anchor) - cut

        limit = 500_000
        for batch in batches:
            held.append(tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)))
            rows += batch.num_rows
            if rows > limit:
                yield from flush(last=False)
                limit = max(500_000, 2 * rows)
        if rows:
            yield from flush(last=True)

    copies = distinct.select("bits").mapInArrow(copy, "anchor long, bits long")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(meet, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id in its group).

    Null and blank texts have fingerprint zero and link like any other.  Rows
    that repeat an id each return a row.  A null id is returned as it is and
    never names a group (a group of null ids alone has a null ``component_id``).
    Other columns are ignored; an empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("id").alias("first_id")))
    linked = cut_lineage(links(distinct, max_bits))
    ends = linked.select(F.col("src").alias("id")).unionByName(linked.select(F.col("dst").alias("id")))
    labels = connected_components(ends, linked).withColumnsRenamed({"id": "bits"})
    rooted = distinct.join(labels, "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    roots = rooted.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(roots, "label").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row for each near-duplicate group: the one with the smallest id.

    Of rows of the group that repeat that id, the one with the smallest text
    stays; rows of different groups stay even if they share an id.  Rows
    without an id cannot be told apart and all stay.
    """
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))  # so that no name can clash with those used here
    doc_id, text = f"c{names.index(id_column)}", f"c{names.index(text_column)}"
    # An id and its text name a row, and so the smallest of them names one group alone.
    row = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    rows = plain.select(F.when(F.col(doc_id).isNotNull(), row).alias("row"), F.col(text).alias("text"))
    groups = near_duplicate_groups(rows, shingle_words, max_bits, "row", "text").filter("row.id = component_id.id")
    first = groups.select(F.col("row.id").alias(doc_id), F.col("row.text").alias("text_key"), F.col("component_id.text").alias("group"))
    keyed = plain.withColumn("text_key", F.xxhash64(text))
    place = F.row_number().over(Window.partitionBy(doc_id, "group").orderBy(text))
    kept = keyed.join(first.distinct(), [doc_id, "text_key"]).withColumn("place", place).filter("place = 1")
    return kept.select(*plain.columns).unionByName(plain.filter(F.col(doc_id).isNull())).toDF(*names)
