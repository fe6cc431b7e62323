"""Packing of documents into training sequences of fixed length: concatenate and cut.

All documents form one stream of tokens, in the order of their partitions.  A
first pass encodes them and counts; the totals of the partitions give each
document its place in the stream, and a second pass cuts the stream at every
multiple of the sequence length.  Only the last sequence can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.llm.chunks import ChunkEncoder, LibraryEncoder, encoded_documents
from kigyo.llm.offsets import with_offset
from kigyo.session import cut_lineage


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Returns the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit
    integers), ``doc_tokens`` (with ``end_id``, which closes each document),
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).  Null
    and empty texts are ``end_id`` alone.  Rows that repeat are documents of
    their own; other columns are ignored; an empty table has no sequences.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ChunkEncoder(LibraryEncoder(tokenizer_file)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, total = TaskContext.get().partitionId(), 0
        for piece, ids, starts in encoded_documents(batches, encoder.value, end_id):
            small = ids.astype("<u2") if ids.max() < 65536 else ids.astype("<u4")
            rows = [small[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            columns = [
                pa.array(np.full(len(rows), shard, np.int32)), pa.array(total + starts[1:]), piece.column("id"),
                pa.array(np.diff(starts)), pa.array(rows, pa.binary()),
            ]
            yield pa.record_batch(columns, ["shard", "shard_end", "id", "doc_tokens", "ids"])
            total += len(ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("doc_tokens").to_numpy()
            begin = batch.column("offset").to_numpy() + batch.column("shard_end").to_numpy() - size
            first = begin // length
            pieces = (begin + size - 1) // length - first + 1
            row = np.repeat(np.arange(len(size)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length, begin[row])
            stop = np.minimum((sequence + 1) * length, (begin + size)[row])
            sums, held = np.zeros(len(row), np.int64), -1
            for i, (of, a, b) in enumerate(zip(row.tolist(), (start - begin[row]).tolist(), (stop - begin[row]).tolist())):
                if of != held:
                    stored = batch.column("ids")[of].as_buffer()
                    ids, held = np.frombuffer(stored, f"<u{len(stored) // int(size[of])}").astype("<u4"), of
                sums[i] = zlib.crc32(ids[a:b])
            columns = {
                "start": start - begin[row], "length": stop - start, "ids_crc32": sums, "doc_tokens": size[row],
                "sequence_id": sequence, "offset": start - sequence * length,
            }
            yield pa.record_batch([batch.column("id").take(pa.array(row)), *map(pa.array, columns.values())], ["id", *columns])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    encoded = cut_lineage(plain.mapInArrow(encode, f"shard int, shard_end long, id {kind}, doc_tokens long, ids binary"))
    result = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return with_offset(encoded, "shard", "shard_end", "offset").mapInArrow(cut, result).withColumnsRenamed({"id": id_column})
