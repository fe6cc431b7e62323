"""Token ids of a corpus in document order, stored as packed binary segments.

A segment is one row of a Parquet table, so any store that Spark writes to will
do.  It holds whole documents in ascending order of their ids: their ids, and
two binary strings in the layout of ``packed_integers``, the documents' lengths
and their token ids end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.llm.chunks import KEPT_CHUNKS, ChunkEncoder, LibraryEncoder, encoded_documents
from kigyo.llm.offsets import with_offset
from kigyo.llm.packed_integers import pack, unpack


def write_token_table(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, close it with ``end_id`` and store the ids at ``path`` in ascending order of document id.

    Null and empty texts are stored as ``end_id`` alone.  Null document ids
    come first; rows that repeat an id stand side by side, in order of text.
    Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ChunkEncoder(LibraryEncoder(tokenizer_file), kept=3 * KEPT_CHUNKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, total = TaskContext.get().partitionId(), 0
        for piece, ids, starts in encoded_documents(batches, encoder.value, end_id):
            total += len(ids)
            row = [[shard], [total], [piece.column("id").to_pylist()], [pack(np.diff(starts))], [pack(ids)]]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(row, fields.types)], fields.names)

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = plain.repartitionByRange("id").sortWithinPartitions("id", "text")
    kind = plain.schema["id"].dataType.simpleString()
    fields = _arrow_schema(plain)
    ordered.mapInArrow(run, f"shard int, shard_end long, ids array<{kind}>, lengths binary, tokens binary").write.option(
        "compression", "none"
    ).parquet(path)


def _arrow_schema(plain: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(plain.schema["id"].dataType)
    return pa.schema([("shard", pa.int32()), ("shard_end", pa.int64()), ("ids", pa.list_(kind)), ("lengths", pa.binary()), ("tokens", pa.binary())])


def read_token_table(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds the document's token ids as little-endian unsigned 32-bit integers.
    """
    table = with_offset(spark.read.parquet(path), "shard", "shard_end", "offset")
    kind = table.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = unpack(segment["tokens"].as_py()).astype("<u4")
                ends = np.cumsum(unpack(segment["lengths"].as_py()).astype(np.int64))
                starts = np.r_[0, ends[:-1]]
                first = segment["offset"].as_py() + segment["shard_end"].as_py() - len(ids)
                rows = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.record_batch([segment["ids"].values, pa.array(first + starts), pa.array(rows, pa.binary())], ["id", "start", "ids"])

    return table.mapInArrow(run, f"id {kind}, start long, ids binary").withColumnsRenamed({"id": id_column})
