"""Small helpers on texts and ids that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id written as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def byte_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes: A-Z in lower case, split at space and the control characters 9 to 13."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that no slice holds over ``most_bytes`` of ``column``, unless one row does alone."""
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    start, held = 0, 0
    for row, n in enumerate(size.tolist()):
        if held and held + n > most_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # workers live on, and would hold it through later stages


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column end to end, and where each row starts (with the total last). Nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the output of ``flat_bytes``: which bytes are in words, where each word begins, and the word bytes up to there (with the total last)."""
    inside = ~_WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(data)]
    begins[heads] = inside[heads]
    place = np.flatnonzero(begins)
    so_far = np.cumsum(inside, dtype=np.int64)
    return inside, place, np.r_[so_far[place] - 1, so_far[-1:]] if len(data) else np.zeros(1, np.int64)


def word_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of ``byte_words`` for a whole column end to end, and where each row's words start (with the total last)."""
    data, starts = flat_bytes(texts)
    inside, place, offsets = word_places(data, starts)
    letters = _ASCII_LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.large_binary(), len(place), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(place, starts)
