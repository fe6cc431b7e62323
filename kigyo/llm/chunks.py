"""Fast exact encoding of whole texts with byte-level BPE vocabularies.

These vocabularies split a text by a pattern and encode each match by itself.
``ChunkEncoder`` cuts texts at places where every such pattern cuts (before a
space that starts a word, around line breaks, before a full stop or comma after
a letter), encodes each distinct chunk once, and puts the ids together again
with array operations.  The result is that of encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from kigyo.llm.text import flat_bytes, slices

#: Bytes of text encoded in one step.
STEP = 6_000_000
#: About how many chunks have their ids kept for later texts. A million take some 250 MB in each Python worker.
KEPT_CHUNKS = 250_000
#: White space outside ASCII, in UTF-8. It can merge with spaces beside it, so texts that hold any are not cut.
_RARE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LETTER = np.isin(_BYTE, np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
_STOP = np.isin(_BYTE, np.frombuffer(b".,;:!?", np.uint8))


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks start. Of a run of white space before a word, the last character stands apart, as the patterns have it."""
    space = _SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1] | ~space[1:] & space[:-1] & (data[:-1] != 32) | _STOP[data[1:]] & _LETTER[data[:-1]]
    cut[:-1] |= space[:-1] & ~space[1:]
    # The last white space of a text is not followed by a word of the next one.
    ends = starts[1:][(starts[1:] > starts[:-1])]
    last = ends - 1
    trailing = last[space[last] & (last > 0)]
    cut[trailing] = ~space[trailing - 1]
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    for found in _RARE_SPACE.finditer(data):
        row = int(np.searchsorted(starts, found.start(), "right")) - 1
        cut[starts[row] + 1 : starts[row + 1]] = False
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes columns of texts by way of ``encode``, which returns the ids of each text in a list as 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kept: int = KEPT_CHUNKS) -> None:
        self._encode, self._kept = encode, kept
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"_encode": self._encode, "_kept": self._kept, "_known": {}}

    def _ids(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk as 32-bit integers. The first chunks seen, so nearly all common ones, are kept."""
        known = self._known
        new = [x for x in chunks if x not in known]
        found = dict(zip(new, self._encode([x.decode() for x in new])))
        if len(known) < self._kept:
            known.update(found)
            return [known[x] for x in chunks]
        return [known[x] if x in known else found[x] for x in chunks]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (with the total last). Nulls have none."""
        data, starts = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        cuts = _cuts(data, starts)
        ends = np.r_[cuts, len(data)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = chunks.dictionary_encode()
        code = coded.indices.to_numpy()
        ids = self._ids(coded.dictionary.to_pylist())
        # A text is under 2 GB, so 32 bits hold every place.
        size = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        first = np.cumsum(size, dtype=np.int32) - size
        count = size[code]
        place = np.cumsum(count, dtype=np.int32)
        at = np.repeat(first[code] - (place - count), count)
        at += np.arange(place[-1], dtype=np.int32)
        out = np.frombuffer(b"".join(ids), np.uint32)[at]
        return out, np.r_[0, place][np.searchsorted(cuts, starts)]


def encoded_documents(
    batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder, end_id: int | None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches with the ids of their ``text`` column end to end, each text closed by ``end_id``."""
    for batch in batches:
        for piece in slices(batch, "text", STEP):
            ids, starts = encoder(piece.column("text"))
            if end_id is not None:
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
            yield piece, ids, starts


class LibraryEncoder:
    """Ids of texts by a tokenizer file of the ``tokenizers`` library; special tokens' strings are ordinary text."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True

    def __getstate__(self) -> str:
        return self._tokenizer.to_str()

    def __setstate__(self, stored: str) -> None:
        import os

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self._tokenizer = Tokenizer.from_str(stored)
        self._tokenizer.encode_special_tokens = True

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        found = self._tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)  # quicker than one call for each
        ids = np.array(found.ids, np.uint32).tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts)))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]
