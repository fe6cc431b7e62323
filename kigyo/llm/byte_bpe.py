"""Byte-level BPE in linear time, from a file of ranked tokens.

A piece is encoded from left to right: take the longest token that matches and
keep it if it can stand beside the token before it; else try its next shorter
prefix, or step back.  Two tokens can stand side by side when the merges of
their joined bytes would not have crossed the border between them.  That answer
is remembered for each pair.  The result is exactly that of applying all merges
in the order of their ranks.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.llm.chunks import ChunkEncoder, encoded_documents

#: How texts are split before encoding: English contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (a base64 token and its rank in each line), by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


class BytePairEncoder:
    """Encodes and decodes texts by ranked byte tokens; ids are ranks."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT) -> None:
        self._rank = {token: i for i, token in enumerate(tokens)}
        halves = [self._halves(token) for token in tokens]
        self.__setstate__((tokens, split, halves))

    def __getstate__(self) -> tuple:
        return self.tokens, self._split, self._half

    def __setstate__(self, state: tuple) -> None:
        import ahocorasick
        import regex

        self.tokens, self._split, self._half = state
        self._rank = {token: i for i, token in enumerate(self.tokens)}
        self._pieces = regex.compile(self._split).findall
        self._size = [len(token) for token in self.tokens]
        self._shorter = [self._longest_prefix(token) for token in self.tokens]
        self._matches = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self._matches.add_word(token.decode("latin-1"), i)
        self._matches.make_automaton()
        self._fits = lru_cache(maxsize=200_000)(self._can_follow)

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes."""
        own = self._rank[token]
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self._rank.get(a + b, own) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least >= own:
                raise ValueError(f"no merge of lower rank leads to the token {token!r}")
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self._rank[parts[0]], self._rank[parts[1]]) if len(parts) == 2 else None

    def _longest_prefix(self, token: bytes) -> int | None:
        return next((self._rank[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self._rank), None)

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether the border between two tokens outlasts all merges of their bytes.

        Undo the merges that made the two sides, latest first, and look at the
        tokens that then touch the border: a merge across it of lower rank than
        the one undone would have come first.
        """
        before = len(self.tokens)
        while True:
            across = self._rank.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            left_parts, right_parts = self._half[left], self._half[right]
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or left_parts is not None and left > right:
                before, left = left, left_parts[1]
            else:  # of equal ranks the left one merges first
                before, right = right + 1, right_parts[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self._rank.get(piece)
        if whole is not None:
            return [whole]
        size, shorter, fits, n = self._size, self._shorter, self._fits, len(piece)
        longest = [0] * n
        for end, token in self._matches.iter(piece.decode("latin-1")):
            longest[end + 1 - size[token]] = token  # of one start, longer matches come later
        usable = bytearray(b"\1" * (n + 1))
        out: list[int] = []
        at, token = 0, longest[0]
        while at < n:
            end = at + size[token]
            if usable[end] and (not out or fits(out[-1], token)):
                out.append(token)
                at = end
                if at < n:
                    token = longest[at]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                usable[at] = 0
                token = out.pop()
                at -= size[token]
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        pieces, encode = self._pieces, self.encode_piece
        return [array("I", [i for piece in pieces(text) for i in encode(piece.encode())]).tobytes() for text in texts]


def encode_documents(
    docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``ids``, its token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Special tokens' strings are ordinary
    text. Rows that repeat are encoded each; other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ChunkEncoder(BytePairEncoder(read_ranks(rank_file))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, ids, starts in encoded_documents(batches, encoder.value, end_id=None):
            rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.record_batch([piece.column("id"), pa.array(rows, pa.binary())], ["id", "ids"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(run, f"id {kind}, ids binary").withColumnsRenamed({"id": id_column})


def decode_digest(encoded: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """Count and SHA-256 of each document's ``ids``, and SHA-256 of the bytes that they decode to."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ids = ids.as_buffer()
                ranks = np.frombuffer(ids, "<u4")
                text = b"".join(map(tokens.value.__getitem__, ranks.tolist()))
                rows.append((len(ranks), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
            counts, coded, decoded = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]
            yield pa.record_batch(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    plain = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnsRenamed({"id": id_column})
