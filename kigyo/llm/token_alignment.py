"""Which tokens of two tokenizers cover the same bytes, document by document and over a whole corpus.

Tokens of both sides end at some common byte offsets.  Those offsets cut a text
into groups, and every token of one side is linked to every token of the other
in its group.  Counting the documents in which two ids are linked gives a table
for carrying ids, embeddings or scores from one vocabulary to the other.

Common offsets are found by galloping: each end of the shorter list is searched
in the longer one, first in steps that double, then by halves, and all ends
take each step together.  A text is first cut before spaces that follow a word,
where tokens of both sides always end, so equal cuts are encoded and aligned once
in each step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.llm.byte_bpe import SPLIT, read_ranks
from kigyo.llm.text import flat_bytes, slices
from kigyo.session import write_table

#: Bytes of text aligned in one step.
STEP = 4_000_000
#: Most id pairs whose counts are sent to every task (17 bytes each); the others are joined.
FREQUENT_PAIRS = 1 << 19
#: Distinct id pairs that a task counts before it hands them on.
HELD_PAIRS = 1 << 21
#: The last byte of white space outside ASCII is no end of a word.
_RARE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def common_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places of the numbers that two ascending lists share, in each list; ``a`` should be the shorter one.

    No number of ``a`` may be found before its place ``low`` in ``b``.
    """
    low = np.zeros(len(a), np.int64) + low
    if not len(b):
        return low[:0], low[:0]
    last, step, moving = len(b) - 1, 1, np.arange(len(a))
    width = np.ones(len(a), np.int64)
    while len(moving):
        moving = moving[b[np.minimum(low[moving] + step, last)] < a[moving]]
        moving = moving[low[moving] + step <= last]
        low[moving] += step
        step *= 2
        width[moving] = step
    high = np.minimum(low + width, last)
    moving = np.flatnonzero(low < high)
    while len(moving):
        middle = (low[moving] + high[moving]) // 2
        before = b[middle] < a[moving]
        low[moving] = np.where(before, middle + 1, low[moving])
        high[moving] = np.where(before, high[moving], middle)
        moving = moving[low[moving] < high[moving]]
    found = np.flatnonzero(b[low] == a)
    return found, low[found]


class Aligner:
    """Aligns a byte-level BPE vocabulary (A) with a sentence-piece model (B) that puts a space before each text."""

    def __init__(self, a_file: str, b_file: str) -> None:
        with open(b_file, "rb") as model:
            self.__setstate__((read_ranks(a_file), model.read()))

    def __getstate__(self) -> tuple:
        return self.a_tokens, self._model

    def __setstate__(self, state: tuple) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.a_tokens, self._model = state
        ranks = {token: i for i, token in enumerate(self.a_tokens)}
        self._encode_a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._pieces = SentencePieceProcessor(model_proto=self._model)
        names = [self._pieces.id_to_piece(i) for i in range(len(self._pieces))]
        self.b_tokens = [
            bytes([int(name[3:5], 16)]) if self._pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self._cuttable = not any(re.search("[^▁]▁", name) for name in names)
        self.a_size, self.b_size = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_tokens, self.b_tokens))
        numbers = [f"{i}{end}" for i in range(max(len(ranks), len(names))) for end in ",|;"]
        self.numbers = pa.array(numbers, pa.large_binary())

    def cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where to cut texts that lie end to end: before a space after a word, unless it ends its text."""
        cut = np.zeros(len(data), bool)
        if self._cuttable:
            cut[1:] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] != 127)
            for found in _RARE_SPACE.finditer(data):
                cut[found.end() : found.end() + 1] = False
            cut[starts[1:][starts[1:] > 0] - 1] = False
        cut[starts[:-1][starts[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, list[list[int]]]:
        """Ids of A of all chunks end to end, and those of B of each. All chunks but the last of a text end with a word.

        White space at the end of a chunk would join that of the next one, so
        such chunks must come last.
        """
        words = next((i for i, text in enumerate(chunks) if text[-1].isspace()), len(chunks))
        a = chain(self._encode_a("".join(chunks[:words])), *map(self._encode_a, chunks[words:]))
        return np.fromiter(a, np.int64), self._pieces.encode([text[1:] for text in chunks], num_threads=1) if chunks else []


class _Step:
    """The alignment of some texts: that of each distinct chunk, and which chunks each text has."""

    def __init__(self, aligner: Aligner, texts: pa.Array) -> None:
        data, starts = flat_bytes(texts)
        some = np.diff(starts) > 0
        data = np.insert(data, starts[:-1][some], np.uint8(32))  # both tokenizers read a space before a text
        starts = starts + np.r_[0, np.cumsum(some)]
        cuts = aligner.cuts(data, starts)
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(cuts), [None, pa.py_buffer(np.r_[cuts, len(data)]), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        order = sorted(range(len(distinct)), key=lambda i: distinct[i][-1].isspace())
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        #: Chunk of each place in the texts, and the first place of each text (with the total last).
        self.code, self.first = place[chunks.indices.to_numpy()], np.searchsorted(cuts, starts)
        self._align(aligner, [distinct[i] for i in order])
        #: Texts that have tokens on both sides.
        self.whole = (self.totals(self.broken) == 0) & (np.diff(self.first) > 0)

    def _align(self, aligner: Aligner, chunks: list[str]) -> None:
        a, b_lists = aligner.encode(chunks)
        token, data = aligner.b_tokens.__getitem__, [text.encode() for text in chunks]
        same = np.fromiter((b"".join(map(token, ids)) == x for x, ids in zip(data, b_lists)), bool, len(data))
        #: Chunks that B does not give back. A byte-level vocabulary gives back every text.
        self.broken = ~same
        size = np.fromiter(map(len, data), np.int64, len(data))
        a_chunk = np.searchsorted(np.cumsum(size), np.cumsum(aligner.a_size[a]))
        a, a_chunk = a[same[a_chunk]], a_chunk[same[a_chunk]]
        n_b = np.fromiter(map(len, b_lists), np.int64, len(data)) * same
        b = np.fromiter((i for ids, good in zip(b_lists, same) if good for i in ids), np.int64, n_b.sum())
        b_chunk = np.repeat(np.arange(len(data)), n_b)
        n_a = np.bincount(a_chunk, minlength=len(data))

        ends, sides = [np.cumsum(aligner.a_size[a]), np.cumsum(aligner.b_size[b])], [(a_chunk, n_a), (b_chunk, n_b)]
        short = int(len(b) < len(a))
        count = sides[1 - short][1]
        found = common_ends(ends[short], ends[1 - short], (np.cumsum(count) - count)[sides[short][0]])
        a_last, b_last = found[::-1] if short else found
        a_count, b_count = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        group_chunk, links = a_chunk[a_last], a_count * b_count
        n_links = np.bincount(group_chunk, links, len(data)).astype(np.int64)
        self.counts = n_a, n_b, np.bincount(group_chunk, minlength=len(data)), n_links

        # In each group stand the ids of A, then those of B, each with the sign after it.
        written = np.empty(len(a) + len(b), np.int64)
        a_sign, b_sign = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_sign[a_last], b_sign[b_last] = 1, 2
        written[np.arange(len(a)) + np.repeat(b_last + 1 - b_count, a_count)] = 3 * a + a_sign
        written[np.arange(len(b)) + np.repeat(a_last + 1, b_count)] = 3 * b + b_sign
        text, ends = flat_bytes(aligner.numbers.take(pa.array(written)))
        ends = ends[np.r_[0, np.cumsum(n_a + n_b)]]
        self.groups = pa.Array.from_buffers(pa.large_binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(text)])

        within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        width = np.repeat(b_count, links)
        left = np.repeat(a_last + 1 - a_count, links) + within // width
        right = np.repeat(b_last + 1 - b_count, links) + within % width
        #: The pair of each link of each chunk, and the number of links of each chunk.
        self.pairs, self.size = a[left] * len(aligner.b_tokens) + b[right], n_links

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum for each text of a value of each distinct chunk."""
        return np.diff(np.r_[0, np.cumsum(values[self.code], dtype=np.int64)][self.first])

    def pairs_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and place in ``pairs`` of each link of each text with tokens; ``chosen`` marks the pairs to return."""
        kept = np.r_[0, np.cumsum(chosen)]
        first = np.cumsum(self.size) - self.size
        some = kept[first + self.size] - kept[first]
        text = np.repeat(np.arange(len(self.whole)), np.diff(self.first))
        used = self.whole[text] & (some[self.code] > 0)
        text, code = text[used], self.code[used]
        count = some[code]
        at = np.arange(count.sum()) + np.repeat(kept[first[code]] - (np.cumsum(count) - count), count)
        return np.repeat(text, count), np.flatnonzero(chosen)[at]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[heads], np.add.reduceat(values[order], heads) if len(heads) else values[:0]


def linked_ids(docs: DataFrame, a_file: str, b_file: str, text_column: str = "text") -> DataFrame:
    """Every pair of linked ids: ``a``, ``b``, ``documents`` (how many hold it linked) and ``best``.

    ``best`` marks the pairs with the most documents of all pairs of their
    ``a``, ties included.  Each row of ``docs`` is a document; null and empty
    texts, and those that a tokenizer does not give back byte for byte, link
    nothing.
    """
    aligner = Aligner(a_file, b_file)
    base, shared = len(aligner.b_tokens), docs.sparkSession.sparkContext.broadcast(aligner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            parts = [held, *waiting]
            waiting.clear()
            return _summed(*(np.concatenate([part[i] for part in parts]) for i in (0, 1)))

        for batch in batches:
            for piece in slices(batch, "text", STEP):
                step = _Step(shared.value, piece.column("text"))
                text, at = step.pairs_of(np.ones(len(step.pairs), bool))
                distinct, code = np.unique(step.pairs, return_inverse=True)
                once = np.unique(text * max(len(distinct), 1) + code[at]) % max(len(distinct), 1)
                count = np.bincount(once, minlength=len(distinct))
                waiting.append((distinct[count > 0], count[count > 0]))
                if sum(len(part[0]) for part in waiting) > HELD_PAIRS:
                    held = merged()
                    if len(held[0]) > HELD_PAIRS:
                        yield pa.record_batch([pa.array(x) for x in held], ["pair", "n"])
                        held = (held[0][:0], held[1][:0])
        yield pa.record_batch([pa.array(x) for x in merged()], ["pair", "n"])

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "pair long, n long")
    pairs = counted.groupBy("pair").agg(F.sum("n").alias("documents"))
    of_a = Window.partitionBy("a")  # at most one row for each id of B
    return pairs.select(
        F.expr(f"pair div {base}").alias("a"), (F.col("pair") % base).alias("b"), "documents"
    ).withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def _frequent(pairs: DataFrame, most: int) -> tuple[int, pa.Table]:
    """The pairs held by at least so many documents, a power of two, that there are at most ``most`` of them."""
    level = F.floor(F.log2("documents")).cast("int")
    sizes = pairs.groupBy(level.alias("level")).count().collect()  # at most 64 rows
    least, total = 64, 0
    for row in sorted(sizes, reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    chosen = pairs.filter(level >= least).select("pair", "documents", "best")
    return least, chosen.toArrow().sort_by("pair")


def align_documents(
    docs: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id", text_column: str = "text",
    hashed: bool = False, most_frequent: int = FREQUENT_PAIRS,
) -> DataFrame:
    """One row per document: its token groups under both vocabularies, and how usual its links are in the corpus.

    ``a_file`` has the ranked tokens of a byte-level BPE vocabulary, which reads
    each text with a space before it, and ``b_file`` a sentence-piece model, which adds that space.
    Columns beside the id: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links that are the most usual of their A id),
    ``count_sum`` (documents that hold each link's pair, summed over links) and
    ``groups``: ids as ``a1,a2|b1;a3|b2``, or the SHA-256 of that in hex if
    ``hashed``.

    Null and empty texts, and those that a tokenizer does not give back byte
    for byte, have zeros and empty ``groups``.  Repeated rows and null ids stay,
    and each row counts as a document.  Other columns are ignored.

    Counts of at most ``most_frequent`` pairs go to every task; links of rarer
    pairs are joined with the others.
    """
    spark = docs.sparkSession
    pairs, _ = write_table(linked_ids(docs, a_file, b_file, text_column))
    aligner = Aligner(a_file, b_file)
    pairs = pairs.withColumn("pair", F.col("a") * len(aligner.b_tokens) + F.col("b"))
    least, table = _frequent(pairs, most_frequent)
    columns = [table.column(name).to_numpy() for name in ("pair", "documents", "best")]
    shared = spark.sparkContext.broadcast((aligner, *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, frequent, documents, best = shared.value
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                step = _Step(aligner, piece.column("text"))
                at = np.searchsorted(frequent, step.pairs)
                known = np.r_[frequent, -1][at] == step.pairs
                chunk = np.repeat(np.arange(len(step.size)), step.size)
                sums = [
                    np.bincount(chunk, np.where(known, np.r_[values, 0][at], 0), len(step.size)).astype(np.int64)
                    for values in (best, documents)
                ]
                totals = [np.where(step.whole, step.totals(x), 0) for x in (*step.counts, *sums)]
                joined, ends = flat_bytes(step.groups.take(pa.array(step.code)))
                groups = [
                    joined[ends[i] : ends[j] - 1].tobytes() if whole else b""
                    for i, j, whole in zip(step.first, step.first[1:], step.whole)
                ]
                if hashed:
                    groups = [text and hashlib.sha256(text).hexdigest().encode() for text in groups]
                text, place = step.pairs_of(~known)
                rows = np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32)
                rare = pa.ListArray.from_arrays(rows, pa.array(step.pairs[place]))
                yield pa.record_batch(
                    [piece.column("id"), *map(pa.array, totals), pa.array(groups, pa.binary()).cast(pa.string()), rare],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"],
                )

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    found = plain.mapInArrow(run, f"id {kind}, {numbers}, groups string, rare array<long>")
    found, _ = write_table(found.withColumn("row", F.monotonically_increasing_id()))
    rare = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
    others = pairs.filter(F.floor(F.log2("documents")) < least).select("pair", "documents", "best")
    added = rare.join(others, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
        F.sum(F.col("links") * F.col("documents")).alias("more_count"),
    )
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups",
    )
