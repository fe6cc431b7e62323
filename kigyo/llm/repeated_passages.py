"""Removal of passages that occur more than once, byte for byte, in one document or across documents.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else.  All suffixes of a corpus are too many to sort, so the work
follows a difference cover: positions are sampled so that any two equal strings
of ``length`` bytes hold a sampled position at the same offset.  Here the
sample is chosen by content (the smallest hashed gram in each string), which
needs one position in about a hundred bytes.

1. Strings that share their sampled position form a range of neighbours.  Each
   range has two names: its core (bytes within all of its strings) and its cover
   (all bytes that they span).
2. Ranges with equal names meet.  A core that occurs once proves that none of
   the strings is repeated; a cover that occurs twice proves that all are.
3. Only ranges that are neither are split, named anew and compared again, down
   to single strings.  Of equal covers one range is enough for that.

Every step groups 64-bit names.  They are counted before the shuffle, and then
joined with the ranges that have them; where a third of all ranges share a name,
Spark can split that join, as each name has one count.

Passages can also be measured in words.  Those that reach ``length`` bytes are
found as above; the others, few if ``length`` is well chosen, are each named.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.llm.rolling import RollingHash
from kigyo.llm.text import flat_bytes, slices, word_places
from kigyo.session import cut_lineage, remove_table, write_table

#: Bytes hashed in one step.
STEP = 2_000_000
#: Strings in each part of a range that is split for the first time.
BLOCK = 16
_RANGE = "key long, key2 int, part long, start long, stop long, core long, cover long"
_POSITION = np.uint64(0xFFFFFFFF)


def _named(keys: dict[str, np.ndarray], core: np.ndarray, cover: np.ndarray) -> pa.RecordBatch:
    columns = keys | {"core": core.view(np.int64), "cover": cover.view(np.int64)}
    return pa.record_batch([pa.array(x) for x in columns.values()], list(columns))


def _shape(offset: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Keeps the covers of ranges apart that differ in length or in where they stand around their core."""
    return (offset.astype(np.uint64) << np.uint64(32) | strings.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[: n - width + 1], so_far[width - 1 : n])


def _ranges(data: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, stop, core and cover of each range of strings that share their sampled position."""
    gram = length // 2
    hashes = RollingHash(data)
    grams = hashes.all(gram)
    place = np.arange(len(grams), dtype=np.uint64)
    sampled = (_window_minimum(grams & ~_POSITION | place, length - gram + 1) & _POSITION).astype(np.int64)
    sampled[row[: len(sampled)] != row[length - 1 :]] = -1
    start = np.flatnonzero(np.r_[True, sampled[1:] != sampled[:-1]])
    stop = np.r_[start[1:], len(sampled)]
    inside = sampled[start] >= 0
    start, stop = start[inside], stop[inside]
    at = sampled[start]
    return start, stop, at, grams[at], hashes.of(start, stop + length - 1) ^ _shape(at - start, stop - start)


def _sample(length: int):
    """Ranges of all texts; ``start`` to ``stop`` are where their strings start, ``part`` the sampled position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                data, starts = flat_bytes(piece.column("text"))
                row = np.repeat(np.arange(piece.num_rows), np.diff(starts))
                keys = [piece.column(x).to_numpy(zero_copy_only=False) for x in ("key", "key2")]
                for at in range(0, len(data) - length + 1, STEP):
                    end = at + STEP + length - 1
                    start, stop, sampled, core, cover = _ranges(data[at:end], row[at:end], length)
                    mine = row[start + at]
                    base = at - starts[mine]
                    yield _named(
                        {"key": keys[0][mine], "key2": keys[1][mine], "part": sampled + base, "start": start + base,
                         "stop": stop + base}, core, cover)

    return run


def _split(length: int, block: int):
    """Split the ranges of each excerpt into blocks of strings, counted from the sampled position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "excerpt", STEP):
                columns = {x: piece.column(x).to_numpy(zero_copy_only=False) for x in ("key", "key2", "part", "start", "stop", "begin")}
                data, place = flat_bytes(piece.column("excerpt"))
                hashes = RollingHash(data)
                first = (columns["start"] - columns["part"]) // block
                count = (columns["stop"] - 1 - columns["part"]) // block - first + 1
                row = np.repeat(np.arange(len(count)), count)
                number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
                whole = columns["part"][row] + number * block
                start = np.maximum(whole, columns["start"][row])
                stop = np.minimum(whole + block, columns["stop"][row])
                shift = place[row] - columns["begin"][row]
                core = hashes.of(whole + block - 1 + shift, whole + length + shift)
                cover = hashes.of(start + shift, stop + length - 1 + shift)
                if block > 1:
                    cover = cover ^ _shape(start - whole, stop - start)
                yield _named(
                    {"key": columns["key"][row], "key2": columns["key2"][row], "part": columns["part"][row],
                     "start": start, "stop": stop}, core, cover)

    return run


def _compare(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges whose strings are all repeated; and one of each cover that is still open.

    Each step is stored before the next, so that the join by core has no other
    work in its tasks and Spark can split a core that very many ranges share.
    All ranges are dropped once those that share a core are known.
    """
    ranges, path = write_table(found)
    cores = cut_lineage(
        ranges.groupBy("core")
        .agg(F.count("*").alias("n"), (F.min("cover") == F.max("cover")).alias("alike"))
        .filter("n > 1").drop("n")
    )
    place = ["key", "key2", "part", "start", "stop"]
    met = cut_lineage(ranges.join(cores, "core").select(*place, "cover", "alike"))
    remove_table(ranges.sparkSession, path)
    mixed = met.filter("not alike")
    covers = mixed.groupBy("cover").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("one"))
    again = mixed.join(covers.filter("n > 1").select("cover"), "cover", "left_semi")
    return met.filter("alike").select(*place).unionByName(again.select(*place)), covers.select("one.*")


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Two keys from id and text: rows that repeat share them, and need not be told apart."""
    return docs.withColumns({"key": F.xxhash64(id_column, text_column), "key2": F.hash(text_column, id_column)})


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """All repeated strings as ranges of their starts (``start`` up to ``stop``), by document keys; ranges may overlap.

    ``texts`` has ``key``, ``key2`` and ``text``.
    """
    place = ["key", "key2", "part", "start", "stop"]
    texts = texts.filter(F.octet_length("text") >= length)
    wide, still_open = _compare(texts.mapInArrow(_sample(length), _RANGE))
    pieces = still_open.groupBy("key", "key2").agg(F.collect_list(F.struct("part", "start", "stop")).alias("pieces"))
    excerpt = F.expr(f"substring(bytes, int(start) + 1, int(stop - start) + {length - 1})")
    excerpts = cut_lineage(
        texts.join(pieces.hint("shuffle_hash"), ["key", "key2"])
        .select("key", "key2", F.encode("text", "UTF-8").alias("bytes"), F.inline("pieces"))
        .select(*place, F.col("start").alias("begin"), F.col("stop").alias("end"), excerpt.alias("excerpt"))
    )
    blocks, still_open = _compare(excerpts.mapInArrow(_split(length, BLOCK), _RANGE))
    inside = (F.col("start") >= F.col("begin")) & (F.col("stop") <= F.col("end"))
    narrow = excerpts.drop("start", "stop").join(still_open, ["key", "key2", "part"]).filter(inside)
    strings = cut_lineage(narrow.mapInArrow(_split(length, 1), _RANGE))
    twice = strings.groupBy("core").count().filter("count > 1")
    single = strings.join(twice, "core", "left_semi")
    return wide.unionByName(blocks).unionByName(single.select(*place)).select("key", "key2", "start", "stop")


def _short_passages(words: int, length: int):
    """Every passage of so many whole words that takes less than ``length`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                data, starts = flat_bytes(piece.column("text"))
                _, place, offsets = word_places(data, starts)
                start, stop = place[: len(place) - words + 1], (place + np.diff(offsets))[words - 1 :]
                row = np.searchsorted(starts, start, "right") - 1
                short = (stop - start < length) & (stop <= starts[row + 1])
                start, stop, row = start[short], stop[short], row[short]
                keys = [piece.column(x).to_numpy(zero_copy_only=False) for x in ("key", "key2")]
                bounds = np.searchsorted(start, np.arange(0, len(data) + STEP, STEP))
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    if a < b:
                        at, mine = i * STEP, row[a:b]
                        name = RollingHash(data[at : at + STEP + length]).of(start[a:b] - at, stop[a:b] - at)
                        columns = [keys[0][mine], keys[1][mine], start[a:b] - starts[mine], stop[a:b] - starts[mine], name.view(np.int64)]
                        yield pa.record_batch([pa.array(x) for x in columns], ["key", "key2", "start", "stop", "name"])

    return run


def repeated_short_passages(texts: DataFrame, words: int, length: int) -> DataFrame:
    """Where repeated passages of ``words`` words and less than ``length`` bytes start and stop, by document keys."""
    shape = "key long, key2 int, start long, stop long, name long"
    passages = cut_lineage(texts.mapInArrow(_short_passages(words, length), shape))
    twice = passages.groupBy("name").count().filter("count > 1")
    return passages.join(twice, "name", "left_semi").select("key", "key2", "start", "stop")


def _cut():
    """Column function that takes the spans out of a text and reports what is left."""

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data = (text or "").encode()
            removed = runs = 0
            kept = data
            if found is not None and len(found):
                found = np.sort(np.asarray(found, np.int64))
                start, stop = found >> 32, found & 0xFFFFFFFF
                reach = np.maximum.accumulate(stop)
                new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                start, stop = start[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]
                kept = b"".join(data[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(data)]))
                removed, runs = len(data) - len(kept), len(new)
            left = text if kept is data else kept.decode("utf-8", "ignore")
            rows.append((left, len(data), removed, runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return cut


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", report: str | None = "passages",
    words: int | None = None,
) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes taken out of its texts, and a struct ``report``.

    Strings are judged on the input, so all copies of a passage go, and matches
    never cross documents.  The report has ``n_bytes`` (of the input),
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of
    the remaining bytes).  Where a cut splits a character, its other bytes do
    not appear in the new text, but count as kept.  With ``words``, repeated
    passages of so many whole words go as well, however few bytes they take.

    A null text stays null and counts as empty.  Rows that repeat an id, or a
    whole row, are documents of their own.  All other columns pass unchanged,
    whatever their names, but one named like the report gives way to it; without
    ``report`` there is none.  An empty table gives an empty result.
    """
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    id_at, text_at = f"c{names.index(id_column)}", f"c{names.index(text_column)}"
    plain = _keyed(plain, id_at, text_at)
    texts = plain.select("key", "key2", F.col(text_at).alias("text"))
    spans = repeated_spans(texts, length).withColumn("stop", F.col("stop") + (length - 1))
    if words:
        spans = spans.unionByName(repeated_short_passages(texts, words, length))
    packed = F.shiftleft("start", 32).bitwiseOR(F.col("stop"))
    by_document = spans.groupBy("key", "key2").agg(F.collect_set(packed).alias("spans"))
    result = plain.join(by_document.hint("shuffle_hash"), ["key", "key2"], "left").withColumn(
        "cut", _cut()(text_at, "spans")
    )
    columns = [
        F.col("cut.text" if f"c{i}" == text_at else f"c{i}").alias(name) for i, name in enumerate(names) if name != report
    ]
    if report:
        columns.append(F.struct(*(f"cut.{x}" for x in ("n_bytes", "n_removed", "n_spans", "kept_sha256"))).alias(report))
    return result.select(*columns)
