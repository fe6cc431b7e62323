"""Which words are spellings of which, over a whole corpus.

Two words are near if one inserted, deleted or replaced character turns one into
the other: their common prefix and common suffix together reach the longer
length less one.  Such words share their first or their last half, so only words
with an equal half are compared, as matrices of padded code points, one pair of
blocks at a time.  A half that very many words share is dealt into more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.session import remove_table, write_table

#: Runs of Latin letters.
WORD = "[A-Za-zÀ-ÿ]+"
#: Words of one block.
BLOCK = 2048
#: Code points compared at once.
CELLS = 8_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, _UPPER, _LOWER)


def count_words(docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Words of at least ``least_length`` letters with how often they occur (``n``), if that is ``least_count`` times."""
    words = docs.select(F.explode(F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.filter(F.length("word") >= least_length).groupBy(lower_ascii(F.col("word")).alias("word"))
    return counted.agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _codes(words: list[str], width: int, backwards: bool) -> np.ndarray:
    """A row of code points for each word, filled up with zeros at the end, or at the start if read backwards."""
    filled = "".join(word.rjust(width, "\0") if backwards else word.ljust(width, "\0") for word in words)
    codes = np.frombuffer(filled.encode("utf-32-le"), np.uint32).reshape(len(words), width)
    return codes[:, ::-1] if backwards else codes


def _near(a: list[str], b: list[str], longer: int, suffix: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two lists, each pair once over the groups by first and by last half."""
    sides = [(_codes(a, longer, back), _codes(b, longer, back)) for back in (False, True)]
    kind = np.min_scalar_type(max(int(side.max(initial=0)) for side in sides[0]))
    sides = [tuple(np.ascontiguousarray(side.astype(kind).T) for side in pair) for pair in sides]
    found = [np.zeros((2, 0), np.int64)]
    strip = max(1, CELLS // max(1, len(b)))
    for start in range(0, len(a), strip):
        lengths = []
        for left, right in sides:
            left = left[:, start : start + strip]
            same = np.ones((left.shape[1], len(b)), bool)
            length = np.zeros(same.shape, np.min_scalar_type(2 * longer))
            for x, y in zip(left, right):
                same &= x[:, None] == y
                if not same.any():
                    break
                length += same
            lengths.append(length)
        prefix, end = lengths
        by_half = prefix < longer // 2 if suffix else prefix >= longer // 2
        close = (prefix + end >= longer - 1) & (prefix < longer) & by_half
        found.append(np.array(np.nonzero(close)) + [[start], [0]])
    return tuple(np.concatenate(found, axis=1))


def _compare(words: list[str], counts: np.ndarray, first: np.ndarray, one_block: bool, longer: int, suffix: bool) -> tuple:
    """For each word with near ones: its place, how many they are, and the place of the one that occurs most."""
    long = np.fromiter((len(word) == longer for word in words), bool, len(words))
    # Of two words one at least has the longer length; others meet where that length is shorter.
    if one_block:
        tasks = [(long, long, False), (long, ~long, True)]
    else:
        tasks = [(first & long, ~first, True), (first & ~long, ~first & long, True)]
    pairs = []
    for left, right, mirrored in tasks:
        left, right = np.flatnonzero(left), np.flatnonzero(right)
        if len(left) and len(right):
            i, j = _near([words[x] for x in left], [words[x] for x in right], longer, suffix)
            pairs += [(left[i], right[j]), (right[j], left[i])][: 1 + mirrored]
    if not pairs:
        return (np.zeros(0, np.int64),) * 3
    word, other = (np.concatenate(side) for side in zip(*pairs))
    rank = np.empty(len(words), np.int64)
    by_rank = np.array(sorted(range(len(words)), key=lambda x: (-counts[x], words[x])), np.int64)
    rank[by_rank] = np.arange(len(words))
    order = np.lexsort((rank[other], word))
    word, other = word[order], other[order]
    heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
    return word[heads], np.diff(np.r_[heads, len(word)]), other[heads]


def _near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (a struct that is least for the near word that occurs most) of words with near ones."""
    half = F.expr("longer div 2")
    keyed = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    halves = F.array(
        F.struct(F.lit(False).alias("suffix"), F.xxhash64(F.substring("word", F.lit(1), half)).alias("half")),
        F.struct(F.lit(True).alias("suffix"), F.xxhash64(F.substring("word", -half, half)).alias("half")),
    )
    keyed = keyed.select("word", "n", "longer", F.inline(halves))
    group = ["longer", "suffix", "half"]
    large = keyed.groupBy(group).count().filter(F.col("count") > BLOCK)
    large = large.select(*group, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = keyed.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word", F.lit(7)), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    tiles = dealt.groupBy(*group, *tile).agg(F.collect_list(F.struct("word", "n", "block")).alias("words"))
    tiles = tiles.filter(F.size("words") > 1).select("longer", "suffix", "low", "high", "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists = [], batch.column("words")
            keys = zip(*(batch.column(name).to_pylist() for name in ("longer", "suffix", "low", "high")))
            for i, (longer, suffix, low, high) in enumerate(keys):
                held = lists[i].values
                names, counts = held.field("word").to_pylist(), held.field("n").to_numpy()
                first = held.field("block").to_numpy() == low
                word, near, best = _compare(names, counts, first, low == high, longer, suffix)
                rows += zip([names[x] for x in word], near.tolist(), counts[best].tolist(), [names[x] for x in best])
            columns = zip(*rows) if rows else ((),) * 4
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["word", "near", "most", "form"])

    found = tiles.mapInArrow(run, "word string, near long, most long, form string")
    best = F.min(F.struct((-F.col("most")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best)


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms. Each round doubles how far it has been followed.

    A form occurs more often than its word by a fixed factor, so chains are
    short and have no cycles.
    """
    chain, path = write_table(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = chain.join(further, "root", "left")
        new, new_path = write_table(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        remove_table(forms.sparkSession, path)
        chain, path = new.drop("moved"), new_path
        if not new.filter("moved").head(1):
            return forms.join(chain, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3, least_ratio: int = 2
) -> DataFrame:
    """Every frequent word of the texts with the spelling that it is a variant of.

    Words are runs of Latin letters with A-Z in lower case, of at least
    ``least_length`` letters, that occur at least ``least_count`` times (``n``).
    A word's ``form`` is its near word that occurs most, ties to the first in
    code-point order, if that occurs at least ``least_ratio`` times as often;
    else it is null.  ``root`` is the last form of the chain, the word itself if
    it has none.  ``n_near`` counts the near words, and ``form_n`` is the
    form's ``n``.

    Null and empty texts have no words; words of any length are compared whole.
    Other columns are ignored, and without words the result is empty.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be at least 2")
    words, _ = write_table(count_words(docs, text_column, least_length, least_count))
    found = words.join(_near_words(words), "word", "left")
    often = -F.col("best.less") >= least_ratio * F.col("n")
    forms, _ = write_table(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n"),
    ))
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
