"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

Word counts cover every training text.  The recurrent network reads every
training document once, a part of them in each round: tasks train copies of the
network side by side, and their mean begins the next round.  The network tells apart the most common words and, for
all others, classes of similar spelling; within such a class a word has its
smoothed frequency.  Scores are therefore those of a proper model of all words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.llm.recurrent import RecurrentModel
from kigyo.llm.text import slices, word_column
from kigyo.session import cut_lineage, remove_table, write_table

#: The token that ends each text; no word can equal it.
END = b"\n"
#: Words the network tells apart; classes of spelling for the others; most common words whose counts all tasks hold.
WORDS, SPELLINGS, COMMON = 4096, 32, 200_000
#: Rounds of training, which share the documents out by id; tokens that one copy of the network learns from in a round.
ROUNDS, COPY_TOKENS = 16, 500_000
STEP, SCORED_TOKENS = 6_000_000, 2_000_000
BLOCKS = 64


@dataclass
class Vocabulary:
    """What a task needs to turn words into tokens and counts."""

    words: pa.Array
    counts: np.ndarray
    spelling_totals: np.ndarray
    network: RecurrentModel

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Token and place in ``words`` (-1 if rarer) of each word and end, where each text starts, and the words themselves."""
        words, starts = word_column(texts)
        coded = words.dictionary_encode()
        distinct = pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_binary())])
        place = pc.fill_null(pc.index_in(distinct, self.words), -1).to_numpy().astype(np.int64)
        head = min(WORDS, len(self.words))
        endings = pc.binary_slice(distinct, -3).dictionary_encode()
        spelling = np.array([zlib.crc32(ending) % SPELLINGS for ending in endings.dictionary.to_pylist()])[endings.indices.to_numpy()]
        token = np.where((place >= 0) & (place < head), place, head + spelling)
        each = np.insert(coded.indices.to_numpy(), starts[1:], len(distinct) - 1)
        return token[each], place[each], starts + np.arange(len(starts)), words


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` of the ``text`` column; each row, null or not, has one end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                found = word_column(piece.column("text"))[0].value_counts()
                words = pa.concat_arrays([found.field("values").cast(pa.binary()), pa.array([END], pa.binary())])
                yield pa.record_batch([words, pa.concat_arrays([found.field("counts"), pa.array([piece.num_rows])])], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spelling(word: str) -> F.Column:
    """The spelling class of a word column, as ``Vocabulary.read`` has it."""
    return F.crc32(F.expr(f"substring({word}, greatest(octet_length({word}) - 2, 1), 3)")) % SPELLINGS


def _train(texts: DataFrame, vocabulary: Vocabulary, copies: int, rate: float) -> RecurrentModel:
    """Train copies of the network on parts of ``texts`` and return their mean, weighted by tokens."""
    sent: Broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)
    names = list(vocabulary.network.weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = sent.value, 0
        start = known.network.weights
        network = RecurrentModel(known.network.first, {k: v.copy() for k, v in start.items()})
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                tokens, _, starts, _ = known.read(piece.column("text"))
                network.train(tokens, starts, rate)
                total += len(tokens)
        if total:
            flat = np.concatenate([network.weights[k].ravel() for k in names])
            parts = [x.tobytes() for x in np.array_split(flat, BLOCKS)]
            yield pa.record_batch([pa.array(range(BLOCKS), pa.int32()), pa.array([total] * BLOCKS), pa.array(parts, pa.binary())], ["block", "n", "part"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for block, n, part in zip(*(column.to_pylist() for column in batch.columns)):
                weight, total = sums.get(block, (0, 0.0))
                sums[block] = weight + n, total + n * np.frombuffer(part, np.float32).astype(np.float64)
        rows = [(block, weight, (total / weight).astype(np.float32).tobytes()) for block, (weight, total) in sums.items()]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int64(), pa.binary()))], ["block", "n", "part"])

    shape = "block int, n long, part binary"
    trained = texts.repartition(copies).mapInArrow(learn, shape)
    rows = sorted(trained.repartition("block").mapInArrow(mean, shape).collect())  # one row for each block
    if not rows:
        return vocabulary.network
    flat, weights, at = np.concatenate([np.frombuffer(row.part, np.float32) for row in rows]), {}, 0
    for name in names:
        old = vocabulary.network.weights[name]
        weights[name], at = flat[at : at + old.size].reshape(old.shape), at + old.size
    return RecurrentModel(vocabulary.network.first, weights)


def _learned(texts: DataFrame, counts: DataFrame, tokens: int, rate: float) -> Vocabulary:
    order = [F.desc(F.col("word") == F.lit(END)), F.desc("n"), F.asc("word")]
    common = counts.orderBy(*order).limit(COMMON).toArrow()
    words = common.column("word").cast(pa.large_binary()).combine_chunks()
    n = common.column("n").to_numpy().astype(np.int64)
    groups = counts.groupBy(_spelling("word").alias("spelling")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    occurrences, sizes = np.zeros(SPELLINGS), np.zeros(SPELLINGS)
    for row in groups:
        occurrences[row.spelling], sizes[row.spelling] = row.n, row.words
    for word, count in zip(words[:WORDS].to_pylist(), n.tolist()):  # these stand for themselves
        occurrences[zlib.crc32(word[-3:]) % SPELLINGS] -= count
        sizes[zlib.crc32(word[-3:]) % SPELLINGS] -= 1
    network = RecurrentModel.initial(n[:WORDS], occurrences)
    vocabulary = Vocabulary(words, n, occurrences + sizes + 1, network)
    stored, path = write_table(texts.select("text", F.pmod(F.xxhash64("id"), F.lit(ROUNDS)).cast("int").alias("turn")), "turn")
    for turn in range(ROUNDS):  # each reads its own texts only
        part = stored.filter(F.col("turn") == turn).select("text")
        copies = -(-tokens // (ROUNDS * COPY_TOKENS))
        vocabulary.network = _train(part, vocabulary, max(1, copies), rate / (1 + turn))
    remove_table(texts.sparkSession, path)
    return vocabulary


def score_documents(
    docs: DataFrame, training: F.Column, id_column: str = "doc_id", text_column: str = "text", rate: float = 0.2
) -> DataFrame:
    """Score every document of ``docs`` by a model learned from those where ``training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by
    add-one smoothed frequencies) and ``score`` (log10 probability by the
    recurrent model).  A null text counts as empty: its end alone is scored.
    Rows that repeat are scored each.  ``training`` must not be null.  Without
    any training text all tokens are unknown.  Other columns are ignored.
    """
    texts = docs.filter(training).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = cut_lineage(count_words(texts))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    sent = docs.sparkSession.sparkContext.broadcast(_learned(texts, counts, totals.n, rate))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = sent.value, TaskContext.get().partitionId() << 40
        logs = np.r_[np.log10(known.counts + 1.0), 0.0]  # the last one for rarer words
        head = min(WORDS, len(known.words))
        spelled = np.r_[np.zeros(head), np.log10(known.spelling_totals)]
        held: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held, row
            ids, tokens, sizes, own, base, found, rare = (list(x) for x in zip(*held))
            size = np.concatenate(sizes)
            score = known.network.score(np.concatenate(tokens), np.r_[0, np.cumsum(size)]) / np.log(10) + np.concatenate(own)
            columns = [pa.array(row + np.arange(len(size))), pa.concat_arrays(ids), pa.array(size), pa.array(np.concatenate(found)),
                       pa.array(np.concatenate(base)), pa.array(score), pa.concat_arrays(rare)]
            yield pa.record_batch(columns, ["row", "id", "n_tokens", "n_known", "base", "score", "rare"])
            held, row = [], row + len(size)

        for batch in batches:
            for piece in slices(batch, "text", STEP):
                tokens, place, starts, words = known.read(piece.column("text"))
                size = np.diff(starts)
                of = np.repeat(np.arange(len(size)), size)
                total = lambda values: np.bincount(of, values, len(size))
                own = np.where(tokens >= head, logs[place], 0.0) - spelled[tokens]
                is_word = np.ones(len(tokens), bool)
                is_word[starts[1:] - 1] = False
                unseen = np.flatnonzero(place[is_word] < 0)
                ends = np.searchsorted(unseen, np.r_[0, np.cumsum(size - 1)]).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(ends), words.take(pa.array(unseen)).cast(pa.binary()))
                held.append((piece.column("id"), tokens, size, total(own), total(logs[place]), total(place >= 0).astype(np.int64), rare))
                if sum(len(x[1]) for x in held) >= SCORED_TOKENS:
                    yield from flush()
        if held:
            yield from flush()

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    shape = f"row long, id {kind}, n_tokens long, n_known long, base double, score double, rare array<binary>"
    scored = cut_lineage(plain.mapInArrow(run, shape))
    rest = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals.n).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(totals.n + totals.words + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
