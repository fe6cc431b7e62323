"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A sentence's score is the logistic function of the weights of its words and
word beginnings.  A document is toxic if any of its sentences is: its score is
the noisy-or of theirs, one less the product of their complements.  Gradients
pass through that product, so labels of documents teach scores of sentences.
Sentences end at ``.``, ``!``, ``?`` and line breaks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.llm.text import flat_bytes, slices
from kigyo.session import write_table

#: Bytes of text read in one step.
STEP = 4_000_000
#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Features that the weights are fitted to, those most unevenly spread over the two labels.
FEATURES = 4000
#: A feature occurs in at least so many of the documents learned from.
LEAST_DOCUMENTS = 5

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_LETTER = (_LOWER >= 97) & (_LOWER <= 122) | (_BYTE >= 128)
_STOP = np.isin(_BYTE, np.frombuffer(b".!?\n\r", np.uint8))


class Sentences:
    """The words of a column of texts, and the sentence of each."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, starts = flat_bytes(texts)
        low = _LOWER[self.data]
        # Capital Latin letters of two bytes, as É, differ from small ones in the same bit as ASCII letters.
        low[1:] += 32 * ((low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E)).astype(np.uint8)
        breaks = np.zeros(len(low) + 1, bool)
        breaks[starts] = True
        breaks[1:] |= _STOP[low]
        inside = np.r_[False, _LETTER[low], False]
        begins = inside[1:] & (~inside[:-1] | breaks)
        place = np.flatnonzero(begins)
        ends = np.cumsum(inside[1:-1], dtype=np.int64)
        offsets = np.r_[ends[place] - 1, ends[-1:]] if len(low) else np.zeros(1, np.int64)
        letters = pa.py_buffer(low[inside[1:-1]])
        words = pa.Array.from_buffers(pa.large_binary(), len(place), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        #: Distinct words, and which of them each word of the texts is.
        self.words, self.code = words.dictionary.to_pylist(), words.indices.to_numpy()
        #: Where each sentence starts (with the end of all texts last), the sentence of each word and the text of each sentence.
        self.starts = np.flatnonzero(breaks)
        self.of_word = np.searchsorted(self.starts, place, "right") - 1
        self.text = np.searchsorted(starts, self.starts[:-1], "right") - 1


def features(word: bytes) -> list[bytes]:
    """A word, closed by a space, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and the score of a sentence without any."""

    weights: dict[bytes, float]
    bias: float

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[str, float]]]]:
        """Score of each text, and its sentences that are toxic by themselves, with their scores."""
        found = Sentences(texts)
        get = self.weights.get
        weight = np.fromiter((sum(get(x, 0.0) for x in features(word)) for word in found.words), float, len(found.words))
        used = weight[found.code] != 0
        count = len(found.starts) - 1
        sentence = found.of_word[used]
        logit = np.bincount(sentence, weight[found.code[used]], count) + self.bias
        known = np.bincount(sentence, minlength=count) > 0
        score = np.where(known, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0)
        none = np.bincount(found.text, np.log1p(-score), len(texts)) if count else np.zeros(len(texts))
        toxic: list[list[tuple[str, float]]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(score >= 0.5):
            sentence = found.data[found.starts[i] : found.starts[i + 1]].tobytes().decode("utf-8", "replace")
            toxic[found.text[i]].append((sentence.strip(), float(score[i])))
        return -np.expm1(none), toxic


def fit_noisy_or(
    entries: np.ndarray, sentence: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int,
    steps: int = 200, rate: float = 0.1, lasso: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and the bias, by Adam steps with a soft threshold.

    ``entries`` are features, ``sentence`` the sentence of each, ``text`` the
    text of each sentence and ``toxic`` the label of each text.
    """
    weights, bias, count = np.zeros(size + 1), -2.0, len(text)
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for step in range(1, steps + 1):
        logit = np.bincount(sentence, weights[entries], count) + weights[-1]
        score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        none = np.exp(np.bincount(text, np.log1p(-score), len(toxic)))
        pull = np.where(toxic, -none / np.maximum(1 - none, 1e-9), 1.0) * share
        slope = score * pull[text]
        slopes = np.r_[np.bincount(entries, slope[sentence], size), slope.sum()]
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        moved = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights = np.sign(moved) * np.maximum(np.abs(moved) - lasso * rate, 0)
        weights[-1] = moved[-1]
    return weights[:-1], float(weights[-1])


def _sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` documents of each label, the first by a hash of their id. Only ids are ordered, no texts."""
    order = [F.xxhash64("id"), "id", "toxic"]
    chosen = [labels.filter(F.col("toxic") == label).orderBy(*order).limit(per_label) for label in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["id"])), "id").dropDuplicates(["id"])
    return write_table(sample)[0]


def _uneven_features(sample: DataFrame) -> list[bytes]:
    """The features whose documents are spread most unevenly over the labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                for text, toxic in zip(piece.column("text"), piece.column("toxic").to_pylist()):
                    words = Sentences(pa.array([text.as_py()], pa.string())).words
                    counts[toxic].update({x for word in words for x in features(word)})
        rows = [(x, counts[0][x], counts[1][x]) for x in counts[0].keys() | counts[1].keys()]
        columns = zip(*rows) if rows else ((),) * 3
        kinds = (pa.binary(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["feature", "clean", "toxic"])

    size = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return []
    counted = sample.mapInArrow(run, "feature binary, clean long, toxic long")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = F.col("toxic") / size[1], F.col("clean") / size[0]
    uneven = (p - q) * (p - q) / (p + q)
    chosen = counted.filter(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS).orderBy(uneven.desc(), "feature").limit(FEATURES)
    return [bytes(row.feature) for row in chosen.select("feature").collect()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 4000,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the documents that ``labels`` gives the label 0 or 1; both tables have the id column.

    ``per_label`` bounds the documents of each label that are learned from, so
    that one task can hold their features.  Null ids and labels, and further
    rows of one id, teach nothing; without documents of both labels the model
    finds nothing toxic.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    sample = _sample(texts, known.filter(F.col("id").isNotNull()), per_label)
    names = _uneven_features(sample)
    place = {name: i for i, name in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                rows = []
                for text in piece.column("text"):
                    found = Sentences(pa.array([text.as_py()], pa.string()))
                    known = [[place[x] for x in features(word) if x in place] for word in found.words]
                    pairs = [(s, i) for s, word in zip(found.of_word.tolist(), found.code.tolist()) for i in known[word]]
                    rows.append([s * FEATURES + i for s, i in pairs])
                yield pa.record_batch([piece.column("id"), piece.column("toxic"), pa.array(rows, pa.list_(pa.int64()))], ["id", "toxic", "found"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(toxic, found.values.to_numpy()) for b in batches for toxic, found in zip(b.column("toxic").to_pylist(), b.column("found"))]
        if table:
            toxic = np.array([label == 1 for label, _ in table])
            text = np.repeat(np.arange(len(table)), [len(found) for _, found in table])
            found = np.concatenate([found for _, found in table])
            _, first, sentence = np.unique(np.stack([text, found // FEATURES]), axis=1, return_index=True, return_inverse=True)
            weights, bias = fit_noisy_or(found % FEATURES, sentence.ravel(), text[first], toxic, FEATURES)
            yield pa.record_batch([pa.array([weights.tolist()]), pa.array([bias])], ["weights", "bias"])

    kind = sample.schema["id"].dataType.simpleString()
    encoded = sample.mapInArrow(encode, f"id {kind}, toxic int, found array<long>").repartition(1).sortWithinPartitions("id")
    model = encoded.mapInArrow(train, "weights array<double>, bias double").first() if names else None
    if model is None:
        return ToxicityModel({}, 0.0)
    return ToxicityModel({name: weight for name, weight in zip(names, model.weights) if weight}, model.bias)


def score_toxicity(model: ToxicityModel, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its ``score`` from 0 to 1, and ``offending``, the sentences that are toxic by themselves.

    Whole texts are read.  Null and empty texts, and those without any word the
    model knows, score 0.  Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                score, toxic = shared.value(piece.column("text"))
                rows = [[{"sentence": text, "score": x} for text, x in found] for found in toxic]
                yield pa.record_batch([piece.column("id"), pa.array(score), pa.array(rows, kind)], ["id", "score", "offending"])

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    found = plain.mapInArrow(run, f"id {kind}, score double, offending array<struct<sentence: string, score: double>>")
    return found.withColumnsRenamed({"id": id_column})
