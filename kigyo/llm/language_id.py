"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Features are hashed two- and three-character n-grams around each letter, in
lower case, with everything that is no letter read as a space.  The inverse
document frequencies cover all training texts.  The weights are fitted to a
sample of labelled documents, at most ``per_language`` of each language, by
follow-the-regularised-leader steps with an elastic net, which leaves most
weights at zero.  One temperature, fitted to a held-back part of the sample,
makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kigyo.llm.text import slices

FEATURES = 1 << 15
UNDETERMINED = "und"
#: Documents whose n-grams are marked at once for document frequencies.
ROWS = 256
STEP = 2_000_000
#: Parts in which the ids of each language are ranked first.
RANKED_PARTS = 256


@lru_cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts end to end, two for each letter, and the number of features of each text."""
    lowered = [text.lower() if text else "" for text in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), np.uint32)
    at = np.flatnonzero(_letters()[codes])
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    two = codes[at] * np.uint32(2654435761) + codes[at + 1] * np.uint32(2246822519)
    three = (two ^ two >> np.uint32(15)) + codes[at - 1] * np.uint32(3266489917)
    mixed = np.stack([two * np.uint32(668265263), (three ^ three >> np.uint32(13)) * np.uint32(374761393)], axis=1)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    size = np.diff(np.r_[0, np.searchsorted(at, ends)]) * 2
    return (mixed >> np.uint32(17)).ravel().astype(np.int32), size


@dataclass
class LanguageModel:
    """Weights by feature and language, already multiplied with the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each text, and whether the text has any letter."""
        found, size = ngrams(texts)
        some = size > 0
        logits = np.zeros((len(texts), len(self.languages)))
        starts = (np.cumsum(size) - size)[some]
        for i, weights in enumerate(self.weights.T if len(starts) else ()):
            logits[some, i] = np.add.reduceat(np.ascontiguousarray(weights)[found], starts) * (100 / size[some])
        return _softmax((logits + self.bias) / self.temperature), some


def _softmax(logits: np.ndarray) -> np.ndarray:
    if not logits.size:
        return logits
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 3,
    rate: float = 0.1, lasso: float = 0.05, ridge: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after ``passes`` over sparse rows (features, values), in an order that mixes the classes."""
    pull = np.zeros((FEATURES + 1, classes))
    seen = np.zeros_like(pull)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(0.0, np.abs(z) - lasso) / ((1 + np.sqrt(seen[at])) / rate + ridge)

    mixed = np.random.default_rng(42)
    for _ in range(passes):
        for i in mixed.permutation(len(rows)).tolist():
            at, values = np.r_[rows[i][0], FEATURES], np.r_[rows[i][1], 1.0]
            now = weights(at)
            error = _softmax((values @ now)[None])[0]
            error[labels[i]] -= 1
            slope = values[:, None] * error
            square = seen[at] + slope**2
            pull[at] += slope - (np.sqrt(square) - np.sqrt(seen[at])) / rate * now
            seen[at] = square
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def _best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the highest likelihood of the labels; 1 without any."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-300).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts that have each feature, over all rows of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for piece in slices(batch, "text", STEP):
                found, size = ngrams(piece.column("text").to_pylist())
                row, ends = np.repeat(np.arange(len(size)), size), np.cumsum(size)
                for at in range(0, len(size), ROWS):
                    part = slice(ends[at] - size[at], ends[min(at + ROWS, len(size)) - 1])
                    has = np.zeros((min(ROWS, len(size) - at), FEATURES), bool)
                    has[row[part] - at, found[part]] = True
                    total += np.count_nonzero(has, axis=0)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["feature", "n"])

    counted = texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()  # at most one row for each hashed feature
    frequencies = np.zeros(FEATURES, np.int64)
    frequencies[rows.column("feature").to_numpy()] = rows.column("n").to_numpy()
    return frequencies


def fit_languages(
    docs: DataFrame, per_language: int = 1500, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Learn the languages of ``docs`` from their texts and labels; rows without a label only count for frequencies.

    ``per_language`` bounds the labelled documents that the weights are fitted
    to, so one task can hold them; rare languages are not crowded out.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    frequencies = _document_frequencies(docs)
    inverse = np.log((1 + frequencies.max(initial=0)) / (1 + frequencies)) + 1
    # Ids are ranked in parts before each label's are ranked together, as one label can have most of the rows.
    order = [F.xxhash64("id"), "id"]
    part, first = Window.partitionBy("label", "part").orderBy(*order), Window.partitionBy("label").orderBy(*order)
    labelled = docs.filter(F.col("label").isNotNull() & F.col("text").isNotNull() & F.col("id").isNotNull())
    chosen = labelled.select("id", "label", F.pmod(F.hash("id"), F.lit(RANKED_PARTS)).alias("part"))
    for window in (part, first):
        chosen = chosen.withColumn("place", F.row_number().over(window)).filter(F.col("place") <= per_language)
    chosen = chosen.drop("part")
    sample = labelled.drop("label").join(F.broadcast(chosen), "id").dropDuplicates(["id"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, held = [], [], []
        for batch in batches:
            for text, label, place in zip(*(batch.column(x) for x in ("text", "label", "place"))):
                found, size = ngrams([text.as_py()])
                if size[0]:
                    count = np.bincount(found, minlength=FEATURES)
                    at = np.flatnonzero(count)
                    values = 100 * count[at] / size[0] * inverse[at]
                    rows.append((at.astype(np.uint16), values.astype(np.float32)))  # one task holds the whole sample
                    labels.append(label.as_py())
                    held.append(place.as_py() % 5 == 0)
        if rows:
            languages = sorted(set(labels))
            target, held = np.searchsorted(languages, labels), np.array(held)
            fit = np.flatnonzero(~held)
            weights, bias = follow_the_leader([rows[i] for i in fit], target[fit], len(languages))
            logits = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in np.flatnonzero(held)])
            temperature = _best_temperature(logits, target[held])
            columns = [[languages], [(weights * inverse[:, None]).tobytes()], [bias.tobytes()], [temperature]]
            yield pa.record_batch([pa.array(x) for x in columns], ["languages", "weights", "bias", "temperature"])

    one_task = sample.select("id", "text", "label", "place").repartition(1).sortWithinPartitions("id")
    model = one_task.mapInArrow(train, "languages array<string>, weights binary, bias binary, temperature double").first()
    if model is None:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    weights = np.frombuffer(model.weights).reshape(FEATURES, -1)
    return LanguageModel(list(model.languages), weights, np.frombuffer(model.bias), model.temperature)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, the most likely language of a text, and ``score``, its probability.

    The language is ``und`` with score 0 for a null text, one without letters,
    and when the model knows no language.  Whole texts are read, however long.
    A filter on the result does not run the model a second time.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        parts = [np.zeros((0, 2), dtype=object)]
        batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
        for piece in slices(batch, "text", STEP):
            chance, some = model.probabilities(piece.column(0).to_pylist())
            if not model.languages:
                chance, some = np.zeros((len(some), 1)), some & False
            best = np.where(some, chance.argmax(axis=1), len(names) - 1)
            parts.append(np.stack([names[best], np.where(some, chance.max(axis=1), 0.0)], axis=1))
        rows = np.concatenate(parts)
        return pd.DataFrame({"lang": rows[:, 0], "score": rows[:, 1].astype(float)})

    return predict.asNondeterministic()(text)  # else a filter on it gets a copy of its own
