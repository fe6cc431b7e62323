"""Toxicity scores on texts that the tests make up: held-out labels, the noisy-or, and where the toxic sentences are."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kigyo.llm import queries, toxicity
from kigyo.llm.toxicity import ToxicityModel, features, fit_noisy_or, fit_toxicity, score_toxicity

#: Made-up insults; the second is the beginning of longer words.
BAD = ["scoundrel", "érgwurm"]


def _text(rng: random.Random, bad: bool) -> str:
    sentences = [" ".join(rng.choice(["the", "Stone", "über", "heath", "ring", "of"]) for _ in range(8)) for _ in range(rng.randint(2, 9))]
    if bad:
        at, word = rng.randrange(len(sentences)), rng.choice([BAD[0], "É" + BAD[1][1:] + rng.choice(["en", "haft", "ig"])])
        sentences[at] += f" {word}, ring"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, i % 4 == 0), int(i % 4 == 0), "x") for i in range(400)]
    rows += [(400, None, 1, "x"), (401, "", 0, "x"), (402, "7 !!! 7", None, "x"), (None, "the ring", 1, "x"), (8, "ring", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, id string").repartition(4).cache()


@pytest.fixture(scope="module")
def model(docs):
    return fit_toxicity(docs, docs.filter("doc_id is null or doc_id % 5 > 0"))


def test_held_out_documents_and_their_sentences(docs, model):
    found = score_toxicity(model, docs.filter("doc_id % 5 = 0 and doc_id < 400")).join(docs, "doc_id").collect()
    assert len(found) == 80
    for row in found:
        assert (row.score >= 0.5) == (row.toxic == 1), row
        sentences = [x.strip() for x in re.findall("[^.]+[.]", row.text)]
        bad = [x for x in sentences if any(word in x.lower() for word in BAD)]
        assert [x.sentence for x in row.offending] == bad


def test_odd_documents_have_scores(docs, model):
    found = score_toxicity(model, docs.filter("doc_id is null or doc_id >= 400 or doc_id = 8")).collect()
    assert len(found) == 6 and all(0 <= row.score <= 1 for row in found)
    assert {row.doc_id: row.score for row in found if row.doc_id in (400, 401, 402)} == {400: 0, 401: 0, 402: 0}


def test_score_is_the_noisy_or_of_sentences():
    model = ToxicityModel({b"bad ": 1.5, b"wors": 2.0}, -1.0)
    chance = lambda logit: 1 / (1 + np.exp(-logit))
    texts = pa.array(["Bad, bad start! Worse\nfine words", None, "fine", "BAD"])
    score, toxic = model(texts)
    assert score == pytest.approx([1 - (1 - chance(2.0)) * (1 - chance(1.0)), 0, 0, chance(0.5)])
    assert [[text for text, _ in found] for found in toxic] == [["Bad, bad start!", "Worse"], [], [], ["BAD"]]
    assert features("été".encode()) == ["été ".encode(), "ét".encode() + b"\xc3", "été".encode()]


def test_weights_follow_the_sentence_that_explains_the_label():
    """Feature 1 stands in every toxic text and no other; feature 0 in all texts."""
    entries, sentence, text = np.array([0, 1, 0, 0, 0]), np.arange(5), np.array([0, 0, 1, 2, 3])
    weights, bias = fit_noisy_or(entries, sentence, text, np.array([True, False, False, False]), 2)
    assert weights[1] + bias > 2 and weights[0] + bias < -1


def test_texts_are_read_in_steps(docs, model, monkeypatch):
    whole = score_toxicity(model, docs).orderBy("doc_id", "score").collect()
    monkeypatch.setattr(toxicity, "STEP", 100)
    assert score_toxicity(model, docs).orderBy("doc_id", "score").collect() == whole


def test_without_both_labels_nothing_is_toxic(docs):
    for some in (docs.filter("toxic = 0"), docs.limit(0)):
        assert {row.score for row in score_toxicity(fit_toxicity(docs, some), docs).collect()} == {0.0}


def test_query_learns_only_from_its_folds(spark, docs, tmp_path):
    """Labels of held-out documents, all of them wrong here, change nothing."""
    whole = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    whole.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    labels = whole.select("doc_id", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")).alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = queries.document_toxicity(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and dict(found.dtypes)["predicted"] == "int"
    rows = found.join(whole.filter("doc_id < 400"), "doc_id").filter("doc_id != 8").withColumn("expected", held_out).collect()
    assert len(rows) >= 399 and all(row.predicted == row.toxic and row.held_out == row.expected for row in rows)
