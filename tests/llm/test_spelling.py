"""Spelling variants against a plain comparison of all word pairs, on rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kigyo.llm import spelling
from kigyo.llm.spelling import spelling_variants

#: Made-up odd texts for the tests.
ODD = [None, "", " 12 ", "ÀPROPOS àpropos", "naïve naïves naives", "x" * 300, "x" * 300, "x" * 299 + "y", "x" * 299 + "Y y×÷ "]


def _texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(4, 8))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, weights=range(1, 251), k=60)) for _ in range(60)]
    chain = [" ".join(["word" + "a" * (5 - i) + "b" * i] * 3**i * 3) for i in range(5)]
    return texts + ODD + ODD + chain


def _edits(word: str, letters: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (found | {a + c + b for a, b in cuts for c in letters}) - {word}


def _plain(texts, ratio=2):
    low = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", low(text or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    letters = set("".join(counts))
    near = {w: sorted(_edits(w, letters) & set(counts), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= ratio * counts[w] else None for w in counts}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(text, "clash", 1) for text in _texts()]
    return spark.createDataFrame(rows, "text string, word string, n int").repartition(4).cache()


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_match_all_pairs(docs, monkeypatch, block):
    """Also where halves that many words share are dealt into several blocks."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "CELLS", 100 if block == 7 else spelling.CELLS)
    found = [tuple(row) for row in spelling_variants(docs).collect()]
    expected = _plain(_texts())
    assert len(found) == len(expected) and set(found) == expected
    assert any(root != form for _, form, root, *_ in expected if form)


def test_no_words(docs):
    assert spelling_variants(docs.filter(F.col("text").isNull())).collect() == []
    assert spelling_variants(docs.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]
