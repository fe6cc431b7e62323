"""The corpus pipeline as a whole, on documents made up here with columns named like those the stages use."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLASHING = ["passages", "_group", "_text_key", "_found_lang", "group", "text_key", "place", "found", "doc", "key", "cut", "c1"]


def _documents() -> list[tuple]:
    rng = random.Random(11)
    words = {"en": "the and of ring stone water heath".split(), "de": "der die straße über grün haus".split()}

    def text(lang: str, n: int) -> str:
        return " ".join(rng.choice(words[lang]) + str(rng.randint(0, 99)) for _ in range(n))

    shared = text("en", 51)
    rows = [(i, text(lang, 120), lang) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, rows[0][1], "en"), (51, rows[0][1], None)]  # exact copies
    rows += [(52, f"{text('en', 60)} {shared} {text('en', 60)}", "en"), (53, f"{text('en', 70)} {shared} {text('en', 50)}", None)]
    return rows + [(60, None, "en"), (61, "", None), (62, "7 - 7", "de")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, lang, len(text or ""), *[f"{name} {i}" for name in CLASHING]) for i, text, lang in _documents()]
    names = ", ".join(f"{name} string" for name in CLASHING)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars int, {names}").repartition(3).cache()


def test_stages_keep_columns_and_clean_documents(spark, docs):
    given = {row.doc_id: row for row in docs.collect()}
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id: row.lang for row in kept.collect()} == {
        i: row.lang or "en" for i, row in given.items() if i not in (60, 61, 62)
    }
    unique = corpus_pipeline.keep_one_of_each_group(spark, kept, "")
    assert {row.doc_id for row in unique.collect()} == given.keys() - {50, 51, 60, 61, 62}
    cut = corpus_pipeline.cut_repeated_passages(spark, unique, "")
    assert unique.columns == cut.columns == docs.columns
    for row in cut.collect():
        assert [row[name] for name in CLASHING] == [given[row.doc_id][name] for name in CLASHING]
        assert (row.text == given[row.doc_id].text) == (row.doc_id not in (52, 53)) and row.n_chars == len(row.text)


def test_whole_pipeline_packs_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {*range(40), 52, 53}
    filled = {}
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 1024
