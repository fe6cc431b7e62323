"""Token alignment against both tokenizer libraries run on whole texts, on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kigyo.llm import queries, token_alignment
from kigyo.llm.token_alignment import Aligner, align_documents, common_ends, linked_ids

#: Made-up odd texts: white space of all kinds, marks the tokenizers use themselves, other scripts, a very long word.
ODD = [
    None, "", " ", "  ", "a ", " a  b ", "a\n b", "a  b　 c", "x \t y", "a▁b", "<0x41> <s> <|endoftext|>", "①ﬁ é́ x",
    "a\x00b \x1f c\x7f d", "東京 都に ある 会社。", "word's it's  100%", "ab" * 4000, "the cat " * 2000,
]


def _files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"


def _texts() -> list[str | None]:
    rng = random.Random(9)
    words = ["the", "ring", "Stone", "heath,", "über", "forêt", "antidisestablishment", "x1y2", "ed.", "…", "&&&", "\n", ""]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)] + ODD


def _plain_alignment(text: str | None, a_tokens, b_tokens, aligner) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a, b = a_tokens.encode(" " + text, add_special_tokens=False).ids, b_tokens.encode(text)
    a_bytes, b_bytes = [aligner.a_tokens[i] for i in a], [aligner.b_tokens[i] for i in b]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return []
    groups, left, right, a_end, b_end, j = [], [], [], 0, 0, 0
    for i, token in enumerate(a_bytes):
        left, a_end = [*left, a[i]], a_end + len(token)
        while b_end < a_end:
            right, b_end, j = [*right, b[j]], b_end + len(b_bytes[j]), j + 1
        if a_end == b_end:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.fixture(scope="module")
def expected():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_file, b_file = _files()
    a_tokens, b_tokens = Tokenizer.from_file(a_file.replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=b_file)
    a_tokens.encode_special_tokens = True
    aligner = Aligner(a_file, b_file)
    return [_plain_alignment(text, a_tokens, b_tokens, aligner) for text in _texts()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 0, 0) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, pair int, row int").repartition(3).cache()


def _links(groups):
    return [(x, y) for left, right in groups for x in left for y in right]


def test_common_ends_of_random_lists():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 200, rng.integers(0, size))) for size in (12, 200))
        for x, y in ((a, b), (b, a)):
            i, j = common_ends(x, y)
            assert x[i].tolist() == y[j].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("most_frequent", [0, 40, 1 << 19])
def test_documents_match_whole_texts(docs, expected, most_frequent):
    count = Counter(pair for groups in expected for pair in set(_links(groups)))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    found = align_documents(docs, *_files(), most_frequent=most_frequent).collect()
    assert len(found) == len(expected)
    for row in found:
        groups, links = expected[row.doc_id], _links(expected[row.doc_id])
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        assert tuple(row)[1:] == (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), len(links),
            sum(count[pair] == best[pair[0]] for pair in links), sum(count[pair] for pair in links), text,
        ), row.doc_id


def test_linked_ids_count_documents(docs, expected):
    count = Counter(pair for groups in expected for pair in set(_links(groups)))
    found = linked_ids(docs, *_files()).collect()
    assert {(row.a, row.b): row.documents for row in found} == count


def test_texts_are_cut_into_steps(docs, expected, monkeypatch):
    """Batches that take several steps, one of them a single text longer than a step, give the same result."""
    whole = align_documents(docs, *_files()).collect()
    monkeypatch.setattr(token_alignment, "STEP", 3000)
    assert sorted(align_documents(docs, *_files()).collect()) == sorted(whole)


def test_repeated_rows_and_empty_tables(docs):
    twice = docs.filter("doc_id in (0, 5)").select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b").alias("text"))
    rows = align_documents(twice, *_files()).collect()
    assert len(rows) == 2 and all(row.doc_id is None and row.count_sum == 4 for row in rows)
    assert align_documents(docs.limit(0), *_files()).collect() == []


def test_query_hashes_groups(spark, docs, expected, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.token_alignment(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for row in found.collect():
        groups = expected[row.doc_id]
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
