"""The training-data operators against brute force, the tokenizer libraries and held-out texts, on rows built here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kigyo.llm import byte_bpe, language_model, packed_integers
from kigyo.llm.language_id import fit_languages, predicted_language
from kigyo.llm.language_model import score_documents
from kigyo.llm.packing import pack_sequences
from kigyo.llm.pivot_search import top_inner_products
from kigyo.llm.recurrent import RecurrentModel
from kigyo.llm.repeated_passages import remove_repeated_passages
from kigyo.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from kigyo.llm.text import byte_words
from kigyo.llm.token_table import read_token_table, write_token_table
from kigyo.llm.url_rules import judge_urls
from kigyo.llm.vantage_trees import nearest_by_cosine

WORDS = {"en": "the and of ring stone water heath", "fr": "le la école très château forêt", "de": "der die straße über grün haus"}
#: Made-up odd texts for the tests.
ODD = [None, "", " ", "\n\n", "a", "7 + 7", "naïve\u00a0 \u3000x  y\n\n z", "<|endoftext|> it's 100%", "あ" * 300, "la " * 3000]


def _texts(n: int = 60) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        lang = ("en", "fr", "de")[i % 3]
        rows.append((" ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(20, 90))) + ".", lang))
    shared = " ".join(rng.choice(WORDS["en"].split()) + str(j) for j in range(70))
    rows += [(f"{rng.random()} {shared} {rng.random()}", "en") for _ in range(4)]
    return rows + [rows[0], rows[0]] + [(text, None) for text in ODD]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string").repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(text or "" for text, _ in _texts()))


def test_likelihoods_count_all_training_words(docs, texts):
    found = score_documents(docs, F.col("doc_id") % 7 != 2).collect()
    counts = Counter(w for i, text in texts.items() if i % 7 != 2 for w in [*byte_words(text), None])
    total = sum(counts.values())
    assert len(found) == len(texts)
    for row in found:
        words = [*byte_words(texts[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_network_reads_every_training_document_once(docs, texts, monkeypatch):
    rounds = []

    def read(part, vocabulary, copies, rate):
        rounds.append([row.text for row in part.collect()])
        return vocabulary.network

    monkeypatch.setattr(language_model, "_train", read)
    score_documents(docs, F.col("doc_id") % 7 != 2)
    assert Counter(text or "" for part in rounds for text in part) == Counter(text for i, text in texts.items() if i % 7 != 2)
    copies = Counter(text for text in texts.values())
    repeated = max(copies, key=lambda text: (copies[text], len(text)))
    assert sum(repeated in part for part in rounds) > 1


def _network():
    rng = np.random.default_rng(4)
    network = RecurrentModel.initial(np.arange(300, 0, -1), np.full(4, 9.0))
    for weights in network.weights.values():
        weights += rng.normal(0, 0.1, weights.shape).astype(np.float32)
    return network, rng


def test_network_gives_chances_that_add_up_to_one():
    network, rng = _network()
    begin = rng.integers(0, 304, 5)
    tokens = np.concatenate([[*begin, last] for last in range(304)])
    whole = network.score(tokens, np.arange(305) * 6)
    assert np.exp(whole - network.score(begin, np.array([0, 5]))[0]).sum() == pytest.approx(1, abs=1e-3)


def test_network_takes_exponentials_for_many_tokens_at_once(monkeypatch):
    network, rng = _network()
    tokens, calls, exp = rng.integers(0, 304, 20_000), [], np.exp
    monkeypatch.setattr(np, "exp", lambda *args, **more: calls.append(1) or exp(*args, **more))
    network.score(tokens, np.array([0, 5_000, 20_000]))
    assert len(calls) <= 10


def test_vector_searches_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 320)]  # ties
    odd = [(400, None), (401, [float("nan")] * 8), (402, [0.0] * 8), (403, [1.0, None]), (None, [1.0] * 8), (7, vectors[7][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    good = dict(vectors) | {402: [0.0] * 8}
    query = F.col("vec_id") % 50 == 0

    def best(score, ids):
        return {(q, r + 1, i) for q in ids if q % 50 == 0 for r, i in enumerate(
            sorted((i for i in ids if i != q), key=lambda i: (-score(good[q], good[i]), i))[:5])}

    whole = lambda v: np.floor(np.array(v) * 256)
    products = top_inner_products(table, query).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in products} == best(lambda a, b: whole(a) @ whole(b), good)
    cosine = lambda a, b: round(float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)), 12)
    near = nearest_by_cosine(table, query, factor=1.0).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in near} == best(cosine, [i for i in good if i != 402])


def test_passages_are_judged_on_the_input(docs, texts):
    length, seen = 50, Counter()
    for text in texts.values():
        data = text.encode()
        seen.update(data[i : i + length] for i in range(len(data) - length + 1))
    found = remove_repeated_passages(docs, length=length)
    assert found.columns == [*docs.columns, "passages"]
    for row in found.collect():
        data = texts[row.doc_id].encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(x for i, x in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert tuple(row.passages) == (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())


def test_repeated_passages_of_over_50_words_are_cut(spark):
    ordinary = " ".join(f"w{i:04}" for i in range(51))  # made-up passages of 305, 101 and 99 bytes
    letters = [" ".join(random.Random(seed).choice("abcdefghij") for _ in range(n)) for seed, n in ((1, 51), (2, 50))]
    rows = [(i, f"{i} {passage} {i}") for i, passage in enumerate(p for p in (ordinary, *letters) for _ in range(2))]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i].replace(" ", "") for i in range(4)] == ["00", "11", "22", "33"]
    assert [left[i] for i in (4, 5)] == [text for _, text in rows[4:]]


def test_languages_of_held_out_texts(docs, texts):
    model = fit_languages(docs.filter("doc_id % 4 != 2"))
    rows = docs.select("doc_id", "lang", predicted_language(model, F.col("text")).alias("found")).collect()
    labelled = [r for r in rows if r.lang and r.doc_id % 4 == 2]
    assert sum(r.found.lang == r.lang for r in labelled) >= 0.95 * len(labelled)
    for r in rows:
        assert 0 <= r.found.score <= 1
        assert (r.found.lang == "und") == (not any(map(str.isalpha, texts[r.doc_id])))


def test_packed_integers_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 256, 1000):
        for most in (0, 1, 50_000, 2**64 - 1):
            values = rng.integers(0, most, n, np.uint64, endpoint=True)
            values[::50] = most
            assert (packed_integers.unpack(packed_integers.pack(values)) == values).all()
            assert (packed_integers.unpack(packed_integers.pack(values), n // 3, n // 2) == values[n // 3 : n // 2]).all()


@pytest.fixture(scope="module")
def encoded(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4") for i, text in texts.items()}


def test_stored_ids_read_back_in_order(spark, docs, encoded, scratch_dir):
    write_token_table(docs, scratch_dir + "/ids", os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    at = 0
    for row in sorted(read_token_table(spark, scratch_dir + "/ids").collect()):
        assert row.start == at and bytes(row.ids) == encoded[row.doc_id].tobytes()
        at += len(encoded[row.doc_id])


def test_sequences_are_full_and_whole(docs, encoded):
    pieces = sorted(pack_sequences(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in pieces:
        assert r.sequence_id * 64 + r.offset == place and r.offset + r.length <= 64
        assert r.ids_crc32 == zlib.crc32(encoded[r.doc_id][r.start : r.start + r.length])
        place += r.length
    assert place == sum(map(len, encoded.values()))


def test_byte_pairs_match_the_ranked_merges(docs, texts):
    import tiktoken

    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = byte_bpe.encode_documents(docs, path)
    for row in ids.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(texts[row.doc_id])
    for row in byte_bpe.decode_digest(ids, path).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_longest_rule_decides(spark):
    urls = ["http://A.shop.example/en/x?q", "http://shop.example/fr", "http://myshop.example/en/", "shop.example/en/", None, "x://shop.example"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = judge_urls(pages, [("example/", "allow"), ("shop.example/en/", "block")], default="review").orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [
        ("shop.example/en/", "block"), ("example/", "allow"), ("example/", "allow"), (None, "review"), (None, "review"), (None, "review")]
    assert (found[0].host, found[0].path) == ("a.shop.example", "/en/x")


def test_many_rules_match_a_plain_reading(spark):
    # Rules and addresses are made up for this test.
    rng = random.Random(3)
    hosts = [".".join(rng.choices(["a", "b", "shop", "x-y"], k=rng.randint(1, 3))) for _ in range(40)]
    paths = ["/".join(["", *rng.choices(["en", "fr", "e", "v1.2", ""], k=rng.randint(0, 3)), rng.choice(["", "en", "p+q"])]) for _ in range(40)]
    rules = {host + path: verdict for host, path, verdict in zip(rng.choices(hosts, k=900), rng.choices(paths, k=900), rng.choices(["allow", "block"], k=900))}
    urls = [f"http://{rng.choice(['', 'w.', 'w'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'z', '?en', '#a/b'])}" for _ in range(400)]

    def plain(host: str, path: str) -> str | None:
        split = [(rule, *rule.partition("/")[::2]) for rule in rules]
        fitting = [rule for rule, h, p in split if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return min(fitting, key=lambda rule: (-len(rule), rule), default=None)

    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    found = judge_urls(pages, rules.items(), default="review").collect()
    expected = [plain(row.host, row.path) for row in found]
    assert [row.rule for row in found] == expected and None in expected and len(set(expected)) > 50
    assert [row.verdict for row in found] == [rules.get(rule, "review") for rule in expected]
    assert {(row.rule, row.verdict) for row in judge_urls(pages, []).collect()} == {(None, "allow")}


def test_near_duplicates_match_all_pairs(docs, texts):
    bits = {i: fingerprint(text, 3) for i, text in texts.items()}
    found = near_duplicate_groups(docs, max_bits=2).collect()
    exact = {i: i for i in bits}
    for _ in range(len(bits)):
        new = {a: min(exact[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 2) for a in bits}
        if new == exact:
            break
        exact = new
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found} == {(i, bits[i], exact[i]) for i in bits}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(exact.values())


def test_rows_of_different_groups_stay_though_they_share_an_id(spark):
    one, other = "stone water heath ring and the old mill", "a wholly different text about ships at sea"  # made-up texts
    rows = [(1, other), (1, one), (1, one.upper()), (1, one), (2, one), (3, None), (None, one), (None, one)]
    found = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter([(1, other), (1, one.upper()), (3, None), (None, one), (None, one)])


def test_empty_tables_give_empty_results(docs):
    none = docs.filter("false")
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert pack_sequences(none, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json").count() == 0
    assert score_documents(none, F.lit(True)).count() == 0
    assert none.select(predicted_language(fit_languages(none), F.col("text"))).count() == 0


def test_empty_vector_url_and_token_tables(spark, docs, scratch_dir):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_inner_products(vectors, F.col("vec_id") % 50 == 0).count() == 0
    assert nearest_by_cosine(vectors, F.col("vec_id") % 50 == 0).count() == 0
    assert judge_urls(spark.createDataFrame([], "url string"), [("example/", "block")]).count() == 0
    none, files = docs.filter("false"), os.environ["TOKENIZER_DIR"]
    ranks = f"{files}/byte_bpe_50k.tiktoken"
    assert byte_bpe.decode_digest(byte_bpe.encode_documents(none, ranks), ranks).count() == 0
    write_token_table(none, scratch_dir + "/no_ids", f"{files}/byte_bpe_50k.json")
    assert read_token_table(spark, scratch_dir + "/no_ids").count() == 0
