"""The prefix-filtered similarity join returns exactly the brute-force pairs."""

from __future__ import annotations

import random

import pytest

from kigyo.operators.similarity import best_in_index, candidates, probe_index, similar_pairs, token_index, with_trigrams


def _sets(rng, n, alphabet):
    out = []
    for i in range(n):
        name = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 7)))
        grams = {name} if len(name) < 3 else {name[j : j + 3] for j in range(len(name) - 2)}
        out.append((i, rng.choice(["a", "b"]), sorted(grams)))
    return out


def _brute(left, right, t, self_join):
    res = set()
    for lk, lb, lg in left:
        for rk, rb, rg in right:
            if lb != rb or (self_join and not lk < rk):
                continue
            a, b = set(lg), set(rg)
            inter = len(a & b)
            if inter / (len(a) + len(b) - inter) >= t:
                res.add((lk, rk, lb))
    return res


@pytest.mark.parametrize("threshold", [0.2, 0.34, 0.5, 0.6, 0.75, 0.8, 1.0])
def test_similarity_join_equals_brute_force(spark, threshold):
    rng = random.Random(int(threshold * 100))
    left = _sets(rng, 250, "abc")
    right = _sets(rng, 200, "abcd")
    schema = "k long, blk string, grams array<string>"
    ldf = spark.createDataFrame(left, schema).selectExpr("k AS lk", "blk", "grams", "size(grams) AS gsize")
    rdf = spark.createDataFrame(right, schema).selectExpr("k AS rk", "blk", "grams", "size(grams) AS gsize")
    got = {(r[0], r[1], r[2]) for r in similar_pairs(ldf, rdf, "lk", "rk", threshold, block=["blk"]).collect()}
    assert got == _brute(left, right, threshold, False)
    sdf = spark.createDataFrame(left, schema).selectExpr("k AS lk", "blk", "grams", "size(grams) AS gsize")
    got_self = {(r[0], r[1], r[2]) for r in similar_pairs(sdf, sdf, "lk", "rk", threshold, block=["blk"], self_join=True).collect()}
    assert got_self == _brute(left, left, threshold, True)


def test_probes_of_an_index_equal_brute_force(spark):
    """Also with tokens that the indexed rows do not have."""
    rng = random.Random(8)
    left, right = ([(i, "x", grams) for i, _, grams in _sets(rng, 200, letters)] for letters in ("abcde", "abcd"))
    ldf, rdf = (spark.createDataFrame(rows, "k long, blk string, grams array<string>") for rows in (left, right))
    probes, nodes = ldf.selectExpr("k AS lk", "grams", "size(grams) AS gsize"), rdf.selectExpr("k AS rk", "grams", "size(grams) AS gsize")
    for threshold in (0.34, 0.6, 1.0):
        found = probe_index(probes, "lk", nodes, "rk", *token_index(nodes, "rk", threshold), threshold)
        assert {(row.lk, row.rk, "x") for row in found.collect()} == _brute(left, right, threshold, False)


def test_best_of_an_index_equals_brute_force(spark):
    """Also for sets so long that an index does not copy them, and with equal similarities."""
    rng = random.Random(9)
    left, right = ([(i, "x", grams) for i, _, grams in _sets(rng, 150, letters)] for letters in ("abcd", "abc"))
    words = [f"{i:03}" for i in range(200)]
    left += [(1000 + i, "x", words[i : 120 + 2 * i]) for i in range(20)]
    right += [(1000 + i, "x", words[2 * i : 135 + i]) for i in range(20)]
    ldf, rdf = (spark.createDataFrame(rows, "k long, blk string, grams array<string>") for rows in (left, right))
    probes, nodes = ldf.selectExpr("k AS lk", "grams", "size(grams) AS gsize"), rdf.selectExpr("k AS rk", "grams", "size(grams) AS gsize")
    expected = {}
    for lk, _, a in left:
        pairs = [(-len({*a} & {*b}) / len({*a} | {*b}), rk) for rk, _, b in right]
        if min(pairs)[0] <= -0.6:
            expected[lk] = min(pairs)
    found = best_in_index(probes, "lk", nodes, "rk", *token_index(nodes, "rk", 0.6), 0.6).collect()
    assert {row.lk: (-row.similarity, row.rk) for row in found} == expected and len(found) == len(expected)


def test_a_shared_ending_makes_no_candidates(spark):
    """Firms of one trade, whose names share over half of their trigrams but are not similar enough, are never paired."""
    named = with_trigrams(spark.range(300).selectExpr("id", "concat(translate(lpad(id, 4, '0'), '0123456789', 'アイウエオカキクケコ'), 'コンサルティング') AS company_name"))
    frequencies, postings = token_index(named, "id", 0.9)
    probes = postings.selectExpr("id AS lead", "gsize", "place", "tok", "codes AS _codes")
    assert candidates(probes, postings, 0.9).count() < 10 * 300
