"""Rule-level checks on small rows built here, including odd and boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kigyo.functions import language as lang
from kigyo.functions.text import joined_digits_to_long, name_match_key, normalize_company_name, unicode_digits_only
from kigyo.functions.validation import validation_errors
from kigyo.operators import quality as qops
from kigyo.operators.intent import score_features
from kigyo.operators.master import prefecture_region, size_segment
from kigyo.operators.resolution import resolve_entities
from kigyo.operators.retry import apply_with_retry, dead_letters, doubling_waits, replay_dead_letters, run_with_retry
from kigyo.schemas import COMPANIES
from kigyo.sources.html_profile import parse_profile

UTC = dt.timezone.utc


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# --- validation (company records) -------------------------------------------------------------

def test_validation_messages_in_order(spark):
    # Made-up company records for the test.
    digits, required = "9" * 13, "company_name is required"
    cases = [
        (("Hoshi Foods", digits, "987-6543", 0), []),
        (("Hoshi Foods", digits[:-1], None, None), [f"invalid corporate_number: {digits[:-1]}"]),
        (("Hoshi Foods", digits + "9", "987-654", None), [f"invalid corporate_number: {digits}9", "invalid postal_code: 987-654"]),
        ((None, "9-9", "x", -7), [required, "invalid corporate_number: 9-9", "invalid postal_code: x",
                                  "employee_count must be a non-negative integer"]),
    ]
    df = spark.createDataFrame([record for record, _ in cases], "n string, c string, p string, e int")
    got = [r[0] for r in df.select(validation_errors(F.col("n"), F.col("c"), F.col("p"), F.col("e"))).collect()]
    assert got == [errors for _, errors in cases]


def _summary(spark, errors_lists, threshold=0.995):
    df = spark.createDataFrame([(e,) for e in errors_lists], "errors array<string>")
    return qops.quality_gate(df, threshold).first()


def test_pass_rate_and_gate(spark):
    half = _summary(spark, [[], ["x"]])
    assert (half["total"], half["passed"], half["pass_rate"], half["ok"]) == (2, 1, 0.5, False)
    almost = _summary(spark, [[]] * 199 + [["x"]])
    assert almost["ok"] and not almost["breached"]
    empty = _summary(spark, [])
    assert (empty["total"], empty["pass_rate"], empty["ok"], empty["breached"]) == (0, 0.0, False, False)
    with pytest.raises(qops.QualityGateBreached, match="0.5000"):
        qops.enforce_gate(half)
    qops.enforce_gate(empty)


# --- language ---------------------------------------------------------------------------------


def test_language_profile_counts_scripts(spark):
    # Made-up texts for the test, with their length, Japanese share, two flags and main script.
    expected = {
        "みかんz": (4, 0.75, True, False, "japanese"),
        "柿 to pear": (9, 0.143, True, False, "japanese"),
        "ＯＫ・ー": (4, 1.0, True, False, "japanese"),
        "orange": (6, 0.0, False, False, "latin"),
        "purée ºª": (8, 0.0, False, False, "latin"),
        "Ωμέγα": (5, 0.0, False, False, "unknown"),
        "2024 🍊": (6, 0.0, False, False, "unknown"),
        " ": (1, 0.0, False, False, "unknown"),
        "": (0, 0.0, False, False, "empty"),
        None: (0, 0.0, False, False, "empty"),
    }
    assert [tuple(r) for r in col_values(spark, list(expected), lang.language_profile)] == list(expected.values())


def test_only_undamaged_text_in_a_known_script_is_shown(spark):
    shown = ["みかん", "orange", "みかん 2024"]
    hidden = ["2024", " ", "", "みかん\ufffd", "¤¤¤ orange"]
    assert col_values(spark, shown + hidden, lang.display_safe) == [True] * len(shown) + [False] * len(hidden)


def test_language_errors_come_in_order(spark):
    damaged = "mojibake / encoding corruption suspected"
    texts = {None: ["empty content"], "": ["empty content"], "みかん\ufffd": [damaged],
             "¤¤¤": [damaged, "no Japanese characters found (primary=unknown)"], " ": ["no Japanese characters found (primary=unknown)"]}
    assert col_values(spark, list(texts), lang.language_gate) == list(texts.values())


def test_language_gate_can_accept_latin_text(spark):
    gate = lambda required: lambda text: lang.language_gate(text, required)
    assert col_values(spark, ["みかん", "orange"], gate(True)) == [[], ["no Japanese characters found (primary=latin)"]]
    assert col_values(spark, ["みかん", "orange"], gate(False)) == [[], []]


def test_mojibake_ratio_boundaries(spark):
    texts = ["¤¤¤" + "a" * 11, "¤¤¤" + "a" * 12, "¼¼¼", "℃℃℃", None, ""]
    assert col_values(spark, texts, lang.mojibake_flag) == [True, False, False, True, False, False]


# --- names, numbers, segments, regions --------------------------------------------------------


def test_name_normalizers(spark):
    names = ["㈱ＡＢＣ", "ABC株式会社", "株式会社 ABC", "有限会社ABC", "（株）ABC", "　ABC\t", None]
    assert col_values(spark, names, normalize_company_name) == ["ABC", "ABC", "ABC", "有限会社ABC", "ABC", "ABC", None]
    assert col_values(spark, names, name_match_key) == ["㈱ＡＢＣ", "ABC株式会社", " ABC", "有限会社ABC", "ABC", "　ABC\t", None]
    twice = col_values(spark, names, lambda c: normalize_company_name(normalize_company_name(c)))
    assert twice == col_values(spark, names, normalize_company_name)


def test_numbers_and_headcounts(spark):
    assert col_values(spark, ["1000-0000-00001", "INVALID", "١٢٣", None], unicode_digits_only) == [
        "1000000000001", "", "١٢٣", None]
    texts = ["1,200名", "１２名", "1,200名 (2024年)", "非公開", "-5", "9" * 30, None]
    assert col_values(spark, texts, joined_digits_to_long) == [1200, 12, 12002024, None, 5, None, None]


def test_segments_and_regions(spark):
    assert col_values(spark, [-1, 49, 50, 299, 300, None], size_segment, "int") == [
        "small", "small", "mid", "mid", "enterprise", None]
    assert col_values(spark, ["東京都", "京都府", "東京", "", None], prefecture_region) == [
        "kanto", "kansai", "other", None, None]


# --- scores -----------------------------------------------------------------------------------


def test_intent_scores(spark):
    rows = [("a", 15, 5, 0.2, 1, 0), ("b", 0, 0, 0.0, 0, 0), ("c", 100, 0, None, 0, 0), ("d", 5, 5, 0.0, 0, 0),
            ("e", None, None, None, None, None), ("f", 1, 0, 5.0, 9, 30)]
    df = spark.createDataFrame(rows, "company_id string, job_postings_30d int, job_postings_prev_30d int, "
                               "employee_growth_rate double, funding_events_90d int, news_mentions_30d int")
    got = {r["company_id"]: r for r in score_features(df, "2024-06-30").collect()}
    a = got["a"]
    assert (a["hiring_intent"], a["growth_intent"], a["funding_intent"], a["composite_score"]) == (1.0, 0.4, 0.5, 0.595)
    assert got["b"]["composite_score"] == 0.0 and got["e"]["composite_score"] == 0.0
    assert got["c"]["hiring_intent"] == 0.3333 and got["d"]["hiring_intent"] == 0.3333
    assert got["f"]["composite_score"] == round(0.35 / 3 + 0.30 + 0.25 + 0.10, 4)
    assert all(0.0 <= r["composite_score"] <= 1.0 for r in got.values())


# --- resolution and deltas --------------------------------------------------------------------


def _companies(spark, rows):
    full = []
    for cid, number, name, pref, day in rows:
        ts = None if day is None else dt.datetime(2024, 1, day, tzinfo=UTC)
        full.append((cid, number, name, None, pref, None, None, None, None, None, None, None, None, None, None, ts, ts))
    return spark.createDataFrame(full, COMPANIES)


def test_resolution_edge_cases(spark):
    df = _companies(spark, [
        (1, "", "Alpha", "13", 1), (2, "", "Beta", "14", 2),            # empty numbers collapse
        (3, "1000000000003", "Gamma", "13", 3), (4, None, "Gamma", "13", 4),  # arms never merge
        (5, None, "株式会社Delta", None, 5), (6, None, " Delta", None, 6),   # nulls group together
        (7, None, "Eps", "13", None), (8, None, "Eps", "13", 1),          # null updated_at loses
        (9, None, "Tie", "13", 2), (10, None, "Tie", "13", 2),            # ties: smaller id
    ])
    got = sorted(r["company_id"] for r in resolve_entities(df).collect())
    assert got == [2, 3, 4, 6, 8, 9]
    again = sorted(r["company_id"] for r in resolve_entities(resolve_entities(df).join(df.select("company_id", "company_name_normalized", "capital_amount", "listing_status", "founded_date", "website_url", "salesforce_account_id", "hubspot_company_id", "created_at"), "company_id")).collect())
    assert again == got


# --- retries ----------------------------------------------------------------------------------


def test_waits_double_up_to_the_longest():
    assert doubling_waits(5, first=3, longest=20) == (3, 6, 12, 20, 20)
    assert doubling_waits(0, first=3, longest=20) == ()


def test_each_round_tries_only_what_failed():
    left = {"a": 0, "b": 2, "c": 9}  # failures still to come, by record
    seen, slept = [], []

    def handler(record):
        seen.append(record["key"])
        left[record["key"]] -= 1
        if left[record["key"]] >= 0:
            raise TimeoutError(f"{record['key']} timed out")

    out = run_with_retry([{"key": key} for key in "abc"], handler, (2, 4), (TimeoutError,), slept.append)
    assert "".join(seen) == "abcbcbc" and slept == [2, 4]
    assert out == [("ok", 1, None, None), ("ok", 3, None, None), ("dead", 3, "c timed out", None)]


def test_other_errors_are_not_retried():
    out = run_with_retry([{}], lambda record: record["gone"], transient=(TimeoutError,), sleep=None)
    assert out == [("dead", 1, "'gone'", None)]


def test_letters_leave_once_their_handler_recovers(spark, tmp_path):
    """A made-up parcel service that is closed at first, and later turns down only parcels without a street."""
    closed = tmp_path / "closed"
    closed.touch()

    def deliver(parcel):
        if closed.exists():
            raise ConnectionError("closed")
        return f"left at {parcel['street']}" if parcel.get("street") else parcel["street"]

    parcels = spark.createDataFrame([("p1", "Elm 4"), ("p2", None), ("p3", "Oak 9")], "parcel string, street string")
    outcomes = apply_with_retry(parcels, deliver, ["parcel"], waits=(0.0,), transient=(ConnectionError,))
    letters = spark.createDataFrame(dead_letters(outcomes).collect(), "payload string, error string, attempts int")
    assert {(row.error, row.attempts) for row in letters.collect()} == {("closed", 2)} and letters.count() == 3
    closed.unlink()
    still = replay_dead_letters(letters, deliver, waits=(0.0,), transient=(ConnectionError,)).collect()
    assert [(row.payload, row.error, row.attempts) for row in still] == [('{"parcel":"p2"}', "'street'", 1)]


# --- HTML extraction --------------------------------------------------------------------------


def test_profile_parser_edge_cases():
    # Made-up profile page for the test.
    html = """<html><head><script>var t='<h1 class="company-name">T</h1><a class="company-link" href="/x">';</script></head>
    <body><h1 class="company-name title"><span class="kana">abc</span>株式会社エー</h1>
    <div data-corporate-number="1234567890123"><dd class="address">  東京都港区 <b>x</b></dd>
    <dd class="employee-count">約1,200名 (2024年)<dd class="business-description">
    <p>nested</p>tail</dd></div>
    <ul><li><a class="company-link" href="../company/b#top">B<li><a class="ad" href="/ad">ad</a>
    <li><a class="company-link other" href="https://profile.directory.example/company/c?x=1">C</a>
    <li><a class="company-link">no href</a></ul></body></html>"""
    p = parse_profile(html, "https://profile.directory.example/company/a")
    assert p["company_name_text"] == "株式会社エー"
    assert p["corporate_number"] == "1234567890123"
    assert p["address_text"] == "  東京都港区 "
    assert p["employee_count_text"] == "約1,200名 (2024年)"
    assert p["business_description_text"].strip() == ""
    assert p["links"] == ["https://profile.directory.example/company/b#top", "https://profile.directory.example/company/c?x=1"]
    empty = parse_profile("", "https://x.example/")
    assert empty["company_name_text"] is None and empty["links"] == []


def test_rounding_matches_python(spark):
    import random

    from kigyo.functions.numeric import round_half_even

    rng = random.Random(7)
    vals = [i / 20000 for i in range(-20000, 20001)] + [rng.uniform(-1, 1) for _ in range(5000)]
    vals += [0.0625, -0.0625, 5e-5, -5e-5, 5e-4, -5e-4, 0.00015, 999.99995]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for places in (3, 4):
        got = [r[0] for r in df.select(round_half_even(F.col("v"), places)).collect()]
        assert [g for g, v in zip(got, vals) if g != round(v, places)] == []


def test_pages_keep_all_text_and_links_around_faulty_markup():
    # Made-up page for the test, with a bare "<", an impossible host and a stray marked section.
    html = """<h1 class="company-name">A < B</h1><a class="company-link" href="http://[bad">x</a><![odd]>
    <p class="address">1 <!-- note --> 2</p><a class="company-link" href="/next">y</a>"""
    page = parse_profile(html, "https://site.example/")
    assert page["company_name_text"] == "A < B" and page["address_text"] == "1 "
    assert page["links"] == ["http://[bad", "https://site.example/next"]


def test_long_chains_are_one_component(spark):
    from kigyo.operators.components import connected_components

    edges = spark.range(1, 1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(0, 1001), edges).collect()
    assert {(r["id"], r["label"]) for r in labels} == {(0, 0), *((i, 1) for i in range(1, 1001))}
