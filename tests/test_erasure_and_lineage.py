"""Erasing people who opted out, the fate of crawl lines, and vectors of summaries."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from kigyo.functions.wording import wording_vector, wording_vector_of
from kigyo.operators import erasure
from kigyo.operators.lineage import crawl_lineage
from kigyo.plans import cleansing, privacy, text_quality
from kigyo.schemas import CRAWL_LINES
from kigyo.sources.tables import read_table
from tests.conftest import data_root

NOW = "2024-07-01T00:00:00+00:00"


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_erasure_of_each_person(spark):
    # People and addresses are made up for this test.
    optouts = spark.createDataFrame(
        [(" A@x.jp", _at("2024-06-30 00:00")), ("a@X.jp　", _at("2024-06-30 12:00")), ("b@x.jp", _at("2024-06-30 00:01")),
         ("c@x.jp", _at("2024-07-01 00:01")), ("d@x.jp", _at("2024-01-01")), (" ", _at("2024-01-01")), (None, _at("2024-01-01"))],
        "email string, requested_at timestamp",
    )
    contacts = spark.createDataFrame([(1, "a@x.jp"), (2, "A@X.JP "), (3, "c@x.jp"), (4, None), (5, "")], "contact_id long, email string")
    leads = spark.createDataFrame([(1, "b@x.jp"), (1, "B@x.jp"), (2, "c@x.jp"), (3, None), (4, " ")], "lead_id long, email string")
    requests = erasure.erasure_requests(optouts, NOW)
    found = {row.email: tuple(row)[2:] for row in erasure.erasure_report(requests, contacts, leads, NOW).collect()}
    assert found == {"a@x.jp": (2, 0, True), "b@x.jp": (0, 1, False), "d@x.jp": (0, 0, False)}
    assert sorted(row.contact_id for row in erasure.without_people(contacts, requests).collect()) == [3, 4, 5]
    left = [tuple(row) for row in erasure.without_emails(leads, requests).collect()]
    assert sorted(left, key=str) == [(1, None), (1, None), (2, "c@x.jp"), (3, None), (4, " ")]


def test_nothing_is_left_to_erase(spark, scratch_dir):
    root, target = data_root("odd"), scratch_dir + "/erased"
    report = privacy.optout_erasure(spark, root, target=target)
    assert not report.filter("contacts > 0").isEmpty()
    contacts, leads = read_table(spark, target, "contacts"), read_table(spark, target, "leads")
    again = erasure.erasure_report(report.select("email", "requested_at"), contacts, leads, NOW)
    assert again.filter("contacts > 0 or leads > 0 or overdue").isEmpty()
    before = read_table(spark, root, "leads").drop("email")
    assert before.exceptAll(leads.drop("email")).isEmpty() and leads.count() == before.count()


def test_end_of_each_line(spark):
    def record(**fields):
        return json.dumps({"company_name": "A社", "address": "東京都港区", "crawl_timestamp": "2024-06-01T00:00:00+00:00", "content_hash": "b"} | fields)

    texts = [
        " 　", "{", record(), record(content_hash="a"), record(crawl_timestamp=None, content_hash="a"), record(content_hash="a"),
        record(company_name=""), record(corporate_number="1234567890123"), record(address="大阪府", company_name="B社"),
        record(corporate_number="１２３４５６７８９０１２３", crawl_timestamp="2024-07-01T00:00:00+00:00", company_name="C社"),
    ]
    rows = [("p", i, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame([*rows, *rows[:8]], CRAWL_LINES)
    codes = spark.createDataFrame(
        [("prefecture", "13", "東京都", None), ("prefecture", "27", "大阪府", None)], "kind string, code string, name string, parent_code string"
    )
    master = [(9, None, "株式会社A社", "13"), (5, "", "Ａ社", "13"), (1, None, "A社", "27"), (7, "1234567890123", "Z", None)]
    master = spark.createDataFrame(master, "company_id long, corporate_number string, company_name string, prefecture_code string")
    found = {row.line_no: (row.outcome, row.errors, row.kept_line_no, row.company_id) for row in crawl_lineage(lines, codes, master).collect()}
    assert found == {
        0: ("blank", [], None, None), 1: ("corrupt", [], None, None), 2: ("superseded", [], 3, 5), 3: ("published", [], 3, 5),
        4: ("superseded", [], 3, 5), 5: ("superseded", [], 3, 5), 6: ("quarantined", ["company_name is required"], None, None),
        7: ("superseded", [], 9, 7), 8: ("published", [], 8, None), 9: ("published", [], 9, 7),
    }


def test_no_line_is_missing(spark):
    root = data_root("odd")
    found = cleansing.crawl_lineage(spark, root).cache()
    keys = read_table(spark, root, "crawl_lines").select("path", "line_no").distinct()
    assert found.count() == keys.count() and keys.join(found, ["path", "line_no"], "left_anti").isEmpty()
    published = found.filter("outcome = 'published'")
    assert published.count() == cleansing.silver_cleansing(spark, root).count()
    assert published.filter("path != kept_path or line_no != kept_line_no").isEmpty()
    beaten = found.filter("outcome = 'superseded'").select(F.col("kept_path").alias("path"), F.col("kept_line_no").alias("line_no"))
    assert not beaten.isEmpty() and beaten.join(published, ["path", "line_no"], "left_anti").isEmpty()
    assert not published.filter("company_id is not null").isEmpty()


def _shared_wording(a: str, b: str) -> float:
    a, b = ({text[i:i + 3] for i in range(max(1, len(text) - 2))} for text in (a, b))
    return len(a & b) / (len(a) * len(b)) ** 0.5


def test_vectors_are_close_where_wording_is_shared(spark, scratch_dir):
    root, target = data_root("odd"), scratch_dir + "/vectors"
    rows = text_quality.company_embeddings(spark, root, target).collect()
    texts = {row.company_id: row.summary_text for row in read_table(spark, root, "summaries").collect()}
    vectors = np.array([row.vector for row in rows])
    assert vectors.shape[1] == 512 and np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-3)
    true = np.array([[_shared_wording(texts[a.company_id], texts[b.company_id]) for b in rows[:150]] for a in rows[:150]])
    assert (abs(vectors[:150] @ vectors[:150].T - true) < 0.2).mean() > 0.95
    rejected = spark.read.parquet(target + "/rejected")
    assert rejected.count() + text_quality.display_safe_text(spark, root).count() == len(texts)


def test_vectors_of_odd_texts(spark):
    texts = ["", "a", "ab", "ab\0", "𠮷野家", "あ" * 100_000, None]
    found = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string").select("i", wording_vector(F.col("text")).alias("v"))
    found = {row.i: row.v for row in found.collect()}
    assert found.pop(6) is None
    assert all(abs(np.linalg.norm(v) - 1) < 1e-3 for v in found.values())
    assert found[2] != found[3] and np.array_equal(np.float32(found[4]), wording_vector_of("𠮷野家"))
