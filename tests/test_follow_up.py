"""What happens to records that fail: repairs, and requests for new crawls. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from kigyo.operators.requests import crawl_requests

NUMBER = "7" * 13
GARBLED = "りんご".encode().decode("latin-1")  # UTF-8 bytes read as Latin-1


def test_each_url_is_requested_once_for_its_first_reason(spark):
    leads = [(1, " https://a.example/#top "), (2, "https://a.example/"), (2, "https://a.example/"), (3, "https://stored.example/"), (4, " "), (5, None)]
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    routed = [
        ("https://a.example/", late, "p", 1, "recrawl"),
        ("https://b.example/", early, "p", 1, "publish"), ("https://b.example/", late, "p", 0, "recrawl"),
        ("https://c.example/", late, "p", 1, "publish"), ("https://c.example/", None, "q", 2, "recrawl"),
    ]
    got = crawl_requests(
        spark.createDataFrame(leads, "lead_id long, website_url string"),
        spark.createDataFrame(routed, "crawl_url string, crawl_timestamp timestamp, path string, line_no int, route string"),
        spark.createDataFrame([("https://b.example/",), ("https://d.example/",), (None,)], "url string"),
        spark.createDataFrame([("https://stored.example/",)], "url string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("https://a.example/", "lead", 2), ("https://b.example/", "recrawl", 0), ("https://d.example/", "link", 0),
    ]
