"""Pages are parsed one after another, however many a task is sent at once."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa

from kigyo.sources.html_profile import ProfileSelectors
from kigyo.sources.pages import parse_batches


def test_parsing_holds_one_page_at_a_time():
    size, n = 200_000, 200
    html = "<h1 class='company-name'>Firm</h1><p>" + "x" * size + "</p>"
    when = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    batch = pa.RecordBatch.from_pydict({
        "page_id": list(range(n)), "url": ["https://firm.example/"] * n, "fetched_at": [when] * n,
        "content_hash": ["0"] * n, "raw_html_length": [len(html)] * n, "html": [html] * n,
    })
    tracemalloc.start()
    rows = [row for part in parse_batches(iter([batch]), ProfileSelectors()) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [row["page_id"] for row in rows] == list(range(n)) and {row["company_name_text"] for row in rows} == {"Firm"}
    assert peak < 10 * size
