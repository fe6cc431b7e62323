"""A record handler for landed crawl lines: decode one line into a crawl record.

Used with the retry operator: a line that is not a valid crawl record raises
``MalformedRecord``, a permanent error that is dead-lettered without retries;
transient I/O errors raised by a wrapped sink would be retried.
"""

from __future__ import annotations

import json

STRING_FIELDS = (
    "source", "crawl_url", "crawl_timestamp", "content_hash", "company_name",
    "corporate_number", "address", "business_description",
)
INTEGER_FIELDS = ("employee_count", "raw_html_length")


class MalformedRecord(ValueError):
    """A landed line that cannot be a crawl record; retrying cannot help."""


def decode_crawl_line(row: dict) -> dict:
    """Decode the row's ``line`` into the ten crawl-record fields (missing keys are null)."""
    line = row.get("line")
    if line is None or not line.strip():
        raise MalformedRecord("blank line")
    try:
        obj = json.loads(line)
    except json.JSONDecodeError as exc:
        raise MalformedRecord(f"not JSON: {exc.msg}") from None
    if not isinstance(obj, dict):
        raise MalformedRecord("not a JSON object")
    for f in STRING_FIELDS:
        if obj.get(f) is not None and not isinstance(obj[f], str):
            raise MalformedRecord(f"{f} is not a string")
    for f in INTEGER_FIELDS:
        v = obj.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            raise MalformedRecord(f"{f} is not an integer")
    return {f: obj.get(f) for f in STRING_FIELDS + INTEGER_FIELDS}
