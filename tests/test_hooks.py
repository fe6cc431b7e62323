"""Opening lines for sales calls."""

from __future__ import annotations

import datetime as dt

from kigyo.operators.hooks import NO_OCCASION, call_openers
from kigyo.plans.deals import hook_talk_generation
from kigyo.sources.tables import read_table
from tests.conftest import data_root


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_occasion_and_relationship(spark):
    # Companies, titles and deals are made up for this test.
    companies = spark.createDataFrame([(i, f"{i}社") for i in range(1, 7)] + [(7, None)], "company_id long, company_name string")
    activities = [
        (1, 1, "funding", "2024-06-01 00:00", "調達%s"), (2, 1, "news", "2024-06-30 23:59", "新製品"),
        (3, 2, "news", "2024-05-31 23:59", "古い"), (4, 2, "news", "2024-07-01 00:00", "未来"), (5, 2, "award", "2024-06-20", "賞"),
        (6, 3, "job_posting", "2024-06-20", "営業"), (7, 3, "job_posting", "2024-06-20", "開発"), (8, 3, "news", "2024-06-25", None),
    ]
    activities = spark.createDataFrame(
        [(i, c, kind, _at(day), title, _at(day)) for i, c, kind, day, title in activities],
        "activity_id long, company_id long, activity_type string, activity_date timestamp, title string, created_at timestamp",
    )
    deals = [
        (1, "won", "2024-01-01", "2024-02-01"), (1, "open", "2024-03-01", None), (2, "lost", "2024-01-01", "2024-02-01"),
        (3, "won", "2024-01-01", "2024-07-02"), (4, "won", "2024-07-01", "2024-07-02"), (5, "lost", "2024-01-01", None), (5, "open", "2024-01-01", None),
    ]
    deals = spark.createDataFrame(
        [(c, stage, _at(opened), closed and _at(closed)) for c, stage, opened, closed in deals],
        "company_id long, stage string, created_at timestamp, closed_at timestamp",
    )
    found = {row.company_id: row for row in call_openers(companies, activities, deals).collect()}
    assert {i: (row.relationship, row.activity_id) for i, row in found.items()} == {
        1: ("customer", 1), 2: ("lost", None), 3: ("in_talks", 7), 4: ("new", None), 5: ("in_talks", None), 6: ("new", None), 7: ("new", None),
    }
    assert "「調達%s」" in found[1].opening_line and found[1].opening_line.startswith("1社様、")
    assert found[2].opening_line.endswith(NO_OCCASION) and found[7].opening_line.startswith("ご担当者様、")


def test_every_company_gets_one_line(spark):
    root = data_root("odd")
    rows = hook_talk_generation(spark, root).collect()
    assert sorted(row.company_id for row in rows) == sorted(row.company_id for row in read_table(spark, root, "companies").collect())
    assert all(row.opening_line for row in rows) and any(row.activity_id for row in rows)
