"""Deals without hindsight, score bands, and merged companies, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kigyo.operators import deals as ops
from kigyo.operators.merging import company_survivors, with_survivors
from kigyo.plans import deals, merging
from kigyo.sources.tables import read_table
from tests.conftest import data_root


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_only_what_was_ingested_by_then_counts(spark):
    activities = [
        (1, 7, "job_posting", "2024-03-01 05:00", "2024-03-10 12:00"),  # ingested late
        (2, 7, "job_posting", "2024-03-02 23:59", "2024-03-03 00:00"),
        (2, 7, "news", "2024-03-02 23:59", "2024-03-10 12:00:00.000001"),  # corrected later
        (3, 7, "funding", "2024-03-12 00:00", "2024-03-01 00:00"),  # dated ahead
    ]
    rows = [(i, c, kind, _at(day), _at(seen)) for i, c, kind, day, seen in activities]
    activities = spark.createDataFrame(rows, "activity_id long, company_id long, activity_type string, activity_date timestamp, created_at timestamp")
    headcounts = spark.createDataFrame(
        [(1, 7, dt.date(2023, 12, 1), 100), (2, 7, dt.date(2024, 3, 10), 150), (3, 7, dt.date(2024, 3, 11), 900)],
        "snapshot_id long, company_id long, observed_on date, employee_count int",
    )
    opened = ["2024-03-10 11:59", "2024-03-10 12:00", "2024-03-10 12:01", "2024-04-02 00:00", "2024-03-12 00:00"]
    opened = [(i, 7, "open", _at(day)) for i, day in enumerate(opened)] + [(9, 8, "won", _at("2024-03-10")), (10, 7, "won", None)]
    opened = spark.createDataFrame(opened, "deal_id long, company_id long, stage string, created_at timestamp")
    found = {row.deal_id: tuple(row)[3:] for row in ops.deal_features(opened, activities, headcounts).collect()}
    assert found == {
        0: (1, 0, 0, 0, 0.5), 1: (2, 0, 0, 0, 0.5), 2: (1, 0, 0, 1, 0.5), 3: (0, 1, 1, 0, 8.0),
        4: (1, 0, 1, 1, 8.0), 9: (0, 0, 0, 0, 0.0), 10: (0, 0, 0, 0, 0.0),
    }


def test_later_rows_change_no_deal(spark):
    root, cut = data_root("odd"), _at("2024-04-01")
    tables = {name: read_table(spark, root, name) for name in ("deals", "activities", "headcounts")}
    early = tables["deals"].filter(F.col("created_at") < F.lit(cut))
    known = tables["activities"].filter(F.col("created_at") < F.lit(cut)), tables["headcounts"].filter("observed_on < '2024-04-01'")
    assert sorted(ops.deal_features(early, *known).collect()) == sorted(
        ops.deal_features(early, tables["activities"], tables["headcounts"]).collect()
    )


def test_bands_add_up_and_stay_when_empty(spark):
    root = data_root("odd")
    found = deals.intent_backtest(spark, root).collect()
    assert sorted(row.band for row in found) == list(range(10))
    assert sum(row.companies for row in found) == read_table(spark, root, "companies").count()
    assert all(row.win_rate is None and row.lift is None for row in found if not row.companies)
    none = [read_table(spark, root, name).limit(0) for name in ("companies", "activities", "headcounts", "deals")]
    assert [row.companies for row in ops.intent_backtest(*none).collect()] == [0] * 10


def test_survivors(spark):
    rows = [  # id, number, name, prefecture, month of the last update
        (1, "11", "A", "13", 1), (2, "11", "B", "14", 2), (3, "11", "C", None, 2), (4, None, " 株式会社A ", None, 1), (5, "", "A", None, None),
        (6, None, "A", "13", 1), (7, None, "", "13", 1), (8, "", " ", "13", 1), (9, None, None, None, 1),
    ]
    rows = [(*row[:4], row[4] and dt.datetime(2024, row[4], 1)) for row in rows]
    companies = spark.createDataFrame(rows, "company_id long, corporate_number string, company_name string, prefecture_code string, updated_at timestamp")
    found = {row.company_id: row.survivor_id for row in company_survivors(companies).collect()}
    assert found == {1: 2, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    table = spark.createDataFrame([(1, "x"), (1, "x"), (99, "y"), (None, "z")], "company_id long, survivor string")
    assert sorted(with_survivors(table, company_survivors(companies)).collect(), key=str) == [(2, "x"), (2, "x"), (99, "y"), (None, "z")]


def test_merging_loses_no_row_and_is_done_once(spark, scratch_dir):
    root, target = data_root("odd"), scratch_dir + "/merged"
    report = merging.merge_duplicate_companies(spark, root, target)
    assert report.filter(F.size("merged_ids") > 0).count() > 0
    for name in merging.REFERRING:
        before, after = (read_table(spark, folder, name).drop("company_id") for folder in (root, target))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    again = merging.merge_duplicate_companies(spark, target)
    assert again.filter(F.size("merged_ids") > 0).isEmpty()
    assert again.count() == report.count() == read_table(spark, target, "companies").count()
