"""Leads and companies whose names share a long ending: only those that are similar enough match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kigyo.operators.matching import company_index, lead_matching
from kigyo.plans.matching import run_lead_matching
from kigyo.session import fresh_path

DAY = dt.datetime(2024, 6, 30)
COMPANIES = "company_id long, company_name string, corporate_number string, prefecture_code string, industry_code string, employee_count int"
LEADS = "lead_id long, company_name string, corporate_number string, website_url string, delivered_at timestamp"


def _companies(spark, *names):
    return spark.createDataFrame([(i, name, None, "13", "I", 10) for i, name in enumerate(names)], COMPANIES)


def _leads(spark, *names):
    return spark.createDataFrame([(i, name, None, f"https://firm-{i}.example/", DAY) for i, name in enumerate(names)], LEADS)


def test_all_leads_of_one_name_get_the_nearest_company_of_the_smallest_id(spark):
    companies = _companies(spark, "アイウエコンサルティング", "カキクケコンサルティング", "カキクコンサルティング", "株式会社カキクケコンサルティング")
    leads = _leads(spark, *["カキクケコンサルティング"] * 40, "サシスセコンサルティング", "キクケコンサルティング", None)
    found = {row.lead_id: (row.match_type, row.company_id) for row in lead_matching(leads, companies).collect()}
    assert found == {i: ("fuzzy", 1) for i in range(40)} | {40: ("none", None), 41: ("fuzzy", 1), 42: ("none", None)}


def test_firms_of_one_trade_that_match_no_company_are_to_be_crawled(spark):
    companies = _companies(spark, *(f"{a}{b}ウエコンサルティング" for a in "アイウエオ" for b in "カキクケコ"))
    leads = _leads(spark, *(f"{a}{b}ヌネコンサルティング" for a in "サシスセソ" for b in "タチツテト"), "アカウエコンサルティング")
    asked = run_lead_matching(spark, leads, companies, fresh_path(spark, "test_requests")).crawl_requests
    assert sorted(row.lead_id for row in asked.collect()) == list(range(25))


def test_an_index_in_an_earlier_format_is_not_read(spark):
    """A stream that goes on with newer code makes its index anew, beside the old one."""
    path = fresh_path(spark, "test_index")
    spark.createDataFrame([(0.6,)], "threshold double").write.parquet(f"{path}/done")
    companies = _companies(spark, "アイウエ")
    for _ in range(2):
        index = company_index(companies, path)
        assert index.postings.filter(F.col("place") == 0).count() == 1 and index.names.count() == 1
