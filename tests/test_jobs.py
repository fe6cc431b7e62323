"""Job laws (reruns, snapshots, partition replacement) and plan shapes."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kigyo.plans import crawl, intent, master, pipeline
from kigyo.session import fresh_path
from kigyo.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_root

ROOT_SCALE = "sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_build_rerun_replaces(spark):
    root = data_root(ROOT_SCALE)
    target = fresh_path(spark, "test_gold_companies")
    a = spark_rows(master.gold_company_build(spark, root, target))
    b = spark_rows(master.gold_company_build(spark, root, target))
    assert sorted(a, key=repr) == sorted(b, key=repr)
    codes = {r[3] for r in a if r[3] is not None}
    assert all(isinstance(c, str) and len(c) == 2 for c in codes)


def test_resolution_is_idempotent(spark):
    from kigyo.operators.resolution import resolve_entities

    companies = read_table(spark, data_root(ROOT_SCALE), "companies")
    once = resolve_entities(companies)
    twice = resolve_entities(once.join(companies.select("company_id", "company_name_normalized", "capital_amount",
                                                        "listing_status", "founded_date", "website_url",
                                                        "salesforce_account_id", "hubspot_company_id", "created_at"),
                                       "company_id"))
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)


def test_intent_mart_replaces_only_its_date(spark):
    root = data_root(ROOT_SCALE)
    target = fresh_path(spark, "test_scores")
    intent.intent_mart(spark, root, "2024-06-29", target)
    intent.intent_mart(spark, root, "2024-06-30", target)
    intent.intent_mart(spark, root, "2024-06-30", target)
    stored = spark.read.parquet(target)
    per_day = {r["score_date"]: r["count"] for r in stored.groupBy("score_date").count().collect()}
    n = read_table(spark, root, "companies").select("company_id").distinct().count()
    assert per_day == {dt.date(2024, 6, 29): n, dt.date(2024, 6, 30): n}


def test_daily_refresh_publishes_nothing_below_the_threshold(spark):
    from kigyo.operators.quality import QualityGateBreached

    run = fresh_path(spark, "test_daily")
    with pytest.raises(QualityGateBreached):
        pipeline.daily_refresh(spark, data_root(ROOT_SCALE), threshold=1.01, run_root=run)
    stages = {r["stage"] for r in spark.read.parquet(f"{run}/stages").collect()}
    assert stages == {"landing", "silver/quarantine", "silver/companies"}
    assert not os.path.exists(f"{run}/gold")


def test_page_to_bronze_round_trip(spark):
    import glob
    import gzip
    import json

    from kigyo.plans import crawl

    root = data_root(ROOT_SCALE)
    target = fresh_path(spark, "test_landing")
    landed = crawl.page_to_bronze(spark, root, target)
    records = crawl.profile_extract(spark, root).collect()
    expected = []
    for r in records:
        ts = r["crawl_timestamp"].replace(tzinfo=dt.timezone.utc)
        expected.append((
            r["source"], r["crawl_url"], ts.isoformat(), r["content_hash"], r["company_name"], r["corporate_number"],
            r["address"], r["employee_count"], r["business_description"], r["raw_html_length"], ts.date(), ts.hour,
        ))
    assert sorted(spark_rows(landed), key=repr) == sorted(expected, key=repr)
    files = glob.glob(f"{target}/bronze/corporate_profile/company/dt=*/hour=*/*.json.gz")
    assert files and all("/hour=" in f and len(f.split("/hour=")[1].split("/")[0]) == 2 for f in files)
    fields = {"source", "crawl_url", "crawl_timestamp", "content_hash", "company_name", "corporate_number",
              "address", "employee_count", "business_description", "raw_html_length"}
    nulls = 0
    for f in files:
        with gzip.open(f, "rt", encoding="utf-8") as fh:
            for line in fh:
                obj = json.loads(line)
                assert set(obj) == fields
                nulls += sum(v is None for v in obj.values())
    assert nulls > 0
    again = crawl.page_to_bronze(spark, root, fresh_path(spark, "test_landing"))
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(landed), key=repr)


def test_quality_gate_enforce(spark):
    import pytest

    from kigyo.operators.quality import QualityGateBreached

    root = data_root(ROOT_SCALE)
    row = master.quality_gate(spark, root).first()
    if row["breached"]:
        with pytest.raises(QualityGateBreached, match=f"{row['pass_rate']:.4f}"):
            master.quality_gate(spark, root, enforce=True)
    assert master.quality_gate(spark, root, threshold=0.0, enforce=True).first()["breached"] is False
