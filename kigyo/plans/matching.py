"""Matching jobs: name search, near duplicates, clusters and lead matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.operators import matching as ops
from kigyo.operators import requests
from kigyo.operators.cleansing import with_route
from kigyo.plans.crawl import DEFAULT_FRONTIER_SEEDS
from kigyo.session import cut_lineage, fresh_path
from kigyo.sources import bronze, pages
from kigyo.sources.tables import read_table

DEFAULT_SEARCHES = ("スタフィーナ", "ロジテラ物流", "メディクル")


def name_search(spark: SparkSession, root: str, queries: Sequence[str] = DEFAULT_SEARCHES, k: int = 10) -> DataFrame:
    return ops.name_search(read_table(spark, root, "companies"), list(queries), k)


def near_duplicate_companies(spark: SparkSession, root: str, threshold: float = ops.NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    return ops.near_duplicate_companies(read_table(spark, root, "companies"), threshold)


def company_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ops.company_clusters(read_table(spark, root, "companies"))


@dataclass
class LeadMatchResult:
    matches: DataFrame
    review_queue: DataFrame
    crawl_requests: DataFrame


def run_lead_matching(spark: SparkSession, leads: DataFrame, companies: DataFrame, target: str) -> LeadMatchResult:
    """Match leads, then write fuzzy matches to a review queue and unmatched leads to crawl requests."""
    ops.lead_matching(leads, companies).write.mode("overwrite").parquet(target + "/matches")
    matches = spark.read.parquet(target + "/matches")
    matches.filter(F.col("match_type") == "fuzzy").write.mode("overwrite").parquet(target + "/review_queue")
    firsts = ops.first_delivery(leads).select("lead_id", "company_name", "corporate_number", "website_url")
    (
        matches.filter(F.col("match_type") == "none").select("lead_id")
        .join(firsts, "lead_id")
        .write.mode("overwrite").parquet(target + "/crawl_requests")
    )
    return LeadMatchResult(
        matches,
        spark.read.parquet(target + "/review_queue"),
        spark.read.parquet(target + "/crawl_requests"),
    )


def lead_matching(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "lead_matching")
    res = run_lead_matching(spark, read_table(spark, root, "leads"), read_table(spark, root, "companies"), target)
    return res.matches


def crawl_requests(spark: SparkSession, root: str, target: str | None = None, seeds: str = DEFAULT_FRONTIER_SEEDS) -> DataFrame:
    """Pages to crawl next: for unmatched leads, for records in the wrong language, and along followed links.

    Unmatched leads without a website are written to ``manual_search`` under ``target``.
    """
    target = target or fresh_path(spark, "crawl_requests")
    unmatched = run_lead_matching(spark, read_table(spark, root, "leads"), read_table(spark, root, "companies"), target).crawl_requests
    unmatched.filter(requests.page_url(F.col("website_url")).isNull()).write.mode("overwrite").parquet(target + "/manual_search")
    stored = read_table(spark, root, "profile_pages")
    routed = with_route(bronze.good_records(bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines"))))
    return cut_lineage(requests.crawl_requests(unmatched, routed, pages.crawl_frontier(stored, seeds), stored))
