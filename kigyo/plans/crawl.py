"""Crawl-side jobs: page extraction, links, frontier, depth and bronze landing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.session import fresh_path
from kigyo.sources import bronze, pages
from kigyo.sources.tables import read_table

# Profile directory pages used as default crawl seeds.
PROFILE_BASE_URL = "https://profile.directory.example/company/"
DEFAULT_FRONTIER_SEEDS = f"{PROFILE_BASE_URL}stafina, ,{PROFILE_BASE_URL}logitera"
DEFAULT_DEPTH_SEEDS = (f"{PROFILE_BASE_URL}stafina", f"{PROFILE_BASE_URL}logitera", f"{PROFILE_BASE_URL}medicle")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_pages")


def profile_extract(spark: SparkSession, root: str) -> DataFrame:
    return pages.profile_extract(_pages(spark, root))


def page_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_fingerprint(_pages(spark, root))


def company_links(spark: SparkSession, root: str) -> DataFrame:
    return pages.company_links(_pages(spark, root))


def headcount_from_text(spark: SparkSession, root: str) -> DataFrame:
    return pages.headcount_from_text(_pages(spark, root))


def crawl_frontier(spark: SparkSession, root: str, seeds: str = DEFAULT_FRONTIER_SEEDS) -> DataFrame:
    return pages.crawl_frontier(_pages(spark, root), seeds)


def crawl_depth(spark: SparkSession, root: str, seeds: Sequence[str] = DEFAULT_DEPTH_SEEDS) -> DataFrame:
    return pages.crawl_depth(_pages(spark, root), list(seeds))


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    return bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines"))


def page_to_bronze(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Extract records from stored pages and land them as gzipped JSON Lines."""
    target = target or fresh_path(spark, "landing")
    records = pages.profile_extract(_pages(spark, root)).drop("page_id")
    folder = bronze.land_records(records, target)
    return bronze.read_landed(spark, folder)


def quarantine_routing(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Route landed records and write them partitioned by route."""
    from kigyo.operators.cleansing import quarantine_routing as route_records

    target = target or fresh_path(spark, "routed_records")
    routed = route_records(bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines")))
    routed.write.mode("error").partitionBy("route").parquet(target)
    cols = ["path", "line_no", "crawl_url", "company_name", "corporate_number", "route", "errors"]
    return spark.read.schema(routed.schema).parquet(target).select(*cols)


def changed_crawls(spark: SparkSession, root: str) -> DataFrame:
    from kigyo.operators.cleansing import changed_crawls as detect

    return detect(bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines")))
