"""Pages are parsed once, and again only after a change."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kigyo.plans import pipeline
from kigyo.session import write_table
from kigyo.sources.pages import extract_changed, profile_extract
from kigyo.sources.tables import read_table
from tests.conftest import data_root


def test_only_changed_pages_are_parsed(spark, scratch_dir):
    pages, store = read_table(spark, data_root("odd"), "profile_pages"), scratch_dir + "/parsed"
    plain = profile_extract(pages)
    found = extract_changed(pages, store)
    assert found.columns == plain.columns and Counter(found.collect()) == Counter(plain.collect())

    # Values marked in the store show which pages are not parsed again.
    marked = scratch_dir + "/marked"
    spark.read.parquet(store).withColumn("company_name", F.lit("stored")).write.parquet(marked)
    changed_id = plain.agg(F.min("page_id")).first()[0]
    changed = F.when(F.col("page_id") == changed_id, F.concat("html", F.lit(" "))).otherwise(F.col("html"))
    later, _ = write_table(pages.withColumn("html", changed).withColumn("fetched_at", F.expr("fetched_at + interval 1 day")))
    again = extract_changed(later, marked)
    assert [row.page_id for row in again.filter("company_name != 'stored'").collect()] == [changed_id]
    times = profile_extract(later).select("page_id", "crawl_timestamp", "content_hash")
    assert Counter(again.select(*times.columns).collect()) == Counter(times.collect())


def test_a_second_daily_run_parses_nothing(spark, scratch_dir):
    root, store = data_root("sf0.001"), scratch_dir + "/daily_pages"
    first = Counter(pipeline.daily_refresh(spark, root, parsed_pages=store).collect())
    parsed = spark.read.parquet(store).count()
    assert Counter(pipeline.daily_refresh(spark, root, parsed_pages=store).collect()) == first
    assert spark.read.parquet(store).count() == parsed > 0
    assert Counter(pipeline.daily_refresh(spark, root).collect()) == first
