"""The daily job: land crawled pages, cleanse, gate, merge into the master and score.

Every stage reads what the one before it stored, so a company found only on a
new page reaches the scores.  All outputs of a run lie under one folder:

* ``landing``: records of the stored pages as gzipped JSON Lines
* ``silver/companies`` and ``silver/quarantine``: clean companies, and failing
  records with their errors
* ``gold/companies`` and ``gold/intent_scores``: the merged master and the day's
  scores, written only if the batch passes the quality gate
* ``stages``: the number of rows that each finished stage stored
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.functions.validation import validation_errors
from kigyo.operators import quality
from kigyo.operators.cleansing import cleanse_records, resolve_silver
from kigyo.operators.gold import merge_silver
from kigyo.operators.intent import intent_mart
from kigyo.plans.cleansing import QUARANTINE_COLUMNS
from kigyo.plans.intent import read_scores, write_score_partitions
from kigyo.session import fresh_path, remove_table, write_table
from kigyo.sources import bronze, pages
from kigyo.sources.tables import read_table

GOLD_COLUMNS = [
    "company_id", "corporate_number", "company_name", "prefecture_code", "address", "employee_count", "updated_at", "composite_score",
]


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed page records in the shape of parsed crawl lines; the path is that of their file, without a line number."""
    return bronze.read_landed(spark, folder).select(
        F.input_file_name().alias("path"), F.lit(None).cast("int").alias("line_no"), "dt", "hour",
        *[F.col(c).cast("timestamp") if c == "crawl_timestamp" else F.col(c) for c in bronze.RECORD_FIELDS],
        F.lit(None).cast("string").alias("corrupt_line"),
    )


def daily_refresh(
    spark: SparkSession,
    root: str,
    as_of: str | _dt.date = "2024-06-30",
    threshold: float = quality.PASS_RATE_TARGET,
    run_root: str | None = None,
    parsed_pages: str | None = None,
) -> DataFrame:
    """Run the whole daily job into the new folder ``run_root``; returns each firm of the merged master with its score.

    Runs that share the table ``parsed_pages`` parse a page only when it is new
    or has changed; without it, every page is parsed.

    The run fails with ``QualityGateBreached`` and publishes neither companies
    nor scores when the share of valid silver companies is below ``threshold``.
    """
    run_root = run_root or fresh_path(spark, "daily")

    def store(df: DataFrame, stage: str) -> DataFrame:
        df.write.parquet(f"{run_root}/{stage}")
        return record(spark.read.schema(df.schema).parquet(f"{run_root}/{stage}"), stage)

    def record(stored: DataFrame, stage: str) -> DataFrame:
        done = stored.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"))
        done.coalesce(1).write.mode("append").parquet(f"{run_root}/stages")
        return stored

    # Landing sorts its rows by time in a pass of its own, so pages are parsed into a table first.
    fetched = read_table(spark, root, "profile_pages")
    records = pages.extract_changed(fetched, parsed_pages) if parsed_pages else pages.profile_extract(fetched)
    extracted, extracted_path = write_table(records.drop("page_id"))
    landed = record(landed_records(spark, bronze.land_records(extracted, f"{run_root}/landing")), "landing")
    remove_table(spark, extracted_path)

    lines = bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines")).unionByName(landed)
    checked, checked_path = write_table(cleanse_records(lines, read_table(spark, root, "code_lists")))
    store(checked.filter(F.size("errors") > 0).select(*QUARANTINE_COLUMNS), "silver/quarantine")
    silver = store(resolve_silver(checked.filter(F.size("errors") == 0)), "silver/companies")
    remove_table(spark, checked_path)

    errors = validation_errors(F.col("company_name"), F.col("corporate_number"), employees=F.col("employee_count"))
    quality.enforce_gate(quality.quality_gate(silver.select(errors.alias("errors")), threshold).first())

    gold = store(merge_silver(read_table(spark, root, "companies"), silver), "gold/companies")
    scores = f"{run_root}/gold/intent_scores"
    activities, headcounts = read_table(spark, root, "activities"), read_table(spark, root, "headcounts")
    write_score_partitions(intent_mart(gold.select("company_id").distinct(), activities, headcounts, as_of), scores)
    scored = record(read_scores(spark, scores), "gold/intent_scores").select("company_id", "composite_score")
    return gold.join(scored, "company_id", "left").fillna(0.0, ["composite_score"]).select(*GOLD_COLUMNS)
