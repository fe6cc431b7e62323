"""The hourly cleansing job: landed crawl records to silver companies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.operators import cleansing as ops
from kigyo.operators import lineage
from kigyo.session import cut_lineage, fresh_path
from kigyo.sources import bronze
from kigyo.sources.tables import read_if_stored, read_table

QUARANTINE_COLUMNS = ["path", "line_no", "crawl_url", "company_name", "raw_corporate_number", "errors"]


@dataclass
class SilverResult:
    silver: DataFrame
    quarantine: DataFrame
    silver_path: str
    quarantine_path: str


def run_silver_cleansing(
    spark: SparkSession, bronze_rows: DataFrame, code_lists: DataFrame, silver_path: str, quarantine_path: str
) -> SilverResult:
    """Normalize, validate, quarantine failures and resolve the rest to silver.

    Normalized records are written once to the quarantine and silver outputs
    from a checkpointed intermediate, so the Python normalizer runs once per
    record.  Both outputs are overwritten, so a rerun on the same input gives
    the same tables.
    """
    checked = cut_lineage(ops.cleanse_records(bronze_rows, code_lists))
    checked.filter(F.size("errors") > 0).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    ops.resolve_silver(checked.filter(F.size("errors") == 0)).write.mode("overwrite").parquet(silver_path)
    return SilverResult(
        spark.read.parquet(silver_path).select(*ops.SILVER_COLUMNS),
        spark.read.parquet(quarantine_path),
        silver_path,
        quarantine_path,
    )


def silver_cleansing(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_path(spark, "silver")
    res = run_silver_cleansing(
        spark,
        bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines")),
        read_table(spark, root, "code_lists"),
        target + "/companies",
        target + "/quarantine",
    )
    return res.silver


REPROCESSED_COLUMNS = [
    "path", "line_no", "crawl_url", "company_name", "corporate_number", "business_description", "old_route", "new_route", "errors",
]


def run_quarantine_reprocess(spark: SparkSession, bronze_rows: DataFrame, target: str) -> DataFrame:
    """Repair and re-route quarantined records under ``target``; returns one row per record.

    ``released`` gains the records that now pass, in the shape of parsed crawl
    lines, ready for cleansing; those that an earlier run released are not added
    again.  ``quarantine`` is replaced by what stays, with its errors.
    """
    done = cut_lineage(ops.reprocess_quarantine(bronze_rows))
    released = done.filter(F.col("new_route") == "publish").select(*bronze.BRONZE_COLUMNS)
    earlier = read_if_stored(spark, f"{target}/released", released.schema)
    if earlier is not None:
        released = released.join(earlier.select("path", "line_no"), ["path", "line_no"], "left_anti").select(*bronze.BRONZE_COLUMNS)
    released.write.mode("append").parquet(f"{target}/released")
    done.filter(~F.col("new_route").isin("publish", "drop")).write.mode("overwrite").parquet(f"{target}/quarantine")
    return done.select(*REPROCESSED_COLUMNS)


def quarantine_reprocess(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair the quarantined records among the landed crawl lines and release those that now pass."""
    lines = bronze.parse_crawl_lines(read_table(spark, root, "crawl_lines"))
    return run_quarantine_reprocess(spark, lines, target or fresh_path(spark, "reprocessed"))


def crawl_lineage(spark: SparkSession, root: str) -> DataFrame:
    """What became of every landed crawl line, and the master company that it belongs to."""
    return lineage.crawl_lineage(*[read_table(spark, root, name) for name in ("crawl_lines", "code_lists", "companies")])
