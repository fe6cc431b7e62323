"""The company master together with newly crawled companies, one row per firm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.text import normalize_company_name, py_strip
from kigyo.operators.cleansing import normalize_crawl_number

FIRM_COLUMNS = ["corporate_number", "company_name", "prefecture_code", "address", "employee_count", "updated_at"]
#: New firms get ids below zero, where the master has none. Each hash leaves room for this many firms.
_ROOM = 16


def merge_silver(companies: DataFrame, silver: DataFrame) -> DataFrame:
    """Merge cleansed crawl records with the master; master rows are kept whatever their errors.

    A firm is one corporate number or, without one, one name and prefecture.
    It has the values of its newest row; on a tie the master wins, then its
    smallest ``company_id``.  A firm keeps its smallest id in the master; a new
    one gets a negative id made from its key, the same in every run on the same
    rows.  The master's other columns come from its newest row of the firm.

    Rows are aggregated before the shuffle, so a number or name that many rows
    share makes no large group.
    """
    others = [c for c in companies.columns if c not in [*FIRM_COLUMNS, "company_id"]]
    number = normalize_crawl_number(F.col("corporate_number"))
    master = companies.select(
        "company_id", F.when(number != "", number).alias("corporate_number"),
        normalize_company_name(F.col("company_name")).alias("company_name"), "prefecture_code",
        py_strip(F.col("address")).alias("address"), F.col("employee_count").cast("long").alias("employee_count"), "updated_at",
        F.struct("updated_at", -F.col("company_id"), *others).alias("others"),
    )
    crawled = silver.select(*FIRM_COLUMNS)
    rows = master.unionByName(crawled, allowMissingColumns=True)
    unnumbered = F.col("corporate_number").isNull()
    newest = F.struct(
        "updated_at", F.col("company_id").isNotNull(), -F.col("company_id"), "company_name", "prefecture_code", "address", "employee_count"
    )
    firms = rows.groupBy(
        "corporate_number", F.when(unnumbered, F.col("company_name")).alias("_name"),
        F.when(unnumbered, F.col("prefecture_code")).alias("_prefecture"),
    ).agg(F.min("company_id").alias("_known_id"), F.max(newest).alias("newest"), F.max("others").alias("others"))
    place = F.xxhash64("corporate_number", "_name", "_prefecture").bitwiseAND(F.lit((1 << 62) - _ROOM))
    alike = Window.partitionBy("_place").orderBy("corporate_number", "_name", "_prefecture")
    new_id = -(F.col("_place") + F.row_number().over(alike))
    return firms.withColumn("_place", place).select(
        F.coalesce("_known_id", new_id).alias("company_id"), "corporate_number",
        *[f"newest.{c}" for c in FIRM_COLUMNS[1:]], *[f"others.{c}" for c in others],
    )
