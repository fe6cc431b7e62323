"""Entity resolution: one record per company.

Records with a corporate number are resolved per number ('' is one value);
records without one are resolved per (name match key, prefecture code), nulls
grouping together.  The newest updated_at wins (null loses), ties go to the
smallest company_id, and whole rows are kept.

Both arms are computed by a single window over a composite key: the number, or
(null, name key, prefecture) when the number is null.  That reads the input
once and shuffles it once, and because the window is a top-1 ``row_number``
Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so a number or
name shared by a large share of rows ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.text import name_match_key

RESOLVED_COLUMNS = [
    "company_id", "corporate_number", "company_name", "prefecture_code", "address",
    "postal_code", "industry_code", "employee_count", "updated_at",
]


def _newest(df: DataFrame, keys: list[Column], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _default_order() -> list[Column]:
    return [F.col("updated_at").desc_nulls_last(), F.col("company_id").asc()]


def dedup_by_corporate_number(companies: DataFrame) -> DataFrame:
    """Newest record per non-null corporate number (exact text)."""
    src = companies.filter(F.col("corporate_number").isNotNull()).select(*RESOLVED_COLUMNS)
    return _newest(src, [F.col("corporate_number")], _default_order())


def dedup_by_name(companies: DataFrame) -> DataFrame:
    """Newest record per (name match key, prefecture) among records with no number."""
    src = companies.filter(F.col("corporate_number").isNull()).select(*RESOLVED_COLUMNS)
    return _newest(src, [name_match_key(F.col("company_name")), F.col("prefecture_code")], _default_order())


def resolution_keys(number: Column, name: Column, prefecture: Column) -> list[Column]:
    """Composite partition key: (number) or (null, name key, prefecture)."""
    no_number = number.isNull()
    return [number, F.when(no_number, name_match_key(name)), F.when(no_number, prefecture), no_number]


def resolve_entities(companies: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Union of both arms, computed with one scan and one window."""
    src = companies.select(*RESOLVED_COLUMNS)
    keys = resolution_keys(F.col("corporate_number"), F.col("company_name"), F.col("prefecture_code"))
    return _newest(src, keys, order or _default_order())
