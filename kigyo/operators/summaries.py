"""Template summaries for companies whose stored summary is stale.

A short Japanese text is assembled from the company dimension (name,
prefecture, industry, headcount) and the newest news titles, with native
string functions; it records the input hash it was built from, so the
staleness check recognizes it as fresh until the profile changes again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.timeutil import day_start_lit, instant_lit
from kigyo.operators.activity import latest_ingestion
from kigyo.operators.marts import stale_summaries
from kigyo.operators.master import dim_company

TEMPLATE_VERSION = "template-v1"


def generate_summaries(
    companies: DataFrame,
    code_lists: DataFrame,
    activities: DataFrame,
    summaries: DataFrame,
    now: str | _dt.datetime = "2024-07-01T00:00:00+00:00",
    valid_days: int = 30,
    news_items: int = 2,
) -> DataFrame:
    """One new summary row per company needing one (missing, expired or changed)."""
    stale = stale_summaries(companies, summaries, now)
    dim = dim_company(companies.join(stale.select("company_id"), "company_id", "left_semi"), code_lists)
    news = latest_ingestion(
        activities.filter((F.col("activity_type") == "news") & (F.col("activity_date") < instant_lit(now)) & F.col("title").isNotNull())
    ).join(stale.select("company_id"), "company_id", "left_semi")
    w = Window.partitionBy("company_id").orderBy(F.col("activity_date").desc(), F.col("activity_id").desc())
    top = news.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= news_items)
    titles = top.groupBy("company_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "title"))), lambda s: s["title"]).alias("titles")
    )
    j = dim.join(titles, "company_id", "left").join(stale, "company_id")
    where = F.when(F.col("prefecture_name").isNotNull(), F.concat(F.col("prefecture_name"), F.lit("に拠点を置く"))).otherwise(F.lit(""))
    what = F.when(F.col("industry_name").isNotNull(), F.concat(F.col("industry_name"), F.lit("の"))).otherwise(F.lit(""))
    size = F.when(F.col("employee_count").isNotNull(), F.format_string("従業員数は%d名です。", F.col("employee_count"))).otherwise(F.lit(""))
    recent = F.when(F.size(F.coalesce(F.col("titles"), F.array())) > 0, F.concat(F.lit("最近の動き: "), F.array_join("titles", "、"), F.lit("。"))).otherwise(F.lit(""))
    text = F.concat(F.coalesce(F.col("company_name"), F.lit("")), F.lit("は"), where, what, F.lit("企業です。"), size, recent)
    now_ts = instant_lit(now)
    return j.select(
        "company_id",
        text.alias("summary_text"),
        F.col("current_hash").alias("source_hash"),
        F.lit(TEMPLATE_VERSION).alias("model_version"),
        now_ts.alias("generated_at"),
        (now_ts + F.expr(f"INTERVAL {int(valid_days)} DAYS")).alias("expires_at"),
        F.col("reason"),
    )
