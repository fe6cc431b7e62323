"""Curated marts for sales users: deal history, dossiers, CRM exports, summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.text import sha256_hex
from kigyo.functions.timeutil import day_start_lit, instant_lit
from kigyo.operators.activity import latest_ingestion
from kigyo.operators.features import employee_growth
from kigyo.operators.master import prefecture_region, size_segment, with_prefecture_name


def deal_history(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Deal count, won amount, win rate and last deal time per master company.

    Deals are aggregated per company first (partial aggregation per task), so
    the join with the master carries one row per company.
    """
    won = F.col("stage") == F.lit("won")
    lost = F.col("stage") == F.lit("lost")
    agg = deals.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(won).alias("won_deals"),
        F.count_if(lost).alias("lost_deals"),
        F.coalesce(F.sum(F.when(won, F.col("amount_jpy"))), F.lit(0)).cast("long").alias("won_amount_jpy"),
        F.greatest(F.max("created_at"), F.max("closed_at")).alias("last_deal_at"),
    )
    decided = F.col("won_deals") + F.col("lost_deals")
    rate = F.when(decided == 0, F.lit(None).cast("double")).otherwise(F.col("won_deals") / decided)
    known = companies.select("company_id")
    return agg.join(known, "company_id", "left_semi").select(
        "company_id", "deals", "won_deals", "lost_deals", "won_amount_jpy", rate.alias("win_rate"), "last_deal_at"
    )


def stale_summaries(companies: DataFrame, summaries: DataFrame, now: str | _dt.datetime = "2024-07-01T00:00:00+00:00") -> DataFrame:
    """Companies whose summary is missing, expired or built from changed input.

    current_hash is the SHA-256 of ``company_name|address`` (null address as
    '').  The first applying reason is reported; fresh companies are absent.
    """
    current = sha256_hex(F.concat(F.col("company_name"), F.lit("|"), F.coalesce(F.col("address"), F.lit(""))))
    c = companies.select("company_id", current.alias("current_hash"))
    s = summaries.select("company_id", "source_hash", "expires_at", F.lit(True).alias("_has_summary"))
    j = c.join(s, "company_id", "left")
    now_ts = instant_lit(now)
    reason = (
        F.when(F.col("_has_summary").isNull(), F.lit("missing"))
        .when(F.col("expires_at").isNotNull() & (F.col("expires_at") <= now_ts), F.lit("expired"))
        .when(F.col("source_hash").isNull() | (F.col("source_hash") != F.col("current_hash")), F.lit("changed"))
    )
    return j.select("company_id", reason.alias("reason"), "current_hash").filter(F.col("reason").isNotNull())


def company_dossier(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    summaries: DataFrame,
    as_of: str | _dt.date = "2024-06-30",
    n: int = 5,
) -> DataFrame:
    """One research row per company: recent news, filings, jobs, growth and summary.

    Titles are those of the n newest distinct activities of each type dated on
    or before as_of (ties: larger activity_id), newest first.  The top-n per
    (company, type) is a ranked window limited per task before its shuffle;
    only those n rows per group are then collected into arrays.
    """
    kinds = {"news": "recent_news", "ir_filing": "recent_filings", "job_posting": "recent_jobs"}
    acts = activities.filter(
        F.col("activity_type").isin(list(kinds)) & (F.col("activity_date") < day_start_lit(as_of, days_back=-1))
    )
    distinct = latest_ingestion(acts)
    w = Window.partitionBy("company_id", "activity_type").orderBy(F.col("activity_date").desc(), F.col("activity_id").desc())
    top = distinct.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    grouped = top.groupBy("company_id").agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.when(F.col("activity_type") == F.lit(k), F.struct("_rank", "title")))),
                lambda s: s["title"],
            ).alias(out)
            for k, out in kinds.items()
        ]
    )
    growth = employee_growth(headcounts, as_of, 90).select("company_id", "employee_growth_rate")
    # Both the master and the summaries hold one row per company_id.
    summ = summaries.select("company_id", "summary_text")
    base = companies.select("company_id", "company_name")
    j = base.join(grouped, "company_id", "left").join(growth, "company_id", "left").join(summ, "company_id", "left")
    empty = F.array().cast("array<string>")
    return j.select(
        "company_id",
        "company_name",
        *[F.coalesce(F.col(out), empty).alias(out) for out in kinds.values()],
        F.coalesce(F.col("employee_growth_rate"), F.lit(0.0)).alias("employee_growth_rate"),
        "summary_text",
    )


def crm_attribute_export(
    companies: DataFrame,
    code_lists: DataFrame,
    scores: DataFrame,
    since: str | _dt.datetime = "2024-06-01T00:00:00+00:00",
) -> DataFrame:
    """Attributes to push to the CRM for linked companies changed since the last sync.

    ``scores`` is the intent mart for the export date (company_id,
    composite_score).
    """
    linked = companies.filter(
        (F.col("salesforce_account_id").isNotNull() | F.col("hubspot_company_id").isNotNull())
        & (F.col("updated_at") > instant_lit(since))
    )
    named = with_prefecture_name(linked, code_lists, "_prefecture")
    j = named.join(scores.select("company_id", "composite_score"), "company_id", "left")
    return j.select(
        "company_id", "salesforce_account_id", "hubspot_company_id", "employee_count",
        size_segment(F.col("employee_count")).alias("size_segment"),
        prefecture_region(F.col("_prefecture")).alias("region"),
        "industry_code", "composite_score",
    )
