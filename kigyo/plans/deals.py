"""Jobs for sales: deals, and shops that may change their platform."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kigyo.operators import deals as ops
from kigyo.operators import platforms
from kigyo.operators.hooks import call_openers
from kigyo.plans.intent import intent_mart_sql
from kigyo.sources.tables import read_table


def deal_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about each deal's company when the deal was opened."""
    return ops.deal_features(*[read_table(spark, root, name) for name in ("deals", "activities", "headcounts")])


def intent_backtest(
    spark: SparkSession, root: str, score_date: str | _dt.date = "2024-03-31", days: int = 90
) -> DataFrame:
    """Win rate and lift of each score band over the days after ``score_date``."""
    tables = [read_table(spark, root, name) for name in ("companies", "activities", "headcounts", "deals")]
    return ops.intent_backtest(*tables, score_date, days)


def ec_switch_score(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", days: int = 90) -> DataFrame:
    """How likely each company with a shop is to change its e-commerce platform soon."""
    tables = [read_table(spark, root, name) for name in ("companies", "activities", "platform_detections")]
    return platforms.ec_switch_score(*tables, as_of, days)


def hook_talk_generation(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", days: int = 30) -> DataFrame:
    """An opening line for a sales call to each company, from its recent activity and its deals."""
    return call_openers(*[read_table(spark, root, name) for name in ("companies", "activities", "deals")], as_of, days)


# Check SQL (DuckDB): the same rows by pairing every deal with all rows of its company.

DEAL_FEATURES_SQL = """
WITH opened AS (SELECT deal_id, company_id, stage, created_at AS t, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d FROM deals),
known AS (
  SELECT o.deal_id, a.activity_type AS kind, o.d - CAST(a.activity_date AT TIME ZONE 'UTC' AS DATE) AS age
  FROM opened o JOIN activities a ON a.company_id = o.company_id AND a.created_at <= o.t
  QUALIFY row_number() OVER (PARTITION BY o.deal_id, a.activity_id ORDER BY a.created_at DESC) = 1),
counted AS (
  SELECT deal_id,
    count(*) FILTER (kind = 'job_posting' AND age BETWEEN 0 AND 29) AS j, count(*) FILTER (kind = 'job_posting' AND age BETWEEN 30 AND 59) AS p,
    count(*) FILTER (kind = 'funding' AND age BETWEEN 0 AND 89) AS f, count(*) FILTER (kind = 'news' AND age BETWEEN 0 AND 29) AS n
  FROM known GROUP BY deal_id),
heads AS (
  SELECT o.deal_id, arg_max(h.employee_count, (h.observed_on, h.snapshot_id)) AS latest,
    arg_max(h.employee_count, (h.observed_on, h.snapshot_id)) FILTER (h.observed_on <= o.d - 90) AS base
  FROM opened o JOIN headcounts h ON h.company_id = o.company_id AND h.observed_on <= o.d AND h.employee_count IS NOT NULL
  GROUP BY o.deal_id)
SELECT deal_id, company_id, stage, coalesce(j, 0)::INTEGER AS job_postings_30d, coalesce(p, 0)::INTEGER AS job_postings_prev_30d,
  coalesce(f, 0)::INTEGER AS funding_events_90d, coalesce(n, 0)::INTEGER AS news_mentions_30d,
  CASE WHEN latest IS NULL OR base IS NULL OR base = 0 THEN 0.0 ELSE latest::DOUBLE / base - 1.0 END AS employee_growth_rate
FROM opened LEFT JOIN counted USING (deal_id) LEFT JOIN heads USING (deal_id)
"""

INTENT_BACKTEST_SQL = f"""
WITH scored AS (
  SELECT company_id, least(round(composite_score * 10000)::INTEGER // 1000, 9) AS band FROM ({intent_mart_sql("2024-03-31")})),
won AS (
  SELECT company_id, coalesce(sum(amount_jpy), 0) AS amount FROM deals
  WHERE stage = 'won' AND CAST(closed_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-29'
  GROUP BY company_id),
bands AS (
  SELECT b.band::INTEGER AS band, count(scored.company_id) AS companies, count(amount) AS won_companies,
    coalesce(sum(amount), 0)::BIGINT AS won_amount_jpy
  FROM range(10) b(band) LEFT JOIN scored ON scored.band = b.band LEFT JOIN won USING (company_id) GROUP BY b.band)
SELECT *, won_companies / nullif(companies, 0) AS win_rate,
  won_companies / nullif(companies, 0) / nullif((SELECT sum(won_companies) / nullif(sum(companies), 0) FROM bands), 0) AS lift
FROM bands
"""
