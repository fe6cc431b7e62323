"""Intent scoring jobs over the stored tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.functions.timeutil import as_date, date_range
from kigyo.operators import features as fops
from kigyo.operators import intent as ops
from kigyo.schemas import INTENT_SCORES
from kigyo.session import fresh_path
from kigyo.sources.tables import read_table


def activity_features(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    return fops.activity_features(read_table(spark, root, "activities"), as_of)


def employee_trend(spark: SparkSession, root: str) -> DataFrame:
    return fops.employee_trend(read_table(spark, root, "headcounts"))


def employee_growth(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", days: int = 90) -> DataFrame:
    return fops.employee_growth(read_table(spark, root, "headcounts"), as_of, days)


def hiring_intent(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    return ops.hiring_intent(read_table(spark, root, "activities"), as_of)


def growth_intent(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    return ops.growth_intent(read_table(spark, root, "headcounts"), as_of)


def funding_intent(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    return ops.funding_intent(read_table(spark, root, "activities"), as_of)


def hiring_resumed(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    return ops.hiring_resumed(read_table(spark, root, "activities"), as_of)


def intent_score(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    return ops.intent_scores(read_table(spark, root, "activities"), read_table(spark, root, "headcounts"), as_of)


def _mart(spark: SparkSession, root: str, as_of) -> DataFrame:
    return ops.intent_mart(
        read_table(spark, root, "companies"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "headcounts"),
        as_of,
    )


def write_score_partitions(scores: DataFrame, target: str) -> None:
    """Replace only the score_date partitions present in ``scores``.

    Rows are shuffled by date first so each date folder receives a few large
    files instead of one small file per task.
    """
    (
        scores.hint("rebalance", F.col("score_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("score_date")
        .parquet(target)
    )


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(INTENT_SCORES).parquet(target)


def intent_mart(
    spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", target: str | None = None
) -> DataFrame:
    """Score every master company for ``as_of`` and replace that date's partition."""
    target = target or fresh_path(spark, "intent_scores")
    write_score_partitions(_mart(spark, root, as_of), target)
    return read_scores(spark, target).filter(F.col("score_date") == F.lit(as_date(as_of))).select(*ops.SCORE_COLUMNS)


def intent_backfill(
    spark: SparkSession,
    root: str,
    start: str | _dt.date = "2024-06-01",
    end: str | _dt.date = "2024-06-30",
    target: str | None = None,
) -> DataFrame:
    """Rebuild daily scores for every date in [start, end], replacing those partitions.

    All dates are computed in one plan, from what changes each day, and written with a dynamic partition overwrite,
    which replaces exactly the rebuilt dates.
    """
    target = target or fresh_path(spark, "intent_scores")
    scores = ops.intent_mart_range(
        read_table(spark, root, "companies"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "headcounts"),
        start,
        end,
    )
    write_score_partitions(scores, target)
    lo, hi = as_date(start), as_date(end)
    return read_scores(spark, target).filter(F.col("score_date").between(F.lit(lo), F.lit(hi))).select(
        *ops.SCORE_COLUMNS
    )


def top_intent_companies(
    spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", k: int = 20
) -> DataFrame:
    return ops.top_intent_companies(
        read_table(spark, root, "companies"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "headcounts"),
        as_of,
        k,
    )


def target_list(
    spark: SparkSession,
    root: str,
    prefecture_codes: Sequence[str] | None = ("13", "14"),
    min_employees: int | None = 50,
    max_employees: int | None = 999,
    industry_codes: Sequence[str] | None = None,
    crm_linked: bool | None = True,
    min_composite: float | None = 0.3,
    hiring_only: bool = False,
    as_of: str | _dt.date = "2024-06-30",
    k: int = 1000,
) -> DataFrame:
    return ops.target_list(
        read_table(spark, root, "companies"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "headcounts"),
        prefecture_codes, min_employees, max_employees, industry_codes, crm_linked,
        min_composite, hiring_only, as_of, k,
    )


# Check SQL (DuckDB) over the stored tables: the rows each job above must return.
# Scores are rounded with printf('%.4f'), which rounds the exact binary value
# half-to-even like Python's round().


def features_sql(as_of: str = "2024-06-30") -> str:
    age = f"(DATE '{as_of}' - CAST(activity_date AT TIME ZONE 'UTC' AS DATE))"
    return f"""
SELECT company_id,
  count(DISTINCT activity_id) FILTER (WHERE activity_type = 'job_posting' AND {age} BETWEEN 0 AND 29)::INTEGER AS job_postings_30d,
  count(DISTINCT activity_id) FILTER (WHERE activity_type = 'job_posting' AND {age} BETWEEN 30 AND 59)::INTEGER AS job_postings_prev_30d,
  count(DISTINCT activity_id) FILTER (WHERE activity_type = 'funding' AND {age} BETWEEN 0 AND 89)::INTEGER AS funding_events_90d,
  count(DISTINCT activity_id) FILTER (WHERE activity_type = 'news' AND {age} BETWEEN 0 AND 29)::INTEGER AS news_mentions_30d
FROM activities GROUP BY company_id
"""


def growth_sql(as_of: str = "2024-06-30", days: int = 90) -> str:
    return f"""
WITH h AS (
  SELECT company_id, observed_on, employee_count, snapshot_id FROM headcounts
  WHERE employee_count IS NOT NULL AND observed_on <= DATE '{as_of}'),
latest AS (
  SELECT company_id, arg_max(employee_count, (observed_on, snapshot_id)) AS latest_count FROM h GROUP BY company_id),
base AS (
  SELECT company_id, arg_max(employee_count, (observed_on, snapshot_id)) AS base_count FROM h
  WHERE observed_on <= DATE '{as_of}' - INTERVAL {days} DAY GROUP BY company_id)
SELECT ids.company_id, latest.latest_count::INTEGER AS latest_count, base.base_count::INTEGER AS base_count,
  CASE WHEN latest.latest_count IS NULL OR base.base_count IS NULL OR base.base_count = 0 THEN 0.0
       ELSE latest.latest_count::DOUBLE / base.base_count - 1.0 END AS employee_growth_rate
FROM (SELECT DISTINCT company_id FROM headcounts) ids
LEFT JOIN latest USING (company_id) LEFT JOIN base USING (company_id)
"""


def _clamp(x: str) -> str:
    return f"greatest(0.0, least(1.0, {x}))"


def _r4(x: str) -> str:
    return f"printf('%.4f', {x})::DOUBLE"


def scores_from_features_sql(features: str, as_of: str = "2024-06-30") -> str:
    """Scores over a relation with company_id, the four counts and g."""
    hiring = _clamp(
        "(CASE WHEN job_postings_prev_30d = 0 THEN (CASE WHEN job_postings_30d > 0 THEN 1.0 ELSE 0.0 END) "
        "ELSE job_postings_30d::DOUBLE / job_postings_prev_30d END) / 3.0"
    )
    growth = _clamp("g / 0.5")
    funding = _clamp("funding_events_90d / 2.0")
    news = _clamp("news_mentions_30d / 10.0")
    return f"""
SELECT company_id, DATE '{as_of}' AS score_date,
  {_r4(hiring)} AS hiring_intent, {_r4(growth)} AS growth_intent, {_r4(funding)} AS funding_intent,
  {_r4(f"0.35 * {hiring} + 0.30 * {growth} + 0.25 * {funding} + 0.10 * {news}")} AS composite_score,
  'v1.0.0' AS model_version, job_postings_30d
FROM ({features})
"""


def mart_features_sql(as_of: str = "2024-06-30") -> str:
    return f"""
SELECT ids.company_id,
  coalesce(f.job_postings_30d, 0) AS job_postings_30d, coalesce(f.job_postings_prev_30d, 0) AS job_postings_prev_30d,
  coalesce(f.funding_events_90d, 0) AS funding_events_90d, coalesce(f.news_mentions_30d, 0) AS news_mentions_30d,
  coalesce(g.employee_growth_rate, 0.0) AS g
FROM (SELECT DISTINCT company_id FROM companies) ids
LEFT JOIN ({features_sql(as_of)}) f USING (company_id)
LEFT JOIN ({growth_sql(as_of)}) g USING (company_id)
"""


def intent_mart_sql(as_of: str = "2024-06-30") -> str:
    return f"""
SELECT company_id, score_date, hiring_intent, growth_intent, funding_intent, composite_score, model_version
FROM ({scores_from_features_sql(mart_features_sql(as_of), as_of)})
"""


ACTIVITY_FEATURES_SQL = features_sql()

EMPLOYEE_GROWTH_SQL = growth_sql()

EMPLOYEE_TREND_SQL = """
WITH d AS (
  SELECT company_id, observed_on, employee_count FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, observed_on ORDER BY snapshot_id DESC) AS rn
    FROM headcounts WHERE employee_count IS NOT NULL) WHERE rn = 1)
SELECT company_id, observed_on, employee_count,
  lag(observed_on) OVER w AS previous_on, lag(employee_count) OVER w AS previous_count,
  (employee_count - lag(employee_count) OVER w)::INTEGER AS change,
  CASE WHEN lag(employee_count) OVER w IS NULL OR lag(employee_count) OVER w = 0 THEN NULL
       ELSE (employee_count - lag(employee_count) OVER w)::DOUBLE / lag(employee_count) OVER w END AS change_rate
FROM d WINDOW w AS (PARTITION BY company_id ORDER BY observed_on)
"""

HIRING_INTENT_SQL = f"""
SELECT company_id, hiring_intent FROM ({scores_from_features_sql(
    f"SELECT *, 0.0 AS g FROM ({features_sql()})")})
"""

FUNDING_INTENT_SQL = f"""
SELECT company_id, funding_intent FROM ({scores_from_features_sql(
    f"SELECT *, 0.0 AS g FROM ({features_sql()})")})
"""

GROWTH_INTENT_SQL = f"""
SELECT company_id, growth_intent FROM ({scores_from_features_sql(
    f"SELECT company_id, 0 AS job_postings_30d, 0 AS job_postings_prev_30d, 0 AS funding_events_90d, "
    f"0 AS news_mentions_30d, employee_growth_rate AS g FROM ({growth_sql()})")})
"""

HIRING_RESUMED_SQL = f"""
SELECT company_id, job_postings_30d, job_postings_prev_30d FROM ({features_sql()})
WHERE job_postings_30d > 0 AND job_postings_prev_30d = 0
"""

INTENT_SCORE_SQL = f"""
SELECT company_id, score_date, hiring_intent, growth_intent, funding_intent, composite_score, model_version
FROM ({scores_from_features_sql(f'''
  SELECT coalesce(f.company_id, g.company_id) AS company_id,
    coalesce(f.job_postings_30d, 0) AS job_postings_30d, coalesce(f.job_postings_prev_30d, 0) AS job_postings_prev_30d,
    coalesce(f.funding_events_90d, 0) AS funding_events_90d, coalesce(f.news_mentions_30d, 0) AS news_mentions_30d,
    coalesce(g.employee_growth_rate, 0.0) AS g
  FROM ({features_sql()}) f FULL OUTER JOIN ({growth_sql()}) g ON f.company_id = g.company_id''')})
"""

INTENT_MART_SQL = intent_mart_sql()

INTENT_BACKFILL_SQL = "\nUNION ALL\n".join(
    intent_mart_sql(d.isoformat()) for d in date_range("2024-06-01", "2024-06-30")
)

TOP_INTENT_COMPANIES_SQL = f"""
SELECT row_number() OVER (ORDER BY s.composite_score DESC, s.company_id)::INTEGER AS rank,
  s.company_id, c.company_name, s.composite_score, s.hiring_intent, s.growth_intent, s.funding_intent
FROM ({intent_mart_sql()}) s JOIN companies c USING (company_id)
QUALIFY rank <= 20
"""

TARGET_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY s.composite_score DESC, c.company_id)::INTEGER AS rank,
  c.company_id, c.company_name, c.prefecture_code, c.industry_code, c.employee_count, s.composite_score
FROM companies c JOIN ({scores_from_features_sql(mart_features_sql())}) s USING (company_id)
WHERE c.prefecture_code IN ('13', '14') AND c.employee_count BETWEEN 50 AND 999
  AND (c.salesforce_account_id IS NOT NULL OR c.hubspot_company_id IS NOT NULL)
  AND s.composite_score >= 0.3
QUALIFY rank <= 1000
"""


def intent_model_training(
    spark: SparkSession,
    root: str,
    as_of: str | _dt.date = "2024-06-30",
    horizon_days: int = 90,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the learned intent model; return its score for every master company."""
    from kigyo.operators.learned_intent import learned_intent

    res = learned_intent(
        read_table(spark, root, "companies"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "headcounts"),
        read_table(spark, root, "deals"),
        model_path or fresh_path(spark, "intent_model"),
        as_of,
        horizon_days,
    )
    return res.scores


def intent_movers(
    spark: SparkSession,
    root: str,
    from_date: str | _dt.date = "2024-06-23",
    to_date: str | _dt.date = "2024-06-30",
    k: int = 50,
) -> DataFrame:
    """Companies whose intent moved most between two dates, for sales alerts."""
    return ops.intent_movers(
        read_table(spark, root, "companies"),
        read_table(spark, root, "activities"),
        read_table(spark, root, "headcounts"),
        from_date, to_date, k,
    )


INTENT_MOVERS_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(change) DESC, change DESC, company_id)::INTEGER AS rank,
  company_id, company_name, score_from, score_to, change,
  CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS direction
FROM (
  SELECT a.company_id, c.company_name, a.composite_score AS score_from, b.composite_score AS score_to,
    printf('%.4f', b.composite_score - a.composite_score)::DOUBLE AS change
  FROM ({intent_mart_sql("2024-06-23")}) a JOIN ({intent_mart_sql("2024-06-30")}) b USING (company_id)
  JOIN companies c USING (company_id))
QUALIFY rank <= 50
"""
