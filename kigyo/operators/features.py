"""Feature builders for intent scoring: activity counts and headcount growth."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.timeutil import as_date, date_lit, utc_date

#: Feature, activity type, and the youngest and oldest age in days that count.
WINDOWS = [
    ("job_postings_30d", "job_posting", 0, 29),
    ("job_postings_prev_30d", "job_posting", 30, 59),
    ("funding_events_90d", "funding", 0, 89),
    ("news_mentions_30d", "news", 0, 29),
]
FEATURE_COLUMNS = [name for name, *_ in WINDOWS]


def activity_features(activities: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    """Per-company activity counts in the windows that feed intent scoring.

    Age = as_of minus the UTC date of activity_date, in days; activities dated
    after as_of never count.  job_postings_30d: job_posting aged 0-29;
    job_postings_prev_30d: aged 30-59; funding_events_90d: funding aged 0-89;
    news_mentions_30d: news aged 0-29.  Each activity_id counts once.

    Two aggregation levels replace four DISTINCT counts (which Spark would
    expand into four copies of every row): first one row per (company,
    activity) with a flag per window, then sums per company.  Both levels
    aggregate partially before their shuffle, so a very active company does
    not concentrate raw rows in one task.
    """
    d = as_date(as_of)
    age = F.datediff(date_lit(d), utc_date(F.col("activity_date")))
    per_activity = activities.groupBy("company_id", "activity_id").agg(*[
        F.max(F.when((F.col("activity_type") == kind) & age.between(youngest, oldest), 1).otherwise(0)).alias(name)
        for name, kind, youngest, oldest in WINDOWS
    ])
    return per_activity.groupBy("company_id").agg(
        *[F.sum(c).cast("int").alias(c) for c in FEATURE_COLUMNS]
    )


def _one_per_day(headcounts: DataFrame) -> DataFrame:
    """Non-null observations, one per (company, day): the largest snapshot_id."""
    w = Window.partitionBy("company_id", "observed_on").orderBy(F.col("snapshot_id").desc())
    return (
        headcounts.filter(F.col("employee_count").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def employee_trend(headcounts: DataFrame) -> DataFrame:
    """Headcount change between consecutive observation days of each company."""
    daily = _one_per_day(headcounts)
    w = Window.partitionBy("company_id").orderBy("observed_on")
    prev_on = F.lag("observed_on").over(w)
    prev_count = F.lag("employee_count").over(w)
    out = daily.select(
        "company_id", "observed_on", "employee_count",
        prev_on.alias("previous_on"), prev_count.alias("previous_count"),
    )
    change = F.col("employee_count") - F.col("previous_count")
    return out.withColumn("change", change.cast("int")).withColumn(
        "change_rate",
        F.when(F.col("previous_count").isNull() | (F.col("previous_count") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("change").cast("double") / F.col("previous_count").cast("double")),
    )


def employee_growth(headcounts: DataFrame, as_of: str | _dt.date = "2024-06-30", days: int = 90) -> DataFrame:
    """Growth rate per company: latest count over the latest count at least ``days`` old, minus 1.

    Only non-null counts observed on or before as_of take part; on a day with
    several rows the largest snapshot_id wins.  The rate is 0.0 when there is
    no base, the base is 0, or there is no latest count.  One aggregation with
    partial (map-side) combining; no window is needed.
    """
    d = as_date(as_of)
    base_day = d - _dt.timedelta(days=days)
    usable = F.col("employee_count").isNotNull() & (F.col("observed_on") <= date_lit(d))
    key = F.struct("observed_on", "snapshot_id", "employee_count")
    agg = headcounts.groupBy("company_id").agg(
        F.max(F.when(usable, key)).alias("latest"),
        F.max(F.when(usable & (F.col("observed_on") <= date_lit(base_day)), key)).alias("base"),
    )
    latest = F.col("latest.employee_count")
    base = F.col("base.employee_count")
    rate = (
        F.when(latest.isNull() | base.isNull() | (base == 0), F.lit(0.0))
        .otherwise(latest.cast("double") / base.cast("double") - F.lit(1.0))
    )
    return agg.select(
        "company_id",
        latest.cast("int").alias("latest_count"),
        base.cast("int").alias("base_count"),
        rate.alias("employee_growth_rate"),
    )
