"""Intent scoring: per-company scores, the daily mart and lists built on it."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions import scoring as sc
from kigyo.functions.timeutil import as_date, date_lit, day_start_lit, utc_date
from kigyo.operators.features import FEATURE_COLUMNS, WINDOWS, activity_features, employee_growth

SCORE_COLUMNS = [
    "company_id", "score_date", "hiring_intent", "growth_intent", "funding_intent",
    "composite_score", "model_version",
]


def score_features(features: DataFrame, as_of) -> DataFrame:
    """Intent scores from feature columns (missing counts and growth are 0).

    Expects company_id, the four activity counts and employee_growth_rate;
    ``as_of`` is a date or a date column.  Keeps the feature columns so callers
    can filter on them.
    """
    score_date = as_of if isinstance(as_of, Column) else date_lit(as_of)
    hiring = sc.hiring_part(F.col("job_postings_30d"), F.col("job_postings_prev_30d"))
    growth = sc.growth_part(F.col("employee_growth_rate"))
    funding = sc.funding_part(F.col("funding_events_90d"))
    news = sc.news_part(F.col("news_mentions_30d"))
    f = features.withColumn("_score_date", score_date)
    if "score_date" in features.columns:
        f = f.drop("score_date")
    return f.withColumnRenamed("_score_date", "score_date").select(
        "*",
        sc.round4(hiring).alias("hiring_intent"),
        sc.round4(growth).alias("growth_intent"),
        sc.round4(funding).alias("funding_intent"),
        sc.round4(sc.composite(hiring, growth, funding, news)).alias("composite_score"),
        F.lit(sc.MODEL_VERSION).alias("model_version"),
    )


def _filled(df: DataFrame) -> DataFrame:
    return df.fillna(0, subset=FEATURE_COLUMNS).fillna(0.0, subset=["employee_growth_rate"])


def intent_features(
    companies: DataFrame | None,
    activities: DataFrame,
    headcounts: DataFrame,
    as_of: str | _dt.date = "2024-06-30",
) -> DataFrame:
    """Activity counts and 90-day growth per company.

    With ``companies`` the rows are exactly the distinct master company ids
    (inactive companies get zeros and rows of unknown companies are ignored);
    without it, every company seen in activities or headcounts.
    """
    if companies is not None:
        # Rows come from the master, so activities that cannot fall in any
        # window (older than 90 days, or after as_of) are pruned at the scan.
        d = as_date(as_of)
        activities = activities.filter(
            (F.col("activity_date") >= day_start_lit(d, days_back=89))
            & (F.col("activity_date") < day_start_lit(d, days_back=-1))
        )
        headcounts = headcounts.filter(F.col("observed_on") <= date_lit(d))
    feats = activity_features(activities, as_of)
    growth = employee_growth(headcounts, as_of, 90).select("company_id", "employee_growth_rate")
    if companies is None:
        base = feats.join(growth, "company_id", "full_outer")
    else:
        ids = companies.select("company_id")  # the master holds one row per company_id
        base = ids.join(feats, "company_id", "left").join(growth, "company_id", "left")
    return _filled(base)


def intent_scores(activities: DataFrame, headcounts: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    """Composite intent score for every company seen in activities or headcounts."""
    return score_features(intent_features(None, activities, headcounts, as_of), as_of).select(*SCORE_COLUMNS)


def intent_mart(
    companies: DataFrame, activities: DataFrame, headcounts: DataFrame, as_of: str | _dt.date = "2024-06-30"
) -> DataFrame:
    """One score per master company for ``as_of``, inactive companies included."""
    return score_features(intent_features(companies, activities, headcounts, as_of), as_of).select(*SCORE_COLUMNS)


def hiring_intent(activities: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    f = activity_features(activities, as_of)
    return f.select(
        "company_id",
        sc.round4(sc.hiring_part(F.col("job_postings_30d"), F.col("job_postings_prev_30d"))).alias("hiring_intent"),
    )


def funding_intent(activities: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    f = activity_features(activities, as_of)
    return f.select("company_id", sc.round4(sc.funding_part(F.col("funding_events_90d"))).alias("funding_intent"))


def growth_intent(headcounts: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    g = employee_growth(headcounts, as_of, 90)
    return g.select("company_id", sc.round4(sc.growth_part(F.col("employee_growth_rate"))).alias("growth_intent"))


def hiring_resumed(activities: DataFrame, as_of: str | _dt.date = "2024-06-30") -> DataFrame:
    """Companies posting jobs in the last 30 days after none in the 30 days before."""
    f = activity_features(activities, as_of)
    return f.filter((F.col("job_postings_30d") > 0) & (F.col("job_postings_prev_30d") == 0)).select(
        "company_id", "job_postings_30d", "job_postings_prev_30d"
    )


def top_intent_companies(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    as_of: str | _dt.date = "2024-06-30",
    k: int = 20,
) -> DataFrame:
    """The k master companies with the highest composite score (ties: smaller id).

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k
    rows), so nothing close to the whole table reaches one task.
    """
    scores = intent_mart(companies, activities, headcounts, as_of)
    names = companies.select("company_id", "company_name")
    top = scores.orderBy(F.col("composite_score").desc(), F.col("company_id").asc()).limit(k)
    ranked = top.join(names, "company_id", "left")
    w = Window.orderBy(F.col("composite_score").desc(), F.col("company_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "company_id", "company_name", "composite_score", "hiring_intent", "growth_intent", "funding_intent",
    )


def target_list(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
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
    """Sales target list: companies meeting every given filter, best k by score.

    Null values fail a filter; headcount bounds are inclusive.  Master filters
    are applied before scoring so that only candidate companies are joined with
    their features.
    """
    c = companies
    if prefecture_codes is not None:
        c = c.filter(F.col("prefecture_code").isin(list(prefecture_codes)))
    if min_employees is not None:
        c = c.filter(F.col("employee_count") >= min_employees)
    if max_employees is not None:
        c = c.filter(F.col("employee_count") <= max_employees)
    if industry_codes is not None:
        c = c.filter(F.col("industry_code").isin(list(industry_codes)))
    if crm_linked is True:
        c = c.filter(F.col("salesforce_account_id").isNotNull() | F.col("hubspot_company_id").isNotNull())
    elif crm_linked is False:
        c = c.filter(F.col("salesforce_account_id").isNull() & F.col("hubspot_company_id").isNull())
    feats = score_features(intent_features(c, activities, headcounts, as_of), as_of)
    if min_composite is not None:
        feats = feats.filter(F.col("composite_score") >= min_composite)
    if hiring_only:
        feats = feats.filter(F.col("job_postings_30d") > 0)
    attrs = c.select("company_id", "company_name", "prefecture_code", "industry_code", "employee_count")
    top = (
        feats.select("company_id", "composite_score")
        .orderBy(F.col("composite_score").desc(), F.col("company_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("composite_score").desc(), F.col("company_id").asc())
    joined = top.join(attrs, "company_id", "left")
    return joined.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "company_id", "company_name", "prefecture_code", "industry_code", "employee_count", "composite_score",
    )


def _range_changes(activities: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """By how much each activity count of a company changes on each day from ``start`` to ``end``.

    An activity adds one on the day it enters a window and takes it away on the
    day it leaves.  What happened before ``start`` is dated on ``start``.  Rows
    of one activity with different dates count once where their spans overlap.
    """
    rows = activities.filter(
        (F.col("activity_date") >= day_start_lit(start, days_back=89)) & (F.col("activity_date") < day_start_lit(end, days_back=-1))
        & F.col("activity_type").isin([kind for _, kind, *_ in WINDOWS])
    )
    rows = rows.select("company_id", "activity_id", "activity_type", utc_date(F.col("activity_date")).alias("day")).distinct()
    same = Window.partitionBy("company_id", "activity_id", "activity_type").orderBy("day")
    rows = rows.withColumn("previous", F.lag("day").over(same))
    spans = []
    for name, kind, youngest, oldest in WINDOWS:
        leaves = F.date_add("day", oldest + 1)
        enters = F.greatest(F.date_add("day", youngest), F.date_add("previous", oldest + 1), date_lit(start))
        steps = F.array(*[
            F.struct(at.alias("score_date"), *[F.lit(n if name == x else 0).alias(x) for x in FEATURE_COLUMNS])
            for at, n in ((enters, 1), (leaves, -1))
        ])
        spans.append(F.when((F.col("activity_type") == kind) & (enters < leaves), steps).otherwise(F.slice(steps, 1, 0)))
    changes = rows.select("company_id", F.inline(F.concat(*spans))).filter(F.col("score_date") <= date_lit(end))
    return changes.groupBy("company_id", "score_date").agg(*[F.sum(x).alias(x) for x in FEATURE_COLUMNS])


def _range_headcounts(headcounts: DataFrame, start: _dt.date, end: _dt.date, days: int, name: str) -> DataFrame:
    """The newest headcount that each day brings, ``days`` later. What was known before ``start`` is dated on ``start``."""
    day = F.greatest(F.date_add("observed_on", days), date_lit(start))
    known = headcounts.filter(F.col("employee_count").isNotNull() & (F.date_add("observed_on", days) <= date_lit(end)))
    return known.groupBy("company_id", day.alias("score_date")).agg(
        F.max(F.struct("observed_on", "snapshot_id", "employee_count")).alias(name)
    )


def intent_mart_range(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
) -> DataFrame:
    """Daily scores for every master company and every date in [start, end], in one plan.

    Equal to ``intent_mart`` for each date.  Activities and headcounts are
    reduced to what changes on a day, so what is shuffled of them does not grow
    with the number of dates; running sums and maxima then give every day.
    """
    s, e = as_date(start), as_date(end)
    grid = companies.select("company_id", F.explode(F.sequence(date_lit(s), date_lit(e))).alias("score_date"))
    changes = _range_changes(activities, s, e)
    latest, base = _range_headcounts(headcounts, s, e, 0, "latest"), _range_headcounts(headcounts, s, e, 90, "base")
    keys = ["company_id", "score_date"]
    days = grid.join(changes, keys, "left").join(latest, keys, "left").join(base, keys, "left")
    so_far = Window.partitionBy("company_id").orderBy("score_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest, base = (F.max(x).over(so_far)["employee_count"] for x in ("latest", "base"))
    features = days.select(
        *keys, *[F.coalesce(F.sum(x).over(so_far), F.lit(0)).cast("int").alias(x) for x in FEATURE_COLUMNS],
        latest.alias("latest"), base.alias("base"),
    )
    rate = F.when(F.col("base") != 0, F.col("latest") / F.col("base") - 1.0)
    features = features.withColumn("employee_growth_rate", F.coalesce(rate, F.lit(0.0)))
    return score_features(features, F.col("score_date")).select(*SCORE_COLUMNS)


def intent_movers(
    companies: DataFrame,
    activities: DataFrame,
    headcounts: DataFrame,
    from_date: str | _dt.date = "2024-06-23",
    to_date: str | _dt.date = "2024-06-30",
    k: int = 50,
) -> DataFrame:
    """The k master companies whose composite score changed most between two dates.

    Ranked by the absolute change (ties: larger rise first, then smaller
    company_id); ``direction`` is 'up', 'down' or 'flat'.  Both days are scored
    as daily marts, each pruning activities to its own 90-day window.
    """
    before = intent_mart(companies, activities, headcounts, from_date).select(
        "company_id", F.col("composite_score").alias("score_from")
    )
    after = intent_mart(companies, activities, headcounts, to_date).select(
        "company_id", F.col("composite_score").alias("score_to")
    )
    change = sc.round4(F.col("score_to") - F.col("score_from"))
    j = before.join(after, "company_id").withColumn("change", change)
    order = [F.abs(F.col("change")).desc(), F.col("change").desc(), F.col("company_id").asc()]
    top = j.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    direction = F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat")
    return top.join(companies.select("company_id", "company_name"), "company_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "company_id", "company_name",
        "score_from", "score_to", "change", direction.alias("direction"),
    )
