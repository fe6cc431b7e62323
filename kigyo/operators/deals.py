"""What was known about a company when a deal was opened, and whether scores come before wins."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.timeutil import MICROS_PER_DAY, as_date, date_lit, utc_date
from kigyo.operators.features import FEATURE_COLUMNS, WINDOWS
from kigyo.operators.intent import intent_mart


def _known_changes(activities: DataFrame) -> DataFrame:
    """How each feature of a company changes at an instant (``at``, in microseconds).

    A row of an activity holds from its ingestion until the next one of the same
    activity.  Within that span it counts from the first day of a feature's
    window to the last, so each row adds one at one instant and takes it away at
    another.
    """
    ingested = Window.partitionBy("company_id", "activity_id").orderBy("created_at", "activity_type", "activity_date")
    known_from, known_to = F.unix_micros("created_at"), F.lead(F.unix_micros("created_at")).over(ingested)
    rows = activities.filter(F.col("created_at").isNotNull()).select(
        "company_id", "activity_type", F.unix_date(utc_date(F.col("activity_date"))).alias("day"),
        known_from.alias("known_from"), known_to.alias("known_to"),
    )

    def change(name: str, at: Column, n: int) -> Column:
        return F.struct(at.alias("at"), *[F.lit(n if name == x else 0).alias(x) for x in FEATURE_COLUMNS])

    spans = []
    for name, kind, youngest, oldest in WINDOWS:
        start = F.greatest("known_from", (F.col("day") + youngest).cast("long") * MICROS_PER_DAY)
        end = F.least("known_to", (F.col("day") + oldest + 1).cast("long") * MICROS_PER_DAY)  # skips a null known_to
        both = F.array(change(name, start, 1), change(name, end, -1))
        spans.append(F.when((F.col("activity_type") == kind) & (start < end), both).otherwise(F.slice(both, 1, 0)))
    changes = rows.filter(F.col("activity_type").isin([kind for _, kind, *_ in WINDOWS]) & F.col("day").isNotNull())
    changes = changes.select("company_id", F.inline(F.concat(*spans)))
    return changes.groupBy("company_id", "at").agg(*[F.sum(x).alias(x) for x in FEATURE_COLUMNS])


def _counts_at(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """The activity counts of each company at each instant when a deal of it was opened.

    Running sums in two steps, over days and then within the day, so that no
    task gets all changes of a very active company.
    """
    asked = deals.select("company_id", F.unix_micros("created_at").alias("at")).distinct().filter(F.col("at").isNotNull())
    active = activities.join(asked.select("company_id").distinct(), "company_id", "left_semi")
    zeros = [F.lit(0).cast("long").alias(x) for x in FEATURE_COLUMNS]
    rows = _known_changes(active).withColumn("asked", F.lit(False)).unionByName(asked.select("*", *zeros, F.lit(True).alias("asked")))
    rows = rows.withColumn("day", F.expr(f"at div {MICROS_PER_DAY}"))
    earlier = Window.partitionBy("company_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("company_id", "day").agg(*[F.sum(x).alias(x) for x in FEATURE_COLUMNS], F.max("asked").alias("asked"))
    before = days.select("company_id", "day", "asked", *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in FEATURE_COLUMNS])
    within = Window.partitionBy("company_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    that_day = rows.select("company_id", "day", "at", "asked", *[F.sum(x).over(within).alias(x) for x in FEATURE_COLUMNS])
    found = that_day.filter("asked").drop("asked").join(before.filter("asked").drop("asked"), ["company_id", "day"])
    return found.select("company_id", "at", *[(F.col(x) + F.col(f"{x}_before")).cast("int").alias(x) for x in FEATURE_COLUMNS])


def _growth_on(days: DataFrame, headcounts: DataFrame, span: int = 90) -> DataFrame:
    """``employee_growth_rate`` of each (company_id, day) in ``days``, as ``employee_growth`` gives it as of that day."""
    newest = F.max(F.struct("observed_on", "snapshot_id", "employee_count")).alias("seen")
    known = headcounts.filter(F.col("employee_count").isNotNull() & F.col("observed_on").isNotNull())
    known = known.groupBy("company_id", F.col("observed_on").alias("on")).agg(newest)
    asked = days.select("company_id", F.explode(F.array("day", F.date_sub("day", span))).alias("on")).distinct()
    rows = known.join(days.select("company_id").distinct(), "company_id", "left_semi").unionByName(asked, allowMissingColumns=True)
    rows = rows.groupBy("company_id", "on").agg(F.max("seen").alias("seen"))
    # One row for each day of a company at most, however many snapshots it has.
    so_far = Window.partitionBy("company_id").orderBy("on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = rows.select("company_id", "on", F.max("seen").over(so_far)["employee_count"].alias("count"))
    latest = counts.select("company_id", F.col("on").alias("day"), F.col("count").alias("latest"))
    base = counts.select("company_id", F.date_add("on", span).alias("day"), F.col("count").alias("base"))
    rate = F.when(F.col("base") != 0, F.col("latest") / F.col("base") - 1.0)
    return days.join(latest, ["company_id", "day"], "left").join(base, ["company_id", "day"], "left").select(
        "company_id", "day", F.coalesce(rate, F.lit(0.0)).alias("employee_growth_rate")
    )


def deal_features(deals: DataFrame, activities: DataFrame, headcounts: DataFrame) -> DataFrame:
    """The intent features of each deal's company as they were known when the deal was opened.

    Two clocks limit what counts: an activity's own date, by its age on the day
    of the deal, and its ingestion, which must not be later than the deal's
    ``created_at``.  Of an activity that was ingested several times, the latest
    row by then counts.  Growth compares the headcounts of that day and of 90
    days before.  So rows that arrive later never change a deal's features.

    Every deal stays, also of companies that nothing is known about; they have
    zeros, as has a deal without a date.
    """
    day, at = utc_date(F.col("created_at")), F.unix_micros("created_at")
    opened = deals.select("deal_id", "company_id", "stage", day.alias("day"), at.alias("at"))
    growth = _growth_on(opened.select("company_id", "day").filter("day is not null").distinct(), headcounts)
    found = opened.join(_counts_at(deals, activities), ["company_id", "at"], "left").join(growth, ["company_id", "day"], "left")
    return found.select(
        "deal_id", "company_id", "stage", *[F.coalesce(x, F.lit(0)).alias(x) for x in FEATURE_COLUMNS],
        F.coalesce("employee_growth_rate", F.lit(0.0)).alias("employee_growth_rate"),
    )


def intent_backtest(
    companies: DataFrame, activities: DataFrame, headcounts: DataFrame, deals: DataFrame,
    score_date: str | _dt.date = "2024-03-31", days: int = 90,
) -> DataFrame:
    """Deals won in the ``days`` days after ``score_date``, by the composite score that their companies had on it.

    One row for each tenth of the score, also where no company is.  ``lift`` is
    the band's win rate over that of all companies.
    """
    day = as_date(score_date)
    closed = utc_date(F.col("closed_at"))
    won = deals.filter((F.col("stage") == "won") & (closed > date_lit(day)) & (closed <= date_lit(day + _dt.timedelta(days=days))))
    won = won.groupBy("company_id").agg(F.coalesce(F.sum("amount_jpy"), F.lit(0)).alias("amount"))
    scored = intent_mart(companies, activities, headcounts, day)
    # Scores have four places, so whole ten-thousandths tell a band exactly.
    band = F.least(F.expr("cast(round(composite_score * 10000) as int) div 1000"), F.lit(9)).cast("int")
    found = scored.join(won, "company_id", "left").groupBy(band.alias("band")).agg(
        F.count("*").alias("companies"), F.count("amount").alias("won_companies"), F.sum("amount").alias("won_amount_jpy")
    )
    bands = companies.sparkSession.range(10).select(F.col("id").cast("int").alias("band"))
    names = ["companies", "won_companies", "won_amount_jpy"]
    whole = bands.join(found, "band", "left").select("band", *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in names])
    everyone = Window.partitionBy()  # ten rows
    rate = F.when(F.col("companies") > 0, F.col("won_companies") / F.col("companies"))
    overall = F.sum("won_companies").over(everyone) / F.nullif(F.sum("companies").over(everyone), F.lit(0))
    return whole.select("*", rate.alias("win_rate"), (rate / F.nullif(overall, F.lit(0.0))).alias("lift"))
