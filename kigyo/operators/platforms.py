"""Which e-commerce platform each company's shop runs on, when it changed, and how likely the next change is."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.timeutil import as_date, date_lit, utc_date
from kigyo.operators.features import activity_features

FEATURES = ["days_on_platform", "past_changes", "platform_loss", "job_postings_30d", "funding_events_90d", "size"]
#: Days over which the shops that left a platform are counted.
LOSS_DAYS = 180
#: Share of shops lost that counts as a platform everybody leaves.
HIGH_LOSS = 0.2


def platform_spells(detections: DataFrame) -> DataFrame:
    """Spans in which a company's shop ran on one ``platform``: ``since`` its first and ``until`` its last sighting.

    Checks are irregular and now and then take a page for another platform.  So
    each day has the platform seen most on it (ties to the first name), and a
    span counts only if its platform was seen on two days in a row of checks.  Spans
    of one platform with only such mistakes between them are one span.
    """
    name = F.lower(F.trim("platform"))
    seen = detections.filter(F.col("platform").isNotNull() & (name != "")).select("company_id", "detection_id", utc_date(F.col("detected_at")).alias("day"), name.alias("platform")).distinct()
    counted = seen.groupBy("company_id", "day", "platform").agg(F.count("*").alias("n"))
    spans = counted.groupBy("company_id", "day").agg(F.min(F.struct((-F.col("n")).alias("n"), "platform"))["platform"].alias("platform"))
    spans = spans.select("company_id", "platform", F.col("day").alias("since"), F.col("day").alias("until"), F.lit(1).alias("days"))
    in_time = Window.partitionBy("company_id").orderBy("since")  # at most one row a day
    for _ in range(2):  # join equal neighbours; then drop spans of one day, and join what they held apart
        starts = F.coalesce((F.lag("platform").over(in_time) != F.col("platform")).cast("int"), F.lit(1))
        numbered = spans.withColumn("starts", starts).withColumn("span", F.sum("starts").over(in_time))
        spans = numbered.groupBy("company_id", "span", "platform").agg(
            F.min("since").alias("since"), F.max("until").alias("until"), F.sum("days").alias("days")
        ).filter("days > 1").drop("span")
    return spans.drop("days")


def switch_features(
    companies: DataFrame, activities: DataFrame, detections: DataFrame, as_of: str | _dt.date
) -> DataFrame:
    """What is known by ``as_of`` about each master company with a shop; later rows of all tables are left out."""
    day = as_date(as_of)
    spells = platform_spells(detections.filter(utc_date(F.col("detected_at")) <= date_lit(day)))
    newest = F.max(F.struct("since", "platform"))
    shops = spells.groupBy("company_id").agg(newest.alias("now"), (F.count("*") - 1).alias("past_changes"))
    shops = shops.select("company_id", "past_changes", F.col("now.platform").alias("platform"), F.col("now.since").alias("platform_since"))
    # A shop left a platform on the first day that it was seen on the next one.
    left = F.lead("since").over(Window.partitionBy("company_id").orderBy("since"))
    ends = spells.select("platform", left.alias("left"))
    lost = F.count_if(F.col("left") > date_lit(day - _dt.timedelta(days=LOSS_DAYS)))
    loss = ends.groupBy("platform").agg((lost / (lost + F.count_if(F.col("left").isNull()))).alias("platform_loss"))
    active = activity_features(activities.filter(utc_date(F.col("created_at")) <= date_lit(day)), day)
    known = shops.join(companies.select("company_id", "employee_count"), "company_id").join(loss, "platform", "left")
    known = known.join(active.select("company_id", "job_postings_30d", "funding_events_90d"), "company_id", "left")
    return known.select(
        "company_id", "platform", "platform_since", F.datediff(date_lit(day), "platform_since").alias("days_on_platform"), "past_changes",
        *[F.coalesce(x, F.lit(0)).alias(x) for x in ("platform_loss", "job_postings_30d", "funding_events_90d")],
        F.log1p(F.greatest(F.coalesce("employee_count", F.lit(0)), F.lit(0))).alias("size"),
    )


def ec_switch_score(
    companies: DataFrame, activities: DataFrame, detections: DataFrame, as_of: str | _dt.date = "2024-06-30", days: int = 90
) -> DataFrame:
    """How likely each company with a shop is to change its e-commerce platform in the next ``days`` days.

    ``rule_score`` is 0.5 for a platform that many shops leave (in proportion up
    to ``HIGH_LOSS``), 0.3 for funding in the last 90 days and 0.2 for job
    postings in the last 30.  ``learned_score`` is the probability by a logistic
    regression on what was known ``days`` days ago and the changes since; it is
    null where no or every shop changed, as nothing can be learned then.
    """
    day = as_date(as_of)
    before = day - _dt.timedelta(days=days)
    now = switch_features(companies, activities, detections, day)
    rule = (
        0.5 * F.least(F.col("platform_loss") / HIGH_LOSS, F.lit(1.0))
        + F.when(F.col("funding_events_90d") > 0, 0.3).otherwise(0.0) + F.when(F.col("job_postings_30d") > 0, 0.2).otherwise(0.0)
    )
    now = now.withColumn("rule_score", F.round(rule, 4))
    since = now.select("company_id", F.col("platform").alias("later"))
    known = switch_features(companies, activities, detections, before).join(since, "company_id")
    known = known.withColumn("label", (F.col("platform") != F.col("later")).cast("double"))
    if known.select("label").distinct().count() == 2:
        steps = [
            VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
        scored = Pipeline(stages=steps).fit(known).transform(now)
        scored = scored.withColumn("learned_score", F.round(vector_to_array("probability")[1], 6))
    else:
        scored = now.withColumn("learned_score", F.lit(None).cast("double"))
    return scored.select(
        "company_id", F.lit(day).alias("score_date"), "platform", "platform_since", "past_changes", "rule_score", "learned_score"
    )
