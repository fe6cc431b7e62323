"""Service-level metrics of the data platform against their targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.functions.validation import validation_errors
from kigyo.operators.matching import lead_matching
from kigyo.operators.resolution import resolution_keys

# Targets: (comparison, value).
SLA_TARGETS = {
    "master_completeness": (">=", 0.995),
    "duplicate_rate": ("<", 0.001),
    "entity_match_rate": (">=", 0.98),
    "activity_freshness_p95_minutes": ("<", 60.0),
    "lead_latency_p95_minutes": ("<", 5.0),
}


def sla_report(companies: DataFrame, activities: DataFrame, leads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row per metric: value, target, comparison and whether it is met.

    * master_completeness: share of master records that pass validation and
      carry a corporate number, prefecture and industry;
    * duplicate_rate: share of master records that entity resolution folds
      into another record;
    * entity_match_rate: share of distinct leads matched by number or name;
    * activity_freshness_p95_minutes: p95 of (first ingestion - activity time);
    * lead_latency_p95_minutes: p95 of (first delivery - receipt) per lead.

    Percentiles are ``percentile_approx`` (mergeable sketches, rank error
    1/accuracy); every metric is one global aggregation.
    """
    errors = validation_errors(F.col("company_name"), F.col("corporate_number"), F.col("postal_code"), F.col("employee_count"))
    complete = (
        (F.size(errors) == 0) & F.col("corporate_number").isNotNull() & (F.col("corporate_number") != "")
        & F.col("prefecture_code").isNotNull() & F.col("industry_code").isNotNull()
    )
    completeness = companies.agg(
        (F.count_if(complete) / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("value")
    ).select(F.lit("master_completeness").alias("metric"), "value")
    keys = resolution_keys(F.col("corporate_number"), F.col("company_name"), F.col("prefecture_code"))
    groups = companies.groupBy(*(key.alias(f"_key{i}") for i, key in enumerate(keys))).agg(F.count(F.lit(1)).alias("n"))
    duplicates = groups.agg(
        F.coalesce((F.sum("n") - F.count(F.lit(1))) / F.sum("n"), F.lit(0.0)).alias("value")
    ).select(F.lit("duplicate_rate").alias("metric"), "value")
    matches = lead_matching(leads, companies).agg(
        (F.count_if(F.col("match_type") != "none") / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("value")
    ).select(F.lit("entity_match_rate").alias("metric"), "value")
    first = activities.groupBy("activity_id").agg(
        F.min("created_at").alias("c"), F.min_by("activity_date", "created_at").alias("d")
    )
    lag = (F.unix_micros("c") - F.unix_micros("d")) / F.lit(60_000_000.0)
    freshness = first.agg(F.percentile_approx(lag, 0.95, accuracy).alias("value")).select(
        F.lit("activity_freshness_p95_minutes").alias("metric"), "value"
    )
    lead_first = leads.groupBy("lead_id").agg(F.min_by("received_at", "delivered_at").alias("r"), F.min("delivered_at").alias("d"))
    latency = lead_first.agg(
        F.percentile_approx((F.unix_micros("d") - F.unix_micros("r")) / F.lit(60_000_000.0), 0.95, accuracy).alias("value")
    ).select(F.lit("lead_latency_p95_minutes").alias("metric"), "value")
    metrics = completeness.unionByName(duplicates).unionByName(matches).unionByName(freshness).unionByName(latency)
    targets = metrics.sparkSession.createDataFrame(
        [(m, c, float(v)) for m, (c, v) in SLA_TARGETS.items()], "metric string, comparison string, target double"
    )
    j = metrics.join(F.broadcast(targets), "metric")
    met = F.when(F.col("comparison") == ">=", F.col("value") >= F.col("target")).otherwise(F.col("value") < F.col("target"))
    return j.select("metric", F.col("value").cast("double").alias("value"), "comparison", "target", met.alias("meets_target"))
