"""Data-quality operators: validation, gates, constraint audits and SLA metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.validation import validation_errors

PASS_RATE_TARGET = 0.995


class QualityGateBreached(RuntimeError):
    """Raised when a non-empty batch misses the validation pass-rate threshold."""


def validate_companies(companies: DataFrame) -> DataFrame:
    """Ordered validation errors for every record; an empty list passes."""
    return companies.select(
        "company_id",
        validation_errors(
            F.col("company_name"), F.col("corporate_number"), F.col("postal_code"), F.col("employee_count")
        ).alias("errors"),
    )


def validation_failures(companies: DataFrame) -> DataFrame:
    """Failing records with their errors and the raw fields that were checked."""
    errors = validation_errors(
        F.col("company_name"), F.col("corporate_number"), F.col("postal_code"), F.col("employee_count")
    )
    return (
        companies.select(
            "company_id", "company_name", "corporate_number", "postal_code", "employee_count", errors.alias("errors")
        )
        .filter(F.size("errors") > 0)
    )


def validation_summary(validated: DataFrame, threshold: float = PASS_RATE_TARGET) -> DataFrame:
    """One row: total, passed, pass_rate (0.0 when empty) and ok.

    ``validated`` has an ``errors`` array column.  A single global aggregation
    with map-side partial counts.
    """
    agg = validated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.size("errors") == 0).alias("passed"),
    )
    rate = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("passed") / F.col("total"))
    return agg.select(
        "total",
        F.coalesce(F.col("passed"), F.lit(0)).cast("long").alias("passed"),
        rate.alias("pass_rate"),
        (rate >= F.lit(threshold)).alias("ok"),
    )


def quality_gate(validated: DataFrame, threshold: float = PASS_RATE_TARGET) -> DataFrame:
    """validation_summary plus ``breached``: a non-empty batch that is not ok."""
    s = validation_summary(validated, threshold)
    return s.withColumn("breached", (F.col("total") > 0) & ~F.col("ok"))


def enforce_gate(gate_row) -> None:
    """Fail the run when the gate is breached; an empty batch never breaches."""
    if gate_row["breached"]:
        raise QualityGateBreached(
            f"validation pass rate {gate_row['pass_rate']:.4f} is below the threshold "
            f"({gate_row['passed']} of {gate_row['total']} records passed)"
        )


# Declared maximum lengths (characters) of the master table's text columns.
LENGTH_LIMITS = {
    "corporate_number": 13,
    "company_name": 500,
    "company_name_normalized": 500,
    "prefecture_code": 2,
    "postal_code": 8,
    "industry_code": 10,
    "listing_status": 20,
    "website_url": 500,
    "salesforce_account_id": 18,
    "hubspot_company_id": 50,
}


def constraint_audit(companies: DataFrame) -> DataFrame:
    """Violations of keys, uniqueness, not-null and length limits; one row per check.

    Key and uniqueness checks aggregate per key once (partial counts before the
    shuffle), then every check is summed in one more aggregation.
    """
    pk = (
        companies.groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("company_id").isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("v"))
        .select(F.lit("pk_company_id").alias("check_name"), F.col("v").cast("long").alias("violations"))
    )
    uq = (
        companies.filter(F.col("corporate_number").isNotNull())
        .groupBy("corporate_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))
        .select(F.lit("uq_corporate_number").alias("check_name"), F.col("v").cast("long").alias("violations"))
    )
    row_checks = {
        "nn_company_name": F.col("company_name").isNull(),
        "nn_created_at": F.col("created_at").isNull(),
        "nn_updated_at": F.col("updated_at").isNull(),
    }
    for col, limit in LENGTH_LIMITS.items():
        row_checks[f"len_{col}"] = F.length(col) > limit
    per_row = companies.agg(*[F.count_if(cond).alias(name) for name, cond in row_checks.items()])
    stacked = per_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in row_checks])
        ).alias("s")
    ).select("s.*")
    return pk.unionByName(uq).unionByName(stacked)


def approx_distinct_numbers(companies: DataFrame) -> DataFrame:
    """Distinct corporate numbers per prefecture, and the duplicate share.

    Counted exactly with two aggregation levels: (prefecture, number) first,
    whose map-side partial aggregation collapses repeats of a hot number on each
    executor before the shuffle, then per prefecture.  A HyperLogLog sketch
    (``approx_count_distinct``) would save that shuffle but is not exact for
    small groups, where the duplicate share matters most.
    """
    usable = F.col("corporate_number").isNotNull() & (F.col("corporate_number") != F.lit(""))
    per_number = companies.groupBy("prefecture_code", "corporate_number").agg(
        F.count(F.lit(1)).alias("_rows"), F.first(usable).alias("_usable")
    )
    agg = per_number.groupBy("prefecture_code").agg(
        F.sum("_rows").cast("long").alias("record_count"),
        F.count_if(F.col("_usable")).cast("double").alias("approx_distinct"),
        F.coalesce(F.sum(F.when(F.col("_usable"), F.col("_rows"))), F.lit(0)).alias("_with_number"),
    )
    share = F.when(F.col("_with_number") == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("approx_distinct") / F.col("_with_number")
    )
    return agg.select("prefecture_code", "record_count", "approx_distinct", share.alias("duplicate_share"))


def segment_counts(companies: DataFrame) -> DataFrame:
    """Company counts over the rollup (prefecture, size segment, industry).

    ``level`` is the number of grouped columns (3, 2, 1, 0), computed from
    ``grouping_id`` so that null values stay distinct from subtotal nulls.
    """
    from kigyo.operators.master import size_segment

    seg = companies.select("prefecture_code", size_segment(F.col("employee_count")).alias("size_segment"), "industry_code")
    agg = seg.rollup("prefecture_code", "size_segment", "industry_code").agg(
        F.count(F.lit(1)).alias("companies"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "prefecture_code", "size_segment", "industry_code", "companies")
