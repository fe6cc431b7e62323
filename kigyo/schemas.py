"""Explicit schemas of every table the pipeline reads or writes.

Reads always pass a schema so that a changed file footer or an inferred
partition column (``hour=07`` would otherwise become an integer) cannot change
types silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T, DT, B = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), DateType(), BooleanType()

CODE_LISTS = _schema(("kind", S), ("code", S), ("name", S), ("parent_code", S))

COMPANIES = _schema(
    ("company_id", L), ("corporate_number", S), ("company_name", S), ("company_name_normalized", S),
    ("prefecture_code", S), ("address", S), ("postal_code", S), ("industry_code", S),
    ("employee_count", I), ("capital_amount", L), ("listing_status", S), ("founded_date", DT),
    ("website_url", S), ("salesforce_account_id", S), ("hubspot_company_id", S),
    ("created_at", T), ("updated_at", T),
)

CRAWL_LINES = _schema(("path", S), ("line_no", I), ("line", S))

PROFILE_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", T), ("status", I), ("html", S))

COMPANY_CHANGES = _schema(
    ("change_id", L), ("company_id", L), ("corporate_number", S), ("company_name", S),
    ("prefecture_code", S), ("address", S), ("postal_code", S), ("industry_code", S),
    ("employee_count", I), ("website_url", S), ("salesforce_account_id", S), ("source", S),
    ("changed_at", T),
)

ACTIVITIES = _schema(
    ("activity_id", L), ("company_id", L), ("activity_type", S), ("activity_date", T),
    ("title", S), ("source_url", S), ("signal_strength", D), ("raw_payload", S), ("created_at", T),
)

HEADCOUNTS = _schema(("snapshot_id", L), ("company_id", L), ("observed_on", DT), ("employee_count", I), ("source", S))

LEADS = _schema(
    ("lead_id", L), ("crm", S), ("received_at", T), ("delivered_at", T), ("company_name", S),
    ("corporate_number", S), ("email", S), ("website_url", S),
)

CONTACTS = _schema(
    ("contact_id", L), ("company_id", L), ("full_name", S), ("email", S), ("department", S),
    ("job_title", S), ("updated_at", T),
)

OPTOUTS = _schema(("email", S), ("requested_at", T), ("channel", S))

DEALS = _schema(
    ("deal_id", L), ("company_id", L), ("crm", S), ("stage", S), ("amount_jpy", L),
    ("created_at", T), ("closed_at", T),
)

SUMMARIES = _schema(
    ("company_id", L), ("summary_text", S), ("source_hash", S), ("model_version", S),
    ("generated_at", T), ("expires_at", T),
)

PLATFORM_DETECTIONS = _schema(("detection_id", L), ("company_id", L), ("detected_at", T), ("page_url", S), ("platform", S))

EMBEDDINGS = _schema(("vec_id", L), ("embedding", ArrayType(FloatType())), ("label", I))

TABLES: dict[str, StructType] = {
    "code_lists": CODE_LISTS,
    "companies": COMPANIES,
    "crawl_lines": CRAWL_LINES,
    "profile_pages": PROFILE_PAGES,
    "company_changes": COMPANY_CHANGES,
    "activities": ACTIVITIES,
    "headcounts": HEADCOUNTS,
    "leads": LEADS,
    "contacts": CONTACTS,
    "optouts": OPTOUTS,
    "deals": DEALS,
    "summaries": SUMMARIES,
    "platform_detections": PLATFORM_DETECTIONS,
    "embeddings": EMBEDDINGS,
}

# A crawl record as the profile crawler emits it and as bronze JSON Lines hold it.
CRAWL_RECORD = _schema(
    ("source", S), ("crawl_url", S), ("crawl_timestamp", S), ("content_hash", S),
    ("company_name", S), ("corporate_number", S), ("address", S), ("employee_count", L),
    ("business_description", S), ("raw_html_length", L),
)

# Serving-layer intent scores.
INTENT_SCORES = _schema(
    ("company_id", L), ("score_date", DT), ("hiring_intent", D), ("growth_intent", D),
    ("funding_intent", D), ("composite_score", D), ("model_version", S),
)

ATTRIBUTES = MapType(StringType(), StringType())
