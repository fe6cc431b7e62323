"""Company-master jobs: normalization, enrichment, resolution, audits and marts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.functions.text import PY_WHITESPACE
from kigyo.functions.text import name_match_key as _name_match_key
from kigyo.functions.text import normalize_company_name as _normalize_company_name
from kigyo.operators import contacts as cops
from kigyo.operators import marts as mops
from kigyo.operators import master as ops
from kigyo.operators import quality as qops
from kigyo.operators import resolution as rops
from kigyo.operators.intent import intent_mart as _intent_mart
from kigyo.schemas import COMPANIES
from kigyo.session import fresh_path
from kigyo.sources.tables import read_table


def _companies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "companies")


def normalize_company_name(spark: SparkSession, root: str) -> DataFrame:
    """Normalized name of every lead's company name."""
    leads = read_table(spark, root, "leads")
    return leads.select(
        "lead_id", "delivered_at", "company_name",
        _normalize_company_name(F.col("company_name")).alias("normalized_name"),
    )


def name_match_key(spark: SparkSession, root: str) -> DataFrame:
    """Resolution key of every lead's company name."""
    leads = read_table(spark, root, "leads")
    return leads.select("lead_id", "delivered_at", "company_name", _name_match_key(F.col("company_name")).alias("match_key"))


def normalize_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_records(_companies(spark, root))


def size_segment(spark: SparkSession, root: str) -> DataFrame:
    c = _companies(spark, root)
    return c.select("company_id", "employee_count", ops.size_segment(F.col("employee_count")).alias("size_segment"))


def prefecture_region(spark: SparkSession, root: str) -> DataFrame:
    named = ops.with_prefecture_name(_companies(spark, root), read_table(spark, root, "code_lists"), "prefecture")
    return named.select("company_id", "prefecture", ops.prefecture_region(F.col("prefecture")).alias("region"))


def enrich_companies(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrich_companies(_companies(spark, root), read_table(spark, root, "code_lists"))


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return ops.dim_company(_companies(spark, root), read_table(spark, root, "code_lists"))


def validate_companies(spark: SparkSession, root: str) -> DataFrame:
    return qops.validate_companies(_companies(spark, root))


def validation_failures(spark: SparkSession, root: str) -> DataFrame:
    return qops.validation_failures(_companies(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return qops.validation_summary(qops.validate_companies(_companies(spark, root)))


def quality_gate(
    spark: SparkSession, root: str, threshold: float = qops.PASS_RATE_TARGET, enforce: bool = False
) -> DataFrame:
    """The gate row for the master table; with ``enforce`` a breach raises QualityGateBreached."""
    gate = qops.quality_gate(qops.validate_companies(_companies(spark, root)), threshold)
    if enforce:
        qops.enforce_gate(gate.first())
    return gate


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return qops.constraint_audit(_companies(spark, root))


def approx_distinct_numbers(spark: SparkSession, root: str) -> DataFrame:
    return qops.approx_distinct_numbers(_companies(spark, root))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return qops.segment_counts(_companies(spark, root))


def dedup_by_corporate_number(spark: SparkSession, root: str) -> DataFrame:
    return rops.dedup_by_corporate_number(_companies(spark, root))


def dedup_by_name(spark: SparkSession, root: str) -> DataFrame:
    return rops.dedup_by_name(_companies(spark, root))


def resolve_entities(spark: SparkSession, root: str) -> DataFrame:
    return rops.resolve_entities(_companies(spark, root))


def build_gold_companies(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Resolve master records and replace the gold table, partitioned by prefecture.

    The source is read with an explicit schema and the target is read back with
    one too, so prefecture codes such as '01' stay text.  Output files are
    rebalanced by prefecture so each partition folder gets a few large files.
    """
    silver = spark.read.schema(COMPANIES).parquet(silver_path)
    resolved = rops.resolve_entities(silver)
    (
        resolved.hint("rebalance", F.col("prefecture_code"))
        .write.mode("overwrite")
        .partitionBy("prefecture_code")
        .parquet(gold_path)
    )
    from kigyo.schemas import _schema, L, S, I, T

    gold_schema = _schema(
        ("company_id", L), ("corporate_number", S), ("company_name", S), ("address", S), ("postal_code", S),
        ("industry_code", S), ("employee_count", I), ("updated_at", T), ("prefecture_code", S),
    )
    return spark.read.schema(gold_schema).parquet(gold_path).select(*rops.RESOLVED_COLUMNS)


def gold_company_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from kigyo.sources.tables import table_path

    return build_gold_companies(spark, table_path(root, "companies"), target or fresh_path(spark, "gold_companies"))


def company_upsert(
    spark: SparkSession, root: str, now: str | _dt.datetime = "2024-07-01T00:00:00+00:00", target: str | None = None
) -> DataFrame:
    """Merge the change feed and write the result as a new snapshot folder."""
    target = target or fresh_path(spark, "company_snapshot")
    merged = ops.company_upsert(_companies(spark, root), read_table(spark, root, "company_changes"), now)
    merged.write.mode("error").parquet(target)
    return spark.read.schema(COMPANIES).parquet(target)


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of the company master: each version with its time span and source."""
    return ops.company_history(_companies(spark, root), read_table(spark, root, "company_changes"))


def optout_filter(spark: SparkSession, root: str) -> DataFrame:
    return cops.optout_filter(read_table(spark, root, "contacts"), read_table(spark, root, "optouts"))


def deliverable_contacts(spark: SparkSession, root: str) -> DataFrame:
    return cops.deliverable_contacts(read_table(spark, root, "contacts"), read_table(spark, root, "optouts"))


def deal_history(spark: SparkSession, root: str) -> DataFrame:
    return mops.deal_history(read_table(spark, root, "deals"), _companies(spark, root))


def stale_summaries(spark: SparkSession, root: str, now: str | _dt.datetime = "2024-07-01T00:00:00+00:00") -> DataFrame:
    return mops.stale_summaries(_companies(spark, root), read_table(spark, root, "summaries"), now)


def company_dossier(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", n: int = 5) -> DataFrame:
    return mops.company_dossier(
        _companies(spark, root), read_table(spark, root, "activities"), read_table(spark, root, "headcounts"),
        read_table(spark, root, "summaries"), as_of, n,
    )


def crm_attribute_export(
    spark: SparkSession,
    root: str,
    since: str | _dt.datetime = "2024-06-01T00:00:00+00:00",
    as_of: str | _dt.date = "2024-06-30",
) -> DataFrame:
    companies = _companies(spark, root)
    scores = _intent_mart(companies, read_table(spark, root, "activities"), read_table(spark, root, "headcounts"), as_of)
    return mops.crm_attribute_export(companies, read_table(spark, root, "code_lists"), scores, since)


# Check SQL (DuckDB) over the stored tables: the rows each job above must return.

_NAME_KEY = "regexp_replace(regexp_replace(company_name, '^ +| +$', '', 'g'), '^(株式会社|（株）|\\(株\\))', '')"

NAME_MATCH_KEY_SQL = f"""
SELECT lead_id, delivered_at, company_name, {_NAME_KEY} AS match_key FROM leads
"""

SIZE_SEGMENT_SQL = """
SELECT company_id, employee_count,
  CASE WHEN employee_count IS NULL THEN NULL WHEN employee_count < 50 THEN 'small'
       WHEN employee_count < 300 THEN 'mid' ELSE 'enterprise' END AS size_segment
FROM companies
"""

_REGION = """CASE WHEN {p} IS NULL OR {p} = '' THEN NULL
  WHEN {p} IN ('東京都', '神奈川県', '埼玉県', '千葉県', '茨城県', '栃木県', '群馬県') THEN 'kanto'
  WHEN {p} IN ('大阪府', '京都府', '兵庫県', '奈良県', '滋賀県', '和歌山県') THEN 'kansai'
  ELSE 'other' END"""

PREFECTURE_REGION_SQL = f"""
SELECT c.company_id, p.name AS prefecture, {_REGION.format(p="p.name")} AS region
FROM companies c LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE kind = 'prefecture') p
  ON c.prefecture_code = p.code
"""

DIM_COMPANY_SQL = f"""
SELECT c.company_id, c.company_name, c.corporate_number, c.prefecture_code, p.name AS prefecture_name,
  {_REGION.format(p="p.name")} AS region, c.industry_code, i.name AS industry_name,
  i.parent_code AS industry_division, c.employee_count
FROM companies c
LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE kind = 'prefecture') p ON c.prefecture_code = p.code
LEFT JOIN (SELECT DISTINCT code, name, parent_code FROM code_lists WHERE kind = 'industry') i ON c.industry_code = i.code
"""

_ERRORS = """list_filter([
  CASE WHEN company_name IS NULL OR company_name = '' THEN 'company_name is required' END,
  CASE WHEN coalesce(corporate_number, '') <> '' AND NOT regexp_matches(corporate_number, '^\\p{Nd}{13}\\n?$')
       THEN 'invalid corporate_number: ' || corporate_number END,
  CASE WHEN coalesce(postal_code, '') <> '' AND NOT regexp_matches(postal_code, '^\\p{Nd}{3}-?\\p{Nd}{4}\\n?$')
       THEN 'invalid postal_code: ' || postal_code END,
  CASE WHEN employee_count < 0 THEN 'employee_count must be a non-negative integer' END
], lambda x: x IS NOT NULL)"""

VALIDATE_COMPANIES_SQL = f"SELECT company_id, {_ERRORS} AS errors FROM companies"

VALIDATION_FAILURES_SQL = f"""
SELECT company_id, company_name, corporate_number, postal_code, employee_count, errors FROM (
  SELECT *, {_ERRORS} AS errors FROM companies) WHERE len(errors) > 0
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE len(errors) = 0) AS passed,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE len(errors) = 0))::DOUBLE / count(*) END AS pass_rate,
  CASE WHEN count(*) = 0 THEN false ELSE (count(*) FILTER (WHERE len(errors) = 0))::DOUBLE / count(*) >= 0.995 END AS ok
FROM ({VALIDATE_COMPANIES_SQL})
"""

QUALITY_GATE_SQL = f"""
SELECT total, passed, pass_rate, ok, total > 0 AND NOT ok AS breached FROM ({VALIDATION_SUMMARY_SQL})
"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'pk_company_id' AS check_name, coalesce(sum(n) FILTER (WHERE company_id IS NULL OR n > 1), 0)::BIGINT AS violations
FROM (SELECT company_id, count(*) AS n FROM companies GROUP BY company_id)
UNION ALL
SELECT 'uq_corporate_number', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT
FROM (SELECT corporate_number, count(*) AS n FROM companies WHERE corporate_number IS NOT NULL GROUP BY corporate_number)
UNION ALL SELECT 'nn_company_name', count(*) FILTER (WHERE company_name IS NULL) FROM companies
UNION ALL SELECT 'nn_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM companies
UNION ALL SELECT 'nn_updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM companies
UNION ALL SELECT 'len_corporate_number', count(*) FILTER (WHERE length(corporate_number) > 13) FROM companies
UNION ALL SELECT 'len_company_name', count(*) FILTER (WHERE length(company_name) > 500) FROM companies
UNION ALL SELECT 'len_company_name_normalized', count(*) FILTER (WHERE length(company_name_normalized) > 500) FROM companies
UNION ALL SELECT 'len_prefecture_code', count(*) FILTER (WHERE length(prefecture_code) > 2) FROM companies
UNION ALL SELECT 'len_postal_code', count(*) FILTER (WHERE length(postal_code) > 8) FROM companies
UNION ALL SELECT 'len_industry_code', count(*) FILTER (WHERE length(industry_code) > 10) FROM companies
UNION ALL SELECT 'len_listing_status', count(*) FILTER (WHERE length(listing_status) > 20) FROM companies
UNION ALL SELECT 'len_website_url', count(*) FILTER (WHERE length(website_url) > 500) FROM companies
UNION ALL SELECT 'len_salesforce_account_id', count(*) FILTER (WHERE length(salesforce_account_id) > 18) FROM companies
UNION ALL SELECT 'len_hubspot_company_id', count(*) FILTER (WHERE length(hubspot_company_id) > 50) FROM companies
"""

APPROX_DISTINCT_NUMBERS_SQL = """
SELECT prefecture_code, count(*) AS record_count,
  count(DISTINCT corporate_number) FILTER (WHERE corporate_number <> '')::DOUBLE AS approx_distinct,
  CASE WHEN count(*) FILTER (WHERE corporate_number <> '') = 0 THEN 0.0
       ELSE 1.0 - (count(DISTINCT corporate_number) FILTER (WHERE corporate_number <> ''))::DOUBLE
                  / count(*) FILTER (WHERE corporate_number <> '') END AS duplicate_share
FROM companies GROUP BY prefecture_code
"""

SEGMENT_COUNTS_SQL = """
SELECT (3 - (grouping(prefecture_code) + grouping(size_segment) + grouping(industry_code)))::INTEGER AS level,
  prefecture_code, size_segment, industry_code, count(*) AS companies
FROM (SELECT prefecture_code, industry_code,
        CASE WHEN employee_count IS NULL THEN NULL WHEN employee_count < 50 THEN 'small'
             WHEN employee_count < 300 THEN 'mid' ELSE 'enterprise' END AS size_segment FROM companies)
GROUP BY ROLLUP (prefecture_code, size_segment, industry_code)
"""

_RESOLVED = "company_id, corporate_number, company_name, prefecture_code, address, postal_code, industry_code, employee_count, updated_at"

DEDUP_BY_CORPORATE_NUMBER_SQL = f"""
SELECT {_RESOLVED} FROM (
  SELECT *, row_number() OVER (PARTITION BY corporate_number ORDER BY updated_at DESC NULLS LAST, company_id) AS rn
  FROM companies WHERE corporate_number IS NOT NULL) WHERE rn = 1
"""

DEDUP_BY_NAME_SQL = f"""
SELECT {_RESOLVED} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_NAME_KEY}, prefecture_code
                               ORDER BY updated_at DESC NULLS LAST, company_id) AS rn
  FROM companies WHERE corporate_number IS NULL) WHERE rn = 1
"""

RESOLVE_ENTITIES_SQL = f"{DEDUP_BY_CORPORATE_NUMBER_SQL}\nUNION ALL\n{DEDUP_BY_NAME_SQL}"

GOLD_COMPANY_BUILD_SQL = RESOLVE_ENTITIES_SQL

_FEED = ["corporate_number", "company_name", "prefecture_code", "address", "postal_code", "industry_code",
         "employee_count", "website_url", "salesforce_account_id"]

COMPANY_UPSERT_SQL = f"""
WITH ch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM company_changes) WHERE rn = 1),
j AS (
  SELECT coalesce(m.company_id, ch.company_id) AS cid, m.company_id IS NOT NULL AS in_master,
    ch.company_id IS NOT NULL AND (m.company_id IS NULL OR ch.changed_at > m.updated_at) AS apply,
    {", ".join(f"m.{c} AS m_{c}, ch.{c} AS c_{c}" for c in _FEED)},
    m.company_name_normalized, m.capital_amount, m.listing_status, m.founded_date, m.hubspot_company_id,
    m.created_at, m.updated_at
  FROM companies m FULL OUTER JOIN ch ON m.company_id = ch.company_id)
SELECT cid AS company_id,
  CASE WHEN apply THEN c_corporate_number ELSE m_corporate_number END AS corporate_number,
  CASE WHEN apply THEN c_company_name ELSE m_company_name END AS company_name,
  company_name_normalized,
  CASE WHEN apply THEN c_prefecture_code ELSE m_prefecture_code END AS prefecture_code,
  CASE WHEN apply THEN c_address ELSE m_address END AS address,
  CASE WHEN apply THEN c_postal_code ELSE m_postal_code END AS postal_code,
  CASE WHEN apply THEN c_industry_code ELSE m_industry_code END AS industry_code,
  CASE WHEN apply THEN c_employee_count ELSE m_employee_count END AS employee_count,
  capital_amount, listing_status, founded_date,
  CASE WHEN apply THEN c_website_url ELSE m_website_url END AS website_url,
  CASE WHEN apply THEN c_salesforce_account_id ELSE m_salesforce_account_id END AS salesforce_account_id,
  hubspot_company_id,
  CASE WHEN in_master THEN created_at ELSE TIMESTAMPTZ '2024-07-01 00:00:00+00' END AS created_at,
  CASE WHEN apply THEN TIMESTAMPTZ '2024-07-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM j
"""

# Python's white space as an RE2 class; braces doubled for str.format below.
_WS = "[" + "".join(f"\\x{{{{{ord(c):x}}}}}" for c in PY_WHITESPACE) + "]"
_EMAIL = "lower(regexp_replace({e}, '^" + _WS + "+|" + _WS + "+$', '', 'g'))"

OPTOUT_FILTER_SQL = f"""
SELECT * FROM contacts c
WHERE c.email IS NULL OR {_EMAIL.format(e="c.email")} NOT IN (
  SELECT {_EMAIL.format(e="email")} FROM optouts WHERE email IS NOT NULL)
"""

DELIVERABLE_CONTACTS_SQL = f"""
SELECT contact_id, company_id, full_name, e AS email FROM (
  SELECT *, {_EMAIL.format(e="email")} AS e FROM contacts WHERE email IS NOT NULL AND email <> '')
WHERE e <> '' AND e NOT IN (SELECT {_EMAIL.format(e="email")} FROM optouts WHERE email IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY company_id, e ORDER BY contact_id) = 1
"""

DEAL_HISTORY_SQL = """
SELECT company_id, count(*) AS deals, count(*) FILTER (WHERE stage = 'won') AS won_deals,
  count(*) FILTER (WHERE stage = 'lost') AS lost_deals,
  coalesce(sum(amount_jpy) FILTER (WHERE stage = 'won'), 0)::BIGINT AS won_amount_jpy,
  CASE WHEN count(*) FILTER (WHERE stage IN ('won', 'lost')) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE stage = 'won'))::DOUBLE / count(*) FILTER (WHERE stage IN ('won', 'lost')) END AS win_rate,
  greatest(max(created_at), max(closed_at)) AS last_deal_at
FROM deals WHERE company_id IN (SELECT company_id FROM companies) GROUP BY company_id
"""

STALE_SUMMARIES_SQL = """
SELECT company_id, reason, current_hash FROM (
  SELECT c.company_id, sha256(c.company_name || '|' || coalesce(c.address, '')) AS current_hash,
    CASE WHEN s.company_id IS NULL THEN 'missing'
         WHEN s.expires_at IS NOT NULL AND s.expires_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'expired'
         WHEN s.source_hash IS NULL OR s.source_hash <> sha256(c.company_name || '|' || coalesce(c.address, '')) THEN 'changed'
    END AS reason
  FROM companies c LEFT JOIN summaries s USING (company_id)) WHERE reason IS NOT NULL
"""


def sla_report(spark: SparkSession, root: str) -> DataFrame:
    from kigyo.operators.sla import sla_report as report

    return report(_companies(spark, root), read_table(spark, root, "activities"), read_table(spark, root, "leads"))


def embedding_neighbors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    from kigyo.operators.neighbors import embedding_neighbors as neighbors

    return neighbors(read_table(spark, root, "embeddings"), k)


def company_summary_generation(spark: SparkSession, root: str, now: str | _dt.datetime = "2024-07-01T00:00:00+00:00") -> DataFrame:
    """New template summaries for every company whose stored summary is stale."""
    from kigyo.operators.summaries import generate_summaries

    return generate_summaries(
        _companies(spark, root), read_table(spark, root, "code_lists"), read_table(spark, root, "activities"),
        read_table(spark, root, "summaries"), now,
    )


def _dossier_sql(as_of: str = "2024-06-30", n: int = 5) -> str:
    from kigyo.plans.intent import growth_sql

    def titles(kind: str) -> str:
        return f"list(title ORDER BY k) FILTER (WHERE activity_type = '{kind}' AND k <= {n})"

    return f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY created_at DESC) AS rn FROM activities
    WHERE activity_type IN ('news', 'ir_filing', 'job_posting')
      AND CAST(activity_date AT TIME ZONE 'UTC' AS DATE) <= DATE '{as_of}') WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, activity_type
                                   ORDER BY activity_date DESC, activity_id DESC) AS k FROM d),
t AS (SELECT company_id, {titles('news')} AS news, {titles('ir_filing')} AS filings, {titles('job_posting')} AS jobs
      FROM r GROUP BY company_id)
SELECT c.company_id, c.company_name,
  coalesce(t.news, []::VARCHAR[]) AS recent_news, coalesce(t.filings, []::VARCHAR[]) AS recent_filings,
  coalesce(t.jobs, []::VARCHAR[]) AS recent_jobs,
  coalesce(g.employee_growth_rate, 0.0) AS employee_growth_rate, s.summary_text
FROM companies c LEFT JOIN t USING (company_id)
LEFT JOIN ({growth_sql(as_of)}) g USING (company_id)
LEFT JOIN summaries s USING (company_id)
"""


COMPANY_DOSSIER_SQL = _dossier_sql()


def _crm_export_sql() -> str:
    from kigyo.plans.intent import intent_mart_sql

    seg = ("CASE WHEN c.employee_count IS NULL THEN NULL WHEN c.employee_count < 50 THEN 'small' "
           "WHEN c.employee_count < 300 THEN 'mid' ELSE 'enterprise' END")
    return f"""
SELECT c.company_id, c.salesforce_account_id, c.hubspot_company_id, c.employee_count, {seg} AS size_segment,
  {_REGION.format(p="p.name")} AS region, c.industry_code, s.composite_score
FROM companies c
LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE kind = 'prefecture') p ON c.prefecture_code = p.code
LEFT JOIN ({intent_mart_sql('2024-06-30')}) s USING (company_id)
WHERE (c.salesforce_account_id IS NOT NULL OR c.hubspot_company_id IS NOT NULL)
  AND c.updated_at > TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""


CRM_ATTRIBUTE_EXPORT_SQL = _crm_export_sql()

_FEED = ", ".join(ops.FEED_COLUMNS)

COMPANY_HISTORY_SQL = f"""
WITH records AS (
  SELECT company_id, updated_at AS valid_from, 'master' AS source, 9223372036854775807 AS change_id, {_FEED} FROM companies
  UNION ALL SELECT company_id, changed_at, source, change_id, {_FEED} FROM company_changes
), one AS (
  SELECT *, row({_FEED})::VARCHAR AS held FROM records
  QUALIFY row_number() OVER (PARTITION BY company_id, valid_from ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM one QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY company_id ORDER BY valid_from)
)
SELECT company_id, (row_number() OVER w)::INTEGER AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, source, {_FEED}
FROM starts WINDOW w AS (PARTITION BY company_id ORDER BY valid_from)
"""
