"""The job that merges duplicate companies in all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kigyo.operators.merging import company_survivors, merge_report, with_survivors
from kigyo.session import fresh_path, write_table
from kigyo.sources.tables import read_table, table_path

#: Tables that refer to companies, with their id columns.
REFERRING = {"activities": "activity_id", "headcounts": "snapshot_id", "contacts": "contact_id", "deals": "deal_id"}


def merge_duplicate_companies(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the surviving companies, and the tables that refer to them with the survivors' ids, under ``target``.

    ``target`` then is a root folder for all jobs that read these tables, this
    one included, which finds nothing more to merge there.  Returns one row per
    surviving company with what was merged into it.
    """
    target = target or fresh_path(spark, "merged_companies")
    companies = read_table(spark, root, "companies")
    survivors, _ = write_table(company_survivors(companies))
    merged = survivors.filter("company_id != survivor_id")
    companies.join(merged, "company_id", "left_anti").write.mode("error").parquet(table_path(target, "companies"))
    for name in REFERRING:
        with_survivors(read_table(spark, root, name), merged).write.mode("error").parquet(table_path(target, name))
    return merge_report(survivors, {name: (read_table(spark, target, name), key) for name, key in REFERRING.items()})


# Check SQL (DuckDB) over the tables before the merge. The name key trims spaces and drops one leading company mark.

_NAME_KEY = "regexp_replace(regexp_replace(company_name, '^ +| +$', '', 'g'), '^(株式会社|（株）|\\(株\\))', '')"


def _count_sql(table: str, key: str) -> str:
    return (
        f"(SELECT count(DISTINCT {key}) FROM {table} t LEFT JOIN firms m USING (company_id) "
        f"WHERE coalesce(m.survivor_id, t.company_id) = f.survivor_id) AS {table}"
    )


#: The record that survives for each company, as common table expressions for queries that build on the merge.
SURVIVORS_SQL = f"""named AS (
  SELECT company_id, updated_at, prefecture_code, nullif(corporate_number, '') AS number, nullif({_NAME_KEY}, '') AS name FROM companies),
firms AS (
  SELECT company_id, first_value(company_id) OVER (
    PARTITION BY number, CASE WHEN number IS NULL THEN name END,
      CASE WHEN number IS NULL AND name IS NOT NULL THEN prefecture_code END,
      CASE WHEN number IS NULL AND name IS NULL THEN company_id END
    ORDER BY updated_at DESC NULLS LAST, company_id) AS survivor_id
  FROM named)"""

MERGE_DUPLICATE_COMPANIES_SQL = f"""
WITH {SURVIVORS_SQL},
grouped AS (
  SELECT survivor_id, coalesce(list_sort(list(company_id) FILTER (company_id <> survivor_id)), []) AS merged_ids
  FROM firms GROUP BY survivor_id)
SELECT survivor_id AS company_id, merged_ids,
  {", ".join(_count_sql(table, key) for table, key in REFERRING.items())}
FROM grouped f
"""
