"""The job that loads the serving tables."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.operators import serving as ops
from kigyo.operators.intent import intent_mart
from kigyo.plans.merging import SURVIVORS_SQL, merge_duplicate_companies
from kigyo.session import fresh_path, remove_table, write_table
from kigyo.sources.tables import read_table, table_path


def load_table(rows: DataFrame, name: str, target: str, companies: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load ``rows`` into the serving table ``name`` under ``target``; returns the loaded and the rejected rows.

    Rejected rows go to a table of their own under ``rejected``, as they came,
    with their ``outcome``.  ``companies`` are the loaded companies that rows must refer to.
    """
    spark, table = rows.sparkSession, ops.SERVING_TABLES[name]
    # Row ids hold only once they are stored.
    judged, judged_path = write_table(ops.judge_rows(rows, table, companies).withColumn("row_id", F.monotonically_increasing_id()))
    chosen, chosen_path = write_table(ops.chosen_rows(judged, table))
    loaded = ops.conform_rows(judged.join(chosen, "row_id", "left_semi"), table)
    rejected = judged.join(chosen, "row_id", "left_anti").select(
        *table.schema.names, F.coalesce("problem", F.lit("repeated")).alias("outcome")
    )
    stored = []
    for df, path in ((loaded, table_path(target, name)), (rejected, table_path(f"{target}/rejected", name))):
        df.write.mode("error").parquet(path)
        stored.append(spark.read.schema(df.schema).parquet(path))
    remove_table(spark, judged_path)
    remove_table(spark, chosen_path)
    return stored[0], stored[1]


def serving_load(spark: SparkSession, root: str, as_of: str | _dt.date = "2024-06-30", target: str | None = None) -> DataFrame:
    """Load companies, activities, the scores of ``as_of`` and summaries into new serving tables under ``target``.

    Duplicate companies are merged first, into ``merged``.  A row that lacks a
    required value is ``invalid``, one whose company is not loaded an
    ``orphan``, and one of whose key another row is loaded ``repeated``; these
    are stored apart.  Returns the number of source rows by table and outcome.
    """
    target = target or fresh_path(spark, "serving")
    merged = f"{target}/merged"
    merge_duplicate_companies(spark, root, merged)
    sources = {name: read_table(spark, merged, name) for name in ("companies", "activities", "headcounts")}
    companies, rejected = load_table(sources["companies"], "companies", target)
    reports = [ops.load_report("companies", companies, rejected)]
    referring = {
        "activities": sources["activities"],
        "intent_scores": intent_mart(sources["companies"], sources["activities"], sources["headcounts"], as_of),
        "ai_summaries": read_table(spark, root, "summaries"),
    }
    for name, rows in referring.items():
        reports.append(ops.load_report(name, *load_table(rows, name, target, companies)))
    return reduce(DataFrame.unionByName, reports)


# Check SQL (DuckDB) over the stored tables. Scores have one row for each merged company.

SERVING_LOAD_SQL = f"""
WITH {SURVIVORS_SQL},
master AS (
  SELECT company_id, company_name IS NULL OR length(company_name) > 500 AS invalid
  FROM companies JOIN firms USING (company_id) WHERE survivor_id = company_id),
source AS (
  SELECT 'companies' AS table_name, company_id AS key, company_id, invalid FROM master
  UNION ALL
  SELECT 'activities', activity_id, coalesce(survivor_id, company_id),
    activity_id IS NULL OR company_id IS NULL OR activity_date IS NULL OR activity_type IS NULL OR length(activity_type) > 50
  FROM activities LEFT JOIN firms USING (company_id)
  UNION ALL
  SELECT 'intent_scores', company_id, company_id, false FROM master
  UNION ALL
  SELECT 'ai_summaries', company_id, company_id, summary_text IS NULL FROM summaries),
judged AS (
  SELECT s.*, CASE WHEN s.invalid THEN 'invalid' WHEN m.company_id IS NULL AND table_name <> 'companies' THEN 'orphan' END AS problem
  FROM source s LEFT JOIN master m ON m.company_id = s.company_id AND NOT m.invalid),
outcomes AS (
  SELECT table_name, coalesce(problem, CASE
    WHEN row_number() OVER (PARTITION BY table_name, key, problem) = 1 THEN 'loaded' ELSE 'repeated' END) AS outcome
  FROM judged)
SELECT table_name, outcome, count(o.outcome) AS rows
FROM (SELECT unnest(['companies', 'activities', 'intent_scores', 'ai_summaries']) AS table_name)
CROSS JOIN (SELECT unnest(['loaded', 'invalid', 'orphan', 'repeated']) AS outcome)
LEFT JOIN outcomes o USING (table_name, outcome)
GROUP BY table_name, outcome
"""
