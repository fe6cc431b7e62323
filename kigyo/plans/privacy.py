"""The job that erases people who opted out from the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kigyo.operators import erasure as ops
from kigyo.session import cut_lineage, fresh_path
from kigyo.sources.tables import read_table, table_path


def optout_erasure(
    spark: SparkSession, root: str, now: str | _dt.datetime = "2024-07-01T00:00:00+00:00", target: str | None = None
) -> DataFrame:
    """Write contacts without people who opted out by ``now``, and leads without their emails, under ``target``.

    Returns one row per person with what was erased, and whether that was later
    than 24 hours after the request.
    """
    target = target or fresh_path(spark, "erased")
    contacts, leads = read_table(spark, root, "contacts"), read_table(spark, root, "leads")
    requests = cut_lineage(ops.erasure_requests(read_table(spark, root, "optouts"), now))
    ops.without_people(contacts, requests).write.mode("error").parquet(table_path(target, "contacts"))
    ops.without_emails(leads, requests).write.mode("error").parquet(table_path(target, "leads"))
    return ops.erasure_report(requests, contacts, leads, now)


# Check SQL (DuckDB) over the tables before anything is erased.

_EMAIL = r"lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))"

OPTOUT_ERASURE_SQL = f"""
WITH requests AS (
  SELECT {_EMAIL} AS email, min(requested_at) AS requested_at FROM optouts
  WHERE requested_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND {_EMAIL} <> '' GROUP BY 1),
counted AS (
  SELECT email, requested_at,
    (SELECT count(*) FROM (SELECT {_EMAIL} AS mail FROM contacts) WHERE mail = r.email) AS contacts,
    (SELECT count(DISTINCT lead_id) FROM (SELECT lead_id, {_EMAIL} AS mail FROM leads) WHERE mail = r.email) AS leads
  FROM requests r)
SELECT *, contacts + leads > 0 AND requested_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00' AS overdue FROM counted
"""
