"""Erasing the personal data of people who opted out."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.functions.text import normalize_email
from kigyo.functions.timeutil import instant_lit


def erasure_requests(optouts: DataFrame, now: str | _dt.datetime) -> DataFrame:
    """Each normalized ``email`` whose owner has opted out by ``now``, with the time of the first request."""
    made = optouts.filter(F.col("requested_at") <= instant_lit(now))
    emails = made.select(normalize_email(F.col("email")).alias("email"), "requested_at").filter(F.col("email") != "")
    return emails.groupBy("email").agg(F.min("requested_at").alias("requested_at"))


def without_people(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """``contacts`` without the rows of people in ``requests``; rows without an email stay."""
    return contacts.join(requests, normalize_email(contacts["email"]) == requests["email"], "left_anti")


def without_emails(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """All ``leads``, with a null email where it is in ``requests``."""
    gone = requests.select(F.col("email").alias("_gone"))
    email = F.when(F.col("_gone").isNull(), F.col("email")).alias("email")
    return leads.join(gone, normalize_email(F.col("email")) == F.col("_gone"), "left").select(
        *[email if name == "email" else name for name in leads.columns]
    )


def erasure_report(
    requests: DataFrame, contacts: DataFrame, leads: DataFrame, now: str | _dt.datetime, limit_hours: int = 24
) -> DataFrame:
    """What ``contacts`` and ``leads`` still hold of each person in ``requests``.

    ``overdue`` tells that something was left although the request is
    ``limit_hours`` old or older.  A lead delivered repeatedly counts once.
    """
    def found(table: DataFrame, count, name: str) -> DataFrame:
        keyed = table.withColumn("email", normalize_email(F.col("email"))).join(requests, "email", "left_semi")
        return keyed.groupBy("email").agg(count.alias(name))

    late = F.unix_micros(instant_lit(now)) - F.unix_micros("requested_at") >= limit_hours * 3_600_000_000
    counted = requests.join(found(contacts, F.count(F.lit(1)), "contacts"), "email", "left").join(
        found(leads, F.count_distinct("lead_id"), "leads"), "email", "left"
    ).fillna(0, ["contacts", "leads"])
    return counted.withColumn("overdue", late & (F.col("contacts") + F.col("leads") > 0))
