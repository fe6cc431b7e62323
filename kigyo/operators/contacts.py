"""Contact operators: opt-out suppression and merging repeated people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.text import normalize_email


def _optout_emails(optouts: DataFrame) -> DataFrame:
    return optouts.select(normalize_email(F.col("email")).alias("_email")).filter(F.col("_email").isNotNull()).distinct()


def optout_filter(contacts: DataFrame, optouts: DataFrame) -> DataFrame:
    """Contacts whose normalized email matches no opt-out (null emails are kept).

    The opt-out list is reduced to distinct normalized emails before the
    anti-join; repeated requests therefore cost nothing in the shuffle.
    """
    keyed = contacts.withColumn("_email", normalize_email(F.col("email")))
    return keyed.join(_optout_emails(optouts), "_email", "left_anti").drop("_email")


def deliverable_contacts(contacts: DataFrame, optouts: DataFrame) -> DataFrame:
    """Contacts that may be emailed: opt-outs and empty emails removed, one row per person.

    A person is (company_id, normalized email); the smallest contact_id is kept,
    via a top-1 window that Spark limits per task before its shuffle.
    """
    keyed = contacts.withColumn("_email", normalize_email(F.col("email"))).filter(
        F.col("_email").isNotNull() & (F.col("email") != F.lit("")) & (F.col("_email") != F.lit(""))
    )
    allowed = keyed.join(_optout_emails(optouts), "_email", "left_anti")
    w = Window.partitionBy("company_id", "_email").orderBy(F.col("contact_id").asc())
    return (
        allowed.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("contact_id", "company_id", "full_name", F.col("_email").alias("email"))
    )
