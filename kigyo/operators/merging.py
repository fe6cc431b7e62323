"""Merging duplicate company records, and everything that refers to them, into one survivor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kigyo.functions.text import name_match_key


def company_survivors(companies: DataFrame) -> DataFrame:
    """``survivor_id`` of every ``company_id``: the record that stands for its firm.

    Records are one firm if they share a corporate number or, without one, name
    key and prefecture.  A record with neither number nor name key stays alone.
    The record updated last survives, ties to the smallest id.  The survivor is
    found by an aggregate, so a number that many rows share makes no large group.
    """
    number = F.when(F.col("corporate_number") != "", F.col("corporate_number"))
    name = F.when(number.isNull(), F.nullif(name_match_key(F.col("company_name")), F.lit("")))
    alone = number.isNull() & name.isNull()
    key = F.to_json(F.struct(
        number.alias("number"), name.alias("name"), F.when(name.isNotNull(), F.col("prefecture_code")).alias("prefecture"),
        F.when(alone, F.col("company_id")).alias("id"),
    ))
    keyed = companies.select("company_id", "updated_at", key.alias("firm"))
    newest = F.max(F.struct("updated_at", (-F.col("company_id")).alias("negative_id")))
    survivors = keyed.groupBy("firm").agg((-newest["negative_id"]).alias("survivor_id"))
    return keyed.join(survivors, "firm").select("company_id", "survivor_id")


def with_survivors(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with the survivor's id in ``company_id``; all other columns and all rows stay as they are.

    ``merged`` needs only the records that did not survive, which are few, so
    the join mostly needs no shuffle of ``table``.
    """
    moved = merged.select("company_id", "survivor_id")
    known = table.join(moved, "company_id", "left")
    return known.withColumn("company_id", F.coalesce("survivor_id", "company_id")).select(*table.columns)


def merge_report(survivors: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per firm: the ids merged into it, and how many distinct ids each table now has under it.

    ``tables`` gives each count's name with its table and id column.
    """
    other = F.when(F.col("company_id") != F.col("survivor_id"), F.col("company_id"))
    report = survivors.groupBy(F.col("survivor_id").alias("company_id")).agg(F.array_sort(F.collect_list(other)).alias("merged_ids"))
    for name, (table, id_column) in tables.items():
        distinct = table.select("company_id", id_column).filter(F.col(id_column).isNotNull()).distinct()
        report = report.join(distinct.groupBy("company_id").agg(F.count("*").alias(name)), "company_id", "left")
    return report.fillna(0, subset=list(tables))
