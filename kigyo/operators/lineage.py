"""What became of each landed crawl line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.functions.text import normalize_company_name, py_strip
from kigyo.operators.cleansing import cleanse_records, normalize_crawl_number
from kigyo.operators.resolution import resolution_keys
from kigyo.session import cut_lineage
from kigyo.sources.bronze import corrupt_records, parse_crawl_lines

LINEAGE_COLUMNS = ["path", "line_no", "outcome", "errors", "kept_path", "kept_line_no", "company_id"]


def _firm(number: Column, name: Column, prefecture: Column) -> Column:
    """The firm that a normalized record belongs to. Two structs are equal also where both hold nulls."""
    return F.struct(
        number.alias("number"), F.when(number.isNull(), name).alias("name"), F.when(number.isNull(), prefecture).alias("prefecture")
    )


def firm_ids(companies: DataFrame) -> DataFrame:
    """The smallest ``company_id`` of each ``firm`` in the master, told apart as when crawled records are merged into it."""
    number = F.nullif(normalize_crawl_number(F.col("corporate_number")), F.lit(""))
    named = companies.select(
        "company_id", number.alias("number"), normalize_company_name(F.col("company_name")).alias("name"), "prefecture_code"
    )
    firm = _firm(F.col("number"), F.col("name"), F.col("prefecture_code"))
    return named.groupBy(firm.alias("firm")).agg(F.min("company_id").alias("company_id"))


def crawl_lineage(lines: DataFrame, code_lists: DataFrame, companies: DataFrame) -> DataFrame:
    """The end of every landed line (``path``, ``line_no``), repeated rows counted once.

    ``outcome`` is ``blank``, ``corrupt``, ``quarantined`` (with its ``errors``),
    ``published``, or ``superseded`` by a better record of the same firm.  The
    line that was published instead is in ``kept_path`` and ``kept_line_no``,
    and the firm's id in the master in ``company_id``.

    The best record of a firm is found by an aggregate, by the order that
    cleansing uses, so a firm with very many records makes no large group.
    """
    once = lines.select("path", "line_no", "line").distinct()
    blank = once.filter(F.col("line").isNull() | (py_strip(F.col("line")) == ""))
    parsed = parse_crawl_lines(once)
    number = F.nullif(F.col("corporate_number"), F.lit(""))
    prefecture = F.col("prefecture_code")
    records = cut_lineage(cleanse_records(parsed, code_lists).select(
        "path", "line_no", "errors", "updated_at", "content_hash",
        F.struct(*[key.alias(f"part_{i}") for i, key in enumerate(resolution_keys(number, F.col("company_name"), prefecture))]).alias("resolved_by"),
        _firm(number, F.col("company_name"), prefecture).alias("firm"),
    ))
    valid = records.filter(F.size("errors") == 0)
    best_first = F.struct(
        F.col("updated_at").isNull(), -F.unix_micros("updated_at"), F.col("content_hash").isNull(), "content_hash", "path", "line_no"
    )
    kept = valid.groupBy("resolved_by").agg(F.min_by(F.struct("path", "line_no", "firm"), best_first).alias("kept"))
    kept = kept.join(firm_ids(companies), F.col("kept.firm") == F.col("firm"), "left").select(
        "resolved_by", F.col("kept.path").alias("kept_path"), F.col("kept.line_no").alias("kept_line_no"), "company_id"
    )
    wins = (F.col("path") == F.col("kept_path")) & (F.col("line_no") == F.col("kept_line_no"))
    resolved = valid.join(kept, "resolved_by").withColumn("outcome", F.when(wins, "published").otherwise("superseded"))
    ended = [
        blank.withColumn("outcome", F.lit("blank")),
        corrupt_records(parsed).withColumn("outcome", F.lit("corrupt")),
        records.filter(F.size("errors") > 0).withColumn("outcome", F.lit("quarantined")),
    ]
    found = resolved.select(*LINEAGE_COLUMNS)
    for rows in ended:
        errors = F.col("errors") if "errors" in rows.columns else F.array().cast("array<string>").alias("errors")
        found = found.unionByName(rows.select("path", "line_no", "outcome", errors), allowMissingColumns=True)
    return found
