"""Language checks over stored summary texts, and vectors of those that pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.functions import language as lang
from kigyo.functions.wording import wording_vector
from kigyo.session import fresh_path
from kigyo.sources.tables import read_table


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "summaries")


def language_profile(spark: SparkSession, root: str) -> DataFrame:
    s = _summaries(spark, root)
    return s.select("company_id", lang.language_profile(F.col("summary_text")).alias("p")).select("company_id", "p.*")


def mojibake_flag(spark: SparkSession, root: str) -> DataFrame:
    s = _summaries(spark, root)
    return s.select("company_id", lang.mojibake_flag(F.col("summary_text")).alias("is_mojibake"))


def language_gate(spark: SparkSession, root: str, require_japanese: bool = True) -> DataFrame:
    s = _summaries(spark, root)
    return s.select("company_id", lang.language_gate(F.col("summary_text"), require_japanese).alias("errors"))


def display_safe_text(spark: SparkSession, root: str) -> DataFrame:
    s = _summaries(spark, root)
    return s.filter(lang.display_safe(F.col("summary_text")))


def company_embeddings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Vectors of company summaries, for finding companies with similar texts.

    ``vectors`` under ``target`` holds one for each summary that may be shown and
    whose company is in the master; summaries that fail the language check go
    to ``rejected``, with their errors.
    """
    target = target or fresh_path(spark, "company_embeddings")
    summaries, safe = _summaries(spark, root), lang.display_safe(F.col("summary_text"))
    errors = lang.language_gate(F.col("summary_text"), require_japanese=False).alias("errors")
    summaries.filter(~safe).select("*", errors).write.mode("error").parquet(f"{target}/rejected")
    known = summaries.filter(safe).join(read_table(spark, root, "companies"), "company_id", "left_semi")
    vectors = known.select("company_id", wording_vector(F.col("summary_text")).alias("vector"))
    vectors.write.mode("error").parquet(f"{target}/vectors")
    return spark.read.schema(vectors.schema).parquet(f"{target}/vectors")
