"""Record-handler jobs over landed crawl lines, with retries and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kigyo.operators import retry as ops
from kigyo.operators.landing_handler import decode_crawl_line
from kigyo.session import fresh_path
from kigyo.sources.tables import read_table

# Transient failures worth retrying; malformed records are permanent.
TRANSIENT_ERRORS: tuple[type[Exception], ...] = (OSError,)


def run_handler_job(spark: SparkSession, lines: DataFrame, target: str, handler=decode_crawl_line) -> DataFrame:
    """Apply ``handler`` to every line once and store the outcomes at ``target``."""
    ops.apply_with_retry(lines, handler, ["path", "line_no"], transient=TRANSIENT_ERRORS).write.mode("error").parquet(target)
    return spark.read.parquet(target)


def apply_with_retry(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Decode every landed line with retries; one stored outcome per line."""
    target = target or fresh_path(spark, "handler_outcomes")
    return run_handler_job(spark, read_table(spark, root, "crawl_lines"), target)


def dead_letters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Lines whose decoding failed for good, as (payload, error, attempts)."""
    return ops.dead_letters(apply_with_retry(spark, root, target))


def dead_letter_replay(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replay the stored dead letters with the handler; returns those that still fail."""
    letters = dead_letters(spark, root, target)
    return ops.replay_dead_letters(letters, decode_crawl_line, transient=TRANSIENT_ERRORS)
