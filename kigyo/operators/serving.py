"""Loading rows into the serving tables, which declare keys, required values, lengths and references.

Each serving table is declared once, in ``SERVING_TABLES``; one step judges and
conforms the rows of all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kigyo.schemas import ACTIVITIES, COMPANIES, INTENT_SCORES, SUMMARIES

OUTCOMES = ("loaded", "invalid", "orphan", "repeated")


@dataclass(frozen=True)
class ServingTable:
    """What a serving table accepts."""

    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    #: Longest text of a column in characters. A longer one becomes null or, in a required column, makes the row invalid.
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, float] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()
    #: Columns in which an empty text means that there is no value.
    empty_is_null: tuple[str, ...] = ()
    #: Of rows with one key, the one with the largest value here is loaded.
    newest_by: str | None = None


SERVING_TABLES = {
    "companies": ServingTable(
        COMPANIES, key=("company_id",), required=("company_id", "company_name", "created_at", "updated_at"),
        lengths={
            "corporate_number": 13, "company_name": 500, "company_name_normalized": 500, "prefecture_code": 2, "postal_code": 8,
            "industry_code": 10, "listing_status": 20, "website_url": 500, "salesforce_account_id": 18, "hubspot_company_id": 50,
        },
        empty_is_null=("corporate_number",), newest_by="updated_at",
    ),
    "activities": ServingTable(
        ACTIVITIES, key=("activity_id",), required=("activity_id", "company_id", "activity_type", "activity_date", "created_at"),
        lengths={"activity_type": 50, "source_url": 1000}, defaults={"signal_strength": 0.0}, json_columns=("raw_payload",),
        newest_by="created_at",
    ),
    "intent_scores": ServingTable(
        INTENT_SCORES, key=("company_id", "score_date"), required=("company_id", "score_date"), lengths={"model_version": 20},
    ),
    "ai_summaries": ServingTable(
        SUMMARIES, key=("company_id",), required=("company_id", "summary_text", "generated_at"),
        lengths={"source_hash": 64, "model_version": 20}, newest_by="generated_at",
    ),
}


def judge_rows(rows: DataFrame, table: ServingTable, companies: DataFrame | None) -> DataFrame:
    """The table's columns of each row, with ``problem``: ``invalid``, ``orphan`` or null.

    A row is an orphan if its company is not in ``companies``, the loaded ones;
    without them, the table refers to none.
    """
    too_long = [F.length(c) > n for c, n in table.lengths.items() if c in table.required]
    invalid = reduce(lambda a, b: a | b, [*[F.col(c).isNull() for c in table.required], *too_long])
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema])
    if companies is None:
        return typed.withColumn("problem", F.when(invalid, "invalid"))
    known = companies.select("company_id", F.lit(True).alias("_known"))
    problem = F.when(invalid, "invalid").when(F.col("_known").isNull(), "orphan")
    return typed.join(known, "company_id", "left").select(*table.schema.names, problem.alias("problem"))


def chosen_rows(judged: DataFrame, table: ServingTable) -> DataFrame:
    """The ``row_id`` of the one row that is loaded for each key, of the rows without a problem.

    Rows that tie are told apart by a hash of their values, so a rerun loads the
    same ones.  Only keys and hashes are shuffled, aggregated beforehand, so a
    key that many rows share makes no large group.
    """
    newest = [F.col(table.newest_by)] if table.newest_by else []
    order = F.struct(*newest, F.xxhash64(*table.schema.names), "row_id")
    chosen = judged.filter(F.col("problem").isNull()).groupBy(*table.key).agg(F.max(order)["row_id"].alias("row_id"))
    return chosen.select("row_id")


def conform_rows(rows: DataFrame, table: ServingTable) -> DataFrame:
    """Rows as the serving table holds them: defaults filled in, and optional values that it cannot hold set to null."""
    def conformed(name: str):
        value = F.col(name)
        if name in table.lengths:
            value = F.when(F.length(name) <= table.lengths[name], value)
        if name in table.json_columns:
            value = F.when(F.try_parse_json(name).isNotNull(), value)
        if name in table.empty_is_null:
            value = F.nullif(value, F.lit(""))
        return F.coalesce(value, F.lit(table.defaults[name])) if name in table.defaults else value

    return rows.select(*[conformed(name).alias(name) for name in table.schema.names])


def load_report(name: str, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """The number of source rows of table ``name`` by outcome, also where there are none."""
    outcomes = loaded.select(F.lit("loaded").alias("outcome")).unionByName(rejected.select("outcome"))
    counts = outcomes.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    pairs = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("rows")) for o in OUTCOMES]))
    return counts.select(pairs.alias("pair")).select(F.lit(name).alias("table_name"), "pair.*")
