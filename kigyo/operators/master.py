"""Company master operators: normalization, enrichment, dimensions and upserts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.text import normalize_company_name, py_strip, unicode_digits_only
from kigyo.functions.timeutil import instant_lit

# Prefectures of the two metropolitan regions, by official name.
KANTO_PREFECTURES = ("東京都", "神奈川県", "埼玉県", "千葉県", "茨城県", "栃木県", "群馬県")
KANSAI_PREFECTURES = ("大阪府", "京都府", "兵庫県", "奈良県", "滋賀県", "和歌山県")


def size_segment(employees: Column) -> Column:
    """'small' below 50 (negatives included), 'mid' below 300, else 'enterprise'; null stays null."""
    return (
        F.when(employees.isNull(), F.lit(None).cast("string"))
        .when(employees < 50, F.lit("small"))
        .when(employees < 300, F.lit("mid"))
        .otherwise(F.lit("enterprise"))
    )


def prefecture_region(prefecture: Column) -> Column:
    """'kanto', 'kansai' or 'other' by exact name; null or '' gives null."""
    return (
        F.when(prefecture.isNull() | (prefecture == F.lit("")), F.lit(None).cast("string"))
        .when(prefecture.isin(*KANTO_PREFECTURES), F.lit("kanto"))
        .when(prefecture.isin(*KANSAI_PREFECTURES), F.lit("kansai"))
        .otherwise(F.lit("other"))
    )


def code_names(code_lists: DataFrame, kind: str, prefix: str) -> DataFrame:
    """(code, name, parent) of one code list kind, one row per code.

    Code lists are fixed lookup data (47 prefectures and a bounded industry
    list), so joins against them are broadcast.
    """
    rows = code_lists.filter(F.col("kind") == F.lit(kind)).select(
        F.col("code").alias(f"{prefix}_code"),
        F.col("name").alias(f"{prefix}_name"),
        F.col("parent_code").alias(f"{prefix}_parent"),
    )
    return F.broadcast(rows.dropDuplicates([f"{prefix}_code"]))


def with_prefecture_name(companies: DataFrame, code_lists: DataFrame, name_col: str = "prefecture") -> DataFrame:
    prefs = code_names(code_lists, "prefecture", "_pref").select("_pref_code", F.col("_pref_name").alias(name_col))
    return companies.join(prefs, companies["prefecture_code"] == prefs["_pref_code"], "left").drop("_pref_code")


def normalize_records(companies: DataFrame) -> DataFrame:
    """Normalized name, stripped address and digit-only corporate number.

    The number keeps every Unicode decimal digit unfolded; a non-null value with
    no digit becomes '' (not null).
    """
    return companies.select(
        "company_id",
        normalize_company_name(F.col("company_name")).alias("company_name"),
        py_strip(F.col("address")).alias("address"),
        unicode_digits_only(F.col("corporate_number")).alias("corporate_number"),
    )


def attributes_map(size: Column, region: Column) -> Column:
    """String map holding only the non-null attributes among size_segment and region."""
    m = F.create_map(F.lit("size_segment"), size, F.lit("region"), region)
    return F.map_filter(m, lambda k, v: v.isNotNull())


def enrich_companies(companies: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Normalized records with the prefecture name and a size/region attribute map."""
    named = with_prefecture_name(companies, code_lists, "prefecture")
    return named.select(
        "company_id",
        unicode_digits_only(F.col("corporate_number")).alias("corporate_number"),
        normalize_company_name(F.col("company_name")).alias("company_name"),
        "prefecture",
        py_strip(F.col("address")).alias("address"),
        "employee_count",
        "industry_code",
        attributes_map(size_segment(F.col("employee_count")), prefecture_region(F.col("prefecture"))).alias(
            "attributes"
        ),
    )


def dim_company(companies: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Company dimension with prefecture and industry names and region.

    Both code lists are broadcast; unknown or null codes give nulls and no row is
    lost or repeated.
    """
    prefs = code_names(code_lists, "prefecture", "_pref")
    inds = code_names(code_lists, "industry", "_ind")
    joined = companies.join(prefs, companies["prefecture_code"] == prefs["_pref_code"], "left").join(
        inds, companies["industry_code"] == inds["_ind_code"], "left"
    )
    return joined.select(
        "company_id", "company_name", "corporate_number", "prefecture_code",
        F.col("_pref_name").alias("prefecture_name"),
        prefecture_region(F.col("_pref_name")).alias("region"),
        "industry_code",
        F.col("_ind_name").alias("industry_name"),
        F.col("_ind_parent").alias("industry_division"),
        "employee_count",
    )


FEED_COLUMNS = [
    "corporate_number", "company_name", "prefecture_code", "address", "postal_code",
    "industry_code", "employee_count", "website_url", "salesforce_account_id",
]


def company_upsert(companies: DataFrame, changes: DataFrame, now: str | _dt.datetime = "2024-07-01T00:00:00+00:00") -> DataFrame:
    """Merge the change feed into the master (one row per company_id).

    Per company the latest change wins (ties: largest change_id).  A change newer
    than the master row overwrites the feed's columns, nulls included, and sets
    updated_at to ``now``; older changes are ignored.  Unknown ids are inserted
    with created_at = updated_at = now.  Untouched rows are copied.
    """
    w = Window.partitionBy("company_id").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    latest = (
        changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
        .select("company_id", "changed_at", *[F.col(c).alias(f"_new_{c}") for c in FEED_COLUMNS])
    )
    now_ts = instant_lit(now)
    m = companies.withColumn("_present", F.lit(True)).alias("m")
    joined = m.join(latest.alias("c"), "company_id", "full_outer")
    has_master = F.coalesce(F.col("m._present"), F.lit(False))
    apply_change = F.col("changed_at").isNotNull() & (~has_master | (F.col("changed_at") > F.col("m.updated_at")))
    out = []
    for c in companies.columns:
        if c == "company_id":
            out.append(F.col("company_id"))
        elif c in FEED_COLUMNS:
            out.append(F.when(apply_change, F.col(f"_new_{c}")).otherwise(F.col(f"m.{c}")).alias(c))
        elif c == "created_at":
            out.append(F.when(has_master, F.col("m.created_at")).otherwise(now_ts).alias(c))
        elif c == "updated_at":
            out.append(F.when(apply_change, now_ts).otherwise(F.col("m.updated_at")).alias(c))
        else:
            out.append(F.when(has_master, F.col(f"m.{c}")).alias(c))
    return joined.select(*out)


def company_history(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each company: the feed's columns, the time span in which they held, and their source.

    Of several records of a company at one instant one counts: the master's,
    else the one with the largest ``change_id``.  A record equal to the one
    before it starts no new version.
    """
    master = companies.select("company_id", F.col("updated_at").alias("valid_from"), F.lit("master").alias("source"), *FEED_COLUMNS)
    feed = changes.select("company_id", F.col("changed_at").alias("valid_from"), "change_id", "source", *FEED_COLUMNS)
    records = master.unionByName(feed, allowMissingColumns=True)
    preferred = F.struct(F.col("change_id").isNull(), "change_id", "source", *FEED_COLUMNS)
    one = records.groupBy("company_id", "valid_from").agg(F.max(preferred).alias("record"))
    in_time = Window.partitionBy("company_id").orderBy("valid_from")
    values = F.struct(*[f"record.{c}" for c in FEED_COLUMNS])
    starts = one.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).filter(~F.col("_same"))
    return starts.select(
        "company_id", F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"), "record.source",
        *[f"record.{c}" for c in FEED_COLUMNS],
    )
