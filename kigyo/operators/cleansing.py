"""Bronze-to-silver cleansing of crawl records, routing and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.language import japanese_count, mojibake_flag
from kigyo.functions.text import fold_fullwidth_digits, normalize_company_name, py_strip, unicode_digits_only
from kigyo.functions.validation import validation_errors
from kigyo.operators.master import prefecture_region, size_segment
from kigyo.operators.resolution import resolution_keys
from kigyo.sources.bronze import good_records

SILVER_COLUMNS = [
    "corporate_number", "company_name", "prefecture_code", "prefecture", "address", "employee_count",
    "business_description", "crawl_url", "content_hash", "updated_at", "size_segment", "region",
]

ROUTES = ("review", "drop", "fix_encoding", "recrawl", "publish")


def with_route(records: DataFrame) -> DataFrame:
    """Add each record's validation ``errors`` and its ``route``; the first applying rule wins.

    review: the name, number or headcount fails validation; drop: no
    description; fix_encoding: the description is mojibake; recrawl: it has no
    Japanese character; publish: everything else.
    """
    desc = F.col("business_description")
    route = (
        F.when(F.size(F.col("errors")) > 0, F.lit("review"))
        .when(desc.isNull() | (desc == F.lit("")), F.lit("drop"))
        .when(mojibake_flag(desc), F.lit("fix_encoding"))
        .when(japanese_count(desc) == 0, F.lit("recrawl"))
        .otherwise(F.lit("publish"))
    )
    errors = validation_errors(F.col("company_name"), F.col("corporate_number"), employees=F.col("employee_count"))
    return records.withColumn("errors", errors).withColumn("route", route)


def quarantine_routing(bronze: DataFrame) -> DataFrame:
    """Route each good landed record, as it was crawled."""
    return with_route(good_records(bronze)).select(
        "path", "line_no", "crawl_url", "company_name", "corporate_number", "route", "errors"
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Repair what can be told from a record itself, once.

    A corporate number keeps its digits only, unless it has none.  A mojibake
    description whose characters are the bytes of a valid UTF-8 text becomes
    that text; any other stays as it is.
    """
    number, desc = F.col("corporate_number"), F.col("business_description")
    digits = normalize_crawl_number(number)
    one_byte_each = F.when(desc.rlike("^[\\x{0}-\\x{FF}]+$") & mojibake_flag(desc), desc)
    reread = F.try_validate_utf8(F.encode(one_byte_each, "ISO-8859-1").cast("string"))
    return records.withColumn("corporate_number", F.when(digits != "", digits).otherwise(number)).withColumn(
        "business_description", F.coalesce(reread, desc)
    )


def reprocess_quarantine(bronze: DataFrame) -> DataFrame:
    """Repair each quarantined record (route review, fix_encoding or recrawl) and route it again.

    Returns the record with its repaired values, ``old_route``, ``new_route``
    and the ``errors`` that remain.  Rows landed twice count once.
    """
    quarantined = with_route(good_records(bronze)).filter(F.col("route").isin("review", "fix_encoding", "recrawl"))
    once = quarantined.dropDuplicates(["path", "line_no"]).withColumnRenamed("route", "old_route")
    return with_route(repair_records(once)).withColumnRenamed("route", "new_route")


def normalize_crawl_number(c):
    """Decimal digits only, with full-width digits folded to ASCII."""
    return fold_fullwidth_digits(unicode_digits_only(c))


def with_prefecture_from_address(df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add the prefecture whose official name the address starts with.

    The prefecture list is fixed lookup data (47 rows), so it is broadcast;
    the prefix test is a broadcast nested-loop comparison against those rows.
    """
    prefs = F.broadcast(
        code_lists.filter(F.col("kind") == F.lit("prefecture"))
        .select(F.col("code").alias("_pcode"), F.col("name").alias("_pname"))
        .dropDuplicates(["_pname"])
    )
    joined = df.join(prefs, F.col("address").startswith(F.col("_pname")), "left")
    return joined.withColumnRenamed("_pcode", "prefecture_code").withColumnRenamed("_pname", "prefecture")


def cleanse_records(bronze: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Normalized and validated records (before resolution), one per good bronze row.

    ``errors`` is empty for records that may be published.
    """
    rows = good_records(bronze)
    number = normalize_crawl_number(F.col("corporate_number"))
    emptied = F.col("corporate_number").isNotNull() & (F.col("corporate_number") != F.lit("")) & (number == F.lit(""))
    norm = rows.select(
        "path", "line_no", "crawl_url", "content_hash", "business_description", "employee_count",
        F.col("crawl_timestamp").alias("updated_at"),
        F.col("corporate_number").alias("raw_corporate_number"),
        normalize_company_name(F.col("company_name")).alias("company_name"),
        py_strip(F.col("address")).alias("address"),
        number.alias("corporate_number"),
        emptied.alias("_emptied"),
    )
    checked_number = F.when(F.col("_emptied"), F.col("raw_corporate_number")).otherwise(F.col("corporate_number"))
    with_pref = with_prefecture_from_address(norm, code_lists)
    return with_pref.withColumn(
        "errors", validation_errors(F.col("company_name"), checked_number, employees=F.col("employee_count"))
    ).drop("_emptied")


def resolve_silver(valid: DataFrame) -> DataFrame:
    """One row per company among valid records, newest crawl first.

    Resolution key as for the master (number, else name key and prefecture);
    ties go to the smallest content_hash, then path, then line_no.
    """
    survivors = valid.withColumn(
        "corporate_number", F.when(F.col("corporate_number") == F.lit(""), F.lit(None)).otherwise(F.col("corporate_number"))
    )
    keys = resolution_keys(F.col("corporate_number"), F.col("company_name"), F.col("prefecture_code"))
    w = Window.partitionBy(*keys).orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("content_hash").asc_nulls_last(), F.col("path"), F.col("line_no")
    )
    winners = survivors.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return winners.select(
        "corporate_number", "company_name", "prefecture_code", "prefecture", "address", "employee_count",
        "business_description", "crawl_url", "content_hash", "updated_at",
        size_segment(F.col("employee_count")).alias("size_segment"),
        prefecture_region(F.col("prefecture")).alias("region"),
    )


def changed_crawls(bronze: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Crawls whose content hash differs from the previous crawl of the same URL.

    Repeated landings (same path and line) are whole-line copies and count
    once; a full-row distinct removes them with a hash aggregation.  Per URL,
    crawls are ordered by time, then path, then line; the first crawl of a URL
    is always reported.  Hashes compare null-safely.

    A URL crawled very often must not put all its crawls in one task, so the
    previous crawl is found in two levels: a lag within (URL, time bucket)
    windows, and for the first crawl of each bucket the last crawl of the
    URL's previous non-empty bucket, from a lag over one summary row per
    bucket.  No task holds more than one bucket of one URL, plus one row per
    bucket.
    """
    rows = (
        good_records(bronze)
        .filter(F.col("crawl_url").isNotNull() & F.col("crawl_timestamp").isNotNull())
        .select("path", "line_no", "crawl_url", "crawl_timestamp", "content_hash")
        .distinct()
        .withColumn("_bucket", F.floor(F.unix_micros("crawl_timestamp") / F.lit(bucket_micros)))
    )
    order = F.struct("crawl_timestamp", "path", "line_no")
    inner = Window.partitionBy("crawl_url", "_bucket").orderBy("crawl_timestamp", "path", "line_no")
    ranked = rows.withColumn("_lag", F.lag("content_hash").over(inner)).withColumn(
        "_first_in_bucket", F.row_number().over(inner) == 1
    )
    buckets = rows.groupBy("crawl_url", "_bucket").agg(F.max_by("content_hash", order).alias("_last_hash"))
    across = Window.partitionBy("crawl_url").orderBy("_bucket")
    prev = buckets.select(
        "crawl_url", "_bucket",
        F.lag("_last_hash").over(across).alias("_prev_bucket_hash"),
        (F.row_number().over(across) > 1).alias("_has_prev_bucket"),
    )
    j = ranked.join(prev, ["crawl_url", "_bucket"])
    first_of_url = F.col("_first_in_bucket") & ~F.col("_has_prev_bucket")
    previous = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_hash")).otherwise(F.col("_lag"))
    out = j.withColumn("previous_hash", previous).withColumn("_first_of_url", first_of_url)
    return out.filter(F.col("_first_of_url") | ~F.col("content_hash").eqNullSafe(F.col("previous_hash"))).select(
        "path", "line_no", "crawl_url", "crawl_timestamp", "content_hash", "previous_hash"
    )
