"""Stored profile pages: extraction, fingerprints, company links and crawl planning.

HTML is parsed once per page in an Arrow-batched ``mapInArrow`` task; all
later cleaning (stripping, digit joining, hashing, URL trimming) runs as native
expressions.  Only the columns the parser needs cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from kigyo.functions.text import joined_digits_to_long, py_strip, sha256_hex
from kigyo.session import cut_lineage, fresh_path
from kigyo.sources.html_profile import ProfileSelectors, parse_profile
from kigyo.sources.tables import read_if_stored

PROFILE_SOURCE = "corporate_profile"

_PAGES_AT_ONCE = 500

_PARSED = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("content_hash", StringType()),
        StructField("raw_html_length", LongType()),
        StructField("company_name_text", StringType()),
        StructField("corporate_number", StringType()),
        StructField("address_text", StringType()),
        StructField("employee_count_text", StringType()),
        StructField("business_description_text", StringType()),
        StructField("links", ArrayType(StringType())),
    ]
)

#: What is read from a page's body, by URL and content.
_STORED_VALUES = StructType(
    [
        StructField("page_key", StringType()),
        StructField("company_name", StringType()),
        StructField("corporate_number", StringType()),
        StructField("address", StringType()),
        StructField("employee_count", LongType()),
        StructField("business_description", StringType()),
        StructField("raw_html_length", LongType()),
    ]
)


def page_fingerprint(pages: DataFrame) -> DataFrame:
    """SHA-256 hex and UTF-8 byte length of every page body (any status)."""
    return pages.select(
        "page_id", "url", sha256_hex(F.col("html")).alias("content_hash"),
        F.octet_length(F.col("html")).cast("long").alias("raw_html_length"),
    )


def parse_batches(batches: Iterator[pa.RecordBatch], selectors: ProfileSelectors) -> Iterator[pa.RecordBatch]:
    """The columns of ``_PARSED`` for batches of pages.

    Only one page at a time is held as a Python string, and results leave in
    small batches, so a task needs little more memory than the batch it was sent.
    """
    texts = [f.name for f in _PARSED.fields if f.name.endswith("_text")] + ["corporate_number"]
    types = dict.fromkeys(texts, pa.string()) | {"links": pa.list_(pa.string())}
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGES_AT_ONCE):
            part = batch.slice(start, _PAGES_AT_ONCE)
            parsed = [parse_profile(html.as_py(), url.as_py(), selectors) for html, url in zip(part.column("html"), part.column("url"))]
            columns = {name: pa.array([p[name] for p in parsed], kind) for name, kind in types.items()}
            yield pa.RecordBatch.from_pydict({f.name: columns[f.name] if f.name in columns else part.column(f.name) for f in _PARSED.fields})


def parse_pages(pages: DataFrame, selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """Raw profile texts and resolved links of every status-200 page."""
    ok = pages.filter(F.col("status") == 200).select(
        "page_id", "url", "fetched_at",
        sha256_hex(F.col("html")).alias("content_hash"),
        F.octet_length(F.col("html")).cast("long").alias("raw_html_length"),
        "html",
    )
    return ok.mapInArrow(lambda batches: parse_batches(batches, selectors), _PARSED)


def records_from_parsed(parsed: DataFrame, *others: str) -> DataFrame:
    """Crawl records from parsed pages (timestamp kept as a timestamp), with the columns ``others`` in front."""
    return parsed.select(
        *others,
        "page_id",
        F.lit(PROFILE_SOURCE).alias("source"),
        F.col("url").alias("crawl_url"),
        F.col("fetched_at").alias("crawl_timestamp"),
        "content_hash",
        F.coalesce(py_strip(F.col("company_name_text")), F.lit("")).alias("company_name"),
        "corporate_number",
        py_strip(F.col("address_text")).alias("address"),
        joined_digits_to_long(F.col("employee_count_text")).alias("employee_count"),
        py_strip(F.col("business_description_text")).alias("business_description"),
        "raw_html_length",
    )


def profile_extract(pages: DataFrame, selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """One crawl record per status-200 page."""
    return records_from_parsed(parse_pages(pages, selectors))


def extract_changed(pages: DataFrame, store: str) -> DataFrame:
    """As ``profile_extract``, but a page is parsed only if its URL and content are new to the table ``store``.

    Newly parsed values are added to ``store``; all runs that share it need the
    same selectors.  A page that was fetched again without a change keeps its
    values and gets the new time.
    """
    page_key = F.concat_ws(" ", "content_hash", "url").alias("page_key")
    fetched = pages.filter(F.col("status") == 200).select("page_id", "url", "fetched_at", sha256_hex(F.col("html")).alias("content_hash"))
    fetched = fetched.select("*", page_key)
    known = read_if_stored(pages.sparkSession, store, _STORED_VALUES)
    if known is not None:
        # Only ids are compared with the store, so the bodies of known pages are never shuffled.
        new_ids = cut_lineage(fetched.join(known, "page_key", "left_anti").select("page_id"))
        pages = pages.join(new_ids, "page_id", "left_semi")
    values = records_from_parsed(parse_pages(pages).withColumn("page_key", page_key), "page_key")
    values.select(*_STORED_VALUES.names).dropDuplicates(["page_key"]).write.mode("append").parquet(store)
    stored = pages.sparkSession.read.schema(_STORED_VALUES).parquet(store)
    return fetched.join(stored, "page_key").select(
        "page_id", F.lit(PROFILE_SOURCE).alias("source"), F.col("url").alias("crawl_url"), F.col("fetched_at").alias("crawl_timestamp"),
        "content_hash", *_STORED_VALUES.names[1:],
    )


def headcount_from_text(pages: DataFrame, selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """The headcount text of each status-200 page and the integer its digits form."""
    p = parse_pages(pages, selectors)
    return p.select(
        "page_id", F.col("employee_count_text").alias("raw_text"),
        joined_digits_to_long(F.col("employee_count_text")).alias("employee_count"),
    )


def links_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", F.col("url").alias("src_url"), F.posexplode("links").alias("position", "dst_url")).select(
        "page_id", "src_url", F.col("position").cast("int").alias("position"), "dst_url"
    )


def company_links(pages: DataFrame, selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """Every company link of each status-200 page, in page order, as an absolute URL."""
    return links_from_parsed(parse_pages(pages, selectors))


def without_fragment(url: Column) -> Column:
    return F.regexp_replace(url, "#.*$", "")


def without_query_or_fragment(url: Column) -> Column:
    return F.regexp_replace(url, "[?#].*$", "")


def split_seeds(seeds: str) -> list[str]:
    """Comma-separated seed URLs, stripped, blanks dropped (a small driver-side parameter)."""
    return [u.strip() for u in seeds.split(",") if u.strip()]


def crawl_frontier(pages: DataFrame, seeds: str, selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """URLs still to crawl: seeds plus followed links (fragment removed), minus stored pages.

    Comparison is exact text.  The stored-page side is reduced to distinct URLs
    before the anti-join.
    """
    spark = pages.sparkSession
    seed_df = spark.createDataFrame([(u,) for u in split_seeds(seeds)], "url string")
    links = company_links(pages, selectors).select(without_fragment(F.col("dst_url")).alias("url"))
    stored = pages.select("url").distinct()
    return seed_df.unionByName(links).distinct().join(stored, "url", "left_anti")


def link_edges(pages: DataFrame, selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """Distinct (src, dst) edges between URLs with query and fragment removed."""
    links = company_links(pages, selectors)
    return links.select(
        without_query_or_fragment(F.col("src_url")).alias("src"),
        without_query_or_fragment(F.col("dst_url")).alias("dst"),
    ).distinct()


def crawl_depth(pages: DataFrame, seeds: list[str], selectors: ProfileSelectors = ProfileSelectors()) -> DataFrame:
    """Least link distance from any seed to every reachable URL (seeds have 0).

    Breadth-first search as iterated joins: each round joins the current
    frontier with the edge table and removes URLs already reached.  The edge
    table is materialized once (it comes from parsing HTML).  Each round stores
    only the URLs that it found, in a folder of one table, so the plan does not
    grow with the depth and no URL is written twice.
    """
    spark = pages.sparkSession
    edges = cut_lineage(link_edges(pages, selectors))
    seed_df = spark.createDataFrame([(u,) for u in seeds], "url string").select(
        without_query_or_fragment(F.col("url")).alias("url")
    ).distinct()
    table, found, depth = fresh_path(spark, "crawl_depth"), seed_df, 0
    while True:
        found.write.parquet(f"{table}/depth={depth}")
        reached = spark.read.schema("url string, depth int").parquet(table)
        frontier = reached.filter(F.col("depth") == depth).select(F.col("url").alias("src"))
        if frontier.isEmpty():
            return reached.select("url", "depth")
        found = edges.join(frontier, "src").select(F.col("dst").alias("url")).distinct().join(reached, "url", "left_anti")
        depth += 1
