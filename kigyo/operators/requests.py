"""One list of pages to crawl next, from all who ask for pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.functions.text import py_strip


def page_url(url: Column) -> Column:
    """A URL without its fragment and outer white space; null if nothing is left."""
    return F.nullif(py_strip(F.substring_index(url, "#", 1)), F.lit(""))


def crawl_requests(unmatched_leads: DataFrame, routed: DataFrame, frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Each URL to crawl once, with the first reason that applies and the number of leads behind it.

    ``lead``: the website of an unmatched lead, unless that page is stored.
    ``recrawl``: a page whose newest landed record has the route recrawl.
    ``link``: a followed link that leads to no stored page.
    """
    leads = unmatched_leads.select(page_url(F.col("website_url")).alias("url"), "lead_id")
    wanted = leads.groupBy("url").agg(F.countDistinct("lead_id").alias("leads"))
    newest = routed.groupBy("crawl_url").agg(F.max(F.struct("crawl_timestamp", "path", "line_no", "route")).alias("newest"))
    reasons = [
        ("lead", wanted.join(pages.select("url").distinct(), "url", "left_anti")),
        ("recrawl", newest.filter(F.col("newest.route") == "recrawl").select(page_url(F.col("crawl_url")).alias("url"), F.lit(0).alias("leads"))),
        ("link", frontier.select(page_url(F.col("url")).alias("url"), F.lit(0).alias("leads"))),
    ]
    every = None
    for place, (reason, urls) in enumerate(reasons):
        part = urls.select("url", F.struct(F.lit(place), F.lit(reason).alias("reason"), F.col("leads").cast("long").alias("leads")).alias("request"))
        every = part if every is None else every.unionByName(part)
    first = every.filter(F.col("url").isNotNull()).groupBy("url").agg(F.min("request").alias("request"))
    return first.select("url", "request.reason", "request.leads")
