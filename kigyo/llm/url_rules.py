"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule such as ``example.com/en/`` is turned into a pattern and filed under one
of its literal tokens: the one that fewest URLs of the table have.  A URL's own
tokens fetch its candidate rules, and only their patterns run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[^./]+")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _literals(rule: str) -> set[str]:
    """Tokens that every fitting URL has: the host's labels and the path's closed segments."""
    host, _, path = rule.partition("/")
    return {*_TOKEN.findall(host), *(x for segment in path.split("/")[:-1] for x in _TOKEN.findall(segment))}


def _pattern(rule: str) -> re.Pattern[str]:
    host, slash, path = rule.partition("/")
    return re.compile(rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}")


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` are pairs of ``host/path`` and a verdict.  A rule fits its host
    and all subdomains when the URL's path starts with the rule's; the longest
    fitting rule decides (of equal length, the first in the alphabet).  Without
    one, also if there are no rules at all, ``rule`` is null and the verdict is
    ``default``.  A null URL, or one without ``://``, has an empty host and path.
    Columns of these four names are replaced; all others pass unchanged.
    """
    rules = sorted(set(rules), key=lambda x: (-len(x[0]), x))
    if bad := [rule for rule, _ in rules if not rule.partition("/")[0] or "/" not in rule]:
        raise ValueError(f"a rule needs a host and a path: {bad[0]!r}")
    tokens = sorted(set().union(*(_literals(rule) for rule, _ in rules)))
    url = F.col(url_column)
    own = F.array_distinct(F.regexp_extract_all(F.concat(url_host(url), url_path(url)), F.lit(r"([^./]+)"), 1))
    counted = pages.select(F.explode(own).alias("token")).filter(F.col("token").isin(tokens)).groupBy("token").count()
    seen = {token: n for token, n in counted.collect()}  # at most one row for each token of the rules
    filed: dict[str, list[tuple[int, re.Pattern[str]]]] = defaultdict(list)
    for i, (rule, _) in enumerate(rules):
        filed[min(_literals(rule), key=lambda x: (seen.get(x, 0), x))].append((i, _pattern(rule)))

    def best(address: str) -> tuple[str | None, str]:
        found = (i for x in set(_TOKEN.findall(address)) for i, pattern in filed.get(x, ()) if pattern.match(address))
        first = min(found, default=None)
        return (None, default) if first is None else rules[first]

    @F.pandas_udf("rule string, verdict string")
    def decide(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(address) for address in addresses], columns=["rule", "verdict"], dtype=object)

    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return judged.withColumn("rule", decide(F.concat("host", "path"))).withColumns(
        {"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")}
    )
