"""Exact trigram-Jaccard similarity joins.

The trigram set of a name is the set of distinct 3-code-point substrings of
its normalized form (the form itself when shorter than 3); null or '' has no
set.  Similarity is Jaccard: |A n B| / |A u B|.

Threshold joins use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006):
order all tokens by ascending frequency; if J(A, B) >= t then the first
|A| - ceil(t|A|) + 1 tokens of A and the matching prefix of B share a token.
Only prefix tokens are joined.  The place of a token in both orders bounds what
the two sets can share from there on (Xiao et al., WWW 2008), and pairs that
cannot reach the threshold are not made; every
candidate is then verified exactly.  Identical names are
collapsed to one node before joining, so a name repeated by many records
produces one candidate, not all pairs of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kigyo.functions.text import normalize_company_name

# Slack subtracted before ceil() so that float rounding can only lengthen a prefix.
_EPS = 1e-9

# Sets up to this size are copied to each of their prefix tokens in an index; copies of longer ones would take too much room.
_CARRIED = 128


def trigram_set(n: Column) -> Column:
    """Distinct 3-code-point substrings of ``n`` ({n} when shorter; null for null or '')."""
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(n) - 2), lambda i: F.substring(n, i, F.lit(3))))
    return (
        F.when(n.isNull() | (n == F.lit("")), F.lit(None).cast("array<string>"))
        .when(F.length(n) < 3, F.array(n))
        .otherwise(grams)
    )


def with_trigrams(df: DataFrame, name_col: str = "company_name", out_name: str = "norm_name") -> DataFrame:
    """Add the normalized name, its trigram set ``grams`` and the set size ``gsize``."""
    n = normalize_company_name(F.col(name_col))
    return (
        df.withColumn(out_name, n)
        .withColumn("grams", trigram_set(F.col(out_name)))
        .withColumn("gsize", F.size("grams"))
    )


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def _token_frequencies(nodes: list[DataFrame], block: list[str]) -> DataFrame:
    toks = None
    for n in nodes:
        t = n.select(*block, F.explode("grams").alias("tok"))
        toks = t if toks is None else toks.unionByName(t)
    return toks.groupBy(*block, "tok").agg(F.count(F.lit(1)).alias("freq"))


def _prefix_tokens(nodes: DataFrame, freqs: DataFrame, key: str, block: list[str], threshold: float) -> DataFrame:
    """(key, block..., gsize, place, tok) for the rarest |A| - ceil(t|A|) + 1 tokens of each set; the rarest has place 0.

    Tokens without a frequency come first.
    """
    ex = nodes.select(key, *block, "gsize", F.explode("grams").alias("tok")).join(freqs, [*block, "tok"], "left")
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("freq", F.lit(0)).alias("freq"), "tok")))
    ranked = ex.groupBy(key, *block, "gsize").agg(by_rarity.alias("r"))
    prefix = F.slice("r", F.lit(1), _prefix_length(F.col("gsize"), threshold))
    return ranked.select(key, *block, "gsize", F.posexplode(prefix["tok"]).alias("place", "tok"))


def _prefix_length(size: Column, share: float) -> Column:
    """How many of the rarest tokens of a set are certain to hold one of any ``share`` of its tokens."""
    return (size - F.ceil(size * F.lit(share) - F.lit(_EPS)) + F.lit(1)).cast("int")


def _least_overlap(threshold: float) -> float:
    """Tokens that two sets share if their similarity is ``threshold``, as a share of the sum of their sizes."""
    return threshold / (1 + threshold)


def _can_reach(threshold: float) -> Column:
    """Whether sets that first meet in a token at ``place`` and ``_place`` have enough tokens left from there on."""
    left = F.least(F.col("gsize") - F.col("place"), F.col("_size") - F.col("_place"))
    return left >= (F.col("gsize") + F.col("_size")) * F.lit(_least_overlap(threshold)) - F.lit(_EPS)


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    threshold: float,
    block: list[str] | None = None,
    self_join: bool = False,
) -> DataFrame:
    """Pairs (left_key, right_key, block..., similarity) with Jaccard >= threshold.

    Both inputs carry their key, the block columns, ``grams`` and ``gsize``
    (one row per key; rows without a set are ignored).  With ``self_join`` the
    left nodes are joined with themselves (``right`` is not used) and each
    unordered pair is returned once, with left_key < right_key.  ``threshold`` must be above 0.
    """
    block = block or []
    lnodes = left.filter(F.col("grams").isNotNull()).select(left_key, *block, "grams", "gsize")
    rnodes = None if self_join else right.filter(F.col("grams").isNotNull()).select(right_key, *block, "grams", "gsize")
    freqs = _token_frequencies([lnodes] if self_join else [lnodes, rnodes], block)
    lp = _prefix_tokens(lnodes, freqs, left_key, block, threshold)
    rp = lp if self_join else _prefix_tokens(rnodes, freqs, right_key, block, threshold)
    if self_join:
        rp = rp.withColumnRenamed(left_key, right_key)
    others = rp.withColumnsRenamed({"gsize": "_size", "place": "_place"})
    cand = lp.join(others, [*block, "tok"]).filter(_can_reach(threshold))
    if self_join:
        cand = cand.filter(F.col(left_key) < F.col(right_key))
    cand = cand.select(left_key, right_key, *block).distinct()
    la = lnodes.select(left_key, *block, F.col("grams").alias("_ga"))
    if not self_join:
        rb = rnodes.select(right_key, *block, F.col("grams").alias("_gb"))
    else:
        rb = la.select(F.col(left_key).alias(right_key), *block, F.col("_ga").alias("_gb"))
    v = cand.join(la, [left_key, *block]).join(rb, [right_key, *block])
    v = v.withColumn("similarity", jaccard(F.col("_ga"), F.col("_gb")))
    return v.filter(F.col("similarity") >= F.lit(threshold)).select(left_key, right_key, *block, "similarity")


def token_index(nodes: DataFrame, key: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """What ``probe_index`` and ``best_in_index`` need to find ``nodes``: the frequency of each token, and the prefix tokens of each node.

    Each prefix token comes with the whole set as ``codes``, unless that is a very long one.
    """
    known = nodes.filter(F.col("grams").isNotNull())
    frequencies = _token_frequencies([known], [])
    carried = known.filter(F.col("gsize") <= _CARRIED).select(key, _codes(F.col("grams")).alias("codes"))
    return frequencies, _prefix_tokens(known, frequencies, key, [], threshold).join(carried, key, "left")


def _codes(grams: Column) -> Column:
    """Each trigram as one number: 21 bits for each code point, counted from 1, and 0 where a short one has none."""

    def code(gram: Column) -> Column:
        points = [F.substring(gram, i, 1) for i in (1, 2, 3)]
        first, second, third = ((F.ascii(c) + F.length(c)).cast("long") for c in points)
        return F.shiftleft(first, 42) + F.shiftleft(second, 21) + third

    return F.transform(grams, code)


def candidates(probes: DataFrame, postings: DataFrame, threshold: float) -> DataFrame:
    """Prefix tokens of ``probes`` joined with equal ones of ``postings``, where the two sets can reach the threshold.

    The longer set of a pair needs its whole prefix, the other one only the part
    that holds one of any 2t / (1 + t) of its tokens.  So frequent tokens, which
    come last in a prefix, seldom meet on both sides.
    """
    share = 2 * _least_overlap(threshold)

    def sides(size: str, place: str, whole: bool) -> Column:
        """Whether the indexed set is the longer one, for each case in which the token is needed."""
        in_both = F.col(place) < _prefix_length(F.col(size), share)
        return F.explode(F.when(in_both, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(whole)))).alias("_longer")

    ours = probes.withColumnsRenamed({"gsize": "_size", "place": "_place"})
    ours = ours.select("*", sides("_size", "_place", False))
    theirs = postings.select("*", sides("gsize", "place", True))
    return ours.join(theirs, ["tok", "_longer"]).filter((F.col("_longer") == (F.col("gsize") > F.col("_size"))) & _can_reach(threshold))


def probe_index(
    left: DataFrame, left_key: str, nodes: DataFrame, key: str, frequencies: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """The pairs of ``similar_pairs`` between a few new rows and the indexed ``nodes``, with all columns of the nodes.

    Tokens are ordered by their frequency among the nodes alone, which the index
    fixes; tokens that no node has come first.  So the nodes' tokens are neither
    counted nor ranked again, and a few new rows can be sent to them.
    """
    probes = left.filter(F.col("grams").isNotNull())
    found = candidates(_prefix_tokens(probes, frequencies, left_key, [], threshold), postings, threshold).select(left_key, key).distinct()
    paired = found.join(probes.select(left_key, F.col("grams").alias("_grams")), left_key).join(nodes, key)
    return paired.withColumn("similarity", jaccard(F.col("_grams"), F.col("grams"))).filter(F.col("similarity") >= threshold).drop("_grams")


def best_in_index(
    left: DataFrame, left_key: str, nodes: DataFrame, key: str, frequencies: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """For each row of ``left`` the most similar node that ``probe_index`` finds, the smallest ``key`` on ties: (left_key, key, similarity).

    Names of one trade share most of their trigrams, so the pairs above the
    threshold grow much faster than the names.  They are compared where their
    tokens meet, and only the smallest key for each similarity of a row leaves
    the task.  Very long sets, which are not copied to their tokens, are found by
    ``probe_index``.
    """
    probes = left.filter(F.col("grams").isNotNull()).select(left_key, "grams", "gsize")
    short = probes.filter(F.col("gsize") <= _CARRIED)
    tokens = _prefix_tokens(short, frequencies, left_key, [], threshold).join(short.select(left_key, _codes(F.col("grams")).alias("_codes")), left_key)
    near = candidates(tokens, postings.filter(F.col("codes").isNotNull()), threshold)
    near = near.select(left_key, key, jaccard(F.col("_codes"), F.col("codes")).alias("similarity")).filter(F.col("similarity") >= threshold)

    # A pair with a very long set has no set that is much shorter.
    longer = F.col("gsize") >= _CARRIED * threshold
    far = probe_index(probes.filter(longer), left_key, nodes, key, frequencies, postings.filter(longer), threshold)
    found = near.unionByName(far.select(left_key, key, "similarity"))
    smallest = found.groupBy(left_key, "similarity").agg(F.min(key).alias(key))
    best = smallest.groupBy(left_key).agg(F.min(F.struct((-F.col("similarity")).alias("distance"), key)).alias("best"))
    return best.select(left_key, f"best.{key}", (-F.col("best.distance")).alias("similarity"))
