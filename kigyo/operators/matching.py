"""Name-based matching of companies: search, near duplicates, clusters, leads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kigyo.functions.text import fold_fullwidth_digits, unicode_digits_only
from kigyo.operators.similarity import best_in_index, similar_pairs, token_index, with_trigrams
from kigyo.operators.components import connected_components
from kigyo.session import cut_lineage, fresh_path
from kigyo.sources.tables import read_if_stored

NEAR_DUPLICATE_THRESHOLD = 0.8
LEAD_FUZZY_THRESHOLD = 0.6


def name_search(companies: DataFrame, queries: Sequence[str], k: int = 10) -> DataFrame:
    """Top-k companies per search string by trigram Jaccard above 0.

    The search strings are a small parameter list and are broadcast.  Only
    company trigrams present in some query survive the join; similarities are
    aggregated per (query, company) with partial aggregation, and the top-k
    window is limited per task before its shuffle.
    """
    spark = companies.sparkSession
    qdf = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    qsets = with_trigrams(qdf, "query", "_qn").filter(F.col("grams").isNotNull())
    qtok = F.broadcast(qsets.select("query", F.col("gsize").alias("qsize"), F.explode("grams").alias("tok")))
    cs = with_trigrams(companies.select("company_id", "company_name")).filter(F.col("grams").isNotNull())
    ctok = cs.select("company_id", "company_name", F.col("gsize").alias("csize"), F.explode("grams").alias("tok"))
    inter = ctok.join(qtok, "tok").groupBy("query", "qsize", "company_id", "company_name", "csize").agg(
        F.count(F.lit(1)).alias("inter")
    )
    sim = inter.withColumn("similarity", F.col("inter") / (F.col("qsize") + F.col("csize") - F.col("inter")))
    w = Window.partitionBy("query").orderBy(F.col("similarity").desc(), F.col("company_id").asc())
    return (
        sim.filter(F.col("similarity") > 0)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("query", F.col("rank").cast("int").alias("rank"), "company_id", "company_name", "similarity")
    )


def _named_companies(companies: DataFrame) -> DataFrame:
    """company_id, prefecture_code and trigram columns, materialized once.

    Normalizing names needs the Python NFKC step; checkpointing keeps it to one
    pass even though the result feeds several joins.
    """
    return cut_lineage(
        with_trigrams(companies.select("company_id", "prefecture_code", "company_name", "corporate_number"))
    )


def _name_nodes(named: DataFrame) -> DataFrame:
    """Distinct (prefecture, normalized name) nodes with their sets and smallest id."""
    return (
        named.filter(F.col("prefecture_code").isNotNull() & F.col("grams").isNotNull())
        .groupBy("prefecture_code", "norm_name")
        .agg(F.first("grams").alias("grams"), F.first("gsize").alias("gsize"), F.min("company_id").alias("min_id"))
    )


def near_duplicate_companies(companies: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of records in one prefecture whose normalized names have Jaccard >= threshold.

    Distinct names are matched with the prefix-filtered similarity join; record
    pairs are then produced from the matching names.  Records sharing an
    identical normalized name always pair with similarity 1.0.  The output is
    every qualifying pair, so its size is that of the answer.
    """
    named = _named_companies(companies)
    records = named.filter(F.col("prefecture_code").isNotNull() & F.col("grams").isNotNull()).select(
        "company_id", "prefecture_code", "norm_name"
    )
    nodes = _name_nodes(named)
    name_pairs = similar_pairs(
        nodes.withColumnRenamed("norm_name", "name_a"),
        nodes.withColumnRenamed("norm_name", "name_b"),
        "name_a",
        "name_b",
        threshold,
        block=["prefecture_code"],
        self_join=True,
    )
    a = records.select(F.col("company_id").alias("id_a"), "prefecture_code", F.col("norm_name").alias("name_a"))
    b = records.select(F.col("company_id").alias("id_b"), "prefecture_code", F.col("norm_name").alias("name_b"))
    cross_name = name_pairs.join(a, ["name_a", "prefecture_code"]).join(b, ["name_b", "prefecture_code"]).select(
        F.least("id_a", "id_b").alias("company_id_a"), F.greatest("id_a", "id_b").alias("company_id_b"),
        "prefecture_code", "similarity",
    )
    same_name = (
        a.join(b.withColumnRenamed("name_b", "name_a"), ["name_a", "prefecture_code"])
        .filter(F.col("id_a") < F.col("id_b"))
        .select(F.col("id_a").alias("company_id_a"), F.col("id_b").alias("company_id_b"), "prefecture_code",
                F.lit(1.0).alias("similarity"))
    )
    return cross_name.unionByName(same_name)


def company_clusters(companies: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Transitive groups of records sharing a corporate number or a near-identical name.

    Edges never enumerate all pairs of a group: records with one number (or
    one normalized name in one prefecture) are linked as a star to the group's
    smallest id, and near-identical distinct names link their smallest ids.
    The cluster id is the smallest company_id in the component.
    """
    named = _named_companies(companies)
    number_ok = F.col("corporate_number").isNotNull() & (F.col("corporate_number") != F.lit(""))
    by_number = named.filter(number_ok).groupBy("corporate_number").agg(F.min("company_id").alias("hub"))
    number_edges = named.filter(number_ok).join(by_number, "corporate_number").select(
        F.col("company_id").alias("src"), F.col("hub").alias("dst")
    )
    nodes = _name_nodes(named)
    name_edges = (
        named.filter(F.col("prefecture_code").isNotNull() & F.col("grams").isNotNull())
        .join(nodes.select("prefecture_code", "norm_name", "min_id"), ["prefecture_code", "norm_name"])
        .select(F.col("company_id").alias("src"), F.col("min_id").alias("dst"))
    )
    pairs = similar_pairs(
        nodes.withColumnRenamed("norm_name", "name_a").withColumnRenamed("min_id", "id_a"),
        nodes.withColumnRenamed("norm_name", "name_b").withColumnRenamed("min_id", "id_b"),
        "name_a", "name_b", threshold, block=["prefecture_code"], self_join=True,
    )
    ids = nodes.select("prefecture_code", "norm_name", "min_id")
    similar_edges = (
        pairs.join(ids.withColumnRenamed("norm_name", "name_a").withColumnRenamed("min_id", "src"), ["prefecture_code", "name_a"])
        .join(ids.withColumnRenamed("norm_name", "name_b").withColumnRenamed("min_id", "dst"), ["prefecture_code", "name_b"])
        .select("src", "dst")
    )
    edges = number_edges.unionByName(name_edges).unionByName(similar_edges)
    labels = connected_components(named.select(F.col("company_id").alias("id")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("company_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def lead_number(c):
    """Decimal digits of a lead's corporate number, full-width folded to ASCII."""
    return fold_fullwidth_digits(unicode_digits_only(c))


def first_delivery(leads: DataFrame) -> DataFrame:
    """One row per lead_id: its earliest delivery."""
    w = Window.partitionBy("lead_id").orderBy(F.col("delivered_at").asc())
    return leads.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


@dataclass(frozen=True)
class CompanyIndex:
    """Stored tables that find a master company by its number or a similar name."""

    numbers: DataFrame
    names: DataFrame
    frequencies: DataFrame
    postings: DataFrame
    threshold: float


def company_index(companies: DataFrame, path: str, threshold: float = LEAD_FUZZY_THRESHOLD) -> CompanyIndex:
    """Index ``companies`` under ``path``, or read the index that is stored there already.

    An index belongs to one state of the master; a changed master needs a new path.
    Each number and each normalized name stands for the smallest company_id that has it.
    """
    spark = companies.sparkSession
    path = f"{path}/format=2"  # an index in the first format is left alone
    done = spark.createDataFrame([(threshold,)], "threshold double")
    known = read_if_stored(spark, f"{path}/done", done.schema)
    if known is not None and known.first().threshold != threshold:
        raise ValueError(f"the index at {path} is for another threshold")

    def stored(name: str, table: DataFrame) -> DataFrame:
        if known is None:
            table.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    numbered = companies.filter(F.col("corporate_number").isNotNull())
    numbers = stored("numbers", numbered.groupBy("corporate_number").agg(F.min("company_id").alias("num_company_id")))
    named = with_trigrams(companies.select("company_id", "company_name")).filter(F.col("grams").isNotNull())
    names = stored("names", named.groupBy("norm_name").agg(
        F.first("grams").alias("grams"), F.first("gsize").alias("gsize"), F.min("company_id").alias("cand_id")
    ))
    frequencies, postings = token_index(names, "cand_id", threshold)
    index = CompanyIndex(numbers, names, stored("frequencies", frequencies), stored("postings", postings), threshold)
    if known is None:
        done.write.parquet(f"{path}/done")  # last, so that an index left unfinished is made anew
    return index


def match_leads(leads: DataFrame, companies: DataFrame, index: CompanyIndex) -> DataFrame:
    """Match each (already de-duplicated) lead: by number, else fuzzy name, else none.

    ``index`` is the ``company_index`` of ``companies``.  Number matches are an
    equi-join; each distinct name of the other leads gets the most similar
    indexed name, if one is similar enough.  Attributes are joined from the master
    once, for the chosen company.
    """
    lead_cols = leads.select("lead_id", "company_name", "corporate_number")
    num = lead_number(F.col("corporate_number"))
    keyed = lead_cols.withColumn("_num", F.when(F.length(num) == 13, num))
    numbered = keyed.join(index.numbers.withColumnRenamed("corporate_number", "_num"), "_num", "left")
    numbered = cut_lineage(numbered.select("lead_id", "company_name", "num_company_id"))

    unmatched = numbered.filter(F.col("num_company_id").isNull())
    # The trigram table feeds several joins; materializing it keeps the
    # Python normalization to one pass over the leads.
    lead_sets = cut_lineage(with_trigrams(unmatched.select("lead_id", "company_name")).filter(F.col("grams").isNotNull()))
    lead_names = lead_sets.groupBy("norm_name").agg(F.first("grams").alias("grams"), F.first("gsize").alias("gsize"))
    similar = best_in_index(
        lead_names, "norm_name", index.names.drop("norm_name"), "cand_id", index.frequencies, index.postings, index.threshold
    )
    best = lead_sets.select("lead_id", "norm_name").join(similar, "norm_name").select(
        "lead_id", F.col("cand_id").alias("fuzzy_company_id"), F.col("similarity").alias("fuzzy_similarity")
    )
    out = numbered.join(best, "lead_id", "left")
    match_type = (
        F.when(F.col("num_company_id").isNotNull(), F.lit("number"))
        .when(F.col("fuzzy_company_id").isNotNull(), F.lit("fuzzy"))
        .otherwise(F.lit("none"))
    )
    company_id = F.coalesce(F.col("num_company_id"), F.col("fuzzy_company_id"))
    similarity = F.when(F.col("num_company_id").isNotNull(), F.lit(1.0)).otherwise(F.col("fuzzy_similarity"))
    matched = out.select("lead_id", match_type.alias("match_type"), company_id.alias("company_id"), similarity.alias("similarity"))
    attrs = companies.select("company_id", "prefecture_code", "industry_code", "employee_count")  # one row per id
    return matched.join(attrs, "company_id", "left").select(
        "lead_id", "match_type", "company_id", "similarity", "prefecture_code", "industry_code", "employee_count"
    )


def lead_matching(leads: DataFrame, companies: DataFrame, threshold: float = LEAD_FUZZY_THRESHOLD) -> DataFrame:
    """Lead matching over raw deliveries: each lead once, from its earliest delivery."""
    index = company_index(companies, fresh_path(companies.sparkSession, "company_index"), threshold)
    return match_leads(first_delivery(leads), companies, index)
