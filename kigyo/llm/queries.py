"""Jobs that apply the training-data operators to whole tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.llm.byte_bpe import decode_digest, encode_documents
from kigyo.llm.language_id import fit_languages, predicted_language
from kigyo.llm.language_model import score_documents
from kigyo.llm.packing import pack_sequences
from kigyo.llm.pivot_search import top_inner_products
from kigyo.llm.repeated_passages import remove_repeated_passages
from kigyo.llm.simhash import near_duplicate_groups
from kigyo.llm.text import fold
from kigyo.llm.token_alignment import align_documents
from kigyo.llm.token_table import read_token_table, write_token_table
from kigyo.llm.toxicity import fit_toxicity, score_toxicity
from kigyo.llm.url_rules import judge_urls
from kigyo.llm.vantage_trees import nearest_by_cosine
from kigyo.session import fresh_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_dir() -> str:
    """Folder of the tokenizer files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once every repeated 400-byte string is gone."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, length=400).select("doc_id", "passages.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document (three-word shingles, two bits)."""
    return near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def byte_pair_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-pair token ids and of the text that they decode to."""
    ranks = f"{tokenizer_dir()}/byte_bpe_50k.tiktoken"
    return decode_digest(encode_documents(_table(spark, root, "documents"), ranks), ranks)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place, length and checksum in the stored token ids, read back from the files."""
    path = fresh_path(spark, "token_ids")
    write_token_table(_table(spark, root, "documents"), path, f"{tokenizer_dir()}/byte_bpe_50k.json")
    stored = read_token_table(spark, path)
    return stored.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens."""
    return pack_sequences(_table(spark, root, "documents"), f"{tokenizer_dir()}/byte_bpe_50k.json", length=1024)


#: Which sites and languages of the crawl to use: English everywhere but at one publisher, no Spanish or French from .net.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its URL."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def highest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, exactly."""
    return top_inner_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours by cosine found for every fiftieth embedding."""
    return nearest_by_cosine(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of each document under the language model; a seventh of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    scores = score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document, and how usual these links are."""
    files = f"{tokenizer_dir()}/byte_bpe_50k.tiktoken", f"{tokenizer_dir()}/piece_bpe_32k.model"
    found = align_documents(_table(spark, root, "documents"), *files, hashed=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of documents; a fifth of them is held out from learning."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = _table(spark, root, "labels").select("doc_id", "toxic").filter(~held_out)
    scores = score_toxicity(fit_toxicity(docs, labels), docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
