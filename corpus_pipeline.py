"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its result is
stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kigyo.llm.language_id import UNDETERMINED, fit_languages, predicted_language
from kigyo.llm.packing import pack_sequences
from kigyo.llm.queries import tokenizer_dir
from kigyo.llm.repeated_passages import remove_repeated_passages
from kigyo.llm.simhash import drop_near_duplicates
from kigyo.session import cut_lineage


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without any letter. Missing labels are filled in."""
    found = predicted_language(fit_languages(docs), F.col("text"))["lang"]
    marked = docs.select(F.struct("*").alias("doc"), found.alias("found")).filter(F.col("found") != UNDETERMINED)
    fields = {name: F.col("doc").getField(name) for name in docs.columns}
    fields["lang"] = F.coalesce(fields["lang"], "found")
    return marked.select(*(field.alias(name) for name, field in fields.items()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages of over 50 words, or of 250 bytes or more, that occur more than once; a document can end up empty.

    Nearly all passages of 51 words take 250 bytes, so few have to be looked up by their words.
    """
    cut = remove_repeated_passages(docs, length=250, report=None, words=51).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences of 1,024 tokens."""
    return pack_sequences(docs, f"{tokenizer_dir()}/byte_bpe_50k.json", length=1024)


STAGES = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
