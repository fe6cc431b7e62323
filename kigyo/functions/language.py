"""Japanese-text checks for content shown to Japanese readers.

Counts are code points of the raw text.  Japanese characters are U+3040-30FF,
U+4E00-9FFF and U+FF00-FFEF; Latin characters are letters below U+0250.
Mojibake means any U+FFFD, or at least 3 characters in U+0080-00BF making up
more than 20% of the NFKC form of the text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StructField, StructType

from kigyo.functions.numeric import round_half_even
from kigyo.functions.unicode_sets import nfkc_latin1_source_class

JAPANESE_CLASS = "[\\x{3040}-\\x{30FF}\\x{4E00}-\\x{9FFF}\\x{FF00}-\\x{FFEF}]"
LATIN_CLASS = "[\\p{L}&&[\\x{0}-\\x{24F}]]"
SUSPECT_CLASS = "[\\x{80}-\\x{BF}]"
REPLACEMENT_CHAR = "\ufffd"

MSG_EMPTY = "empty content"
MSG_MOJIBAKE = "mojibake / encoding corruption suspected"
MSG_NO_JAPANESE = "no Japanese characters found (primary={})"

_NFKC_STATS = StructType([StructField("suspect", IntegerType()), StructField("length", IntegerType())])


@pandas_udf(_NFKC_STATS)
def _nfkc_suspect_stats(s: pd.Series) -> pd.DataFrame:
    """Count of U+0080-00BF characters and the length of each NFKC text."""
    suspect, length = [], []
    for v in s:
        if isinstance(v, str):
            n = unicodedata.normalize("NFKC", v)
            suspect.append(sum(1 for ch in n if "\x80" <= ch <= "\xbf"))
            length.append(len(n))
        else:
            suspect.append(None)
            length.append(None)
    return pd.DataFrame({"suspect": suspect, "length": length}, dtype="Int32")


def japanese_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(JAPANESE_CLASS))


def latin_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(LATIN_CLASS))


def mojibake_flag(text: Column) -> Column:
    """True when the text looks damaged by a wrong encoding; null or '' gives false.

    Only texts holding a character whose NFKC form falls in U+0080-00BF go
    through the Python normalizer; for all others the NFKC text has no
    suspect character, so the ratio rule cannot fire.
    """
    stats = _nfkc_suspect_stats(F.when(text.rlike(nfkc_latin1_source_class()), text))
    suspect = F.coalesce(stats["suspect"], F.lit(0))
    length = F.coalesce(stats["length"], F.length(text))
    by_ratio = (suspect >= 3) & (suspect / F.greatest(length, F.lit(1)) > F.lit(0.2))
    flagged = F.contains(text, F.lit(REPLACEMENT_CHAR)) | by_ratio
    return F.when(text.isNull() | (text == F.lit("")), F.lit(False)).otherwise(flagged)


def language_profile(text: Column) -> Column:
    """Struct of text_length, japanese_ratio, has_japanese, is_mojibake, primary_script."""
    jp = japanese_count(text)
    latin = latin_count(text)
    empty = text.isNull() | (text == F.lit(""))
    ratio = round_half_even(jp / F.greatest(jp + latin, F.lit(1)), 3)
    primary = F.when(jp > 0, F.lit("japanese")).when(latin > 0, F.lit("latin")).otherwise(F.lit("unknown"))
    return F.struct(
        F.when(empty, F.lit(0)).otherwise(F.length(text)).cast("int").alias("text_length"),
        F.when(empty, F.lit(0.0)).otherwise(ratio).alias("japanese_ratio"),
        F.when(empty, F.lit(False)).otherwise(jp > 0).alias("has_japanese"),
        mojibake_flag(text).alias("is_mojibake"),
        F.when(empty, F.lit("empty")).otherwise(primary).alias("primary_script"),
    )


def primary_script(text: Column) -> Column:
    jp = japanese_count(text)
    latin = latin_count(text)
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit("empty"))
        .when(jp > 0, F.lit("japanese"))
        .when(latin > 0, F.lit("latin"))
        .otherwise(F.lit("unknown"))
    )


def language_gate(text: Column, require_japanese: bool = True) -> Column:
    """Ordered error list for text bound for Japanese readers; empty passes."""
    empty = text.isNull() | (text == F.lit(""))
    checks = [F.when(mojibake_flag(text), F.lit(MSG_MOJIBAKE))]
    if require_japanese:
        checks.append(
            F.when(
                japanese_count(text) == 0,
                F.concat(F.lit("no Japanese characters found (primary="), primary_script(text), F.lit(")")),
            )
        )
    return F.when(empty, F.array(F.lit(MSG_EMPTY))).otherwise(F.array_compact(F.array(*checks)))


def display_safe(text: Column) -> Column:
    """Non-empty, undamaged, and Japanese or Latin (digits or punctuation alone fail)."""
    script = primary_script(text)
    return (
        text.isNotNull()
        & (text != F.lit(""))
        & ~mojibake_flag(text)
        & script.isin("japanese", "latin")
    )
