"""String column functions: name normalization, trimming and digit handling.

Everything except NFKC runs as native Spark expressions.  NFKC has no Spark SQL
equivalent, so it is one Arrow-batched pandas UDF that only receives non-ASCII
values (ASCII text is already in NFKC form).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The characters Python's str.strip() removes by default (str.isspace()):
# tab, LF, VT, FF, CR, the four ASCII separators, space, NEL, no-break space,
# ogham space, en quad through hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The joint-stock company marker and its parenthesized abbreviation.
KABUSHIKI_KAISHA = "株式会社"
KABU_ASCII_PARENS = "(株)"
KABU_FULLWIDTH_PARENS = "（株）"

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does.

    ``btrim`` with an explicit character set trims natively in linear time (a
    trailing-whitespace regex backtracks on long texts with many spaces).
    """
    return F.btrim(c, F.lit(PY_WHITESPACE))


def space_trim(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and U+3000 stay)."""
    return F.btrim(c, F.lit(" "))


@pandas_udf(StringType())
def _nfkc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def is_ascii(c: Column) -> Column:
    return c.rlike("^[\\x00-\\x7F]*$")


def nfkc(c: Column) -> Column:
    """Unicode NFKC; ASCII strings are already normalized and skip the Python step."""
    return F.when(is_ascii(c), c).otherwise(_nfkc_udf(F.when(~is_ascii(c), c)))


def normalize_company_name(c: Column) -> Column:
    """NFKC, remove every '株式会社' then every '(株)', then strip white space.

    NFKC has already folded '（株）' and '㈱' to '(株)'.  Case, inner spaces and
    other legal forms are kept; null stays null.
    """
    n = nfkc(c)
    n = F.replace(n, F.lit(KABUSHIKI_KAISHA), F.lit(""))
    n = F.replace(n, F.lit(KABU_ASCII_PARENS), F.lit(""))
    return py_strip(n)


def name_match_key(c: Column) -> Column:
    """Resolution key: trim U+0020 spaces, then drop one leading marker.

    No Unicode normalization and no second trim, so '株式会社 ABC' gives ' ABC'.
    """
    t = space_trim(c)
    return F.regexp_replace(t, "^(株式会社|（株）|\\(株\\))", "")


def unicode_digits_only(c: Column) -> Column:
    """Keep characters that are Unicode decimal digits, of any script, unfolded."""
    return F.regexp_replace(c, "\\P{Nd}", "")


def fold_fullwidth_digits(c: Column) -> Column:
    return F.translate(c, FULLWIDTH_DIGITS, ASCII_DIGITS)


def ascii_digit_number(c: Column) -> Column:
    """Decimal digits kept and full-width digits folded to ASCII."""
    return F.regexp_replace(fold_fullwidth_digits(unicode_digits_only(c)), "[^0-9]", "")


def joined_digits_to_long(c: Column) -> Column:
    """Join every ASCII and full-width digit of ``c`` into one integer.

    '1,200名' gives 1200 and '約1,200名 (2024年)' 12002024.  Null when the text
    is null, has no such digit or the number exceeds the long range.
    """
    digits = F.regexp_replace(fold_fullwidth_digits(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def normalize_email(c: Column) -> Column:
    """Lower case after removing leading and trailing white space."""
    return F.lower(py_strip(c))


def sha256_hex(c: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(c.cast("binary"), 256)
