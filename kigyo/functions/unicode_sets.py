"""Character classes derived from Python's Unicode database, for JVM-side prefilters.

They let Spark decide natively which strings need the Python NFKC step, for
example that a text has no character NFKC turns into U+0080-00BF.  The sets
are computed from ``unicodedata`` on first use (about two seconds, on the
driver only).  The class of every character NFKC may change is large (several
hundred ranges) and is slower to match than sending non-ASCII text to Python,
so name normalization does not use it.
"""

from __future__ import annotations

import functools
import unicodedata

_MAX = 0x110000
_SURROGATES = range(0xD800, 0xE000)
# Hangul medial vowels and final consonants, which compose with a preceding syllable.
_HANGUL_JAMO_V_T = list(range(0x1161, 0x1176)) + list(range(0x11A8, 0x11C3))


def _java_class(code_points: set[int]) -> str:
    cps = sorted(code_points)
    parts = []
    start = prev = cps[0]
    for cp in cps[1:] + [None]:
        if cp is not None and cp == prev + 1:
            prev = cp
            continue
        parts.append(f"\\x{{{start:x}}}" if start == prev else f"\\x{{{start:x}}}-\\x{{{prev:x}}}")
        if cp is not None:
            start = prev = cp
    return "[" + "".join(parts) + "]"


@functools.lru_cache(maxsize=None)
def _scan() -> tuple[str, str]:
    may_change: set[int] = set(_HANGUL_JAMO_V_T)
    into_latin1: set[int] = set()
    for cp in range(_MAX):
        if cp in _SURROGATES:
            continue
        ch = chr(cp)
        n = unicodedata.normalize("NFKC", ch)
        if n != ch or unicodedata.combining(ch):
            may_change.add(cp)
        if any("\x80" <= x <= "\xbf" for x in n):
            into_latin1.add(cp)
        d = unicodedata.decomposition(ch)
        if d and not d.startswith("<"):
            parts = d.split()
            if len(parts) == 2:
                may_change.add(int(parts[1], 16))
    return _java_class(may_change), _java_class(into_latin1)


def nfkc_may_change_class() -> str:
    """Characters that NFKC may change: those with a mapping, combining marks and
    characters that can compose with a preceding one."""
    return _scan()[0]


def nfkc_latin1_source_class() -> str:
    """Characters whose NFKC form contains a character in U+0080-00BF."""
    return _scan()[1]
