"""Text helpers: keyword tokens, hashtag normalisation and repeated-text keys.

Everything runs as built-in Spark expressions except Unicode NFC
normalisation, which Spark SQL lacks; it runs as an Arrow-batched pandas UDF
that returns ASCII strings untouched.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A token is an optional '#' followed by letters, digits or underscores.
TOKEN_PATTERN = r"#?[\p{L}\p{N}_]+"

# The terms the keyword feed tracks by default.
DEFAULT_TERMS = ("btc", "#eth", "ada")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfc_value(x):
    if x is None or x.isascii():
        return x
    return unicodedata.normalize("NFC", x)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each string; null stays null."""
    return s.map(_nfc_value, na_action="ignore")


def normalize_tag(tag) -> Column:
    """A hashtag as counted: NFC-normalised, then lower-cased."""
    return F.lower(nfc(_col(tag)))


def text_key(text) -> Column:
    """Key for spotting repeated texts.

    NFC-normalised, every run of Unicode white space (newlines, tabs, no-break
    spaces) replaced by one space, leading and trailing white space removed,
    then lower-cased.
    """
    collapsed = F.regexp_replace(nfc(_col(text)), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def keyword_tokens(text) -> Column:
    """Tokens of the lower-cased text: matches of ``#?[\\p{L}\\p{N}_]+``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def parse_terms(terms: str | Sequence[str]) -> list[str]:
    """A comma list or sequence of terms, trimmed and lower-cased, empties dropped."""
    if isinstance(terms, str):
        terms = terms.split(",")
    out = [t.strip().lower() for t in terms]
    return [t for t in out if t]


def term_matches(tokens: Column, term: str) -> Column:
    """A term without '#' matches token t or '#t'; with '#' only that token."""
    if term.startswith("#"):
        return F.array_contains(tokens, F.lit(term))
    return F.array_contains(tokens, F.lit(term)) | F.array_contains(tokens, F.lit("#" + term))


def matched_terms(text, terms: str | Sequence[str] = DEFAULT_TERMS) -> Column:
    """The terms of the list found in the text, in list order (empty when none)."""
    tokens = keyword_tokens(text)
    hits = [F.when(term_matches(tokens, t), F.lit(t)) for t in parse_terms(terms)]
    return F.coalesce(F.array_compact(F.array(*hits)), F.array().cast("array<string>"))
