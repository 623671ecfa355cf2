"""Text expressions: tokens, lengths, normalised keys.

Tokens are maximal runs of letters and digits (Unicode categories L and N),
optionally joined by single apostrophes or hyphens ("isn't", "well-known"), or
any single other character except space, tab, line feed, carriage return and
form feed.  Case is kept; there is no stemming or stop-word removal.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Token pattern: letter/digit runs joined by ' or -, or one other visible character.  The repeats are
# possessive, so a long chain of joined parts needs no stack.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+|[^\p{L}\p{N} \t\n\r\f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document(text: Column | str) -> Column:
    """The text a tokenizer sees: null becomes empty."""
    return F.coalesce(_col(text), F.lit(""))


def tokens(text: Column | str) -> Column:
    """Array of tokens of a text, in order; null text gives an empty array."""
    return F.regexp_extract_all(document(text), F.lit(TOKEN_PATTERN), 0)


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text))


# Unicode White_Space: the separators (category Z) plus tab, line feed, vertical
# tab, form feed, carriage return and next line (U+0085).
WHITE_SPACE_CLASS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"


def is_blank(text: Column | str) -> Column:
    """Empty or only white space (Unicode white space included)."""
    return F.regexp_like(_col(text), F.lit(f"^{WHITE_SPACE_CLASS}*$"))


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC); Spark has no native form of it."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def collapse_spaces(text: Column | str) -> Column:
    """White space runs collapsed to one space, trimmed at both ends."""
    collapsed = F.regexp_replace(_col(text), f"{WHITE_SPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
