"""Splitting text lines into tokens.

Two rules are offered:

* ``line_tokens`` splits at every single space, the way the line-oriented
  feeds have always been tokenised: trailing spaces are dropped, empty tokens
  before or between spaces are kept, an empty line is one empty token and a
  line of spaces gives none. Case, punctuation, tabs and Unicode form stay.
* ``normalized_words`` is the forgiving rule for trend views: split at runs of
  white space, NFC, lower case, edge punctuation removed, empties dropped.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing punctuation: Unicode punctuation (\p{P}) plus the ASCII
# punctuation and symbol set (\p{Punct}: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~).
EDGE_PUNCTUATION = r"^[\p{P}\p{Punct}]+|[\p{P}\p{Punct}]+$"

# Runs of white space, Unicode-aware (tabs, no-break and ideographic spaces too).
WHITE_SPACE_RUN = r"(?U)\s+"


def line_tokens(value: Column) -> Column:
    """Array of tokens of a line split at single spaces (NULL line -> NULL)."""
    trimmed = F.rtrim(value)
    return (F.when(value == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (NULL stays NULL)."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def normalized_text(value: Column) -> Column:
    """NFC, lower-cased text; the shared first step of the forgiving rules."""
    return F.lower(nfc(value))


def white_space_pieces(value: Column) -> Column:
    """Pieces of a line between runs of white space (may include '' at the edges)."""
    return F.split(value, WHITE_SPACE_RUN)


def normalized_piece(piece: Column) -> Column:
    """A white-space-free piece in NFC, lower case, edge punctuation removed (may be '')."""
    return F.regexp_replace(normalized_text(piece), EDGE_PUNCTUATION, "")


def normalized_words(value: Column) -> Column:
    """Array of normalised words of a line (NULL line -> NULL)."""
    pieces = F.split(normalized_text(value), WHITE_SPACE_RUN)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, EDGE_PUNCTUATION, ""))
    return F.filter(stripped, lambda p: p != "")


def normalized_word(word: Column) -> Column:
    """One word normalised like ``normalized_words`` (may become '')."""
    return F.regexp_replace(F.trim(F.regexp_replace(normalized_text(word), WHITE_SPACE_RUN, " ")),
                            EDGE_PUNCTUATION, "")
