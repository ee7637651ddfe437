"""Text helpers shared by the decoder, the scorers and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, ASCII digits and underscore;
# everything else (punctuation, spaces, ideographs, accented letters, emoji)
# separates tokens.
TOKEN_SEPARATOR = r"[^A-Za-z0-9_]+"

# Java regex class for code points with the Unicode Ideographic property.
IDEOGRAPH_CLASS = r"\p{IsIdeographic}"

# JSON's four white-space characters.
JSON_BLANK = r"^[ \t\r\n]*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Bytes read as UTF-8; each maximal ill-formed subsequence becomes U+FFFD.

    Null stays null.
    """
    return F.make_valid_utf8(col_of(binary).cast("string"))


def english_tokens(text: Column | str) -> Column:
    """Lower-cased title cut into tokens; empty pieces dropped.

    Lower-casing happens before the cut, with Unicode rules, so a
    character that lower-cases to ASCII joins a token.  Null gives an
    empty array.
    """
    pieces = F.split(F.lower(F.coalesce(col_of(text), F.lit(""))), TOKEN_SEPARATOR)
    return F.filter(pieces, lambda p: p != F.lit(""))


def has_ideograph(text: Column | str) -> Column:
    return F.coalesce(col_of(text).rlike(IDEOGRAPH_CLASS), F.lit(False))


def has_ascii_letter(text: Column | str) -> Column:
    return F.coalesce(col_of(text).rlike("[A-Za-z]"), F.lit(False))


#: White space of any kind at either end of a text.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
