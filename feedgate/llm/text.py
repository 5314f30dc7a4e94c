"""Words and letter case as the text operators define them."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words between blanks: spaces, tabs and line breaks of ASCII.
BLANKS = r"[\x20\x09-\x0D]+"
#: What separates words of letters, digits and characters of other alphabets in lower-cased text.
SIGNS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells the rows of a corpus apart: the id with 96 hash bits of the text.

    Never null, so that rows without an id, and different texts that share
    one, can be grouped and joined. Rows with an id sort before those without.
    """
    return F.struct(F.isnull(doc_id).alias("unnamed"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("h"), F.hash(text).alias("g"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    Pure ASCII text takes the fast built-in; ``lower`` would also change
    accented capitals.
    """
    kept = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(kept)


def letter_words(text: str | Column) -> Column:
    """The words of a text in order, lower-cased; none for null."""
    return F.array_remove(F.split(ascii_lower(text_or_empty(text)), SIGNS), "")


def spaced_words(text: str | Column) -> Column:
    """The words between blanks in order, case kept; none for null."""
    return F.array_remove(F.split(text_or_empty(text), BLANKS), "")
