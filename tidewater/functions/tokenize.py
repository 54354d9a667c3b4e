"""Tokenizers with the three splitting rules the word jobs use.

``normalised_words``: lower-case, split on runs of characters other than ASCII letters, digits
and underscore, drop empty pieces. Accented letters split words ("Café" gives "caf") and
non-Latin text yields nothing.

``space_split`` and ``whitespace_split`` follow the classic ``String.split`` rules: every
single separator splits, leading and inner empty tokens are kept, trailing empty tokens are
removed, an empty input yields one empty token and an input of separators only yields none.
Spark's ``split`` keeps trailing empties, so the trailing separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate normalised words: anything but ASCII letters, digits and underscore.
NON_WORD_RUN = "[^A-Za-z0-9_]+"
# One U+0020 space.
SPACE = " "
# The six ASCII whitespace characters: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def normalised_words(text: Column | str) -> Column:
    """Array of lower-case ASCII word tokens of ``text`` (null for a null input)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(text), NON_WORD_RUN, -1), "")


def split_keeping_inner_empties(text: Column | str, separator: str) -> Column:
    """Split at every match of the one-character regex ``separator`` with trailing empties removed."""
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(text, f"(?:{separator})+\\z", "")
    # An empty text splits to [""] as required; a text of separators only strips to "" too,
    # but must give no tokens. Testing ``stripped`` first lets Spark compute it once.
    return F.when((stripped == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, separator, -1)
    )


def space_split(text: Column | str) -> Column:
    """Tokens between single spaces; case, punctuation and other blanks are kept."""
    return split_keeping_inner_empties(text, SPACE)


def whitespace_split(text: Column | str) -> Column:
    """Tokens between single ASCII whitespace characters; other blanks stay inside tokens."""
    return split_keeping_inner_empties(text, ASCII_WHITESPACE)
