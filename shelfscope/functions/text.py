"""Column functions for cleaning product and review text.

All are built from Spark SQL expressions (translate, regexp_replace, split,
higher-order functions), so they run inside whole-stage code generation with
no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from Python-style list texts such as "['Tools', \"Men's\"]":
# the two square brackets, the apostrophe and the double quote.
LIST_SYNTAX_CHARS = "[]'\""

# The ASCII white-space characters a plain tokenizer splits on: space, tab,
# line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# Java regex flag that makes \s match every Unicode white-space character
# (no-break space, em space, ...), not only ASCII ones.
_UNICODE = "(?U)"


def strip_outer_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _UNICODE + r"^\s+|\s+$", "")


def strip_list_syntax(col: Column) -> Column:
    """NULL becomes ``""``; every ``[``, ``]``, ``'`` and ``"`` is deleted.

    Commas and spaces survive, so ``['Tools', "Men's"]`` gives ``Tools, Mens``."""
    return F.translate(F.coalesce(col, F.lit("")), LIST_SYNTAX_CHARS, "")


def truncate_text(col: Column, max_chars: int) -> Column:
    """The first ``max_chars`` characters (code points)."""
    return F.substring(col, 1, max_chars)


def combine_text(*cols: Column) -> Column:
    """Join texts with single spaces; empty texts still take their place."""
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])


def lowercase(col: Column) -> Column:
    """Full Unicode lower-casing ('İ' becomes 'i' plus a combining dot)."""
    return F.lower(col)


def strip_html(col: Column) -> Column:
    """Replace each ``<...>`` tag (at least one character inside) by a space."""
    return F.regexp_replace(col, r"<[^>]+>", " ")


def keep_alphanumeric(col: Column) -> Column:
    """Replace every character other than a-z, 0-9 and white space by a space."""
    return F.regexp_replace(col, _UNICODE + r"[^a-z0-9\s]", " ")


def collapse_whitespace(col: Column) -> Column:
    """Turn each run of Unicode white space into one space and trim both ends."""
    return F.trim(F.regexp_replace(col, _UNICODE + r"\s+", " "))


def split_tokens(col: Column) -> Column:
    """Split at every single space, keeping empty pieces: ``""`` gives ``[""]``."""
    return F.split(col, " ", -1)


def clean_title(col: Column) -> Column:
    """Lower-case, strip tags, keep ASCII letters and digits, collapse spaces."""
    return collapse_whitespace(keep_alphanumeric(strip_html(lowercase(col))))


def tokenize(col: Column) -> Column:
    """Lower-case and split at each ASCII white-space character.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ``""`` gives ``[""]``, white space alone gives ``[]`` and
    ``" A  b,\\nc  "`` gives ``["", "a", "", "b,", "c"]``.  NULL is read as ``""``.
    """
    lowered = F.lower(F.coalesce(col, F.lit("")))
    without_trailing = F.regexp_replace(lowered, ASCII_WHITESPACE + r"+\z", "")
    return F.when(
        (without_trailing == "") & (lowered != ""), F.array().cast("array<string>")
    ).otherwise(F.split(without_trailing, ASCII_WHITESPACE, -1))


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Drop tokens whose lower case is one of ``words``; order and repeats stay.

    A column expression for small lists; for whole tables prefer
    :func:`shelfscope.operators.features.without_stop_words`, which uses
    Spark ML's hash-set based ``StopWordsRemover``."""
    lowered_words = sorted({w.lower() for w in words})
    if not lowered_words:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered_words))
