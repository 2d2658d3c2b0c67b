"""Tokenisation of free-text descriptions and per-row word maps.

Descriptions are split at the single space U+0020 only; line breaks, other
blanks and punctuation stay inside tokens and consecutive spaces yield empty
tokens.  Two variants exist:

* ``split_all`` keeps every empty token, leading and trailing;
* ``split_dropping_trailing`` drops trailing empty tokens, the way a Java
  ``String.split`` does: ``''`` gives ``['']`` and a text of only spaces
  gives ``[]``.

``word_map`` counts the occurrences of each distinct token of one row with
higher-order functions (sort, then run lengths), so the count needs no
shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_all(c: Column) -> Column:
    """Split at every space, keeping all empty tokens; NULL stays NULL."""
    return F.split(c, " ", -1)


def split_dropping_trailing(c: Column) -> Column:
    """Split at every space and drop trailing empty tokens; NULL stays NULL.

    ``rtrim`` removes only U+0020, so other trailing blanks survive as part
    of the last token.
    """
    trimmed = F.rtrim(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def has_token(tokens: Column, term: str) -> Column:
    """Whether a token equals ``term`` exactly; false for NULL tokens."""
    return F.coalesce(F.array_contains(tokens, F.lit(term)), F.lit(False))


def has_word(text: Column, word: str) -> Column:
    """Whether one of the words of ``text``, split at single spaces, equals
    ``word`` (not empty, without spaces); false for NULL.  The same as
    ``has_token`` of ``split_all``, without building the tokens."""
    return F.coalesce(F.contains(F.concat(F.lit(" "), text, F.lit(" ")), F.lit(f" {word} ")), F.lit(False))


# Word map of an array of tokens in one expression: sort the tokens, find
# where each run of equal tokens ends, and turn the run ends into
# (token, run length) entries.  Each intermediate result is bound through a
# one-element array so that the sort runs once per row even when a later
# filter or explode makes the optimizer inline the expression.
_WORD_MAP_SQL = """
transform(array(sort_array({tokens})), s ->
  transform(
    array(filter(transform(s, (w, i) -> IF(w <=> get(s, i + 1), NULL, i + 1)),
                 p -> p IS NOT NULL)),
    e -> map_from_entries(transform(e, (p, j) ->
           struct(get(s, p - 1) AS word, p - coalesce(get(e, j - 1), 0) AS n)))
  )[0]
)[0]
"""


def word_map(tokens_sql: str) -> Column:
    """``map<string,int>`` of token -> occurrences for a tokens expression.

    ``tokens_sql`` is a SQL expression (usually a column name) yielding
    ``array<string>``; NULL gives NULL and an empty array an empty map.
    """
    return F.expr(_WORD_MAP_SQL.format(tokens=tokens_sql))
