"""Tokenizing and character expressions.

Words are split at every run of characters other than ASCII letters, digits
and ``_`` (Java's ``\\W+``), trailing empty pieces are discarded and the
pieces are lower-cased. So an empty line yields one empty token, a leading
separator yields a leading empty token and a line of separators yields none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.fields import _col

#: A run of non-word characters: anything but ASCII letters, digits and ``_``.
NON_WORD = r"\W+"
#: A line of nothing else, read once.
NO_WORDS = r"\A\W++\z"


def word_pieces(c: Column | str) -> Column:
    """Array of the word pieces of a line, case kept, with Java ``split``
    semantics. Pieces hold only ASCII word characters, so lower-casing each
    piece after splitting (for example after an explode) gives the tokens.
    """
    line = _col(c)
    # Only the first and the last piece can be empty; the last one is discarded.
    pieces = F.filter(F.split(line, NON_WORD, -1), lambda piece, i: (piece != "") | (i == 0))
    return F.when(line.rlike(NO_WORDS), F.array().cast("array<string>")).otherwise(pieces)


def word_tokens(c: Column | str) -> Column:
    """Array of lower-case tokens of a line, with Java ``split`` semantics.

    Lower-casing comes after splitting: some non-ASCII letters lower-case to
    ASCII ones (the Kelvin sign becomes 'k'), and they must stay separators.
    """
    return F.transform(word_pieces(c), F.lower)


def code_points(c: Column | str) -> Column:
    """Array of the Unicode code points of a string, one string each.

    An empty string gives an empty array.
    """
    text = _col(c)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "", -1))
