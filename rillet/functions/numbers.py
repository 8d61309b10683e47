"""Number parsing and rendering with Java semantics, as Column expressions.

* :func:`parse_double` accepts what ``Double.parseDouble`` accepts for
  decimal text: surrounding characters at or below U+0020, an optional sign,
  digits with an optional point and exponent, ``NaN`` and ``Infinity``.
  Spark's own cast also takes ``nan``, ``inf`` and the like, so the text is
  gated by a pattern first and only then cast.
* :func:`parse_int` accepts an optional sign and ASCII digits that fit in
  32 bits, as ``Integer.parseInt`` does.
* :func:`double_text` renders a double as ``Double.toString`` does: the
  shortest digits that read back to the same value, plain for magnitudes in
  [1e-3, 1e7) and ``mantissa E exponent`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.fields import _col, java_trim

#: Decimal floating-point text accepted after trimming (Java's grammar
#: without hexadecimal forms and type suffixes).
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

#: Integer text accepted after trimming.
INT_PATTERN = r"^[+-]?[0-9]+$"


def parse_double(c: Column | str, trim: bool = True) -> Column:
    """Parse decimal text to a double; null when it is not a number."""
    text = java_trim(c) if trim else _col(c)
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_int(c: Column | str, trim: bool = True) -> Column:
    """Parse signed decimal digits to an int; null when not an int or too big."""
    text = java_trim(c) if trim else _col(c)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def double_text(c: Column | str) -> Column:
    """``Double.toString`` rendering of a double column (null stays null)."""
    return _col(c).cast("double").cast("string")


def is_finite(c: Column | str) -> Column:
    """True for values that are neither NaN nor infinite."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
