"""Delimited-field expressions with the semantics of Java's ``String.split``
and ``String.trim``, expressed as built-in Column functions.

``split`` in Java drops trailing empty fields while Spark keeps them, and
``trim`` in Java strips every character at or below U+0020 while Spark's
``trim`` strips spaces only. These helpers close both gaps without a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character Java's ``String.trim`` removes: U+0000 through U+0020.
JAVA_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal one-character separator, dropping trailing empty fields.

    A null input gives null; an empty input gives one empty field, as in Java.
    """
    escaped = "\\" + sep if sep in r".$^{[(|)*+?\]}" else sep
    # A run is tried from its first separator only, so a long one is read once.
    stripped = F.regexp_replace(_col(c), f"(?<!{escaped}){escaped}++\\z", "")
    return F.split(F.when(_col(c).endswith(sep), stripped).otherwise(_col(c)), escaped, -1)


def trimmed_fields(c: Column | str, fields: Column | str, sep: str = ",") -> Column:
    """The ``fields`` that :func:`split_fields` found in ``c``, each trimmed as by :func:`java_trim`.

    One look at the text tells whether any field has something to trim, which few have.
    """
    # A blank before a separator or the end, or after a separator or the start.
    padded = _col(c).rlike(rf"[\x00-\x20](?:(?![^\{sep}])|(?<![^\{sep}][\x00-\x20]))")
    return F.when(padded, F.transform(_col(fields), java_trim)).otherwise(_col(fields))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, null when it is absent."""
    return F.get(fields, index)
