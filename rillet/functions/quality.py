"""Data-quality predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.fields import _col

#: Exactly one ``@`` with non-empty sides that hold no whitespace
#: (``(?U)`` makes ``\s`` match every Unicode white-space character).
EMAIL_PATTERN = r"(?U)\A[^@\s]++@[^@\s]++\z"


def email_is_valid(c: Column | str) -> Column:
    """True when the text is a well-formed address; null input is invalid."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))
