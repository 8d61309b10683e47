"""Column-expression building blocks shared by the operators and jobs."""

from rillet.functions.fields import JAVA_TRIM_CHARS, field, java_trim, split_fields, trimmed_fields
from rillet.functions.numbers import double_text, is_finite, parse_double, parse_int
from rillet.functions.quality import email_is_valid
from rillet.functions.text import code_points, word_pieces, word_tokens
from rillet.functions.times import parse_english_date, parse_local_datetime

__all__ = [
    "JAVA_TRIM_CHARS", "code_points", "double_text", "email_is_valid", "field",
    "is_finite", "java_trim", "parse_double", "parse_english_date", "parse_int", "parse_local_datetime",
    "split_fields", "trimmed_fields", "word_pieces", "word_tokens",
]
