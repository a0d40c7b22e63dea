"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from tickerscope.functions.text import (
    is_valid_key,
    normalize_name,
    pad_spaces,
    percent_encode,
    scrub_text,
    strip_unicode_space,
)
from tickerscope.functions.numeric import (
    decimal_text_value,
    digits_value,
    format_decimal_comma,
    is_decimal_text,
    is_digits,
    shortest_decimal_text,
)

__all__ = [
    "is_valid_key", "normalize_name", "pad_spaces", "percent_encode", "scrub_text",
    "strip_unicode_space", "decimal_text_value", "digits_value",
    "format_decimal_comma", "is_decimal_text", "is_digits", "shortest_decimal_text",
]
