"""Column expressions: durations, text and dates, feed payloads."""

from larder.functions.durations import (
    DURATION_FUNCTION_NAME,
    DURATION_PATTERN,
    difficulty,
    double_text,
    duration_minutes,
    duration_minutes_sql,
    gated_minutes,
    is_missing_duration,
    is_valid_duration,
    minutes_text,
    with_minutes,
    passes_gate,
    register_duration_function,
    text_minutes,
    total_minutes,
)
from larder.functions.text import (
    contains_any,
    has_text,
    is_blank,
    split_lines,
    squeeze_blanks,
    strict_date,
    strip_blanks,
    year_prefix,
)

__all__ = [
    "DURATION_FUNCTION_NAME",
    "DURATION_PATTERN",
    "contains_any",
    "difficulty",
    "double_text",
    "duration_minutes",
    "duration_minutes_sql",
    "gated_minutes",
    "has_text",
    "is_blank",
    "is_missing_duration",
    "is_valid_duration",
    "minutes_text",
    "with_minutes",
    "passes_gate",
    "register_duration_function",
    "split_lines",
    "squeeze_blanks",
    "strict_date",
    "strip_blanks",
    "text_minutes",
    "total_minutes",
    "year_prefix",
]
