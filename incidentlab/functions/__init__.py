"""Column expressions shared by the operators; all are JVM-side built-ins."""

from incidentlab.functions.text import (
    DECIMAL_PATTERN,
    WHITESPACE,
    csv_field,
    csv_fields,
    csv_token_value,
    csv_tokens,
    field_count,
    format_pair,
    is_missing,
    keyed_bucket,
    null_if_token,
    parse_decimal,
    split_fields,
    strip_leading,
    strip_whitespace,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE",
    "csv_field",
    "csv_fields",
    "csv_token_value",
    "csv_tokens",
    "field_count",
    "format_pair",
    "is_missing",
    "keyed_bucket",
    "null_if_token",
    "parse_decimal",
    "split_fields",
    "strip_leading",
    "strip_whitespace",
]
