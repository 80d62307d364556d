"""Text, number and hashing expressions.

Everything here returns a ``Column`` built from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation and never start a Python
worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace removed by line trimming: space, tab, LF, CR, form feed and
# vertical tab.
WHITESPACE = " \t\n\r\f\v"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# One CSV field after the comma that precedes it (the line gets a leading
# comma so that every field has one). A field that starts with a quote runs
# through doubled quotes to its closing quote, keeps any text after that
# quote up to the next comma, and runs to the end of the line when the quote
# is never closed. Any other field runs to the next comma. Possessive
# quantifiers keep long quoted fields from backtracking.
_CSV_FIELD = r'(?s),("(?:[^"]++|"")*+(?:"[^,]*+|$)|[^,]*+)'
_QUOTED_CONTENT = r'(?s)^"((?:[^"]++|"")*+)'
_AFTER_CLOSING_QUOTE = r'(?s)^"(?:[^"]++|"")*+"(.*)$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove whitespace at both ends (tabs and carriage returns included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_leading(c: Column | str) -> Column:
    """Remove whitespace at the start only."""
    return F.ltrim(_col(c), F.lit(WHITESPACE))


def split_fields(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty fields.

    Quotes are not treated specially.
    """
    return F.split(_col(c), "\\Q" + sep + "\\E", -1)


def field_count(arr: Column | str) -> Column:
    """Number of elements of an array."""
    return F.size(_col(arr))


def format_pair(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """``key<sep>value`` as one text value; null parts are written empty."""
    return F.concat_ws(sep, F.coalesce(_col(key), F.lit("")),
                       F.coalesce(_col(value).cast("string"), F.lit("")))


def parse_decimal(c: Column | str) -> Column:
    """Parse a finite decimal number; anything else (words, inf, nan) is null."""
    text = _col(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_missing(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_if_token(c: Column | str, tokens: list[str]) -> Column:
    """Null when the text equals one of ``tokens`` exactly, else the text."""
    col = _col(c)
    return F.when(~col.isin(tokens), col)


def keyed_bucket(key: Column | str, seed: int = 42, buckets: int = 10000) -> Column:
    """Repeatable bucket of a key, independent of partitioning and row order.

    The first 8 hex digits of ``md5('<seed>:' || key)``, read as an unsigned
    number, modulo ``buckets``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def csv_tokens(line: Column | str) -> Column:
    """The raw CSV fields of one line (quotes not yet removed), in the JVM.

    Comma separator, double-quote quoting; an unclosed quote runs to the end
    of the line. The array size is the field count. Decode the fields a job
    needs with :func:`csv_token_value`.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)


def csv_token_value(tok: Column) -> Column:
    """The value of one raw CSV field: doubled quotes inside quotes stand for
    one quote, text after a closing quote is kept, spaces are kept. Null for
    a missing field."""
    content = F.regexp_extract(tok, _QUOTED_CONTENT, 1)
    tail = F.regexp_extract(tok, _AFTER_CLOSING_QUOTE, 1)
    unquoted = F.concat(F.regexp_replace(content, '""', '"'), tail)
    return F.when(tok.startswith('"'), unquoted).otherwise(tok)


def csv_field(tokens: Column, index: int) -> Column:
    """Decoded field ``index`` (0-based) of :func:`csv_tokens`, null past the end.

    A plain scalar expression, so it stays in generated code.
    """
    return csv_token_value(F.get(tokens, index))


def csv_fields(line: Column | str) -> Column:
    """All fields of one CSV line, decoded (see :func:`csv_tokens`).

    Uses a higher-order function, which Spark evaluates without code
    generation; jobs that need only some fields use :func:`csv_field`.
    """
    return F.transform(csv_tokens(line), csv_token_value)
