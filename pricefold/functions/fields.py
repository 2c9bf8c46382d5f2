"""Splitting, validating and typing the fields of a feed line.

A feed line holds '|'-separated fields. A field that starts with a double
quote is quoted: it runs to the next lone quote, which must end the field,
and a doubled quote inside stands for one quote. A quote anywhere else is an
ordinary character. Everything here is a built-in Spark expression, so the
parse stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field, an unquoted field that does not start with a
# quote, or nothing. The quantifiers are possessive: the grammar has a single
# parse, and possessive loops keep Java's regex engine from recursing per
# character on long names.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"|][^|]*+|)'

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# A date-time as the feeds write it, 'yyyy-MM-dd HH:mm:ss' without a zone.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# The text a lenient load reads as NULL.
NULL_MARKER = "\\N"


def raw_fields(line: Column) -> Column:
    """The line's well-formed fields, quotes still in place, in one regex pass.

    Each match consumes its leading separator, so empty fields never produce
    empty matches. A malformed stretch of the line matches nothing, so the
    fields tile the whole line exactly when the line is well-formed.
    """
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(r"\|(" + FIELD_PATTERN + r")(?=\||$)"), 1)


def tiles_line(raw: Column, line: Column, n_fields: int) -> Column:
    """True when ``raw`` (from :func:`raw_fields`) is exactly ``n_fields``
    well-formed fields making up the whole line."""
    return (F.size(raw) == n_fields) & (F.array_join(raw, "|") == line)


def unquote(field: Column) -> Column:
    """One raw field with quotes resolved; an empty field is NULL. Unquoted
    fields, the common case, pass through with a single test."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), F.nullif(inner, F.lit(""))).when(field != "", field)


def unquoted(raw: Column) -> Column:
    """All fields with quotes resolved; an empty field is NULL."""
    return F.transform(raw, unquote)


def plain_fields(line: Column) -> Column:
    """Array of fields split on every '|', quotes meaning nothing."""
    return F.split(line, r"\|", -1)


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def decimal_or_null(text: Column) -> Column:
    """The number in a decimal field as a double; NULL for empty or non-decimal text."""
    return F.when(is_decimal(text), text.try_cast("double"))


def timestamp_or_null(text: Column) -> Column:
    """A real 'yyyy-MM-dd HH:mm:ss' date-time as timestamp_ntz, else NULL."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def snapshot_time(snapshot: Column) -> Column:
    """The delivery time encoded in a snapshot folder name 'yyyy-MM-dd_HH_mm_ss'."""
    return F.to_timestamp_ntz(snapshot, F.lit("yyyy-MM-dd_HH_mm_ss"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.timestamp_diff("SECOND", earlier, later)
