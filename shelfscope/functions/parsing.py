"""Lenient parsing of landed all-string columns.

Landed tables hold every value as text, written by tools that turned missing
values into ``"None"``/``"nan"`` and integers into ``"3.0"``.  These helpers
turn such text back into typed values without ever raising, so that they work
with ANSI mode on and keep the whole plan inside Spark's code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import strip_outer_whitespace

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Words such as "Infinity" and "inf" are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The only spellings of a verified purchase flag that count as true.
TRUE_SPELLINGS = ("TRUE", "true", "True")

# The first whole seconds that a 64-bit integer, and a timestamp in microseconds, cannot hold.
_SECONDS_END = 2.0**63
_TIMESTAMP_END = 2**63 // 10**6


def _number_text(col: Column) -> Column:
    return strip_outer_whitespace(col)


def lenient_double(col: Column) -> Column:
    """Text to double: decimals and exponents parse, any-case ``nan`` is NaN,
    everything else (``"None"``, ``"$4"``, ``"—"``, ``""``) is NULL."""
    text = _number_text(col)
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(F.lower(text) == "nan", F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def lenient_float(col: Column) -> Column:
    """As :func:`lenient_double`, parsed straight to a 32-bit float."""
    text = _number_text(col)
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))
        .when(F.lower(text) == "nan", F.lit(float("nan")).cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def truncated_int(col: Column) -> Column:
    """Text to int, cutting toward zero (``"4.6"`` → 4, ``"-2.5"`` → -2).

    NULL for unreadable text, NaN and values outside the 32-bit range."""
    value = lenient_double(col)
    return F.when(_finite(value), value.try_cast("int")).otherwise(F.lit(None).cast("int"))


def rounded_int(col: Column) -> Column:
    """Text to int, rounding halves away from zero (``"12.6"`` → 13, ``"2.5"`` → 3)."""
    value = lenient_double(col)
    return F.when(_finite(value), F.round(value, 0).try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def parse_flag(col: Column, truthy: tuple[str, ...] = TRUE_SPELLINGS) -> Column:
    """True exactly for the given spellings, false for any other text and NULL."""
    return F.coalesce(col.isin(*truthy), F.lit(False))


def epoch_ms_seconds(col: Column) -> Column:
    """Epoch-millisecond text to whole epoch seconds, ``floor(ms / 1000)``.

    NULL for unreadable text and for seconds beyond the 64-bit range."""
    ms = lenient_double(col)
    return F.when(
        _finite(ms) & (F.abs(ms / F.lit(1000.0)) < F.lit(_SECONDS_END)), F.floor(ms / F.lit(1000.0))
    ).otherwise(F.lit(None).cast("bigint"))


def epoch_ms_to_timestamp(col: Column) -> Column:
    """Epoch-millisecond text to a timestamp with the milliseconds dropped.

    Built from whole seconds, so the result does not depend on the session
    time zone.  NULL also for times that the timestamp type cannot hold."""
    seconds = epoch_ms_seconds(col)
    return F.when(seconds.between(-_TIMESTAMP_END, _TIMESTAMP_END - 1), F.timestamp_seconds(seconds))
