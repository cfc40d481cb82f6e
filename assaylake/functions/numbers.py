"""Parsers for numbers in dirty string columns. None of them raises an error, whether ANSI mode is on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, rint, signum, when

PLAIN_NUMBER = r"[+-]?(?:[0-9]+|[0-9]*\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Multiplying by this splits a double into two halves whose products are exact (Veltkamp's method).
_SPLITTER = float(2**27 + 1)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_non_numeric(text: Column) -> Column:
    """Remove all characters except the digits 0-9 and dots from ``text``."""
    return regexp_replace(text, "[^0-9.]", "")


def to_double(text: Column) -> Column:
    """Cast ``text`` to a double, or return null if it is malformed."""
    return text.try_cast("double")


def scrubbed_number(text: Column) -> Column:
    """Parse a number leniently, so ``>30`` and ``30 nM`` give 30. This is the default parser.

    It also strips signs and exponent markers, so ``-5.2`` gives 5.2 and ``1e-05`` gives 105.
    """
    return to_double(strip_non_numeric(text))


def strict_number(text: Column) -> Column:
    """Parse a number with its sign and exponent, allowing a relation prefix and a unit suffix; null if malformed."""
    return to_double(
        regexp_extract(text, rf"\A[ <>=~]*({PLAIN_NUMBER})[ A-Za-z]*\z", 1)
    )


def plain_number(text: Column, pattern: str = PLAIN_NUMBER) -> Column:
    """Parse ``text`` as a number if it fully matches ``pattern``, without trimming whitespace; null otherwise."""
    return when(is_full_match(text, pattern), to_double(text))


def to_year(text: Column) -> Column:
    """Parse the integer part of a year such as ``2013``, ``2013.0`` or `` 2013 ``; null if malformed."""
    digits = regexp_extract(text, r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z", 1)
    return when(digits != "", digits.try_cast("int"))


def round_half_even(value: Column, digits: int) -> Column:
    """Round the exact binary ``value`` to ``digits`` decimal places (at most 7), matching Python's ``round``.

    Spark's built-in functions round the decimal representation, which turns near-ties such as 0.0005 into ties.
    Here, an apparent tie in the scaled value is broken using the exact rounding error of the scaling.
    """
    scale = float(10**digits)
    scaled = value * scale
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * scale - scaled) + (value - high) * scale
    tie_breaker = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4
    ).otherwise(0.0)
    return rint(scaled + tie_breaker) / scale
