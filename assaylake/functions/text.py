"""Helpers for handling null or empty strings and parsing raw file names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

RAW_FILE_NAME = r"(?s)\Araw_(.*)_[^_]*\.csv\z"


def is_non_empty(text: Column) -> Column:
    """Return whether ``text`` is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def fill_null(value: Column, default: str | float) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(value, lit(default))


def fill_blank(text: Column, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return fill_null(blank_to_null(text), default)


def raw_file_label(file_name: Column) -> Column:
    """Extract the label from a ``raw_<label>_<batch>.csv`` file name, or return null if the name does not match."""
    return when(
        file_name.rlike(RAW_FILE_NAME), regexp_extract(file_name, RAW_FILE_NAME, 1)
    )
