"""Bloom filter joins that avoid shuffling rows with no matching join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from assaylake.runtime import materialize

# Caps the broadcast size. With two million keys, the false positive rate is about one in thirty.
FILTER_WORDS = 1 << 18


def bloom_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows of ``df`` whose ``keys`` occur in ``other``, plus false positives. Key types must match.

    A semi-join shuffles all of ``df`` once ``other`` is too large to broadcast. This broadcasts a Bloom filter of at
    most ``num_words`` 64-bit words instead. False positives grow with the key count, so an exact join must follow.
    """
    return _apply_bloom_filter(df, other, keys, num_words, "semi")


def bloom_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows of ``df`` that :func:`bloom_semi_join` filters out."""
    return _apply_bloom_filter(df, other, keys, num_words, "anti")


def deduplicate_rows(
    materialized_df: DataFrame, keys: Sequence[str], num_words: int = FILTER_WORDS
) -> DataFrame:
    """Drop exact duplicates from wide rows with mostly unique ``keys``, shuffling only rows whose key may repeat."""
    duplicate_keys = materialize(
        materialized_df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )
    possible_duplicates = bloom_semi_join(
        materialized_df, duplicate_keys, keys, num_words
    )
    return bloom_anti_join(
        materialized_df, duplicate_keys, keys, num_words
    ).unionByName(possible_duplicates.distinct())


def _apply_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], num_words: int, how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(num_words))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    ]
    low, middle, high = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = low.bitwiseOR(middle).bitwiseOR(high)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_filter),
        [word_index == col("_word"), col("_bits").bitwiseAND(mask) == mask],
        how,
    )
