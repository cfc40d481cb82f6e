"""Jaccard similarity joins on token sets: an exact join, and a faster approximate one that may miss a few pairs.

Inputs have an ``id`` and a non-empty array of distinct, non-null ``tokens``. Outputs have ``id_a``, ``id_b``, the
number of ``shared`` tokens and the exact ``similarity``. Both joins reduce each set to a few blocking keys and a
short bitmap. Sets are joined on those keys, a bitmap filter prunes most candidates inside the join, and the rest are
verified against the full token sets.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_count,
    col,
    explode,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from assaylake.arrays import sizes_to_offsets, concat_ranges
from assaylake.distributed.crowds import generate_blocking_keys
from assaylake.distributed.skew import pair_join, skew_join
from assaylake.runtime import (
    evaluate_once,
    materialize,
    register_pickle_by_value,
    shuffle_partitions,
)
from assaylake.schemas import INT, LONG, record

register_pickle_by_value(__name__)

# Only tokens with at least 1 / MAX_RANKED_TOKENS of all occurrences are ranked by frequency, so at most this many
# are collected to the driver. All others are treated as equally rare.
MAX_RANKED_TOKENS = 100_000

# At a similarity of 0.8, a pair collides in at least one band with a probability of 99.7%.
BANDS, HASHES_PER_BAND = 32, 8

# The 64-bit words of a set's bitmap. Each token sets one bit.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")
_EPSILON = 1e-9

# The two-word sketch shuffled with each band key: a 96-bit XOR bitmap (each token flips one bit) plus the set size.
_SKETCH, _SKETCH_BITS = ("low", "high"), 96
_QUERY_KEYS_PER_TASK = 500_000

# Approximate cost of shuffling one extra row, measured in bitmap comparisons.
PAIRS_PER_ROW = 30

# Maps (flattened token hashes, set sizes) to (flattened keys, key count per set).
_KeyGenerator = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def similarity_join(
    sets: DataFrame,
    threshold: float,
    scope: Sequence[str] = (),
    min_shared: int = 1,
    wanted: Callable[[Column, Column], Column] = lambda a, b: a < b,
    slots: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return every pair of sets in the same ``scope`` that meets ``threshold`` and whose ids satisfy ``wanted``.

    Uses prefix filtering (Xiao et al. 2008): two sets that share k tokens still overlap after each drops its k - 1
    most frequent. The join keys are therefore a set's rarest tokens, so ubiquitous tokens generate no candidates.
    If even a prefix token has a large bucket, those sets are joined on two tokens.

    ``slots`` adds a caller-defined blocking key: two array columns, for sides ``a`` and ``b``, that must have a value
    in common for every pair that satisfies ``wanted``.
    """
    sets = materialize(sets)
    sets = _with_blocking_keys(
        sets,
        _make_prefix_key_generator(_most_frequent_hashes(sets), threshold, min_shared),
    )

    tokens = sets.select("*", posexplode("keys").alias("place", "token")).select(
        *scope,
        *_BITMAP_COLUMNS,
        *[
            side_slots.alias(f"slots_{side}")
            for side, side_slots in zip("ab", slots or (lit([0]), lit([0])))
        ],
        "size",
        "place",
        struct(*scope, "id").alias("owner"),
        xxhash64(*scope, "token").alias("token"),
        size("keys").alias("usable"),
        when(col("place") < size("keys") - 1, 1).otherwise(2).alias("level"),
    )
    keys = generate_blocking_keys(tokens, 2, PAIRS_PER_ROW)

    # The smaller set of a pair needs an even shorter prefix, so skip matches outside both sets' short prefixes.
    in_short_prefix = (
        col("place") * (1 + threshold) <= col("size") * (1 - threshold) + _EPSILON
    )
    lane_exprs = when(in_short_prefix, 0).otherwise(1), explode(
        when(in_short_prefix, lit([0, 1])).otherwise(lit([0]))
    )
    join_keys = ["key", "slot", "lane", *scope]
    a, b = (
        _suffix_columns(
            keys.withColumn("slot", explode(f"slots_{side}"))
            .select(
                *scope, "slot", "owner.id", "size", *_BITMAP_COLUMNS, "place", "key"
            )
            .withColumn("lane", lane_expr),
            join_keys,
            side,
        )
        for side, lane_expr in zip("ab", lane_exprs)
    )
    # Positional filter: from the first shared token on, enough tokens must remain to reach the required overlap.
    max_overlap = least(col("size_a") - col("place_a"), col("size_b") - col("place_b"))
    can_overlap = (
        max_overlap * (1 + threshold)
        >= (col("size_a") + col("size_b")) * threshold - _EPSILON
    )
    is_candidate = (
        can_overlap
        & _passes_bitmap_filter(threshold)
        & wanted(col("id_a"), col("id_b"))
    )
    pairs = _verify_candidates(
        pair_join(a, b, join_keys).filter(is_candidate), sets, threshold, scope
    )
    return pairs.filter(col("shared") >= min_shared)


def approx_similarity_join(
    sets: DataFrame,
    is_query: Column,
    threshold: float,
    tokens_of: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return nearly all pairs of an ``is_query`` set and any set, including itself, that meet ``threshold``.

    The join keys are the LSH bands of a MinHash signature (Broder 1997). Each set is shuffled once per band, so only
    its sketch is included, and candidates are joined back to their sets by sketch. If ``tokens_of`` derives the
    tokens from an id, no ``tokens`` column is needed, and tokens are never materialized or shuffled.
    """
    payload_cols = ["id"] if tokens_of else ["id", "tokens"]

    def get_tokens(suffix: str = "") -> Column:
        return tokens_of(col(f"id{suffix}")) if tokens_of else col(f"tokens{suffix}")

    def hash_sketch(suffix: str = "") -> Column:
        return xxhash64(*[word + suffix for word in _SKETCH]).alias(f"sketch{suffix}")

    summary_udf = arrow_udf(
        _bands_and_sketch, record(keys=ArrayType(INT), **dict.fromkeys(_SKETCH, LONG))
    )
    summary = summary_udf(transform(get_tokens(), lambda token: xxhash64(token))).alias(
        "summary"
    )
    summarized = sets.select(*payload_cols, is_query.alias("is_query"), summary)
    sets = materialize(summarized.select(*payload_cols, "is_query", "summary.*"))
    sides = {"a": sets.filter("is_query"), "b": sets}

    query_bands, all_bands = (
        _suffix_columns(
            side_df.select(explode("keys").alias("key"), *_SKETCH), ["key"], side
        )
        for side, side_df in sides.items()
    )
    num_partitions = max(
        shuffle_partitions(sets.sparkSession),
        sides["a"].count() * BANDS // _QUERY_KEYS_PER_TASK + 1,
    )
    candidates = pair_join(all_bands, query_bands, ["key"], num_partitions).filter(
        _passes_sketch_filter(threshold)
    )
    cross_sketch_pairs = candidates.select(hash_sketch("_a"), hash_sketch("_b")).filter(
        col("sketch_a") != col("sketch_b")
    )
    pairs = cross_sketch_pairs.union(
        sides["a"].select(hash_sketch(), hash_sketch())
    ).distinct()
    for side, side_df in sides.items():
        pairs = skew_join(
            pairs,
            _suffix_columns(side_df.select(hash_sketch(), *payload_cols), [], side),
            [f"sketch_{side}"],
        )
    # Repartition explicitly, or these small but compute-heavy rows would be coalesced into too few tasks.
    pairs = pairs.drop("sketch_a", "sketch_b").repartition(
        num_partitions, "id_a", "id_b"
    )
    return _filter_by_similarity(
        evaluate_once(pairs, a=get_tokens("_a"), b=get_tokens("_b")),
        col("a"),
        col("b"),
        threshold,
    )


def _suffix_columns(rows: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    return rows.toDF(
        *[column if column in keys else f"{column}_{side}" for column in rows.columns]
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Build a cheap prefilter with no false negatives: each differing bit implies a token found in only one set."""
    hamming_distance = sum(
        bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b")))
        for word in _BITMAP_COLUMNS
    )
    return (
        hamming_distance * (1 + threshold)
        <= (col("size_a") + col("size_b")) * (1 - threshold) + _EPSILON
    )


def _passes_sketch_filter(threshold: float) -> Column:
    """Build the equivalent of :func:`_passes_bitmap_filter` for sketches, where shared tokens cancel under XOR."""
    low, high = (col(f"{word}_a").bitwiseXOR(col(f"{word}_b")) for word in _SKETCH)
    hamming_distance = bit_count(low) + bit_count(shiftleft(high, 32))
    total_size = shiftright("high_a", 32) + shiftright("high_b", 32)
    return hamming_distance * (1 + threshold) <= total_size * (1 - threshold) + _EPSILON


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float, scope: Sequence[str]
) -> DataFrame:
    pairs = candidates.select(*scope, "id_a", "id_b").distinct()
    for side in "ab":
        pairs = skew_join(
            pairs,
            _suffix_columns(sets.select(*scope, "id", "tokens"), scope, side),
            [*scope, f"id_{side}"],
        )
    return _filter_by_similarity(
        pairs, col("tokens_a"), col("tokens_b"), threshold, scope
    )


def _filter_by_similarity(
    pairs: DataFrame, a: Column, b: Column, threshold: float, scope: Sequence[str] = ()
) -> DataFrame:
    with_overlap = evaluate_once(pairs, shared=size(array_intersect(a, b)))
    similarity = col("shared") / (size(a) + size(b) - col("shared"))
    scored = with_overlap.select(
        *scope, "id_a", "id_b", "shared", similarity.alias("similarity")
    )
    return scored.filter(col("similarity") >= threshold)


def _with_blocking_keys(sets: DataFrame, key_generator: _KeyGenerator) -> DataFrame:
    """Add the ``size``, ``keys`` and bitmap columns to each set and materialize the result."""

    def summarize(token_hashes: pa.Array) -> pa.Array:
        hashes = token_hashes.flatten().to_numpy()
        sizes = token_hashes.value_lengths().to_numpy()
        keys, counts = key_generator(hashes, sizes)
        word_index = (hashes >> 6) % len(_BITMAP_COLUMNS)
        mask = np.int64(1) << (hashes & 63)
        words = [
            np.bitwise_or.reduceat(mask * (word_index == n), np.cumsum(sizes) - sizes)
            for n in range(len(_BITMAP_COLUMNS))
        ]
        key_lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)], keys)
        return pa.StructArray.from_arrays(
            [key_lists, *words], ["keys", *_BITMAP_COLUMNS]
        )

    summary_udf = arrow_udf(
        summarize, record(keys=ArrayType(LONG), **dict.fromkeys(_BITMAP_COLUMNS, LONG))
    )
    summarized = sets.withColumn(
        "summary", summary_udf(transform("tokens", lambda token: xxhash64(token)))
    )
    return materialize(
        summarized.select(*sets.columns, size("tokens").alias("size"), "summary.*")
    )


def _most_frequent_hashes(sets: DataFrame) -> pa.Array:
    """Collect the hashes of the most frequent tokens, in descending order of frequency."""
    counts = (
        sets.select(explode("tokens").alias("token"))
        .groupBy(xxhash64("token").alias("hash"))
        .count()
    )
    frequent = counts.filter(
        col("count") >= sets.agg(F.sum(size("tokens"))).scalar() / MAX_RANKED_TOKENS
    )
    return (
        frequent.toArrow().sort_by([("count", "descending")])["hash"].combine_chunks()
    )


def _make_prefix_key_generator(
    frequent_hashes: pa.Array, threshold: float, min_shared: int
) -> _KeyGenerator:
    """Build a key generator that returns each set's prefix (its possible first shared tokens) plus one more token.

    A sentinel token 0 is appended to every set, so any overlapping pair shares at least two tokens.
    """

    def generate_keys(
        hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        frequency_rank = (
            pc.index_in(hashes, frequent_hashes)
            .fill_null(len(frequent_hashes))
            .to_numpy()
        )
        set_indices = np.repeat(np.arange(len(sizes)), sizes)
        rarest_first = hashes[np.lexsort((hashes, -frequency_rank, set_indices))]
        min_overlap = np.maximum(
            np.ceil(sizes * threshold - _EPSILON).astype(int), min_shared
        )
        counts = np.maximum(sizes - min_overlap + 2, 0)
        return (
            np.insert(rarest_first, np.cumsum(sizes), 0)[
                concat_ranges(sizes_to_offsets(sizes + 1)[:-1], counts)
            ],
            counts,
        )

    return generate_keys


def _bands_and_sketch(token_hashes: pa.Array) -> pa.Array:
    hashes = token_hashes.flatten().to_numpy()
    sizes = token_hashes.value_lengths().to_numpy().astype(np.int64)
    word_index, bit_index = np.divmod(hashes % _SKETCH_BITS, 64)
    low, high = (
        np.bitwise_xor.reduceat(
            (np.int64(1) << bit_index) * (word_index == n), sizes_to_offsets(sizes)[:-1]
        )
        for n in range(2)
    )
    keys = pa.ListArray.from_arrays(
        np.arange(len(sizes) + 1) * BANDS, _minhash_bands(hashes, sizes)
    )
    return pa.StructArray.from_arrays(
        [keys, low, high | sizes << 32], ["keys", *_SKETCH]
    )


def _minhash_bands(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    unsigned = hashes.view(np.uint64)
    starts = np.cumsum(sizes) - sizes
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(BANDS, HASHES_PER_BAND), dtype=np.uint64
        )
        * 2
        + 1
    )
    keys = np.zeros((len(sizes), BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[:, band] = keys[:, band] * multiplier + np.minimum.reduceat(
            unsigned * multiplier, starts
        )
    return (keys >> 32).astype(np.int32).ravel()
