"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each fingerprint bit is assigned a vector of ``radius + 1`` bits. The mask for a non-zero vector ``v`` selects the bits
whose vectors have an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` has an even dot product with
all of them, so some mask excludes every bit in which two near-duplicate fingerprints differ. They collide in that
mask's hash table, so there are no false negatives.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from assaylake.arrays import (
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from assaylake.distributed.components import connected_components, merge_roots
from assaylake.distributed.skew import skew_join
from assaylake.llm.texts import map_texts
from assaylake.runtime import materialize

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42

# Larger buckets are split by their own covering family before comparison. This value does not affect the matches.
BUCKET_SIZE = 2_000

_MEMBERS_PER_BATCH = 200_000


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of column ``text``: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, ASCII-lowercased and joined by spaces into shingles. A text shorter than a
    shingle is treated as one shingle. A null text, or one without words, has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, width=shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most ``radius``. All texts without words are duplicates of each
    other. Every row is returned, including duplicate rows and null ids; a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, "doc_id", radius, bucket_size
    )
    joined_df = skew_join(fingerprints_df, representatives_df, ["fingerprint"])
    return joined_df.select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Null ids sort last, a row hash breaks ties, and identical rows are
    deduplicated.
    """
    row_hash = xxhash64(struct("*").cast("string"))
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", row_hash.alias("digest")
    ).alias("key")
    fingerprints_df = materialize(
        docs.select(sort_key, fingerprint(shingle_words).alias("fingerprint"))
    )
    representatives_df = (
        _find_group_representatives(fingerprints_df, "key", radius, bucket_size)
        .filter("key = first")
        .select("key")
    )
    # Match the materialized key type so the join needs no cast and reuses the deduplication shuffle of the texts.
    join_key = sort_key.cast(representatives_df.schema["key"].dataType).alias("key")
    deduplicated_df = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return deduplicated_df.join(representatives_df, "key").select("row.*")


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return masks, each with about half of ``bits``, such that some mask excludes any given set of ``radius`` bits."""
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    set_bits = [1 << position for position in range(64) if bits >> position & 1]
    return [
        sum(
            bit
            for bit, bit_vector in zip(set_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within Hamming distance ``radius``. Each bucket emits
    fewer edges than it has members. Members of an oversized bucket agree on its masked bits, so they are rebucketed
    with masks covering the remaining bits; at radius 3, three rounds leave at most 128 per bucket.
    """
    if bucket_size < 1 << radius:
        raise ValueError(
            f"At radius {radius}, buckets must hold at least {1 << radius} fingerprints."
        )
    bucket_keys = ["mask", "masked"]
    bucketed_df = _assign_buckets(
        fingerprints_df.select(lit(0).cast("long").alias("mask"), "fingerprint"),
        [0],
        radius,
    )
    within_limit_dfs = []
    while True:
        oversized_df = materialize(
            bucketed_df.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > bucket_size)
            .select(*bucket_keys)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            break
        within_limit_dfs.append(
            skew_join(bucketed_df, oversized_df, bucket_keys, "left_anti")
        )
        bucketed_df = materialize(
            _assign_buckets(
                skew_join(bucketed_df, oversized_df, bucket_keys, "left_semi"),
                masks,
                radius,
            ).distinct()
        )
    buckets = reduce(DataFrame.unionByName, within_limit_dfs, bucketed_df).groupBy(
        *bucket_keys
    )
    collisions_df = (
        buckets.agg(collect_list("fingerprint").alias("all"))
        .filter(size("all") > 1)
        .select("all")
    )
    # A bucket's edges depend on which batch it is in, so materialize them before any shuffle.
    return materialize(
        collisions_df.mapInArrow(
            partial(_spanning_edges, radius=radius), "a long, b long"
        )
    )


def _find_group_representatives(
    df: DataFrame, order_col: str, radius: int, bucket_size: int
) -> DataFrame:
    """Return the minimum ``order_col`` of each fingerprint as ``key``, and of its connected component as ``first``."""
    min_keys_df = materialize(
        df.groupBy("fingerprint").agg(F.min(order_col).alias(order_col))
    )
    components_df = materialize(
        connected_components(find_hamming_edges(min_keys_df, radius, bucket_size))
    )
    joined_df = min_keys_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members_df = materialize(
        joined_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives_df = materialize(
        members_df.groupBy("component").agg(F.min(order_col).alias("first"))
    )
    result_df = skew_join(members_df, representatives_df, ["component"])
    return materialize(
        result_df.select("fingerprint", col(order_col).alias("key"), "first")
    )


def _assign_buckets(
    fingerprints_df: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to a bucket in every hash table that refines its ``mask``."""
    unsigned_masks = [
        [(mask | submask) % (1 << 64) for submask in covering_masks(~mask, radius)]
        for mask in masks
    ]
    masks_json = json.dumps(
        dict(zip(masks, np.array(unsigned_masks, np.uint64).view(np.int64).tolist()))
    )
    refined_masks = from_json(lit(masks_json), "map<string, array<long>>")[
        col("mask").cast("string")
    ]
    exploded_df = fingerprints_df.select(
        explode(refined_masks).alias("mask"), "fingerprint"
    )
    return exploded_df.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch[0].value_lengths().to_numpy()
        for chunk in bounded_slices(bucket_sizes, _MEMBERS_PER_BATCH):
            members = batch[0][chunk].flatten().to_numpy()
            sizes = bucket_sizes[chunk]
            nodes, node_ids = np.unique(members, return_inverse=True)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            roots = np.arange(len(nodes))
            left = np.arange(len(members))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_ends[left]]
                matches = left[
                    np.bitwise_count(
                        (members[left] ^ members[left + offset]).view(np.uint64)
                    )
                    <= radius
                ]
                roots = merge_roots(
                    roots, node_ids[matches], node_ids[matches + offset]
                )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[roots][is_non_root]}
            )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    normalized = pc.binary_join(words, pa.scalar(" ", texts.type))
    buffer = b" ".join(normalized.cast(pa.large_binary()).to_pylist())
    word_starts = sizes_to_offsets(pc.binary_length(words.flatten()).to_numpy() + 1)

    word_counts = words.value_lengths().to_numpy()
    shingle_counts = np.maximum(word_counts - width + 1, 1) * (
        pc.binary_length(normalized).to_numpy() > 0
    )
    first_words = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    text_indices = parent_indices(shingle_counts)
    spans = zip(
        word_starts[first_words].tolist(),
        (
            word_starts[first_words + np.minimum(word_counts, width)[text_indices]] - 1
        ).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
