"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from assaylake.llm import jobs
from assaylake.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    sorted_rows,
    random_text,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(members) for node, members in components.items()}


def near_groups(fingerprints, radius=3):
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= radius
        ],
    )


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = near_groups([fp for _, fp in fingerprints])
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    group_ids = {
        fp: min(
            (doc_id for doc_id, other_fp in rows_with_id if other_fp in groups[fp]),
            default=None,
        )
        for _, fp in fingerprints
    }
    return [(doc_id, fp, group_ids[fp]) for doc_id, fp in fingerprints]


@pytest.mark.parametrize(
    "bits, radius", [(-1, 3), (-1, 0), (0xF0F0F0F0F0F0, 2), (0b11111, 4), (0b11, 3)]
)
def test_masks_cover_every_bit_difference_within_radius(bits, radius):
    masks = covering_masks(bits, radius)
    for differing_bits in combinations([1 << pos for pos in range(64)], radius):
        assert any(not mask & sum(differing_bits) for mask in masks)


@pytest.mark.parametrize("radius, bucket_size", [(3, 2000), (3, 24), (1, 2)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, tiny_tasks, radius, bucket_size
):
    rng, fingerprints = Random(radius), set()
    for size in (250, 40, 5, 5, 2, 2):
        center, variable_bits = rng.getrandbits(64), rng.sample(range(64), 22)
        flips = [rng.sample(variable_bits, rng.randrange(7)) for _ in range(size)]
        fingerprints |= {
            center ^ sum(1 << pos for pos in flipped_bits) for flipped_bits in flips
        }
    df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(df, radius, bucket_size).collect()
    ]
    assert reference_components(fingerprints, edges) == near_groups(
        fingerprints, radius
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        (20, "One"),
        (21, " one\n"),
        (22, "one  TWO"),
        (23, "É a b"),
        (24, "é a b"),
        (25, "a b c d"),
    ]
    actual = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sorted_rows(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == sorted_rows(expected_rows(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(3000, "near")
    rows = [
        *edge_case_rows(),
        (31, long_text),
        (30, long_text + " More."),
        (None, long_text.upper()),
        (31, "another text under this id"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = assert_columns_preserved(drop_near_duplicates(docs), docs)
    assert sorted_rows(row[:1] for row in deduplicated) == sorted_rows(
        (doc_id,) for doc_id in (1, 4, 5, 7, None, 8, -9, 30, 31)
    )
    assert [row.text for row in deduplicated if row.doc_id == 31] == [
        "another text under this id"
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected_rows(rows)
    ]
    assert sorted_rows(jobs.simhash_groups(spark, sample_dir).collect()) == sorted_rows(
        expected
    )
