"""Test source mixing: output proportions, the distribution of copy counts, and shuffle order."""

import math
from collections import Counter

import numpy as np
import pytest

from assaylake.llm.mixing import mix_sources, repetition_rates
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

SIZES = {"big": 12_000, "small": 3_000, None: 1_000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, "ten bytes.", "en", source) for doc_id, source in enumerate(sources)],
    )


def test_copy_counts_are_poisson_and_match_target_weights(docs):
    mixed_rows = mix_sources(
        docs, {"big": 3, "small": 3, None: 2, "absent": 5}
    ).collect()
    shares = {
        source: count / len(mixed_rows)
        for source, count in Counter(row.source for row in mixed_rows).items()
    }
    assert len(mixed_rows) == pytest.approx(16_000, rel=0.03)
    assert shares == pytest.approx(
        {"big": 0.375, "small": 0.375, None: 0.25}, abs=0.015
    )

    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row.copy) for row in mixed_rows} == {
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }
    small_source_hist = Counter(copy_counts[doc_id] for doc_id in range(12_000, 15_000))
    for count in range(7):
        assert small_source_hist[count] / 3_000 == pytest.approx(
            math.exp(-2) * 2**count / math.factorial(count), abs=0.025
        )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.03
    )


def test_order_depends_on_seed_not_partitioning(docs, tiny_tasks):
    baseline = mix_sources(docs).collect()
    assert [row.shuffle_key for row in baseline] == sorted(
        row.shuffle_key for row in baseline
    )
    assert (
        mix_sources(docs.repartition(5)).collect()
        == baseline
        != mix_sources(docs, seed=1).collect()
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    sqrt_sizes = {source: size**0.5 for source, size in SIZES.items()}
    weights = {row.source: row.weight for row in repetition_rates(docs).collect()}
    assert weights == pytest.approx(
        {
            source: sqrt_size / sum(sqrt_sizes.values())
            for source, sqrt_size in sqrt_sizes.items()
        }
    )


def test_large_repetition_rate_does_not_underflow(spark):
    rows = [(1, "x", "en", "tiny"), (2, "x" * 9_999, "en", "unwanted")]
    assert mix_sources(documents(spark, rows), {"tiny": 1}).count() == pytest.approx(
        10_000, abs=500
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (10, None, "en", "textless")])
    )
    mixed_df = mix_sources(
        docs_df.withColumn("COPY", docs_df["text"]), temperature=1, epochs=20
    )
    copy_counts = Counter(
        row.doc_id for row in assert_columns_preserved(mixed_df, docs_df)
    )
    assert mixed_df.columns[-2:] == ["copy", "shuffle_key"]
    assert (
        set(copy_counts) == {row[0] for row in edge_case_rows()}
        and copy_counts[7] % 2 == 0
    )


def test_empty_table_and_invalid_weights(spark, docs):
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(docs, {"absent": 1}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"big": -1})
