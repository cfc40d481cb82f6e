"""Test text statistics against brute force, and robust estimates against known distributions."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from assaylake.llm import covariance, jobs
from assaylake.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    sorted_rows,
    random_text,
    with_clashing_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_brute_force_for_edge_case_and_repetitive_rows(spark):
    rng = Random(1)
    parts = ["a ", "a ", "a ", "b ", "A\n", "a\n", "\n", " \n", "#é\t", "a\r\n"]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(90)))) for n in range(200)
    ]
    actual = evaluate_quality(with_clashing_columns(documents(spark, rows))).collect()
    assert sorted_rows(row[: len(BASE_COLUMNS)] for row in actual) == sorted_rows(
        reference_statistics(*row[:2]) for row in rows
    )
    assert all(
        not row.kept and row.distance is None for row in actual if row.base_failed
    )
    assert all(
        row.kept is not None and row.distance >= 0
        for row in actual
        if not row.base_failed
    )


def test_quality_baseline_is_per_source_and_unaffected_by_duplicates(spark):
    def make_table_text(seed):
        return random_text(100, seed).replace(" ", " | ")

    rows = [(n, random_text(100, n), "en", "news") for n in range(150)]
    rows += [(200 + n, make_table_text(n), "en", "tables") for n in range(60)]
    rows += [(1000 + n, make_table_text("spam"), "en", "news") for n in range(400)]
    rows += [
        (300, random_text(100, "stray"), "en", "tables"),
        (301, random_text(100, "loud").upper(), "en", "news"),
    ]
    rows += [
        (302, make_table_text("few"), "en", "tiny"),
        (303, random_text(100, "few"), "en", "tiny"),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    retained_id_counts = Counter(
        row.doc_id for row in assert_columns_preserved(filter_by_quality(docs), docs)
    )
    assert retained_id_counts == Counter(
        [*range(150), *range(200, 260), 303, 4, 5, 6, 7, 7, None]
    )


def test_empty_table_and_all_rows_rejected(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert filter_by_quality(documents(spark, [None, "too short"])).collect() == []


def test_rejects_labelled_junk_and_keeps_clean_text(spark, sample_dir):
    quality_df = jobs.quality_verdicts(spark, sample_dir)
    assert quality_df.dtypes[:8] == [(name, "bigint") for name in BASE_COLUMNS[:6]] + [
        (BASE_COLUMNS[6], "boolean"),
        ("kept", "boolean"),
    ]
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert sorted_rows(labelled_df.select("quality", "kept").distinct().collect()) == [
        (0, False),
        (1, True),
    ]


def test_mcd_estimates_are_robust_to_one_third_outliers(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([5, -3], true_cov, 4000)
    # These are multivariate outliers: neither coordinate is unusual on its own.
    large = np.vstack([inliers, rng.normal([6.5, -4.5], 0.5, (2000, 2)) + [0.7, -0.7]])
    small = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(30, 1, (4, 2))])
    table = pa.table(
        {
            "stratum": ["large"] * len(large) + ["small"] * len(small),
            "vector": [*large, *small],
        }
    )
    estimates = {
        row.stratum: row
        for row in covariance.fit_mcd(
            spark.createDataFrame(table), [0.01, 0.01]
        ).collect()
    }

    whitening = np.reshape(estimates["large"].whitening, (2, 2))
    assert estimates["large"].size == 6000
    assert estimates["large"].center == pytest.approx([5, -3], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(true_cov, abs=0.15)

    best_subset = min(
        (small[list(subset)] for subset in combinations(range(13), 8)),
        key=lambda s: np.linalg.det(np.cov(s.T)),
    )
    consistency_factor = (
        8 / 13 / covariance.chi_square_cdf(covariance.chi_square_quantile(8 / 13, 2), 4)
    )
    centered = small - best_subset.mean(axis=0)
    distances = np.einsum(
        "ij,jk,ik->i",
        centered,
        np.linalg.inv(consistency_factor * np.cov(best_subset.T, bias=True)),
        centered,
    )
    assert estimates["small"].center == pytest.approx(
        small[distances <= 7.378].mean(axis=0)
    )


@pytest.mark.parametrize(
    "level, dimensions, value",
    [(0.95, 1, 3.841), (0.975, 2, 7.378), (0.5, 7, 6.346), (0.99, 8, 20.09)],
)
def test_chi_square_quantiles_match_reference_values(level, dimensions, value):
    assert covariance.chi_square_quantile(level, dimensions) == pytest.approx(
        value, abs=1e-3
    )
