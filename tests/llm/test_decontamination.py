"""Test retrieval against brute-force BM25, and leak detection on contaminated and clean documents."""

import re

import numpy as np
import pytest

from assaylake.llm import bm25, jobs
from assaylake.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    sorted_rows,
    random_text,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "block, threshold", [(1, 0.5), (4, 0.15), (8, 0.6), (64, 0.9), (1000, 1.0)]
)
def test_search_matches_brute_force_bm25(block, threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_CURSORS_AT_ONCE", 2_000)
    rng = np.random.default_rng(block)
    vocab_size = 150
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % vocab_size for _ in range(120)]
    queries = [
        np.unique(rng.zipf(1.3, rng.integers(0, 90)) % vocab_size) for _ in range(80)
    ] + [np.unique(entries[7])]
    term_freq = np.array(
        [np.bincount(entry, minlength=vocab_size) for entry in entries]
    )
    idf = bm25.inverse_document_frequency((term_freq > 0).sum(axis=0), len(entries))
    weights = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * term_freq.sum(axis=1, keepdims=True) / 15))
    )
    expected_scores = np.array(
        [weights[:, query].sum(axis=1) / weights.sum(axis=1) for query in queries]
    )

    def flatten(term_lists):
        return np.repeat(
            np.arange(len(term_lists)), [len(terms) for terms in term_lists]
        ), np.concatenate(term_lists)

    query_ids, entry_ids, scores = bm25.BlockMaxIndex(
        *flatten(entries), idf, 15, threshold, block
    ).search(*flatten(queries))
    assert (
        sorted(zip(query_ids, entry_ids))
        == sorted(zip(*np.nonzero(expected_scores >= threshold - 1e-9)))
        != []
    )
    assert scores == pytest.approx(expected_scores[query_ids, entry_ids])


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (n, " ".join(words(20, ("q", n))) + "?", " ".join(words(5, ("a", n))))
        for n in range(30)
    ]
    edge_cases = [
        (30, " ".join(words(400, "essay")), None),
        (31, None, None),
        (32, "Yes", "no"),
    ]
    edge_cases += [(None, "", "one two three four five six")]
    return spark.createDataFrame([*rows, rows[0], *edge_cases], ITEM_SCHEMA)


def test_detects_leaks_regardless_of_position_and_formatting(spark, items):
    def item_words(n):
        return words(20, ("q", n)) + words(5, ("a", n))

    cases = [
        (words(pos, pos) + item_words(0) + words(pos % 7 * 30, "end"), [(0, 1.0, 1.0)])
        for pos in range(0, 200, 7)
    ]
    cases += [
        ([word.upper() + "!!" for word in item_words(1)], [(1, 1.0, 1.0)]),
        (item_words(2)[:20] + words(50, 2), [(2, 1.0, 0.0)]),
        (item_words(3)[:10] + ["changed"] + item_words(3)[11:], [(3, 0.95, 1.0)]),
        (item_words(5) + words(300, 4) + item_words(4), [(4, 1.0, 1.0), (5, 1.0, 1.0)]),
        (words(33, 5) + words(400, "essay"), [(30, 1.0, 0.0)]),
        ("Yes no. One, two, three, four, five, six.".split(), [(None, 0.0, 1.0)]),
        (item_words(6)[::-1], []),
        (item_words(7)[:8] + words(50, 7) + item_words(7)[20:], []),
    ]
    docs_df = documents(spark, [" ".join(tokens) for tokens, _ in cases])
    actual = sorted(find_leaks(docs_df, items).collect())
    assert [[(leak.item_id, *leak[3:]) for leak in row.leaks] for row in actual] == [
        leaks for _, leaks in cases
    ]
    assert (
        sorted(find_leaks(docs_df, items, LeakRules(index_words=400)).collect())
        == actual
    )


def test_flags_long_partial_quotes_as_leaks(spark):
    essay = words(400, "essay")
    short_item = words(59, "short")
    items_df = spark.createDataFrame(
        [(1, " ".join(essay), None), (2, " ".join(short_item), None)], ITEM_SCHEMA
    )
    edited = ["changed" if pos % 20 == 0 else word for pos, word in enumerate(essay)]
    cases = [
        (essay[90:320], [1]),
        (short_item[10:45], [2]),
        (edited[100:200], [1]),
        (essay[:20] + essay[300:320], []),
    ]
    cases += [(essay[start : start + 26], [1]) for start in range(375)]
    cases += [(essay[start : start + 25], []) for start in range(0, 375, 10)]
    docs_df = documents(
        spark,
        [
            " ".join(words(n, n) + quote + words(40, "end"))
            for n, (quote, _) in enumerate(cases)
        ],
    )
    actual = sorted(find_leaks(docs_df, items_df).collect())
    assert [[leak.item_id for leak in row.leaks] for row in actual] == [
        leaks for _, leaks in cases
    ]


def test_only_contaminated_rows_are_dropped(spark, items):
    contaminated_row = (
        99,
        random_text(50_000, "before") + " " + " ".join(words(20, ("q", 9))),
        "en",
        "web",
    )
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), contaminated_row])
    )
    clean_rows = assert_columns_preserved(drop_contaminated(docs_df, items), docs_df)
    assert sorted_rows(row[:4] for row in clean_rows) == sorted_rows(edge_case_rows())


def test_handles_empty_documents_or_benchmark(spark, items):
    assert find_leaks(documents(spark, []), items).collect() == []
    assert (
        find_leaks(documents(spark, ["some text"]), items.limit(0)).first().leaks == []
    )


def test_split_items_uses_first_line_as_question(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "a\nb\nc"), (2, "a"), (3, None)], "item_id long, text string"
    )
    assert sorted_rows(split_items(benchmark_df).collect()) == [
        (1, "a", "b\nc"),
        (2, "a", None),
        (3, None, None),
    ]


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalized(table, id_col):
        rows = (
            spark.read.parquet(f"{sample_dir}/{table}.parquet")
            .select(id_col, "text")
            .collect()
        )
        return {
            row_id: f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "
            for row_id, text in rows
        }

    item_texts = read_normalized("benchmark", "item_id").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized("documents", "doc_id").items()
        if any(item in text for item in item_texts)
    }
    actual = jobs.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert {row.doc_id for row in actual if row.overlap == 1} == expected_ids != set()
    assert len(actual) <= 1.1 * len(expected_ids)
