"""Test compact windows against per-passage MinHash values, and duplicate passage detection against brute force."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from assaylake.llm import jobs
from assaylake.llm import passages as search
from assaylake.llm.compact_windows import compact_windows
from assaylake.llm.passage_matching import BLOCK_WORDS, PassageRules, code_blocks
from assaylake.llm.passage_probes import FILLED, find_shared_shingles
from assaylake.llm.passages import remove_passages, find_duplicate_passages
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    sorted_rows,
    with_clashing_columns,
    words,
)


def covered_words(passages):
    covered = defaultdict(set)
    for row in passages:
        covered[row.doc_id].update(range(row.start_word, row.end_word))
    return covered


def verbatim_repeats(texts):
    """Yield ``(doc_id, start)`` for every 50-word sequence that also appears in an earlier document."""
    first_doc_by_hash = {}
    for doc_id, text in sorted(texts.items()):
        for start in range(len(text) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(text[start : start + 50])), doc_id
                )
                < doc_id
            ):
                yield doc_id, start


@pytest.mark.parametrize("different", [1, 3, 1 << 32])
def test_each_long_passage_maps_to_one_window_with_its_min_hash(different):
    bounds = np.array([0, 0, 4, 5, 65, 70, 110])
    width = 5
    hashes = (
        np.random.default_rng(different).integers(different, size=110, dtype=np.uint64)
        << 32
    )
    seen = []
    for text_idx, start, center, end in compact_windows(hashes, bounds, width).T:
        spans = [
            (text_idx, i, j)
            for i in range(start, center + 1)
            for j in range(center + 1, end + 1)
        ]
        passages = [(text_idx, i, j) for text_idx, i, j in spans if j - i >= width]
        assert passages and all(
            hashes[i:j].min() == hashes[center] for _, i, j in passages
        )
        seen += passages
    text_ranges = enumerate(zip(bounds, bounds[1:]))
    starts = [
        (text_idx, i, high)
        for text_idx, (low, high) in text_ranges
        for i in range(low, high)
    ]
    assert sorted(seen) == [
        (text_idx, i, j)
        for text_idx, i, high in starts
        for j in range(i + width, high + 1)
    ]


def test_finds_exact_and_edited_passages_and_ignores_short_ones(spark):
    shared = words(120, "shared")
    texts = [
        words(300, 0) + shared + words(10, 1),
        words(17, 2) + [word.upper() + "," for word in shared[30:80]] + words(40, 3),
        shared[:40] + ["changed"] + shared[41:80] + ["changed"] + shared[81:],
        words(5, 4) + shared[:45] + ["added"] + shared[45:90] + words(5, 5),
        words(60, 6) + shared[:40] + words(60, 7),
        words(70, "own") * 2,
        shared[::-1],
    ]
    matches = find_duplicate_passages(
        documents(spark, [" ".join(text) for text in texts])
    ).collect()
    assert covered_words(matches) == {
        1: set(range(17, 67)),
        2: set(range(120)),
        3: set(range(5, 96)),
    }
    assert [row[1:6] for row in matches if row.doc_id == 1] == [(0, 17, 67, 330, 380)]
    assert all(0.8 <= row.similarity <= 1 for row in matches)


def test_recall_is_high_at_minimum_length_and_similarity(spark):
    originals = [words(50, seed) for seed in range(400)]
    edited = [
        [*text[: 4 + n % 40], "changed", *text[5 + n % 40 :]]
        for n, text in enumerate(originals)
    ]
    matches = find_duplicate_passages(
        documents(spark, [" ".join(text) for text in originals + edited])
    ).collect()
    assert all(
        row.source_doc_id == row.doc_id - 400 and row.similarity == 41 / 51
        for row in matches
    )
    assert len(matches) >= 0.94 * 400


def test_frequent_passage_yields_one_match_per_duplicate(spark, tiny_tasks, configure):
    configure("spark.sql.shuffle.partitions", "40")
    shared = words(60, "everywhere")
    # Together the first documents contain every shingle of the passage, but none has a long overlap with it.
    decoys = [
        words(50, n) + shared[n * 5 : n * 5 + 10] + words(50, -n - 1) for n in range(11)
    ]
    texts = decoys + [words(n % 50, ("own", n)) + shared for n in range(300)]
    matches = find_duplicate_passages(
        documents(spark, [" ".join(text) for text in texts])
    ).collect()
    assert sorted(row[:4] for row in matches) == [
        (11 + n, 11, n % 50, n % 50 + 60) for n in range(1, 300)
    ]


def test_finds_exact_duplicates_despite_earlier_partial_copies(spark):
    rng, texts = Random(7), []
    for seed in range(20):
        original = words(110, seed)
        # Every 44-word sequence appears in an early document; the later documents overlap at random.
        texts += [
            words(4, (seed, n)) + original[n : n + 44] + words(4, (n, seed, 0))
            for n in range(67)
        ]
        for n in range(12):
            start, prefix_len = rng.randrange(60), rng.choice([0, 0, 3, 20])
            texts.append(
                words(prefix_len, (seed, n, 1))
                + original[start : start + rng.randint(45, 60)]
            )
    matches = find_duplicate_passages(
        documents(spark, [" ".join(text) for text in texts])
    ).collect()
    covered = covered_words(matches)
    repeats = list(verbatim_repeats(dict(enumerate(texts))))
    assert len(repeats) > 100
    assert all(
        len(covered[doc_id].intersection(range(start, start + 50))) >= 45
        for doc_id, start in repeats
    )
    for row in matches:
        passage = texts[row.doc_id][row.start_word : row.end_word]
        assert (
            len(passage) >= 45
            and passage == texts[row.source_doc_id][row.source_start : row.source_end]
        )


def test_finds_near_duplicates_despite_partial_quotes_and_template_variants(spark):
    def replace_words(text, positions, seed):
        return [
            f"other{seed}x{pos}" if pos in positions else word
            for pos, word in enumerate(text)
        ]

    def get_passage_shingles(text):
        shingles = list(zip(*(text[offset:] for offset in range(5))))
        return [set(shingles[start : start + 46]) for start in range(len(text) - 49)]

    def find_duplicate_pairs(texts):
        matches_df = find_duplicate_passages(
            documents(
                spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
            )
        )
        return {
            (row.doc_id, row.source_doc_id)
            for row in matches_df.collect()
            if row.doc_id % 100 == 99
        }

    texts, expected = {}, set()
    for base_id in range(0, 4000, 100):
        original = words(60, base_id)
        variants = [
            words(20, (base_id, n)) + original[n : n + 40] + words(20, (n, base_id, 0))
            for n in range(21)
        ]
        variants += [replace_words(original, {12 + n, 44 - n}, n) for n in range(8)] + [
            original
        ]
        texts |= {
            **dict(enumerate(variants, base_id)),
            base_id + 99: replace_words(original, {30}, "copy"),
        }
        duplicate_shingles = get_passage_shingles(texts[base_id + 99])
        for doc_id, text in enumerate(variants, base_id):
            if any(
                len(a & b) / len(a | b) >= 0.8
                for b in get_passage_shingles(text)
                for a in duplicate_shingles
            ):
                expected.add((base_id + 99, doc_id))
    baseline = find_duplicate_pairs(
        {doc_id: text for doc_id, text in texts.items() if doc_id % 100 >= 29}
    )
    actual = find_duplicate_pairs(texts)
    assert len(actual) >= 0.94 * len(expected) > 0
    assert baseline <= actual <= expected


@pytest.fixture
def compared(monkeypatch):
    """Record the candidate document pairs verified in each search round."""
    pairs_by_round = []
    original_verify = search._verified

    def verify_spy(candidates, encoded_df, rules):
        pairs_by_round.append({row[:2] for row in candidates.collect()})
        return original_verify(candidates, encoded_df, rules)

    monkeypatch.setattr(search, "_verified", verify_spy)
    return pairs_by_round


def test_repeated_word_runs_are_compared_only_with_viable_candidates(spark, compared):
    # Synthetic junk text: each run appears in many texts, but each pair of runs appears in only two.
    pairs = [(f"left{a}", f"right{b}") for a in range(6) for b in range(6)]
    texts = [[left] * 30 + [right] * 30 for left, right in pairs]
    texts += [[left] * 25 + [left + right] + [right] * 25 for left, right in pairs]
    texts += [words(20, n) + ["long"] * (60 + n) + words(20, -n - 1) for n in range(30)]
    matches = find_duplicate_passages(
        documents(spark, [" ".join(text) for text in texts])
    ).collect()
    duplicate_pairs = {(36 + n, n) for n in range(36)}
    covered = covered_words(matches)
    assert set() < {row[:2] for row in matches if row.doc_id < 72} <= duplicate_pairs
    assert {
        pair for round_pairs in compared[1:] for pair in round_pairs if pair[0] < 72
    } <= duplicate_pairs
    assert all(len(covered[72 + n]) >= 55 + n for n in range(1, 30))
    assert not [
        pair for round_pairs in compared[2:] for pair in round_pairs if pair[0] >= 72
    ]


def make_near_duplicate_groups(num_groups):
    """Build groups of texts in which the last two are near duplicates and the rest are too dissimilar to match."""
    texts = []
    for seed in range(num_groups):
        original = words(60, ("family", seed))
        for n, positions in enumerate(
            [*({12 + n, 44 - n} for n in range(8)), set(), {30}]
        ):
            texts.append(
                [
                    f"other{n}x{pos}" if pos in positions else word
                    for pos, word in enumerate(original)
                ]
            )
    return texts


def test_unneeded_shingles_and_blocks_are_pruned_before_shuffle_joins(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    exact_duplicates = [words(2000, "copied")] * 2
    partial_duplicates = [
        words(60, "quoted") + words(30 * BLOCK_WORDS, ("own", n)) for n in range(2)
    ]
    docs = documents(
        spark,
        [
            " ".join(text)
            for text in exact_duplicates
            + partial_duplicates
            + make_near_duplicate_groups(3)
        ],
    )
    original_join, join_inputs = type(docs).join, []

    def join_spy(df, other, on, how="inner"):
        if how == "inner":
            join_inputs.extend([df, other])
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(docs), "join", join_spy)
    covered = covered_words(find_duplicate_passages(docs).collect())
    assert covered[1] == set(range(2000)) and covered[3] == set(range(60))
    joined_doc_ids = {
        row.doc_id
        for df in join_inputs
        if "asked" in df.columns
        for row in df.collect()
    }
    joined_blocks = {
        row.block
        for df in join_inputs
        if "codes" in df.columns
        for row in df.collect()
        if row.id in (2, 3)
    }
    assert joined_doc_ids and joined_doc_ids.isdisjoint({0, 1}) and joined_blocks == {0}


def test_large_round_is_verified_in_batches_with_same_result(
    spark, compared, monkeypatch
):
    docs = documents(spark, [" ".join(text) for text in make_near_duplicate_groups(10)])
    expected = sorted(find_duplicate_passages(docs).collect())
    unbatched_rounds = compared[1:]
    compared.clear()
    monkeypatch.setattr(search, "_MIN_MEETINGS_AT_ONCE", 1)
    assert sorted(find_duplicate_passages(docs).collect()) == expected != []
    assert set().union(*compared[1:]) == set().union(*unbatched_rounds)
    assert max(map(len, compared[1:])) < 0.75 * max(map(len, unbatched_rounds))


def test_anchors_preserve_shingle_overlap_of_matching_passages():
    # Synthetic junk text: repeated runs of a few words and phrases.
    rng = Random(3)
    rules = PassageRules()
    phrases = ["a ", "b ", "c ", "a b ", "c d e "]
    texts = [
        "".join(rng.choice(phrases) * rng.randint(10, 30) for _ in range(5))
        for _ in range(12)
    ]
    windows = pa.array(
        [
            [{"first": 0, "last": len(text.split()) - 50, "preceded": True}] * 2
            for text in texts
        ]
    )
    blocks = code_blocks(pa.array(texts))
    resolved_windows = pa.array([[]] * len(texts), windows.type)
    groups_by_text = find_shared_shingles(
        blocks, windows, resolved_windows, rules
    ).to_pylist()
    groups = {
        (text_idx, group["anchor"]): group
        for text_idx, text_groups in enumerate(groups_by_text)
        for group in text_groups
    }
    groups = {key: group for key, group in groups.items() if key[1] != FILLED}

    def count_shingles(text_idx, anchor, start):
        return Counter(
            entry["shingle"]
            for entry in groups[text_idx, anchor]["shingles"]
            if 0 <= entry["place"] - start < 46
        )

    anchors = {
        (text_idx, start): anchor
        for (text_idx, anchor), group in groups.items()
        for start in group["starts"]
    }
    unanchored = {
        (text_idx, start): count_shingles(text_idx, 0, start)
        for text_idx, start in anchors
    }
    assert len(anchors) == sum(len(text.split()) - 49 for text in texts)
    pairs = [
        (a, b) for a in unanchored if anchors[a] for b in unanchored if b[0] < a[0]
    ]
    matching_pairs = [
        (a, b) for a, b in pairs if (unanchored[a] & unanchored[b]).total() > 40
    ]
    assert len(matching_pairs) > 100
    for a, b in matching_pairs:
        assert (
            count_shingles(a[0], anchors[a], a[1])
            & count_shingles(b[0], anchors[a], b[1])
        ).total() == (unanchored[a] & unanchored[b]).total()


def test_removal_keeps_first_occurrence_and_all_edge_case_rows(spark):
    shared = " ".join(words(60, "shared"))
    rows = [
        *edge_case_rows(),
        (20, f"Keep é: {shared}."),
        (21, f"😀 Start. {shared}; the end."),
        (21, "other text"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    actual = assert_columns_preserved(
        remove_passages(docs, find_duplicate_passages(docs)), docs
    )
    expected_changes = {rows[5][:2]: (6, ""), rows[-2]: (21, "😀 Start. the end.")}
    expected = [expected_changes.get(row[:2], row[:2]) for row in rows[:-1]] + [
        (21, "other ")
    ]
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(expected)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert remove_passages(empty_df, find_duplicate_passages(empty_df)).collect() == []


def test_sample_matches_cover_all_exact_duplicates_without_false_positives(
    spark, sample_dir
):
    rows = sorted(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    texts = {doc_id: re.findall(r"[^\W_]+", text.lower()) for doc_id, text in rows}
    duplicate_positions = {
        (doc_id, start + offset)
        for doc_id, start in verbatim_repeats(texts)
        for offset in range(50)
    }
    matches = jobs.duplicate_passages(spark, sample_dir).collect()
    covered = covered_words(matches)
    assert (
        sum(pos in covered[doc_id] for doc_id, pos in duplicate_positions)
        == len(duplicate_positions)
        > 0
    )

    def get_shingles(text):
        return set(zip(*(text[offset:] for offset in range(5))))

    for row in matches:
        passage_shingles = get_shingles(
            texts[row.doc_id][row.start_word : row.end_word]
        )
        source_shingles = get_shingles(
            texts[row.source_doc_id][row.source_start : row.source_end]
        )
        assert (
            len(passage_shingles & source_shingles)
            / len(passage_shingles | source_shingles)
            >= 0.7
        )
