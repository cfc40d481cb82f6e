"""Test PII patterns against reference regular expressions, and the span model on held-out text.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from assaylake.llm import jobs
from assaylake.llm.pii import (
    bootstrap_tagger,
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from assaylake.llm.pii_examples import generate_synthetic_examples
from assaylake.llm.pii_patterns import find_pattern_spans
from assaylake.llm.span_crf import TrainingBatch, best_segmentation
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    sorted_rows,
    random_text,
    with_clashing_columns,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = [
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (*match.span(), kind) for kind, is_valid, match in matches if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def enumerate_labellings(candidates, min_start=0):
    """Yield every sequence of non-overlapping ``(start, end, kind, score)`` spans, each ordered by position."""
    yield []
    for span in candidates:
        if span[0] >= min_start:
            yield from (
                [span, *rest] for rest in enumerate_labellings(candidates, span[1])
            )


def total_score(labelling, transitions):
    transition_scores = [
        transitions[a[2]][b[2]]
        for a, b in zip(labelling, labelling[1:])
        if a[1] == b[0]
    ]
    return sum(span[3] for span in labelling) + sum(transition_scores)


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        documents(
            spark, [random_text(60, seed) for seed in range(1000)] + edge_case_rows()
        )
    )


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = Random(4), set()
    parts = [
        *"@@...-- +(_aé",
        "0",
        "00",
        "12",
        "255",
        "256",
        "1.2.3",
        "b.c",
        "+1 ",
        "4242",
        "4242 4242",
        "0000",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text))
        seen_kinds.update(kind for _, _, kind in reference_spans(text))
    assert len(seen_kinds) == 4


def test_patterns_handle_long_repetitive_input():
    runs = [
        "9" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "+1" + "(" * 200_000,
        "9" * 5000 + ".1.1.1",
    ]
    assert find_pattern_spans("\n".join(runs)) == []


def test_decoding_matches_brute_force():
    rng = Random(5)
    for _ in range(200):
        transitions = [[rng.gauss(0, 2) for _ in range(2)] for _ in range(2)]
        spans = {
            (start := rng.randrange(7), start + rng.randint(1, 3), rng.randrange(2))
            for _ in range(9)
        }
        candidates = [(*span, rng.gauss(0.5, 1)) for span in spans]
        best = max(
            enumerate_labellings(candidates),
            key=lambda labelling: total_score(labelling, transitions),
        )
        actual = best_segmentation(
            [(end, start, kind, score) for start, end, kind, score in candidates],
            transitions,
        )
        assert actual == [span[:3] for span in best]


def test_expectations_match_brute_force():
    batch = TrainingBatch(
        [("Ab 12 cd Ef", []), ("Gh, and a longer text", [])], ["x", "y"]
    )
    rng = np.random.default_rng(6)
    scores = rng.normal(size=(len(batch.first), 2))
    transitions = rng.normal(size=(2, 2))
    span_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for text_idx in (0, 1):
        segments = np.flatnonzero(batch.text == text_idx)
        candidates = [
            (batch.first[n], batch.end[n], kind, scores[n, kind], n)
            for n in segments
            for kind in (0, 1)
        ]
        weighted_labellings = [
            (labelling, np.exp(total_score(labelling, transitions)))
            for labelling in enumerate_labellings(candidates)
        ]
        for labelling, weight in weighted_labellings:
            probability = weight / sum(w for _, w in weighted_labellings)
            for span, next_span in zip(labelling, [*labelling[1:], None]):
                span_marginals[span[4], span[2]] += probability
                if next_span and next_span[0] == span[1]:
                    transition_counts[span[2], next_span[2]] += probability
    actual = batch.expectations(scores, transitions)
    assert actual[0] == pytest.approx(span_marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_held_out_precision_and_recall(tagger):
    examples = generate_synthetic_examples(
        [random_text(20, ("held out", seed)) for seed in range(500)], 2000, seed=99
    )
    predictions = tagger.tag(pa.array([text for text, _ in examples]))
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, (_, expected) in zip(predictions, examples)
    )
    assert (
        true_positives / sum(map(len, predictions)) > 0.95
        and true_positives / sum(len(expected) for _, expected in examples) > 0.95
    )


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, tagger):
    cases = {
        "😀 Write to jo.x@mail.example.org or call (555) 010-4477.": "😀 Write to [EMAIL] or call [PHONE].",
        "We met Dr. Velora Quint at 12 Fenwick Road today.": "We met Dr. [NAME] at [ADDRESS] today.",
        "Maria Olenko was born on 1984-03-09; SSN 000-12-3456.": "[NAME] was born on [BIRTH_DATE]; SSN [NATIONAL_ID].",
        "Log in to 10.0.0.1 with password=f00dfeed1234beef99 now.": "Log in to [IP] with password=[SECRET] now.",
        "Dial +4242 4242 4242 or pay by 4242 4242 4242 4242.": "Dial [PHONE] or pay by [CARD].",
        "The parcel 9400110200881234 left on time.": None,
        "Version 2.0 of the Apache License was published on 2004-01-21.": None,
    }
    rows = [
        (100 + n, text, "en", "web") for n, text in enumerate(cases)
    ] + edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    actual = assert_columns_preserved(redact_personal_data(docs, tagger), docs)
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(
        (row[0], cases.get(row[1]) or row[1]) for row in rows
    )
    spans = dict(find_personal_data(docs, tagger).collect())
    assert [tuple(span) for span in spans[100]] == [
        (11, 32, "email", True),
        (41, 55, "phone", False),
    ]
    assert [span.kind for span in spans[104]] == ["phone", "card", "card"] and spans[
        1
    ] == []


def test_tagger_learns_custom_entity_types(spark):
    spans = {"EMP": [(4, 12, "badge")], "DOC": []}
    rows = [
        (f"see {prefix}-{1000 + n} now", spans[prefix])
        for n in range(300)
        for prefix in spans
    ]
    schema = "text string, spans array<struct<start long, end long, kind string>>"
    labelled_df = spark.createDataFrame([*rows, (None, None)], schema)
    assert train_tagger(labelled_df).tag(
        pa.array(["see DOC-7777 or see EMP-7777 now"])
    ) == [[(20, 28, "badge")]]


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        find_personal_data(
            empty_df, bootstrap_tagger(empty_df, max_examples=50)
        ).collect()
        == []
    )


def test_sample_counts_and_digests_match_reference_regexes(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]|AKIA", texts[row.doc_id]) or not row.spans
