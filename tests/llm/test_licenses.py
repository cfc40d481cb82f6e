"""Test license scanning against a naive phrase search, and fuzzy matching of edited notices."""

import re
from random import Random

import pytest

from assaylake.llm import jobs
from assaylake.llm.license_templates import NOTICES
from assaylake.llm.licenses import license_spans, scan_licenses
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sorted_rows,
    random_text,
    with_clashing_columns,
    words,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_scan(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_reference_scan(spark):
    rng = Random(2)
    fragments = [
        "CC",
        "cc by",
        "BY",
        "general",
        "Public License",
        "ALL rights",
        "reserved",
        "réserved",
        "byé",
        "3",
    ]
    rows = edge_case_rows() + [
        (
            100 + n,
            "".join(
                rng.choice(fragments) + rng.choice([" ", "-", "\n", "_", ".. ", ""])
                for _ in range(n)
            ),
        )
        for n in range(80)
    ]
    actual = scan_licenses(with_clashing_columns(documents(spark, rows))).collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        reference_scan(*row[:2]) for row in rows
    )
    assert all(
        row.score == float(row.n_base > 0) and row.labels == row.base_labels
        for row in actual
    )


def test_sample_documents_match_reference_scan(spark, sample_dir):
    actual = jobs.license_labels(spark, sample_dir).collect()
    doc_rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(
        reference_scan(*row) for row in doc_rows
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in actual
    }


def test_merges_hits_shifted_to_nearby_diagonals_by_edits(spark):
    notice = words(60, "notice")
    filler = words(40, "other")
    token_lists = [
        filler[:7] + notice,
        filler[:3] + notice[:20] + ["x", "y"] + notice[20:40] + notice[41:] + filler,
        notice + filler + notice,
        notice[:30] + filler,
        notice[40:] + notice[20:40] + notice[:20],
        notice[:30] + filler + notice[30:],
        notice[:3] * 500,
    ]
    template_rows = [("own", " ".join(notice), False), ("blank", None, False)]
    templates_df = spark.createDataFrame(template_rows, ["label", "text", "is_base"])
    actual = license_spans(
        documents(spark, [" ".join(tokens) for tokens in token_lists]), templates_df
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, "own", 7, 67, 1.0),
        (1, "own", 3, 64, pytest.approx(2 * 59 / 121)),
        (2, "own", 0, 60, 1.0),
        (2, "own", 100, 160, 1.0),
    ]


def test_matches_notices_fuzzily_and_license_names_exactly(spark):
    edited_notice = (
        NOTICES["mit"][-1]
        .replace("any person", "any natural or legal person")
        .replace("merge, ", "")
    )
    texts = [
        random_text(50, 0) + "\n" + edited_notice,
        "CC BY-NC 4.0",
        "Apache License, Version 1.1",
    ]
    texts += ["GNU General Public License, version 2"]
    actual = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.labels for row in actual] == [
        "mit",
        "cc-by,cc-by-nc",
        "",
        "gpl,gpl-2.0",
    ]
    assert 0.8 < actual[0].score < 1 and actual[0].n_base == 0


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
