"""End-to-end tests for the corpus pipeline. The email address used here is synthetic."""

import runpy
import sys

import corpus_pipeline
from assaylake.runtime import materialize
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = random_text(30, "item")


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (100 + n, random_text(200, n), "en", "books" if n < 10 else "web")
        for n in range(80)
    ]
    dirty_rows = [
        (200, random_text(200, "junk").replace(" ", "### ")),
        (201, clean_rows[0][1].lower()),
        (202, random_text(200, "leak") + "\n" + BENCHMARK_ITEM),
        (203, random_text(200, "private") + " Ask jo@mail.example.org."),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, clean_rows + dirty_rows + edge_case_rows()
    )
    docs, dropped_ids = (
        with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, corpus_dir)
        )
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
        assert docs.columns == DOCUMENT_SCHEMA.names + CLASHING_COLUMNS
    assert dropped_ids == [{1, 2, 3, 8, -9, 200}, {6, 201}, {202}, set()]

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(rows_by_id) and all(
        rows_by_id[row[0]].text == row[1] for row in clean_rows
    )
    assert rows_by_id[203].text.endswith(" Ask [EMAIL].") and rows_by_id[
        203
    ].n_chars == len(rows_by_id[203].text)
    mixture = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/work").collect()
    assert [row[:5] for row in mixture] == [
        row[:5] for row in corpus_pipeline.mix(spark, docs, corpus_dir).collect()
    ]
    assert {row[:5] for row in mixture} <= {row[:5] for row in rows_by_id.values()}
    assert sum(row.source == "books" for row in mixture) > 20

    part_files = set(tmp_path.rglob("part-*"))
    assert (
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/work").collect()
        == mixture
    )
    assert set(tmp_path.rglob("part-*")) == part_files


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_cli_runs_single_job_with_options(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [(n, "some text", "en", ["books", "web"][n % 2]) for n in range(40)],
    )
    args = [
        "source_mixture",
        corpus_dir,
        "--output-dir",
        f"{corpus_dir}/out",
        "--weights",
        '{"books": 1}',
    ]
    monkeypatch.setattr(sys, "argv", ["assaylake.llm", *args])
    runpy.run_module("assaylake.llm", run_name="__main__")
    assert {
        row.source
        for row in spark.read.parquet(f"{corpus_dir}/out/source_mixture").collect()
    } == {"books"}
