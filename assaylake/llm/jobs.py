"""Jobs that apply each operator to a full table under ``data_dir``."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from assaylake.llm.corpus import read_corpus_table
from assaylake.llm.decontamination import LeakRules, find_leaks, split_items
from assaylake.llm.extraction import (
    bootstrap_extractor,
    extract_main_text,
    train_extractor,
)
from assaylake.llm.licenses import MIN_SCORE, scan_licenses
from assaylake.llm.likelihood import ModelSettings, score_documents, train_masked_model
from assaylake.llm.mixing import TEMPERATURE, mix_sources
from assaylake.llm.passage_matching import PassageRules
from assaylake.llm.passages import find_duplicate_passages
from assaylake.llm.pii import bootstrap_tagger, find_personal_data, train_tagger
from assaylake.llm.pii_patterns import PATTERN_KINDS
from assaylake.llm.quality import SIGNIFICANCE, evaluate_quality
from assaylake.llm.simhash import RADIUS, SHINGLE_WORDS, near_duplicate_groups
from assaylake.llm.warc import read_warc, resolve_revisits, write_warc
from assaylake.runtime import new_scratch_path


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Compute each document's statistics, apply the base rules, and check for outliers by language and source."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), significance
    )


def license_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    templates: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect licenses in each document, using the built-in templates or the table at ``templates``."""
    templates_df = spark.read.parquet(templates) if templates else None
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"),
        templates_df,
        min_score=min_score,
    )


def page_texts(
    spark: SparkSession, data_dir: str, *, labelled: str | None = None
) -> DataFrame:
    """Extract the main text of each page, with its length in code points.

    The extractor is trained on the table of ``html`` and ``text`` at ``labelled`` if given, and is otherwise
    bootstrapped from the pages' own markup.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    extractor = (
        train_extractor(spark.read.parquet(labelled))
        if labelled
        else bootstrap_extractor(pages)
    )
    return extract_main_text(pages, extractor).withColumn(
        "n_chars", length("text").cast("long")
    )


def pseudo_likelihoods(
    spark: SparkSession,
    data_dir: str,
    *,
    training_dir: str | None = None,
    epochs: int = ModelSettings.epochs,
) -> DataFrame:
    """Score each document with a masked language model trained on this corpus, or on the one in ``training_dir``."""
    training_docs = read_corpus_table(spark, training_dir or data_dir, "documents")
    model = train_masked_model(training_docs, ModelSettings(epochs=epochs))
    return score_documents(read_corpus_table(spark, data_dir, "documents"), model)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, min_overlap: float = LeakRules.min_overlap
) -> DataFrame:
    """Check each document for benchmark contamination, reporting the leaked items and the maximum overlap."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, items, LeakRules(min_overlap=min_overlap)).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: str | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a shuffled mixture of about ``epochs`` times the corpus text, with each source at its target weight.

    ``weights`` is a JSON object keyed by source. By default, a source's weight is ``size ** (1 / temperature)``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs, json.loads(weights) if weights else None, temperature, epochs, seed
    )


def duplicate_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = PassageRules.min_words
) -> DataFrame:
    """Find spans whose ``min_words``-word passages nearly duplicate an earlier document, and locate the originals."""
    return find_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents"), PassageRules(min_words)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to the new directory ``archive_dir``, then read back each page's record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = ["payload_bytes", "payload_digest"]
    records = resolve_revisits(
        read_warc(spark, archive_dir).drop("payload", "url", "date", "archive"),
        payload_cols,
    )
    refers_to = col("original_page_id").alias("refers_to")
    return records.select(
        "page_id", *payload_cols, "record_type", refers_to, "segments", "problem"
    )


def personal_data(
    spark: SparkSession, data_dir: str, *, labelled: str | None = None
) -> DataFrame:
    """Report each document's PII: pattern match counts by kind, a match digest, and all spans as ``kind:start:end``.

    The tagger is trained on the table of ``text`` and ``spans`` at ``labelled`` if given, and is otherwise
    bootstrapped from injected synthetic examples.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    tagger = (
        train_tagger(spark.read.parquet(labelled))
        if labelled
        else bootstrap_tagger(docs)
    )
    pii_df = find_personal_data(docs, tagger)
    matches = F.filter("spans", lambda span: span["by_pattern"])
    other_kinds = {kind: array_remove(matches["kind"], kind) for kind in PATTERN_KINDS}
    counts = [
        (size(matches) - size(other_kinds[kind])).cast("long").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    digest = sha2(_format_spans(matches), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
