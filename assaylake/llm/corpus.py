"""Corpus table schemas and helpers for reading, sampling and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, shiftrightunsigned, xxhash64

from assaylake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived only from ``seeds``, so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` training rows, selected and ordered by a hash of ``keys`` regardless of partitioning.

    Rows are prefiltered to a small multiple of ``max_rows``, so total task output does not grow with the task count.
    """
    sample_key = deterministic_uniform(*keys)
    return (
        df.filter(sample_key * df.count() < 2 * max_rows + 50)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` row per non-null id, keeping the lexicographically greatest text.

    Ids are checked for duplicates first, so the text column is shuffled only when necessary.
    """
    valid_df = docs_df.select("doc_id", "text").filter(isnotnull("doc_id"))
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    return valid_df.groupBy("doc_id").agg(F.max("text").alias("text"))
