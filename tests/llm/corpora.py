"""Small synthetic corpora for tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = "row key count kept vector own n_words fingerprint words place lot leaks spans cuts first a.b `c`".split()


def words(count: int, seed: object) -> list[str]:
    """Generate random words that rarely repeat."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(word_count: int, seed: object) -> str:
    """Generate random text split into sentences and lines."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    ]
    return "".join(
        sentence + " \n"[i % 3 == 2] for i, sentence in enumerate(sentences)
    ).strip()


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from strings (assigned IDs from 0) or ``(doc_id, text[, lang[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in tuples
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
        )
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a pages DataFrame from ``(page_id, url, html)`` tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
        )
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate text and a duplicate row."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n\x0b\x0c\r", None, None),
        (4, random_text(60_000, "long"), "en", "web"),
        (5, random_text(80, "twin"), None, "web"),
        (6, random_text(80, "twin"), "en", None),
        (7, random_text(90, "repeated"), "en", "web"),
        (7, random_text(90, "repeated"), "en", "web"),
        (None, random_text(70, "unnamed"), "en", "web"),
        (8, "Ünïcödé ÉÀ İ 😀😀 漢字かな x \x00 a b", "xx", ""),
        (-9, "x" * 300_000, "en", "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the ``CLASHING_COLUMNS`` to ``df``, each with its own name as a literal value."""
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> list:
    """Assert that a stage preserves its input columns, and return the collected output rows."""
    rows = result_df.collect()
    assert result_df.columns[: len(source_df.columns)] == source_df.columns
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
