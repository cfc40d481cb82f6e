"""Quality filtering: reject documents that are statistical outliers for their language and source.

Two base rules apply first: a document needs at least ``MIN_WORDS`` words, and at most ``MAX_REPEAT_PERCENT`` percent of
them may be in repeated passages. Documents that pass get a feature vector of transformed statistics. A robust mean and
covariance are estimated for each language and source, and outliers are rejected by Mahalanobis distance.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from assaylake.arrays import count_true, depth, distinct, is_first, mix64, struct_array
from assaylake.distributed.skew import skew_join
from assaylake.llm.covariance import chi_square_quantile, fit_mcd, squared_distance
from assaylake.llm.texts import (
    DIGIT,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Characters,
    Tokens,
    expand_struct,
    map_texts,
)
from assaylake.runtime import evaluate_once, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

MIN_STRATUM = 50
SIGNIFICANCE = 1e-6

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_echo_words",
)

# Feature expressions and their minimum scales. The arcsine square root stabilizes the variance of a proportion.
FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.12,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_punctuation / word_chars))": 0.06,
    "asin(sqrt(n_upper / word_chars))": 0.08,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_echo_words / n_words))": 0.08,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
}


def text_statistics() -> Column:
    """Compute the ``STATISTICS`` columns from column ``text``. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, of which ``n_symbols`` are one of ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, of which ``n_dup_lines`` duplicate an earlier one. ``n_repeat_words`` counts words in a window of
    ``REPEAT_WINDOW`` words that occurs more than once in the text; ``n_echo_words`` counts immediate word repeats.
    """
    return expand_struct(
        map_texts(_compute_statistics, ", ".join(f"{name} long" for name in STATISTICS))
    )


def evaluate_quality(
    docs: DataFrame, significance: float = SIGNIFICANCE, min_stratum: int = MIN_STRATUM
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, Mahalanobis ``distance`` and ``kept`` flag.

    ``significance`` is the false rejection rate for a normally distributed stratum. A source with fewer than
    ``min_stratum`` distinct texts in a language falls back to the language estimate, and a language below that
    threshold falls back to the corpus estimate.

    A null or empty text has no words and fails the base rules, so its ``distance`` is null. A null language or source
    is treated as a regular value. Texts are deduplicated before fitting so that duplicates cannot bias the estimates,
    but duplicate rows are each evaluated. Text length is not penalized. Other columns are ignored, and empty input
    gives an empty result.
    """
    metrics_df = materialize(docs.select("doc_id", *_metric_columns()))
    evaluated_df = _with_quality_verdict(
        metrics_df, _fit_stratum_estimates(metrics_df, min_stratum), significance
    )
    return evaluated_df.select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "distance", *STATISTICS[5:]
    )


def filter_by_quality(
    docs: DataFrame, significance: float = SIGNIFICANCE, min_stratum: int = MIN_STRATUM
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged.

    Statistics are recomputed because joining the texts to their results would shuffle the whole corpus.
    """
    metrics_df = docs.select(struct("*").alias("row"), *_metric_columns())
    return (
        _with_quality_verdict(
            metrics_df, _fit_stratum_estimates(metrics_df, min_stratum), significance
        )
        .filter("kept")
        .select("row.*")
    )


def _metric_columns() -> list[Column | str]:
    return ["lang", "source", xxhash64("text").alias("digest"), text_statistics()]


def _stratum_keys() -> list[Column]:
    """Return a row's stratum keys, most specific first."""
    return [
        to_json(array(*[col(key).cast("string") for key in keys]))
        for keys in (["lang", "source"], ["lang"])
    ]


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _feature_vector() -> Column:
    return when(~_fails_base_rules(), array(*map(expr, FEATURE_SCALE_FLOORS)))


def _fit_stratum_estimates(metrics_df: DataFrame, min_stratum: int) -> DataFrame:
    """Fit and select the estimate for each language and source, keyed by that most specific stratum."""
    distinct_df = (
        metrics_df.filter(~_fails_base_rules())
        .select("lang", "source", "digest", *STATISTICS)
        .distinct()
    )
    vectors_df = materialize(
        distinct_df.select(*_stratum_keys(), _feature_vector()).toDF(
            "own", "language", "vector"
        )
    )
    strata = array("own", "language", lit("corpus"))
    estimates_df = fit_mcd(
        vectors_df.select(explode(strata).alias("stratum"), "vector"),
        list(FEATURE_SCALE_FLOORS.values()),
    )

    eligible_df = estimates_df.filter(
        (col("size") >= min_stratum) | (col("stratum") == "corpus")
    )
    candidates_df = (
        vectors_df.select("own", "language")
        .distinct()
        .select("own", posexplode(strata).alias("width", "stratum"))
    )
    most_specific = min_by(struct("center", "whitening"), "width").alias("estimate")
    selected_df = (
        skew_join(candidates_df, eligible_df, ["stratum"])
        .groupBy("own")
        .agg(most_specific)
    )
    return materialize(selected_df.select("own", "estimate.*"))


def _with_quality_verdict(
    metrics_df: DataFrame, estimates_df: DataFrame, significance: float
) -> DataFrame:
    threshold = chi_square_quantile(1 - significance, len(FEATURE_SCALE_FLOORS)) ** 0.5
    features_df = metrics_df.withColumns(
        {
            "own": _stratum_keys()[0],
            "base_failed": _fails_base_rules(),
            "vector": _feature_vector(),
        }
    )
    joined_df = skew_join(features_df, estimates_df, ["own"], "left")
    scored_df = evaluate_once(
        joined_df, distance=sqrt(squared_distance(len(FEATURE_SCALE_FLOORS)))
    )
    return scored_df.withColumn(
        "kept", coalesce(col("distance") <= threshold, lit(False))
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    characters = Characters(texts)
    words = characters.between_blanks()
    n_lines, n_distinct_lines = _line_counts(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=np.bincount(
            words.owners, words.ends - words.starts, len(texts)
        ).astype(np.int64),
        n_symbols=characters.count(SYMBOL),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_upper=characters.count(UPPER),
        n_digits=characters.count(DIGIT),
        n_punctuation=characters.count(PUNCTUATION),
        n_echo_words=count_true(
            ~is_first(words.hashes) & ~is_first(words.owners), words.bounds
        ),
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = lines.value_parent_indices().filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    distinct_line_text_indices = distinct(text_indices << 32 | line_ids) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _count_repeated_words(words: Tokens) -> np.ndarray:
    windows = words.shingles(REPEAT_WINDOW)
    keys = windows.hashes ^ mix64(windows.owners.astype(np.uint64))
    order = np.argsort(keys)
    is_duplicate = ~is_first(keys[order])
    repeated = order[is_duplicate | np.roll(is_duplicate, -1)]
    return count_true(
        depth(windows.starts[repeated], windows.ends[repeated], len(words.hashes)) > 0,
        words.bounds,
    )
