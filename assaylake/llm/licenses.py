"""Detect license text in documents by n-gram diagonal voting, using only native Spark expressions.

Each document n-gram of ``gram_words`` words is hashed and joined to its positions in the templates. Where a document
quotes a template, the hits share a *diagonal*: the document position minus the template position. An inserted or
deleted word shifts later hits to an adjacent diagonal, so each diagonal with a local maximum of votes is merged with
its neighbours into a band. Each band is then verified by aligning its hits in order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from assaylake.llm.license_templates import default_templates
from assaylake.runtime import broadcast_if_small, materialize

GRAM_WORDS = 3
MIN_SCORE = 0.8

# Shorter templates are license names and require an exact match, since one changed word means a different license.
MIN_FUZZY_WORDS = 10
# Maximum distance between neighbouring diagonals, as a fraction of the template length.
MAX_DRIFT = 0.25

# Broadcast templates of up to about a million words in total. Above that, the join shuffles the document n-grams.
MAX_BROADCAST_BYTES = 16 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def license_spans(
    docs: DataFrame,
    templates: DataFrame | None = None,
    gram_words: int = GRAM_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per verified match: ``doc_id``, ``label``, ``start_word``, ``end_word`` and ``score``.

    ``templates`` has the columns ``label``, ``text`` and ``is_base``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Positions are zero-based and the end is exclusive. The score is
    ``2 * aligned words / (template words + span words)``, so an exact match scores 1.
    """
    spans = _verify_spans(_find_ngram_hits(docs, templates, gram_words), min_score)
    return spans.select("doc_id", "label", "start_word", "end_word", "score")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    gram_words: int = GRAM_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Aggregate :func:`license_spans` into one summary row per input row.

    ``n_base`` counts base template matches, ``first_word`` and ``last_word`` are their minimum and maximum start
    positions, and ``base_labels`` lists their labels. ``labels`` covers all spans, and ``score`` is the highest span
    score. Rows without spans, including null or empty texts, get empty labels, null positions and a score of 0.
    Each row is scanned in full and independently, even if it is a duplicate or has a null id. Other columns are
    ignored, and empty input returns an empty result.
    """
    hits = _find_ngram_hits(docs, templates, gram_words)
    base_start = when(col("is_base"), col("start_word"))
    span_summary = (
        _verify_spans(hits, min_score)
        .groupBy("row")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _join_distinct_labels(when(col("is_base"), col("label"))).alias(
                "base_labels"
            ),
            _join_distinct_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    doc_rows = (
        hits.filter(col("place") == col("n_words"))
        .select("row", "doc_id", "n_words")
        .distinct()
    )
    unmatched_defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0}
    return (
        doc_rows.join(span_summary, "row", "left")
        .drop("row")
        .fillna(unmatched_defaults)
    )


def _join_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")


def _words() -> Column:
    lowercased = translate(coalesce("text", lit("")), _CAPITALS, _CAPITALS.lower())
    return regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")


def _ngram_columns(width: int) -> list[Column]:
    """Return ``width`` word columns starting at ``place``, padded with empty strings past the end of the text."""
    return [coalesce(get("words", col("place") + i), lit("")) for i in range(width)]


def _build_template_ngrams(templates: DataFrame, gram_words: int) -> DataFrame:
    """Return each template n-gram with its ``offset``. A template under ``gram_words`` words is one shorter n-gram."""
    length = size("words")
    tokenized = (
        templates.select("label", "is_base", _words()).distinct().filter(length > 0)
    )
    with_sizes = tokenized.withColumns(
        {"length": length, "width": least(length, lit(gram_words))}
    )
    positions = with_sizes.withColumn(
        "place", explode(sequence(lit(0), length - col("width")))
    )
    hashes = array(
        *[xxhash64(*_ngram_columns(width)) for width in range(1, gram_words + 1)]
    )
    return positions.select(
        element_at(hashes, col("width")).alias("hash"),
        F.slice("words", col("place") + 1, col("width")).alias("gram"),
        struct(
            xxhash64("words").alias("id"), "label", "is_base", "length", "width"
        ).alias("template"),
        col("place").alias("offset"),
    )


def _find_ngram_hits(
    docs: DataFrame, templates: DataFrame | None, gram_words: int
) -> DataFrame:
    """Find each row's n-gram hits in a single scan, adding a null-template sentinel row after its last word."""
    templates = default_templates(docs.sparkSession) if templates is None else templates
    template_ngrams = materialize(_build_template_ngrams(templates, gram_words))
    widths = [
        row.width
        for row in template_ngrams.select("template.width").distinct().collect()
    ] or [gram_words]

    tokenized = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", _words()
    )
    positions = tokenized.withColumn("place", explode(sequence(lit(0), size("words"))))
    # Select only the n-gram's words before the join, so row size does not grow with text length.
    word_cols = [f"word_{i}" for i in range(gram_words)]
    doc_ngrams = positions.select(
        "row",
        "doc_id",
        size("words").cast("long"),
        "place",
        *_ngram_columns(gram_words),
    )
    hashed = doc_ngrams.toDF(
        "row", "doc_id", "n_words", "place", *word_cols
    ).withColumn(
        "hash", explode(array(*[xxhash64(*word_cols[:width]) for width in widths]))
    )
    words_match = col("gram") == F.slice(array(*word_cols), 1, col("template.width"))
    return materialize(
        hashed.join(
            broadcast_if_small(template_ngrams, MAX_BROADCAST_BYTES), "hash", "left"
        )
        .filter(words_match | (col("place") == col("n_words")))
        .select("row", "doc_id", "n_words", "place", "template", "offset")
    )


def _verify_spans(hits: DataFrame, min_score: float) -> DataFrame:
    length = col("template.length")
    width = col("template.width")
    diagonals = (
        hits.filter(isnotnull("offset"))
        .repartition("row")
        .groupBy(
            "row",
            "doc_id",
            "template",
            (col("place") - col("offset")).alias("diagonal"),
        )
        .agg(count("*").alias("votes"), collect_list("offset").alias("offsets"))
        .withColumn("standing", struct((-col("votes")).alias("rank"), "diagonal"))
    )
    band_window = Window.partitionBy("row", "template").orderBy(
        col("diagonal") / (MAX_DRIFT * length)
    )
    band_window = band_window.rangeBetween(-1, 1)
    diagonal_hits = transform(
        "offsets", lambda offset: struct(offset.alias("offset"), "standing")
    )
    bands = diagonals.withColumns(
        {
            "best": F.min("standing").over(band_window),
            "band_votes": F.sum("votes").over(band_window),
            "band": collect_list(diagonal_hits).over(band_window),
        }
    ).filter(
        (col("standing") == col("best"))
        & (2 * col("band_votes") * width >= min_score * length)
    )

    aligned = bands.select(
        "row",
        "doc_id",
        "template",
        inline(array(_align_hits(sort_array(flatten("band"))))),
    )
    score = 2 * col("matched") / (length + col("end") - col("start"))
    return aligned.filter(
        score >= when(length < MIN_FUZZY_WORDS, 1.0).otherwise(min_score)
    ).select(
        "row",
        "doc_id",
        "template.label",
        "template.is_base",
        col("start").cast("long").alias("start_word"),
        col("end").cast("long").alias("end_word"),
        score.alias("score"),
    )


def _align_hits(hits: Column) -> Column:
    """Greedily align hits in template order, counting words that advance both the template and document positions."""
    width = col("template.width")

    def build_alignment(
        matched: Column, start: Column, end: Column, template_end: Column
    ) -> Column:
        return struct(
            matched.alias("matched"),
            start.alias("start"),
            end.alias("end"),
            template_end.alias("reached"),
        )

    def extend_alignment(acc: Column, hit: Column) -> Column:
        doc_pos = hit["offset"] + hit["standing"]["diagonal"]
        template_end = hit["offset"] + width
        gain = least(width, template_end - acc["reached"], doc_pos + width - acc["end"])
        extended = build_alignment(
            acc["matched"] + gain,
            least(acc["start"], doc_pos),
            doc_pos + width,
            template_end,
        )
        return when(gain > 0, extended).otherwise(acc)

    return aggregate(
        hits,
        build_alignment(lit(0), lit(None).cast("int"), lit(0), lit(0)),
        extend_alignment,
    )
