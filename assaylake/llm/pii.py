"""Detect and redact personally identifiable information (PII).

Regex patterns with validation detect email addresses, IPv4 addresses, card numbers and international phone numbers.
A semi-Markov conditional random field adds the context-dependent entities: names, street addresses, birth dates,
national ids, bank accounts and secrets, plus variants of the first four kinds that the patterns miss.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, length, lit, substring, when

from assaylake.llm.corpus import bounded_sample, deterministic_uniform
from assaylake.llm.pii_examples import generate_synthetic_examples
from assaylake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from assaylake.llm.span_crf import SpanModel, fit_span_model
from assaylake.llm.texts import map_texts, sanitize_text

KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "birth_date",
    "national_id",
    "iban",
    "secret",
)
MAX_EXAMPLES = 8_000
PASSAGE_CHARS = 120

_SPANS_SCHEMA = "array<struct<start long, end long, kind string, by_pattern boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
)


def train_tagger(
    labelled_docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanModel:
    """Train a tagger on at most ``max_examples`` labelled sentences or paragraphs, sampled by hash.

    Each row has ``text`` and ``spans``, an array of ``start``, exclusive ``end`` and ``kind``, with offsets in code
    points. Custom kinds are allowed. Null text and null spans are treated as empty.
    """
    rows = bounded_sample(
        labelled_docs.select(sanitize_text().alias("text"), "spans"),
        max_examples,
        "text",
    ).collect()
    examples = [
        (text, [(span.start, span.end, span.kind) for span in spans or []])
        for text, spans in rows
    ]
    seen_kinds = {kind for _, spans in examples for _, _, kind in spans}
    return fit_span_model(
        examples, [*PATTERN_KINDS, *sorted(seen_kinds - set(PATTERN_KINDS))]
    )


def bootstrap_tagger(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Train a tagger without labels, by injecting synthetic PII into ``max_examples`` passages from ``docs``.

    The passages provide non-PII context typical of this corpus. If there are none, random filler words are used.
    """
    start = deterministic_uniform("text") * greatest(
        length("text") - PASSAGE_CHARS, lit(0)
    )
    passages = docs.select(
        "doc_id",
        substring(sanitize_text(), start.cast("int") + 1, PASSAGE_CHARS).alias(
            "passage"
        ),
    )
    sample = bounded_sample(passages, max_examples, "doc_id").collect()
    return fit_span_model(
        generate_synthetic_examples([row.passage for row in sample], max_examples),
        KINDS,
    )


def find_personal_data(docs: DataFrame, tagger: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``start``, exclusive ``end``, ``kind`` and a ``by_pattern`` flag.

    Offsets are in code points, and spans are sorted by start and then by the tagger's order of kinds. All pattern
    matches are included, even overlapping ones; tagger entities are added unless a match already covers them. Null or
    empty text has no spans. Each row is scanned in full and independently, including duplicates and rows without an
    id. Other columns are ignored, and an empty input returns an empty result.
    """
    return docs.select(
        "doc_id",
        map_texts(partial(_detect_spans_arrow, tagger), _SPANS_SCHEMA).alias("spans"),
    )


def redact_personal_data(docs: DataFrame, tagger: SpanModel) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null, and all rows and other columns are kept.
    """
    return docs.withColumn(
        "text",
        when(isnotnull("text"), map_texts(partial(_redact_texts, tagger), "string")),
    )


def _detect_spans(
    tagger: SpanModel, texts: pa.Array
) -> list[list[tuple[int, int, str, bool]]]:
    spans_per_text = []
    prefilter_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, may_match, model_spans in zip(texts, prefilter_mask, tagger.tag(texts)):
        pattern_spans = (
            [(*span, True) for span in find_pattern_spans(text.as_py())]
            if may_match
            else []
        )
        spans, max_end = [], 0
        for span in sorted(
            pattern_spans + [(*span, False) for span in model_spans],
            key=lambda span: span[0],
        ):
            _, end, _, by_pattern = span
            if by_pattern or end > max_end:
                spans.append(span)
            max_end = max(max_end, end)
        spans_per_text.append(
            sorted(spans, key=lambda span: (span[0], tagger.kinds.index(span[2])))
        )
    return spans_per_text


def _detect_spans_arrow(tagger: SpanModel, texts: pa.Array) -> pa.Array:
    return pa.array(_detect_spans(tagger, texts), pa.list_(_ARROW_SPAN_TYPE))


def _redact_texts(tagger: SpanModel, texts: pa.Array) -> pa.Array:
    redacted = []
    for text, spans in zip(texts.to_pylist(), _detect_spans(tagger, texts)):
        parts, cursor = [], 0
        for start, end, kind, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted.append("".join([*parts, text[cursor:]]))
    return pa.array(redacted, pa.string())
