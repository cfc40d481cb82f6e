"""Flat character and token arrays for vectorized NumPy processing of text batches."""

import unicodedata
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)

from assaylake.arrays import (
    SpanHasher,
    bounded_slices,
    sizes_to_offsets,
    count_true,
    parent_indices,
    concat_ranges,
)
from assaylake.runtime import default_settings

# Texts are processed in chunks of this many bytes to bound task memory. A longer text is not split.
CHUNK_BYTES = 1 << 19

LOWER, UPPER, DIGIT, IDEOGRAPH, PUNCTUATION, SYMBOL, BLANK, NEWLINE = (
    1 << bit for bit in range(8)
)
ALPHANUMERIC = LOWER | UPPER | DIGIT


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return BLANK | NEWLINE * (character == "\n")
    if category[0] in "PS":
        return PUNCTUATION | SYMBOL * (character in "#*$%&|<>")
    if "぀" <= character <= "鿿":
        return IDEOGRAPH
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], 0)
    )


# Both lookup tables cover the Basic Multilingual Plane. Characters outside it, mostly emoji, have no class.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)
_LOWER_CASE = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in range(1 << 16)], np.uint16
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts: start and end offsets, 64-bit hashes, and per-text token boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return parent_indices(self.counts)

    def shingles(self, width: int) -> "Tokens":
        """Return each text's shingles of ``width`` consecutive tokens, with token indices as offsets."""
        return build_shingles(self.hashes, self.bounds, width)


def build_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Tokens:
    """Build shingles from sequences of token hashes. A sequence shorter than ``width`` produces none."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    return Tokens(
        starts,
        starts + width,
        SpanHasher(hashes)(starts, starts + width),
        sizes_to_offsets(counts),
    )


class Characters:
    """The code points and character classes of a batch of texts, with a newline appended to each text."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.to_pylist()
        self.points = np.frombuffer(
            "\n".join([*self.texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = sizes_to_offsets(
            np.array([len(text) + 1 for text in self.texts], np.int64)
        )
        self.classes = _CHAR_CLASSES.take(self.points, mode="clip")

    def has(self, classes: int) -> np.ndarray:
        """Return a boolean mask of the characters in any of the ``classes``."""
        return (self.classes & classes) != 0

    def count(self, classes: int) -> np.ndarray:
        """Count the characters in each text that belong to any of the ``classes``."""
        return count_true(self.has(classes), self.bounds)

    def between_blanks(self) -> Tokens:
        """Tokenize on ASCII whitespace without normalization."""
        return self._tokens(~self.has(BLANK), False, self.points)

    def words(self, marks: int = 0) -> Tokens:
        """Tokenize into case-insensitive alphanumeric runs. Each ideograph or ``marks`` character is its own token."""
        lowercased = _LOWER_CASE.take(self.points, mode="clip")
        return self._tokens(
            self.has(ALPHANUMERIC), self.has(IDEOGRAPH | marks), lowercased
        )

    def _tokens(
        self,
        is_word_char: np.ndarray,
        is_standalone: np.ndarray | bool,
        code_points: np.ndarray,
    ) -> Tokens:
        starts = np.flatnonzero(
            is_word_char & ~np.roll(is_word_char, 1) | is_standalone
        )
        ends = (
            np.flatnonzero(is_word_char & ~np.roll(is_word_char, -1) | is_standalone)
            + 1
        )
        return Tokens(
            starts,
            ends,
            SpanHasher(code_points)(starts, ends),
            np.searchsorted(starts, self.bounds),
        )


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts into consecutive chunks of about ``CHUNK_BYTES``."""
    for chunk in bounded_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield texts[chunk]


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, col_name: str = "text"
) -> Column:
    """Apply ``function`` to chunks of column ``col_name`` in an Arrow UDF, after :func:`sanitize_text`."""

    @arrow_udf(result_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, iter_text_chunks(texts))
        # Spark keeps idle workers alive, so release the freed memory that their Arrow pools would otherwise retain.
        pa.default_memory_pool().release_unused()

    return map_chunks(sanitize_text(col_name))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to a few chunks to keep off-heap memory low."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns while preventing downstream filters from recomputing it."""
    return inline(array(struct))
